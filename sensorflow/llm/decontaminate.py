"""Benchmark passages in documents, found with a limited number of edits."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import read_corpus

Q = 16
SPACE = 32
FILTER_BITS = 22
FACTOR = 0x9E3779B97F4A7C15


@functools.cache
def _folding() -> np.ndarray:
    """For each code point: the letter or digit in lower case, or a space for anything else."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalnum() else SPACE for i in range(0x110000)], np.uint32)


def fold(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's letters and digits in lower case, words parted by one space, and where each stood."""
    codes = _folding()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = codes != SPACE
    kept[1:] |= codes[:-1] != SPACE
    at = np.flatnonzero(kept)
    codes = codes[at]
    return (codes[:-1], at[:-1]) if len(codes) and codes[-1] == SPACE else (codes, at)


def qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hashes of all q characters in a row, for a power of two."""
    if len(codes) < q:
        return np.zeros(0, np.uint64)
    h, step, factor = codes.astype(np.uint64), 1, FACTOR
    while step < q:
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = step * 2, factor * factor % (1 << 64)
    return (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def gram_length(length: int, edits: float) -> int:
    """The longest q-grams, up to Q, of which a passage keeps at least one with its whole share of edits."""
    q = Q
    while q > 1 and length - q + 1 - q * int(edits * length) < q:
        q //= 2
    return q


def align(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """The fewest edits that turn the passage into a part of the text, with that part's start and end.

    Only alignments whose start lies within ``width`` places from ``first``, and
    that never leave these diagonals, are considered.
    """
    padded = np.full(len(passage) + width, -1, np.int64)
    low, high = max(0, first), min(len(text), first + len(padded))
    padded[low - first:high - first] = text[low:high]
    k = np.arange(width)
    cost, start = np.zeros(width, np.int64), k.copy()
    for i, c in enumerate(passage.tolist()):
        best = cost + (padded[i:i + width] != c)
        skipped = np.append(cost[1:] + 1, 1 << 30)
        start = np.where(skipped < best, np.append(start[1:], 0), start)
        best = np.minimum(best, skipped)
        # Characters that only the text has: the cheapest cell to the left plus the way from there.
        level = np.minimum.accumulate(best - k)
        source = np.maximum.accumulate(np.where(best - k == level, k, 0))
        cost, start = level + k, start[source]
    at = int(cost.argmin())
    return int(cost[at]), max(0, first + int(start[at])), min(len(text), first + len(passage) + at)


class PassageIndex:
    """A block of passages. Short ones need shorter q-grams to be found with their share of edits."""

    def __init__(self, ids: list, texts: list[str | None], edits: float, min_chars: int):
        by_length: dict[int, list[tuple]] = {}
        for i, codes in ((i, fold(t)[0]) for i, t in zip(ids, texts)):
            if len(codes) >= max(min_chars, 1):
                by_length.setdefault(gram_length(len(codes), edits), []).append((i, codes))
        self.indexes = [GramIndex(passages, edits, q) for q, passages in sorted(by_length.items())]

    def find(self, text: str | None) -> list[dict]:
        """Passages in a whole text: the best place of each, as code points of the text."""
        codes, places = fold(text)
        return [found for index in self.indexes for found in index.find(codes, places)]


class GramIndex:
    """The q-grams of passages (id, folded text), with passage and position."""

    def __init__(self, passages: list[tuple], edits: float, q: int):
        self.passages, self.q = passages, q
        grams = [qgrams(codes, q) for _, codes in self.passages]
        lengths = np.array([len(codes) for _, codes in self.passages], np.int64)
        self.budget = np.array([int(edits * n) for n in lengths.tolist()], np.int64)
        self.least = lengths - q + 1 - q * self.budget
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.position = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[(self.keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def find(self, codes: np.ndarray, places: np.ndarray) -> list[dict]:
        """Passages in a whole folded text: the best place of each, as code points of the text.

        The q-gram lemma: a passage of n characters with e edits keeps at least
        n - q + 1 - q * e of its q-grams, on diagonals at most e apart. Shared
        q-grams are counted in bands of 2 (e + 1) diagonals that overlap by half,
        so each such place lies in one of them; bands that reach the bound are aligned.
        """
        grams = qgrams(codes, self.q)
        at = np.flatnonzero(self.seen[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        low = np.searchsorted(self.keys, grams[at])
        count = np.searchsorted(self.keys, grams[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        if not len(at):
            return []
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        passage = self.passage[entry]
        half = self.budget[passage] + 1
        band = (np.repeat(at, count) - self.position[entry]) // half
        span = 2 * (len(codes) + int(self.position.max()) + 2)
        found, n = np.unique(passage * span + band + span // 2, return_counts=True)
        after = np.zeros(len(n), np.int64)
        after[:-1] = np.where(found[1:] == found[:-1] + 1, n[1:], 0)
        before = np.zeros(len(n), np.int64)
        before[1:] = np.where(found[:-1] == found[1:] - 1, n[:-1], 0)
        best: dict[int, tuple[int, int, int]] = {}
        reached = np.maximum(n + after, n + before) >= self.least[found // span]
        for key, follows in zip(found[reached].tolist(), (after >= before)[reached].tolist()):
            p, half_band = key // span, key % span - span // 2
            e = int(self.budget[p])
            first = (half_band - (not follows)) * (e + 1) - e
            if p in best and best[p][0] == 0:
                continue
            result = align(self.passages[p][1], codes, first, 4 * e + 3)
            if result[0] <= e and (p not in best or result < best[p]):
                best[p] = result
        return [{"item_id": self.passages[p][0], "start": int(places[s]), "stop": int(places[t - 1]) + 1, "edits": cost}
                for p, (cost, s, t) in sorted(best.items())]


def find_passages(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  edits: float = 0.05, min_chars: int = 40, block_chars: int = 4_000_000) -> Column:
    """The benchmark passages that a text contains with few edits: array of (item_id, start, stop, edits).

    Letter case, punctuation and white space make no difference. A passage may
    differ by ``edits`` times its length in insertions, deletions and changes of
    a character. Passages under ``min_chars`` letters, digits and spaces are no
    evidence and are not looked for; null texts and passages contain nothing.

    The benchmark is cut into blocks of about ``block_chars`` characters by a
    hash of its text. Each block is an index of bounded size that is broadcast,
    and each document is held against one block after the other.
    """
    spark = benchmark.sparkSession
    total = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    passages = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).distinct()

    def searcher(block: int) -> Column:
        rows = passages.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(PassageIndex([r.id for r in rows], [r.text for r in rows], edits, min_chars))

        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield texts.map(shared.value.find)

        search.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(search, "array<struct<item_id: long, start: int, stop: int, edits: int>>")(text)

    return F.concat(*[searcher(b) for b in range(blocks)])


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark passage found in a document, with its place and the number of edits."""
    found = find_passages(F.col("text"), read_corpus(spark, data_dir, "benchmark"))
    return (read_corpus(spark, data_dir).select("doc_id", found.alias("found"))
            .select("doc_id", F.inline("found")))

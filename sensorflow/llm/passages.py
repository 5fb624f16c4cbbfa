"""Removal of long byte strings that occur more than once in a corpus, by a sorted sparse suffix array."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus, text_key

UNIT, REACH = 16, 24
LEAD = UNIT + REACH  # bytes by which suffixes are partitioned
FACTOR = 0x9E3779B97F4A7C15
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def block_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all LEAD bytes in a row; the upper half of the range is for blocks that repeat their own start.

    Within repeated words many blocks are equal. Such blocks are chosen as
    anchors only where there is nothing else.
    """
    h, step, factor = data.astype(np.uint64) + np.uint64(1), 1, FACTOR
    while step < UNIT:
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = step * 2, factor * factor % (1 << 64)
    n = len(data) - LEAD + 1
    again = np.zeros(n, bool)
    for shift in range(1, REACH + 1):
        again |= h[:n] == h[shift:n + shift]
    mixed = h[:n] + h[UNIT:n + UNIT] * np.uint64(FACTOR) + h[REACH:n + REACH] * SCRAMBLE
    mixed = (mixed ^ (mixed >> np.uint64(29))) * SCRAMBLE
    return ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(1)) | (again.astype(np.uint64) << np.uint64(63))


def sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbours."""
    step = 1
    while step * 2 <= width:
        x, step = pick(x[:-step], x[step:]), step * 2
    return pick(x[:len(x) - (width - step)], x[width - step:]) if width > step else x


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that every ``length`` bytes contain with their LEAD bytes, chosen by content alone.

    Of all blocks in ``length`` bytes, the one with the least hash is an anchor.
    Equal strings therefore have equal anchors, at the same distance from their start.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h, width = block_hashes(data), length - LEAD + 1
    least = sliding(np.minimum, h, width)
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(sliding(np.maximum, around, width) == h)
    return at, h[at]


def repeated_windows(near: np.ndarray, before: np.ndarray, after: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, the farthest and nearest start at or before it of a string that occurs twice (-1: none).

    ``near`` has the bytes around each suffix's start, as many of them real as
    ``before`` and ``after`` say. For every distance, the strings of ``length``
    bytes that start so far before the suffix are sorted, and neighbours are compared.
    """
    back = length - LEAD
    n = len(near)
    far, close = np.full(n, -1), np.full(n, -1)
    columns = np.ascontiguousarray(near.T)
    factor, inverse = np.uint64(FACTOR), np.uint64(pow(FACTOR, -1, 1 << 64))
    first = np.uint64(pow(FACTOR, length - 1, 1 << 64))
    rolled = np.zeros(n, np.uint64)
    for column in columns[back:]:
        rolled = rolled * factor + column
    for distance in range(back + 1):
        if distance:  # one byte more in front, one less at the end
            start = back - distance
            rolled = (rolled - columns[start + length]) * inverse + columns[start] * first
        rows = np.flatnonzero((before >= distance) & (after >= length - distance))
        strings = rolled[rows]
        order = np.argsort(strings)
        same = strings[order[1:]] == strings[order[:-1]]
        twice = np.zeros(len(rows), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        found = rows[twice]
        far[found] = distance
        close[found[close[found] < 0]] = distance
    return far, close


def cut(text: str | None, spans: list, copied: bool, length: int) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs, and the remaining bytes."""
    data = (text or "").encode()
    if copied and len(data) >= length:
        return len(data), len(data), 1, b""
    kept, runs, removed, at = [], 0, 0, 0
    stop = -1
    for a, b in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else [])):
        if a > stop:
            kept.append(data[at:a])
            runs += 1
            removed += b - a
        else:
            removed += max(0, b - stop)
        stop = at = max(stop, b)
    return len(data), removed, runs, b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = 200, batch: int = 20_000) -> DataFrame:
    """Remove all bytes covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Adds the struct ``repeats``: ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes in order. They may be cut within a
    character. Texts are compared as UTF-8; null is empty; strings never span
    two rows. A row that occurs twice is a copy like any other. A column
    ``repeats`` is replaced.

    1. Suffixes are taken at anchors only, about one in 80 bytes. A string that
       occurs twice has the same anchors at each place.
    2. Anchors whose leading 40 bytes occur once in the corpus are dropped, by a
       count of hashes.
    3. The remaining suffixes are range-partitioned by their leading bytes; Spark
       samples the splitters. Suffixes that begin alike are thus in one partition.
    4. Each partition is sorted and read in that order, ``batch`` suffixes and the
       rest of the last group of equal leading bytes at a time. Strings around
       them are sorted and compared with their neighbours.
    5. The spans found are cut out of the texts.
    Equal texts are one text from step 3 on, and are removed as a whole.
    """
    back = length - LEAD

    def find_anchors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (anchors(np.frombuffer((t or "").encode(), np.uint8), length) for t in texts)
            yield pd.Series([[{"at": a, "lead": b} for a, b in zip(at.tolist(), h.view(np.int64).tolist())] for at, h in found])

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lead, near, ends, known = [], [], [], []
            for text, places in zip(texts["text"], texts["places"]):
                data = text.encode()
                padded = bytes(back) + data + bytes(length)
                around = [padded[p:p + back + length] for p in places]
                # In a long run of repeated words, many suffixes have equal surroundings: one stands for all.
                inside = [back <= p <= len(data) - length for p in places]
                times = Counter(a for a, i in zip(around, inside) if i)
                seen: set[bytes] = set()
                for p, a, i in zip(places, around, inside):
                    known.append(i and times[a] > 1)
                    near.append(None if a in seen else a)
                    lead.append(a[:8] if a in seen else data[p:p + LEAD])
                    if known[-1]:
                        seen.add(a)
                ends.append(len(data))
            counts = texts["places"].map(len)
            at = np.concatenate([*texts["places"], np.zeros(0, int)]).astype(int)
            yield pd.DataFrame({"lead": lead, "k1": np.repeat(texts["k1"].to_numpy(), counts), "k2": np.repeat(texts["k2"].to_numpy(), counts),
                                "at": at, "before": np.minimum(at, back),
                                "after": np.minimum(np.repeat(np.array(ends, int), counts) - at, length), "near": near, "known": known})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def spans(rows: pd.DataFrame) -> pd.DataFrame:
            known = rows[rows["known"]]
            known = known[["k1", "k2"]].assign(start=known["at"] - back, stop=known["at"] + length)
            rows = rows[rows["near"].notna()]
            near = np.frombuffer(b"".join(rows["near"]), np.uint8).reshape(len(rows), back + length)
            far, close = repeated_windows(near, rows["before"].to_numpy(), rows["after"].to_numpy(), length)
            rows = rows[["k1", "k2"]].assign(start=rows["at"] - far, stop=rows["at"] - close + length)
            return pd.concat([known, rows[far >= 0]])

        for rows in batches:
            held.append(rows)
            if sum(map(len, held)) >= batch:
                rows = pd.concat(held, ignore_index=True)
                whole = int((rows["lead"] != rows["lead"].iloc[-1]).sum())  # the last group may go on
                if whole:
                    yield spans(rows.iloc[:whole])
                held = [rows.iloc[whole:]]
        if held:
            yield spans(pd.concat(held, ignore_index=True))

    def cut_out(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, found, copies in batches:
            yield pd.DataFrame([cut(t, s, c > 1, length) for t, s, c in zip(texts, found, copies)],
                               columns=["n_bytes", "n_removed", "n_spans", "kept"])

    find_anchors.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    cut_out.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.DataFrame]}
    find = F.pandas_udf(find_anchors, "array<struct<at: int, lead: long>>")
    remove = F.pandas_udf(cut_out, "n_bytes long, n_removed long, n_spans long, kept binary")

    k1, k2 = text_key(F.coalesce(text_col, F.lit("")))
    found = checkpoint(docs.select(k1.alias("k1"), k2.alias("k2"), find(F.col(text_col)).alias("anchors")))
    copies = found.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("copies"))
    places = found.select("k1", "k2", F.explode("anchors").alias("a")).select("k1", "k2", "a.*")
    twice = places.groupBy("lead").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("lead")
    places = places.join(twice, "lead", "left_semi").groupBy("k1", "k2").agg(F.collect_set("at").alias("places"))

    # The rows are shuffled once and serve both as the source of suffixes and for the cut.
    rows = docs.select(F.struct("*").alias("row"), k1.alias("k1"), k2.alias("k2"))
    texts = (rows.join(places, ["k1", "k2"]).groupBy("k1", "k2").agg(F.first("row").alias("row"), F.first("places").alias("places"))
             .select("k1", "k2", F.col("row")[text_col].alias("text"), "places"))
    sorted_suffixes = (texts.mapInPandas(
        suffixes, "lead binary, k1 long, k2 long, at int, before int, after int, near binary, known boolean")
        .repartitionByRange("lead").sortWithinPartitions("lead"))
    spans = (sorted_suffixes.mapInPandas(compare, "k1 long, k2 long, start int, stop int")
             .groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))

    return (rows.join(copies, ["k1", "k2"]).join(spans, ["k1", "k2"], "left")
            .select(F.col("row").dropFields("repeats").alias("kept_row"), remove(F.col("row")[text_col], F.col("spans"), F.col("copies")).alias("r"))
            .select("kept_row.*", F.col("r").alias("repeats")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeated, and a digest of the rest."""
    return (remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
            .select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                    F.sha2("repeats.kept", 256).alias("kept_sha256")))

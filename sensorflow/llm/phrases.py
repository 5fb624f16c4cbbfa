"""Phrases whose words occur together far more often than apart, mined with exact counts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus
from sensorflow.llm.copies import GOLDEN, mix

BREAK = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
SIGNS = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + b"\n" * 10)
LONGEST = 4
NO_LANG = "und"
SIEVE_BITS = 25  # a sieve has so many bits to its size: 4 MB
FLUSH = 1_000_000  # n-grams that a task holds before it packs them into a filter
PER_QUOTIENT = 1 << 17


def tokens(text: str | None) -> list[bytes]:
    """The words of a text in lower case (A-Z only), with BREAK between and after its pieces."""
    data = (text or "").encode("utf-8", "surrogatepass").lower().translate(SIGNS)
    return data.replace(b"\n", b" \xff ").split() + [BREAK]


def word_id(seed: int, lang: Column, word: Column) -> Column:
    return F.xxhash64(F.lit(str(seed)), lang, word)


class WordIds(dict):
    """The ids of one language's words as :func:`word_id` gives them; BREAK is 0."""

    def __init__(self, seed: int, lang: str):
        super().__init__({BREAK: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), xxhash.xxh64_intdigest(str(seed).encode(), 42))

    def __missing__(self, word: bytes) -> int:
        self[word] = number = xxhash.xxh64_intdigest(word, self.seed)
        return number


def permute(words: list[np.ndarray]) -> np.ndarray:
    """The n-gram's first word id, scrambled by all the others: evenly spread, and undone by doing it again."""
    rest = np.zeros(len(words[0]), np.uint64)
    for word in words[1:]:
        rest = mix(rest * np.uint64(GOLDEN) + word)
    return words[0] ^ rest if len(words) > 1 else words[0]


def tally(keys: list[np.ndarray], counts: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order with their summed counts (each counts once if None)."""
    order = np.argsort(keys[0])
    keys = [k[order] for k in keys]
    same = keys[0][1:] == keys[0][:-1]
    equal = same.copy()
    for key in keys[1:]:
        equal &= key[1:] == key[:-1]
    if (same != equal).any():  # two n-grams share a first part, so sort by all parts
        again = np.lexsort(keys[::-1])
        keys, order = [k[again] for k in keys], order[again]
        equal = np.logical_and.reduce([k[1:] == k[:-1] for k in keys])
    starts = np.flatnonzero(np.concatenate([[True], ~equal])) if len(order) else np.zeros(0, np.int64)
    if counts is None:
        sums = np.diff(np.append(starts, len(order)))
    else:
        sums = np.add.reduceat(counts[order], starts) if len(order) else counts
    return [k[starts] for k in keys], sums


def slot(size: int) -> np.dtype:
    """An entry of a counting quotient filter: what the quotient leaves of the first part, the other parts, a count."""
    return np.dtype([("remainder", "<u8", (size,)), ("n", "<i8")])


def pack(size: int, keys: list[np.ndarray], counts: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, int, bytes]]:
    """Sorted n-grams as the runs of a counting quotient filter: (size, quotient, entries)."""
    entries = np.zeros(len(counts), slot(size))
    entries["remainder"][:, 0] = keys[0] << np.uint64(quotient_bits)
    for k in range(1, size):
        entries["remainder"][:, k] = keys[k]
    entries["n"] = counts
    quotients = (keys[0] >> np.uint64(64 - quotient_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(quotients, prepend=-1))
    for start, stop in zip(starts, np.append(starts[1:], len(quotients))):
        yield size, int(quotients[start]), entries[start:stop].tobytes()


def merge(size: int, quotient: int, runs: list[bytes], quotient_bits: int, least: int) -> pd.DataFrame:
    """Add up the runs that all tasks have for one quotient; n-grams counted ``least`` times or more, unpacked."""
    entries = np.concatenate([np.frombuffer(run, slot(size)) for run in runs])
    keys, counts = tally([np.ascontiguousarray(entries["remainder"][:, k]) for k in range(size)], entries["n"])
    often = counts >= least
    keys = [k[often] for k in keys]
    place = (keys[0] >> np.uint64(quotient_bits)) | np.uint64(quotient << (64 - quotient_bits))
    words = np.stack([permute([place, *keys[1:]]), *keys[1:]], axis=1)
    return pd.DataFrame({"ids": pd.Series(list(words.view(np.int64)), dtype=object), "place": place.view(np.int64), "n": counts[often]})


def sieve(frequent: DataFrame) -> np.ndarray:
    """A table of bits over the first SIEVE_BITS bits of ``place``, set where something frequent lies.

    Its size is fixed. The more is frequent, the less it sifts out, but it never loses a frequent n-gram.
    """
    cell = F.shiftrightunsigned("place", 64 - SIEVE_BITS)
    bits = (frequent.select(F.shiftright(cell, 6).alias("at"), F.expr("1L").alias("one"), cell.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .select("at", F.expr("shiftleft(one, bit)").alias("mask")).groupBy("at").agg(F.bit_or("mask").alias("mask")).toPandas())
    table = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    table[bits["at"].to_numpy(np.int64)] = bits["mask"].to_numpy(np.int64)
    return table.view(np.uint64)


def sifted(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    cell = place >> np.uint64(64 - SIEVE_BITS)
    return (table[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], seed: int, sieves: list[np.ndarray],
                  words: int, least: int) -> DataFrame:
    """N-grams of the given sizes found ``least`` times or more: (ids, place, n).

    ``sieves`` has one for single words and, if known, one for pairs: an n-gram
    with a rare part is rare itself and is not counted. Each task packs its
    n-grams into counting quotient filters, cut by quotient; ``words``, the
    number of words in the corpus, sets how many quotients there are, so that a
    merge stays small however large the corpus is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sieves)
    quotient_bits = max(4, math.ceil(math.log2(max(1, words) / PER_QUOTIENT + 1)))

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = shared.value
        known: dict[str, WordIds] = {}
        held: dict[int, list[list[np.ndarray]]] = {size: [] for size in sizes}
        count = 0

        def flush() -> pd.DataFrame:
            rows = []
            for size, parts in held.items():
                if parts:
                    keys = [np.concatenate(column) for column in zip(*parts)]
                    rows += pack(size, *tally(keys, None), quotient_bits)
                parts.clear()
            return pd.DataFrame(rows, columns=["size", "quotient", "run"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if sum(map(len, known.values())) > 500_000:
                    known.clear()
                ids = known.get(lang) or known.setdefault(lang, WordIds(seed, lang))
                found = tokens(text)
                row = np.fromiter(map(ids.__getitem__, found), np.uint64, len(found))
                good = (row != 0) & sifted(tables[0], row)
                good = good[:-1] & good[1:]
                if len(tables) > 1:
                    good &= sifted(tables[1], permute([row[:-1], row[1:]]))
                for size in range(2, max(sizes) + 1):  # good: so many words from here on are all frequent
                    if size in held and good.any():
                        at = np.flatnonzero(good)
                        parts = [row[at + k] for k in range(size)]
                        held[size].append([permute(parts), *parts[1:]])
                        count += len(at)
                    good = good[:-1] & good[1:] if len(good) else good
                if count >= FLUSH:
                    yield flush()
                    count = 0
        yield flush()

    def combine(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return merge(int(key[0]), int(key[1]), list(group["run"]), quotient_bits, least)

    runs = docs.mapInPandas(shard, "size int, quotient long, run binary")
    return runs.groupBy("size", "quotient").applyInPandas(combine, "ids array<long>, place long, n long")


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: (lang, word, n)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}

        def flush() -> pd.DataFrame:
            rows = [(lang, word.decode("utf-8", "surrogatepass"), n) for lang, words in found.items()
                    for word, n in words.items() if word != BREAK]
            found.clear()
            return pd.DataFrame(rows, columns=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found.setdefault(lang, Counter()).update(tokens(text))
            if sum(map(len, found.values())) > 500_000:
                yield flush()
        yield flush()

    return docs.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _exact(n: str) -> Column:
    return F.col(n).cast("decimal(20,0)")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000,
                 contained_pct: int = 80) -> DataFrame:
    """Each language's ``top`` phrases of two to four words, by how much their parts depend on each other.

    Returns (lang, rank, phrase, a, l, r, n, score). ``a`` counts the phrase, at
    least ``least`` times; ``l`` and ``r`` count its two parts at the cut with
    the lowest score (ties: the first), floor(2,000,000 a / (l + r)); ``n``
    counts all words of the language. A phrase inside a longer one that is
    found at least ``contained_pct`` % as often is left out. Ties go to the more
    frequent phrase, then by byte order.

    A-Z count as a-z. Phrases do not cross ``. , ; : ! ?`` or line ends. A null
    text has no words; a null language is ``und``. Other columns are ignored.
    An empty table gives no rows.

    Counts are exact. A word is a 64-bit hash, checked to differ for all words of
    the corpus (else another hash is taken). Two passes count pairs, then longer
    phrases made of frequent pairs, in counting quotient filters.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANG)).alias("lang"), F.col(text_col).alias("text"))
    vocabulary = checkpoint(count_words(docs))
    seed = 0
    while True:
        named = vocabulary.withColumn("place", word_id(seed, F.col("lang"), F.col("word")))
        clash = named.groupBy("place").agg(F.count(F.lit(1)).alias("words")).where("words > 1 or place = 0")
        if clash.isEmpty():
            break
        seed += 1
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    words = vocabulary.agg(F.sum("n")).first()[0] or 0
    frequent = checkpoint(named.where(F.col("n") >= least))
    word_sieve = sieve(frequent)
    pairs = checkpoint(count_phrases(docs, (2,), seed, [word_sieve], words, least))
    longer = checkpoint(count_phrases(docs, tuple(range(3, LONGEST + 1)), seed, [word_sieve, sieve(pairs)], words, least))

    phrases = pairs.union(longer).select("ids", F.col("n").alias("a"))
    counts = frequent.select(F.array("place").alias("part"), "n").union(pairs.union(longer).select("ids", "n"))
    cuts = (phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
            .select("ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("first"),
                    F.slice("ids", F.col("k") + 1, F.size("ids")).alias("rest")))
    cuts = (cuts.join(counts.select(F.col("part").alias("first"), F.col("n").alias("l")), "first")
            .join(counts.select(F.col("part").alias("rest"), F.col("n").alias("r")), "rest")
            .withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000BD) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")))
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    parts = longer.select("n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("ids") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size("ids") - size + 1), lambda at: F.slice("ids", at, size))))).alias("ids"))
    around = parts.groupBy("ids").agg(F.max("n").alias("around"))
    kept = (scored.join(around, "ids", "left")
            .where(F.col("around").isNull() | (_exact("around") * 100 < _exact("a") * contained_pct)))

    spelled = (kept.select("ids", "a", "cut", F.posexplode("ids").alias("at", "place"))
               .join(frequent.select("place", "lang", "word"), "place")
               .groupBy("ids", "a", "cut").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    # The best of many parts first, so that no task ranks all phrases of a language.
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    spelled = (spelled.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
               .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
               .where(F.col("rank") <= top).drop("part"))
    return (spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the corpus."""
    return mine_phrases(read_corpus(spark, data_dir))

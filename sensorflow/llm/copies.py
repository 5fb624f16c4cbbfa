"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus, small_side
from sensorflow.llm.graph import components

SHINGLE = 5
BANDS, ROWS = 24, 6  # finds a pair of similarity 0.8 with probability 0.999, one of 0.9 always
SLOTS = BANDS * ROWS
PLANES, WORDS = 4, -(-SLOTS // 64)  # four bits of each slot, each kept as a plane of so many longs
PARITY = 8  # longs of an odd sketch
NO_ID = (1 << 63) - 1
GOLDEN = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FACTORS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word shingles of a whole text, as 64-bit hashes, with their counts.

    Words are compared in lower case. A text of one to four words is one shingle.
    """
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)  # the same in every process
    size = min(SHINGLE, len(words))
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(GOLDEN) + codes[k:k + len(rolled)]
    rolled = mix(rolled)
    return np.unique(rolled, return_counts=True)


def bag_minhash(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SLOTS arrival times; two bags agree in a slot with a probability equal to their weighted Jaccard similarity.

    The weights of a shingle are cut into the intervals 0-1, 1-2, 2-4, 4-8, ...
    Each interval is a Poisson process of its own length as rate, whose points
    fall on a random slot and a random weight within the interval. A point
    counts if the shingle's weight reaches it. A slot keeps its first arrival.
    All randomness comes from the shingle, the interval and the point's number,
    so equal parts of two bags have equal points. Points are drawn in order of
    arrival, only until none can come before those kept.
    """
    low, high = np.zeros(len(keys)), np.ones(len(keys))
    parts = [(keys, low, high, weights)]
    j = 1
    while (more := weights > (1 << (j - 1))).any():
        parts.append((mix(keys[more] + np.uint64(j)), np.full(more.sum(), float(1 << (j - 1))),
                      np.full(more.sum(), float(1 << j)), weights[more]))
        j += 1
    keys, low, high, weights = (np.concatenate(x) for x in zip(*parts))
    slots = np.full(SLOTS, np.inf)
    time, drawn = np.zeros(len(keys)), 0
    while len(keys):
        n = max(1, math.ceil(SLOTS * 8 / len(keys)))  # mostly enough for all slots at once
        draws = mix(keys[:, None] + np.arange(drawn + 1, drawn + n + 1, dtype=np.uint64) * np.uint64(GOLDEN))
        drawn += n
        gaps = -np.log((draws >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54) / (high - low)[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        draws = mix(draws)
        at = ((draws >> np.uint64(40)) % np.uint64(SLOTS)).astype(np.int64)
        reached = low[:, None] + (draws & np.uint64(0xFFFFFFFF)).astype(float) * 2.0 ** -32 * (high - low)[:, None]
        counts = reached < weights[:, None]
        np.minimum.at(slots, at[counts], times[counts])
        time = times[:, -1]
        open_ = time < slots.max()
        keys, low, high, weights, time = keys[open_], low[open_], high[open_], weights[open_], time[open_]
    return slots


def odd_sketch(elements: np.ndarray) -> list[int]:
    """For each of 64 * PARITY cells, whether an odd number of elements falls there.

    An element that only one of two sets has changes one cell at most, so the
    cells that differ are never more than the elements that do.
    """
    odd = np.bincount(elements % (64 * PARITY), minlength=64 * PARITY) % 2
    return np.packbits(odd.astype(bool)).view(np.int64).tolist()


def describe(text: str | None) -> tuple[int, list[int], list[int], list[int], int, bytes]:
    """A text's node number, band keys, four bits of each slot, odd sketch, size, and its bag as sorted 32-bit hashes."""
    keys, counts = shingles(text)
    if not len(keys):
        return 0, [], [0] * (PLANES * WORDS), [0] * PARITY, 0, b""
    # The k-th occurrence of a shingle is an element of its own: the overlap of bags is one of sets.
    repeated = np.repeat(keys, counts)
    number = np.arange(len(repeated)) - np.repeat(np.cumsum(counts) - counts, counts)
    elements = mix(repeated + number.astype(np.uint64) * np.uint64(GOLDEN))
    node = int(mix(np.array([elements.sum() ^ np.uint64(len(elements))])).view(np.int64)[0])
    slots = mix(bag_minhash(keys, counts).view(np.uint64))
    bands = mix((slots.reshape(BANDS, ROWS) * FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
    planes = np.zeros((PLANES, WORDS * 8), np.uint8)
    planes[:, :SLOTS // 8] = np.packbits((slots >> np.arange(PLANES, dtype=np.uint64)[:, None]) & np.uint64(1) != 0, axis=1)
    bag = np.unique((elements >> np.uint64(32)).astype("<u4"))
    return (node, bands.view(np.int64).tolist(), planes.view(np.int64).ravel().tolist(), odd_sketch(bag), len(bag), bag.tobytes())


def signature(text: Column) -> Column:
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([describe(t) for t in texts], columns=["node", "bands", "bits", "odd", "size", "bag"])

    return F.pandas_udf(sign, "node long, bands array<long>, bits array<long>, odd array<long>, size long, bag binary")(text)


def similarity(a: Column, b: Column) -> Column:
    """The weighted Jaccard similarity of two bags as :func:`describe` packs them."""
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
            common = len(x) + len(y) - len(np.union1d(x, y))
            out.append(common / max(1, len(x) + len(y) - common))
        return pd.Series(out, dtype=float)

    compare.__annotations__ = {"left": pd.Series, "right": pd.Series, "return": pd.Series}
    return F.pandas_udf(compare, "double")(a, b)


def _alike(a: str, b: str, least: int) -> Column:
    """At least ``least`` slots with equal bits: a cheap test before bags are fetched."""
    differ = []
    for word in range(WORDS):
        planes = [F.col(a)[p * WORDS + word].bitwiseXOR(F.col(b)[p * WORDS + word]) for p in range(PLANES)]
        differ.append(F.bit_count(planes[0].bitwiseOR(planes[1]).bitwiseOR(planes[2].bitwiseOR(planes[3]))))
    return SLOTS - sum(differ[1:], differ[0]) >= least


def _may_reach(threshold: float, a: str, b: str) -> Column:
    """False only for bags whose similarity is surely below ``threshold``: their sizes or odd sketches differ too much."""
    most = (F.col(f"{a}.size") + F.col(f"{b}.size")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    differ = [F.bit_count(F.col(f"{a}.odd")[i].bitwiseXOR(F.col(f"{b}.odd")[i])) for i in range(PARITY)]
    return (F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) <= most) & (sum(differ[1:], differ[0]) <= most)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Classes of documents linked by a similarity of at least ``threshold``.

    Returns a row (id, version, class_id, keep) for each document: ``version`` is
    xxhash64 of the text, ``class_id`` the smallest id of its class, ``keep``
    true for the texts of that id. Rows without an id count as one document that
    comes last. Null, empty and blank texts are copies of each other.

    Texts with equal bags are one node from the start. In each band's bucket,
    all nodes are first compared with one of them, chosen at random per bucket:
    the number of pairs grows with the nodes, not their square, and joins large
    groups. Then the few nodes that are not yet joined to the largest group of
    their bucket are compared with everything there outside their own group, so
    that no link a band finds is lost. Pairs whose signatures differ too much
    (three standard deviations), or whose sizes or odd sketches rule the
    similarity out, are left out before bags are compared in full.
    """
    expected = threshold + (1 - threshold) / 16
    least = math.floor(SLOTS * expected - 3 * math.sqrt(SLOTS * expected * (1 - expected)))
    signed = checkpoint(docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("version"), signature(F.col(text_col)).alias("s"))
        .select("id", "version", "s.*"))
    nodes = checkpoint(signed.groupBy("node").agg(F.min("id").alias("id"), F.first(F.struct("bits", "odd", "size")).alias("sketch"),
                                                   F.first("bands").alias("bands")))
    banded = nodes.select(F.explode("bands").alias("bucket"), "node")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = checkpoint(pairs.distinct())
        ends = checkpoint(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "id"), "node"))
        bags = signed.select("node", "id", "bag").join(small_side(ends), ["node", "id"]).dropDuplicates(["node"])
        with_bags = (pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
                     .join(bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b"))
        return checkpoint(with_bags.where(similarity(F.col("bag_a"), F.col("bag_b")) >= threshold).select("a", "b"))

    leaders = checkpoint(banded.groupBy("bucket").agg(
        F.min_by("node", F.xxhash64("node", "bucket")).alias("b"), F.min("node").alias("low"), F.max("node").alias("high"))
        .where("low < high").select(F.col("bucket").alias("k"), "b"))
    # Most buckets hold a single node and end here.
    shared = checkpoint(banded.join(small_side(leaders), F.col("bucket") == F.col("k")).drop("k"))
    links = linked(shared.where("node <> b").select(F.col("node").alias("a"), "b"))
    joined = components(links)

    parted = (shared.join(joined, "node", "left")
              .select("bucket", "node", F.coalesce("component", "node").alias("part")))
    mixed = (parted.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1").select(F.col("bucket").alias("k"), F.col("main.part").alias("main")))
    parted = checkpoint(parted.join(mixed, F.col("bucket") == F.col("k")).drop("k")
                        .join(nodes.select("node", "sketch"), "node"))
    apart = parted.where("part <> main").select(
        F.col("bucket").alias("k"), F.col("node").alias("b"), F.col("sketch").alias("sketch_b"), F.col("part").alias("part_b"))
    rest = linked(parted.join(apart, (F.col("bucket") == F.col("k")) & (F.col("part") != F.col("part_b"))
                              & _may_reach(threshold, "sketch", "sketch_b") & _alike("sketch.bits", "sketch_b.bits", least))
                  .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")))
    joined = components(links.union(rest))

    classes = checkpoint(nodes.join(joined, "node", "left")
                         .select("node", "id", F.coalesce("component", "node").alias("component")))
    first = classes.groupBy("component").agg(F.min(F.struct("id", "node")).alias("first"))
    return (signed.select("id", "version", "node")
            .join(classes.join(first, "component").select("node", "first"), "node")
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "version",
                    F.when(F.col("first.id") != NO_ID, F.col("first.id")).alias("class_id"),
                    ((F.col("id") == F.col("first.id")) & (F.col("node") == F.col("first.node"))).alias("keep")))


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents without near copies: of each class, the row with the smallest id stays."""
    kept = (near_copies(docs, id_col, text_col, threshold).where("keep")
            .select(F.coalesce("id", F.lit(NO_ID)).alias("k1"), F.col("version").alias("k2")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("k1"),
                       F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("k2"))
    # Rows that occur twice are copies too.
    return rows.join(kept, ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"]).select("row.*")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the smallest id among its near copies, and whether it is the one to keep."""
    return near_copies(read_corpus(spark, data_dir)).select(F.col("id").alias("doc_id"), "class_id", "keep")

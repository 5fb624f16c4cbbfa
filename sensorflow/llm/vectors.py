"""Near-duplicate embeddings: cells of spherical k-means, then exact cosines within them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus, text_key
from sensorflow.llm.graph import components

CELL_ROWS = 1000  # a cell holds about so many vectors ...
MAX_CELLS = 4096  # ... or more, once there would be more cells than this
SAMPLE_PER_CELL = 64  # vectors for each cell that the centres are fitted on
BLOCK_ROWS = 4096  # a task compares two blocks of so many vectors
STRIP_ROWS = 512


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack(vectors).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_k_means(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most ``k`` centres of length one for rows of length one.

    Centres within a cosine of 0.9 become one: a tight group of vectors stays in
    one cell, as its members must all be compared anyway.
    """
    centres = rows[:k]
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        size = np.linalg.norm(sums, axis=1)
        centres = sums[size > 1e-9] / size[size > 1e-9, None]
    apart: list[np.ndarray] = []
    for centre in centres:
        if not apart or (np.stack(apart) @ centre).max() < 0.9:
            apart.append(centre)
    return np.stack(apart)


def cells_of(rows: np.ndarray, centres: np.ndarray, least: float) -> list[list[int]]:
    """For each row its cells: first its home, that of the nearest centre, then those it visits.

    A pair of cosine ``least`` is at most sqrt(2 - 2 * least) apart. A row
    therefore visits another cell only if the plane halfway between the two
    centres is no farther than that; of two homes, the lower one is visited. So
    every such pair meets in the home of one of the two.
    """
    near = rows @ centres.T
    home = near.argmax(axis=1)
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    visits = near[np.arange(len(rows)), home][:, None] - near <= reach * gaps[home]
    visits &= np.arange(len(centres)) < home[:, None]
    return [[int(h), *np.flatnonzero(v).tolist()] for h, v in zip(home, visits)]


def connected(linked: np.ndarray, same: bool) -> list[tuple[int, int]]:
    """(member, first member) for the groups that ``linked`` connects; its rows come first, then its columns.

    With ``same``, rows and columns are the same vectors.
    """
    rows, columns = linked.shape
    offset = 0 if same else rows
    seen = np.zeros(offset + columns, bool)
    out = []
    for start in np.flatnonzero(linked.any(axis=1)):
        if seen[start]:
            continue
        seen[start] = True
        edge = np.array([start])
        while len(edge):
            out += [(int(member), int(start)) for member in edge]
            found = np.zeros(len(seen), bool)
            found[offset:] = linked[edge[edge < rows]].any(axis=0)
            if not same:
                found[:rows] = linked[:, edge[edge >= rows] - rows].any(axis=1)
            found &= ~seen
            seen |= found
            edge = np.flatnonzero(found)
    return out


def compare_blocks(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks of a cell (or within one): per vector how many rows it is linked to, and its group."""
    low, high = group["low"].iloc[0], group["high"].iloc[0]
    rows, copies = unit(group["vector"]), group["copies"].to_numpy(float)
    block, guest = group["block"].to_numpy(), group["guest"].to_numpy(bool)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    linked = np.zeros((len(left), len(right)), bool)
    links = np.zeros(len(group))
    for at in range(0, len(left), STRIP_ROWS):
        strip = left[at:at + STRIP_ROWS]
        near = rows[strip] @ rows[right].T >= least
        near &= ~(guest[strip][:, None] & guest[right][None])  # two guests meet at home
        if low == high:
            near[np.arange(len(strip)), at + np.arange(len(strip))] = False
        else:
            links[right] += copies[strip] @ near
        links[strip] += near @ copies[right]
        linked[at:at + STRIP_ROWS] = near
    both = left if low == high else np.concatenate([left, right])
    nodes = group["node"].to_numpy()
    found = connected(linked, low == high)
    member, first = (both[np.array(side, int)] for side in (zip(*found) if found else ((), ())))
    return pd.DataFrame({"node": nodes[member], "first": nodes[first], "links": links[member].astype(np.int64)})


def comparable(vector: Column) -> Column:
    """False for vectors that are null, empty or zero, or hold null, infinite or undefined components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``; no such pair is missed.

    Adds a struct ``near`` to every row: ``n_links`` (other rows linked to it),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own id). A column of that name is replaced,
    others are untouched. Rows without a label, and vectors that
    :func:`comparable` rules out, link with nothing and are kept. Vectors of
    different lengths do not link. Rows may repeat, and may lack an id.

    Equal vectors are compared once, with their number as weight. Each label's
    vectors are split into cells by spherical k-means, fitted on a sample of
    SAMPLE_PER_CELL vectors for each cell; what the sample is changes the work,
    not the result. A large cell is cut into blocks, and each pair of blocks is a
    matrix product of its own, which returns counts and groups instead of pairs.
    """
    if "near" in rows.columns:
        rows = rows.drop("near")
    key = F.concat(F.size(vector_col).cast("string"), F.lit(":"), F.col(label_col).cast("string"))
    keyed = rows.select(F.struct("*").alias("row"), F.when(comparable(F.col(vector_col)), key).alias("part"),
                        *[h.alias(n) for h, n in zip(text_key(F.col(vector_col)), ("h1", "h2"))])
    vectors = checkpoint(
        keyed.where("part is not null").groupBy("part", "h1", "h2")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.col("row")[id_col]).alias("id"), F.first(F.col("row")[vector_col]).alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()))

    target = max(CELL_ROWS, math.ceil(vectors.count() / MAX_CELLS))
    # At most MAX_CELLS labels have more vectors than a cell should hold.
    large = {r["part"]: math.ceil(r["count"] / target) for r in vectors.groupBy("part").count().where(F.col("count") > target).collect()}

    def fit(part: tuple, group: pd.DataFrame) -> pd.DataFrame:
        centres = spherical_k_means(unit(group.sort_values("node")["vector"]), large[part[0]])
        return pd.DataFrame({"part": [part[0]], "width": [centres.shape[1]], "centres": [centres.tobytes()]})

    sample = (vectors.where(F.col("part").isin(list(large)))
              .where(F.pmod(F.xxhash64("h1", "h2"), F.lit(target)) < SAMPLE_PER_CELL).select("part", "node", "vector"))
    fitted = sample.groupBy("part").applyInPandas(fit, "part string, width int, centres binary").collect() if large else []
    shared = rows.sparkSession.sparkContext.broadcast(
        {r["part"]: np.frombuffer(r["centres"]).reshape(-1, r["width"]) for r in fitted})

    @F.pandas_udf("array<int>")
    def assign(parts: pd.Series, values: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(parts), dtype=object)
        for part, at in parts.groupby(parts).groups.items():
            if part in shared.value:
                out[at] = pd.Series(cells_of(unit(values[at]), shared.value[part], least), index=at, dtype=object)
        return out

    members = checkpoint(vectors.select("part", "node", "copies", "vector", F.posexplode(assign("part", "vector")).alias("visit", "cell"))
                         .withColumn("guest", F.col("visit") > 0))
    sizes = members.groupBy("part", "cell").agg(F.expr(f"(count(1) + {BLOCK_ROWS - 1}) div {BLOCK_ROWS}").alias("blocks"))
    blocks = (members.join(sizes, ["part", "cell"])
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("part", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "guest", "node", "copies", "vector"))
    found = checkpoint(blocks.groupBy("part", "cell", "low", "high")
                       .applyInPandas(lambda group: compare_blocks(group, least), "node long, first long, links long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    nodes = checkpoint(vectors.select("part", "h1", "h2", "node", "copies", "id").join(links, "node", "left").join(joined, "node", "left")
                       .withColumn("component", F.coalesce("component", "node")))
    first = nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    known = (nodes.join(first, "component")
             .select("part", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    component = F.when(F.col("part").isNull(), F.col("row")[id_col]).otherwise(F.col("component_id"))
    return keyed.join(known, ["part", "h1", "h2"], "left").select("row.*", F.struct(
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("row")[id_col]).alias("kept")).alias("near"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others it is linked to, the smallest id of its group, and whether it is that one."""
    return (link_vectors(read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
            .select("vec_id", "near.n_links", "near.component_id", "near.kept"))

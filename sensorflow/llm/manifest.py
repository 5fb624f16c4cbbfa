"""A Merkle tree over documents: one digest for the whole table, and a proof for each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus
from sensorflow.llm.lines import UPPER

FAN = 16
DIGEST = 64  # hexadecimal digits of a SHA-256 digest
TOP = "top"  # the tree over the groups' own roots; group keys never have this name


def leaf_digest(*values: Column) -> Column:
    """One digest for several values: each is its length in bytes, a colon and itself, or ``-`` if null.

    The lengths keep values apart, so text cannot move from one to the next unnoticed.
    """
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path as one text, level by level, from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``i``, a row's number within its ``tree`` from 0 in the given order, and ``n``, the tree's size.

    Rows are dealt by ranges of (tree, order), so a large tree is numbered in
    many parts; a part's first number follows from the sizes of those before it.
    """
    parts = checkpoint(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    sizes = (parts.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"))
             .select("tree", "part", (F.sum("size").over(tree.orderBy("part")) - F.col("size")).alias("before"),
                     F.sum("size").over(tree).alias("n")))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (parts.withColumn("place", place).join(sizes, ["tree", "part"])
            .withColumn("i", F.col("before") + F.col("place") - 1).drop("part", "place", "before"))


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The inner nodes of all trees, a table for each level above ``leaves`` (tree, i, n, digest).

    A node holds the digests of its up to 16 children as ``run``. The last node of a tree has n = 1.
    """
    levels, nodes = [], leaves
    while (nodes.agg(F.max("n")).first()[0] or 0) > 1:
        runs = (nodes.where("n > 1").groupBy("tree", "n", F.expr(f"i div {FAN}").alias("above"))
                .agg(F.sort_array(F.collect_list(F.struct("i", "digest"))).alias("run"))
                .select("tree", F.lit(len(levels) + 1).alias("level"), F.col("above").alias("i"),
                        F.expr(f"(n + {FAN - 1}) div {FAN}").alias("n"), F.array_join("run.digest", "").alias("run")))
        nodes = checkpoint(runs.withColumn("digest", F.sha2("run", 256)))
        levels.append(nodes)
    return levels


def _key(tree: Column, level: Column, i: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), i.cast("long").alias("i"))


def _with_parent(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``parent`` (null for the root of everything) and ``slot``, the node's place among its siblings.

    The root of a group's tree (n = 1) goes on in the tree over all groups.
    """
    top = nodes.join(roots.select("tree", F.col("i").alias("top_i"), F.col("n").alias("top_n"),
                                  F.col("digest").alias("subroot")), "tree", "left")
    i = F.when(F.col("n") > 1, F.col("i")).otherwise(F.col("top_i"))
    parent = (F.when(F.col("n") > 1, _key(F.col("tree"), F.col("level") + 1, F.expr(f"i div {FAN}")))
              .when(F.col("top_n") > 1, _key(F.lit(TOP), F.lit(1), F.expr(f"top_i div {FAN}"))))
    return top.withColumns({"parent": parent, "slot": (i % FAN).cast("int")}).drop("top_i", "top_n")


def _step(run: Column, slot: Column) -> Column:
    """The siblings before and after a node, cut from its parent's run."""
    return F.struct(F.substring(run, F.lit(1), slot * DIGEST).alias("before"),
                    F.substring(run, (slot + 1) * DIGEST + 1, F.lit(FAN * DIGEST)).alias("after"))


def add_proofs(rows: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Build a Merkle tree over the digests in ``leaf_col`` and give every row its proof.

    Adds a struct ``proof`` with ``subroot`` (the root of the row's group),
    ``root`` (of everything) and ``path``: for each level up to the root, the
    sibling digests before and after. A column of that name is replaced, other
    columns are untouched; keep them few, as they travel along.

    Within a group, rows ascend by id (null first, equal ids by digest); groups
    ascend by name in byte order (null first). Every 16 consecutive digests
    become one until a single one is left. A row alone in its group is the
    group's root. An empty table gives an empty result.

    Paths are found by pointer jumping: each inner node holds its siblings up to
    some ancestor and, in each round, appends those its ancestor holds. The
    distance doubles, so ten levels take four rounds. Rows join last: their
    parents, a sixteenth as many, have reached the root by then.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = checkpoint(rows.select(F.struct("*").dropFields("proof").alias("row") if "proof" in rows.columns
                                    else F.struct("*").alias("row"),
                                    tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest")))
    leaves = checkpoint(number_rows(leaves, ["id", "digest"]).withColumn("level", F.lit(0)))
    levels = grow(leaves.select("tree", "i", "n", "digest"))
    own = leaves.select("tree", "n", "digest")
    for level in levels:
        own = own.union(level.select("tree", "n", "digest"))
    roots = checkpoint(number_rows(own.where("n = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "digest"),
                                   ["group"]))
    top_levels = grow(roots)
    root = (top_levels[-1] if top_levels else roots).select("digest").first()
    roots = roots.drop("tree").withColumnRenamed("group", "tree")

    inner = None
    for level in levels + top_levels:
        inner = level if inner is None else inner.union(level)
    if inner is None:  # at most one row in all
        steps = F.array().cast("array<struct<before:string,after:string>>")
        return leaves.select("row.*", F.struct(F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                                               steps.alias("path")).alias("proof"))
    inner = inner.withColumn("key", _key(F.col("tree"), F.col("level"), F.col("i")))
    runs = inner.select(F.col("key").alias("parent"), F.col("run").alias("parent_run"))
    paths = checkpoint(_with_parent(inner, roots).join(runs, "parent", "left").select(
        "key", "run", F.col("parent").alias("up"),
        F.when(F.col("parent").isNotNull(), F.array(_step(F.col("parent_run"), F.col("slot"))))
        .otherwise(F.array()).alias("path")))
    while not paths.where("up is not null").isEmpty():
        ahead = paths.select(F.col("key").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        paths = checkpoint(paths.join(ahead, "up", "left").select(
            "key", "run", F.col("next").alias("up"),
            F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more")).alias("path")))

    above = paths.select(F.col("key").alias("parent"), "run", "path")
    return _with_parent(leaves, roots).join(above, "parent", "left").select("row.*", F.struct(
        "subroot", F.lit(root[0]).alias("root"),
        F.concat(F.array(_step(F.col("run"), F.col("slot"))), "path").alias("path")).alias("proof"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether the root still follows after some texts were altered.

    Texts of ids whose CRC-32 is a multiple of 5 are put in lower case (A-Z
    only), as a stand-in for damage; a proof must then lead to another root.
    """
    docs = read_corpus(spark, data_dir)
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                     F.translate("text", UPPER, UPPER.lower())).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", leaf_digest(*others, F.col("text")).alias("leaf"),
                       leaf_digest(*others, altered).alias("found"))
    proven = add_proofs(rows).withColumn("folded_root", fold(F.col("found"), F.col("proof.path")))
    return proven.select("doc_id", "leaf", "proof.subroot", "proof.root",
                         F.sha2(siblings(F.col("proof.path")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("proof.root")).alias("verified"))

"""Line deduplication: a line that many documents share stays in one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import WHITE_SPACE, read_corpus, text_key

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_ID = (1 << 63) - 1


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the smallest id with it.

    Adds to every row a struct ``lines`` with ``n_lines``, ``n_dropped`` and
    ``kept``, the remaining lines joined by line feeds. Keys shorter than
    ``min_chars`` code points always stay, and so do all copies of a line
    within the document that keeps it. A null or empty text is one empty line.
    A column of that name is replaced.
    Rows with the same id count as one document; rows without an id count as one
    document that comes last. The ids are integers. Other columns are untouched.
    Lines are compared without white space at both ends and with A-Z in lower case.

    Lines travel as 128-bit hashes. Counting them combines within each task
    first. The counted keys are then joined back on half of the hash only, so
    both sides are shuffled for the join and Spark can split the partition of a
    line that a large share of the documents has.
    """
    doc_id, text = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), F.coalesce(F.col(text_col), F.lit(""))
    keys = (docs.select(doc_id.alias("id"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("all"))
            .select("id", "version", F.posexplode_outer("all").alias("pos", "line"))
            .select("id", "version", "pos", F.btrim("line", F.lit(WHITE_SPACE)).alias("line"))
            .where(F.length("line") >= min_chars)
            .select("id", "version", "pos", F.translate("line", UPPER, UPPER.lower()).alias("key"))
            .select("id", "version", "pos", *[h.alias(n) for h, n in zip(text_key(F.col("key")), ("h1", "h2"))]))
    if min_docs == 2:
        shared = (keys.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                  .where("first_id < last_id"))
    else:
        shared = (keys.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
                  .groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.count("one").alias("docs"))
                  .where(F.col("docs") >= min_docs))
    shared = shared.select(F.col("h1").alias("k1"), F.col("h2").alias("k2"), "first_id")
    dropped = (keys.join(shared, (F.col("h1") == F.col("k1")) & (F.col("h2").bitwiseXOR(F.col("k2")) == 0)
                         & (F.col("id") > F.col("first_id")))
               .groupBy(F.col("id").alias("drop_id"), F.col("version").alias("drop_version"))
               .agg(F.sort_array(F.collect_set("pos")).alias("at")))

    joined = (docs.select(F.struct("*").alias("row"), doc_id.alias("id"), F.xxhash64(text).alias("version"))
              .join(dropped, (F.col("id") == F.col("drop_id")) & (F.col("version") == F.col("drop_version")), "left")
              .select("row", "at", F.coalesce(F.col("row")[text_col], F.lit("")).alias("text"))
              .select(F.col("row").dropFields("lines").alias("row"), "at", "text", F.split("text", "\n").alias("all")))
    # The lines between two dropped ones stay as one slice.
    start = lambda k: F.when(k == 0, 0).otherwise(F.get("at", k - 1) + 1)
    stop = lambda k: F.when(k == F.size("at"), F.size("all")).otherwise(F.get("at", k))
    rest = F.flatten(F.transform(F.sequence(F.lit(0), F.size("at")),
                                 lambda k: F.slice("all", start(k) + 1, stop(k) - start(k))))
    return joined.select("row.*", F.struct(
        F.size("all").cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("at").isNotNull(), F.size("at")), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("at").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("kept"),
    ).alias("lines"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of the rest."""
    return (drop_shared_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
            .select("doc_id", "lines.n_lines", "lines.n_dropped",
                    F.sha2(F.col("lines.kept").cast("binary"), 256).alias("kept_sha256")))

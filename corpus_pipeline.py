"""From raw documents to token ids: the corpus operators as stages, each written before the next one reads it."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import read_corpus
from sensorflow.llm.copies import keep_one_copy
from sensorflow.llm.decontaminate import find_passages
from sensorflow.llm.lines import drop_shared_lines
from sensorflow.llm.quality import screen
from sensorflow.llm.tokens import add_tokens, read_ranks
from sensorflow.session import new_run_dir


def packed(docs: DataFrame, *names: str) -> DataFrame:
    """Every document as one column ``row``, besides those that a stage reads.

    So nothing that a stage adds can clash with a column of the documents.
    """
    return docs.select(F.struct("*").alias("row"), *names)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it if the documents have such a column."""
    while name.lower() in [c.lower() for c in docs.columns]:
        name += "_"
    return name


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers of their language and source."""
    return screen(packed(docs, "text", "lang", "source")).where("quality.kept").select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; ``n_chars`` follows the text."""
    row = (F.col("row").withField("text", F.col("lines.kept"))
           .withField("n_chars", F.length("lines.kept").cast("long")))
    return drop_shared_lines(packed(docs, "doc_id", "text")).select(row.alias("row")).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_copy(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = find_passages(F.col("text"), read_corpus(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their packed ids (``token_ids``) and how many there are (``n_tokens``)."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = free_name(docs, "token_ids")
    return (add_tokens(docs, ranks, out=ids)
            .withColumn(free_name(docs, "n_tokens"), (F.octet_length(ids) / 4).cast("long")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's result is a Parquet table in a new folder of the cluster's
    shared folder, so a failure costs one stage at most. Columns besides
    ``text`` and ``n_chars`` pass through unchanged, whatever their names.
    """
    docs = read_corpus(spark, sf_dir)
    root = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

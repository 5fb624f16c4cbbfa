"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import ensure_checkpoint_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    A lost executor then costs a read of the files, not the work before them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a checkpointed table for broadcast only if it has at most ``max_rows`` rows.

    A larger one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes: 128 bits that stand for a text in shuffles."""
    return [F.xxhash64(text), F.xxhash64(F.lit(1), text)]

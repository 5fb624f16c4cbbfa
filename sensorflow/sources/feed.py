"""Feed sources: broker records and landing files, projected into the feed schema.

Bronze only needs (msg_id, tenant_id, source_system, source_id, body,
arrival_time); these readers give every source that shape, labelled with the
tenant's configuration, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.bronze import normalise_source
from sensorflow.sources.tables import FEED_SCHEMA

FEED_COLUMNS = [f.split()[0] for f in FEED_SCHEMA.split(", ")]


def _label(df: DataFrame, tenant_id: str, source_system: str, source_id: str | None) -> DataFrame:
    return (df.withColumn("tenant_id", F.lit(tenant_id))
            .withColumn("source_system", normalise_source(F.lit(source_system)))
            .withColumn("source_id", F.lit(source_id).cast("string")))


def broker_message_id(tenant_id: str, source_id: str | None, partition: Column, offset: Column) -> Column:
    """A delivery id from the broker position, which is unique within a tenant's source only."""
    return F.xxhash64(F.lit(tenant_id), F.lit(source_id or ""), partition, offset)


def from_broker_records(records: DataFrame, tenant_id: str, source_id: str | None,
                        source_system: str = "eventhub") -> DataFrame:
    """Broker records (key, value, partition, offset, timestamp) as feed rows.

    Works on the record shape of Spark's broker sources, in batch or streaming.
    """
    out = records.select(
        broker_message_id(tenant_id, source_id, F.col("partition"), F.col("offset")).alias("msg_id"),
        F.col("partition").cast("int").alias("partition_no"),
        F.col("offset").cast("long").alias("offset_no"),
        F.lit(None).cast("string").alias("file_path"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").cast("string").alias("body"),
        F.col("timestamp").alias("arrival_time"))
    return _label(out, tenant_id, source_system, source_id).select(*FEED_COLUMNS)


def read_broker(spark: SparkSession, options: dict[str, str], tenant_id: str,
                source_id: str | None, fmt: str = "kafka") -> DataFrame:
    """Stream a tenant's broker topic as feed rows (needs the broker connector on the classpath)."""
    records = spark.readStream.format(fmt).options(**options).load()
    return from_broker_records(records, tenant_id, source_id)


def landing_lines(files: DataFrame, tenant_id: str, source_id: str | None,
                  source_system: str = "landing") -> DataFrame:
    """JSON-lines landing files (one row per file: path, text, modified) as feed rows.

    Each line is one message; its id comes from the file path and line number,
    so re-reading a file gives the same ids. Arrival time is the file's
    modification time, so a replay lands in the same ingest date.
    """
    parts = F.split(F.col("text"), "\n")
    # A final newline ends the last line; it does not start an empty message.
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = files.select("path", "modified", F.posexplode(parts).alias("line_no", "body"))
    out = lines.select(
        F.xxhash64("path", "line_no").alias("msg_id"),
        F.lit(None).cast("int").alias("partition_no"),
        F.lit(None).cast("long").alias("offset_no"),
        F.col("path").alias("file_path"),
        F.lit(None).cast("string").alias("partition_key"),
        F.regexp_replace("body", "\r$", "").alias("body"),
        F.col("modified").alias("arrival_time"))
    return _label(out, tenant_id, source_system, source_id).select(*FEED_COLUMNS)


def read_landing(spark: SparkSession, path: str, tenant_id: str, source_id: str | None,
                 streaming: bool = False, max_files_per_trigger: int = 100) -> DataFrame:
    """A tenant's landing folder of JSON-lines files as feed rows, in batch or as a stream."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("wholetext", "true")
    if streaming:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"),
        F.col("_metadata.file_modification_time").alias("modified"))
    return landing_lines(files, tenant_id, source_id)

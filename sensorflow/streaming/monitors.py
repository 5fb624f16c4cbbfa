"""Live monitoring streams: per-device one-minute metrics and per-tenant five-minute health.

Both are event-time window aggregations with a watermark: a window is written
once, when the watermark passes it, and its state is dropped. Rows later than
that are ignored. A bounded input ends with :func:`end_input`, which closes all
windows that are still open. The file sink keeps its own log of finished
batches, so a batch that is repeated after a failure appears once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorflow.operators import bronze as B
from sensorflow.operators import silver as S
from sensorflow.sources.layers import SILVER_SCHEMA

DEVICE_MINUTE_KEY = ["tenant_id", "event_type", "device_id", "window_start"]
TENANT_HEALTH_KEY = ["tenant_id", "window_start"]

# The time of the row that ends an input: later than any real one.
END_OF_INPUT = dt.datetime(9999, 1, 1)


def end_input(spark: SparkSession, path: str, schema: str | StructType, ts: str) -> None:
    """Append the row that ends a stream's input folder; ``ts`` is the column the stream's watermark follows.

    Whatever arrives afterwards is late. The row is in no window, and stored
    layers are read without it, as it has no message id.
    """
    end = spark.range(1).select(F.lit(END_OF_INPUT.isoformat(sep=" ")).cast("timestamp").alias(ts))
    columns = spark.createDataFrame([], schema).schema
    end.select(*[F.col(c.name) if c.name == ts else F.lit(None).cast(c.dataType).alias(c.name) for c in columns]
               ).write.mode("append").parquet(path)


def _until_end(stream: DataFrame, ts: str, watermark: str) -> DataFrame:
    """``stream`` with its watermark, which the end row moves past every window, but without that row."""
    return stream.withWatermark(ts, watermark).where(F.col(ts) < F.lit(END_OF_INPUT.isoformat(sep=" ")).cast("timestamp"))


def silver_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stored Silver layer read as a stream, oldest files first."""
    return (spark.readStream.schema(SILVER_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("basePath", path)
            .parquet(path)
            # Not the mark of an emptied partition, which has no times either.
            .where("msg_id is not null or event_time_utc is not null"))


def device_minute(silver: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Per-device one-minute windows of event time: counts, temperature sum and humidity mean."""
    agg = (_until_end(silver, "event_time_utc", watermark)
           .groupBy("tenant_id", "event_type", "device_id",
                    F.window("event_time_utc", "1 minute").alias("w"))
           .agg(F.count(F.lit(1)).alias("event_count"),
                F.sum("temperature_f").alias("sum_temperature_f"),
                F.count("temperature_f").alias("n_temperature_f"),
                F.avg("humidity_pct").alias("avg_humidity_pct")))
    return agg.select("tenant_id", "event_type", "device_id",
                      F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "event_count", "sum_temperature_f", "n_temperature_f", "avg_humidity_pct")


def tenant_health(feed: DataFrame, tenants: DataFrame, registry: DataFrame, rules: S.RuleSet,
                  window: str = "5 minutes", watermark: str = "10 minutes") -> DataFrame:
    """Per tenant and arrival window: messages, rejects at each layer, clean rows, worst latency."""
    classified = B.classify(_until_end(feed, "arrival_time", watermark), tenants, registry)
    v = S.validate(classified, rules)
    bronze_reject = F.col("reason_code").isNotNull()
    clean = ~bronze_reject & (F.size("violations") == 0)
    latency = F.unix_millis("ingest_time_utc") - F.unix_millis("event_time_utc")
    agg = (v.groupBy("tenant_id", F.window("arrival_time", window).alias("w"))
           .agg(F.count(F.lit(1)).alias("messages"),
                F.count_if(bronze_reject).alias("bronze_rejects"),
                F.count_if(~bronze_reject & (F.size("violations") > 0)).alias("silver_rejects"),
                F.count_if(clean).alias("clean"),
                F.max(F.when(clean, latency)).alias("max_latency_ms")))
    return agg.select("tenant_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "messages", "bronze_rejects",
                      "silver_rejects", "clean", "max_latency_ms")


def write_windows(windows: DataFrame, path: str, checkpoint: str,
                  drain: bool = True, trigger_seconds: int = 10) -> StreamingQuery:
    """Write each window to Parquet files in ``path`` once it is closed."""
    writer = (windows.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    if drain:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()

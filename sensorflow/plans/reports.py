"""Operational reports over the layers: counts, rejects, latency, usage and skew.

All of them are aggregations with map-side partial aggregation, so a hot
tenant, device or partition is reduced inside each task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators import bronze as B
from sensorflow.operators import gold as G
from sensorflow.operators import sequences as Q
from sensorflow.operators import silver as S
from sensorflow.plans.layers import DEFAULT_RUN_DATE
from sensorflow.plans.chain import LayerChain
from sensorflow.session import ensure_checkpoint_dir


def _latency_ms():
    return F.unix_millis("ingest_time_utc") - F.unix_millis("event_time_utc")


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den)


def bronze_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per ingest date and tenant, newest date first."""
    bronze = LayerChain(spark, data_dir).bronze()
    return (bronze.groupBy("ingest_date", "tenant_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("ingest_date"), "tenant_id"))


def silver_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per ingest date, tenant and event type, newest date first."""
    silver = LayerChain(spark, data_dir).silver()
    return (silver.groupBy("ingest_date", "tenant_id", "event_type")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("ingest_date"), "tenant_id", "event_type"))


def gold_summary(spark: SparkSession, data_dir: str,
                 run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Row counts and distinct key values of one Gold run's curated and metrics outputs."""
    pipe = LayerChain(spark, data_dir)
    all_curated = pipe.materialized("curated")
    day = all_curated.where(F.col("ingest_date") == F.lit(run_date))
    curated = day.select(
        F.lit("curated").alias("table_name"), "tenant_id", "event_type", "source_id", "ingest_date")
    metrics = (G.metrics(day, pipe.tables.tenant_grains)
               .select(F.lit("metrics").alias("table_name"), "tenant_id", "event_type",
                       "source_id", "ingest_date"))
    # collect_set is bounded here by the number of tenants, types, sources and dates.
    agg = curated.unionByName(metrics).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("tenant_id")).alias("tenant_ids"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"),
        F.array_sort(F.collect_set("source_id")).alias("source_ids"),
        F.array_sort(F.collect_set("ingest_date")).alias("ingest_dates"),
    )
    names = spark.createDataFrame([("curated",), ("metrics",)], "table_name string")
    empty_s = F.array().cast("array<string>")
    return (names.join(agg, "table_name", "left").select(
        "table_name",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("tenant_ids", empty_s).alias("tenant_ids"),
        F.coalesce("event_types", empty_s).alias("event_types"),
        F.coalesce("source_ids", empty_s).alias("source_ids"),
        F.coalesce("ingest_dates", F.array().cast("array<date>")).alias("ingest_dates"),
    ))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per layer, tenant, ingest day and reason; each failed Silver check counts once.

    One pass over the per-message outcomes: a Bronze reject carries its reason
    code, a Silver reject its list of failed checks.
    """
    out = LayerChain(spark, data_dir).outcomes()
    bronze_reject = F.col("outcome") == "bronze_reject"
    reasons = (F.when(bronze_reject, F.array("reason_code"))
               .when(F.col("outcome") == "silver_reject", F.col("violations")))
    layer = F.when(bronze_reject, F.lit("bronze")).otherwise(F.lit("silver"))
    return (out.where(F.col("outcome") != "clean")
            .select(layer.alias("layer"), "tenant_id", "ingest_date",
                    F.explode(reasons).alias("reason"))
            .groupBy("layer", "tenant_id", "ingest_date", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival latency of clean readings per tenant and ingest day, in milliseconds."""
    silver = LayerChain(spark, data_dir).silver()
    lat = _latency_ms()
    return (silver.withColumn("_lat", lat).groupBy("tenant_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_lat").alias("avg_latency_ms"),
        F.max("_lat").alias("max_latency_ms"),
        F.min("_lat").alias("min_latency_ms"),
    ))


def sla_report(spark: SparkSession, data_dir: str, max_reject_rate: float = 0.05,
               max_latency_ms: int = 3_600_000) -> DataFrame:
    """Each tenant-day against reject-rate, latency and row-balance limits.

    All counts come from one pass that classifies every message into its
    layer outcome, followed by a single aggregation.
    """
    out = LayerChain(spark, data_dir).outcomes()
    clean = F.col("outcome") == "clean"
    agg = out.groupBy("tenant_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == "bronze_reject").alias("bronze_rejects"),
        F.count_if(F.col("outcome") == "silver_reject").alias("silver_rejects"),
        F.count_if(clean).alias("clean"),
        F.max(F.when(clean, _latency_ms())).alias("max_latency_ms"),
    )
    rejects = F.col("bronze_rejects") + F.col("silver_rejects")
    return agg.select(
        "tenant_id", "ingest_date", "messages", "bronze_rejects", "silver_rejects", "clean",
        (rejects / F.col("messages")).alias("reject_rate"),
        "max_latency_ms",
        (F.col("messages") == F.col("clean") + rejects).alias("balanced"),
        (rejects / F.col("messages") > F.lit(max_reject_rate)).alias("reject_breach"),
        F.coalesce(F.col("max_latency_ms") > F.lit(max_latency_ms), F.lit(False)).alias("latency_breach"),
    )


def arrival_lag_percentiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and tail latency (seconds) per tenant and ingest day.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy tenant
    is summarised map-side; rank error is about rows / accuracy.
    """
    silver = LayerChain(spark, data_dir).silver()
    lat = (F.unix_micros("ingest_time_utc") - F.unix_micros("event_time_utc")) / F.lit(1e6)
    agg = silver.withColumn("_lat", lat).groupBy("tenant_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_lat", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return agg.select("tenant_id", "ingest_date", "rows",
                      F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"),
                      F.col("_q")[2].alias("p99_s"))


def active_devices_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct active devices per tenant and ingest day.

    Device counts are exact: a two-level aggregation first de-duplicates
    (tenant, day, device) map-side, then counts. This is as cheap to shuffle
    as a sketch here and, unlike HyperLogLog, exact for small tenants.
    """
    bronze = LayerChain(spark, data_dir).bronze()
    per_device = (bronze.groupBy("tenant_id", "ingest_date", "device_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    return per_device.groupBy("tenant_id", "ingest_date").agg(
        F.sum("_n").alias("messages"),
        F.count("device_id").alias("approx_devices"))


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and key skew per broker partition: messages, bytes, keys, busiest key."""
    feed = LayerChain(spark, data_dir).feed.where(F.col("partition_no").isNotNull())
    per_key = feed.groupBy("partition_no", "partition_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("body")).alias("_bytes"))
    keyed = F.col("partition_key").isNotNull()
    # Busiest key: most rows, ties to the smallest key by code point.
    top = F.min(F.when(keyed, F.struct((-F.col("_n")).alias("neg_n"), F.col("partition_key").alias("key"))))
    agg = per_key.groupBy("partition_no").agg(
        F.sum("_n").alias("messages"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).alias("body_bytes"),
        F.count_if(keyed).alias("distinct_keys"),
        top.alias("_top"))
    top_n = F.coalesce(-F.col("_top.neg_n"), F.lit(0))
    return agg.select("partition_no", "messages", "body_bytes", "distinct_keys",
                      F.col("_top.key").alias("top_key"),
                      top_n.alias("top_key_messages"),
                      (top_n / F.col("messages")).alias("top_key_share"))


def tenant_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and rows kept per tenant and arrival day, for charge-back.

    The per-message outcomes are computed once (checkpointed); usage counts
    and the curated events both read them.
    """
    out = LayerChain(spark, data_dir).materialized("outcomes")
    usage = out.groupBy("tenant_id", F.col("ingest_date").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("body_bytes"),
        F.count_if(F.col("outcome") != "bronze_reject").alias("bronze_rows"),
        F.count_if(F.col("outcome") == "clean").alias("clean_rows"))
    silver = out.where(F.col("outcome") == "clean").select(*S.SILVER_COLUMNS)
    curated = (G.curate(silver).groupBy("tenant_id", F.col("ingest_date").alias("usage_date"))
               .agg(F.count(F.lit(1)).alias("curated_events")))
    return (usage.join(curated, ["tenant_id", "usage_date"], "left")
            .withColumn("curated_events", F.coalesce("curated_events", F.lit(0)))
            .select("tenant_id", "usage_date", "messages", "body_bytes", "bronze_rows",
                    "clean_rows", "curated_events"))


def top_talker_devices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each tenant's ``k`` devices with the most accepted messages (a top-k report)."""
    counts = (LayerChain(spark, data_dir).bronze()
              .groupBy("tenant_id", "device_id").agg(F.count(F.lit(1)).alias("messages")))
    top = Q.top_k_per_group(counts, ["tenant_id"],
                            [F.desc("messages"), F.asc("device_id")], k,
                            salt_by="device_id")
    return top.select("tenant_id", F.col("rank").cast("int").alias("rank"), "device_id", "messages")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often accepted events are delivered again, per tenant and first-delivery day."""
    bronze = LayerChain(spark, data_dir).bronze()
    # Level 1: (event, day) collapses a burst of copies map-side.
    per_day = bronze.groupBy("tenant_id", "event_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingest_time_utc").alias("_first"),
        F.max("ingest_time_utc").alias("_last"))
    per_event = per_day.groupBy("tenant_id", "event_id").agg(
        F.min(F.struct("ingest_date", "_n")).alias("_first_day"),
        F.sum("_n").alias("_deliveries"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"))
    delay = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6)
    return per_event.groupBy("tenant_id", F.col("_first_day.ingest_date").alias("first_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("_deliveries").alias("deliveries"),
        F.count_if(F.col("_deliveries") >= 2).alias("redelivered_events"),
        F.sum(F.col("_deliveries") - F.col("_first_day._n")).alias("cross_day_deliveries"),
        F.max(delay).alias("max_delay_s"))


def late_event_share(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Curated events per tenant and ingest day arriving over ``late_after_s`` late, or from the future."""
    cur = LayerChain(spark, data_dir).curated()
    lag_us = F.unix_micros("ingest_time_utc") - F.unix_micros("event_time_utc")
    agg = cur.groupBy("tenant_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > F.lit(late_after_s * 1_000_000)).alias("late_events"),
        F.count_if(F.col("event_time_utc") > F.col("ingest_time_utc")).alias("future_events"))
    return agg.withColumn("late_share", _ratio(F.col("late_events"), F.col("events")))


def version_adoption_daily(spark: SparkSession, data_dir: str,
                           old: str = "temp_humidity.v1", new: str = "temp_humidity.v2") -> DataFrame:
    """Curated events of the old and new payload version per tenant and ingest day."""
    cur = LayerChain(spark, data_dir).curated()
    agg = cur.groupBy("tenant_id", "ingest_date").agg(
        F.count_if(F.col("event_type") == old).alias("v1_events"),
        F.count_if(F.col("event_type") == new).alias("v2_events"))
    return agg.withColumn("v2_share", _ratio(F.col("v2_events"),
                                             F.col("v1_events") + F.col("v2_events")))


def firmware_mix_daily(spark: SparkSession, data_dir: str,
                       event_type: str = "temp_humidity.v2") -> DataFrame:
    """Share of each firmware version among a tenant's readings per ingest day."""
    cur = LayerChain(spark, data_dir).curated().where(F.col("event_type") == event_type)
    agg = cur.groupBy("tenant_id", "ingest_date", "firmware_version").agg(
        F.count(F.lit(1)).alias("events"))
    day = Window.partitionBy("tenant_id", "ingest_date")
    return agg.withColumn("share", F.col("events") / F.sum("events").over(day))


def bucket_date_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly buckets whose events arrived on several ingest dates."""
    cur = LayerChain(spark, data_dir).curated().withColumn(
        "hour_start", F.date_trunc("hour", "event_time_utc"))
    per_date = cur.groupBy("tenant_id", "event_type", "hour_start", "ingest_date").agg(
        F.count(F.lit(1)).alias("_n"))
    agg = per_date.groupBy("tenant_id", "event_type", "hour_start").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.sum("_n").alias("events"),
        F.min("ingest_date").alias("first_date"),
        F.max("ingest_date").alias("last_date"))
    return agg.where(F.col("n_dates") >= 2)


def missing_hour_buckets(spark: SparkSession, data_dir: str,
                         first_hour: dt.datetime = dt.datetime(2026, 3, 2, 0, 0),
                         last_hour: dt.datetime = dt.datetime(2026, 3, 31, 23, 0)) -> DataFrame:
    """Hours in a range with no curated reading, per tenant and event type with any events.

    The hour grid is (tenant, type) pairs times hours in the range, so it is
    bounded by configuration and the range, not by data volume.
    """
    cur = LayerChain(spark, data_dir).materialized("curated")
    seen = (cur.select("tenant_id", "event_type",
                       F.date_trunc("hour", "event_time_utc").alias("hour_start"))
            .distinct())
    pairs = cur.select("tenant_id", "event_type").distinct()
    # Naive datetimes are UTC; the session time zone is pinned to UTC.
    start = F.lit(first_hour.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    end = F.lit(last_hour.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    grid = pairs.select("tenant_id", "event_type",
                        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return grid.join(seen, ["tenant_id", "event_type", "hour_start"], "left_anti")


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# partition_load_report returns, used by the tests as an independent check.
PARTITION_LOAD_REPORT_SQL = """
WITH per_key AS (
    SELECT partition_no, partition_key, COUNT(*) AS n, SUM(strlen(body)) AS bytes
    FROM telemetry_messages WHERE partition_no IS NOT NULL
    GROUP BY partition_no, partition_key
), totals AS (
    SELECT partition_no, SUM(n) AS messages, COALESCE(SUM(bytes), 0) AS body_bytes,
           COUNT(partition_key) AS distinct_keys
    FROM per_key GROUP BY partition_no
), top AS (
    SELECT partition_no, partition_key AS top_key, n AS top_n FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY partition_no ORDER BY n DESC, partition_key) AS r
        FROM per_key WHERE partition_key IS NOT NULL) WHERE r = 1
)
SELECT t.partition_no, t.messages, t.body_bytes, t.distinct_keys, top.top_key,
       COALESCE(top.top_n, 0) AS top_key_messages,
       COALESCE(top.top_n, 0) / t.messages AS top_key_share
FROM totals t LEFT JOIN top USING (partition_no)
"""


def message_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every message: the layer that stopped it and why, or the delivery kept for its event.

    Only events delivered more than once are joined back to their messages, in
    salted parts, so that the copies of one event are never gathered in a task.
    """
    ensure_checkpoint_dir(spark)
    event = ["tenant_id", "event_id"]
    rows = (LayerChain(spark, data_dir).outcomes()
            .select("msg_id", *event, "ingest_time_utc", "outcome", "reason_code", "violations").checkpoint())
    repeated = (rows.where("outcome = 'clean'").groupBy(*event)
                .agg(F.count(F.lit(1)).alias("deliveries"), F.min(F.struct("ingest_time_utc", "msg_id")).alias("first"))
                .where("deliveries > 1").select(*event, F.col("first.msg_id").alias("first_id")))
    traced = rows.withColumn("_salt", B.salt_of("msg_id")).join(B.salted(repeated), [*event, "_salt"], "left")
    clean = F.col("outcome") == "clean"
    kept = F.when(clean, F.coalesce("first_id", "msg_id"))
    return traced.select(
        "msg_id", "tenant_id",
        F.when(F.col("outcome") == "bronze_reject", "BRONZE_REJECTED").when(F.col("outcome") == "silver_reject", "SILVER_REJECTED")
        .when(kept == F.col("msg_id"), "CURATED").otherwise("DUPLICATE").alias("outcome"),
        F.when(F.col("outcome") == "bronze_reject", F.array("reason_code")).when(clean, F.array().cast("array<string>"))
        .otherwise(F.col("violations")).alias("reasons"),
        F.when(F.col("outcome") != "bronze_reject", F.col("event_id")).alias("event_id"), kept.alias("kept_msg_id"))

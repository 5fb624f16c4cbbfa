"""Layer queries: Bronze, Silver and Gold as the platform's jobs produce them.

Every function takes a SparkSession and the folder holding the platform
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import gold as G
from sensorflow.operators import silver as S
from sensorflow.plans.chain import LayerChain, allowed_event_types

# The platform's default "today" for Gold runs over the March 2026 feed.
DEFAULT_RUN_DATE = dt.date(2026, 3, 31)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages wrapped in the common envelope (the Bronze layer)."""
    return LayerChain(spark, data_dir).bronze()


def bronze_dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages Bronze rejects, with reason code and original text."""
    return LayerChain(spark, data_dir).bronze_dead_letters()


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events that pass every check of their type, in one typed table."""
    return LayerChain(spark, data_dir).silver()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events failing at least one check, naming every failed check."""
    return LayerChain(spark, data_dir).silver_dead_letters()


def silver_type_filter_run(spark: SparkSession, data_dir: str,
                           event_type_filter: str | None = "temp_humidity.v1") -> DataFrame:
    """Silver for one chosen event type only; other types are neither validated nor kept.

    A filter that no tenant allows stops the job before anything is read.
    """
    pipe = LayerChain(spark, data_dir)
    allowed = allowed_event_types(pipe.tenants)
    bronze = S.select_event_types(pipe.bronze(), allowed, event_type_filter)
    rules = pipe.rules if event_type_filter is None else S.RuleSet(
        pipe.rules.for_type(event_type_filter))
    silver = S.clean(S.validate(bronze, rules))
    return silver.select("msg_id", "tenant_id", "event_type", "event_id",
                         "event_time_utc", "temperature_f", "humidity_pct")


def gold_curated_refresh(spark: SparkSession, data_dir: str,
                         run_date: dt.date = DEFAULT_RUN_DATE,
                         lookback_days: int = 1) -> DataFrame:
    """Curated events (one per event, first delivery wins) for a daily window."""
    start, end = G.daily_window(run_date, lookback_days)
    return LayerChain(spark, data_dir).curated(start, end)


def gold_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of curated events over all dates, at each tenant's configured grain."""
    return LayerChain(spark, data_dir).metrics()


def tenant_hourly_trend(spark: SparkSession, data_dir: str,
                        tenant_id: str = "coldchain_north") -> DataFrame:
    """One tenant's averages and counts per bucket, merged across dates and sites."""
    return G.tenant_trend(LayerChain(spark, data_dir).metrics(), tenant_id)


def metrics_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metric rows merged into daily rows by summing sums and counts."""
    pipe = LayerChain(spark, data_dir)
    hourly = G.metrics(pipe.curated(), fixed_grain="hour")
    daily = G.rollup_daily(hourly)
    return daily.select("tenant_id", "event_type", "ingest_date", "site_id", "source_id",
                        "day_bucket", "event_count", "avg_temperature_f",
                        "min_temperature_f", "max_temperature_f", "avg_humidity_pct")


def tenant_site_export(spark: SparkSession, data_dir: str,
                       tenant_id: str = "pharma_store_2",
                       site_id: str | None = None) -> DataFrame:
    """One tenant's curated events (optionally one site) for delivery to that tenant.

    The tenant filter is applied to the feed itself, so only that tenant's
    messages are parsed; with a stored layer it becomes a partition filter.
    """
    pipe = LayerChain(spark, data_dir)
    scoped = LayerChain(spark, data_dir,
                      feed=pipe.feed.where(F.col("tenant_id") == tenant_id),
                      rules=pipe.rules)
    out = G.scope_tenant(scoped.curated(), tenant_id, site_id)
    return out.select("tenant_id", "site_id", "event_id", "event_type", "ingest_date",
                      "device_id", "event_time_utc", "temperature_f", "humidity_pct")


def tenant_windows(tenants: DataFrame, today: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Each tenant's Gold date window from its own configuration.

    Daily mode covers run_date minus lookback_days-1 days through run_date (a
    null run_date means ``today``, a null lookback means 1); range mode covers
    start_date through end_date. A range that ends before it starts is empty.
    """
    run_date = F.coalesce(F.col("run_date"), F.lit(today))
    lookback = F.coalesce(F.col("lookback_days"), F.lit(1))
    daily = F.col("gold_mode") == "daily"
    return tenants.select(
        "tenant_id", "curated_enabled", "metrics_enabled",
        F.when(daily, F.date_sub(run_date, lookback - 1))
         .otherwise(F.col("start_date")).alias("window_start"),
        F.when(daily, run_date).otherwise(F.col("end_date")).alias("window_end"),
    )


def _in_tenant_window(df: DataFrame, windows: DataFrame, flag: str) -> DataFrame:
    w = F.broadcast(windows.where(F.col(flag)).select("tenant_id", "window_start", "window_end"))
    return (df.join(w, "tenant_id")
            .where(F.col("ingest_date").between(F.col("window_start"), F.col("window_end")))
            .drop("window_start", "window_end"))


def config_window_curated(spark: SparkSession, data_dir: str,
                          today: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Curated events for every curated-enabled tenant within its configured window."""
    pipe = LayerChain(spark, data_dir)
    out = _in_tenant_window(pipe.curated(), tenant_windows(pipe.tenants, today), "curated_enabled")
    return out.select("tenant_id", "event_id", "event_type", "ingest_date", "device_id",
                      "event_time_utc", "temperature_f", "humidity_pct")


def windowed_metrics(spark: SparkSession, data_dir: str,
                     today: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Gold metrics within each metrics-enabled tenant's configured window."""
    pipe = LayerChain(spark, data_dir)
    out = _in_tenant_window(pipe.metrics(), tenant_windows(pipe.tenants, today), "metrics_enabled")
    return out.select(*G.METRIC_COLUMNS[:12])


def celsius_and_battery_columns() -> dict[str, dict[str, "F.Column"]]:
    """Example per-type derived columns: Celsius for both versions, a low-battery flag for v2."""
    celsius = (F.col("temperature_f") - F.lit(32)) * F.lit(5) / F.lit(9)
    return {
        "temp_humidity.v1": {"temperature_c": celsius},
        "temp_humidity.v2": {"temperature_c": celsius,
                             "battery_low": F.col("battery_pct") < F.lit(20)},
    }


def derived_column_enrichment(spark: SparkSession, data_dir: str,
                              derived: dict | None = None) -> DataFrame:
    """Silver rows with caller-defined derived columns added per event type."""
    silver = LayerChain(spark, data_dir).silver()
    out = S.enrich(silver, derived if derived is not None else celsius_and_battery_columns())
    return out.select("msg_id", "event_type", "temperature_f", "temperature_c",
                      F.col("battery_low").cast("boolean").alias("battery_low"))

"""Gold: curated events (one row per event) and time-bucketed metrics.

Deduplication keeps, per (tenant_id, event_id), the delivery with the earliest
``ingest_time_utc`` (ties to the smallest ``msg_id``). It is written as a
``groupBy`` with a ``min`` over a struct ordered by those two fields, so Spark
pre-aggregates on the map side: a burst of copies of one event collapses in
each task before the shuffle instead of landing whole in one task.

Metrics store sums and non-null counts next to averages so that any rollup
(hour to day, several ingest dates, several sites) merges sums and counts and
never averages averages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURATED_COLUMNS = [
    "tenant_id", "event_id", "event_type", "ingest_date", "site_id", "source_id",
    "device_id", "event_time_utc", "ingest_time_utc", "temperature_f",
    "humidity_pct", "battery_pct", "firmware_version", "sensor", "serial_number",
]

METRIC_KEY = ["tenant_id", "event_type", "ingest_date", "site_id", "source_id",
              "grain", "event_time_bucket"]

METRIC_COLUMNS = METRIC_KEY + [
    "event_count", "avg_temperature_f", "min_temperature_f", "max_temperature_f",
    "avg_humidity_pct", "sum_temperature_f", "n_temperature_f",
    "sum_humidity_pct", "n_humidity_pct",
]

DEFAULT_GRAIN = "hour"
SUPPORTED_GRAINS = ("minute", "hour", "day", "week", "month")


def first_deliveries(df: DataFrame, keys=("tenant_id", "event_id"),
                     order=("ingest_time_utc", "msg_id")) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (nulls last)."""
    others = [c for c in df.columns if c not in keys and c not in order]
    # Nulls in the ordering fields must lose, so order by (is_null, value).
    order_fields = []
    for c in order:
        order_fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    best = F.min(F.struct(*order_fields, *[F.col(c) for c in others])).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + others]) \
        .select(*df.columns)


def curate(silver: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Curated events whose first delivery's ingest_date lies in [start, end].

    The choice of delivery is judged over all Silver rows. With a window, only
    the window's partitions are read in full; earlier history contributes just
    its (tenant_id, event_id) keys, so an event first delivered before the
    window is left out without scanning wide columns of older partitions.
    Later partitions cannot hold an earlier delivery and are not read.
    """
    if start is None and end is None:
        return first_deliveries(silver).select(*CURATED_COLUMNS)
    in_window = silver
    if start is not None:
        in_window = in_window.where(F.col("ingest_date") >= F.lit(start))
    if end is not None:
        in_window = in_window.where(F.col("ingest_date") <= F.lit(end))
    if start is not None:
        earlier = (silver.where(F.col("ingest_date") < F.lit(start))
                   .select("tenant_id", "event_id").distinct())
        in_window = in_window.join(earlier, ["tenant_id", "event_id"], "left_anti")
    return first_deliveries(in_window).select(*CURATED_COLUMNS)


def daily_window(run_date: dt.date, lookback_days: int = 1) -> tuple[dt.date, dt.date]:
    """The last ``lookback_days`` days up to and including ``run_date``."""
    if lookback_days < 1:
        raise ValueError("lookback_days must be at least 1")
    return run_date - dt.timedelta(days=lookback_days - 1), run_date


def in_dates(df: DataFrame, start: dt.date, end: dt.date, column: str = "ingest_date") -> DataFrame:
    """Rows whose date column lies in [start, end] (a partition filter on layers)."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def bucket(grain: Column, ts: Column) -> Column:
    """``ts`` truncated in UTC to the row's grain."""
    out = None
    for g in SUPPORTED_GRAINS:
        trunc = F.date_trunc(g, ts)
        out = F.when(grain == g, trunc) if out is None else out.when(grain == g, trunc)
    return out


def grains_for(curated: DataFrame, grains: DataFrame | None) -> DataFrame:
    """Attach each row's metric grain: the tenant_grains value, else hourly.

    tenant_grains is a config table (one row per tenant and type, copies
    allowed), so it is de-duplicated and broadcast.
    """
    if grains is None:
        return curated.withColumn("grain", F.lit(DEFAULT_GRAIN))
    g = grains.groupBy("tenant_id", "event_type").agg(F.min("grain").alias("grain"))
    return (curated.join(F.broadcast(g), ["tenant_id", "event_type"], "left")
            .withColumn("grain", F.coalesce("grain", F.lit(DEFAULT_GRAIN))))


def _avg(sum_col: str, n_col: str) -> Column:
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


def metrics(curated: DataFrame, grains: DataFrame | None = None,
            fixed_grain: str | None = None) -> DataFrame:
    """Metrics per (tenant, type, ingest_date, site, source, grain, bucket).

    Null key values form their own group. ``fixed_grain`` overrides the
    configured grain for every row (used to compute a pure hourly table).
    """
    if fixed_grain is not None:
        with_grain = curated.withColumn("grain", F.lit(fixed_grain))
    else:
        with_grain = grains_for(curated, grains)
    bucketed = with_grain.withColumn("event_time_bucket",
                                     bucket(F.col("grain"), F.col("event_time_utc")))
    agg = bucketed.groupBy(*METRIC_KEY).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("temperature_f").alias("sum_temperature_f"),
        F.count("temperature_f").alias("n_temperature_f"),
        F.min("temperature_f").alias("min_temperature_f"),
        F.max("temperature_f").alias("max_temperature_f"),
        F.sum("humidity_pct").alias("sum_humidity_pct"),
        F.count("humidity_pct").alias("n_humidity_pct"),
    )
    return agg.select(
        *METRIC_KEY, "event_count",
        _avg("sum_temperature_f", "n_temperature_f").alias("avg_temperature_f"),
        "min_temperature_f", "max_temperature_f",
        _avg("sum_humidity_pct", "n_humidity_pct").alias("avg_humidity_pct"),
        "sum_temperature_f", "n_temperature_f", "sum_humidity_pct", "n_humidity_pct",
    )


def merge_metrics(metric_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge stored metric rows onto coarser ``keys`` by summing sums and counts."""
    agg = metric_rows.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        F.sum("sum_temperature_f").alias("sum_temperature_f"),
        F.sum("n_temperature_f").alias("n_temperature_f"),
        F.min("min_temperature_f").alias("min_temperature_f"),
        F.max("max_temperature_f").alias("max_temperature_f"),
        F.sum("sum_humidity_pct").alias("sum_humidity_pct"),
        F.sum("n_humidity_pct").alias("n_humidity_pct"),
    )
    return agg.select(
        *keys, "event_count",
        _avg("sum_temperature_f", "n_temperature_f").alias("avg_temperature_f"),
        "min_temperature_f", "max_temperature_f",
        _avg("sum_humidity_pct", "n_humidity_pct").alias("avg_humidity_pct"),
        "sum_temperature_f", "n_temperature_f", "sum_humidity_pct", "n_humidity_pct",
    )


def rollup_daily(hourly: DataFrame) -> DataFrame:
    """Daily rows from hourly rows, per tenant, type, ingest date, site and source."""
    keys = ["tenant_id", "event_type", "ingest_date", "site_id", "source_id", "day_bucket"]
    with_day = hourly.withColumn("day_bucket", F.date_trunc("day", "event_time_bucket"))
    return merge_metrics(with_day, keys)


def tenant_trend(metric_rows: DataFrame, tenant_id: str) -> DataFrame:
    """One tenant's averages and counts per (event_type, bucket), in bucket order."""
    merged = merge_metrics(metric_rows.where(F.col("tenant_id") == tenant_id),
                           ["event_type", "event_time_bucket"])
    return (merged.select("event_type", "event_time_bucket", "avg_temperature_f",
                          "avg_humidity_pct", "event_count")
            .orderBy("event_time_bucket", "event_type"))


def scope_tenant(df: DataFrame, tenant_id: str, site_id: str | None = None) -> DataFrame:
    """Restrict any layer to one tenant and, optionally, one site (partition-pruned)."""
    out = df.where(F.col("tenant_id") == tenant_id)
    if site_id is not None:
        out = out.where(F.col("site_id") == site_id)
    return out


def curate_windows(silver: DataFrame, windows: DataFrame) -> DataFrame:
    """Curated events for each tenant's own [window_start, window_end] of ingest dates.

    ``windows`` has one row per tenant (tenant_id, window_start, window_end);
    its size is the number of tenants, so it is broadcast. As in ``curate``,
    history before a tenant's window contributes only its event keys.
    """
    w = F.broadcast(windows.select("tenant_id", "window_start", "window_end"))
    tagged = silver.join(w, "tenant_id")
    in_window = tagged.where(F.col("ingest_date").between(F.col("window_start"), F.col("window_end")))
    earlier = (tagged.where(F.col("ingest_date") < F.col("window_start"))
               .select("tenant_id", "event_id").distinct())
    chosen = in_window.drop("window_start", "window_end").join(earlier, ["tenant_id", "event_id"],
                                                              "left_anti")
    return first_deliveries(chosen.select(*silver.columns)).select(*CURATED_COLUMNS)

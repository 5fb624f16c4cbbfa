"""Device analytics over curated events: current state, silence, outages, excursions.

Per-device sequences use the chunked operators in ``operators.sequences`` so
that a gateway sending a large share of the feed is processed day by day in
parallel, with exact results across day boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators import sequences as Q
from sensorflow.plans.chain import LayerChain
from sensorflow.session import ensure_checkpoint_dir

DEVICE = ["tenant_id", "device_id"]


def latest_per_device(events: DataFrame, value_cols: list[str]) -> DataFrame:
    """Each device's latest event and its event count.

    Latest is the largest event_time_utc, ties to the larger ingest_time_utc,
    then the smaller event_id. Written as a ``min`` over a struct so Spark
    aggregates partially in every task.
    """
    order = F.struct(
        (-F.unix_micros("event_time_utc")).alias("k1"),
        (-F.unix_micros("ingest_time_utc")).alias("k2"),
        F.col("event_id").alias("k3"),
        *[F.col(c).alias(c) for c in ["event_time_utc"] + value_cols])
    agg = events.groupBy(*DEVICE).agg(F.min(order).alias("_l"), F.count(F.lit(1)).alias("readings"))
    return agg.select(*DEVICE, F.col("_l.k3").alias("event_id"),
                      *[F.col(f"_l.{c}").alias(c) for c in ["event_time_utc"] + value_cols],
                      "readings")


def device_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table: each device's latest curated reading and reading count."""
    cur = LayerChain(spark, data_dir).curated()
    values = ["event_type", "temperature_f", "humidity_pct", "battery_pct", "firmware_version"]
    last = latest_per_device(cur, values)
    return last.select("tenant_id", "device_id", "event_type", "event_id",
                       F.col("event_time_utc").alias("last_event_time"), "temperature_f",
                       "humidity_pct", "battery_pct", "firmware_version", "readings")


def silent_devices(spark: SparkSession, data_dir: str,
                   as_of: dt.datetime = dt.datetime(2026, 4, 1, 0, 0, 0),
                   silence_hours: int = 24) -> DataFrame:
    """Registered devices with no curated reading in the ``silence_hours`` before ``as_of``."""
    pipe = LayerChain(spark, data_dir)
    as_of_ts = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    registered = pipe.registry.groupBy(*DEVICE).agg(F.min("event_type").alias("event_type"))
    last = pipe.curated().groupBy(*DEVICE).agg(F.max("event_time_utc").alias("last_event_time"))
    cutoff_us = F.unix_micros(as_of_ts) - F.lit(silence_hours * 3_600_000_000)
    joined = registered.join(last, DEVICE, "left")
    silent = joined.where(F.col("last_event_time").isNull()
                          | (F.unix_micros("last_event_time") < cutoff_us))
    hours = F.floor((F.unix_micros(as_of_ts) - F.unix_micros("last_event_time"))
                    / F.lit(3_600_000_000)).cast("long")
    return silent.select(*DEVICE, "event_type", "last_event_time", hours.alias("hours_silent"))


def low_battery_devices(spark: SparkSession, data_dir: str, threshold: float = 20.0,
                        event_type: str = "temp_humidity.v2") -> DataFrame:
    """Devices whose latest reported battery level is below ``threshold``."""
    cur = (LayerChain(spark, data_dir).curated()
           .where((F.col("event_type") == event_type) & F.col("battery_pct").isNotNull()))
    last = latest_per_device(cur, ["battery_pct"])
    return (last.where(F.col("battery_pct") < F.lit(threshold))
            .select(*DEVICE, "battery_pct", "event_time_utc"))


def device_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC event day: count, temperature range and mean, humidity mean, first/last time."""
    cur = LayerChain(spark, data_dir).curated()
    return cur.groupBy(*DEVICE, F.to_date("event_time_utc").alias("event_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature_f").alias("min_temperature_f"),
        F.max("temperature_f").alias("max_temperature_f"),
        F.avg("temperature_f").alias("avg_temperature_f"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
        F.min("event_time_utc").alias("first_time"),
        F.max("event_time_utc").alias("last_time"))


def device_outage_gaps(spark: SparkSession, data_dir: str, min_gap_minutes: float = 30) -> DataFrame:
    """Gaps longer than ``min_gap_minutes`` between a device's consecutive readings."""
    cur = LayerChain(spark, data_dir).materialized("curated")
    pairs = Q.consecutive_pairs(cur, DEVICE, "event_time_utc", "event_id", [])
    gap_min = (F.unix_micros("next_event_time_utc") - F.unix_micros("prev_event_time_utc")) / F.lit(60e6)
    return (pairs.withColumn("gap_minutes", gap_min)
            .where(F.col("gap_minutes") > F.lit(min_gap_minutes))
            .select(*DEVICE, F.col("prev_event_time_utc").alias("gap_start"),
                    F.col("next_event_time_utc").alias("gap_end"), "gap_minutes"))


def excursion_episodes(curated: DataFrame, measure: str, low: float, high: float) -> DataFrame:
    """Maximal runs of consecutive readings with ``measure`` outside [low, high], per device.

    Readings with a null measure are left out before ordering. Gaps and
    islands: within a device, consecutive out-of-band readings share
    ``position - running count of out-of-band readings``.
    """
    cur = curated.where(F.col(measure).isNotNull())
    outside = ~F.col(measure).between(F.lit(low), F.lit(high))
    pos = Q.running_positions(cur.select(*DEVICE, "event_time_utc", "event_id", measure),
                              DEVICE, "event_time_utc", "event_id", outside)
    runs = (pos.where(~F.col(measure).between(F.lit(low), F.lit(high)))
            .withColumn("_island", F.col("_pos") - F.col("_flag_cum")))
    agg = runs.groupBy(*DEVICE, "_island").agg(
        F.min(F.struct("event_time_utc", "event_id")).alias("_start"),
        F.max(F.struct("event_time_utc", "event_id")).alias("_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min(measure).alias(f"min_{measure}"),
        F.max(measure).alias(f"max_{measure}"))
    return agg.select(*DEVICE, F.col("_start.event_id").alias("start_event_id"),
                      F.col("_start.event_time_utc").alias("start_time"),
                      F.col("_end.event_time_utc").alias("end_time"),
                      "readings", f"min_{measure}", f"max_{measure}")


def temperature_excursion_episodes(
        spark: SparkSession, data_dir: str,
        tenants: tuple[str, ...] = ("coldchain_north", "pharma_store_2"),
        low: float = 35.6, high: float = 46.4) -> DataFrame:
    """Cold-chain excursions: maximal runs of readings outside the [low, high] °F band."""
    cur = LayerChain(spark, data_dir).materialized("curated").where(F.col("tenant_id").isin(list(tenants)))
    return excursion_episodes(cur, "temperature_f", low, high)


def humidity_excursion_episodes(spark: SparkSession, data_dir: str,
                                low: float = 30.0, high: float = 60.0) -> DataFrame:
    """Storage-climate excursions: maximal runs of readings outside a relative-humidity band.

    Every tenant's devices are checked; archives, museums and seed banks keep
    humidity within a band as strictly as cold chains keep temperature.
    """
    cur = LayerChain(spark, data_dir).materialized("curated")
    return excursion_episodes(cur, "humidity_pct", low, high)


def device_quarantine_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: accepted events, how many failed validation, and the most frequent failed check.

    A device whose readings keep failing the same check usually has a faulty
    sensor or firmware. One pass over the validated Bronze rows; the busiest
    check is picked from per-(device, check) counts, ties to the smaller name.
    """
    v = LayerChain(spark, data_dir).validated()
    per_device = v.groupBy("tenant_id", "device_id", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.size("violations") > 0).alias("quarantined"))
    per_check = (v.where(F.size("violations") > 0)
                 .select("tenant_id", "device_id", "event_type", F.explode("violations").alias("check"))
                 .groupBy("tenant_id", "device_id", "event_type", "check")
                 .agg(F.count(F.lit(1)).alias("_n")))
    top = per_check.groupBy("tenant_id", "device_id", "event_type").agg(
        F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col("check").alias("check"))).alias("_top"))
    return (per_device.join(top, ["tenant_id", "device_id", "event_type"], "left")
            .select("tenant_id", "device_id", "event_type", "events", "quarantined",
                    (F.col("quarantined") / F.col("events")).alias("quarantine_rate"),
                    F.col("_top.check").alias("top_failed_check"),
                    F.coalesce(-F.col("_top.neg_n"), F.lit(0)).alias("top_failed_check_events")))


def rolling_24h_temperature(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Every curated reading with its device's trailing-window mean temperature and count."""
    cur = LayerChain(spark, data_dir).materialized("curated")
    out = Q.trailing_window(cur, DEVICE, "event_time_utc", hours * 3600, "temperature_f",
                            key=["event_id"])
    return out.select("tenant_id", "event_id", "device_id", "event_time_utc", "temperature_f",
                      F.col("_n").alias("n_24h"),
                      F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_24h"))


def temperature_outliers(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from their device-day mean."""
    cur = (LayerChain(spark, data_dir).materialized("curated").where(F.col("temperature_f").isNotNull())
           .withColumn("_day", F.to_date("event_time_utc")))
    stats = cur.groupBy(*DEVICE, "_day").agg(F.avg("temperature_f").alias("day_mean"),
                                             F.stddev_pop("temperature_f").alias("day_sd"))
    joined = cur.join(stats, [*DEVICE, "_day"])
    z = F.try_divide(F.col("temperature_f") - F.col("day_mean"), F.col("day_sd"))
    return (joined.where(F.col("day_sd") > 0).withColumn("z", z)
            .where(F.abs(F.col("z")) > F.lit(z_limit))
            .select("tenant_id", "event_id", "device_id", "event_time_utc", "temperature_f",
                    "day_mean", "day_sd", "z"))


def device_hourly_series(spark: SparkSession, data_dir: str, first_hour: dt.datetime = dt.datetime(2026, 3, 2),
                         last_hour: dt.datetime = dt.datetime(2026, 3, 31, 23)) -> DataFrame:
    """Every device's mean temperature for each hour of a range, the last known one carried through empty hours.

    Readings are averaged per hour first. What meets per device afterwards is a
    row for each hour of the range and one for all hours before it, however many
    readings the device has sent.
    """
    ensure_checkpoint_dir(spark)
    hours = (LayerChain(spark, data_dir).curated().groupBy(*DEVICE, F.date_trunc("hour", "event_time_utc").alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("event_count"), F.avg("temperature_f").alias("avg_temperature_f")).checkpoint())
    first, last = (F.lit(t.isoformat(sep=" ")).cast("timestamp") for t in (first_hour, last_hour))
    before = (hours.where((F.col("hour_start") < first) & F.col("avg_temperature_f").isNotNull())
              .groupBy(*DEVICE).agg(F.max_by("avg_temperature_f", "hour_start").alias("earlier")))
    grid = (hours.select(*DEVICE).distinct().join(before, DEVICE, "left")
            .withColumn("hour_start", F.explode(F.sequence(first, last, F.expr("interval 1 hour")))))
    so_far = Window.partitionBy(*DEVICE).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(hours, [*DEVICE, "hour_start"], "left").select(
        *DEVICE, "hour_start", F.coalesce("event_count", F.lit(0)).alias("event_count"), "avg_temperature_f",
        F.coalesce(F.last("avg_temperature_f", ignorenulls=True).over(so_far), F.col("earlier")).alias("filled_temperature_f"))


def _days(ts: str) -> Column:
    """A time in days; counted from a recent date, which keeps small differences exact."""
    return (F.unix_micros(ts) - F.unix_micros(F.lit("2026-01-01 00:00:00").cast("timestamp"))) / F.lit(86_400_000_000)


def battery_depletion_forecast(spark: SparkSession, data_dir: str, least_slope: float = 0.01) -> DataFrame:
    """When each device's battery runs empty, by a straight line through its reported levels.

    Devices need levels at two times at least. ``days_left`` counts from the
    last one and is null unless the level falls by more than ``least_slope`` per cent a day.
    """
    level, day = F.col("battery_pct"), _days("event_time_utc")
    lines = (LayerChain(spark, data_dir).curated().where(level.isNotNull()).groupBy(*DEVICE).agg(
        F.count(F.lit(1)).alias("readings"), F.min("event_time_utc").alias("first"), F.max("event_time_utc").alias("last_event_time"),
        F.when(F.min(level) == F.max(level), 0.0).otherwise(F.regr_slope(level, day)).alias("slope_pct_per_day"),
        F.avg(level).alias("mean_level"), F.avg(day).alias("mean_day"))
        .where("first < last_event_time"))
    slope = F.col("slope_pct_per_day")
    at_end = lines.withColumn("level_pct", F.col("mean_level") + slope * (_days("last_event_time") - F.col("mean_day")))
    left = F.when(slope < -least_slope, F.greatest(F.col("level_pct") / -slope, F.lit(0.0)))
    return at_end.select(*DEVICE, "readings", "last_event_time", slope, "level_pct", left.alias("days_left"))


def sensor_calibration_drift(spark: SparkSession, data_dir: str, least_devices: int = 3) -> DataFrame:
    """How far each device's temperature lies from its site's median, and how that offset changes per day.

    Hourly means are compared, in hours when at least ``least_devices`` devices
    of the site report. Devices need two such hours. A null site counts as one.
    """
    ensure_checkpoint_dir(spark)
    site = ["tenant_id", "site_id"]
    means = (LayerChain(spark, data_dir).curated().where("temperature_f is not null")
             .groupBy(*site, "device_id", F.date_trunc("hour", "event_time_utc").alias("hour"))
             .agg(F.avg("temperature_f").alias("mean")).checkpoint())
    medians = (means.groupBy(*site, "hour").agg(F.count(F.lit(1)).alias("devices"), F.percentile("mean", F.lit(0.5)).alias("median"))
               .where(F.col("devices") >= least_devices)
               .select(F.col("tenant_id").alias("t"), F.col("site_id").alias("s"), F.col("hour").alias("h"), "median"))
    same = (F.col("tenant_id") == F.col("t")) & F.col("site_id").eqNullSafe(F.col("s")) & (F.col("hour") == F.col("h"))
    offset = F.col("mean") - F.col("median")
    return (means.join(medians, same).withColumn("offset", offset).groupBy(*site, "device_id").agg(
        F.count(F.lit(1)).alias("hours"), F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.avg("offset").alias("mean_offset_f"),
        F.when(F.min("offset") == F.max("offset"), 0.0).otherwise(F.regr_slope("offset", _days("hour"))).alias("drift_f_per_day"))
        .where("hours >= 2"))

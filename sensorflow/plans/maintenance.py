"""Maintenance jobs: merges into stored Gold, backfills and dead-letter replays."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import bronze as B
from sensorflow.operators import gold as G
from sensorflow.operators import merge as M
from sensorflow.operators import silver as S
from sensorflow.plans.chain import LayerChain
from sensorflow.session import ensure_checkpoint_dir
from sensorflow.sources import layers as LY

ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"


def curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored curated table after merging all newly curated events into it."""
    pipe = LayerChain(spark, data_dir)
    target = pipe.tables.curated_readings.select(*G.CURATED_COLUMNS)
    return M.upsert(target, pipe.curated())


def upsert_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored curated events a merge would touch, with the columns it would change."""
    pipe = LayerChain(spark, data_dir)
    return M.changed_columns(pipe.tables.curated_readings, pipe.curated())


def gold_backfill_range(spark: SparkSession, data_dir: str,
                        start_date: dt.date = dt.date(2026, 3, 5),
                        end_date: dt.date = dt.date(2026, 3, 11)) -> DataFrame:
    """The stored curated table after recomputing the dates [start_date, end_date]."""
    pipe = LayerChain(spark, data_dir)
    # Stored copies of a row (same tenant, event and date) are one row of the table.
    target = M.one_per_key(pipe.tables.curated_readings.select(*G.CURATED_COLUMNS),
                           ["tenant_id", "event_id", "ingest_date"])
    return M.replace_date_range(target, pipe.curated(start_date, end_date), start_date, end_date)


def backfill_metrics(spark: SparkSession, data_dir: str,
                     start_date: dt.date = dt.date(2026, 3, 5),
                     end_date: dt.date = dt.date(2026, 3, 11)) -> DataFrame:
    """Metrics recomputed for the backfilled range, from the range's curated events."""
    pipe = LayerChain(spark, data_dir)
    return G.metrics(pipe.curated(start_date, end_date), pipe.tables.tenant_grains)


def stored_rejects_as_feed(dead_letters: DataFrame) -> DataFrame:
    """Stored Bronze rejects in the feed's shape, so Bronze can classify them again."""
    return dead_letters.select(
        F.col("dlq_id").alias("msg_id"), "tenant_id", "source_system", "source_id",
        "body", "arrival_time", F.upper(F.trim("reason_code")).alias("old_reason"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Bronze rejects classified again under today's registry and configs."""
    pipe = LayerChain(spark, data_dir)
    feed = stored_rejects_as_feed(pipe.tables.dead_letters)
    c = B.classify(feed, pipe.tenants, pipe.registry, carry=("old_reason",))
    ok = F.col("reason_code").isNull()
    return c.select(
        F.col("msg_id").alias("dlq_id"), "tenant_id", "old_reason",
        F.coalesce(F.col("reason_code"), F.lit(ACCEPTED)).alias("outcome"),
        F.when(ok, F.col("event_type")).alias("event_type"),
        F.when(ok, F.col("event_id")).alias("event_id"))


def silver_dead_letter_replay(spark: SparkSession, data_dir: str,
                              rule_name: str = "humidity_pct_range",
                              max_value: float = 110.0) -> DataFrame:
    """Quarantined Silver rows validated again after a rule fix, released if they now pass."""
    pipe = LayerChain(spark, data_dir)
    fixed = pipe.rules.replace(rule_name, max_value=max_value)
    # The quarantined Bronze rows, straight from the validated batch (one pass).
    bronze_cols = pipe.bronze().columns
    quarantined = pipe.validated().where(F.size("violations") > 0).select(*bronze_cols)
    again = S.validate(quarantined, fixed)
    return again.select(
        "msg_id", "tenant_id",
        F.when(F.size("violations") == 0, ACCEPTED).otherwise(REJECTED).alias("outcome"),
        "violations")


# ---- Writers: apply the results above to stored layers ---------------------------------

CURATED_PARTS = ["tenant_id", "event_type", "ingest_date"]


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so a job can overwrite partitions of a table it read from."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def upsert_curated_layer(spark: SparkSession, root: str, updates: DataFrame) -> None:
    """Merge ``updates`` into the stored curated layer, rewriting only touched partitions.

    Touched partitions are those the updates land in and those holding the
    rows they replace. A semi-join on the partition columns lets Spark prune
    the target scan to them.
    """
    updates = updates.select(*G.CURATED_COLUMNS)
    if not LY.layer_exists(spark, root, "gold_curated"):
        LY.write_layer(updates, root, "gold_curated")
        return
    target = LY.read_layer(spark, root, "gold_curated").select(*G.CURATED_COLUMNS)
    keys = updates.select(*M.CURATED_KEY).distinct()
    replaced_from = target.join(keys, M.CURATED_KEY, "left_semi").select(*CURATED_PARTS)
    touched = updates.select(*CURATED_PARTS).unionByName(replaced_from).distinct()
    kept = (target.join(touched, CURATED_PARTS, "left_semi")
            .join(keys, M.CURATED_KEY, "left_anti"))
    touched = _cut(spark, touched)
    merged = _cut(spark, kept.unionByName(M.one_per_key(updates, M.CURATED_KEY)))
    LY.replace_partitions(merged, root, "gold_curated", touched)


def backfill_layers(spark: SparkSession, data_dir: str, root: str,
                    start_date: dt.date, end_date: dt.date) -> None:
    """Recompute curated rows and metrics of [start_date, end_date] from the stored Silver layer.

    Only the range's date partitions are rewritten; other dates' files are not
    touched. Stored partitions of the range that get no rows are emptied, for
    tenants whose output is enabled.
    """
    pipe = LayerChain(spark, data_dir)
    silver = LY.read_layer(spark, root, "silver").drop("batch_key")
    curated = _cut(spark, G.curate(silver, start_date, end_date))
    on = pipe.tenants.where(F.col("curated_enabled")).select("tenant_id")
    met = pipe.tenants.where(F.col("metrics_enabled")).select("tenant_id")
    metrics = _cut(spark, G.metrics(curated.join(met, "tenant_id", "left_semi"), pipe.tables.tenant_grains))
    for rows, layer, tenants in ((curated.join(on, "tenant_id", "left_semi"), "gold_curated", on), (metrics, "gold_metrics", met)):
        stored = LY.stored_partitions(spark, root, layer).join(tenants, "tenant_id", "left_semi")
        LY.replace_partitions(rows, root, layer, G.in_dates(stored, start_date, end_date))


def replay_dead_letters_into_bronze(spark: SparkSession, data_dir: str, root: str,
                                    batch_key: str | None = None) -> DataFrame:
    """Append stored rejects that now pass to Bronze, skipping events Bronze already holds.

    Returns the rows appended. Each replay writes under its own batch key, so
    an earlier replay's rows are never overwritten; running it again appends
    nothing, since its events are then already in Bronze.
    """
    pipe = LayerChain(spark, data_dir)
    # Stored rejects and feed messages are numbered separately, so replayed rows get ids of their own.
    feed = (stored_rejects_as_feed(pipe.tables.dead_letters).drop("old_reason")
            .withColumn("msg_id", F.xxhash64(F.lit("dead letter"), "msg_id")))
    accepted = B.accepted(B.classify(feed, pipe.tenants, pipe.registry))
    if LY.layer_exists(spark, root, "bronze"):
        held = LY.read_layer(spark, root, "bronze").select("tenant_id", "event_id")
        accepted = accepted.join(held, ["tenant_id", "event_id"], "left_anti")
    new = _cut(spark, accepted)
    if not new.isEmpty():
        LY.write_layer(new, root, "bronze", batch_key or f"dlq-replay-{uuid.uuid4().hex[:8]}")
    return new


def release_silver_dead_letters(spark: SparkSession, data_dir: str, root: str,
                                rule_name: str = "humidity_pct_range", max_value: float = 110.0,
                                batch_key: str | None = None) -> DataFrame:
    """Validate stored Silver rejects again after a rule fix and release those that now pass.

    Released rows are appended to Silver once (rows Silver already holds are
    skipped) under their own batch key, and the touched dead-letter
    partitions are rewritten without them. Should the job stop between the two
    steps, ``outstanding_silver_dead_letters`` leaves out rows that Silver
    already holds. Returns the released rows.
    """
    chain = LayerChain(spark, data_dir)
    fixed = chain.rules.replace(rule_name, max_value=max_value)
    dlq = LY.read_layer(spark, root, "silver_dlq")
    bronze = LY.read_layer(spark, root, "bronze").drop("batch_key")
    rejected = bronze.join(dlq.select("msg_id"), "msg_id", "left_semi")
    released = S.clean(S.validate(rejected, fixed))
    if LY.layer_exists(spark, root, "silver"):
        held = LY.read_layer(spark, root, "silver").select("msg_id")
        released = released.join(held, "msg_id", "left_anti")
    released = _cut(spark, released)
    if released.isEmpty():
        return released
    LY.write_layer(released, root, "silver", batch_key or f"dlq-release-{uuid.uuid4().hex[:8]}")
    parts = LY.LAYER_PARTITIONS["silver_dlq"]
    gone = released.select("msg_id")
    touched = _cut(spark, dlq.join(gone, "msg_id", "left_semi").select(*parts).distinct())
    remaining = _cut(spark, dlq.join(touched, parts, "left_semi").join(gone, "msg_id", "left_anti"))
    LY.replace_partitions(remaining, root, "silver_dlq", touched)
    return released


def recover_dead_letters(spark: SparkSession, root: str, tenants: DataFrame, registry: DataFrame,
                         batch_key: str | None = None) -> DataFrame:
    """Judge the Bronze rejects stored under ``root`` again and move those that now pass into Bronze.

    Returns (tenant_id, msg_id, reason_code, event_type) for every stored
    reject, with a null reason for those recovered. Each is added to Bronze
    once, then its dead-letter partition is rewritten without it; the other
    rejects there get their present reason. If the job stops between the two
    steps, the next run finds the rows in Bronze and only finishes the second.
    """
    parts = LY.LAYER_PARTITIONS["bronze_dlq"]
    stored = LY.read_layer(spark, root, "bronze_dlq")
    feed = stored.select("msg_id", "tenant_id", "source_system", "source_id", "body", "arrival_time", "batch_key",
                         F.col("reason_code").alias("old_reason"))
    again = _cut(spark, B.classify(feed, tenants, registry, carry=("batch_key", "old_reason")))
    passed = B.accepted(again)
    if LY.layer_exists(spark, root, "bronze"):
        # Dates are those of arrival, so only the rejects' own dates are searched.
        held = LY.read_layer(spark, root, "bronze").select("tenant_id", "ingest_date", "msg_id")
        passed = passed.join(held, ["tenant_id", "ingest_date", "msg_id"], "left_anti")
    passed = _cut(spark, passed)
    if not passed.isEmpty():
        LY.write_layer(passed, root, "bronze", batch_key or f"recovered-{uuid.uuid4().hex[:8]}")
    rejected = B.dead_letters(again, "batch_key")
    changed = F.col("reason_code").isNull() | (F.col("reason_code") != F.col("old_reason"))
    touched = _cut(spark, again.where(changed).select(*parts).distinct())
    if not touched.isEmpty():
        LY.replace_partitions(rejected.join(touched, parts, "left_semi"), root, "bronze_dlq", touched)
    return again.select("tenant_id", "msg_id", "reason_code", "event_type")


def outstanding_silver_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """The stored Silver dead letters that Silver does not hold (i.e. not yet released)."""
    held = LY.read_layer(spark, root, "silver").select("msg_id")
    return LY.read_layer(spark, root, "silver_dlq").join(held, "msg_id", "left_anti")

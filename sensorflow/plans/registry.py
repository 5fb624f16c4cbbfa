"""Configuration, registry and payload-shape checks for onboarding and drift detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.operators import bronze as B
from sensorflow.plans.chain import LayerChain

KNOWN_SOURCES = ("eventhub", "landing")


def _problem(df: DataFrame, name: str, detail: Column | None = None) -> DataFrame:
    return df.select("tenant_id", F.lit(name).alias("problem"),
                     (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lint tenant configuration before a run; one row per (tenant, problem, detail).

    Everything here reads only the configuration tables, whose size does not
    grow with the feed.
    """
    pipe = LayerChain(spark, data_dir)
    cfg = pipe.tenants
    grains = pipe.tables.tenant_grains.select("tenant_id", "event_type").distinct()
    rule_types = pipe.tables.validation_rules.select("event_type").distinct()
    allowed = cfg.select("tenant_id", F.explode("allowed_event_types").alias("event_type"))
    registry_tenants = pipe.registry.select("tenant_id").distinct()

    missing_grain = _problem(allowed.join(grains, ["tenant_id", "event_type"], "left_anti"),
                             "missing_grain", F.col("event_type"))
    disallowed_grain = _problem(grains.join(allowed, ["tenant_id", "event_type"], "left_anti"),
                                "grain_for_disallowed_type", F.col("event_type"))
    no_rules = _problem(allowed.join(rule_types, "event_type", "left_anti"),
                        "type_without_rules", F.col("event_type"))
    no_site = _problem(cfg.where(F.col("site_id_default").isNull()), "missing_site_default")
    no_source = _problem(cfg.where(F.col("source_id").isNull()), "missing_source_id")
    norm = B.normalise_source(F.col("source_system"))
    not_norm = _problem(cfg.where(F.col("source_system") != norm),
                        "source_not_normalised", F.col("source_system"))
    unknown = _problem(cfg.where(~norm.isin(*KNOWN_SOURCES)), "unknown_source", F.col("source_system"))
    no_registry = _problem(
        cfg.join(registry_tenants, "tenant_id", "left_anti")
           .where(F.size("allowed_event_types") > 1),
        "no_registry_multi_type")
    daily, ranged = F.col("gold_mode") == "daily", F.col("gold_mode") == "range"
    start, end = F.col("start_date"), F.col("end_date")
    bad = ((daily & (start.isNotNull() | end.isNotNull()))
           | (ranged & (start.isNull() | end.isNull() | (start > end))))
    bad_window = _problem(cfg.where(bad), "bad_window")
    parts = [missing_grain, disallowed_grain, no_rules, no_site, no_source, not_norm,
             unknown, no_registry, bad_window]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cross_tenant_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids registered under two or more tenants."""
    reg = LayerChain(spark, data_dir).registry
    # Sets per device are bounded by the number of tenants and event types.
    agg = reg.groupBy("device_id").agg(
        F.array_sort(F.collect_set("tenant_id")).alias("tenants"),
        F.array_sort(F.collect_set("event_type")).alias("event_types"))
    return (agg.withColumn("n_tenants", F.size("tenants").cast("long"))
            .where(F.col("n_tenants") >= 2)
            .select("device_id", "n_tenants", "tenants", "event_types"))


def _payload_view(feed: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Feed rows with the parsed body ``_v`` and payload object ``_p`` (null unless strict JSON)."""
    keep = list(feed.columns)
    step = J.with_strict_object(feed, keep, "body")
    step = J.evaluate_once(step, keep + ["_v"], {"_env": J.field(F.col("_v"), "payload")})
    env = J.is_object(F.col("_env"))
    return J.evaluate_once(step, keep + ["_v"], {
        "_is_env": env, "_p": F.when(env, F.col("_env")).otherwise(F.col("_v")), **(extra or {})})


def device_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant: registered devices versus devices actually seen in its feed."""
    pipe = LayerChain(spark, data_dir)
    registered = (pipe.registry.select("tenant_id", "device_id").distinct()
                  .withColumn("_reg", F.lit(True)))
    view = _payload_view(pipe.feed.select("tenant_id", "body"))
    dev = J.field(F.col("_p"), "device_id")
    seen = (view.where(J.is_string(dev)).select("tenant_id", J.as_text(dev).alias("device_id"))
            .distinct().withColumn("_seen", F.lit(True)))
    both = registered.join(seen, ["tenant_id", "device_id"], "full")
    agg = both.groupBy("tenant_id").agg(
        F.count_if(F.col("_reg")).alias("registered"),
        F.count_if(F.col("_seen")).alias("seen"),
        F.count_if(F.col("_reg") & F.col("_seen")).alias("registered_seen"),
        F.count_if(F.col("_reg") & F.col("_seen").isNull()).alias("registered_unseen"),
        F.count_if(F.col("_seen") & F.col("_reg").isNull()).alias("seen_unregistered"))
    cols = ["registered", "seen", "registered_seen", "registered_unseen", "seen_unregistered"]
    return (pipe.tenants.select("tenant_id").join(agg, "tenant_id", "left")
            .select("tenant_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def declared_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enveloped messages whose declared event type differs from the device's registered type."""
    pipe = LayerChain(spark, data_dir)
    view = _payload_view(pipe.feed.select("tenant_id", "body"))
    declared = J.field(F.col("_v"), "event_type")
    dev = J.field(F.col("_p"), "device_id")
    msgs = (view.where(F.col("_is_env") & J.is_string(declared) & J.is_string(dev))
            .select("tenant_id", J.as_text(dev).alias("device_id"),
                    J.as_text(declared).alias("declared_type")))
    reg = (pipe.registry.select("tenant_id", "device_id",
                                F.col("event_type").alias("registry_type")).distinct())
    return (msgs.join(reg, ["tenant_id", "device_id"])
            .where(F.col("declared_type") != F.col("registry_type"))
            .groupBy("tenant_id", "device_id", "declared_type", "registry_type")
            .agg(F.count(F.lit(1)).alias("messages")))


def registry_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered devices whose bare payloads have the shape of another version."""
    pipe = LayerChain(spark, data_dir)
    bronze = pipe.bronze().select("tenant_id", "device_id", "event_type", F.col("payload").alias("body"))
    view = _payload_view(bronze).where(~F.col("_is_env"))
    has_v1 = J.field(F.col("_p"), "timestamp_utc").isNotNull()
    has_v2 = J.field(F.col("_p"), "event_time_utc").isNotNull()
    shape = (F.when(has_v1 & ~has_v2, "temp_humidity.v1")
             .when(has_v2 & ~has_v1, "temp_humidity.v2").otherwise("other"))
    shaped = view.select("tenant_id", "device_id", "event_type", shape.alias("_shape"))
    agg = shaped.groupBy("tenant_id", "device_id", "event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_shape") != F.col("event_type")).alias("mismatched_rows"),
        F.count_if(F.col("_shape") == "temp_humidity.v1").alias("v1_shaped"),
        F.count_if(F.col("_shape") == "temp_humidity.v2").alias("v2_shaped"))
    return agg.where(F.col("mismatched_rows") > 0)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and JSON value types of accepted payloads per event type, for drift detection."""
    pipe = LayerChain(spark, data_dir)
    bronze = pipe.bronze().select("tenant_id", "event_type", F.col("payload").alias("body"))
    view = _payload_view(bronze)
    entries = view.select("tenant_id", "event_type",
                          F.explode(J.object_entries(F.col("_p"))).alias("key", "_val"))
    typed = entries.select("tenant_id", "event_type", "key", J.json_type(F.col("_val")).alias("json_type"))
    per_tenant = typed.groupBy("event_type", "key", "json_type", "tenant_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_tenant.groupBy("event_type", "key", "json_type").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("tenants"))


DEFAULT_REQUIRED_FIELDS = ("device_id", "event_time_utc", "sensor", "serial_number")


def required_fields_check(spark: SparkSession, data_dir: str,
                          required_fields: tuple[str, ...] = DEFAULT_REQUIRED_FIELDS) -> DataFrame:
    """Bronze payloads checked against a bare list of required fields (the onboarding dialect)."""
    bronze = LayerChain(spark, data_dir).bronze().select(
        "msg_id", "event_type", F.col("payload").alias("body"))
    view = _payload_view(bronze)
    missing = F.array_compact(F.array(*[
        F.when(~J.present(J.field(F.col("_p"), f)), F.lit(f"{f}_required"))
        for f in required_fields]))
    return (view.select("msg_id", "event_type", missing.alias("missing"))
            .withColumn("passed", F.size("missing") == 0))


def recoverable_rejects_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, stored unknown-device rejects that a registration since then would recover."""
    pipe = LayerChain(spark, data_dir)
    dl = pipe.tables.dead_letters.where(
        F.upper(F.trim("reason_code")) == B.UNKNOWN_DEVICE)
    view = _payload_view(dl.select("tenant_id", "body", "rejected_at"))
    dev = J.field(F.col("_p"), "device_id")
    rejects = (view.where(J.is_string(dev))
               .select("tenant_id", J.as_text(dev).alias("device_id"), "rejected_at")
               .groupBy("tenant_id", "device_id")
               .agg(F.count(F.lit(1)).alias("rejects"),
                    F.min("rejected_at").alias("first_rejected_at")))
    reg = pipe.registry.groupBy("tenant_id", "device_id").agg(
        F.min("registered_at").alias("registered_at"))
    return (rejects.join(reg, ["tenant_id", "device_id"])
            .withColumn("registered_after_reject",
                        F.col("registered_at") > F.col("first_rejected_at"))
            .select("tenant_id", "device_id", "rejects", "first_rejected_at",
                    "registered_at", "registered_after_reject"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# queries above return, used by the tests as an independent check.

CROSS_TENANT_DEVICE_IDS_SQL = """
SELECT device_id,
       COUNT(DISTINCT tenant_id) AS n_tenants,
       list_sort(list(DISTINCT tenant_id)) AS tenants,
       list_sort(list(DISTINCT event_type)) AS event_types
FROM device_registry
GROUP BY device_id
HAVING COUNT(DISTINCT tenant_id) >= 2
"""

CONFIG_VALIDATION_SQL = """
WITH allowed AS (
    SELECT tenant_id, unnest(allowed_event_types) AS event_type FROM tenant_configs
), grains AS (
    SELECT DISTINCT tenant_id, event_type FROM tenant_grains
), problems AS (
    SELECT a.tenant_id, 'missing_grain' AS problem, a.event_type AS detail
    FROM allowed a LEFT JOIN grains g USING (tenant_id, event_type) WHERE g.tenant_id IS NULL
    UNION ALL
    SELECT g.tenant_id, 'grain_for_disallowed_type', g.event_type
    FROM grains g LEFT JOIN allowed a USING (tenant_id, event_type) WHERE a.tenant_id IS NULL
    UNION ALL
    SELECT a.tenant_id, 'type_without_rules', a.event_type
    FROM allowed a WHERE a.event_type NOT IN (SELECT event_type FROM validation_rules)
    UNION ALL
    SELECT tenant_id, 'missing_site_default', NULL FROM tenant_configs WHERE site_id_default IS NULL
    UNION ALL
    SELECT tenant_id, 'missing_source_id', NULL FROM tenant_configs WHERE source_id IS NULL
    UNION ALL
    SELECT tenant_id, 'source_not_normalised', source_system FROM tenant_configs
    WHERE source_system <> lower(trim(source_system))
    UNION ALL
    SELECT tenant_id, 'unknown_source', source_system FROM tenant_configs
    WHERE lower(trim(source_system)) NOT IN ('eventhub', 'landing')
    UNION ALL
    SELECT tenant_id, 'no_registry_multi_type', NULL FROM tenant_configs
    WHERE tenant_id NOT IN (SELECT tenant_id FROM device_registry) AND len(allowed_event_types) > 1
    UNION ALL
    SELECT tenant_id, 'bad_window', NULL FROM tenant_configs
    WHERE (gold_mode = 'daily' AND (start_date IS NOT NULL OR end_date IS NOT NULL))
       OR (gold_mode = 'range' AND (start_date IS NULL OR end_date IS NULL OR start_date > end_date))
)
SELECT DISTINCT tenant_id, problem, detail FROM problems
"""

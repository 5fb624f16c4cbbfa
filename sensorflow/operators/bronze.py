"""Bronze: wrap raw messages in the common envelope and route bad ones aside.

A message is rejected with the first reason that applies:

1. ``EMPTY_BODY``: the body is null or only white space.
2. ``CORRUPT_JSON``: the body is not one strict JSON object.
3. ``MISSING_DEVICE_ID``: the payload has no ``device_id`` or it is JSON null.
4. ``UNKNOWN_DEVICE``: no event type can be found for the message.
5. ``EVENT_TYPE_NOT_ALLOWED``: the type is not among the tenant's allowed types.

The payload is the top-level ``payload`` object when there is one (an
enveloped message), else the body itself. The event type is the envelope's,
else the device registry's for (tenant, device), else the tenant's single
allowed type when the tenant keeps no registry at all. Text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import json as J
from sensorflow.functions.times import parse_utc, utc_date

EMPTY_BODY = "EMPTY_BODY"
CORRUPT_JSON = "CORRUPT_JSON"
MISSING_DEVICE_ID = "MISSING_DEVICE_ID"
UNKNOWN_DEVICE = "UNKNOWN_DEVICE"
EVENT_TYPE_NOT_ALLOWED = "EVENT_TYPE_NOT_ALLOWED"

# Fallback source label when neither the envelope nor the feed names one.
DEFAULT_SOURCE = "default_source"

# One device may send a large share of all messages: its rows meet the registry in so many parts.
SALTS = 16

BRONZE_COLUMNS = [
    "msg_id", "tenant_id", "site_id", "device_id", "event_type", "event_id",
    "event_time_utc", "ingest_time_utc", "ingest_date", "schema_version",
    "source_system", "source_id", "payload",
]

DEAD_LETTER_COLUMNS = [
    "msg_id", "tenant_id", "source_system", "source_id", "reason_code",
    "device_id", "event_type", "body", "arrival_time", "ingest_date",
]


def normalise_source(kind: Column) -> Column:
    """Source kind as configs should spell it: trimmed and lower-cased."""
    return F.lower(F.trim(kind))


def registry_by_device(registry: DataFrame, dated: bool = False) -> DataFrame:
    """One registry row per (tenant_id, device_id).

    The registry may repeat rows; a pair maps to one type, and taking the
    minimum keeps the join one-to-one even if a pair were ever mapped twice.
    With ``dated``, ``device_since`` is the time of its first registration.
    """
    since = [F.min("registered_at").alias("device_since")] if dated else []
    return (registry.groupBy("tenant_id", "device_id")
            .agg(F.min("event_type").alias("registry_type"), *since))


def salted(df: DataFrame) -> DataFrame:
    """Each row once for every salt, for a join with rows that :func:`salt_of` spreads over the salts."""
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def salt_of(row_id: str) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int")


def tenant_dimension(tenants: DataFrame, registry: DataFrame, dated: bool = False) -> DataFrame:
    """Per-tenant settings Bronze needs, with a flag for tenants keeping a registry.

    With ``dated``, ``registry_since`` is the time of the tenant's first registration.

    One row per configured tenant: its size is the number of tenants, not the
    data volume, so joining it by broadcast is safe at any scale.
    """
    since = [F.min("registered_at").alias("registry_since")] if dated else []
    has_registry = registry.groupBy("tenant_id").agg(F.lit(True).alias("has_registry"), *since)
    return (tenants
            .select("tenant_id", "site_id_default", "allowed_event_types")
            .join(has_registry, "tenant_id", "left")
            .withColumn("has_registry", F.coalesce("has_registry", F.lit(False))))


def classify(feed: DataFrame, tenants: DataFrame, registry: DataFrame,
             carry: tuple[str, ...] = (), as_registered: bool = False) -> DataFrame:
    """Every feed message with its envelope fields and ``reason_code`` (null if accepted).

    ``feed`` needs msg_id, tenant_id, source_system, source_id, body and
    arrival_time; ``carry`` names extra feed columns to pass through. Bad
    input never fails the job: every parse is a ``try_`` form.

    With ``as_registered``, a message only sees the registrations made until it
    arrived, so a device counts from its registration on.
    """
    keep = list(feed.columns)
    text = lambda *names: dict.fromkeys(names, "string")
    step = J.with_members(feed, keep, "body", body=text("event_type", "site_id", "event_id", "source_id"),
                          payload=text("device_id", "event_time_utc", "timestamp_utc"))

    def envelope_text(name: str) -> Column:
        return F.when(F.col("_enveloped"), J.member("_body", name))

    texts = J.evaluate_once(step, keep, {
        "_corrupt": F.col("_body").isNull(),
        "device_id": J.member("_payload", "device_id"),
        "_declared_type": envelope_text("event_type"),
        "_env_site": envelope_text("site_id"),
        "_env_event_id": envelope_text("event_id"),
        "_env_source": envelope_text("source_id"),
        "_time_text": F.coalesce(J.member("_payload", "event_time_utc"), J.member("_payload", "timestamp_utc")),
    })
    read = [c for c in texts.columns if c != "_time_text"]
    parsed = J.evaluate_once(texts, read, {"_time": parse_utc(F.col("_time_text"))})

    dim = F.broadcast(tenant_dimension(tenants, registry, as_registered))
    joined = (parsed.withColumn("_salt", salt_of("msg_id"))
              .join(dim, "tenant_id", "left")
              .join(salted(registry_by_device(registry, as_registered)), ["tenant_id", "device_id", "_salt"], "left"))
    if as_registered:
        known = F.col("device_since") <= F.col("arrival_time")
        joined = joined.withColumns({
            "registry_type": F.when(known, F.col("registry_type")),
            "has_registry": F.when(F.col("has_registry"), F.col("registry_since") <= F.col("arrival_time")).otherwise(F.col("has_registry"))})

    single_type = F.when(
        ~F.col("has_registry") & (F.size("allowed_event_types") == 1),
        F.try_element_at("allowed_event_types", F.lit(1)))
    event_type = F.coalesce(F.col("_declared_type"), F.col("registry_type"), single_type)
    allowed = F.coalesce(F.array_contains("allowed_event_types", event_type), F.lit(False))

    reason = (F.when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), EMPTY_BODY)
              .when(F.col("_corrupt"), CORRUPT_JSON)
              .when(F.col("device_id").isNull(), MISSING_DEVICE_ID)
              .when(event_type.isNull(), UNKNOWN_DEVICE)
              .when(~allowed, EVENT_TYPE_NOT_ALLOWED))

    return joined.select(
        "msg_id", "tenant_id",
        F.coalesce(F.col("_env_site"), F.col("site_id_default")).alias("site_id"),
        "device_id",
        event_type.alias("event_type"),
        F.coalesce(F.col("_env_event_id"),
                   F.sha2(F.concat("tenant_id", F.lit(":"), "body"), 256)).alias("event_id"),
        F.col("_time").alias("event_time_utc"),
        F.col("arrival_time").alias("ingest_time_utc"),
        utc_date(F.col("arrival_time")).alias("ingest_date"),
        F.substring_index(event_type, ".", -1).alias("schema_version"),
        normalise_source(F.col("source_system")).alias("source_system"),
        F.coalesce(F.col("_env_source"), F.col("source_id"),
                   F.lit(DEFAULT_SOURCE)).alias("source_id"),
        F.col("body").alias("payload"),
        F.col("source_id").alias("feed_source_id"),
        F.col("arrival_time"),
        reason.alias("reason_code"),
        *carry,
    )


def accepted(classified: DataFrame) -> DataFrame:
    """The Bronze layer: accepted messages in the envelope shape."""
    return classified.where(F.col("reason_code").isNull()).select(*BRONZE_COLUMNS)


def dead_letters(classified: DataFrame, *carry: str) -> DataFrame:
    """The Bronze dead-letter table: rejected messages with reason and original text, and columns to ``carry``."""
    return (classified.where(F.col("reason_code").isNotNull())
            .select("msg_id", "tenant_id", "source_system",
                    F.col("feed_source_id").alias("source_id"), "reason_code",
                    "device_id",
                    F.when(F.col("reason_code") == EVENT_TYPE_NOT_ALLOWED,
                           F.col("event_type")).alias("event_type"),
                    F.col("payload").alias("body"), "arrival_time", "ingest_date", *carry))

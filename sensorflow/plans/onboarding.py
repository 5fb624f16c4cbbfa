"""Previews for onboarding: what rejected messages would yield once their event type or device is accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import bronze as B
from sensorflow.operators import silver as S
from sensorflow.plans.chain import LayerChain


def event_type_onboarding_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and event type it does not allow yet: how many of its rejected messages would pass Silver.

    The messages are validated as if Bronze had accepted them. A type without
    rules only has its event time checked, which ``has_rules`` tells.
    """
    chain = LayerChain(spark, data_dir)
    rules = S.RuleSet.from_table(chain.tables.validation_rules)  # also those of types that no tenant allows
    judged = S.validate(chain.classified().where(F.col("reason_code") == B.EVENT_TYPE_NOT_ALLOWED), rules)
    failed = F.size("violations") > 0
    # Rows that fail the same checks share an array, so few distinct ones are gathered per type.
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_set("violations"))))
    return judged.groupBy("tenant_id", "event_type").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("device_id").alias("devices"),
        F.count_if(~failed).alias("would_pass"), F.count_if(failed).alias("would_fail"), names.alias("violations"),
    ).withColumn("has_rules", F.col("event_type").isin(rules.event_types()))


def device_registry_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unregistered device that sends messages, the event type whose checks most of them pass.

    Candidates are the tenant's allowed types that have rules; ties go to the
    one listed first. ``registered_as`` is a registered id that differs only in
    case or surrounding spaces: such a device needs its id corrected instead.
    """
    chain = LayerChain(spark, data_dir)
    typed = F.filter("allowed_event_types", lambda t: t.isin(chain.rules.event_types()))
    candidates = chain.tenants.select("tenant_id", F.posexplode_outer(F.array_distinct(typed)).alias("place", "candidate"))
    unknown = chain.classified().where(F.col("reason_code") == B.UNKNOWN_DEVICE).drop("event_type")
    # As many rows as tenants have types, whatever the number of messages.
    tried = unknown.join(F.broadcast(candidates), "tenant_id", "left").withColumnRenamed("candidate", "event_type")
    passes = F.col("event_type").isNotNull() & (F.size("violations") == 0)
    counted = (S.validate(tried.select("place", *[c for c in tried.columns if c != "place"]), chain.rules)
               .groupBy("tenant_id", "device_id", "place", "event_type")
               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(passes).alias("passing")))
    best = counted.groupBy("tenant_id", "device_id").agg(
        F.max("messages").alias("messages"), F.max(F.struct("passing", (-F.col("place")).alias("first"), "event_type")).alias("best"))
    plain = F.lower(F.trim("device_id"))
    known = chain.registry.groupBy("tenant_id", plain.alias("plain")).agg(F.min("device_id").alias("registered_as"))
    return best.withColumn("plain", plain).join(known, ["tenant_id", "plain"], "left").select(
        "tenant_id", "device_id", F.when(F.col("best.passing") > 0, F.col("best.event_type")).alias("event_type"),
        "messages", F.col("best.passing").alias("passing"), "registered_as")

"""Stored layers that change: emptied partitions, recovered rejects, devices registered late, Silver as its own job."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import bronze as B
from sensorflow.sources.tables import FEED_SCHEMA

V1 = "temp_humidity.v1"
DAY = dt.datetime(2026, 3, 5, 12)


def tenants(spark, allowed=(V1,)):
    return spark.createDataFrame([(t, "site", list(allowed)) for t in ("a", "b")],
                                 "tenant_id string, site_id_default string, allowed_event_types array<string>")


def registry(spark, *rows):
    return spark.createDataFrame([(t, d, V1, at) for t, d, at in rows],
                                 "tenant_id string, device_id string, event_type string, registered_at timestamp")


def message(msg_id, device="d1", tenant="a", at=DAY, time="2026-03-05 12:00:00", **other):
    body = json.dumps({"device_id": device, "timestamp_utc": time, "temperature_f": 50.0, **other})
    return (msg_id, tenant, "eventhub", "hub", 0, msg_id, None, device, body, at)


def feed(spark, *messages):
    return spark.createDataFrame(list(messages), FEED_SCHEMA)


def test_device_counts_from_its_registration_on(spark):
    early, late = DAY - dt.timedelta(hours=1), DAY + dt.timedelta(hours=1)
    rows = feed(spark, message(1), message(2, at=late), message(3, "d2"), message(4, tenant="b"), message(5, tenant="b", at=late))
    known = registry(spark, ("a", "d1", DAY + dt.timedelta(minutes=1)), ("a", "d1", late), ("a", "d2", DAY), ("a", "d3", early),
                     ("b", "other", late))
    judge = lambda **o: {r.msg_id: r.reason_code for r in B.classify(rows, tenants(spark), known, **o).collect()}
    # Tenant b keeps a registry only from ``late`` on; until then its single allowed type holds.
    assert judge(as_registered=True) == {1: "UNKNOWN_DEVICE", 2: None, 3: None, 4: None, 5: "UNKNOWN_DEVICE"}
    assert judge() == {1: None, 2: None, 3: None, 4: "UNKNOWN_DEVICE", 5: "UNKNOWN_DEVICE"}


def test_registry_join_does_not_gather_a_device(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = B.classify(feed(spark, *[message(i) for i in range(400)]).repartition(4), tenants(spark), registry(spark, ("a", "d1", DAY)))
        sizes = [r["count"] for r in judged.groupBy(F.spark_partition_id()).count().collect()]
        keys = judged._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "_salt" in keys and sum(sizes) == 400 and judged.where("reason_code is null").count() == 400

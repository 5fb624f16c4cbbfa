"""Edge cases of Bronze routing and Silver validation on small hand-built messages.

All device ids, tenants and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import bronze as B
from sensorflow.operators import silver as S
from sensorflow.sources.tables import FEED_SCHEMA, TENANT_CONFIG_SCHEMA, DEVICE_REGISTRY_SCHEMA

ARRIVAL = dt.datetime(2026, 3, 10, 12, 0, 0)
V2 = {"device_id": "dev-1", "event_time_utc": "2026-03-10 11:59:00", "temperature_f": 70.5,
      "humidity_pct": 40.0, "battery_pct": 90.0, "firmware_version": "1.0",
      "sensor": "probe", "serial_number": "SN1"}
V1 = {"device_id": "dev-9", "timestamp_utc": "2026-03-10 11:59:00", "temperature_f": 70.5,
      "humidity_pct": 40.0}


def _v2(**changes):
    body = dict(V2)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()


@pytest.fixture(scope="module")
def config(spark):
    tenants = spark.createDataFrame([
        ("t1", "site-1", "prod", "eventhub", "hub-1", "x", ["temp_humidity.v1", "temp_humidity.v2"],
         "daily", None, 1, None, None, True, True, None),
        ("t2", None, "prod", "landing", None, "x", ["temp_humidity.v2"],
         "daily", None, 1, None, None, True, True, None),
        ("007", "site-7", "dev", "eventhub", "hub-7", "x", ["temp_humidity.v1", "temp_humidity.v2"],
         "daily", None, 1, None, None, True, True, None),
    ], TENANT_CONFIG_SCHEMA)
    registry = spark.createDataFrame([
        ("t1", "dev-1", "temp_humidity.v2", ARRIVAL),
        ("t1", "dev-1", "temp_humidity.v2", ARRIVAL),   # an exact repeat
        ("t1", "dev-9", "temp_humidity.v1", ARRIVAL),
        ("t1", "dev-v2", "temp_humidity.v2", ARRIVAL),
        ("t1", "dev-vib", "vibration.v1", ARRIVAL),
        ("007", "dev-other", "temp_humidity.v1", ARRIVAL),
    ], DEVICE_REGISTRY_SCHEMA)
    from sensorflow.sources.tables import read_table
    import os
    rules = S.RuleSet.from_table(read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001",
                                            "validation_rules"))
    return tenants, registry, rules


def _run(spark, config, bodies, tenant="t1"):
    tenants, registry, rules = config
    rows = [(i, tenant, "eventhub", "hub-1", 0, i, None, "k", b, ARRIVAL) for i, b in enumerate(bodies)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    classified = B.classify(feed, tenants, registry)
    v = S.validate(B.accepted(classified), rules)
    reasons = {r.msg_id: r.reason_code for r in classified.select("msg_id", "reason_code").collect()}
    violations = {r.msg_id: r.violations for r in v.select("msg_id", "violations").collect()}
    return reasons, violations, classified, v


@pytest.mark.parametrize("body", [
    _v2(temperature_f=-50), _v2(temperature_f=200), _v2(humidity_pct=0), _v2(humidity_pct=100),
    _v2(battery_pct=0), _v2(battery_pct=100), _v2(battery_pct=_DROP), _v2(battery_pct=None),
    _v2(firmware_version=_DROP), _v2(temperature_f=70), json.dumps(V2).replace("70.5", "7e1"),
])
def test_clean_v2_boundaries(spark, config, body):
    reasons, violations, _, _ = _run(spark, config, [body])
    assert reasons[0] is None
    assert violations[0] == []


@pytest.mark.parametrize("changes,expected", [
    ({"temperature_f": -50.01}, ["temperature_f_range"]),
    ({"temperature_f": 200.01}, ["temperature_f_range"]),
    ({"humidity_pct": 100.01}, ["humidity_pct_range"]),
    ({"firmware_version": ""}, ["schema_minLength:firmware_version"]),
    ({"sensor": ""}, ["schema_minLength:sensor"]),
    ({"temperature_f": "70.5"}, ["contract_type:temperature_f", "schema_type:temperature_f",
                                 "temperature_f_range"]),
    ({"serial_number": 123}, ["contract_type:serial_number", "schema_type:serial_number"]),
    ({"battery_pct": 150}, ["battery_pct_range", "schema_maximum:battery_pct"]),
    ({"debug": 1}, ["schema_additionalProperties"]),
])
def test_v2_violations(spark, config, changes, expected):
    reasons, violations, _, _ = _run(spark, config, [_v2(**changes)])
    assert reasons[0] is None
    assert violations[0] == expected


@pytest.mark.parametrize("when", ["2024-02-30 00:00:00", "2024-01-01T00:00:00Z", "12:30:00", "", "not-a-time"])
def test_bad_times(spark, config, when):
    reasons, violations, _, _ = _run(spark, config, [_v2(event_time_utc=when)])
    assert "event_time_invalid" in violations[0]
    assert "event_time_utc_parseable" in violations[0]


def test_several_bad_fields_one_row(spark, config):
    reasons, violations, _, _ = _run(spark, config, [_v2(humidity_pct=150, debug=True)])
    assert violations[0] == ["humidity_pct_range", "schema_additionalProperties"]


def test_v1_body_from_v2_device(spark, config):
    body = json.dumps({**V1, "device_id": "dev-v2"})
    reasons, violations, _, _ = _run(spark, config, [body])
    assert reasons[0] is None
    v = violations[0]
    assert "schema_required:event_time_utc" in v and "schema_additionalProperties" in v
    assert "event_time_invalid" not in v  # the v1 time field still gives an event time


@pytest.mark.parametrize("body,reason", [
    (None, "EMPTY_BODY"), ("", "EMPTY_BODY"), ("  \t\n", "EMPTY_BODY"),
    ("[1]", "CORRUPT_JSON"), ("null", "CORRUPT_JSON"), ("42", "CORRUPT_JSON"),
    ("{'device_id': 'dev-1'}", "CORRUPT_JSON"), ('{"device_id": "dev-1", "t": NaN}', "CORRUPT_JSON"),
    ('{"device_id": "dev-1", "device_id": "dev-2"}', "CORRUPT_JSON"),
    ('{"device_id": "dev-1"', "CORRUPT_JSON"), ('{"device_id": "dev-1"} trailing', "CORRUPT_JSON"),
    ("{}", "MISSING_DEVICE_ID"), ('{"device_id": null}', "MISSING_DEVICE_ID"),
    ('{"device_id": "dev-unknown"}', "UNKNOWN_DEVICE"),
    ('{"device_id": "DEV-1"}', "UNKNOWN_DEVICE"), ('{"device_id": " dev-1 "}', "UNKNOWN_DEVICE"),
    ('{"device_id": "dev-other"}', "UNKNOWN_DEVICE"),  # registered to another tenant only
    ('{"device_id": "dev-vib"}', "EVENT_TYPE_NOT_ALLOWED"),
    ('{"event_type": "Temp_Humidity.V2", "payload": {"device_id": "dev-1"}}', "EVENT_TYPE_NOT_ALLOWED"),
])
def test_bronze_reasons(spark, config, body, reason):
    reasons, _, _, _ = _run(spark, config, [body])
    assert reasons[0] == reason


def test_tenant_without_registry_uses_single_type(spark, config):
    reasons, _, classified, _ = _run(spark, config, [_v2(device_id="anything")], tenant="t2")
    row = classified.first()
    assert reasons[0] is None and row.event_type == "temp_humidity.v2"
    assert row.site_id is None and row.source_id == "hub-1"


def test_envelope_values_are_kept(spark, config):
    body = json.dumps({"event_id": "e-1", "event_type": "temp_humidity.v2", "site_id": "zone-3",
                       "source_id": "gw-2", "payload": V2})
    _, _, classified, _ = _run(spark, config, [body])
    row = classified.first()
    assert (row.event_id, row.event_type, row.site_id, row.source_id) == \
        ("e-1", "temp_humidity.v2", "zone-3", "gw-2")
    assert row.schema_version == "v2" and row.payload == body


def test_event_id_hash_and_redeliveries(spark, config):
    body = _v2()
    _, _, classified, _ = _run(spark, config, [body, body])
    ids = [r.event_id for r in classified.orderBy("msg_id").collect()]
    import hashlib
    assert ids == [hashlib.sha256(f"t1:{body}".encode()).hexdigest()] * 2


def test_unsupported_check_refuses_to_start():
    with pytest.raises(ValueError):
        S.RuleSet([S.Rule(1, "x", "rules", "r", "f", "regex")])


def test_plan_has_no_python_evaluation(spark, config):
    _, _, classified, v = _run(spark, config, [_v2()])
    plan = v._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in classified._jdf.queryExecution().executedPlan().toString()


def test_redelivery_after_midnight_stays_on_first_date(spark, config):
    from sensorflow.operators import gold as G
    tenants, registry, rules = config
    body = _v2(event_time_utc="2026-03-10 23:59:40")
    first, again = dt.datetime(2026, 3, 10, 23, 59, 50), dt.datetime(2026, 3, 11, 0, 0, 20)
    feed = spark.createDataFrame(
        [(1, "t1", "eventhub", "hub-1", 0, 1, None, "k", body, first),
         (2, "t1", "eventhub", "hub-1", 0, 2, None, "k", body, again)], FEED_SCHEMA)
    silver = S.clean(S.validate(B.accepted(B.classify(feed, tenants, registry)), rules))
    everything = G.curate(silver).collect()
    assert len(everything) == 1 and everything[0].ingest_date == dt.date(2026, 3, 10)
    assert G.curate(silver, dt.date(2026, 3, 11), dt.date(2026, 3, 11)).count() == 0
    assert G.curate(silver, dt.date(2026, 3, 10), dt.date(2026, 3, 10)).count() == 1

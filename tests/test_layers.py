"""Bronze, Silver and Gold jobs against the plain-Python restatement of their rules."""

from __future__ import annotations

import pytest

from sensorflow.plans import layers as L
from sensorflow.sources.tables import read_table
from tests import brute_force as BF


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    tables = {n: _rows(read_table(spark, data_dir, n)) for n in
              ("telemetry_messages", "tenant_configs", "device_registry", "validation_rules")}
    expected = BF.run(tables["telemetry_messages"], tables["tenant_configs"],
                      tables["device_registry"], tables["validation_rules"])
    return data_dir, tables, expected


def test_bronze_and_dead_letters_cover_feed_once(spark, case):
    data_dir, tables, (bronze, dlq, _, _) = case
    got = _rows(L.bronze_ingest(spark, data_dir))
    got_dlq = _rows(L.bronze_dead_letter_routing(spark, data_dir))
    ids = [r["msg_id"] for r in got] + [r["msg_id"] for r in got_dlq]
    assert sorted(ids) == sorted(m["msg_id"] for m in tables["telemetry_messages"])
    assert {r["msg_id"]: r["reason_code"] for r in got_dlq} == \
        {r["msg_id"]: r["reason_code"] for r in dlq}


def test_bronze_envelope_values(spark, case):
    data_dir, _, (bronze, _, _, _) = case
    got = {r["msg_id"]: r for r in _rows(L.bronze_ingest(spark, data_dir))}
    assert set(got) == {r["msg_id"] for r in bronze}
    for exp in bronze:
        row = got[exp["msg_id"]]
        for col in ("tenant_id", "site_id", "device_id", "event_type", "event_id",
                    "ingest_date", "schema_version", "source_id", "payload"):
            assert row[col] == exp[col], (col, exp["msg_id"])
        assert (row["event_time_utc"] is None) == (exp["event_time_utc"] is None)
        if exp["event_time_utc"] is not None:
            assert row["event_time_utc"].replace(tzinfo=None) == \
                exp["event_time_utc"].replace(tzinfo=None)


def test_dead_letter_device_and_type(spark, case):
    data_dir, _, (_, dlq, _, _) = case
    got = {r["msg_id"]: r for r in _rows(L.bronze_dead_letter_routing(spark, data_dir))}
    for exp in dlq:
        row = got[exp["msg_id"]]
        assert row["device_id"] == exp.get("device_id")
        want_type = exp.get("event_type") if exp["reason_code"] == "EVENT_TYPE_NOT_ALLOWED" else None
        assert row["event_type"] == want_type


def test_silver_split_matches(spark, case):
    data_dir, _, (_, _, silver, quarantine) = case
    got = {r["msg_id"]: r for r in _rows(L.silver_validation(spark, data_dir))}
    got_q = {r["msg_id"]: r["violations"] for r in _rows(L.silver_quarantine(spark, data_dir))}
    assert got_q == {r["msg_id"]: r["violations"] for r in quarantine}
    assert set(got) == {r["msg_id"] for r in silver}
    for exp in silver:
        row = got[exp["msg_id"]]
        for col in ("temperature_f", "humidity_pct", "battery_pct", "firmware_version",
                    "sensor", "serial_number", "device_id", "event_id"):
            assert row[col] == exp[col], (col, exp["msg_id"])


def test_curated_all_dates_first_delivery(spark, case):
    data_dir, _, (_, _, silver, _) = case
    from sensorflow.plans.chain import LayerChain
    got = {(r["tenant_id"], r["event_id"]): r for r in _rows(LayerChain(spark, data_dir).curated())}
    exp = {(r["tenant_id"], r["event_id"]): r for r in BF.curate(silver)}
    assert set(got) == set(exp)
    for k, r in exp.items():
        assert got[k]["ingest_time_utc"] == r["ingest_time_utc"]


def test_curated_window_excludes_earlier_deliveries(spark, case):
    import datetime as dt
    data_dir, _, (_, _, silver, _) = case
    start, end = dt.date(2026, 3, 10), dt.date(2026, 3, 12)
    got = {(r["tenant_id"], r["event_id"]) for r in
           _rows(L.gold_curated_refresh(spark, data_dir, run_date=end, lookback_days=3))}
    exp = {(r["tenant_id"], r["event_id"]) for r in BF.curate(silver)
           if start <= r["ingest_date"] <= end}
    assert got == exp

"""Merges, backfills, replays and the layered platform job (with real writes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorflow.operators import gold as G
from sensorflow.operators import merge as M
from sensorflow.plans import maintenance as MT
from sensorflow.plans.chain import LayerChain
from sensorflow.sources.tables import CURATED_SCHEMA


def _curated_rows(spark, rows):
    base = dict(event_type="temp_humidity.v2", site_id="s", source_id="src", device_id="d",
                event_time_utc=dt.datetime(2026, 3, 5, 1), ingest_time_utc=dt.datetime(2026, 3, 5, 1, 1),
                temperature_f=50.0, humidity_pct=40.0, battery_pct=None, firmware_version=None,
                sensor=None, serial_number=None)
    full = [{**base, **r} for r in rows]
    cols = [c.split()[0] for c in CURATED_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], CURATED_SCHEMA)


def test_upsert_replaces_matches_and_is_idempotent(spark):
    d1, d2 = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
    target = _curated_rows(spark, [
        dict(tenant_id="a", event_id="e1", ingest_date=d1, temperature_f=1.0),
        dict(tenant_id="a", event_id="e1", ingest_date=d1, temperature_f=1.0),  # a stored copy
        dict(tenant_id="a", event_id="e2", ingest_date=d1),
        dict(tenant_id="a", event_id="E2", ingest_date=d1),                      # keys compare exactly
    ])
    updates = _curated_rows(spark, [
        dict(tenant_id="a", event_id="e1", ingest_date=d2, temperature_f=9.0),
        dict(tenant_id="b", event_id="e1", ingest_date=d2),
    ])
    once = M.upsert(target, updates)
    twice = M.upsert(once, updates)
    rows = {(r.tenant_id, r.event_id): r for r in once.collect()}
    assert set(rows) == {("a", "e1"), ("a", "e2"), ("a", "E2"), ("b", "e1")}
    assert rows[("a", "e1")].temperature_f == 9.0 and rows[("a", "e1")].ingest_date == d2
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_change_preview_is_null_safe(spark):
    d1 = dt.date(2026, 3, 5)
    target = _curated_rows(spark, [dict(tenant_id="a", event_id="e1", ingest_date=d1),
                                   dict(tenant_id="a", event_id="e2", ingest_date=d1, sensor="x")])
    updates = _curated_rows(spark, [dict(tenant_id="a", event_id="e1", ingest_date=d1),
                                    dict(tenant_id="a", event_id="e2", ingest_date=d1,
                                         temperature_f=51.0)])
    got = {r.event_id: (r.n_changed, r.changed_columns) for r in M.changed_columns(target, updates).collect()}
    assert got == {"e1": (0, []), "e2": (2, ["sensor", "temperature_f"])}


def test_backfill_replaces_range_only(spark):
    target = _curated_rows(spark, [
        dict(tenant_id="a", event_id="old-in", ingest_date=dt.date(2026, 3, 6)),
        dict(tenant_id="a", event_id="old-out", ingest_date=dt.date(2026, 3, 20)),
        dict(tenant_id="a", event_id="shared", ingest_date=dt.date(2026, 3, 1)),
    ])
    new = _curated_rows(spark, [
        dict(tenant_id="a", event_id="new-in", ingest_date=dt.date(2026, 3, 7)),
        dict(tenant_id="a", event_id="shared", ingest_date=dt.date(2026, 3, 8)),
        dict(tenant_id="a", event_id="new-out", ingest_date=dt.date(2026, 3, 25)),
    ])
    got = {(r.event_id, r.ingest_date) for r in
           M.replace_date_range(target, new, dt.date(2026, 3, 5), dt.date(2026, 3, 11)).collect()}
    assert got == {("old-out", dt.date(2026, 3, 20)), ("shared", dt.date(2026, 3, 1)),
                   ("new-in", dt.date(2026, 3, 7)), ("shared", dt.date(2026, 3, 8))}


def test_daily_window_and_backfill_query(spark, sf_small):
    assert G.daily_window(dt.date(2024, 1, 10), 3) == (dt.date(2024, 1, 8), dt.date(2024, 1, 10))
    out = MT.gold_backfill_range(spark, sf_small)
    inside = out.where(F.col("ingest_date").between(dt.date(2026, 3, 5), dt.date(2026, 3, 11)))
    expected = LayerChain(spark, sf_small).curated(dt.date(2026, 3, 5), dt.date(2026, 3, 11))
    assert inside.exceptAll(expected).count() == 0 and expected.exceptAll(inside).count() == 0


def test_dead_letter_replay_is_stable(spark, odd_dir):
    first = MT.dead_letter_replay(spark, odd_dir)
    rows = first.collect()
    assert len(rows) == first.select("dlq_id").distinct().count()
    assert {r.old_reason for r in rows} <= {"UNKNOWN_DEVICE", "EVENT_TYPE_NOT_ALLOWED", "CORRUPT_JSON",
                                            "MISSING_DEVICE_ID", "EMPTY_BODY"}
    accepted = [r for r in rows if r.outcome == "ACCEPTED"]
    assert all(r.event_id is not None and r.event_type is not None for r in accepted)


def test_silver_replay_releases_only_humidity_fixes(spark, sf_small):
    out = {r.msg_id: r for r in MT.silver_dead_letter_replay(spark, sf_small).collect()}
    quarantine = {r.msg_id: r for r in LayerChain(spark, sf_small).silver_dead_letters().collect()}
    assert set(out) == set(quarantine)
    for msg_id, r in out.items():
        if r.outcome == "ACCEPTED":
            assert quarantine[msg_id].violations == ["humidity_pct_range"]


def test_upsert_reads_updates_once(spark):
    # Made-up keys; a null key matches nothing.
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v long")
    updates = spark.range(1).select(F.explode(F.array(F.lit("b"), F.lit(None))).alias("k"), F.lit(1).cast("long").alias("v"))
    merged = M.upsert(target, updates, ["k"])
    assert sorted(map(tuple, merged.collect()), key=str) == [("a", 1), ("b", 1), (None, 1), (None, 3)]
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1

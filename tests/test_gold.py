"""Gold metrics, trends, rollups and configured windows against plain-Python computations."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from sensorflow.plans import layers as L
from sensorflow.plans import reports as P
from sensorflow.sources.tables import read_table
from tests import brute_force as BF


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _lag(r):
    """ingest_time_utc - event_time_utc, both read as UTC wall-clock times."""
    return r["ingest_time_utc"].replace(tzinfo=None) - r["event_time_utc"].replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def gold(request, spark):
    data_dir = request.getfixturevalue(request.param)
    t = {n: _rows(read_table(spark, data_dir, n)) for n in
         ("telemetry_messages", "tenant_configs", "device_registry", "validation_rules", "tenant_grains")}
    _, _, silver, _ = BF.run(t["telemetry_messages"], t["tenant_configs"], t["device_registry"],
                             t["validation_rules"])
    return data_dir, t, silver, BF.curate(silver)


def _trunc(ts, grain):
    ts = ts.replace(tzinfo=None)
    if grain == "day":
        return ts.replace(hour=0, minute=0, second=0, microsecond=0)
    return ts.replace(minute=0, second=0, microsecond=0)


def _metrics(curated, grain_of):
    groups = collections.defaultdict(list)
    for r in curated:
        g = grain_of(r)
        key = (r["tenant_id"], r["event_type"], r["ingest_date"], r["site_id"], r["source_id"], g,
               _trunc(r["event_time_utc"], g))
        groups[key].append(r)
    out = {}
    for k, rows in groups.items():
        temps = [r["temperature_f"] for r in rows if r["temperature_f"] is not None]
        hums = [r["humidity_pct"] for r in rows if r["humidity_pct"] is not None]
        out[k] = dict(event_count=len(rows), n_temperature_f=len(temps), n_humidity_pct=len(hums),
                      sum_temperature_f=sum(temps) if temps else None,
                      min_temperature_f=min(temps) if temps else None,
                      max_temperature_f=max(temps) if temps else None,
                      avg_temperature_f=sum(temps) / len(temps) if temps else None,
                      avg_humidity_pct=sum(hums) / len(hums) if hums else None)
    return out


def _grain_lookup(t):
    grains = {}
    for g in t["tenant_grains"]:
        grains.setdefault((g["tenant_id"], g["event_type"]), g["grain"])
    return lambda r: grains.get((r["tenant_id"], r["event_type"]), "hour")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b))


def test_metrics_at_configured_grain(spark, gold):
    data_dir, t, _, curated = gold
    got = {tuple(r[c] if c != "event_time_bucket" else r[c].replace(tzinfo=None) for c in
                 ("tenant_id", "event_type", "ingest_date", "site_id", "source_id", "grain",
                  "event_time_bucket")): r for r in _rows(L.gold_metrics_refresh(spark, data_dir))}
    want = _metrics(curated, _grain_lookup(t))
    assert set(got) == set(want)
    for k, w in want.items():
        for col, val in w.items():
            assert _close(got[k][col], val), (k, col)


def test_trend_merges_sums_not_averages(spark, gold):
    data_dir, t, _, curated = gold
    tenant = "coldchain_north"
    got = _rows(L.tenant_hourly_trend(spark, data_dir, tenant))
    grain_of = _grain_lookup(t)
    groups = collections.defaultdict(list)
    for r in curated:
        if r["tenant_id"] == tenant:
            groups[(r["event_type"], _trunc(r["event_time_utc"], grain_of(r)))].append(r)
    want = []
    for (et, b), rows in groups.items():
        temps = [r["temperature_f"] for r in rows if r["temperature_f"] is not None]
        hums = [r["humidity_pct"] for r in rows if r["humidity_pct"] is not None]
        want.append((b, et, len(rows), sum(temps) / len(temps) if temps else None,
                     sum(hums) / len(hums) if hums else None))
    want.sort(key=lambda x: (x[0], x[1]))
    assert [(r["event_time_bucket"].replace(tzinfo=None), r["event_type"], r["event_count"])
            for r in got] == [w[:3] for w in want]
    for r, w in zip(got, want):
        assert _close(r["avg_temperature_f"], w[3]) and _close(r["avg_humidity_pct"], w[4])


def test_daily_rollup_equals_direct_daily(spark, gold):
    data_dir, _, _, curated = gold
    got = {(r["tenant_id"], r["event_type"], r["ingest_date"], r["site_id"], r["source_id"],
            r["day_bucket"].replace(tzinfo=None)): r for r in _rows(L.metrics_daily_rollup(spark, data_dir))}
    want = {k[:5] + (k[6],): v for k, v in _metrics(curated, lambda r: "day").items()}
    assert set(got) == set(want)
    for k, w in want.items():
        for col in ("event_count", "avg_temperature_f", "min_temperature_f", "max_temperature_f",
                    "avg_humidity_pct"):
            assert _close(got[k][col], w[col]), (k, col)


def _window(cfg, today=dt.date(2026, 3, 31)):
    if cfg["gold_mode"] == "daily":
        run = cfg["run_date"] or today
        back = cfg["lookback_days"] or 1
        return run - dt.timedelta(days=back - 1), run
    return cfg["start_date"], cfg["end_date"]


def test_config_windows(spark, gold):
    data_dir, t, _, curated = gold
    got = {(r["tenant_id"], r["event_id"]) for r in _rows(L.config_window_curated(spark, data_dir))}
    want = set()
    cfgs = {c["tenant_id"]: c for c in t["tenant_configs"]}
    for r in curated:
        cfg = cfgs.get(r["tenant_id"])
        if not cfg or not cfg["curated_enabled"]:
            continue
        lo, hi = _window(cfg)
        if lo is not None and hi is not None and lo <= r["ingest_date"] <= hi:
            want.add((r["tenant_id"], r["event_id"]))
    assert got == want


def test_site_export_only_that_tenant(spark, gold):
    data_dir, _, _, curated = gold
    got = {r["event_id"] for r in _rows(L.tenant_site_export(spark, data_dir, "pharma_store_2"))}
    assert got == {r["event_id"] for r in curated if r["tenant_id"] == "pharma_store_2"}
    sites = {r["site_id"] for r in curated if r["tenant_id"] == "pharma_store_2" and r["site_id"]}
    if sites:
        site = sorted(sites)[0]
        got = {r["event_id"] for r in _rows(L.tenant_site_export(spark, data_dir, "pharma_store_2", site))}
        assert got == {r["event_id"] for r in curated
                       if r["tenant_id"] == "pharma_store_2" and r["site_id"] == site}


def test_gold_summary(spark, gold):
    data_dir, t, _, curated = gold
    day = dt.date(2026, 3, 31)
    rows = {r["table_name"]: r for r in _rows(P.gold_summary(spark, data_dir))}
    cur = [r for r in curated if r["ingest_date"] == day]
    assert rows["curated"]["row_count"] == len(cur)
    assert rows["curated"]["tenant_ids"] == sorted({r["tenant_id"] for r in cur})
    assert rows["curated"]["source_ids"] == sorted({r["source_id"] for r in cur if r["source_id"]})
    metrics = [k for k in _metrics(curated, _grain_lookup(t)) if k[2] == day]
    assert rows["metrics"]["row_count"] == len(metrics)


def test_simple_daily_reports(spark, gold):
    data_dir, _, silver, curated = gold
    late = {(r["tenant_id"], r["ingest_date"]): (r["events"], r["late_events"], r["future_events"])
            for r in _rows(P.late_event_share(spark, data_dir))}
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in curated:
        w = want[(r["tenant_id"], r["ingest_date"])]
        w[0] += 1
        w[1] += _lag(r).total_seconds() > 3600
        w[2] += _lag(r).total_seconds() < 0
    assert late == {k: tuple(v) for k, v in want.items()}

    adoption = {(r["tenant_id"], r["ingest_date"]): (r["v1_events"], r["v2_events"])
                for r in _rows(P.version_adoption_daily(spark, data_dir))}
    want = collections.defaultdict(lambda: [0, 0])
    for r in curated:
        w = want[(r["tenant_id"], r["ingest_date"])]
        w[0] += r["event_type"] == "temp_humidity.v1"
        w[1] += r["event_type"] == "temp_humidity.v2"
    assert adoption == {k: tuple(v) for k, v in want.items()}

    lat = {(r["tenant_id"], r["ingest_date"]): (r["rows"], r["max_latency_ms"], r["min_latency_ms"])
           for r in _rows(P.batch_latency(spark, data_dir))}
    groups = collections.defaultdict(list)
    for r in silver:
        d = _lag(r)
        groups[(r["tenant_id"], r["ingest_date"])].append(
            (d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds) // 1000)
    assert lat == {k: (len(v), max(v), min(v)) for k, v in groups.items()}


def test_lag_percentiles_within_rank_tolerance(spark, gold):
    import math
    data_dir, _, silver, _ = gold
    groups = collections.defaultdict(list)
    for r in silver:
        groups[(r["tenant_id"], r["ingest_date"])].append(
            _lag(r).total_seconds())
    for r in _rows(P.arrival_lag_percentiles(spark, data_dir)):
        values = sorted(groups[(r["tenant_id"], r["ingest_date"])])
        n = len(values)
        assert r["rows"] == n
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(r[col], abs=1e-6)]
            assert any(abs(k - target) <= tol for k in ranks), (r, col)

"""Reports and device analytics against plain-Python computations over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from sensorflow.plans import devices as D
from sensorflow.plans import registry as R
from sensorflow.plans import reports as P
from sensorflow.sources.tables import read_table
from tests import brute_force as BF


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def world(request, spark):
    data_dir = request.getfixturevalue(request.param)
    t = {n: _rows(read_table(spark, data_dir, n)) for n in
         ("telemetry_messages", "tenant_configs", "device_registry", "validation_rules",
          "tenant_grains", "dead_letters")}
    bronze, dlq, silver, quarantine = BF.run(t["telemetry_messages"], t["tenant_configs"],
                                             t["device_registry"], t["validation_rules"])
    curated = BF.curate(silver)
    return data_dir, t, bronze, dlq, silver, quarantine, curated


def test_bronze_daily_counts_order_and_values(spark, world):
    data_dir, _, bronze, *_ = world
    got = [(r["ingest_date"], r["tenant_id"], r["n"]) for r in _rows(P.bronze_daily_counts(spark, data_dir))]
    c = collections.Counter((r["ingest_date"], r["tenant_id"]) for r in bronze)
    exp = sorted(((d, t, n) for (d, t), n in c.items()), key=lambda x: (-x[0].toordinal(), x[1]))
    assert got == exp


def test_dead_letter_summary(spark, world):
    data_dir, t, _, dlq, _, quarantine, _ = world
    got = {(r["layer"], r["tenant_id"], r["ingest_date"], r["reason"]): r["n"]
           for r in _rows(P.dead_letter_summary(spark, data_dir))}
    exp = collections.Counter()
    arrival = {m["msg_id"]: m["arrival_time"] for m in t["telemetry_messages"]}
    for r in dlq:
        exp[("bronze", r["tenant_id"], arrival[r["msg_id"]].astimezone(dt.timezone.utc).date(),
             r["reason_code"])] += 1
    for r in quarantine:
        for v in r["violations"]:
            exp[("silver", r["tenant_id"], r["ingest_date"], v)] += 1
    assert got == dict(exp)


def test_sla_report_balances(spark, world):
    data_dir, t, *_ = world
    rows = _rows(P.sla_report(spark, data_dir))
    assert all(r["balanced"] for r in rows)
    assert sum(r["messages"] for r in rows) == len(t["telemetry_messages"])


def test_partition_load_report(spark, world):
    data_dir, t, *_ = world
    got = {r["partition_no"]: r for r in _rows(P.partition_load_report(spark, data_dir))}
    by_part = collections.defaultdict(list)
    for m in t["telemetry_messages"]:
        if m["partition_no"] is not None:
            by_part[m["partition_no"]].append(m)
    assert set(got) == set(by_part)
    for p, msgs in by_part.items():
        keys = collections.Counter(m["partition_key"] for m in msgs if m["partition_key"] is not None)
        top = min(keys.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8"))) if keys else (None, 0)
        r = got[p]
        assert r["messages"] == len(msgs)
        assert r["body_bytes"] == sum(len(m["body"].encode("utf-8")) for m in msgs if m["body"] is not None)
        assert r["distinct_keys"] == len(keys)
        assert (r["top_key"], r["top_key_messages"]) == top


def test_top_talkers(spark, world):
    data_dir, _, bronze, *_ = world
    got = {(r["tenant_id"], r["rank"]): (r["device_id"], r["messages"])
           for r in _rows(P.top_talker_devices(spark, data_dir))}
    per = collections.defaultdict(collections.Counter)
    for r in bronze:
        per[r["tenant_id"]][r["device_id"]] += 1
    exp = {}
    for tenant, c in per.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (dev, n) in enumerate(ranked, 1):
            exp[(tenant, i)] = (dev, n)
    assert got == exp


def test_redelivery_report(spark, world):
    data_dir, _, bronze, *_ = world
    got = {(r["tenant_id"], r["first_date"]): r for r in _rows(P.redelivery_report(spark, data_dir))}
    events = collections.defaultdict(list)
    for r in bronze:
        events[(r["tenant_id"], r["event_id"])].append(r)
    exp = {}
    for (tenant, _), rows in events.items():
        rows.sort(key=lambda r: (r["ingest_time_utc"], r["msg_id"]))
        first = rows[0]
        k = (tenant, first["ingest_date"])
        e = exp.setdefault(k, {"events": 0, "deliveries": 0, "redelivered_events": 0,
                               "cross_day_deliveries": 0, "max_delay_s": 0.0})
        e["events"] += 1
        e["deliveries"] += len(rows)
        e["redelivered_events"] += len(rows) >= 2
        e["cross_day_deliveries"] += sum(r["ingest_date"] != first["ingest_date"] for r in rows)
        delay = (rows[-1]["ingest_time_utc"] - first["ingest_time_utc"]).total_seconds()
        e["max_delay_s"] = max(e["max_delay_s"], delay)
    assert set(got) == set(exp)
    for k, e in exp.items():
        for col, val in e.items():
            assert got[k][col] == pytest.approx(val), (k, col)


def test_active_devices_exact(spark, world):
    data_dir, _, bronze, *_ = world
    got = {(r["tenant_id"], r["ingest_date"]): (r["messages"], r["approx_devices"])
           for r in _rows(P.active_devices_daily_approx(spark, data_dir))}
    msgs, devs = collections.Counter(), collections.defaultdict(set)
    for r in bronze:
        k = (r["tenant_id"], r["ingest_date"])
        msgs[k] += 1
        devs[k].add(r["device_id"])
    assert got == {k: (msgs[k], len(devs[k])) for k in msgs}


def _ordered(curated):
    per = collections.defaultdict(list)
    for r in curated:
        per[(r["tenant_id"], r["device_id"])].append(r)
    for rows in per.values():
        rows.sort(key=lambda r: (r["event_time_utc"], r["event_id"].encode("utf-8")))
    return per


def test_outage_gaps(spark, world):
    data_dir, *_, curated = world
    got = sorted((r["tenant_id"], r["device_id"], r["gap_start"].replace(tzinfo=None),
                  round(r["gap_minutes"], 6)) for r in _rows(D.device_outage_gaps(spark, data_dir)))
    exp = []
    for (t, d), rows in _ordered(curated).items():
        for a, b in zip(rows, rows[1:]):
            gap = (b["event_time_utc"] - a["event_time_utc"]).total_seconds() / 60
            if gap > 30:
                exp.append((t, d, a["event_time_utc"].replace(tzinfo=None), round(gap, 6)))
    assert got == sorted(exp)


def test_excursion_episodes(spark, world):
    data_dir, *_, curated = world
    tenants = ("coldchain_north", "pharma_store_2")
    got = sorted((r["tenant_id"], r["device_id"], r["start_event_id"], r["readings"],
                  r["min_temperature_f"], r["max_temperature_f"])
                 for r in _rows(D.temperature_excursion_episodes(spark, data_dir)))
    exp = []
    chosen = [r for r in curated if r["tenant_id"] in tenants and r["temperature_f"] is not None]
    for (t, d), rows in _ordered(chosen).items():
        run = []
        for r in rows + [None]:
            out = r is not None and not (35.6 <= r["temperature_f"] <= 46.4)
            if out:
                run.append(r)
            elif run:
                temps = [x["temperature_f"] for x in run]
                exp.append((t, d, run[0]["event_id"], len(run), min(temps), max(temps)))
                run = []
    assert got == sorted(exp)


def test_rolling_24h(spark, world):
    data_dir, *_, curated = world
    got = {(r["tenant_id"], r["event_id"]): (r["n_24h"], r["avg_24h"])
           for r in _rows(D.rolling_24h_temperature(spark, data_dir))}
    for (t, d), rows in _ordered(curated).items():
        for r in rows:
            window = [x["temperature_f"] for x in rows
                      if r["event_time_utc"] - dt.timedelta(hours=24) < x["event_time_utc"] <= r["event_time_utc"]
                      and x["temperature_f"] is not None]
            n, avg = got[(t, r["event_id"])]
            assert n == len(window)
            if window:
                assert avg == pytest.approx(sum(window) / len(window))
            else:
                assert avg is None


def test_device_last_reading(spark, world):
    data_dir, *_, curated = world
    got = {(r["tenant_id"], r["device_id"]): (r["event_id"], r["readings"])
           for r in _rows(D.device_last_reading(spark, data_dir))}
    per = collections.defaultdict(list)
    for r in curated:
        per[(r["tenant_id"], r["device_id"])].append(r)
    exp = {}
    for k, rows in per.items():
        best = max(rows, key=lambda r: (r["event_time_utc"], r["ingest_time_utc"],
                                        [-b for b in r["event_id"].encode("utf-8")] + [1]))
        exp[k] = (best["event_id"], len(rows))
    assert got == exp


def test_temperature_outliers(spark, world):
    data_dir, *_, curated = world
    got = {(r["tenant_id"], r["event_id"]) for r in _rows(D.temperature_outliers(spark, data_dir))}
    groups = collections.defaultdict(list)
    for r in curated:
        if r["temperature_f"] is not None:
            groups[(r["tenant_id"], r["device_id"], r["event_time_utc"].date())].append(r)
    exp = set()
    for rows in groups.values():
        temps = [r["temperature_f"] for r in rows]
        mean = sum(temps) / len(temps)
        sd = math.sqrt(sum((x - mean) ** 2 for x in temps) / len(temps))
        if sd > 1e-9:
            exp |= {(r["tenant_id"], r["event_id"]) for r in rows
                    if abs((r["temperature_f"] - mean) / sd) > 3}
    assert got == exp


def test_cross_tenant_device_ids(spark, world):
    data_dir, t, *_ = world
    got = {r["device_id"]: (r["n_tenants"], r["tenants"]) for r in _rows(R.cross_tenant_device_ids(spark, data_dir))}
    per = collections.defaultdict(set)
    for r in t["device_registry"]:
        per[r["device_id"]].add(r["tenant_id"])
    exp = {d: (len(ts), sorted(ts)) for d, ts in per.items() if len(ts) >= 2}
    assert got == exp


def test_humidity_excursion_episodes(spark, world):
    data_dir, *_, curated = world
    got = sorted((r["tenant_id"], r["device_id"], r["start_event_id"], r["readings"])
                 for r in _rows(D.humidity_excursion_episodes(spark, data_dir)))
    exp = []
    chosen = [r for r in curated if r["humidity_pct"] is not None]
    for (t, d), rows in _ordered(chosen).items():
        run = []
        for r in rows + [None]:
            if r is not None and not (30.0 <= r["humidity_pct"] <= 60.0):
                run.append(r)
            elif run:
                exp.append((t, d, run[0]["event_id"], len(run)))
                run = []
    assert got == sorted(exp)


def test_device_quarantine_rates(spark, world):
    data_dir, _, bronze, _, _, quarantine, _ = world
    got = {(r["tenant_id"], r["device_id"], r["event_type"]): r
           for r in _rows(D.device_quarantine_rates(spark, data_dir))}
    events = collections.Counter((r["tenant_id"], r["device_id"], r["event_type"]) for r in bronze)
    bad = collections.Counter((r["tenant_id"], r["device_id"], r["event_type"]) for r in quarantine)
    checks = collections.defaultdict(collections.Counter)
    for r in quarantine:
        for v in r["violations"]:
            checks[(r["tenant_id"], r["device_id"], r["event_type"])][v] += 1
    assert set(got) == set(events)
    for k, n in events.items():
        assert (got[k]["events"], got[k]["quarantined"]) == (n, bad[k])
        if checks[k]:
            top = min(checks[k].items(), key=lambda kv: (-kv[1], kv[0]))
            assert (got[k]["top_failed_check"], got[k]["top_failed_check_events"]) == top
        else:
            assert got[k]["top_failed_check"] is None

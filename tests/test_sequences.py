"""Chunked per-group sequence operators against brute force on generated rows.

Rows are generated for the test: several groups, one much larger than the
rest and spread over many days, equal timestamps, and single-row groups.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.operators import sequences as Q

BASE = dt.datetime(2026, 3, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),        # the hot device dominates
              st.integers(min_value=0, max_value=6 * 24 * 60),          # minutes over six days
              st.one_of(st.none(), st.floats(min_value=20, max_value=60, allow_nan=False))),
    min_size=1, max_size=60)


def _df(spark, rows):
    data = [("t", dev, f"e{i:03d}", BASE + dt.timedelta(minutes=m), temp)
            for i, (dev, m, temp) in enumerate(rows)]
    return spark.createDataFrame(
        data, "tenant_id string, device_id string, event_id string, event_time_utc timestamp, "
              "temperature_f double")


def _ordered(rows):
    per = {}
    for i, (dev, m, temp) in enumerate(rows):
        per.setdefault(dev, []).append((BASE + dt.timedelta(minutes=m), f"e{i:03d}", temp))
    return {k: sorted(v) for k, v in per.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_consecutive_pairs(spark, rows):
    got = sorted((r.device_id, r.prev_event_id, r.next_event_id) for r in
                 Q.consecutive_pairs(_df(spark, rows), ["tenant_id", "device_id"], "event_time_utc",
                                     "event_id", []).collect())
    want = sorted((dev, a[1], b[1]) for dev, seq in _ordered(rows).items() for a, b in zip(seq, seq[1:]))
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_running_positions(spark, rows):
    hot = F.coalesce(F.col("temperature_f") > 40, F.lit(False))
    got = {(r.device_id, r.event_id): (r._pos, r._flag_cum) for r in
           Q.running_positions(_df(spark, rows), ["tenant_id", "device_id"], "event_time_utc",
                               "event_id", hot).collect()}
    for dev, seq in _ordered(rows).items():
        cum = 0
        for pos, (_, eid, temp) in enumerate(seq, 1):
            cum += temp is not None and temp > 40
            assert got[(dev, eid)] == (pos, cum)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_trailing_window(spark, rows):
    out = Q.trailing_window(_df(spark, rows), ["tenant_id", "device_id"], "event_time_utc",
                            24 * 3600, "temperature_f", key=["event_id"])
    got = {r.event_id: (r._n, r._sum) for r in out.collect()}
    for dev, seq in _ordered(rows).items():
        for t, eid, _ in seq:
            window = [x[2] for x in seq if t - dt.timedelta(hours=24) < x[0] <= t and x[2] is not None]
            n, total = got[eid]
            assert n == len(window)
            assert (total is None) if not window else abs(total - sum(window)) < 1e-9


def test_trailing_window_forgets_a_huge_reading(spark):
    # Made-up readings: one of 1e18, one just inside and one exactly a day after it, and a lone one four days later.
    day = 24 * 60
    out = Q.trailing_window(_df(spark, [("hot", 0, 1e18), ("hot", day - 1, 1.0), ("hot", day, 70.0), ("hot", 5 * day, 70.0)]),
                            ["tenant_id", "device_id"], "event_time_utc", 24 * 3600, "temperature_f", key=["event_id"])
    assert {r.event_id: (r._n, r._sum) for r in out.collect()} == {
        "e000": (1, 1e18), "e001": (2, 1e18 + 1.0), "e002": (2, 71.0), "e003": (1, 70.0)}


def test_top_k_matches_plain_ranking(spark):
    # Made-up counts: 200 devices in one tenant, ties broken by device id.
    rows = [("t", f"d{i:03d}", (i * 37) % 11) for i in range(200)] + [("u", "only", 5)]
    df = spark.createDataFrame(rows, "tenant_id string, device_id string, n long")
    got = [(r.tenant_id, r.rank, r.device_id) for r in
           Q.top_k_per_group(df, ["tenant_id"], [F.desc("n"), F.asc("device_id")], 10,
                             salt_by="device_id", salt_buckets=8).orderBy("tenant_id", "rank").collect()]
    want = sorted(rows[:200], key=lambda r: (-r[2], r[1]))[:10]
    assert got == [("t", i + 1, r[1]) for i, r in enumerate(want)] + [("u", 1, "only")]

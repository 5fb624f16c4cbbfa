"""The message trace and the hourly device series against plain-Python versions over the layers' rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from sensorflow.plans import devices, reports
from sensorflow.plans.chain import LayerChain


def test_every_message_has_one_outcome(spark, odd_dir):
    chain = LayerChain(spark, odd_dir)
    want, deliveries = {}, defaultdict(list)
    for r in chain.bronze_dead_letters().collect():
        want[r.msg_id] = ("BRONZE_REJECTED", [r.reason_code], None, None)
    for r in chain.silver_dead_letters().collect():
        want[r.msg_id] = ("SILVER_REJECTED", r.violations, r.event_id, None)
    for r in chain.silver().collect():
        deliveries[r.tenant_id, r.event_id].append((r.ingest_time_utc, r.msg_id))
    for (_, event_id), copies in deliveries.items():
        first = min(copies)[1]
        for _, msg_id in copies:
            want[msg_id] = ("CURATED" if msg_id == first else "DUPLICATE", [], event_id, first)
    found = reports.message_trace(spark, odd_dir).collect()
    assert len(found) == len(want) and {r.msg_id: (r.outcome, r.reasons, r.event_id, r.kept_msg_id) for r in found} == want
    assert {r.outcome for r in found} == {"BRONZE_REJECTED", "SILVER_REJECTED", "CURATED", "DUPLICATE"}


def test_hours_without_readings_carry_the_last_value(spark, sf_small):
    first, last = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 12, 23)
    readings = defaultdict(lambda: defaultdict(list))
    for r in LayerChain(spark, sf_small).curated().collect():
        readings[r.tenant_id, r.device_id][r.event_time_utc.replace(minute=0, second=0)].append(r.temperature_f)
    want = {}
    for device, hours in readings.items():
        means = {h: sum(v) / len(v) for h, known in hours.items() if (v := [x for x in known if x is not None])}
        for k in range(72):
            hour = first + dt.timedelta(hours=k)
            earlier = [h for h in means if h <= hour]
            want[(*device, hour)] = (len(hours.get(hour, ())), means.get(hour), means[max(earlier)] if earlier else None)
    found = {(r.tenant_id, r.device_id, r.hour_start): (r.event_count, r.avg_temperature_f, r.filled_temperature_f)
             for r in devices.device_hourly_series(spark, sf_small, first, last).collect()}
    assert set(found) == set(want)
    for key, (count, mean, filled) in want.items():
        assert found[key] == (count, pytest.approx(mean), pytest.approx(filled))

"""Battery forecasts, sensor drift and onboarding previews against plain Python over the layers' rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from sensorflow.operators import silver as S
from sensorflow.plans import devices, layers, onboarding
from sensorflow.plans.chain import LayerChain
from sensorflow.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("which", ["sf_small", "odd_dir"])


def _day(t: dt.datetime) -> float:
    return (t - dt.datetime(2026, 3, 1)) / dt.timedelta(days=1)


def _line(x: list[float], y: list[float]) -> tuple[float, float]:
    """Slope, and the line's value at the largest x."""
    dx, dy = np.array(x) - np.mean(x), np.array(y) - np.mean(y)
    slope = float(dx @ dy / (dx @ dx))
    return slope, float(np.mean(y) + slope * dx.max())


@pytest.fixture(scope="module")
def curated(spark, sf_small, odd_dir):
    return {d: LayerChain(spark, d).curated().collect() for d in (sf_small, odd_dir)}


@FOLDERS
def test_battery_forecast(spark, request, curated, which):
    folder = request.getfixturevalue(which)
    levels = defaultdict(list)
    for r in curated[folder]:
        if r.battery_pct is not None:
            levels[r.tenant_id, r.device_id].append((r.event_time_utc, r.battery_pct))
    got = {(r.tenant_id, r.device_id): r for r in devices.battery_depletion_forecast(spark, folder).collect()}
    assert set(got) == {k for k, v in levels.items() if len({t for t, _ in v}) > 1}
    for key, r in got.items():
        slope, level = _line([_day(t) for t, _ in levels[key]], [v for _, v in levels[key]])
        assert (r.readings, r.last_event_time) == (len(levels[key]), max(levels[key])[0])
        assert (r.slope_pct_per_day, r.level_pct) == pytest.approx((slope, level), rel=1e-6, abs=1e-6)
        assert r.days_left == (None if r.slope_pct_per_day >= -0.01 else pytest.approx(max(0, -level / slope), rel=1e-5, abs=1e-6))


@FOLDERS
def test_sensor_drift(spark, request, curated, which):
    folder = request.getfixturevalue(which)
    readings, hours, offsets = defaultdict(list), defaultdict(dict), defaultdict(dict)
    for r in curated[folder]:
        if r.temperature_f is not None:
            hour = r.event_time_utc.replace(minute=0, second=0, microsecond=0)
            readings[r.tenant_id, r.site_id, hour, r.device_id].append(r.temperature_f)
    for (tenant, site, hour, device), values in readings.items():
        hours[tenant, site, hour][device] = mean(values)
    for (tenant, site, hour), means in hours.items():
        if len(means) >= 3:
            for device, value in means.items():
                offsets[tenant, site, device][hour] = value - median(means.values())
    want = {k: v for k, v in offsets.items() if len(v) > 1}
    got = {(r.tenant_id, r.site_id, r.device_id): r for r in devices.sensor_calibration_drift(spark, folder).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        assert (r.hours, r.first_hour, r.last_hour) == (len(want[key]), min(want[key]), max(want[key]))
        slope, _ = _line([_day(h) for h in want[key]], list(want[key].values()))
        assert (r.mean_offset_f, r.drift_f_per_day) == pytest.approx((mean(want[key].values()), slope), abs=1e-6)


def _violations(spark, folder: str, rows: list, event_type: str) -> dict[int, list[str]]:
    """The checks that rejected messages would fail as events of one type."""
    chain = LayerChain(spark, folder)
    ids = {r.msg_id for r in rows}
    judged = S.validate(chain.classified().where("reason_code is not null").selectExpr(
        "msg_id", "payload", "event_time_utc", f"'{event_type}' event_type"), S.RuleSet.from_table(chain.tables.validation_rules))
    return {r.msg_id: r.violations for r in judged.select("msg_id", "violations").collect() if r.msg_id in ids}


@FOLDERS
def test_onboarding_preview(spark, request, which):
    folder = request.getfixturevalue(which)
    rejected = defaultdict(list)
    for r in layers.bronze_dead_letter_routing(spark, folder).where("reason_code = 'EVENT_TYPE_NOT_ALLOWED'").collect():
        rejected[r.event_type].append(r)
    with_rules = {r.event_type for r in read_table(spark, folder, "validation_rules").collect()}
    want = {}
    for event_type, rows in rejected.items():
        failed = _violations(spark, folder, rows, event_type)
        for tenant in {r.tenant_id for r in rows}:
            own = [r for r in rows if r.tenant_id == tenant]
            bad = [failed[r.msg_id] for r in own if failed[r.msg_id]]
            want[tenant, event_type] = (len(own), len({r.device_id for r in own}), len(own) - len(bad), len(bad),
                                        sorted({v for names in bad for v in names}), event_type in with_rules)
    assert {(r[0], r[1]): tuple(r[2:]) for r in onboarding.event_type_onboarding_preview(spark, folder).collect()} == want


@FOLDERS
def test_registry_proposal(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = layers.bronze_dead_letter_routing(spark, folder).where("reason_code = 'UNKNOWN_DEVICE'").collect()
    with_rules = {r.event_type for r in read_table(spark, folder, "validation_rules").collect()}
    allowed = {r.tenant_id: [t for t in r.allowed_event_types if t in with_rules] for r in read_table(spark, folder, "tenant_configs").collect()}
    failed = {t: _violations(spark, folder, rows, t) for t in {t for types in allowed.values() for t in types}}
    registered = defaultdict(set)
    for r in read_table(spark, folder, "device_registry").collect():
        registered[r.tenant_id, r.device_id.strip(" ").lower()].add(r.device_id)
    messages, passing = Counter(), defaultdict(Counter)
    for r in rows:
        messages[r.tenant_id, r.device_id] += 1
        passing[r.tenant_id, r.device_id].update(t for t in allowed.get(r.tenant_id, []) if not failed[t][r.msg_id])
    want = {}
    for (tenant, device), n in messages.items():
        best = max(allowed.get(tenant, []), key=lambda t: passing[tenant, device][t], default=None)
        count = passing[tenant, device][best]
        want[tenant, device] = (best if count else None, n, count, min(registered[tenant, device.strip(" ").lower()], default=None))
    assert {(r[0], r[1]): tuple(r[2:]) for r in onboarding.device_registry_proposal(spark, folder).collect()} == want

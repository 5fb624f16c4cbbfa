"""Queries against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from sensorflow.plans import registry as R
from sensorflow.plans import reports as P

TABLES = ["telemetry_messages", "tenant_configs", "tenant_grains", "validation_rules",
          "device_registry", "dead_letters", "curated_readings"]

CASES = [
    (R.cross_tenant_device_ids, R.CROSS_TENANT_DEVICE_IDS_SQL),
    (R.config_validation, R.CONFIG_VALIDATION_SQL),
    (P.partition_load_report, P.PARTITION_LOAD_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    got_df = query(spark, data_dir)
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=repr)
    assert got == want


def test_cross_tenant_ids_on_built_registry(spark):
    import datetime as dt
    import tempfile
    from sensorflow.sources.tables import DEVICE_REGISTRY_SCHEMA
    when = dt.datetime(2026, 1, 1)
    # Made-up registry rows: repeats, tenant ids differing only in case, padded device ids.
    rows = [("t1", "dev-1", "temp_humidity.v1", when), ("t1", "dev-1", "temp_humidity.v1", when),
            ("t2", "dev-1", "temp_humidity.v2", when), ("T1", "dev-2", "temp_humidity.v1", when),
            ("t1", "dev-2", "temp_humidity.v1", when), ("t1", " dev-3", "temp_humidity.v1", when),
            ("t2", "dev-3", "temp_humidity.v1", when), ("t3", "dev-4", "temp_humidity.v2", when)]
    folder = tempfile.mkdtemp(prefix="registry-")
    spark.createDataFrame(rows, DEVICE_REGISTRY_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/device_registry.parquet")
    got = sorted(tuple(_norm(v) for v in r) for r in R.cross_tenant_device_ids(spark, folder).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW device_registry AS SELECT * FROM read_parquet('{folder}/device_registry.parquet/*.parquet')")
    want = sorted(tuple(_norm(v) for v in r) for r in con.execute(R.CROSS_TENANT_DEVICE_IDS_SQL).fetchall())
    assert got == want == [("dev-1", 2, ("t1", "t2"), ("temp_humidity.v1", "temp_humidity.v2")),
                           ("dev-2", 2, ("T1", "t1"), ("temp_humidity.v1",))]

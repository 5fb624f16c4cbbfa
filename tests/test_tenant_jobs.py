"""Jobs started from tenant configuration: one ingest per tenant, one Gold run per chosen type."""

from __future__ import annotations

import pytest
from sensorflow.sources.tables import TENANT_CONFIG_SCHEMA
from sensorflow.streaming.tenants import configured_ingests
from tests.test_stored_layers import feed, registry

V1, V2 = "temp_humidity.v1", "temp_humidity.v2"


def config(spark, *rows):
    """Rows of (tenant_id, source_system, source_id, allowed types, run_minutes)."""
    full = [(t, "site", "dev", kind, source, "store://x/dev", allowed, "daily", None, 1, None, None, True, True, minutes)
            for t, kind, source, allowed, minutes in rows]
    return spark.createDataFrame(full, TENANT_CONFIG_SCHEMA)


def test_configuration_fills_in_defaults(spark):
    tenants = config(spark, ("a", " EventHub ", " hub ", [V1], None), ("b", None, " ", [V1], -3), ("c", "landing", None, [V1], 0))
    read = lambda **o: [(i.source, i.source_id, i.run_minutes) for i in configured_ingests(tenants, **o)]
    assert read() == [("eventhub", "hub", 5), ("eventhub", "default_source", 1), ("landing", "default_source", 0)]
    assert read(source="Landing", run_minutes=7)[0] == ("landing", "hub", 7)

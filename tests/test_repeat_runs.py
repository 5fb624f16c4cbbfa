"""Runs that follow each other, and identities that must not collide."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.json import strict_object
from sensorflow.functions.times import parse_utc
from sensorflow.sources import feed as FD


@pytest.mark.parametrize("body, valid", [
    ('{"a": 1}', True), (' \n{"a": {"b": [1, 2]}}\t', True), ("{}", True),
    ('{"a": 1} {"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1}}', False), ('{"a": 1} junk}', False),
    ('{"a": 1}]', False), ("[{}]", False), ("1", False), ("", False), ('{"a": 1', False), ("{'a': 1}", False)])
def test_only_one_json_object_is_a_body(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(strict_object(F.col("body")).isNotNull()).first()[0] is valid


def test_time_with_a_line_break_is_invalid(spark):
    df = spark.createDataFrame([("2026-03-02 10:00:00",), ("2026-03-02 10:00:00\n",)], "t string")
    assert [r[0] for r in df.select(parse_utc(F.col("t")).isNull()).collect()] == [False, True]


def test_two_tenants_at_the_same_broker_position_stay_apart(spark):
    records = spark.createDataFrame([(b"k", b"{}", 0, 7, dt.datetime(2026, 3, 2))],
                                    "key binary, value binary, partition int, offset long, timestamp timestamp")
    ids = {FD.from_broker_records(records, tenant, source).first().msg_id
           for tenant in ("t1", "t2") for source in ("hub", None)}
    assert len(ids) == 4

"""Feed sources: landing JSON-lines files and broker-shaped records become feed rows.

The messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from sensorflow.plans.chain import LayerChain
from sensorflow.sources import feed as FD


def test_landing_files_give_one_row_per_line(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "part-1.jsonl"), "w") as f:
        f.write('{"device_id": "dev-1"}\n\n{"device_id": "dev-2"}\n')
    rows = FD.read_landing(spark, folder, "t1", None).orderBy("msg_id").collect()
    bodies = sorted((r.body for r in rows), key=str)
    assert bodies == ["", '{"device_id": "dev-1"}', '{"device_id": "dev-2"}']
    assert {r.tenant_id for r in rows} == {"t1"} and {r.source_system for r in rows} == {"landing"}
    assert len({r.msg_id for r in rows}) == 3
    again = FD.read_landing(spark, folder, "t1", None).collect()
    assert sorted(r.msg_id for r in again) == sorted(r.msg_id for r in rows)


def test_broker_records_projection(spark):
    when = dt.datetime(2026, 3, 2, 10, 0, 0)
    records = spark.createDataFrame(
        [(b"dev-1", b'{"device_id": "dev-1"}', "topic", 3, 17, when)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    row = FD.from_broker_records(records, "t1", "hub-1", source_system=" EventHub ").first()
    assert (row.tenant_id, row.source_system, row.source_id) == ("t1", "eventhub", "hub-1")
    assert (row.partition_no, row.offset_no, row.partition_key) == (3, 17, "dev-1")
    assert row.body == '{"device_id": "dev-1"}' and row.arrival_time == when
    assert list(FD.from_broker_records(records, "t1", None).columns) == FD.FEED_COLUMNS


def test_large_scans_have_several_parts_per_core(spark, sf_small):
    LayerChain(spark, sf_small)
    assert int(spark.conf.get("spark.sql.files.minPartitionNum")) >= 2 * spark.sparkContext.defaultParallelism


def test_messages_of_one_large_row_group_reach_all_tasks(spark):
    """Spark plans many parts for a large file, but one of them gets all rows of a row group."""
    folder = tempfile.mkdtemp(prefix="feed-")
    rows = spark.range(20_000).selectExpr("id as msg_id", "'t1' as tenant_id", "uuid() as body")
    rows.coalesce(1).write.parquet(f"{folder}/telemetry_messages.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        scan = LayerChain(spark, folder).tables.telemetry_messages
        parts = scan.rdd.getNumPartitions()
        sizes = [len(p) for p in LayerChain(spark, folder).feed.select("msg_id").rdd.glom().collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert parts >= 2 * spark.sparkContext.defaultParallelism and sum(sizes) == 20_000
    assert max(sizes) < 2 * 20_000 / parts

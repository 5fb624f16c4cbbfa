"""Declared schemas of the platform's input tables, and readers that use them.

Schemas are always passed when reading: schema inference would read tenant
``007`` as the integer 7 from a partition path and costs a pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feed: one row per delivered broker record or landing-file line.
FEED_SCHEMA = (
    "msg_id bigint, tenant_id string, source_system string, source_id string, "
    "partition_no int, offset_no bigint, file_path string, partition_key string, "
    "body string, arrival_time timestamp"
)

TENANT_CONFIG_SCHEMA = (
    "tenant_id string, site_id_default string, env string, source_system string, "
    "source_id string, storage_root string, allowed_event_types array<string>, "
    "gold_mode string, run_date date, lookback_days int, start_date date, "
    "end_date date, curated_enabled boolean, metrics_enabled boolean, run_minutes int"
)

TENANT_GRAIN_SCHEMA = "tenant_id string, event_type string, grain string"

VALIDATION_RULE_SCHEMA = (
    "rule_id int, event_type string, spec string, rule_name string, field string, "
    "check string, field_type string, min_value double, max_value double, "
    "allow_null boolean, min_length int"
)

DEVICE_REGISTRY_SCHEMA = (
    "tenant_id string, device_id string, event_type string, registered_at timestamp"
)

DEAD_LETTER_SCHEMA = (
    "dlq_id bigint, tenant_id string, source_system string, source_id string, "
    "reason_code string, body string, arrival_time timestamp, rejected_at timestamp"
)

CURATED_SCHEMA = (
    "tenant_id string, event_id string, event_type string, ingest_date date, "
    "site_id string, source_id string, device_id string, event_time_utc timestamp, "
    "ingest_time_utc timestamp, temperature_f double, humidity_pct double, "
    "battery_pct double, firmware_version string, sensor string, serial_number string"
)

TABLE_SCHEMAS = {
    "telemetry_messages": FEED_SCHEMA,
    "tenant_configs": TENANT_CONFIG_SCHEMA,
    "tenant_grains": TENANT_GRAIN_SCHEMA,
    "validation_rules": VALIDATION_RULE_SCHEMA,
    "device_registry": DEVICE_REGISTRY_SCHEMA,
    "dead_letters": DEAD_LETTER_SCHEMA,
    "curated_readings": CURATED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The platform's input tables in one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer splits than cores.

    A large file written as one row group is read by one task, which would
    leave every narrow step (JSON parsing, validation) on one core. At scale
    the feed is many files and this is a no-op; otherwise a round-robin
    repartition evens the rows out without any key skew. Where single files can
    be large, :func:`deal_out` is the better choice.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal_out(scan: DataFrame, row_id: str) -> DataFrame:
    """The rows of a scan, dealt out by their ids over as many tasks as the scan has parts.

    Spark cuts large files into parts by size, but a single task reads a whole
    row group. Most parts are then empty and a few hold a million messages each,
    and whatever is computed row by row lasts as long as the fullest part takes.
    Moving the raw rows once costs far less than parsing them.
    """
    parts = max(scan.sparkSession.sparkContext.defaultParallelism, scan.rdd.getNumPartitions())
    return scan.repartition(parts, row_id)

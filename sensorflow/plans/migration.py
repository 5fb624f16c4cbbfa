"""Schema evolution of stored layers when a new payload version is added.

Each version's Silver rows are stored with only the columns its rules
declare, as they were written under that version's contract. When a newer
version is added, stored rows are read under the newest version's columns:
Parquet columns a file lacks read as null, so older files stay readable
without being rewritten, and every row keeps its own ``schema_version``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import silver as S
from sensorflow.plans.chain import LayerChain
from sensorflow.session import new_run_dir

BASE_COLUMNS = ["msg_id", "tenant_id", "site_id", "source_id", "event_id", "device_id",
                "event_time_utc", "ingest_time_utc", "ingest_date", "event_type"]
TYPED = {c: "double" for c in S.MEASURE_FIELDS} | {c: "string" for c in S.TEXT_FIELDS}


def version_columns(rules: S.RuleSet, event_type: str) -> list[str]:
    """Typed Silver columns a version's rules declare."""
    declared = set(rules.declared_fields(event_type))
    return [c for c in S.MEASURE_FIELDS + S.TEXT_FIELDS if c in declared]


def write_by_version(silver: DataFrame, rules: S.RuleSet, path: str) -> None:
    """Store each version's rows with only that version's columns, partitioned by type."""
    for et in rules.event_types():
        cols = BASE_COLUMNS + version_columns(rules, et)
        rows = silver.where(F.col("event_type") == et).select(*cols)
        rows.write.mode("append").partitionBy("event_type").parquet(path)


def read_as_version(spark: SparkSession, path: str, rules: S.RuleSet, target: str) -> DataFrame:
    """Read stored rows of every version under the ``target`` version's columns."""
    cols = version_columns(rules, target)
    fields = ", ".join(
        ["msg_id bigint", "tenant_id string", "site_id string", "source_id string",
         "event_id string", "device_id string", "event_time_utc timestamp",
         "ingest_time_utc timestamp", "ingest_date date"]
        + [f"{c} {TYPED[c]}" for c in cols] + ["event_type string"])
    return (spark.read.schema(fields).option("basePath", path).parquet(path)
            .withColumn("schema_version", F.substring_index("event_type", ".", -1))
            .withColumn("target_version", F.lit(target)))


def schema_version_migration(spark: SparkSession, data_dir: str,
                             target: str = "temp_humidity.v2") -> DataFrame:
    """Silver rows of all versions, stored per version, read back under the newest schema."""
    pipe = LayerChain(spark, data_dir)
    path = f"{new_run_dir(spark, 'versions')}/silver"
    write_by_version(pipe.silver(), pipe.rules, path)
    return read_as_version(spark, path, pipe.rules, target)

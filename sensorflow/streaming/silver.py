"""Silver as a job of its own: a stream over stored Bronze that validates what was added since its last run."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators import audit as A
from sensorflow.operators import silver as S
from sensorflow.sources import layers as LY
from sensorflow.streaming.ingest import run_stream


def validate_added(added: DataFrame, rules: S.RuleSet, root: str, run_key: str) -> None:
    """Validate the Bronze partitions that ``added`` has rows of; write Silver, its dead letters and audit rows.

    Silver rows keep the batch key of their Bronze rows, so a Bronze partition
    and what became of it are written under the same name. A Bronze batch that is
    written again after a failure appears as new files; as whole partitions are
    validated and replaced, its rows still end up in Silver once. Only those
    partitions of Bronze are read, whatever else is stored.
    """
    spark = added.sparkSession
    parts = LY.LAYER_PARTITIONS["bronze"]
    run = A.LayerRun("silver", run_key, A.now_utc())
    validated = None
    try:
        leaves = added.select(*parts).distinct()
        bronze = LY.read_layer(spark, root, "bronze").join(F.broadcast(leaves), parts, "left_semi")
        validated = S.validate(bronze, rules).persist(StorageLevel.MEMORY_AND_DISK)
        passes = F.size("violations") == 0
        LY.write_layers([
            (validated.where(passes).select(*S.SILVER_COLUMNS, "batch_key"), root, "silver", None),
            (validated.where(~passes).select(*S.QUARANTINE_COLUMNS, "batch_key"), root, "silver_dlq", None)])
        counts = A.tenant_counts(validated, passes, ~passes)
        LY.append_rows(A.success_rows(spark, counts, run).select(*A.AUDIT_COLUMNS), LY.layer_path(root, "audit"))
    except Exception as err:
        LY.append_rows(A.failure_row(spark, run, err), LY.layer_path(root, "audit"))
        raise
    finally:
        if validated is not None:
            validated.unpersist()


def start_silver(spark: SparkSession, root: str, rules: S.RuleSet, checkpoint: str, run_minutes: float | None = None,
                 event_type: str | None = None, batch_bytes: int = 10 << 30, trigger_seconds: int = 10) -> StreamingQuery:
    """Validate the Bronze rows under ``root`` that no earlier run with this ``checkpoint`` has processed.

    ``run_minutes`` is as in :func:`sensorflow.streaming.ingest.start_ingest`:
    ``None`` drains what is there and stops. ``event_type`` limits the job to one
    type; it needs a checkpoint of its own. A micro-batch takes new files of
    about ``batch_bytes`` in total. Replayed and recovered messages are picked up
    like any others, as they are new files too.
    """
    added = LY.stream_layer(spark, root, "bronze", maxBytesPerTrigger=str(batch_bytes))
    if event_type is not None:
        added = added.where(F.col("event_type") == event_type)

    def step(batch: DataFrame, batch_id: int) -> None:
        validate_added(batch, rules, root, f"silver-{batch_id:06d}")

    return run_stream(added, step, checkpoint, "silver", run_minutes, trigger_seconds)

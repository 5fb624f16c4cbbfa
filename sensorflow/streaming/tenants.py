"""Bronze ingest started from tenant configuration: a stream for each tenant, all supervised together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.bronze import DEFAULT_SOURCE, normalise_source
from sensorflow.streaming.ingest import IngestContext, start_ingest

DEFAULT_KIND = "eventhub"
DEFAULT_MINUTES = 5


@dataclass(frozen=True)
class TenantIngest:
    """One tenant's ingest as its configuration describes it. ``run_minutes`` 0 means until stopped."""

    tenant_id: str
    env: str
    source: str
    source_id: str
    run_minutes: int
    storage_root: str
    allowed_event_types: tuple[str, ...]


def configured_ingests(tenants: DataFrame, source: str | None = None, run_minutes: int | None = None) -> list[TenantIngest]:
    """The ingest of every tenant, with defaults filled in; ``source`` and ``run_minutes`` override the configuration.

    The configuration has a row for each tenant, which the driver reads.
    """
    def minutes(configured: int | None) -> int:
        given = configured if run_minutes is None else run_minutes
        return DEFAULT_MINUTES if given is None else given if given >= 0 else 1

    def clean(text: str | None, default: str) -> str:
        return (text or "").strip() or default

    return [TenantIngest(r.tenant_id, r.env, clean(source or r.source_system, DEFAULT_KIND).lower(), clean(r.source_id, DEFAULT_SOURCE),
                         minutes(r.run_minutes), r.storage_root, tuple(r.allowed_event_types or ()))
            for r in tenants.orderBy("tenant_id").collect()]


def run_ingests(ingests: list[TenantIngest], read: Callable[[TenantIngest], DataFrame],
                context: Callable[[TenantIngest], IngestContext], drain: bool = False,
                at_once: int | None = None) -> dict[str, BaseException | None]:
    """Run the Bronze ingest of all tenants side by side; returns each one's error, or None if it ended well.

    ``read`` opens a tenant's source as a stream of feed rows, of which those of
    the tenant and its kind of source are taken. ``context`` names where the
    tenant's layers go; its checkpoint lies there too, under the tenant's name. A
    tenant's context should hold the same ``writing`` lock as others with its root.
    A tenant that allows no event type does not start, and one that fails does not
    stop the others: it goes on from its checkpoint when started again. With
    ``drain``, all take what is there and stop, whatever their run time. Without
    it, ``at_once`` must leave room for every tenant, which is the default.
    """
    def run(ingest: TenantIngest) -> BaseException | None:
        if not ingest.allowed_event_types:
            return ValueError(f"tenant {ingest.tenant_id} allows no event type")
        try:
            ctx = context(ingest)
            stream = read(ingest).where((F.col("tenant_id") == ingest.tenant_id)
                                        & (normalise_source(F.col("source_system")) == ingest.source))
            query = start_ingest(stream, ctx, f"{ctx.out_root}/_checkpoints/bronze/{ingest.tenant_id}",
                                 run_minutes=None if drain else ingest.run_minutes, bronze_only=True)
            if not drain and ingest.run_minutes == 0:
                query.awaitTermination()
        except Exception as err:
            return err
        return None

    with ThreadPoolExecutor(max_workers=at_once or max(1, len(ingests))) as pool:
        return dict(zip([i.tenant_id for i in ingests], pool.map(run, ingests)))

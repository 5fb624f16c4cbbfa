"""The Bronze -> Silver -> Gold chain over one folder of platform tables.

Each layer is a lazy DataFrame built from the one before, so Catalyst plans a
whole query at once: columns a report does not need are pruned back to the
feed scan, and nothing is materialised unless a job writes a layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import bronze as B
from sensorflow.operators import gold as G
from sensorflow.operators import silver as S
from sensorflow.session import ensure_checkpoint_dir, pin_utc, read_in_small_parts, write_small_tables_in_parallel
from sensorflow.sources.tables import Tables, deal_out


def allowed_event_types(tenants: DataFrame) -> list[str]:
    """Every event type any tenant allows (from the small tenant config table)."""
    rows = tenants.select(F.explode("allowed_event_types").alias("t")).distinct().collect()
    return sorted(r.t for r in rows if r.t is not None)


def enabled_tenants(tenants: DataFrame, flag: str) -> DataFrame:
    """Tenant ids whose ``curated_enabled`` or ``metrics_enabled`` flag is true."""
    return tenants.where(F.col(flag)).select("tenant_id")


class LayerChain:
    """Layer DataFrames for one folder of input tables, optionally for the tenants of one environment only."""

    def __init__(self, spark: SparkSession, data_dir: str, feed: DataFrame | None = None,
                 rules: S.RuleSet | None = None, env: str | None = None):
        pin_utc(spark)
        read_in_small_parts(spark)
        write_small_tables_in_parallel(spark)
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self._feed = feed
        self._rules = rules
        self.env = env
        self._cache: dict[str, DataFrame] = {}

    @property
    def feed(self) -> DataFrame:
        if self._feed is not None:
            return self._feed
        feed = self.tables.telemetry_messages
        if self.env is not None:
            feed = feed.join(F.broadcast(self.tenants.select("tenant_id")), "tenant_id", "left_semi")
        return self._memo("feed", lambda: deal_out(feed, "msg_id"))

    @property
    def tenants(self) -> DataFrame:
        tenants = self.tables.tenant_configs
        return tenants if self.env is None else tenants.where(F.col("env") == self.env)

    @property
    def registry(self) -> DataFrame:
        return self.tables.device_registry

    @property
    def rules(self) -> S.RuleSet:
        """All checks of every allowed type, loaded before any data is read."""
        if self._rules is None:
            self._rules = S.RuleSet.from_table(self.tables.validation_rules,
                                               allowed_event_types(self.tenants))
        return self._rules

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def classified(self) -> DataFrame:
        return self._memo("classified", lambda: B.classify(self.feed, self.tenants, self.registry))

    def bronze(self) -> DataFrame:
        return self._memo("bronze", lambda: B.accepted(self.classified()))

    def bronze_dead_letters(self) -> DataFrame:
        return self._memo("bronze_dlq", lambda: B.dead_letters(self.classified()))

    def validated(self) -> DataFrame:
        return self._memo("validated", lambda: S.validate(self.bronze(), self.rules))

    def silver(self) -> DataFrame:
        return self._memo("silver", lambda: S.clean(self.validated()))

    def silver_dead_letters(self) -> DataFrame:
        return self._memo("silver_dlq", lambda: S.quarantined(self.validated()))

    def outcomes(self) -> DataFrame:
        """Every feed message with its layer outcome, in one pass over the feed.

        ``outcome`` is ``bronze_reject``, ``silver_reject`` or ``clean``; the
        Silver checks run on every message, and only count for accepted ones.
        """
        def build():
            v = S.validate(self.classified(), self.rules)
            outcome = (F.when(F.col("reason_code").isNotNull(), "bronze_reject")
                       .when(F.size("violations") > 0, "silver_reject")
                       .otherwise("clean"))
            return v.withColumn("outcome", outcome)
        return self._memo("outcomes", build)

    def curated(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Curated events, optionally for first-delivery dates in [start, end].

        Silver here is computed from the feed, so it is deduplicated once over
        all dates and then filtered: a windowed plan would compute the whole
        chain a second time for the earlier-history keys. (Over a stored
        Silver layer, ``gold.curate`` with a window prunes partitions instead.)
        """
        full = self._memo("curated", lambda: G.curate(self.silver()))
        if start is None and end is None:
            return full
        if start is not None and end is not None:
            return G.in_dates(full, start, end)
        if start is not None:
            return full.where(F.col("ingest_date") >= F.lit(start))
        return full.where(F.col("ingest_date") <= F.lit(end))

    def materialized(self, name: str) -> DataFrame:
        """A layer computed once and checkpointed to the shared checkpoint folder.

        For queries that read one intermediate result several times (chunked
        sequence analytics, reports joining two layers): the checkpoint cuts
        the lineage, so the feed is parsed and validated once, and lost
        executors re-read the files instead of recomputing the chain.
        """
        key = f"materialized:{name}"
        if key not in self._cache:
            ensure_checkpoint_dir(self.spark)
            self._cache[key] = getattr(self, name)().checkpoint(eager=True)
        return self._cache[key]

    def metrics(self) -> DataFrame:
        return self._memo("metrics", lambda: G.metrics(self.curated(), self.tables.tenant_grains))

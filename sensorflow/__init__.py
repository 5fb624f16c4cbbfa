"""sensorflow: multi-tenant device telemetry on Spark.

Raw JSON messages are wrapped in a common envelope (Bronze), typed and
validated against declarative rules (Silver), then deduplicated and
aggregated into time buckets (Gold). Every step is a DataFrame transform, so
the same code serves batch jobs, Structured Streaming micro-batches, replays
and backfills.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

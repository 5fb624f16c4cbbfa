"""Merging curated events into stored Gold tables: upsert, change preview, backfill.

Parquet tables have no MERGE, so a merge is expressed as joins: the target's
rows without a matching update (``left_anti``) plus the updates. Writers
replace only the partitions a merge touches (dynamic partition overwrite),
and a backfill also clears partitions of its range that end up empty.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.gold import CURATED_COLUMNS

CURATED_KEY = ["tenant_id", "event_id"]
COMPARED_COLUMNS = [c for c in CURATED_COLUMNS if c not in CURATED_KEY]


def one_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Collapse rows that repeat a key (stored copies are identical) to one row.

    The smallest row wins, so the choice never depends on task order.
    """
    others = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.min(F.struct(*others)).alias("_row"))
    return agg.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, key: list[str] = CURATED_KEY) -> DataFrame:
    """Target after merging ``updates``: update values where keys match, else the target row.

    Keys compare exactly (text case and spaces included). Running it twice
    with the same updates gives the same table. Both sides are read once, as
    updates are often computed from the whole feed. Keys with a null match nothing.
    """
    cols = target.columns
    both = updates.select(*cols, F.lit(0).alias("_stored")).union(target.select(*cols, F.lit(1)))
    no_match = reduce(or_, [F.col(k).isNull() for k in key])
    apart = both.withColumn("_side", F.when(no_match, F.col("_stored")))
    # Updates sort before stored rows, so the smallest row of a key is an update if there is one.
    others = ["_stored"] + [c for c in cols if c not in key]
    best = apart.groupBy(*key, "_side").agg(F.min(F.struct(*others)).alias("_row"))
    return best.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in cols])


def changed_columns(target: DataFrame, updates: DataFrame, key: list[str] = CURATED_KEY,
                    compared: list[str] = COMPARED_COLUMNS) -> DataFrame:
    """For keys in both tables: which compared columns a merge would change (null-safe)."""
    t = one_per_key(target, key).select(*key, *[F.col(c).alias(f"_old_{c}") for c in compared])
    u = one_per_key(updates, key).select(*key, *[F.col(c).alias(f"_new_{c}") for c in compared])
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")), F.lit(c))
        for c in sorted(compared)]))
    return (t.join(u, key).select(*key, diff.alias("changed_columns"))
            .select(*key, F.size("changed_columns").cast("long").alias("n_changed"),
                    "changed_columns"))


def replace_date_range(target: DataFrame, recomputed: DataFrame, start: dt.date, end: dt.date,
                       date_col: str = "ingest_date") -> DataFrame:
    """Target with every row dated in [start, end] replaced by ``recomputed``'s rows of the range.

    Rows outside the range are kept unchanged; dates in the range with no
    recomputed rows end up empty.
    """
    in_range: Column = F.col(date_col).between(F.lit(start), F.lit(end))
    outside = target.where(~in_range | F.col(date_col).isNull())
    return outside.unionByName(recomputed.where(in_range).select(*target.columns))

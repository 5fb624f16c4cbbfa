"""Ordered, per-group analytics that stay balanced when one group is huge.

A plain ``Window.partitionBy(device)`` puts all of a device's history in one
task; one gateway can send a large share of the feed. These operators cut
each group into short time chunks (a UTC minute by default), run the window
inside (group, chunk), and stitch chunk boundaries with a second, small
window over one summary row per chunk (at most one per minute of a group's
history). Results are exact; no row is dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _with_chunk(df: DataFrame, ts: str, chunk: str) -> DataFrame:
    return df.withColumn(_CHUNK, F.date_trunc(chunk, F.col(ts)))


def consecutive_pairs(df: DataFrame, group: list[str], ts: str, tiebreak: str,
                      carry: list[str], chunk: str = "minute") -> DataFrame:
    """Every pair of consecutive rows per group, ordered by (ts, tiebreak).

    Returns ``group`` columns plus ``prev_<c>`` and ``next_<c>`` for each
    column in ``[ts, tiebreak] + carry``. The first and last rows of a group
    open and close no pair.
    """
    cols = [ts, tiebreak] + [c for c in carry if c not in (ts, tiebreak)]
    chunked = _with_chunk(df.select(*group, *cols), ts, chunk)
    w = Window.partitionBy(*group, _CHUNK).orderBy(ts, tiebreak)
    inner = chunked.select(
        *group,
        F.lag(F.lit(True)).over(w).alias("_has_prev"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
        *[F.col(c).alias(f"next_{c}") for c in cols],
    ).where(F.col("_has_prev")).drop("_has_prev")

    # One row per chunk with its first and last row, then pair each chunk's
    # first row with the previous non-empty chunk's last row.
    order = [ts, tiebreak]
    first = F.min(F.struct(*[F.col(c) for c in order + cols[2:]])).alias("_first")
    last = F.max(F.struct(*[F.col(c) for c in order + cols[2:]])).alias("_last")
    chunks = chunked.groupBy(*group, _CHUNK).agg(first, last)
    wc = Window.partitionBy(*group).orderBy(_CHUNK)
    bridges = chunks.select(
        *group,
        F.lag("_last").over(wc).alias("_prev_last"),
        F.col("_first").alias("_next_first"),
    ).where(F.col("_prev_last").isNotNull())
    bridge_pairs = bridges.select(
        *group,
        *[F.col(f"_prev_last.{c}").alias(f"prev_{c}") for c in cols],
        *[F.col(f"_next_first.{c}").alias(f"next_{c}") for c in cols],
    )
    return inner.unionByName(bridge_pairs)


def running_positions(df: DataFrame, group: list[str], ts: str, tiebreak: str,
                      flag: Column, chunk: str = "minute") -> DataFrame:
    """Add ``_pos`` (1-based row number per group) and ``_flag_cum`` (running count of flag).

    Both are exact group-wide values, computed inside (group, chunk) windows
    plus per-chunk offsets from a small window over chunk summaries.
    """
    chunked = _with_chunk(df, ts, chunk).withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("long"))
    w = Window.partitionBy(*group, _CHUNK).orderBy(ts, tiebreak)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (chunked
             .withColumn("_local_pos", F.row_number().over(w))
             .withColumn("_local_flag", F.sum("_flag").over(running)))
    summary = chunked.groupBy(*group, _CHUNK).agg(F.count(F.lit(1)).alias("_n"),
                                                   F.sum("_flag").alias("_nf"))
    wc = Window.partitionBy(*group).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(*group, _CHUNK,
                             F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_off_n"),
                             F.coalesce(F.sum("_nf").over(wc), F.lit(0)).alias("_off_f"))
    return (local.join(offsets, [*group, _CHUNK])
            .withColumn("_pos", F.col("_off_n") + F.col("_local_pos"))
            .withColumn("_flag_cum", F.col("_off_f") + F.col("_local_flag"))
            .drop("_local_pos", "_local_flag", "_off_n", "_off_f", "_flag", _CHUNK))


def running_totals(df: DataFrame, group: list[str], order: list[Column], chunk: Column,
                   totals: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums ``totals`` per group, in ``order``, computed chunk by chunk.

    Rows that are equal in ``order`` all get the sum that includes each of them.
    Inside each (group, chunk) a running window sums the rows so far; a small
    window over one summary row per chunk gives each chunk's offset.
    """
    chunked = df.withColumn(_CHUNK, chunk)
    w = (Window.partitionBy(*group, _CHUNK).orderBy(*order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.select("*", *[F.sum(e).over(w).alias(f"_loc_{n}") for n, e in totals.items()])
    summary = chunked.groupBy(*group, _CHUNK).agg(*[F.sum(e).alias(f"_tot_{n}") for n, e in totals.items()])
    before = Window.partitionBy(*group).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(*group, _CHUNK, *[
        F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in totals])
    out = local.join(offsets, [*group, _CHUNK])
    for n in totals:
        out = out.withColumn(n, F.col(f"_off_{n}") + F.col(f"_loc_{n}"))
    return out.drop(_CHUNK, *[f"_loc_{n}" for n in totals], *[f"_off_{n}" for n in totals])


def trailing_window(df: DataFrame, group: list[str], ts: str, width_seconds: int,
                    value: str, key: list[str], chunk_seconds: int = 60) -> DataFrame:
    """Per row: count (``_n``) and sum (``_sum``) of non-null ``value`` over (ts - width, ts] in its group.

    Time is cut into blocks as long as the window, so each window is the end of
    one block and the start of the next. Running totals give both parts: forwards
    from the start of a row's own block to the row, and backwards from the end of
    the block before to where the window opens. Only values inside the window are
    ever added, and none is subtracted again, so one huge reading leaves no
    rounding error in later windows. The totals are computed in short chunks,
    which spreads even the busiest group over many tasks.
    """
    width = width_seconds * 1_000_000
    block = F.col("_t") - F.pmod("_t", F.lit(width))
    rows = df.select(*key, *group, ts, value, F.unix_micros(ts).alias("_t"))
    count, amount = F.col(value).isNotNull().cast("long"), F.coalesce(F.col(value).cast("double"), F.lit(0.0))

    def points(start: Column, back: bool, at: Column, order: int, counted: bool, asks: bool) -> DataFrame:
        return rows.select(
            *[(F.col(c) if asks else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in key], *group,
            *[(F.col(c) if asks else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in (ts, value)],
            start.alias("_block"), F.lit(back).alias("_back"), at.alias("_at"), F.lit(order).alias("_order"),
            (count if counted else F.lit(0).cast("long")).alias("_c"), (amount if counted else F.lit(0.0)).alias("_v"),
            F.lit(asks).alias("_asks"))

    timeline = (points(block, False, F.col("_t"), 0, counted=True, asks=True)
                # Backwards, a window opens just after ts - width: it asks before readings of that instant are added.
                .unionByName(points(block, True, F.lit(width) - F.col("_t"), 0, counted=False, asks=True))
                .unionByName(points(block + width, True, -F.col("_t"), 1, counted=True, asks=False)))
    chunk = F.col("_at") - F.pmod("_at", F.lit(chunk_seconds * 1_000_000))
    totals = running_totals(timeline, [*group, "_block", "_back"], [F.col("_at"), F.col("_order")], chunk,
                            {"_run_c": F.col("_c"), "_run_v": F.col("_v")})
    out = totals.where("_asks").groupBy(*key, *group, ts, value).agg(
        F.sum("_run_c").alias("_n"), F.sum("_run_v").alias("_sum"))
    return out.withColumn("_sum", F.when(F.col("_n") > 0, F.col("_sum")))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64,
                    salt_by: str | None = None) -> DataFrame:
    """Exact top ``k`` rows per group, ranked 1..k by ``order``.

    Each group is first split into ``salt_buckets`` sub-groups by a hash of
    ``salt_by``; only every sub-group's own top k can reach the group's top k,
    so the final ranking sees at most k * salt_buckets rows per group.
    """
    if salt_by is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (salted.withColumn("_r1", F.row_number().over(w1))
              .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)

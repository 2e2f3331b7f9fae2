"""Ordered scans over long per-key sequences, split into blocks.

Gate logic needs running totals per harbor, runs of consecutive frames per
track and "the previous known zone" within a run.  Written as one window per
harbor (or per recurring track id), each would send an unbounded, possibly
hot, sequence to one task.  These helpers cut the order axis into blocks of
``block`` ticks: a window runs within each (key, block), a small table with
one row per (key, block) carries values across block edges, and a join adds
the carry back.  Tasks then hold at most one block of one key, and the carry
table is at best ``block`` times smaller than the input.  With many short
sequences it is as large, so it is always merged, never broadcast: its rows are
already where the window put them.

All helpers are exact; the block size only changes how work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 14


def _block(order_col: str, block: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block)).cast("bigint")


def running_count(df: DataFrame, keys: list[str], order_col: str, name: str = "running",
                  weight: Column | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (default 1) over rows of the same
    key whose order value is at most this row's, ties included.

    ``order_col`` must be integral.
    """
    return running_sums(df, keys, order_col, {name: weight if weight is not None else F.lit(1)}, block)


def running_sums(df: DataFrame, keys: list[str], order_col: str, weights: dict[str, Column],
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Several running sums at once (see ``running_count``), one shuffle."""
    names = list(weights)
    tagged = df.withColumn("_blk", _block(order_col, block))
    for n in names:
        tagged = tagged.withColumn(f"_w_{n}", F.coalesce(weights[n].cast("bigint"), F.lit(0)))
    totals = tagged.groupBy(*keys, "_blk").agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, "_blk", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_c_{n}") for n in names]
    )
    upto = Window.partitionBy(*keys, "_blk").orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    out = tagged.join(carry.hint("merge"), on=[*keys, "_blk"], how="inner")
    for n in names:
        out = out.withColumn(n, F.col(f"_c_{n}") + F.sum(f"_w_{n}").over(upto))
    return out.drop("_blk", *[f"_w_{n}" for n in names], *[f"_c_{n}" for n in names])


def run_starts(df: DataFrame, keys: list[str], tick_col: str = "tick", name: str = "run_start",
               block: int = DEFAULT_BLOCK, step: int = 1) -> DataFrame:
    """Add ``name``: the first tick of the maximal run of integer ticks of the
    same key that contains the row's tick.  A run's ticks rise by at most
    ``step``, by default they are consecutive.

    Several rows of one key may share a tick; they belong to the same run.
    The rows are shuffled once, by (key, block); the carry table is small.
    """
    tagged = df.withColumn("_blk", _block(tick_col, block))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(tick_col)
    prev = F.lag(tick_col).over(in_block)
    # A start inside the block other than at its first tick.  A repeated
    # tick (prev == tick) continues the run.
    local = tagged.withColumn(
        "_start", F.when(prev.isNotNull() & (prev < F.col(tick_col) - step), F.col(tick_col))
    ).withColumn(
        "_local",
        F.last("_start", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, 0)),
    )
    summary = local.groupBy(*keys, "_blk").agg(
        F.min(tick_col).alias("_first"), F.max(tick_col).alias("_last"), F.max("_start").alias("_inner")
    )
    by_block = Window.partitionBy(*keys).orderBy("_blk")
    continues = F.lag("_last").over(by_block) >= F.col("_first") - step
    summary = summary.withColumn("_continues", F.coalesce(continues, F.lit(False)))
    # The start of the run holding the block's last tick, when it is decided
    # inside this block; null when the whole block continues an earlier run.
    anchor = F.coalesce(F.col("_inner"), F.when(~F.col("_continues"), F.col("_first")))
    summary = summary.withColumn("_anchor", anchor).withColumn(
        "_tail", F.last("_anchor", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, 0))
    )
    head = F.when(F.col("_continues"), F.lag("_tail").over(by_block)).otherwise(F.col("_first"))
    carry = summary.select(*keys, "_blk", head.alias("_head"))
    return (
        local.join(carry.hint("merge"), on=[*keys, "_blk"], how="inner")
        .withColumn(name, F.coalesce("_local", "_head"))
        .drop("_blk", "_start", "_local", "_head")
    )


def previous_value(df: DataFrame, keys: list[str], tick_col: str, value_col: str,
                   name: str = "previous", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the value of the latest earlier row of the same key
    whose ``value_col`` is not null (strictly earlier tick); null if none.

    Rows sharing a tick are ordered arbitrarily among themselves, so keys
    should have one row per tick for a fixed result.
    """
    tagged = df.withColumn("_blk", _block(tick_col, block))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(tick_col)
    local = tagged.withColumn(
        "_prev_local",
        F.last(value_col, ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
    )
    # One row per (key, block): the block's last non-null value, or null.
    summary = tagged.groupBy(*keys, "_blk").agg(
        F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(tick_col))).alias("_block_last")
    )
    by_block = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    resolved = summary.select(
        *keys, "_blk", F.last("_block_last", ignorenulls=True).over(by_block).alias("_carry")
    )
    return (
        local.join(resolved.hint("merge"), on=[*keys, "_blk"], how="inner")
        .withColumn(name, F.coalesce("_prev_local", "_carry"))
        .drop("_blk", "_prev_local", "_carry")
    )

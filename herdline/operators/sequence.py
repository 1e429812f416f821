"""Ordered operations within a recording that stay parallel under skew.

A window partitioned by recording alone sends a whole recording to one task.
Here every window is partitioned by (recording, block of the ordering column),
where a block covers ``width`` consecutive values. On tables with one row per
second (or per line id) a block therefore holds at most ``width`` rows, however
large the recording. Values that cross a block edge come from a small table
with one row per occupied block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seconds (or ids) per block: an hour of a per-second timeline.
BLOCK_WIDTH = 3600


def _block(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def with_neighbours(
    df: DataFrame,
    part: list[str],
    order: str,
    cols: list[str],
    width: int = BLOCK_WIDTH,
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
) -> DataFrame:
    """Add the nearest earlier and later row's ``order`` and ``cols`` within ``part``.

    ``order`` must be a non-NULL integer column, unique within ``part``. Adds
    ``prev_<order>``, ``prev_<c>``, ``next_<order>`` and ``next_<c>`` (NULL at
    the ends of a partition).
    """
    fields = [order, *cols]
    blocked = df.withColumn("_blk", _block(order, width))
    w = Window.partitionBy(*part, "_blk").orderBy(order)
    local = blocked.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in fields],
        *[F.lead(c).over(w).alias(f"_ln_{c}") for c in fields],
    )
    edges = blocked.groupBy(*part, "_blk").agg(
        F.min(order).alias(f"_first_{order}"),
        F.max(order).alias(f"_last_{order}"),
        *[F.min_by(c, order).alias(f"_first_{c}") for c in cols],
        *[F.max_by(c, order).alias(f"_last_{c}") for c in cols],
    )
    wb = Window.partitionBy(*part).orderBy("_blk")
    carry = edges.select(
        *part,
        "_blk",
        *[F.lag(f"_last_{c}").over(wb).alias(f"_cp_{c}") for c in fields],
        *[F.lead(f"_first_{c}").over(wb).alias(f"_cn_{c}") for c in fields],
    )
    joined = local.join(carry, [*part, "_blk"], "left")
    first_in_block = F.col(f"_lp_{order}").isNull()
    last_in_block = F.col(f"_ln_{order}").isNull()
    prev = [
        F.when(first_in_block, F.col(f"_cp_{c}")).otherwise(F.col(f"_lp_{c}")).alias(prev_prefix + c) for c in fields
    ]
    nxt = [
        F.when(last_in_block, F.col(f"_cn_{c}")).otherwise(F.col(f"_ln_{c}")).alias(next_prefix + c) for c in fields
    ]
    return joined.select(*[F.col(c) for c in df.columns], *prev, *nxt)


def prior_max(
    df: DataFrame, part: list[str], order: str, value: str, width: int = 1 << 16, name: str = "prior_max"
) -> DataFrame:
    """Add ``name``: the largest ``value`` of strictly earlier rows (by ``order``) in ``part``.

    ``order`` is an integer column unique within ``part`` (such as a line id).
    A blocked prefix scan: running maxima within blocks, plus the maximum of all
    earlier blocks from a per-block table.
    """
    blocked = df.withColumn("_blk", _block(order, width))
    w = Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value).over(w))
    per_block = blocked.groupBy(*part, "_blk").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part, "_blk", F.max("_bmax").over(wb).alias("_carry"))
    joined = local.join(carry, [*part, "_blk"], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.greatest("_local", "_carry").alias(name))


def top_k_per_group(df: DataFrame, part: list[str], order: list[Column], k: int, chunk: str, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within ``part`` by ``order`` (a total order), as column ``name``.

    Candidates are first cut to the top ``k`` of each (part, ``chunk``) block,
    so the final ranking window sees at most ``k`` rows per block.
    """
    w_local = Window.partitionBy(*part, chunk).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(w_local)).where(F.col("_r") <= k).drop("_r")
    w = Window.partitionBy(*part).orderBy(*order)
    ranked = candidates.withColumn(name, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(name) <= k)


def count_from_end(df: DataFrame, part: list[str], order: str, width: int = BLOCK_WIDTH, name: str = "pos_from_end") -> DataFrame:
    """Add ``name``: 1 for the last row of ``part`` by ``order``, 2 for the one before, ...

    Also adds ``part_rows``, the row count of the partition. ``order`` is an
    integer column unique within ``part``.
    """
    blocked = df.withColumn("_blk", _block(order, width))
    w = Window.partitionBy(*part, "_blk").orderBy(F.col(order).desc())
    local = blocked.withColumn("_lr", F.row_number().over(w))
    sizes = blocked.groupBy(*part, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(*part).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    carry = sizes.select(
        *part,
        "_blk",
        F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_after"),
        F.sum("_n").over(whole).alias("part_rows"),
    )
    joined = local.join(carry, [*part, "_blk"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_lr") + F.col("_after")).cast("bigint").alias(name), "part_rows"
    )

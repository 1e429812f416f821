"""Behaviour timelines: bouts, smoothing, transitions and time budgets.

Timelines have one row per recording and second. Operations over a few
neighbouring seconds are written as equi-joins or as aggregates over rows
fanned out to the seconds they influence, so they shuffle on the
(recording, second) key and never gather a recording in one task. Runs of
unbounded length (bouts) use the blocked neighbour scan of ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdline.operators.sequence import with_neighbours


def bouts(timeline: DataFrame, part: list[str], cls: str, ts: str = "ts_sec") -> DataFrame:
    """Maximal runs of consecutive seconds with the same class.

    A missing second or a change of class ends a run. Returns ``part``,
    ``bout_start``, ``bout_end``, ``cls`` and ``n_seconds``.
    """
    rows = with_neighbours(timeline.select(*part, ts, cls), part, ts, [cls])
    starts_run = (
        F.col(f"prev_{ts}").isNull() | (F.col(f"prev_{ts}") != F.col(ts) - 1) | ~F.col(f"prev_{cls}").eqNullSafe(F.col(cls))
    )
    ends_run = (
        F.col(f"next_{ts}").isNull() | (F.col(f"next_{ts}") != F.col(ts) + 1) | ~F.col(f"next_{cls}").eqNullSafe(F.col(cls))
    )
    edges = rows.select(*part, ts, cls, starts_run.alias("_start"), ends_run.alias("_end")).where("_start OR _end")
    # Between a run's first row and its last there is no other edge row, so a
    # start that is not also an end finds its end as the next edge row.
    paired = with_neighbours(edges, part, ts, ["_end"])
    bout_end = F.when(F.col("_end"), F.col(ts)).otherwise(F.col(f"next_{ts}"))
    return paired.where("_start").select(
        *part,
        F.col(ts).alias("bout_start"),
        bout_end.alias("bout_end"),
        cls,
        (bout_end - F.col(ts) + 1).cast("bigint").alias("n_seconds"),
    )


def majority_smoothing(timeline: DataFrame, part: list[str], cls: str, out: str, radius: int = 2, ts: str = "ts_sec") -> DataFrame:
    """Most frequent class among the rows within ``radius`` seconds (ties to the lowest ID).

    Each row is fanned out to the ``2 * radius + 1`` seconds whose window it
    falls in, then one aggregate per (recording, second) takes the mode; only
    seconds that have a row of their own are kept.
    """
    offsets = F.explode(F.sequence(F.lit(-radius), F.lit(radius))).alias("_d")
    fanned = timeline.select(*part, ts, cls, offsets).select(
        *part, (F.col(ts) + F.col("_d")).alias("_target"), cls, "_d"
    )
    voted = fanned.groupBy(*part, "_target").agg(
        F.max(F.when(F.col("_d") == 0, F.col(cls))).alias(cls),
        F.count_if(F.col("_d") == 0).alias("_own"),
        F.mode(cls, deterministic=True).alias(out),
    )
    return voted.where(F.col("_own") > 0).select(*part, F.col("_target").alias(ts), cls, out)


def transition_counts(timeline: DataFrame, part: list[str], cls: str = "behavior", ts: str = "ts_sec") -> DataFrame:
    """Counts of (class at t, class at t + 1) over pairs of consecutive seconds."""
    a = timeline.select(*part, F.col(ts).alias("_t"), F.col(cls).alias("from_behavior"))
    b = timeline.select(*part, (F.col(ts) - 1).alias("_t"), F.col(cls).alias("to_behavior"))
    return a.join(b, [*part, "_t"], "inner").groupBy("from_behavior", "to_behavior").agg(
        F.count(F.lit(1)).alias("n")
    )


def hourly_counts(timeline: DataFrame, part: list[str], cls: str, ts: str = "ts_sec") -> DataFrame:
    """Seconds per ``part``, UTC hour (``hour_start`` in Unix seconds) and class."""
    hour = (F.col(ts) - F.pmod(F.col(ts), F.lit(3600))).alias("hour_start")
    return timeline.groupBy(*part, hour, cls).agg(F.count(F.lit(1)).alias("n_seconds"))


def daily_time_budget(labels: DataFrame) -> DataFrame:
    """Labelled seconds per cow, day (first four characters of the date code) and class.

    ``share`` divides by all rows of that cow and day; the window runs over the
    aggregated rows, at most one per class.
    """
    day = F.substring("date_code", 1, 4).alias("day")
    counts = labels.groupBy("cow_id", day, "behavior").agg(F.count(F.lit(1)).alias("n_seconds"))
    total = F.sum("n_seconds").over(Window.partitionBy("cow_id", "day"))
    return counts.withColumn("share", F.col("n_seconds") / total)


def name_classes(timeline: DataFrame, names: DataFrame, cls: str, out: str) -> DataFrame:
    """Attach ``class_name`` of ``names`` (class_id, class_name) as ``out``; 'unknown' if absent.

    ``names`` should be a checked broadcast: it holds one row per class.
    """
    lookup = names.select(F.col("class_id").alias(cls), F.col("class_name").alias(out))
    joined = timeline.join(lookup, cls, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit("unknown")))


def _length_at(pos) -> Column:
    """The histogram length whose run of sorted positions contains ``pos``."""
    holds = (F.col("_upto") - F.col("_n") < pos) & (F.col("_upto") >= pos)
    return F.max(F.when(holds, F.col("_len")))


def bout_duration_profile(bouts: DataFrame, cls: str = "behavior", length: str = "n_seconds") -> DataFrame:
    """Per class: bout count, total, shortest, mean, exact median and longest bout length.

    Bouts first reduce to a histogram of (class, length) counts, with map-side
    partial aggregation, so a class holding most bouts is still counted by
    many tasks. The histogram has at most one row per distinct length of a
    class, and the median is read from its running counts: the mean of the
    values at positions floor((n + 1) / 2) and ceil((n + 1) / 2) of the sorted
    lengths.
    """
    hist = bouts.groupBy(cls, F.col(length).alias("_len")).agg(F.count(F.lit(1)).alias("_n"))
    per_class = Window.partitionBy(cls)
    running = per_class.orderBy("_len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        cls, "_len", "_n",
        F.sum("_n").over(running).alias("_upto"),
        F.sum("_n").over(per_class).alias("_total"),
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.ceil((F.col("_total") + 1) / 2)
    return ranked.groupBy(cls).agg(
        F.sum("_n").cast("bigint").alias("n_bouts"),
        F.sum(F.col("_len") * F.col("_n")).cast("bigint").alias("total_seconds"),
        F.min("_len").cast("bigint").alias("min_seconds"),
        (F.sum(F.col("_len") * F.col("_n")) / F.sum("_n")).alias("mean_seconds"),
        ((_length_at(lo) + _length_at(hi)) / 2.0).alias("median_seconds"),
        F.max("_len").cast("bigint").alias("max_seconds"),
    )

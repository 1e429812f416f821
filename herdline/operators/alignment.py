"""Clock alignment between a recording's label seconds and sensor seconds.

Label files are written by hand against the collar clock, so a whole file can
sit a constant number of seconds early or late. For a shift ``s`` the number of
joined seconds is ``f(s) = |{t in labels : t + s in sensor seconds}|``; the job
finds the ``s`` in ``[-max_shift, max_shift]`` that maximises it, exactly.

Plan, without ever fanning out single seconds by the shift range:

1. Both sides become maximal runs of consecutive seconds (blocked neighbour
   scan, no whole recording in one task).
2. A label run ``[a, b]`` can only meet a sensor run ``[c, d]`` at some shift in
   range if ``c <= b + K`` and ``d >= a - K``. This range condition is answered
   by an equi-join on (recording, time bucket): each run is listed in the
   buckets it covers and a pair is kept only in the bucket holding the start
   of the intersection, so it is produced once.
3. A run pair adds a trapezoid to ``f``: the overlap of ``[a, b]`` with
   ``[c - s, d - s]``. Its second difference is four unit events, +1 at
   ``c - b``, -1 at ``c - b + p`` and ``c - b + q``, +1 at ``c - b + p + q``
   (run lengths ``p`` and ``q``), so ``f(s) = (s + 1) * sum(w) - sum(w * x)``
   over events at ``x <= s``.
4. Events are summed per (recording, shift), events left of the range folded
   into its first shift, and one running sum over the ``2 * K + 1`` shifts of
   each recording gives ``f`` at every shift. That window holds a bounded
   number of rows whatever the recording's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdline.operators.timeline import bouts

RECORDING = ["cow_id", "date_code"]


def second_runs(seconds: DataFrame, part: list[str] = RECORDING, ts: str = "ts_sec") -> DataFrame:
    """Maximal runs of consecutive ``ts`` values per ``part``, as ``run_start`` and ``run_end``."""
    runs = bouts(seconds.select(*part, ts, F.lit(0).alias("_one")), part, "_one", ts)
    return runs.select(*part, F.col("bout_start").alias("run_start"), F.col("bout_end").alias("run_end"))


def _buckets(first: F.Column, last: F.Column, width: int) -> F.Column:
    return F.explode(F.sequence(F.floor(first / width), F.floor(last / width))).alias("_bucket")


def recording_alignment_offset(sensor_seconds: DataFrame, label_seconds: DataFrame, recordings: DataFrame,
                               max_shift: int = 300, bucket_width: int = 3600) -> DataFrame:
    """Per recording, the label clock shift with the most joined seconds.

    ``sensor_seconds`` and ``label_seconds`` hold distinct (cow_id, date_code,
    ts_sec) rows; ``recordings`` lists the recordings to report. A label second
    ``t`` joins sensor second ``t + best_shift_sec``, so adding the shift to the
    label times realigns the file. Ties go to the smallest absolute shift, then
    to the earlier one. ``best_shift_sec`` is NULL when no shift in range joins
    a single second.
    """
    k = int(max_shift)
    lab = second_runs(label_seconds).select(*RECORDING, F.col("run_start").alias("a"), F.col("run_end").alias("b"))
    sen = second_runs(sensor_seconds).select(*RECORDING, F.col("run_start").alias("c"), F.col("run_end").alias("d"))
    sizes = (
        lab.groupBy(*RECORDING).agg(F.sum(F.col("b") - F.col("a") + 1).alias("label_seconds"))
        .join(sen.groupBy(*RECORDING).agg(F.sum(F.col("d") - F.col("c") + 1).alias("sensor_seconds")),
              RECORDING, "full")
    )

    lab_b = lab.select("*", _buckets(F.col("a") - k, F.col("b") + k, bucket_width))
    sen_b = sen.select("*", _buckets(F.col("c"), F.col("d"), bucket_width))
    pairs = lab_b.join(sen_b, [*RECORDING, "_bucket"]).where(
        (F.col("c") <= F.col("b") + k)
        & (F.col("d") >= F.col("a") - k)
        & (F.col("_bucket") == F.floor(F.greatest(F.col("a") - k, F.col("c")) / bucket_width))
    )

    start = F.col("c") - F.col("b")
    p = F.col("b") - F.col("a") + 1
    q = F.col("d") - F.col("c") + 1
    event = F.explode(F.array(
        F.struct(start.alias("x"), F.lit(1).alias("w")),
        F.struct((start + p).alias("x"), F.lit(-1).alias("w")),
        F.struct((start + q).alias("x"), F.lit(-1).alias("w")),
        F.struct((start + p + q).alias("x"), F.lit(1).alias("w")),
    )).alias("e")
    events = (
        pairs.select(*RECORDING, event)
        .select(*RECORDING, F.col("e.x").alias("x"), F.col("e.w").cast("bigint").alias("w"))
        .where(F.col("x") <= k)
        .groupBy(*RECORDING, F.greatest(F.col("x"), F.lit(k * -1)).alias("shift"))
        .agg(F.sum("w").alias("_w"), F.sum(F.col("w") * F.col("x")).alias("_wx"))
    )

    grid = recordings.select(*RECORDING).distinct().select(
        *RECORDING, F.explode(F.sequence(F.lit(-k).cast("bigint"), F.lit(k).cast("bigint"))).alias("shift"))
    running = Window.partitionBy(*RECORDING).orderBy("shift").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = grid.join(events, [*RECORDING, "shift"], "left").select(
        *RECORDING,
        "shift",
        ((F.col("shift") + 1) * F.sum(F.coalesce("_w", F.lit(0))).over(running)
         - F.sum(F.coalesce("_wx", F.lit(0))).over(running)).alias("joined"),
    )
    ranked = F.struct(F.col("joined"), -F.abs(F.col("shift")), -F.col("shift"))
    best = curve.groupBy(*RECORDING).agg(
        F.max(F.when(F.col("shift") == 0, F.col("joined"))).alias("joined_seconds_unshifted"),
        F.max("joined").alias("joined_seconds_at_best"),
        F.max_by("shift", ranked).alias("_best"),
    )
    out = best.join(sizes, RECORDING, "left")
    return out.select(
        *RECORDING,
        F.coalesce("label_seconds", F.lit(0)).cast("bigint").alias("label_seconds"),
        F.coalesce("sensor_seconds", F.lit(0)).cast("bigint").alias("sensor_seconds"),
        F.col("joined_seconds_unshifted").cast("bigint").alias("joined_seconds_unshifted"),
        F.when(F.col("joined_seconds_at_best") > 0, F.col("_best")).alias("best_shift_sec"),
        F.col("joined_seconds_at_best").cast("bigint").alias("joined_seconds_at_best"),
        (F.col("joined_seconds_at_best") - F.col("joined_seconds_unshifted")).cast("bigint").alias("gain_seconds"),
    )

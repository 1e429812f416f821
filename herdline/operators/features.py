"""Per-second motion features.

All statistics of a second come from one ``groupBy(...).agg(...)``: a single
shuffle on the key, with map-side partial aggregation. Seconds hold a bounded
number of readings (the sampling rate), so no group is large however skewed
the files are.

Feature columns are ``<signal>_<stat>``, signal-major, then ``samples_per_sec``.
Missing statistics are 0.0: the standard deviation of one value, and all five
``mag_mag`` statistics of a second without magnetometer values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEL_SIGNALS = ("accel_x_mps2", "accel_y_mps2", "accel_z_mps2", "accel_mag")
MAG_SIGNAL = "mag_mag"
STATS = ("mean", "std", "min", "max", "median")


def signals(include_mag: bool) -> tuple[str, ...]:
    return ACCEL_SIGNALS + ((MAG_SIGNAL,) if include_mag else ())


def feature_columns(include_mag: bool) -> list[str]:
    """Model inputs in training order."""
    return [f"{s}_{stat}" for s in signals(include_mag) for stat in STATS] + ["samples_per_sec"]


def _stat(stat: str, column: str) -> Column:
    x = F.col(column)
    if stat == "mean":
        return F.avg(x)
    if stat == "std":
        return F.stddev_samp(x)
    if stat == "min":
        return F.min(x)
    if stat == "max":
        return F.max(x)
    return F.median(x)


def feature_aggregates(include_mag: bool) -> list[Column]:
    aggs = [
        F.coalesce(_stat(stat, sig), F.lit(0.0)).alias(f"{sig}_{stat}") for sig in signals(include_mag) for stat in STATS
    ]
    aggs.append(F.count(F.lit(1)).alias("samples_per_sec"))
    return aggs


def second_features(readings: DataFrame, keys: list[str], include_mag: bool) -> DataFrame:
    """Statistics of each signal per key (which ends in ``ts_sec``) and a sample count."""
    return readings.groupBy(*keys).agg(*feature_aggregates(include_mag))


def samples_per_second(readings: DataFrame, keys: list[str]) -> DataFrame:
    return readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples_per_sec"))


def conform_to_features(features: DataFrame, keys: list[str], wanted: list[str]) -> DataFrame:
    """Exactly ``wanted`` feature columns in that order; absent ones are 0.0."""
    have = set(features.columns)
    cols = [F.col(c) if c in have else F.lit(0.0).alias(c) for c in wanted]
    return features.select(*keys, *cols)


def percentile_features(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Exact 25th and 75th percentiles of ``accel_mag`` (linear interpolation) and IQR."""
    q = F.percentile(F.col("accel_mag"), F.array(F.lit(0.25), F.lit(0.75)))
    return (
        readings.groupBy(*keys)
        .agg(q.alias("_q"))
        .select(
            *keys,
            F.col("_q")[0].alias("accel_mag_p25"),
            F.col("_q")[1].alias("accel_mag_p75"),
            (F.col("_q")[1] - F.col("_q")[0]).alias("accel_mag_iqr"),
        )
    )


def jerk_energy_features(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Mean squared ``accel_mag`` and mean absolute jerk within each second.

    Readings of a second are ordered by timestamp, ties by ``reading_id``; each
    consecutive pair with a later timestamp contributes |d accel_mag| / d t.
    The window and the aggregate share the partitioning on the key, so this
    is one shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("timestamp", "reading_id")
    prev_t = F.lag("timestamp").over(w)
    prev_m = F.lag("accel_mag").over(w)
    with_prev = readings.select(*keys, "timestamp", "accel_mag", prev_t.alias("_pt"), prev_m.alias("_pm"))
    jerk = F.when(
        F.col("timestamp") > F.col("_pt"),
        F.abs(F.col("accel_mag") - F.col("_pm")) / (F.col("timestamp") - F.col("_pt")),
    )
    return with_prev.groupBy(*keys).agg(
        F.avg(F.col("accel_mag") * F.col("accel_mag")).alias("energy"),
        F.coalesce(F.avg(jerk), F.lit(0.0)).alias("jerk_mean"),
    )


def rolling_context(features: DataFrame, part: list[str], ts: str = "ts_sec") -> DataFrame:
    """Trailing 3 s and 5 s averages of ``accel_mag_mean`` and ``accel_mag_std``.

    For second t the windows hold the rows with ts_sec in [t-2, t] and [t-4, t];
    missing seconds are absent, never filled. Each row is fanned out to the
    five seconds whose windows it belongs to and one aggregate per
    (file, second) finishes the job, so a file is never gathered in one task.
    """
    fanned = features.select(*part, ts, "accel_mag_mean", "accel_mag_std", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("_d"))
    fanned = fanned.withColumn("_target", F.col(ts) + F.col("_d"))
    near = F.col("_d") <= 2
    agg = fanned.groupBy(*part, "_target").agg(
        F.count_if(F.col("_d") == 0).alias("_own"),
        F.avg(F.when(near, F.col("accel_mag_mean"))).alias("roll3_accel_mag_mean"),
        F.avg(F.when(near, F.col("accel_mag_std"))).alias("roll3_accel_mag_std"),
        F.count_if(near).alias("n3"),
        F.avg("accel_mag_mean").alias("roll5_accel_mag_mean"),
        F.avg("accel_mag_std").alias("roll5_accel_mag_std"),
        F.count(F.lit(1)).alias("n5"),
    )
    return agg.where(F.col("_own") > 0).select(
        *part,
        F.col("_target").alias(ts),
        "roll3_accel_mag_mean",
        "roll3_accel_mag_std",
        "n3",
        "roll5_accel_mag_mean",
        "roll5_accel_mag_std",
        "n5",
    )

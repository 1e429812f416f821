"""Data-quality reports on sensor files: coverage, timing, gaps, orientation, drift.

Per-file figures are two-level aggregates: first per (file, second), then per
file, so no step holds more than a second's readings or a file's seconds in
partial form. Scalar reference values (herd gravity direction, training-data
feature moments) are one-row global aggregates read back as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdline.functions import is_number, parse_number, stem_head, stem_tail
from herdline.operators import readings as reading_ops
from herdline.operators.features import second_features
from herdline.operators.sequence import prior_max, top_k_per_group, with_neighbours
from herdline.session import reliable_checkpoint

SENSOR_FILE = ["tag_id", "date_code"]

# First and last day Spark's DATE type can hold, as days since 1970-01-01.
_MIN_EPOCH_DAY = -719162
_MAX_EPOCH_DAY = 2932896


def recording_summary(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Lines, valid readings, time range, seconds covered, rate and magnetometer presence per file."""
    line_side = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("mag_x_uT").isNotNull()).alias("has_magnetometer"),
    )
    per_second = readings.groupBy("file_path", "ts_sec").agg(F.count(F.lit(1)).alias("_n"))
    valid_side = per_second.groupBy("file_path").agg(
        F.sum("_n").alias("n_valid"),
        F.min("ts_sec").alias("first_ts_sec"),
        F.max("ts_sec").alias("last_ts_sec"),
        F.count(F.lit(1)).alias("n_seconds"),
    )
    joined = line_side.join(valid_side, "file_path", "left")
    return joined.select(
        "file_path",
        stem_head("file_path").alias("tag_id"),
        stem_tail("file_path").alias("date_code"),
        "n_lines",
        F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint").alias("n_valid"),
        "first_ts_sec",
        "last_ts_sec",
        F.coalesce(F.col("n_seconds"), F.lit(0)).cast("bigint").alias("n_seconds"),
        (F.col("n_valid") / F.col("n_seconds")).alias("mean_rate"),
        "has_magnetometer",
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Valid lines whose second is earlier than that of an earlier valid line of the file."""
    scanned = prior_max(readings.select("reading_id", "file_path", "ts_sec"), ["file_path"], "reading_id", "ts_sec",
                        name="max_prior_ts_sec")
    return scanned.where(F.col("ts_sec") < F.col("max_prior_ts_sec")).select(
        "reading_id", "file_path", "ts_sec", "max_prior_ts_sec",
        (F.col("max_prior_ts_sec") - F.col("ts_sec")).alias("lag_sec"),
    )


def sampling_rate_profile(per_second: DataFrame) -> DataFrame:
    """Seconds of each file having exactly ``samples_per_sec`` valid readings."""
    return per_second.groupBy(*SENSOR_FILE, "samples_per_sec").agg(F.count(F.lit(1)).alias("n_seconds"))


def recording_gaps(per_second: DataFrame, min_missing: int = 3) -> DataFrame:
    """Stretches of at least ``min_missing`` seconds without readings inside each file."""
    seconds = per_second.select(*SENSOR_FILE, "ts_sec")
    nxt = with_neighbours(seconds, SENSOR_FILE, "ts_sec", [])
    missing = F.col("next_ts_sec") - F.col("ts_sec") - 1
    return nxt.where(missing >= min_missing).select(
        *SENSOR_FILE,
        F.col("ts_sec").alias("gap_start"),
        F.col("next_ts_sec").alias("gap_end"),
        missing.alias("missing_seconds"),
    )


def utc_month_day(ts_sec: str = "ts_sec"):
    """MMDD of a Unix second in UTC, independent of the session time zone."""
    days = F.floor(F.col(ts_sec) / F.lit(86400))
    in_range = (days >= F.lit(_MIN_EPOCH_DAY)) & (days <= F.lit(_MAX_EPOCH_DAY))
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.when(in_range, days).cast("int"))
    return F.when(in_range, F.date_format(date, "MMdd"))


def out_of_day_readings(readings: DataFrame) -> DataFrame:
    """Valid readings whose UTC month and day differ from the file's date code."""
    mmdd = utc_month_day()
    day = F.substring("date_code", 1, 4)
    flagged = readings.select("reading_id", *SENSOR_FILE, "ts_sec", mmdd.alias("utc_mmdd"))
    return flagged.where(F.col("utc_mmdd").isNull() | ~F.col("utc_mmdd").eqNullSafe(day))


def most_active_seconds(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` seconds of each file with the largest ``accel_mag_std`` (ties by earlier second)."""
    blocked = features.select(
        *SENSOR_FILE, "ts_sec", "accel_mag_std", "samples_per_sec",
        F.floor(F.col("ts_sec") / F.lit(3600)).alias("_hour"),
    )
    ranked = top_k_per_group(blocked, SENSOR_FILE, [F.col("accel_mag_std").desc(), F.col("ts_sec").asc()], k, "_hour")
    return ranked.select(*SENSOR_FILE, "rank", "ts_sec", "accel_mag_std", "samples_per_sec")


def collar_orientation(readings: DataFrame) -> DataFrame:
    """Unit mean gravity vector of each file and its angle to the herd's, in degrees; NULL for a dead collar."""
    sums = readings.groupBy(*SENSOR_FILE).agg(
        F.sum("accel_x_mps2").alias("_sx"),
        F.sum("accel_y_mps2").alias("_sy"),
        F.sum("accel_z_mps2").alias("_sz"),
        F.count(F.lit(1)).alias("_n"),
    )
    herd = sums.agg(F.sum("_sx").alias("x"), F.sum("_sy").alias("y"), F.sum("_sz").alias("z")).first()
    hx, hy, hz = (herd["x"] or 0.0), (herd["y"] or 0.0), (herd["z"] or 0.0)
    hn = math.sqrt(hx * hx + hy * hy + hz * hz)
    ux, uy, uz = (hx / hn, hy / hn, hz / hn) if hn > 0 else (float("nan"),) * 3
    mx, my, mz = (F.col(c) / F.col("_n") for c in ("_sx", "_sy", "_sz"))
    norm = F.sqrt(mx * mx + my * my + mz * mz)
    gx, gy, gz = (F.try_divide(m, norm) for m in (mx, my, mz))
    product = gx * F.lit(ux) + gy * F.lit(uy) + gz * F.lit(uz)
    cos = F.when(product.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), product)))
    return sums.select(
        *SENSOR_FILE,
        gx.alias("gx"), gy.alias("gy"), gz.alias("gz"),
        F.degrees(F.acos(cos)).alias("angle_deg"),
    )


DRIFT_FEATURES = {
    "z_accel_x": "accel_x_mps2_mean",
    "z_accel_y": "accel_y_mps2_mean",
    "z_accel_z": "accel_z_mps2_mean",
    "z_accel_mag_std": "accel_mag_std",
}


def feature_z_scores(features: DataFrame, part: list[str], reference: DataFrame) -> DataFrame:
    """Per ``part``, how far its mean features lie from the reference dataset's, in its standard deviations."""
    moments = reference.agg(
        *[F.avg(f).alias(f"mu_{f}") for f in DRIFT_FEATURES.values()],
        *[F.stddev_samp(f).alias(f"sd_{f}") for f in DRIFT_FEATURES.values()],
    ).first()
    means = features.groupBy(*part).agg(*[F.avg(f).alias(f) for f in DRIFT_FEATURES.values()])
    zs = []
    for out, f in DRIFT_FEATURES.items():
        mu, sd = moments[f"mu_{f}"], moments[f"sd_{f}"]
        if mu is None or sd is None or sd == 0:
            zs.append(F.lit(None).cast("double").alias(out))
        else:
            zs.append(((F.col(f) - F.lit(mu)) / F.lit(sd)).alias(out))
    return means.select(*part, *zs)


def feature_drift(features: DataFrame, reference: DataFrame, threshold: float = 2.0) -> DataFrame:
    """z-scores of each file's mean features against the reference dataset's moments."""
    drifted = F.coalesce(F.greatest(*[F.abs(F.col(c)) for c in DRIFT_FEATURES]) > threshold, F.lit(False))
    return feature_z_scores(features, SENSOR_FILE, reference).withColumn("drifted", drifted)


def upload_precheck(lines: DataFrame, herd: DataFrame, reference: DataFrame, threshold: float = 2.0) -> DataFrame:
    """The quality checklist of each uploaded file, before its behaviours are predicted.

    ``lines`` are field lines, each once, with ``first_received_at``; ``herd`` the
    valid archive readings and ``reference`` the labelled dataset that the files
    are compared with. ``angle_deg`` lies between the mean acceleration of the file
    and the herd's, and ``max_abs_z`` is the largest of its ``feature_z_scores``.
    Files without valid lines stay, with null where there is nothing to measure.
    """
    file, axes = ["file_path"], reading_ops.ACCEL_COLUMNS
    lines = lines.withColumn("_valid", reading_ops.valid_line())
    received = F.unix_micros("first_received_at") / F.lit(1e6)
    counts = lines.groupBy(*file).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~is_number("timestamp")).alias("bad_timestamps"),
        F.count_if("_valid").alias("n_valid"),
        F.count_if(F.col("_valid") & (parse_number("timestamp") > received)).alias("future_timestamps"),
        *[F.avg(F.when(F.col("_valid"), parse_number(a))).alias(a) for a in axes],
    )
    readings = reading_ops.clean_readings(lines, id_col="line_no")
    # Stored once: three tables are derived from it.
    seconds = reliable_checkpoint(second_features(readings, [*file, "ts_sec"], include_mag=False))
    missing = F.col("next_ts_sec") - F.col("ts_sec") - 1
    gaps = with_neighbours(seconds.select(*file, "ts_sec"), file, "ts_sec", []).groupBy(*file).agg(
        F.count(F.lit(1)).alias("n_seconds"), F.coalesce(F.max(missing), F.lit(0)).alias("longest_gap")
    )
    largest = F.greatest(*[F.abs(F.col(c)) for c in DRIFT_FEATURES])
    shifts = feature_z_scores(seconds, file, reference).select(*file, largest.alias("max_abs_z"))

    mean = [x or 0.0 for x in herd.agg(*[F.avg(a) for a in axes]).first()]
    length = math.sqrt(sum(x * x for x in mean))
    norm = F.sqrt(sum(F.col(a) * F.col(a) for a in axes)) * length
    cos = F.when(norm > 0, sum(F.col(a) * m for a, m in zip(axes, mean, strict=True)) / norm)
    angle = F.when(cos.isNotNull(), F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos)))))
    joined = counts.join(gaps, file, "left").join(shifts, file, "left")
    return joined.select(
        *file, "n_lines", "bad_timestamps", "n_valid", "future_timestamps",
        F.coalesce("n_seconds", F.lit(0)).alias("n_seconds"),
        (F.col("n_valid") / F.col("n_seconds")).alias("mean_rate"),
        "longest_gap",
        angle.alias("angle_deg"),
        "max_abs_z",
        (F.col("max_abs_z") > threshold).alias("drifted"),
    )


def approx_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of ``accel_mag`` per file.

    ``percentile_approx`` keeps a mergeable sketch per group, so a file of any
    size is summarised with bounded memory; with the default accuracy the rank
    error is about 1/10000 of the file's readings.
    """
    q = F.percentile_approx("accel_mag", [0.1, 0.5, 0.9], accuracy)
    agg = readings.groupBy(*SENSOR_FILE).agg(F.count(F.lit(1)).alias("n_valid"), q.alias("_q"))
    return agg.select(*SENSOR_FILE, "n_valid", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def approx_distinct_seconds(readings: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct (date_code, ts_sec) per tag, from mergeable HLL sketches.

    With ``lg_config_k`` 16 the sketch counts exactly while it holds few
    entries and has a relative standard error of about 0.4% beyond.
    """
    second = F.concat_ws("|", F.col("date_code"), F.col("ts_sec").cast("string"))
    agg = readings.groupBy("tag_id").agg(
        F.count_distinct("date_code").alias("n_files"),
        F.hll_sketch_agg(second, lg_config_k).alias("_sketch"),
    )
    return agg.select("tag_id", "n_files", F.hll_sketch_estimate("_sketch").alias("approx_seconds"))

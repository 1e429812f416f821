"""The labelled per-second dataset and its summaries.

Plan: valid readings meet the (broadcast, size-checked) catalogue on their file
path, which gives each reading its recording key (cow_id, date_code). Features
are aggregated on (cow_id, date_code, ts_sec) and labels are de-duplicated on
the same key, so both sides come out hash-partitioned on it and the inner join
between them adds no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdline.operators.features import feature_columns, second_features
from herdline.operators.joins import BROADCAST_MAX_ROWS, checked_broadcast

KEY = ["cow_id", "date_code", "ts_sec"]
RECORDING = ["cow_id", "date_code"]


def readings_by_recording(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid readings of paired sensor files, keyed by cow and date.

    ``catalog`` should already be a checked broadcast (see ``checked_broadcast``).
    A sensor file of two recordings (cows ``C3`` and ``C03``) feeds both, but
    each only once, however many label files a recording has.
    """
    pairs = catalog.select(F.col("sensor_file").alias("file_path"), "cow_id", F.col("date_code").alias("_rec_date")).distinct()
    return readings.join(pairs, "file_path", "inner").drop("date_code").withColumnRenamed("_rec_date", "date_code")


def labelled_dataset(readings: DataFrame, labels: DataFrame, catalog: DataFrame, include_mag: bool = True) -> DataFrame:
    """Features of each paired recording's seconds, joined to that second's label."""
    feats = second_features(readings_by_recording(readings, catalog), KEY, include_mag)
    lab = labels.select(*KEY, "behavior")
    return feats.join(lab, KEY, "inner").select(*KEY, *feature_columns(include_mag), "behavior")


def class_distribution(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("behavior").agg(F.count(F.lit(1)).alias("n_seconds")).orderBy("behavior")


def distinct_classes(dataset: DataFrame) -> DataFrame:
    """Ascending list of classes; fails with ``ValueError`` below two classes."""
    row = dataset.agg(F.sort_array(F.collect_set("behavior")).alias("classes")).first()
    classes = list(row["classes"] or [])
    if len(classes) < 2:
        raise ValueError(f"training data needs at least two behaviour classes, found {classes}")
    spark = dataset.sparkSession
    return spark.createDataFrame(
        [(classes, len(classes))], "classes array<bigint>, n_classes bigint"
    )


def dataset_summary(catalog: DataFrame, dataset: DataFrame, n_features: int) -> DataFrame:
    """Recordings in the catalogue, dataset rows and model inputs, as one row.

    Both counts are global aggregates of one row each, joined on a constant.
    """
    one = F.lit(1).alias("_one")
    recs = catalog.agg(F.count(F.lit(1)).alias("n_recordings")).select("*", one)
    rows = dataset.agg(F.count(F.lit(1)).alias("n_rows")).select("*", one)
    return recs.join(rows, "_one").select(
        "n_recordings", "n_rows", F.lit(n_features).cast("bigint").alias("n_features")
    )


def class_feature_profile(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("behavior").agg(
        F.count(F.lit(1)).alias("n_seconds"),
        F.avg("accel_x_mps2_mean").alias("accel_x_mean"),
        F.avg("accel_y_mps2_mean").alias("accel_y_mean"),
        F.avg("accel_z_mps2_mean").alias("accel_z_mean"),
        F.avg("accel_mag_mean").alias("accel_mag_mean"),
        F.avg("accel_mag_std").alias("accel_mag_std"),
        F.avg("mag_mag_mean").alias("mag_mag_mean"),
        F.avg(F.col("samples_per_sec").cast("double")).alias("samples_per_sec"),
    )


def label_coverage(sensor_seconds: DataFrame, labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogue recording, seconds with readings, labels, both or one side.

    ``sensor_seconds`` is one row per (cow_id, date_code, ts_sec) with a valid
    reading in the recording's sensor file; ``labels`` the clean labels.
    """
    recs = catalog.select(*RECORDING).distinct()
    s = sensor_seconds.select(*KEY, F.lit(True).alias("_s"))
    lab = labels.join(recs, RECORDING, "left_semi").select(*KEY, F.lit(True).alias("_l"))
    both = s.join(lab, KEY, "full_outer")
    counts = both.groupBy(*RECORDING).agg(
        F.count_if(F.col("_s").isNotNull()).alias("sensor_seconds"),
        F.count_if(F.col("_l").isNotNull()).alias("label_seconds"),
        F.count_if(F.col("_s").isNotNull() & F.col("_l").isNotNull()).alias("joined_seconds"),
    )
    out = recs.join(counts, RECORDING, "left").select(
        *RECORDING,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("sensor_seconds", "label_seconds", "joined_seconds")],
    )
    return out.select(
        *RECORDING,
        "sensor_seconds",
        "label_seconds",
        "joined_seconds",
        (F.col("sensor_seconds") - F.col("joined_seconds")).alias("sensor_only"),
        (F.col("label_seconds") - F.col("joined_seconds")).alias("label_only"),
        F.when(F.col("sensor_seconds") == 0, F.lit(0.0))
        .otherwise(F.col("joined_seconds") / F.col("sensor_seconds"))
        .alias("labelled_share"),
    )


def sensor_label_alignment(sensor_seconds: DataFrame, labels: DataFrame, catalog: DataFrame,
                           max_ranges: int | None = None) -> DataFrame:
    """Per catalogue recording, how the label file's time span sits on the sensor file's.

    Label files are written by hand against the collar clock, so their first and
    last seconds drift from the sensor file's by some seconds; a large offset or
    many label seconds outside the sensor span point to a clock shift or a file
    paired with the wrong day. ``sensor_seconds`` is one row per (cow_id,
    date_code, ts_sec) with a valid reading; ``labels`` the clean labels. A
    recording without valid readings has no sensor span, so all its label
    seconds count as outside it.

    Both sides reduce to one row per recording (partial aggregation before the
    shuffle); the per-recording sensor span then meets the label seconds through
    a size-checked broadcast, so the label table is scanned once more without a
    shuffle of its own.
    """
    recs = catalog.select(*RECORDING).distinct()
    span = sensor_seconds.groupBy(*RECORDING).agg(
        F.min("ts_sec").alias("sensor_first_sec"), F.max("ts_sec").alias("sensor_last_sec"))
    span = checked_broadcast(span, max_ranges or BROADCAST_MAX_ROWS)
    lab = labels.join(recs, RECORDING, "left_semi").select(*KEY)
    placed = lab.join(span, RECORDING, "left")
    label_side = placed.groupBy(*RECORDING).agg(
        F.min("ts_sec").alias("label_first_sec"),
        F.max("ts_sec").alias("label_last_sec"),
        F.count(F.lit(1)).alias("label_seconds"),
        F.count_if(F.col("ts_sec") < F.col("sensor_first_sec")).alias("labels_before_sensor"),
        F.count_if(F.col("ts_sec") > F.col("sensor_last_sec")).alias("labels_after_sensor"),
        F.count_if(F.col("ts_sec").between(F.col("sensor_first_sec"), F.col("sensor_last_sec"))).alias("_inside"),
    )
    out = recs.join(span, RECORDING, "left").join(label_side, RECORDING, "left")
    overlap = (F.least("sensor_last_sec", "label_last_sec") - F.greatest("sensor_first_sec", "label_first_sec") + 1)
    return out.select(
        *RECORDING,
        "sensor_first_sec",
        "sensor_last_sec",
        "label_first_sec",
        "label_last_sec",
        (F.col("label_first_sec") - F.col("sensor_first_sec")).alias("start_offset_sec"),
        (F.col("label_last_sec") - F.col("sensor_last_sec")).alias("end_offset_sec"),
        F.greatest(F.coalesce(overlap, F.lit(0)), F.lit(0)).cast("bigint").alias("overlap_span_sec"),
        F.coalesce("label_seconds", F.lit(0)).cast("bigint").alias("label_seconds"),
        F.coalesce("labels_before_sensor", F.lit(0)).cast("bigint").alias("labels_before_sensor"),
        F.coalesce("labels_after_sensor", F.lit(0)).cast("bigint").alias("labels_after_sensor"),
        F.coalesce(F.col("label_seconds") - F.col("_inside"), F.lit(0)).cast("bigint").alias("labels_outside_sensor"),
    )

"""Jobs that clean raw lines, summarise seconds and build the labelled dataset.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; the ``build_*`` jobs also write their tables under the
session's output root (see ``herdline.session``), replacing earlier output.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.operators import catalog as cat_ops
from herdline.operators import dataset as ds_ops
from herdline.operators import labels as label_ops
from herdline.operators import readings as reading_ops
from herdline.operators.features import feature_columns, second_features, samples_per_second as count_samples
from herdline.operators.forest import run_together
from herdline.operators.joins import checked_broadcast
from herdline.plans import common
from herdline.session import output_path, reliable_checkpoint
from herdline.sources import behavior_labels, field_readings, imu_readings
from herdline.sources.writers import read_csv, write_csv, write_table

SENSOR_KEY = ["tag_id", "date_code", "ts_sec"]
DATASET_KEY = ["cow_id", "date_code", "ts_sec"]

CLEAN_READING_COLUMNS = [
    "reading_id", "tag_id", "date_code", "ts_sec", "timestamp",
    "accel_x_mps2", "accel_y_mps2", "accel_z_mps2", "accel_mag",
    "mag_x_uT", "mag_y_uT", "mag_z_uT", "mag_mag",
]


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid sensor readings with recording key, second and magnitudes."""
    return common.readings(spark, data_dir).select(*CLEAN_READING_COLUMNS)


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One behaviour class per cow, date and second: the first valid line in file order."""
    return common.labels(spark, data_dir).select(*DATASET_KEY, "behavior", "label_id")


def per_second_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accelerometer statistics and sample count per sensor file and second."""
    return second_features(common.readings(spark, data_dir), SENSOR_KEY, include_mag=False)


def per_second_features_with_magnetometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``per_second_features`` plus magnetometer-magnitude statistics."""
    return second_features(common.readings(spark, data_dir), SENSOR_KEY, include_mag=True)


def samples_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings per sensor file and second, repeated lines included."""
    return count_samples(common.readings(spark, data_dir), SENSOR_KEY)


def recording_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label files paired with their sensor files through tag and date code."""
    return common.catalog(spark, data_dir)


def orphan_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor and label files that pairing skips."""
    sensors = common.sensor_files(spark, data_dir)
    labels = common.label_files(spark, data_dir)
    return cat_ops.orphan_recordings(sensors, labels, cat_ops.recording_catalog(sensors, labels))


def invalid_label_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label files whose names give no valid cow ID."""
    return label_ops.invalid_label_file_names(common.label_files(spark, data_dir))


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor and field files lacking a required column, and which ones."""
    return reading_ops.missing_required_columns(
        {"imu_readings": imu_readings(spark, data_dir), "field_readings": field_readings(spark, data_dir)}
    )


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines that cleaning rejects, each with one reason."""
    return reading_ops.quarantine_lines(imu_readings(spark, data_dir), ["reading_id"])


def quarantine_bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable label lines of validly named files, with the reason."""
    lines = behavior_labels(spark, data_dir)
    return label_ops.quarantine_bad_labels(lines, label_ops.clean_labels(lines))


def conflicting_label_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds labelled more than once, with the class the first-line rule keeps."""
    return label_ops.conflicting_label_seconds(behavior_labels(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines written more than once in one file."""
    return reading_ops.duplicate_readings(imu_readings(spark, data_dir))


def build_labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training dataset of every paired recording, with its side reports.

    Stores a new version of each of these: ``labelled_dataset`` (ordered by cow_id,
    date_code, ts_sec), ``quarantine_readings``, ``quarantine_labels``,
    ``rejected_sensor_files`` (files lacking required columns, which contribute
    nothing) and ``invalid_label_files`` (names without a valid cow ID, which
    are skipped instead of stopping the job). They are written at the same time.
    Returns the written dataset.
    """
    return dataset_and_catalog(spark, data_dir)[0]


def dataset_and_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """As ``build_labelled_dataset``; also returns the catalogue of its recordings."""
    imu = imu_readings(spark, data_dir)
    lab = behavior_labels(spark, data_dir)
    kept = label_ops.clean_labels(lab)
    # The lines are read once for all that is asked of each file.
    by_file = [reading_ops.missing_columns_by_file(imu), common.label_files(spark, data_dir)]
    sensor_files, label_files = run_together([functools.partial(reliable_checkpoint, files) for files in by_file])
    catalog = checked_broadcast(cat_ops.recording_catalog(sensor_files, label_files))
    # Sorting reads its input twice, first to find the ranges.
    ds = ds_ops.labelled_dataset(reading_ops.clean_readings(imu), kept, catalog, include_mag=True).persist()
    tables = {
        "labelled_dataset": ds.orderBy(*DATASET_KEY),
        "quarantine_readings": reading_ops.quarantine_lines(imu, ["reading_id"], files=sensor_files),
        "quarantine_labels": label_ops.quarantine_bad_labels(lab, kept),
        "rejected_sensor_files": reading_ops.files_lacking_columns(sensor_files, "imu_readings"),
        "invalid_label_files": label_ops.invalid_label_file_names(label_files),
    }
    try:
        written = run_together([functools.partial(write_table, rows, output_path(spark, data_dir, name)) for name, rows in tables.items()])
    finally:
        ds.unpersist()
    return written[0], catalog


def labelled_dataset_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled dataset as CSV for tools outside the cluster; returns what the files hold."""
    dataset = common.dataset(spark, data_dir)
    path = output_path(spark, data_dir, "labelled_dataset_csv")
    write_csv(dataset.orderBy(*DATASET_KEY), path)
    return read_csv(spark, path, dataset.schema)


def build_recording_dataset(
    spark: SparkSession, data_dir: str, cow: str = "C01", date_code: str = "0725", include_mag: bool = False
) -> DataFrame:
    """Write the labelled per-second dataset of one cow and date as one table.

    Raises ``FileNotFoundError`` (and writes nothing) when the catalogue has no
    such recording. Only the chosen files are read: the file-path filters are
    pushed into the Parquet scans.
    """
    row = cat_ops.first_recording(common.catalog(spark, data_dir), cow, date_code).first()
    if row is None:
        raise FileNotFoundError(f"no paired sensor and label file for cow {cow.upper()} on {date_code}")
    imu = imu_readings(spark, data_dir).where(F.col("file_path") == row["sensor_file"])
    lab = behavior_labels(spark, data_dir).where(F.col("file_path") == row["label_file"])
    feats = second_features(reading_ops.clean_readings(imu), ["ts_sec"], include_mag)
    labels = label_ops.clean_labels(lab).select("ts_sec", "behavior")
    ds = feats.join(labels, "ts_sec", "inner").select("ts_sec", *feature_columns(include_mag), "behavior")
    path = output_path(spark, data_dir, f"recording_dataset_{row['cow_id']}_{row['date_code']}")
    return write_table(ds.orderBy("ts_sec").coalesce(1), path).orderBy("ts_sec")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled dataset seconds per behaviour class."""
    return ds_ops.class_distribution(common.dataset(spark, data_dir))


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes in the labelled dataset; fails below two."""
    return ds_ops.distinct_classes(common.dataset(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings, labelled rows and model inputs of the labelled dataset."""
    return ds_ops.dataset_summary(
        common.catalog(spark, data_dir), common.dataset(spark, data_dir), len(feature_columns(True))
    )


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average motion profile of each behaviour class."""
    return ds_ops.class_feature_profile(common.dataset(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording, seconds with readings, labels, both or one side only."""
    catalog = common.broadcast_catalog(spark, data_dir)
    by_rec = ds_ops.readings_by_recording(common.readings(spark, data_dir), catalog)
    sensor_seconds = by_rec.select(*DATASET_KEY).distinct()
    return ds_ops.label_coverage(sensor_seconds, common.labels(spark, data_dir), catalog)

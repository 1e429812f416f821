"""Recording catalogue: which label file goes with which sensor file.

A label file ``<cow>_<date_code>.csv`` with a valid cow ID pairs with the sensor
file ``main_data/immu/<tag>/<tag>_<date_code>.csv`` of the cow's tag, matching
the date code as exact text (``0725_b`` is not ``0725``). Files on only one side
are orphans; label files with invalid names are reported separately.

Inputs are per-file tables (``file_path``, ``n_lines``), so everything here runs
on one row per file, never on the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdline.functions import sensor_path_for, stem_head, stem_tail, tag_for_cow
from herdline.operators.labels import with_label_file_key


def label_file_keys(label_files: DataFrame) -> DataFrame:
    """Validly named label files with cow, tag, date and the sensor path they need."""
    keyed = with_label_file_key(label_files).where("valid_name")
    return keyed.select(
        "cow_id",
        tag_for_cow("cow_id").alias("tag_id"),
        "date_code",
        F.col("file_path").alias("label_file"),
        "n_lines",
    ).withColumn("wanted_sensor_file", sensor_path_for("tag_id", "date_code"))


def recording_catalog(sensor_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """One row per label file paired with an existing sensor file."""
    labels = label_file_keys(label_files)
    sensors = sensor_files.select(F.col("file_path").alias("sensor_file"))
    return labels.join(sensors, labels["wanted_sensor_file"] == sensors["sensor_file"], "inner").select(
        "cow_id", "tag_id", "date_code", "label_file", "sensor_file"
    )


def orphan_recordings(sensor_files: DataFrame, label_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sensor files and validly named label files that the catalogue leaves unpaired."""
    paired_sensors = catalog.select(F.col("sensor_file").alias("file_path")).distinct()
    paired_labels = catalog.select(F.col("label_file").alias("file_path"))
    sensor_orphans = sensor_files.join(paired_sensors, "file_path", "left_anti").select(
        "file_path",
        F.lit("sensor").alias("side"),
        stem_head("file_path").alias("tag_id"),
        stem_tail("file_path").alias("date_code"),
        "n_lines",
    )
    label_orphans = (
        label_file_keys(label_files)
        .withColumnRenamed("label_file", "file_path")
        .join(paired_labels, "file_path", "left_anti")
        .select("file_path", F.lit("label").alias("side"), "tag_id", "date_code", "n_lines")
    )
    return sensor_orphans.unionByName(label_orphans)


def select_recordings(catalog: DataFrame, cows: list[str], dates: list[str]) -> DataFrame:
    """Catalogue rows of the listed cows and date codes.

    Letter case of cows and white space around entries don't matter; the rest
    is exact (``C3`` is not ``C03``, ``0731_b`` is not ``0731``). An empty list
    of cows selects all of them; an empty list of dates selects nothing.
    """
    wanted_cows, wanted_dates = {c.strip().upper() for c in cows}, {d.strip() for d in dates}
    of_cows = F.upper("cow_id").isin(*wanted_cows) if wanted_cows else F.lit(True)
    return catalog.where(of_cows & F.col("date_code").isin(*wanted_dates))


def first_recording(catalog: DataFrame, cow: str, date_code: str) -> DataFrame:
    """Catalogue row of one cow and date (first label file in text order), if any."""
    return (
        catalog.where((F.col("cow_id") == F.upper(F.lit(cow))) & (F.col("date_code") == F.lit(date_code)))
        .orderBy("label_file")
        .limit(1)
    )

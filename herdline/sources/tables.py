"""Parquet tables of raw collar data, one table per kind of file line.

- ``imu_readings``: sensor lines (``reading_id``, ``file_path``, text cells).
- ``behavior_labels``: per-second label lines (``label_id``, ``file_path``, text cells).
- ``field_readings``: lines of files uploaded from farms, with ``received_at``.
- ``class_names``: optional display names of behaviour classes.

Only column selection happens here; Spark prunes columns and pushes filters
into the Parquet scan for every job that reads through these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IMU_TABLE = "imu_readings"
LABEL_TABLE = "behavior_labels"
FIELD_TABLE = "field_readings"
CLASS_NAME_TABLE = "class_names"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def imu_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IMU_TABLE)


def behavior_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABEL_TABLE)


def field_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FIELD_TABLE)


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLASS_NAME_TABLE)

"""Shared plan fragments of the jobs over one folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdline.operators.catalog import recording_catalog
from herdline.operators.dataset import labelled_dataset
from herdline.operators.joins import checked_broadcast, file_line_counts
from herdline.operators.labels import clean_labels
from herdline.operators.readings import clean_readings
from herdline.sources import behavior_labels, imu_readings


def sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_line_counts(imu_readings(spark, data_dir))


def label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_line_counts(behavior_labels(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recording catalogue (lazy; one row per paired label file)."""
    return recording_catalog(sensor_files(spark, data_dir), label_files(spark, data_dir))


def broadcast_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue, stored and hinted for broadcast after a size check."""
    return checked_broadcast(catalog(spark, data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(imu_readings(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labels(behavior_labels(spark, data_dir))


def dataset(spark: SparkSession, data_dir: str, include_mag: bool = True) -> DataFrame:
    """The labelled per-second dataset as a lazy plan (not written)."""
    return labelled_dataset(
        readings(spark, data_dir), labels(spark, data_dir), broadcast_catalog(spark, data_dir), include_mag
    )

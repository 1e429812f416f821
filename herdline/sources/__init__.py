"""Readers and writers for the tables the jobs consume and produce."""

from herdline.sources.tables import (
    IMU_TABLE,
    LABEL_TABLE,
    FIELD_TABLE,
    CLASS_NAME_TABLE,
    read_table,
    imu_readings,
    behavior_labels,
    field_readings,
    class_names,
)

__all__ = [
    "IMU_TABLE",
    "LABEL_TABLE",
    "FIELD_TABLE",
    "CLASS_NAME_TABLE",
    "read_table",
    "imu_readings",
    "behavior_labels",
    "field_readings",
    "class_names",
]

"""Raw CSV folders read into line tables (files here are made up for the test)."""

import json
import os
import tempfile

import pytest

from herdline.operators.catalog import recording_catalog
from herdline.operators.joins import file_line_counts
from herdline.operators.labels import clean_labels
from herdline.operators.readings import clean_readings
from herdline.sources.csv_tree import read_class_names_json, read_label_tree, read_sensor_tree


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture(scope="module")
def tree():
    root = tempfile.mkdtemp(prefix="herdline tree ")  # a space in the path, as field folders have
    _write(root, "main_data/immu/T01/T01_0725.csv",
           "timestamp,accel_x_mps2,accel_y_mps2,accel_z_mps2,mag_x_uT,mag_y_uT,mag_z_uT\n"
           "1690261200.0,1,2,2,3,4,0\n1690261200.5,4,4,7,bad,1,1\n1690261201.0,0,3,4,,,\n")
    # Same seconds, columns in another order, no magnetometer.
    _write(root, "main_data/immu/T02/T02_0725.csv",
           "accel_z_mps2,timestamp,accel_y_mps2,accel_x_mps2\n2,1690261200.0,2,1\n7,1690261200.5,4,4\n")
    _write(root, "main_data/immu/T05/T05_0725.csv", "timestamp,accel_x_mps2,accel_y_mps2,accel_z_mps2\n1,1,1,1\n")
    _write(root, "behavior_labels/individual/C01_0725.csv", "timestamp,behavior\n1690261200,x\n1690261200.7,2\n1690261200,1\n")
    _write(root, "behavior_labels/individual/C02_0725.csv", "behavior,timestamp\n3,1690261200\n")
    _write(root, "behavior_labels/individual/C04_0725.csv", "timestamp,behavior\n1690261200,1\n")
    _write(root, "behavior_labels/individual/notes.txt", "not a label file\n")
    return root


def test_sensor_columns_bound_by_name(spark, tree):
    lines = read_sensor_tree(spark, tree)
    got = sorted((r.file_path, r.timestamp, r.accel_x_mps2, r.accel_z_mps2, r.mag_x_uT) for r in lines.collect())
    assert ("main_data/immu/T02/T02_0725.csv", "1690261200.0", "1", "2", None) in got
    assert ("main_data/immu/T01/T01_0725.csv", "1690261200.5", "4", "7", "bad") in got
    assert lines.count() == 6
    readings = clean_readings(lines)
    assert readings.where("tag_id = 'T02'").count() == 2


def test_labels_first_line_and_pairing(spark, tree):
    labels = read_label_tree(spark, tree)
    assert labels.count() == 5
    kept = {(r.cow_id, r.ts_sec): r.behavior for r in clean_labels(labels).collect()}
    assert kept[("C01", 1690261200)] == 2 and kept[("C02", 1690261200)] == 3
    catalog = recording_catalog(file_line_counts(read_sensor_tree(spark, tree)), file_line_counts(labels))
    assert sorted(r.cow_id for r in catalog.collect()) == ["C01", "C02"]


def test_line_ids_are_unique_and_stay_when_files_are_added(spark):
    root = tempfile.mkdtemp(prefix="herdline-ids-")
    header = "timestamp,accel_x_mps2,accel_y_mps2,accel_z_mps2"
    _write(root, "main_data/immu/T02/T02_0725.csv", header + "\n1,1,1,1\n2,1,1,1\n3,1,1,1\n")
    before = {(r.file_path, r.timestamp): r.reading_id for r in read_sensor_tree(spark, root).collect()}
    _write(root, "main_data/immu/T01/T01_0725.csv", "accel_z_mps2,timestamp,accel_y_mps2,accel_x_mps2\n1,1,1,1\n1,2,1,1\n")
    _write(root, "main_data/immu/T03/T03_0725.csv", header + "\n1,1,1,1\n")
    after = {(r.file_path, r.timestamp): r.reading_id for r in read_sensor_tree(spark, root).collect()}
    assert len(set(after.values())) == 6 and before.items() <= after.items()
    assert [before[k] for k in sorted(before)] == sorted(before.values())


def test_missing_required_column_is_named(spark):
    root = tempfile.mkdtemp(prefix="herdline-bad-")
    _write(root, "main_data/immu/T09/T09_0725.csv", "timestamp,accel_x_mps2,accel_y_mps2\n1,1,1\n")
    with pytest.raises(ValueError, match="accel_z_mps2"):
        read_sensor_tree(spark, root)


def test_missing_folder(spark):
    with pytest.raises(FileNotFoundError):
        read_sensor_tree(spark, tempfile.mkdtemp(prefix="herdline-empty-"))


def test_class_names_json(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="herdline-names-"), "names.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"0": "rest", "7": 3}, fh)
    got = {r.class_id: r.class_name for r in read_class_names_json(spark, path).collect()}
    assert got == {0: "rest", 7: "3"}
    assert read_class_names_json(spark, None) is None

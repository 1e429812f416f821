"""Incremental jobs equal their batch counterparts after any split into runs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from herdline.operators import forest as forest_ops
from herdline.plans import incremental, preparation, training
from herdline.sources import behavior_labels, field_readings, imu_readings


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dataset_upsert_over_runs_with_a_crash(spark, sf01, monkeypatch):
    state = tempfile.mkdtemp(prefix="herdline-upsert-")
    imu = imu_readings(spark, sf01)
    lab = behavior_labels(spark, sf01)
    # Runs get lines in an order unrelated to files: by id remainder, labels before their sensor lines.
    parts = [
        (imu.where(F.col("reading_id") % 3 == 0), lab.where(F.col("label_id") % 2 == 0)),
        (imu.where(F.col("reading_id") % 3 == 1), lab),
        (imu, lab),
    ]
    first_imu, first_lab = parts[0]
    incremental.upsert_labelled_dataset(first_imu, first_lab, state)

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    second_imu, second_lab = parts[1]
    monkeypatch.setattr(incremental, "_commit", crash)
    with pytest.raises(RuntimeError):
        incremental.upsert_labelled_dataset(second_imu, second_lab, state)
    monkeypatch.undo()
    incremental.upsert_labelled_dataset(second_imu, second_lab, state)
    final = incremental.upsert_labelled_dataset(*parts[2], state)

    batch = preparation.build_labelled_dataset(spark, sf01)
    cols = batch.columns
    got, want = _rows(final, cols), _rows(batch, cols)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[-1] == w[-1]
        assert all(abs(a - b) < 1e-9 for a, b in zip(g[3:-1], w[3:-1]))


def test_first_upsert_stores_sensor_lines_once(spark, sf001, tmp_path, monkeypatch):
    copied, store = [], incremental.reliable_checkpoint
    monkeypatch.setattr(incremental, "reliable_checkpoint", lambda df: copied.append(df.columns) or store(df))
    incremental.upsert_labelled_dataset(imu_readings(spark, sf001), behavior_labels(spark, sf001), str(tmp_path))
    assert not [columns for columns in copied if "reading_id" in columns]


def test_only_changed_stretches_are_compared(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "STRETCH", 10)
    store = f"{tmp_path}/lines"
    lines = spark.range(95).select(F.col("id").alias("reading_id"), F.when(F.col("id") < 40, "a").otherwise("b").alias("file_path"))
    seen = set()
    for run, condition in enumerate(["reading_id < 25", "reading_id < 25", "reading_id < 33", "reading_id % 7 <> 0", "true"], 1):
        new = incremental.unseen_lines(lines.where(condition), store, "reading_id", run)
        found = {r.reading_id for r in new.collect()}
        given = {r.reading_id for r in lines.where(condition).collect()}
        assert found == given - seen
        seen |= given
        new.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(store)
        files = incremental.record_lines(spark.createDataFrame([(i, "a" if i < 40 else "b") for i in found], "reading_id bigint, file_path string"), store, "reading_id", run)
        assert {r.file_path: r.n_lines for r in files.collect()} == {f: n for f, n in (("a", sum(i < 40 for i in seen)), ("b", sum(i >= 40 for i in seen))) if n}


def test_half_a_delivery_is_completed_by_the_next_run(spark, sf01):
    model, manifest = forest_ops.load_model(spark, training.ensure_model(spark, sf01))
    lines = field_readings(spark, sf01)
    first = lines.agg(F.min("received_at")).first()[0]
    delivery = lines.where(F.col("received_at") == first)
    state = tempfile.mkdtemp(prefix="herdline-half-")
    incremental.update_timeline(delivery.where("line_no % 2 = 0"), state, model, manifest, None)
    incremental.update_timeline(delivery, state, model, manifest, None)
    stored = spark.read.parquet(f"{state}/lines")
    assert stored.count() == delivery.count() and stored.select("batch").distinct().count() == 2
    incremental.update_timeline(delivery, state, model, manifest, None)
    assert spark.read.parquet(f"{state}/lines").count() == delivery.count()
    folders = [file.rpartition("/")[0] for file in stored.inputFiles()]
    assert len(folders) == len(set(folders))

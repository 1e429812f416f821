"""Restart-safe incremental jobs, run repeatedly as new lines arrive.

Both jobs keep their state as partitioned Parquet tables under the session's
output root and record each finished run in a ``progress`` table written
last. A run that stops midway is simply run again: its own writes are keyed by
its run id and replaced, never appended twice, and only committed runs count
as processed.

- ``incremental_timeline_update``: field lines received after the committed
  high-water mark of ``received_at`` are folded into the field state
  (``herdline.streaming.field_state``), which rescores every touched hour.
- ``incremental_labelled_dataset_upsert``: sensor and label lines not stored
  by an earlier committed run are stored. A record of how many lines each stretch
  of a file had, and which, tells where to look for them. The (recording, hour) partitions
  they touch, plus all partitions of recordings that became paired, are
  recomputed from all stored lines and replace their old partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from herdline.functions import (
    cow_id_from_path,
    floor_seconds,
    is_valid_cow_id,
    parse_number,
    stem_head,
    stem_tail,
    truncate_to_long,
)
from herdline.operators import dataset as ds_ops
from herdline.operators import forest as forest_ops
from herdline.operators import labels as label_ops
from herdline.operators import readings as reading_ops
from herdline.operators.catalog import recording_catalog
from herdline.operators.features import feature_columns
from herdline.operators.joins import checked_broadcast, partitions_to_read
from herdline.plans import training
from herdline.session import output_path, reliable_checkpoint
from herdline.sources import behavior_labels, class_names, field_readings, imu_readings
from herdline.streaming.field_state import apply_batch, overwrite_partitions, read_state_table

#: Line IDs of a file that are recorded together.
STRETCH = 65_536
TIMELINE_SCHEMA = "file_path string, ts_sec bigint, pred_behavior bigint, pred_behavior_name string"
DATASET_KEY = ["cow_id", "date_code", "ts_sec"]
DATASET_SCHEMA = ", ".join(
    ["cow_id string", "date_code string", "ts_sec bigint"]
    + [f"{c} double" for c in feature_columns(True)[:-1]]
    + ["samples_per_sec bigint", "behavior bigint"]
)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _last_committed(spark: SparkSession, state_dir: str) -> dict | None:
    progress = _read_or_none(spark, f"{state_dir}/progress")
    if progress is None:
        return None
    row = progress.orderBy(F.col("run").desc()).first()
    return None if row is None else row.asDict()


def _commit(spark: SparkSession, state_dir: str, run: int, high_water: int | None) -> None:
    row = spark.createDataFrame([(run, high_water)], "run bigint, high_water bigint")
    overwrite_partitions(row.withColumn("run_part", F.col("run")), f"{state_dir}/progress", ["run_part"])


def update_timeline(lines: DataFrame, state_dir: str, model, manifest, names: DataFrame | None,
                    until_micros: int | None = None) -> DataFrame:
    """Fold field lines received since the last committed run into the timeline state.

    ``until_micros`` (Unix microseconds) limits the run to lines received up to
    then, as when a run starts before later uploads exist.
    """
    spark = lines.sparkSession
    last = _last_committed(spark, state_dir)
    run = last["run"] + 1 if last else 1
    new = lines
    if last is not None and last["high_water"] is not None:
        # The last run may have seen only a part of the delivery that arrived at its high-water mark.
        mark = F.timestamp_micros(F.lit(last["high_water"]))
        stored = spark.read.parquet(f"{state_dir}/lines").where((F.col("received_at") == mark) & (F.col("batch") < run))
        rest = lines.where(F.col("received_at") == mark).join(stored, ["file_path", "line_no"], "left_anti")
        new = lines.where(F.col("received_at") > mark).unionByName(rest.select(lines.columns))
    if until_micros is not None:
        new = new.where(F.col("received_at") <= F.timestamp_micros(F.lit(until_micros)))
    top = new.agg(F.max(F.unix_micros("received_at")).alias("m")).first()["m"]
    if top is not None:
        batch = new.where(F.col("received_at") <= F.timestamp_micros(F.lit(top)))
        apply_batch(batch, state_dir, run, model, manifest, names)
        _commit(spark, state_dir, run, top)
    timeline = _read_or_none(spark, f"{state_dir}/timeline")
    if timeline is None:
        return spark.createDataFrame([], TIMELINE_SCHEMA)
    return read_state_table(spark, state_dir, "timeline")


def incremental_timeline_update(spark: SparkSession, data_dir: str, until_micros: int | None = None) -> DataFrame:
    """Score field lines received since the last run and merge them into the timeline table.

    Uses the stored model of these tables (trained first when none is stored).
    Returns the timeline table after the run.
    """
    model, manifest = forest_ops.load_model(spark, training.ensure_model(spark, data_dir))
    names = checked_broadcast(class_names(spark, data_dir))
    state_dir = output_path(spark, data_dir, "incremental_timeline")
    timeline = update_timeline(field_readings(spark, data_dir), state_dir, model, manifest, names, until_micros)
    return timeline.select("file_path", "ts_sec", "pred_behavior", "pred_behavior_name")


def _hour(ts) -> F.Column:
    return F.floor(ts / F.lit(3600)).cast("string")


def _sensor_part(path_col: str = "file_path") -> F.Column:
    ts = floor_seconds(parse_number("timestamp"))
    return F.when(ts.isNull(), F.lit("none")).otherwise(
        F.concat_ws(".", stem_head(path_col), F.coalesce(stem_tail(path_col), F.lit("")), _hour(ts))
    )


def _label_part() -> F.Column:
    ts = truncate_to_long(parse_number("timestamp"))
    keyed_ok = is_valid_cow_id(cow_id_from_path("file_path"), stem_tail("file_path"))
    return (
        F.when(~keyed_ok, F.lit("invalid"))
        .when(ts.isNull(), F.lit("none"))
        .otherwise(F.concat_ws(".", cow_id_from_path("file_path"), stem_tail("file_path"), _hour(ts)))
    )


def _recording_part(cow: F.Column, date: F.Column, ts: F.Column) -> F.Column:
    return F.concat_ws(".", cow, date, _hour(ts))


def _stretches(lines: DataFrame, id_col: str) -> DataFrame:
    """Number and digest of the lines in each stretch of ``STRETCH`` line IDs of a file."""
    return lines.groupBy("file_path", F.floor(F.col(id_col) / STRETCH).alias("stretch")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.bit_xor(F.xxhash64(id_col)).alias("digest")
    )


def _recorded(spark: SparkSession, store: str, run: int) -> DataFrame | None:
    """``_stretches`` of the lines stored before ``run``."""
    record = _read_or_none(spark, f"{store}_record")
    if record is None:
        return None
    return record.where(F.col("run") < run).groupBy("file_path", "stretch").agg(
        F.sum("n_lines").alias("n_lines"), F.bit_xor("digest").alias("digest")
    )


def unseen_lines(lines: DataFrame, store: str, id_col: str, run: int) -> DataFrame:
    """The ``lines`` that no run before ``run`` has put into ``store``.

    Only stretches that differ from the record are looked at, and only those that
    were stored in part are compared line by line.
    """
    spark, place = lines.sparkSession, ["file_path", "stretch"]
    known = _recorded(spark, store, run)
    if known is None:
        return lines
    known = known.select(*place, F.col("n_lines").alias("known_lines"), F.col("digest").alias("known_digest"))
    changed = _stretches(lines, id_col).join(known, place, "left").where("known_lines IS NULL OR n_lines <> known_lines OR digest <> known_digest")
    changed = checked_broadcast(changed.select(*place, F.col("known_lines").isNotNull().alias("in_part")))
    stretch = F.floor(F.col(id_col) / STRETCH)
    new = lines.withColumn("stretch", stretch).join(changed, place)
    partly = changed.where("in_part")
    if partly.isEmpty():
        return new.select(lines.columns)
    stored = spark.read.parquet(store).where(F.col("run") < run).select("file_path", id_col, stretch.alias("stretch"))
    new = new.join(stored.join(partly, place, "left_semi").select(id_col), id_col, "left_anti").select(lines.columns)
    return reliable_checkpoint(new)  # what is read from the store must not be written to it at the same time


def record_lines(new: DataFrame, store: str, id_col: str, run: int) -> DataFrame:
    """Add the lines that ``run`` stored to the record; returns every file with its number of lines so far."""
    overwrite_partitions(_stretches(new, id_col).withColumn("run", F.lit(run).cast("bigint")), f"{store}_record", ["run"])
    return _recorded(new.sparkSession, store, run + 1).groupBy("file_path").agg(F.sum("n_lines").alias("n_lines"))


def upsert_labelled_dataset(imu_lines: DataFrame, label_lines: DataFrame, state_dir: str) -> DataFrame:
    """Merge sensor and label lines not yet processed into the labelled dataset state.

    Returns the dataset table after the run: the same rows the batch build
    gives over all lines processed so far.
    """
    spark = imu_lines.sparkSession
    last = _last_committed(spark, state_dir)
    run = (last["run"] + 1) if last else 1
    imu_store, lab_store = f"{state_dir}/imu_lines", f"{state_dir}/label_lines"

    new_imu = unseen_lines(imu_lines, imu_store, "reading_id", run).withColumn("spart", _sensor_part())
    new_lab = reliable_checkpoint(unseen_lines(label_lines, lab_store, "label_id", run)).withColumn("lpart", _label_part())
    overwrite_partitions(new_imu.withColumn("run", F.lit(run).cast("bigint")), imu_store, ["spart", "run"])
    overwrite_partitions(new_lab.withColumn("run", F.lit(run).cast("bigint")), lab_store, ["lpart", "run"])
    # Read back, since the store knows each line's part and gives single columns.
    new_imu = spark.read.parquet(imu_store).where(F.col("run") == run).select(new_imu.columns)
    imu_files = record_lines(new_imu, imu_store, "reading_id", run)
    lab_files = record_lines(new_lab, lab_store, "label_id", run)
    imu_all = spark.read.parquet(imu_store).where(F.col("run") <= run)
    lab_all = spark.read.parquet(lab_store).where(F.col("run") <= run)

    catalog_now = recording_catalog(imu_files, lab_files)
    overwrite_partitions(catalog_now.withColumn("run", F.lit(run).cast("bigint")), f"{state_dir}/catalog", ["run"])
    catalog = checked_broadcast(spark.read.parquet(f"{state_dir}/catalog").where(F.col("run") == run).drop("run"))
    previous = _read_or_none(spark, f"{state_dir}/catalog")
    prev_run = last["run"] if last else None
    if prev_run is not None and previous is not None:
        newly_paired = catalog.join(previous.where(F.col("run") == prev_run).select("label_file"), "label_file", "left_anti")
    else:
        newly_paired = catalog

    label_parts = new_lab.where(~F.col("lpart").isin("none", "invalid")).select(F.col("lpart").alias("dpart"))
    sensor_parts = (
        new_imu.where(F.col("spart") != "none")
        .select(F.col("file_path").alias("sensor_file"), F.element_at(F.split("spart", r"\."), -1).alias("_h"))
        .distinct()
        .join(catalog, "sensor_file", "inner")
        .select(F.concat_ws(".", "cow_id", "date_code", "_h").alias("dpart"))
    )
    paired_label_parts = (
        lab_all.join(newly_paired.select(F.col("label_file").alias("file_path")), "file_path", "left_semi")
        .where(~F.col("lpart").isin("none", "invalid"))
        .select(F.col("lpart").alias("dpart"))
    )
    paired_sensor_parts = (
        imu_all.where(F.col("spart") != "none")
        .join(newly_paired.select(F.col("sensor_file").alias("file_path"), "cow_id", "date_code"), "file_path", "inner")
        .select(F.concat_ws(".", "cow_id", "date_code", F.element_at(F.split("spart", r"\."), -1)).alias("dpart"))
    )
    affected = label_parts.unionByName(sensor_parts).unionByName(paired_label_parts).unionByName(paired_sensor_parts)
    touched = partitions_to_read(affected, "dpart")  # one row for each touched hour of a recording

    if not touched.isEmpty():
        prefix = F.concat_ws(".", "cow_id", "date_code")
        hours = touched.select(F.regexp_replace("dpart", r"\.[^.]*$", "").alias("recording"), F.regexp_extract("dpart", r"[^.]*$", 0).alias("_h"))
        sensor_hours = hours.join(catalog.withColumn("recording", prefix), "recording")
        sensor_hours = partitions_to_read(sensor_hours.select(F.concat_ws(".", "tag_id", "date_code", "_h").alias("spart")), "spart")
        readings = reading_ops.clean_readings(imu_all.join(sensor_hours, "spart", "left_semi").drop("spart", "run"))
        labels = label_ops.clean_labels(lab_all.join(touched.select(F.col("dpart").alias("lpart")), "lpart", "left_semi").drop("lpart", "run"))
        rows = ds_ops.labelled_dataset(readings, labels, catalog, include_mag=True)
        rows = rows.withColumn("dpart", _recording_part(F.col("cow_id"), F.col("date_code"), F.col("ts_sec")))
        overwrite_partitions(rows, f"{state_dir}/dataset", ["dpart"])

    quarantine = reading_ops.quarantine_lines(new_imu.drop("spart"), ["reading_id"])
    overwrite_partitions(quarantine.withColumn("run", F.lit(run).cast("bigint")), f"{state_dir}/quarantine_readings", ["run"])
    touched_labels = partitions_to_read(new_lab, "lpart")
    kept = label_ops.clean_labels(lab_all.join(touched_labels, "lpart", "left_semi").drop("lpart", "run"))
    bad_labels = label_ops.quarantine_bad_labels(new_lab.drop("lpart"), kept)
    overwrite_partitions(bad_labels.withColumn("run", F.lit(run).cast("bigint")), f"{state_dir}/quarantine_labels", ["run"])
    _commit(spark, state_dir, run, None)

    table = _read_or_none(spark, f"{state_dir}/dataset")
    columns = [*DATASET_KEY, *feature_columns(True), "behavior"]
    if table is None:
        return spark.createDataFrame([], DATASET_SCHEMA)
    return table.select(*columns)


def incremental_labelled_dataset_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly arrived sensor and label lines into the labelled dataset table.

    Returns the table after this run, ordered like the batch build.
    """
    state_dir = output_path(spark, data_dir, "incremental_dataset")
    table = upsert_labelled_dataset(imu_readings(spark, data_dir), behavior_labels(spark, data_dir), state_dir)
    return table

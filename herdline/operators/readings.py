"""Sensor lines: parsing, validity, quarantine and per-file column checks.

A sensor line is valid when its timestamp and all three acceleration cells are
numbers (see ``herdline.functions.parsing``). Magnetometer cells are parsed the
same way but never invalidate a line. Files record absent columns as NULL on
every line; a blank cell is the empty string.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdline.functions import checked_number, floor_seconds, is_number, magnitude, parse_number, stem_head, stem_tail
from herdline.operators.joins import checked_broadcast

REQUIRED_COLUMNS = ("timestamp", "accel_x_mps2", "accel_y_mps2", "accel_z_mps2")
ACCEL_COLUMNS = ("accel_x_mps2", "accel_y_mps2", "accel_z_mps2")
MAG_COLUMNS = ("mag_x_uT", "mag_y_uT", "mag_z_uT")
READING_CELLS = ACCEL_COLUMNS + MAG_COLUMNS


def with_recording_key(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``tag_id`` and ``date_code`` parsed from a sensor file path."""
    return df.withColumn("tag_id", stem_head(path_col)).withColumn("date_code", stem_tail(path_col))


def valid_line() -> Column:
    """Filter on raw text: timestamp and all acceleration cells are numbers."""
    cond = is_number(REQUIRED_COLUMNS[0])
    for c in REQUIRED_COLUMNS[1:]:
        cond = cond & is_number(c)
    return cond


def clean_readings(lines: DataFrame, id_col: str = "reading_id", path_col: str = "file_path") -> DataFrame:
    """Typed valid readings with recording key, one-second bucket and magnitudes.

    Keeps ``id_col`` and ``path_col``; repeated lines are kept. The validity
    filter runs on the raw text, so the required cells are parsed with a plain
    cast afterwards and no cell is parsed twice in the projection.
    """
    kept = lines.select(id_col, path_col, "timestamp", *READING_CELLS).where(valid_line())
    parsed = kept.select(
        id_col,
        path_col,
        *[checked_number(c).alias(c) for c in REQUIRED_COLUMNS],
        *[parse_number(c).alias(c) for c in MAG_COLUMNS],
    )
    return parsed.select(
        id_col,
        path_col,
        stem_head(path_col).alias("tag_id"),
        stem_tail(path_col).alias("date_code"),
        floor_seconds("timestamp").alias("ts_sec"),
        "timestamp",
        *ACCEL_COLUMNS,
        magnitude(*ACCEL_COLUMNS).alias("accel_mag"),
        *MAG_COLUMNS,
        magnitude(*MAG_COLUMNS).alias("mag_mag"),
    )


def missing_columns_by_file(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Per file, the required columns that are NULL on all of its lines.

    One aggregate row per file (map-side combined), so the result is as small
    as the number of files. Returns ``file_path`` and ``missing`` (possibly empty).
    """
    present = [F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in REQUIRED_COLUMNS]
    per_file = lines.groupBy(path_col).agg(*present)
    missing = F.filter(
        F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in REQUIRED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return per_file.select(F.col(path_col).alias("file_path"), missing.alias("missing"))


def missing_required_columns(sources: dict[str, DataFrame]) -> DataFrame:
    """Files lacking at least one required column, for each named source table."""
    parts = [files_lacking_columns(missing_columns_by_file(lines), source) for source, lines in sources.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def files_lacking_columns(files: DataFrame, source: str) -> DataFrame:
    """The rows of ``missing_columns_by_file`` with a missing column, and the name of their source table."""
    return files.where(F.size("missing") > 0).select("file_path", F.lit(source).alias("source"), "missing")


def rejection_reason(raw: DataFrame) -> DataFrame:
    """Reason and offending text for lines of files that have every column.

    Adds ``reason`` ('bad_timestamp' or 'bad_accel', NULL for valid lines) and
    ``raw_value`` (the timestamp text, or the first bad acceleration cell).
    """
    ts_ok = parse_number("timestamp").isNotNull()
    axis_ok = {c: parse_number(c).isNotNull() for c in ACCEL_COLUMNS}
    first_bad_axis = F.coalesce(*[F.when(~axis_ok[c], F.col(c)) for c in ACCEL_COLUMNS])
    any_bad_axis = ~(axis_ok["accel_x_mps2"] & axis_ok["accel_y_mps2"] & axis_ok["accel_z_mps2"])
    return raw.withColumn(
        "reason",
        F.when(~ts_ok, F.lit("bad_timestamp")).when(any_bad_axis, F.lit("bad_accel")),
    ).withColumn(
        "raw_value",
        F.when(~ts_ok, F.col("timestamp")).when(any_bad_axis, first_bad_axis),
    )


def quarantine_lines(lines: DataFrame, key_cols: list[str], path_col: str = "file_path", files: DataFrame | None = None) -> DataFrame:
    """Lines cleaning rejects, each with its first reason and offending cell.

    'missing_column' when the file lacks a required column, else 'bad_timestamp'
    or 'bad_accel'. Only rejected lines are given a reason and meet the per-file table, which
    holds one row per file and so stays small however many lines a file has. ``files`` is that
    table (``missing_columns_by_file``), if it is known already.
    """
    cells = ["timestamp", *ACCEL_COLUMNS]
    rejected = rejection_reason(lines.select(*key_cols, path_col, *cells).where(~valid_line()))
    files = missing_columns_by_file(lines, path_col) if files is None else files
    files = files.select(
        F.col("file_path").alias(path_col), (F.size("missing") > 0).alias("_lacks_column")
    )
    joined = rejected.join(files, path_col, "left")
    lacks = F.coalesce(F.col("_lacks_column"), F.lit(False))
    return joined.select(
        *key_cols,
        path_col,
        F.when(lacks, F.lit("missing_column")).otherwise(F.col("reason")).alias("reason"),
        F.when(lacks, F.lit(None).cast("string")).otherwise(F.col("raw_value")).alias("raw_value"),
    )


def duplicate_readings(lines: DataFrame) -> DataFrame:
    """Groups of identical lines in one file (text compared exactly, NULL = NULL).

    Lines are counted by a hash of their text first, so that tasks hold the text
    of those that share their hash only, which are then compared.
    """
    text = ["file_path", "timestamp", *READING_CELLS]
    hashed = lines.select("reading_id", *text, F.xxhash64(*text).alias("_hash"))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_hash")
    return (
        hashed.join(checked_broadcast(shared), "_hash", "left_semi")
        .groupBy(*text)
        .agg(F.min("reading_id").alias("first_reading_id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("first_reading_id", "file_path", "timestamp", "n_copies")
    )

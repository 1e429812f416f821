"""Behaviour label lines: one class per cow, date and second.

Label file names carry the cow and date (``C01_0725.csv``). Only files whose
upper-cased cow text is ``C`` followed by digits count. A line is valid when
its timestamp and class are numbers; both are truncated toward zero. Of several
valid lines in one second the first in file order (lowest ``label_id``) wins,
even when a later line disagrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdline.functions import (
    checked_number,
    cow_id_from_path,
    file_stem,
    is_number,
    is_valid_cow_id,
    parse_number,
    stem_tail,
    truncate_to_long,
)

RECORDING = ["cow_id", "date_code"]
KEY = ["cow_id", "date_code", "ts_sec"]


def with_label_file_key(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``cow_id``, ``date_code`` and ``valid_name`` parsed from the file path."""
    return (
        df.withColumn("cow_id", cow_id_from_path(path_col))
        .withColumn("date_code", stem_tail(path_col))
        .withColumn("valid_name", is_valid_cow_id(F.col("cow_id"), F.col("date_code")))
    )


def valid_label_lines(lines: DataFrame) -> DataFrame:
    """Valid lines of validly named files, with key, class and ``label_id``."""
    keyed = with_label_file_key(lines.select("label_id", "file_path", "timestamp", "behavior"))
    numeric = keyed.where(F.col("valid_name") & is_number("timestamp") & is_number("behavior"))
    parsed = numeric.select(
        "label_id",
        "file_path",
        "cow_id",
        "date_code",
        truncate_to_long(checked_number("timestamp")).alias("ts_sec"),
        truncate_to_long(checked_number("behavior")).alias("behavior"),
    )
    return parsed.where(F.col("ts_sec").isNotNull() & F.col("behavior").isNotNull())


def clean_labels(lines: DataFrame) -> DataFrame:
    """One row per (cow_id, date_code, ts_sec): the first valid line's class."""
    return valid_label_lines(lines).groupBy(*KEY).agg(
        F.min_by("behavior", "label_id").alias("behavior"),
        F.min("label_id").alias("label_id"),
    )


def conflicting_label_seconds(lines: DataFrame) -> DataFrame:
    """Seconds with at least two valid lines, their classes and the kept class."""
    return (
        valid_label_lines(lines)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sort_array(F.collect_set("behavior")).alias("behaviors"),
            F.min_by("behavior", "label_id").alias("kept_behavior"),
        )
        .where(F.col("n_lines") >= 2)
        .withColumn("conflict", F.size("behaviors") > 1)
    )


def invalid_label_file_names(label_files: DataFrame) -> DataFrame:
    """Label files whose names yield no valid cow ID, with their line counts.

    ``label_files`` has one row per file: ``file_path`` and ``n_lines``.
    """
    keyed = with_label_file_key(label_files)
    cow_text = F.when(F.col("date_code").isNull(), F.upper(file_stem("file_path"))).otherwise(F.col("cow_id"))
    return keyed.where(~F.col("valid_name")).select("file_path", cow_text.alias("cow_text"), "n_lines")


def quarantine_bad_labels(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """Unparseable lines of validly named files, with reason and cell text.

    A line whose second already has an earlier valid line (``kept``, the output
    of ``clean_labels``) is superseded, not quarantined. Only rejected lines are
    joined to ``kept``; both are keyed by (cow_id, date_code, ts_sec).
    """
    keyed = with_label_file_key(lines.select("label_id", "file_path", "timestamp", "behavior")).where("valid_name")
    ts = truncate_to_long(parse_number("timestamp"))
    cls = truncate_to_long(parse_number("behavior"))
    bad = keyed.select(
        "label_id",
        "file_path",
        "cow_id",
        "date_code",
        ts.alias("ts_sec"),
        F.when(ts.isNull(), F.lit("bad_timestamp")).when(cls.isNull(), F.lit("bad_behavior")).alias("reason"),
        F.when(ts.isNull(), F.col("timestamp")).otherwise(F.col("behavior")).alias("raw_value"),
    ).where(F.col("reason").isNotNull())
    first = kept.select(*KEY, F.col("label_id").alias("_kept_id"))
    joined = bad.join(first, KEY, "left")
    superseded = F.coalesce(F.col("_kept_id") < F.col("label_id"), F.lit(False))
    return joined.where(~superseded).select("label_id", "file_path", "reason", "raw_value")

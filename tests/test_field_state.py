"""The state of field uploads: parts stay small, whatever arrives when."""

import pytest
from pyspark.sql import functions as F
from herdline.operators.joins import partitions_to_read

HOUR = 1_700_000_000 // 3600


def _features(df):
    return sorted(((r.file_path or "", *r[1:]) for r in df.select("file_path", "ts_sec", "accel_mag_mean", "samples_per_sec").collect()))


def _files_of(spark, state, table):
    """The stored files of each part."""
    rows = spark.read.parquet(f"{state}/{table}").select("part", F.input_file_name().alias("file")).distinct().collect()
    return {part: {r.file for r in rows if r.part == part} for part in {r.part for r in rows}}


def test_only_the_partitions_of_the_table_are_read(spark, tmp_path):
    spark.range(60).select("id", (F.col("id") % 6).alias("day"), F.concat(F.lit("p"), F.col("id") % 6).alias("part")).createOrReplaceTempView("rows")
    for column, value in (("day", 3), ("part", "p3")):
        spark.table("rows").write.partitionBy(column).parquet(f"{tmp_path}/{column}")
        wanted = partitions_to_read(spark.createDataFrame([(value,), (value,), (None,)], spark.table("rows").select(column).schema), column)
        read = spark.read.parquet(f"{tmp_path}/{column}").join(wanted, column, "left_semi")
        assert {r.id % 6 for r in read.collect()} == {3} and read.count() == 10
        assert "dynamicpruning" in read._jdf.queryExecution().executedPlan().toString()

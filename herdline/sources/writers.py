"""Writers for the tables the jobs produce.

A stored table is a folder of versions. Each run writes a new one and then adds
a line naming it to the folder's list, so a reader finds either the old table or
the whole new one, and a DataFrame opened earlier goes on reading the files it
was opened on. Old versions stay until whoever runs the jobs deletes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

_LIST = "published_at bigint, version string"


def new_version(path: str) -> str:
    """A folder for the next version of ``path``, which readers don't see before ``publish``."""
    return f"{path}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` what ``current_version`` finds at ``path``."""
    row = [F.lit(time.time_ns()).alias("published_at"), F.lit(version.rpartition("/")[2]).alias("version")]
    spark.range(0, 1, 1, 1).select(*row).write.mode("append").parquet(f"{path}/versions")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the version published last; ``FileNotFoundError`` if there is none."""
    try:
        last = spark.read.schema(_LIST).parquet(f"{path}/versions").agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]
    except AnalysisException as exc:
        raise FileNotFoundError(f"nothing is stored at {path}") from exc
    return f"{path}/{last}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path``; returns it as read back."""
    version = new_version(path)
    df.write.parquet(version)
    publish(df.sparkSession, path, version)
    return df.sparkSession.read.parquet(version)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``write_table`` stored last at ``path``."""
    return spark.read.parquet(current_version(spark, path))


#: Every cell is quoted, so text keeps its line breaks and outer white space. An empty cell is empty text; a missing
#: value, which the exported tables don't have, is the character U+0001.
_CSV = {
    "header": True, "escape": '"', "emptyValue": "", "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Store ``df`` as CSV parts, each with a header, as the new version of ``path``."""
    version = new_version(path)
    df.write.options(**_CSV, quoteAll=True).csv(version)
    publish(df.sparkSession, path, version)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What ``write_csv`` stored last at ``path``, with the types of ``schema``."""
    return spark.read.schema(schema).options(**_CSV, multiLine=True, mode="FAILFAST").csv(current_version(spark, path))

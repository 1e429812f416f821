"""Session helpers: building a session, and where jobs keep their outputs.

Jobs write tables (datasets, timelines, quarantines), models and checkpoints
under one output root. It is ``spark.herdline.outputRoot`` when set, otherwise a
``herdline`` folder beside the checkpoints in ``spark.checkpoint.dir``, which a
cluster points at shared storage. A local-mode session with neither setting
(tests, a laptop) gets a fresh temporary checkpoint folder; a cluster session
without one is refused, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.herdline.outputRoot"


def build_session(
    master: str = "local[*]", app_name: str = "herdline", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    ``driver_memory`` only matters in local mode, where the driver JVM runs
    every task; it takes effect when this call starts the JVM.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = configured_checkpoint_dir(spark)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="herdline-checkpoints-"))
    return sc.getCheckpointDir()


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The value of ``spark.checkpoint.dir``, the same in every session that sets it."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def output_root(spark: SparkSession) -> str:
    """Folder of stored models, tables and state, which later sessions with the same settings find again.

    Spark gives each session a checkpoint folder of its own, so the root lies
    beside those. Only a session without either setting keeps its output there.
    """
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return (configured_checkpoint_dir(spark) or checkpoint_dir(spark)).rstrip("/") + "/herdline"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for output ``name`` of the jobs run over the tables in ``data_dir``.

    Outputs of different input folders never overwrite each other: the folder
    name carries a short digest of the input path. Addresses such as
    ``hdfs://...`` are taken as they are, plain paths from the working directory.
    """
    clean = data_dir.rstrip("/")
    address = clean if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", clean) else os.path.abspath(clean)
    digest = hashlib.sha1(address.encode("utf-8")).hexdigest()[:10]
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(clean) or "data")
    return f"{output_root(spark)}/{slug}-{digest}/{name}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A folder for output ``name`` that no other run uses."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

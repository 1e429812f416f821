"""Raw CSV folders, imported into the line tables the jobs consume.

Layout under a sensor root::

    main_data/immu/<tag>/<tag>_<date_code>.csv          sensor files
    behavior_labels/individual/<cow>_<date_code>.csv    label files

Every cell is read as text. Files may order their columns differently or lack
optional ones, so each file's first line says where its cells belong. Blank cells
are empty text; columns that a file lacks are NULL.

An archive grows, so it is imported: a stream that stops when nothing new is left
reads each file once, in one pass, and remembers it in its checkpoint. Each batch of
files is stored with a register that numbers them. Line IDs join that number with
the line's place in the file: they ascend in line order, which the first-label-wins
rule relies on, and never change. File paths are relative to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException, StreamingQueryException

from herdline.functions.paths import LABEL_FOLDER, SENSOR_FOLDER
from herdline.operators.joins import checked_broadcast
from herdline.session import output_path

SENSOR_COLUMNS = ["timestamp", "accel_x_mps2", "accel_y_mps2", "accel_z_mps2", "mag_x_uT", "mag_y_uT", "mag_z_uT"]
LABEL_COLUMNS = ["timestamp", "behavior"]

#: Bits of a line ID that hold the line's place in its file: 16 million lines, or 19 days at 10 Hz.
LINE_BITS = 24
#: Most files that one batch of an import takes up; their numbers follow from the batch's.
BATCH_FILES = 10_000
#: Most columns that a file may have.
MAX_COLUMNS = 32

_OPTIONS = {
    "header": False, "multiLine": True, "escape": '"', "emptyValue": "", "recursiveFileLookup": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxFilesPerTrigger": BATCH_FILES,
    "maxFileAge": "36500d",  # files that arrive late are new however old they are
}


def path_below(root: str) -> Column:
    """``_metadata.file_path`` made relative to ``root`` (URL escapes such as %20 undone)."""
    prefix = root.rstrip("/") + "/"
    path = F.url_decode(F.replace(F.regexp_replace(F.col("_metadata.file_path"), r"^file:", ""), F.lit("+"), F.lit("%2B")))
    start = F.instr(path, prefix)
    return F.when(start > 0, F.substr(path, start + F.lit(len(prefix)))).otherwise(path)


def _named_cells(wanted: list[str]) -> Callable:
    """From rows in file order (``file_path``, then cells by place) to ``wanted`` cells by name.

    A file's first row becomes line 0, with its names in ``header``.
    """

    def named_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places, line = None, {}, 0
        for batch in batches:
            paths = batch.column(0).to_pylist()
            edges = [i for i, path in enumerate(paths) if i == 0 or path != paths[i - 1]] + [len(paths)]
            for start, stop in zip(edges[:-1], edges[1:]):
                rows = batch.slice(start, stop - start)
                names = None
                if paths[start] != file:
                    file, line = paths[start], 0
                    names = [(c[0].as_py() or "").strip().removeprefix("\ufeff") for c in rows.columns[1:]]
                    places = {name: k for k, name in reversed([*enumerate(names, 1)])}
                cells = [rows.column(places[c]).fill_null("") if c in places else pa.nulls(len(rows), pa.string()) for c in wanted]
                header = pa.array([names, *[None] * (len(rows) - 1)], pa.list_(pa.string()))
                lines = pa.array(range(line, line + len(rows)), pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), lines, header, *cells], ["file_path", "line_no", "header", *wanted])
                line += len(rows)

    return named_cells


def import_files(
    spark: SparkSession, folder: str, state_dir: str, wanted: list[str], required: list[str], file_path: Column, name_glob: str = "*.csv"
) -> DataFrame:
    """Import the CSV files under ``folder`` that ``state_dir`` doesn't have yet; returns the lines of all imported ones.

    The lines have ``file_no``, ``file_path`` (as computed by that expression, such
    as ``path_below``), ``line_no`` from 1 and the ``wanted`` cells. Files that were
    imported before are not read again, whatever happens to them. Raises
    ``FileNotFoundError`` if the folder is missing, and ``ValueError`` if a file
    lacks a ``required`` column; its batch is then not imported.
    """
    cells = [f"_c{k}" for k in range(MAX_COLUMNS)]
    names = ", ".join(f"{c} string" for c in wanted)
    stored = f"file_path string, line_no bigint, header array<string>, {names}"
    problem: list[str] = []

    def store(batch: DataFrame, batch_id: int) -> None:
        lines = f"{state_dir}/lines/batch={batch_id}"
        batch.mapInArrow(_named_cells(wanted), stored).write.mode("overwrite").parquet(lines)  # a batch is repeated if it was cut short
        files = spark.read.parquet(lines).where("line_no = 0")
        lacks = F.array_except(F.array(*map(F.lit, required)), "header").alias("lacks")
        bad = files.select("file_path", lacks).where(F.size("lacks") > 0).first()
        if bad:
            problem.append(f"{bad.file_path} missing required columns: {bad.lacks}")
            raise ValueError(problem[0])
        number = F.lit(batch_id * BATCH_FILES) + F.row_number().over(Window.orderBy("file_path"))
        files.select(number.cast("bigint").alias("file_no"), "file_path").write.mode("overwrite").parquet(f"{state_dir}/files/batch={batch_id}")

    try:
        source = spark.readStream.schema(", ".join(f"{c} string" for c in cells)).options(**_OPTIONS, pathGlobFilter=name_glob).csv(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"missing folder {folder}") from exc
        raise
    writer = source.select(file_path.alias("file_path"), *cells).writeStream.foreachBatch(store)
    try:
        writer.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    except StreamingQueryException as exc:
        if problem:
            raise ValueError(problem[0]) from exc
        raise
    try:
        files = spark.read.schema("file_no bigint, file_path string, batch bigint").parquet(f"{state_dir}/files")
    except AnalysisException:  # nothing to import yet
        return spark.createDataFrame([], f"file_no bigint, file_path string, line_no bigint, {names}")
    lines = spark.read.schema(f"{stored}, batch bigint").parquet(f"{state_dir}/lines").where("line_no > 0")
    return lines.join(checked_broadcast(files), ["batch", "file_path"]).select("file_no", "file_path", "line_no", *wanted)


def _line_table(spark: SparkSession, root: str, folder: str, name_glob: str, wanted: list[str], id_col: str, required: list[str]) -> DataFrame:
    state_dir = output_path(spark, root, f"imported_{id_col.removesuffix('_id')}_files")
    lines = import_files(spark, f"{root.rstrip('/')}/{folder}", state_dir, wanted, required, path_below(root), name_glob)
    too_long = F.raise_error(F.concat(F.lit("too many lines in "), "file_path")).cast("bigint")
    line_id = F.when(F.col("line_no") < 1 << LINE_BITS, F.shiftleft("file_no", LINE_BITS) + F.col("line_no")).otherwise(too_long)
    return lines.select(line_id.alias(id_col), "file_path", *wanted)


def read_sensor_tree(spark: SparkSession, root: str) -> DataFrame:
    """All sensor files under ``root`` as an ``imu_readings`` table; new ones are imported first (see ``import_files``)."""
    return _line_table(spark, root, SENSOR_FOLDER, "*.csv", SENSOR_COLUMNS, "reading_id", SENSOR_COLUMNS[:4])


def read_label_tree(spark: SparkSession, root: str) -> DataFrame:
    """All label files ``C*_*.csv`` under ``root`` as a ``behavior_labels`` table; new ones are imported first."""
    return _line_table(spark, root, LABEL_FOLDER, "C*_*.csv", LABEL_COLUMNS, "label_id", LABEL_COLUMNS)


def read_class_names_json(spark: SparkSession, path: str | None) -> DataFrame | None:
    """A JSON object of class ID -> name as a (class_id, class_name) table; None without a path."""
    if path is None:
        return None
    text = spark.read.text(path, wholetext=True)
    pairs = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("k", "class_name"))
    return pairs.select(F.col("k").cast("bigint").alias("class_id"), "class_name")

"""Join helpers that broadcast only tables whose size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdline.session import reliable_checkpoint

# Largest row count a per-file or per-class table may have to be broadcast.
# Such tables have one row per file or class, far below this at any realistic
# scale; beyond it the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
# The same for its size, by Spark's estimate of a row. In memory it takes about three times as much.
BROADCAST_MAX_BYTES = 64 << 20


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` materialised, then hinted for broadcast if it has at most ``max_rows`` rows and ``BROADCAST_MAX_BYTES``.

    The table is checkpointed first so that the count and the join read the
    same stored rows instead of recomputing them from the large inputs.
    """
    stored = reliable_checkpoint(small)
    row_bytes = stored._jdf.schema().defaultSize()
    return F.broadcast(stored) if stored.count() <= min(max_rows, BROADCAST_MAX_BYTES // row_bytes) else stored


def partitions_to_read(keys: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, checked for broadcast; joined to a stored table, they are the partitions Spark reads.

    Spark prunes partitions by a table only if that has a filter which looks
    selective. The one given here keeps every value but null and empty text.
    """
    return checked_broadcast(keys.select(column).distinct()).where(F.length(F.col(column).cast("string")) > 0)


def file_line_counts(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """One row per file with its number of lines (valid or not)."""
    return lines.groupBy(F.col(path_col).alias("file_path")).agg(F.count(F.lit(1)).alias("n_lines"))

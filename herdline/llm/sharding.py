"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Rows with equal texts form a group. Groups are gathered into cells, whose number
depends only on the number of shards; a group too large for one cell gets
several. The cells are placed one after the other, largest first, each into the
shard where the dot product of its (bytes, tokens, rows) with the shard's
residual capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdline.llm.arrow_text import text_column
from herdline.llm.mixing import WORD_COUNT
from herdline.session import reliable_checkpoint
from herdline.sources.tables import read_table

CELLS_PER_SHARD = 160
#: A group with more than this part of a shard is split.
LARGEST_PART = 1 / 16
#: How much the balance of bytes, tokens and rows matters.
IMPORTANCE = np.array([4.0, 1.0, 1.0])


def place_cells(loads: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each cell, from its row of loads (bytes, tokens, rows)."""
    total = loads.sum(axis=0)
    share = loads / np.where(total > 0, total, 1) * n_shards
    residual = np.ones((n_shards, loads.shape[1]))
    placed = np.zeros(len(loads), int)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        placed[i] = np.argmax(residual @ (share[i] * IMPORTANCE))
        residual[placed[i]] -= share[i]
    return placed


def _measures(docs: DataFrame, id_col: str) -> list[Column]:
    """What decides on the shard of a row of ``docs``; all names start with an underscore."""
    text = text_column(docs)
    return [
        F.col(id_col).alias("_id"),
        (F.octet_length(text) + 8).cast("bigint").alias("_size"),
        F.xxhash64(text).alias("_text_key"),
        F.coalesce(F.expr(WORD_COUNT), F.lit(0)).alias("_tokens"),
    ]


def _loads() -> list[Column]:
    return [F.sum("_size").alias("bytes"), F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("n")]


def _in_cells(rows: DataFrame, large: DataFrame, n_shards: int) -> DataFrame:
    """measured rows with their ``_cell`` and ``_piece``; ``large`` has the groups that get several cells."""
    rows = rows.join(F.broadcast(large), "_text_key", "left")
    common = F.pmod("_text_key", F.lit(n_shards * CELLS_PER_SHARD))
    cell = F.when(F.col("_pieces").isNull(), common).otherwise(F.col("_text_key"))
    piece = F.coalesce(F.pmod(F.xxhash64("_id"), F.col("_pieces")), F.lit(-1))
    return rows.withColumns({"_cell": cell, "_piece": piece})


def _plan(rows: DataFrame, n_shards: int) -> tuple[DataFrame, DataFrame]:
    """The large groups of measured rows, and shard and first slot of each cell."""
    spark = rows.sparkSession
    total = [max(1, x or 0) for x in rows.agg(*_loads()).first()]
    loads = rows.groupBy("_text_key").agg(*_loads())
    part = F.greatest(*(F.col(c) * n_shards / F.lit(float(x)) for c, x in zip(["bytes", "tokens", "n"], total, strict=True)))
    # At most three times n_shards / LARGEST_PART groups are that large.
    large = reliable_checkpoint(loads.select("_text_key", F.ceil(part / LARGEST_PART).alias("_pieces")).where("_pieces > 1"))
    sums = _in_cells(rows, large, n_shards).groupBy("_cell", "_piece").agg(*_loads()).orderBy("_cell", "_piece").collect()
    placed = place_cells(np.array([r[2:] for r in sums], float).reshape(-1, 3), n_shards)
    filled, plan = [0] * n_shards, []
    for (cell, piece, _, _, n), shard in zip(sums, placed.tolist(), strict=True):
        plan.append((cell, piece, shard, filled[shard]))
        filled[shard] += n
    return large, spark.createDataFrame(plan, "_cell bigint, _piece bigint, shard int, _first_slot bigint")


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8 (null texts count as empty).
    ``slot`` numbers a shard's rows from 0 without gaps. Equal texts share a
    shard unless they hold more than a sixteenth of one. Repeated rows get slots
    of their own; other columns are ignored.
    """
    rows = reliable_checkpoint(docs.select(*_measures(docs, id_col), F.crc32(text_column(docs)).alias("_crc")))
    large, plan = _plan(rows, n_shards)
    in_cell = F.row_number().over(Window.partitionBy("_cell", "_piece").orderBy("_id", "_text_key"))
    numbered = _in_cells(rows, large, n_shards).withColumn("_in_cell", in_cell).join(F.broadcast(plan), ["_cell", "_piece"])
    slot = (F.col("_first_slot") + F.col("_in_cell") - 1).alias("slot")
    return numbered.select(F.col("_id").alias(id_col), F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"), "shard", slot)


def with_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id") -> DataFrame:
    """``docs``, all columns, with the ``shard`` of ``assign_shards`` in place of any it has. Texts stay in place, without a shuffle."""
    others = [c for c in docs.columns if c != "shard"]
    measures = _measures(docs, id_col)
    large, plan = _plan(reliable_checkpoint(docs.select(measures)), n_shards)
    measured = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("_document"), *measures)
    placed = _in_cells(measured, large, n_shards).join(F.broadcast(plan), ["_cell", "_piece"])
    return placed.select("_document.*", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    shards = assign_shards(read_table(spark, data_dir, "documents"), 24)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)

"""Removing lines that many documents share, with built-in functions only.

Each line becomes a 128-bit hash. Grouping by hash finds the lines of many documents
and the latest document with each, which keeps it; a join brings this back to the
others. The few lines that make up much of the corpus are joined by broadcast, so they
don't meet in one task. What leaves the comparison isn't text but a bitmap for each
document that marks the lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.llm.arrow_text import text_column
from herdline.session import reliable_checkpoint
from herdline.sources.tables import read_table

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(_SPACE))
    only_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


#: A key with more than one in so many lines is common. There are fewer common keys than this.
COMMON = 1000


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """For each document that loses lines: ``doc_id``, ``text_hash``, ``n_dropped`` and ``dropped``.

    A key (see ``line_key``) of at least ``min_chars`` code points found in at
    least ``min_docs`` documents is kept only in the largest ``doc_id``. Bit
    ``p % 64`` of ``dropped[p div 64]`` is set if line ``p`` goes; words after
    the last set bit are left out. Documents without an ID keep all lines.
    """
    text = text_column(docs)
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("position", "line")
    )
    lines = lines.where(F.char_length("line") >= min_chars).withColumn("key", line_key(F.col("line")))
    lines = lines.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "position", "text_hash"
    )
    lines = reliable_checkpoint(lines)
    repeated = lines.groupBy("h1", "h2").agg(
        F.countDistinct("doc_id").alias("docs"), F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")
    )
    is_common = F.col("n") * COMMON > lines.count()
    repeated = reliable_checkpoint(repeated.where(F.col("docs") >= min_docs).select("h1", "h2", "keeper", is_common.alias("common")))
    common, others = F.broadcast(repeated.where("common")), repeated.where("NOT common")
    joined = lines.join(common, ["h1", "h2"]).unionByName(lines.join(common, ["h1", "h2"], "left_anti").join(others, ["h1", "h2"]))
    dropped = joined.where("doc_id <> keeper")
    word, bit = (F.col("position") / 64).cast("int"), F.expr("shiftleft(1L, position % 64)")
    words = dropped.groupBy("doc_id", "text_hash", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    bitmaps = words.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.max("word").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set"),
    )
    dense = F.expr("transform(sequence(0, last), w -> coalesce(element_at(set, w), 0L))")
    return bitmaps.select("doc_id", "text_hash", "n_dropped", dense.alias("dropped"))


def drop_repeated_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the remaining ``text`` of each row of ``docs``.

    A null or empty text is one empty line. Repeated rows give repeated results;
    other columns are ignored.
    """
    text = text_column(docs)
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = rows.join(bitmaps, ["doc_id", "text_hash"], "left")
    kept = F.expr(
        r"array_join(filter(split(text, '\n'), (line, p) -> "
        r"coalesce(shiftright(get(dropped, p div 64), p % 64) & 1L, 0L) = 0L), '\n')"
    )
    return rows.select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
    )


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without its repeated lines, as a digest."""
    docs = read_table(spark, data_dir, "documents")
    kept = drop_repeated_lines(docs, repeated_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

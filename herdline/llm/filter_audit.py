"""How filters act together: what each removes first, in vain, or alone, in every order.

Each filter has a table of the IDs that fail it. Semi and anti joins with these
tables split the rows into those that a filter removes and those that survive it,
one filter after the other. What is left are the classes of rows that fail the
same filters, and the survivors of any sequence of filters are a sum of classes.
All orders are therefore reported from one row for each class.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.llm.arrow_text import text_column
from herdline.operators.joins import checked_broadcast
from herdline.session import reliable_checkpoint
from herdline.sources.tables import read_table

_WORDS = r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')"


def failure_classes(rows: DataFrame, failing: dict[str, DataFrame], key: list[str]) -> DataFrame:
    """``rows`` plus ``failed``: a sum with 2**i for each i-th filter of ``failing`` that the row fails.

    ``failing`` has the ``key`` columns of the rows that fail each filter, by the
    filter's name. The key is never null.
    """
    rows = rows.withColumn("failed", F.lit(0))
    for i, ids in enumerate(failing.values()):
        removed = rows.join(ids, key, "left_semi").withColumn("failed", F.col("failed") + (1 << i))
        rows = reliable_checkpoint(rows.join(ids, key, "left_anti").unionByName(removed))
    return rows


def audit_orders(classes: DataFrame, filters: list[str], flags: list[str]) -> DataFrame:
    """One row per ``part``, order of ``filters`` and step, from ``classes`` (``part``, ``failed``, ``n`` and ``flags``).

    ``flags`` are sums over the class, such as how many of its rows have a label.
    For the filter of the step: ``kept`` after it, ``removed`` by it, ``redundant``
    (failing it, but removed before), ``unique_fails`` (failing no other filter),
    ``<flag>_lost`` among the removed, and ``shapley``, the filter's ``removed``
    summed over all orders.
    """
    n, everything = len(filters), range(len(filters))
    steps = [
        (sum(1 << j for j in before), 1 << i, math.factorial(k) * math.factorial(n - 1 - k))
        for i in everything for k in range(n) for before in itertools.combinations([j for j in everything if j != i], k)
    ]
    orders = [
        ("".join(filters[i] for i in order), step + 1, sum(1 << j for j in order[:step]), 1 << order[step])
        for order in itertools.permutations(everything) for step in everything
    ]
    spark = classes.sparkSession
    # Both lists depend on the number of filters only.
    steps = F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(s, ("before", "own", "orders"), strict=True))) for s in steps))
    orders = spark.createDataFrame(orders, "filter_order string, step int, before int, own int")

    rows = classes.select("*", F.inline(steps))
    survives = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0

    def total(condition: Column, column: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("bigint")

    sums = rows.groupBy("part", "before", "own", "orders").agg(
        total(survives & ~fails).alias("kept"),
        total(survives & fails).alias("removed"),
        total(~survives & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        *(total(survives & fails, flag).alias(f"{flag}_lost") for flag in flags),
    )
    sums = reliable_checkpoint(sums)
    shapley = sums.groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{flag}_lost" for flag in flags), "shapley"]
    return sums.join(shapley, ["part", "own"]).join(F.broadcast(orders), ["before", "own"]).select("part", "filter_order", "step", *columns)


def text_filters(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rows without their texts, and for each of five text filters the table of rows that fail it.

    A: under 50 words. B: fewer than 65 distinct words in 100. C: more than five
    capitals A-Z in 100 characters. D: any of ``#$%&*|``. E: the text of a document
    with a lesser ``doc_id``. Words lie between ASCII white space, and case counts.

    The rows have ``id``, ``text_key`` and ``part``, the document's source. Null
    texts count as empty, and null sources as the empty name. A document without
    an ID is never a copy, nor the original of one.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text_column(docs).alias("text"))
    rows = rows.withColumn("words", F.expr(_WORDS))
    measured = rows.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
        "part",
        F.xxhash64("text").alias("text_key"),
        F.crc32("text").alias("text_check"),
        (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    measured = reliable_checkpoint(measured)
    key, text = ["id", "text_key"], ["text_key", "text_check"]
    failing = {name: measured.where(name).select(*key) for name in "ABCD"}
    copied = measured.groupBy(*text).agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last")).where("original < last")
    copies = measured.join(checked_broadcast(copied.drop("last")), text).where("doc_id > original")
    failing["E"] = copies.select(*key)
    return measured.select("doc_id", "part", *key), {name: reliable_checkpoint(ids.distinct()) for name, ids in failing.items()}


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five text filters over all documents, audited by source in all 120 orders."""
    rows, failing = text_filters(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(flag) for c, flag in (("quality", "good"), ("toxic", "toxic")))
    )
    rows = rows.join(labels, "doc_id", "left").drop("doc_id")
    classes = failure_classes(rows, failing, ["id", "text_key"]).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *(F.coalesce(F.sum(flag), F.lit(0)).alias(flag) for flag in ("good", "toxic"))
    )
    return audit_orders(reliable_checkpoint(classes), list(failing), ["good", "toxic"])

"""Classification scores from (truth, prediction) pairs.

Everything is derived from the confusion counts, a table of at most
(classes x classes) rows produced by one aggregate, so the pairs themselves
are read once whatever their number. Undefined ratios are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(pairs: DataFrame, truth: str = "truth", pred: str = "predicted") -> DataFrame:
    """Non-zero counts per (truth, predicted)."""
    return pairs.groupBy(F.col(truth).alias("truth"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_union(counts: DataFrame) -> list:
    """Sorted classes seen as truth or prediction (one small collect)."""
    rows = counts.select(F.array_union(F.collect_set("truth"), F.collect_set("predicted")).alias("c")).first()
    return sorted(rows["c"] or [])


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Every (truth, predicted) pair of the class union, zero cells included."""
    classes = class_union(counts)
    spark = counts.sparkSession
    values = F.array(*[F.lit(c).cast("bigint") for c in classes]) if classes else F.array().cast("array<bigint>")
    grid = spark.range(1).select(F.explode(values).alias("truth")).select("truth", F.explode(values).alias("predicted"))
    # The grid has classes x classes rows; the counts table is no larger.
    joined = grid.join(F.broadcast(counts), ["truth", "predicted"], "left")
    return joined.select("truth", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per class precision, recall, F1 and support, plus 'macro avg', 'weighted avg' and 'accuracy' rows."""
    support = counts.groupBy(F.col("truth").alias("cls")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(F.col("predicted").alias("cls")).agg(F.sum("n").alias("n_pred"))
    hits = counts.where(F.col("truth") == F.col("predicted")).select(F.col("truth").alias("cls"), F.col("n").alias("tp"))
    per = support.join(predicted, "cls", "full_outer").join(hits, "cls", "left")
    per = per.select(
        "cls",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("n_pred", F.lit(0)).cast("bigint").alias("n_pred"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
    )
    per = per.select(
        F.col("cls").cast("string").alias("label"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(2 * F.col("tp"), F.col("n_pred") + F.col("support")), F.lit(0.0)).alias("f1"),
        "support",
        "tp",
    )
    total = F.sum("support")
    macro = per.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.cast("bigint").alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        *[
            F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), total), F.lit(0.0)).alias(m)
            for m in ("precision", "recall", "f1")
        ],
        total.cast("bigint").alias("support"),
    )
    acc = F.coalesce(F.try_divide(F.sum("tp"), total), F.lit(0.0))
    accuracy = per.agg(
        F.lit("accuracy").alias("label"),
        acc.alias("precision"),
        acc.alias("recall"),
        acc.alias("f1"),
        total.cast("bigint").alias("support"),
    )
    return per.drop("tp").unionByName(macro).unionByName(weighted).unionByName(accuracy)


def headline_scores(report: DataFrame) -> tuple[float, float]:
    """(accuracy, macro F1) read from a classification report."""
    rows = {r["label"]: r for r in report.where(F.col("label").isin("accuracy", "macro avg")).collect()}
    return float(rows["accuracy"]["f1"]), float(rows["macro avg"]["f1"])

"""Holdout splits and class weights for training.

The stratified split is exact: per class, ``n_test`` rows go to test, with
quotas by largest remainder. Rows are ranked within their class by a seeded
hash of their key, so the sides depend only on the seed and the keys, never on
partitioning or row order. Ranking happens inside (class, hash bucket) blocks
plus per-bucket offsets, so a class holding most rows is still ranked by many
tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdline.operators.joins import checked_broadcast
from herdline.operators.sequence import count_from_end

KEY = ["cow_id", "date_code", "ts_sec"]
RECORDING = ["cow_id", "date_code"]

# Top 12 bits of the 64-bit row hash: 4096 ranking blocks per class.
_BUCKET_SHIFT = 52


def split_quotas(dataset: DataFrame, test_share: float = 0.2, label: str = "behavior") -> DataFrame:
    """Per-class ``n_rows``, ``n_train`` and ``n_test`` of the stratified holdout.

    n_test = ceil(test_share * n) overall; class c gets floor(n_train * n_c / n)
    training rows, and the seats left go one each to the largest remainders
    (ties to the lower class ID).
    """
    return quotas_of_counts(dataset.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows")), test_share, label)


def quotas_of_counts(counts: DataFrame, test_share: float = 0.2, label: str = "behavior") -> DataFrame:
    """``split_quotas`` from one row per class (``label``, ``n_rows``); products of counts are exact decimals."""
    everything = Window.partitionBy()
    n = F.sum("n_rows").over(everything)
    base = counts.select(label, "n_rows", n.alias("_n"))
    base = base.withColumn("_n_train_all", F.col("_n") - F.ceil(F.lit(test_share) * F.col("_n")).cast("bigint"))
    base = base.withColumn("_product", F.expr("CAST(_n_train_all AS DECIMAL(19, 0)) * CAST(n_rows AS DECIMAL(19, 0))"))
    base = base.withColumns({"_floor": F.expr("_product div _n"), "_rem": F.expr("_product % _n")})
    base = base.withColumn("_left", F.col("_n_train_all") - F.sum("_floor").over(everything))
    order = Window.orderBy(F.col("_rem").desc(), F.col(label).asc())
    base = base.withColumn("_seat", F.row_number().over(order))
    n_train = (F.col("_floor") + F.when(F.col("_seat") <= F.col("_left"), 1).otherwise(0)).cast("bigint")
    return base.select(label, "n_rows", n_train.alias("n_train"), (F.col("n_rows") - n_train).alias("n_test"))


def check_trainable(quotas: DataFrame, label: str = "behavior") -> list:
    """Sorted classes; ``ValueError`` if fewer than two or a class has one row."""
    rows = quotas.select(label, "n_rows").collect()
    classes = sorted(r[label] for r in rows)
    if len(classes) < 2:
        raise ValueError(f"training data needs at least two behaviour classes, found {classes}")
    single = sorted(r[label] for r in rows if r["n_rows"] < 2)
    if single:
        raise ValueError(f"classes with a single row cannot be split: {single}")
    return classes


def row_hash(seed: int, key: list[str]):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key])


def stratified_split(dataset: DataFrame, quotas: DataFrame, seed: int = 42, key: list[str] = KEY,
                     label: str = "behavior") -> DataFrame:
    """``dataset`` plus ``side``: the ``n_test`` lowest-hash rows of each class are 'test'."""
    hashed = dataset.withColumn("_h", row_hash(seed, key)).withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    sizes = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_offset"))
    offsets = offsets.join(quotas.select(label, "n_test"), label, "inner")
    # At most 4096 rows per class: a bounded table, broadcast after a check.
    offsets = checked_broadcast(offsets)
    local = Window.partitionBy(label, "_b").orderBy("_h", *key)
    ranked = hashed.withColumn("_r", F.row_number().over(local)).join(offsets, [label, "_b"], "inner")
    side = F.when(F.col("_offset") + F.col("_r") <= F.col("n_test"), F.lit("test")).otherwise(F.lit("train"))
    return ranked.select(*dataset.columns, side.alias("side"))


def balanced_class_weights(quotas: DataFrame, label: str = "behavior") -> DataFrame:
    """weight = n_train / (k * t_c) over the training side, for k classes."""
    everything = Window.partitionBy()
    total = F.sum("n_train").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return quotas.select(label, "n_train", (total / (k * F.col("n_train"))).alias("weight"))


def time_based_split(dataset: DataFrame, test_share: float = 0.2) -> DataFrame:
    """``dataset`` plus ``side``: the last ceil(test_share * m) seconds of each recording are 'test'."""
    pos = count_from_end(dataset, RECORDING, "ts_sec")
    n_test = F.ceil(F.lit(test_share) * F.col("part_rows"))
    side = F.when(F.col("pos_from_end") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    return pos.select(*dataset.columns, side.alias("side"))

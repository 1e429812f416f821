"""The behaviour classifier: a class-weighted random forest, grown and applied in Spark tasks.

Each feature is cut into bins, which leaves a row with a byte for each. The rows to fit,
whose number is bounded, are shared with every task in that form, and each task grows
trees of its own. The time a forest takes so falls with the number of cores, and no
statistics of nodes are shuffled. Classes are indexed through the sorted ``classes_seen`` list, so gaps in
class IDs (5 is never used) create no empty classes, and predictions map back to real IDs.

Defaults follow the training recipe: 400 trees, Gini impurity, square-root
feature sampling, bootstrap samples, balanced class weights and seed 42.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from herdline.operators.trees import Growth, Tree, class_shares, grow_tree
from herdline.session import reliable_checkpoint

T = TypeVar("T")
KEY = ["cow_id", "date_code", "ts_sec"]
#: About so many rows, drawn by their key, tell where to cut the features into bins.
ROWS_TO_CUT = 20_000
#: Tasks that one forest is grown in.
GROWING_TASKS = 100
TREES = (
    "tree bigint, feature array<smallint>, bin array<smallint>, child array<int>, shares array<float>, importance array<double>"
)


@dataclass
class ForestParams:
    n_estimators: int = 400
    max_depth: int = 30
    max_bins: int = 32
    seed: int = 42
    test_size: float = 0.2
    # Every task that grows trees holds the rows they are fitted to, so
    # about this many training rows are used, drawn from each class by a seeded
    # hash of the row key. Held-out rows are all scored.
    max_fit_rows: int = 500_000


@dataclass(frozen=True)
class Forest:
    """A row for each tree (``TREES``), and one for each feature: ``place`` in the rows, ``name``, and ``cuts`` between its bins."""

    trees: DataFrame
    features: DataFrame

    @functools.cached_property
    def inputs(self) -> list[Row]:
        """The rows of ``features`` in order."""
        return sorted(self.features.collect(), key=lambda r: r.place)

    @property
    def names(self) -> list[str]:
        return [r.name for r in self.inputs]

    @functools.cached_property
    def shared(self) -> Broadcast:
        """The trees and cuts, for tasks that score rows."""
        table = self.trees.drop("importance").toArrow()
        columns = [[cell.values.to_numpy() for cell in table[c]] for c in ("feature", "bin", "child", "shares")]
        trees = [Tree(f, b, child, shares.reshape((child < 0).sum(), -1)) for f, b, child, shares in zip(*columns)]
        order = np.argsort(table["tree"].to_numpy())
        cuts = [np.array(r.cuts, np.float64) for r in self.inputs]
        return self.trees.sparkSession.sparkContext.broadcast(([trees[i] for i in order], cuts))


@dataclass
class Manifest:
    """What a stored model was trained on and how to feed it."""

    cows: list
    dates: list
    include_mag: bool
    feature_columns: list
    classes_seen: list
    n_estimators: int
    test_size: float
    seed: int
    accuracy: float | None
    macro_f1: float | None
    max_depth: int
    n_train: int
    n_test: int
    dataset_fingerprint: str
    forest_dir: str
    max_fit_rows: int | None = None

    SCHEMA = (
        "cows array<string>, dates array<string>, include_mag boolean, feature_columns array<string>, "
        "classes_seen array<bigint>, n_estimators bigint, test_size double, seed bigint, accuracy double, "
        "macro_f1 double, max_depth bigint, n_train bigint, n_test bigint, dataset_fingerprint string, "
        "forest_dir string, max_fit_rows bigint"
    )

    def row(self) -> tuple:
        return (
            list(self.cows), list(self.dates), bool(self.include_mag), list(self.feature_columns),
            [int(c) for c in self.classes_seen], int(self.n_estimators), float(self.test_size), int(self.seed),
            None if self.accuracy is None else float(self.accuracy),
            None if self.macro_f1 is None else float(self.macro_f1),
            int(self.max_depth), int(self.n_train), int(self.n_test), self.dataset_fingerprint, self.forest_dir,
            self.max_fit_rows,
        )


def class_index(classes: list) -> F.Column:
    """0-based position of ``behavior`` in the sorted class list."""
    arr = F.array(*[F.lit(int(c)).cast("bigint") for c in classes])
    return (F.array_position(arr, F.col("behavior")) - 1).cast("int")


def class_of_prediction(classes: list, prediction: str = "prediction") -> F.Column:
    arr = F.array(*[F.lit(int(c)).cast("bigint") for c in classes])
    return F.element_at(arr, F.col(prediction).cast("int") + 1)


def rows_to_fit(train: DataFrame, max_rows: int, seed: int, weight_col: str = "weight") -> DataFrame:
    """All of ``train``, or about ``max_rows`` of it, in proportion to its classes.

    No class falls under a hundredth of ``max_rows``, or all that it has. Each row that is drawn
    also weighs for those of its class that aren't, so classes keep their total weights. The draw
    depends on the seed and the row keys only.
    """
    counts = {r.behavior: r["count"] for r in train.groupBy("behavior").count().collect()}
    total = sum(counts.values())
    if total <= max_rows:
        return train
    shares = {c: min(1.0, max(max_rows / total, max_rows / 100 / n)) for c, n in counts.items()}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("behavior")]
    place = F.pmod(F.xxhash64(F.lit(seed + 1), *KEY), F.lit(1_000_000_007))
    return train.where(place < share * 1_000_000_007).withColumn(weight_col, F.col(weight_col) / share)


def run_together(calls: list[Callable[[], T]], at_once: int = 3) -> list[T]:
    """Results of ``calls``, of which ``at_once`` submit their Spark jobs at the same time."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda call: call(), calls))


def _collected(rows: DataFrame, columns: list[str], pack: Callable[[pa.RecordBatch], list[np.ndarray]], kinds: list[type]) -> list[np.ndarray]:
    """The arrays that ``pack`` makes of each batch of ``columns``, joined in an order that depends on the row keys only."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [batch.column(0).to_numpy(), *pack(batch)]
            cells = [pa.array([np.ascontiguousarray(part, kind).tobytes()]) for part, kind in zip(parts, [np.int64, *kinds], strict=True)]
            yield pa.RecordBatch.from_arrays(cells, names)

    names = [f"part{k}" for k in range(len(kinds) + 1)]
    found = rows.select(F.xxhash64(*KEY).alias("place"), *columns).mapInArrow(packed, ", ".join(f"{n} binary" for n in names)).collect()
    parts = [np.frombuffer(b"".join(r[k] for r in found), kind) for k, kind in enumerate([np.int64, *kinds])]
    order = np.argsort(parts[0], kind="stable")
    return [part.reshape(len(order), -1)[order] for part in parts[1:]]


def _numbers(columns: Iterable[pa.Array]) -> list[np.ndarray]:
    """The columns as numbers; ``ValueError`` if one is missing."""
    found = [column.to_numpy(zero_copy_only=False).astype(np.float64) for column in columns]
    if any(np.isnan(column).any() for column in found):
        raise ValueError("a model input is null or not a number")
    return found


def binned(columns: Iterable[pa.Array], cuts: list[np.ndarray]) -> np.ndarray:
    """A row of bin numbers for each row of ``columns``: how many of the feature's ``cuts`` are below its value."""
    return np.column_stack([np.searchsorted(c, column).astype(np.uint8) for column, c in zip(_numbers(columns), cuts, strict=True)])


def cuts_between(values: np.ndarray, max_bins: int) -> np.ndarray:
    """At most ``max_bins`` - 1 cuts, each halfway between two neighbours among ``values``.

    If there are too many distinct values to part them all, the bins between the cuts hold similar numbers of rows.
    """
    distinct, counts = np.unique(values, return_counts=True)
    halfway = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return halfway
    place = counts.cumsum()[:-1] / len(values) * max_bins
    order = np.lexsort((abs(place - np.rint(place)), np.rint(place)))
    bins, first = np.unique(np.rint(place)[order], return_index=True)
    return halfway[order[first[(bins > 0) & (bins < max_bins)]]]


def fit_forest(train: DataFrame, feature_cols: list[str], classes: list, params: ForestParams, weight_col: str = "weight") -> Forest:
    """Fit a forest to ``train`` (features, ``behavior`` and ``weight_col``), which is read a few times.

    The same rows give the same forest, however they are partitioned.
    """
    spark = train.sparkSession
    train = rows_to_fit(train, params.max_fit_rows, params.seed, weight_col)
    share = ROWS_TO_CUT / max(1, train.count())
    some = train.where(F.pmod(F.xxhash64(F.lit(params.seed), *KEY), F.lit(1_000_000)) < share * 1_000_000)
    (values,) = _collected(some, feature_cols, lambda batch: [np.column_stack(_numbers(batch.columns[1:]))], [np.float64])
    cuts = [cuts_between(column, params.max_bins) for column in values.T]

    def pack(batch: pa.RecordBatch) -> list[np.ndarray]:
        *inputs, label, weight = batch.columns[1:]
        return [binned(inputs, cuts), label.to_numpy(), weight.to_numpy()]

    columns = [*feature_cols, class_index(classes).alias("label"), F.col(weight_col).cast("double").alias("weight")]
    bins, labels, weights = _collected(train, columns, pack, [np.uint8, np.int32, np.float64])
    shared = spark.sparkContext.broadcast((np.asfortranarray(bins), labels.ravel(), weights.ravel()))  # as trees read them: feature by feature
    how = Growth(len(classes), params.max_bins, params.max_depth, math.ceil(math.sqrt(len(feature_cols))))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (number for batch in batches for number in batch.column(0).to_pylist()):
            tree, importance = grow_tree(*shared.value, how, [params.seed, number])
            parts = [tree.feature, tree.bin, tree.child, tree.shares.ravel(), importance]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([part]) for part in parts)], names)

    names = ["tree", "feature", "bin", "child", "shares", "importance"]
    numbers = spark.range(0, params.n_estimators, 1, min(params.n_estimators, GROWING_TASKS))
    trees = reliable_checkpoint(numbers.mapInArrow(grow, TREES))
    features = [(k, name, c.tolist()) for k, (name, c) in enumerate(zip(feature_cols, cuts, strict=True))]
    return Forest(trees, spark.createDataFrame(features, "place int, name string, cuts array<double>"))


def score(
    model: Forest, rows: DataFrame, classes: list, out: str = "predicted", certainty: str | None = None
) -> DataFrame:
    """``rows`` plus ``out``, the predicted class ID, and if named ``certainty``, the probability of that class."""
    shared = model.shared

    @F.arrow_udf("struct<prediction: int, certainty: double>")
    def vote(*columns: pa.Array) -> pa.Array:
        trees, cuts = shared.value
        shares = class_shares(trees, binned(columns, cuts))
        return pa.StructArray.from_arrays([pa.array(shares.argmax(axis=1), pa.int32()), pa.array(shares.max(axis=1))], ["prediction", "certainty"])

    scored = rows.withColumn("_vote", vote(*model.names))
    extra = [F.col("_vote.certainty").alias(certainty)] if certainty else []
    return scored.select(*rows.columns, class_of_prediction(classes, "_vote.prediction").cast("bigint").alias(out), *extra)


def feature_importance(model: Forest, feature_cols: list[str], spark: SparkSession) -> DataFrame:
    """Impurity-based importance per feature (sums to 1), ranked from 1 (ties by name)."""
    each = np.array([r.importance for r in model.trees.select("tree", "importance").orderBy("tree").collect()])
    weights = each.sum(axis=0) / max(each.sum(), 1e-300)
    df = spark.createDataFrame(
        [(f, float(w)) for f, w in zip(feature_cols, weights, strict=True)], "feature string, importance double"
    )
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(order).cast("bigint"))


def dataset_fingerprint(dataset: DataFrame) -> str:
    """Content digest of a table: row count and the sum of 64-bit row hashes."""
    cols = [F.col(c) for c in sorted(dataset.columns)]
    row = dataset.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(20,0)")).alias("h")
    ).first()
    return f"{row['n']}-{row['h']}"


def save_model(spark: SparkSession, model: Forest, manifest: Manifest, model_dir: str) -> None:
    """Store the forest, then the manifest naming it, in the new folder ``model_dir``."""
    model.trees.write.parquet(f"{model_dir}/{manifest.forest_dir}/trees")
    model.features.coalesce(1).write.parquet(f"{model_dir}/{manifest.forest_dir}/features")
    spark.createDataFrame([manifest.row()], Manifest.SCHEMA).coalesce(1).write.json(f"{model_dir}/manifest")


def load_manifest(spark: SparkSession, model_dir: str) -> Manifest:
    try:
        rows = spark.read.schema(Manifest.SCHEMA).json(f"{model_dir}/manifest").collect()
    except AnalysisException as exc:
        raise FileNotFoundError(f"no model manifest under {model_dir}") from exc
    if len(rows) != 1 or rows[0]["feature_columns"] is None:
        raise FileNotFoundError(f"no usable model manifest under {model_dir}")
    r = rows[0].asDict()
    return Manifest(**{k: r[k] for k in r})


def load_model(spark: SparkSession, model_dir: str) -> tuple[Forest, Manifest]:
    """The stored forest and its manifest; ``FileNotFoundError`` if either is missing."""
    manifest = load_manifest(spark, model_dir)
    try:
        trees, features = (spark.read.parquet(f"{model_dir}/{manifest.forest_dir}/{part}") for part in ("trees", "features"))
    except AnalysisException as exc:
        raise FileNotFoundError(f"model {manifest.forest_dir} named by the manifest is missing") from exc
    return Forest(trees, features), manifest

"""Training and evaluation jobs of the behaviour classifier.

``train`` builds (and writes) the labelled dataset, splits it, fits the
forest on the training side, scores the held-out side and stores model,
manifest and evaluation tables together. A stored run is reused by the
training and evaluation jobs only when its manifest records the same
dataset content (a row-hash digest) and the same training parameters.
Scoring jobs take the stored model as it is (``stored_model``).

Each run has a folder of its own, which ``stored_model`` finds once everything
in it is written.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.operators import forest as forest_ops
from herdline.operators import metrics as metric_ops
from herdline.operators import split as split_ops
from herdline.operators.catalog import select_recordings
from herdline.operators.dataset import labelled_dataset
from herdline.operators.features import feature_columns
from herdline.operators.joins import checked_broadcast
from herdline.operators.sequence import with_neighbours
from herdline.plans import common, preparation
from herdline.session import output_path, reliable_checkpoint
from herdline.sources.writers import current_version, new_version, publish, write_table

KEY = ["cow_id", "date_code", "ts_sec"]
RECORDING = ["cow_id", "date_code"]
MODEL_NAME = "behavior_model"


def stored_model(spark: SparkSession, data_dir: str, name: str = MODEL_NAME) -> str:
    """The folder of the model stored last for these tables; ``FileNotFoundError`` if there is none."""
    return current_version(spark, output_path(spark, data_dir, name))


def weighted(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach the class weight to each row (one weight row per class, broadcast)."""
    return rows.join(checked_broadcast(weights.select("behavior", "weight")), "behavior", "inner")


def train_side_weights(train_rows: DataFrame) -> DataFrame:
    counts = train_rows.groupBy("behavior").agg(F.count(F.lit(1)).alias("n_train"))
    return split_ops.balanced_class_weights(counts)


def _stored_run(spark: SparkSession, data_dir: str, fingerprint: str, params: forest_ops.ForestParams) -> str | None:
    """The stored model's folder, if it was trained on the same data with the same parameters."""
    try:
        mdir = stored_model(spark, data_dir)
        m = forest_ops.load_manifest(spark, mdir)
    except FileNotFoundError:
        return None
    same = (
        m.dataset_fingerprint == fingerprint
        and m.n_estimators == params.n_estimators
        and m.max_depth == params.max_depth
        and m.seed == params.seed
        and m.max_fit_rows == params.max_fit_rows
        and abs(m.test_size - params.test_size) < 1e-12
    )
    return mdir if same else None


def ensure_model(spark: SparkSession, data_dir: str) -> str:
    """As ``stored_model``, but trains one when none is stored.

    A stored model is taken as it is: checking that it still matches the labelled
    data means rebuilding that data from every raw sensor line, a full pass that
    scoring new uploads should not pay for.
    """
    try:
        return stored_model(spark, data_dir)
    except FileNotFoundError:
        return train(spark, data_dir)


def train(spark: SparkSession, data_dir: str, params: forest_ops.ForestParams | None = None, reuse: bool = True) -> str:
    """Train, evaluate and store the classifier; returns the model folder.

    Fails with ``ValueError`` when the dataset has fewer than two classes or a
    class with a single row.
    """
    params = params or forest_ops.ForestParams()
    dataset, catalog = preparation.dataset_and_catalog(spark, data_dir)
    fingerprint = forest_ops.dataset_fingerprint(dataset)
    stored = _stored_run(spark, data_dir, fingerprint, params) if reuse else None
    if stored:
        return stored
    ids = catalog.agg(
        F.sort_array(F.collect_set("cow_id")).alias("cows"), F.sort_array(F.collect_set("date_code")).alias("dates")
    ).first()
    path = output_path(spark, data_dir, MODEL_NAME)
    mdir = new_version(path)
    _train_and_store(dataset, mdir, params, list(ids["cows"]), list(ids["dates"]), include_mag=True, fingerprint=fingerprint)
    publish(spark, path, mdir)
    return mdir


def train_on_recordings(
    spark: SparkSession,
    data_dir: str,
    cows: list[str],
    dates: list[str],
    include_mag: bool = True,
    name: str = "selected_recordings_model",
    params: forest_ops.ForestParams | None = None,
) -> tuple[str, int]:
    """As ``train``, on the listed cows (all, if none are listed) and dates; returns the model folder and the number of recordings.

    The model is stored as ``name``, beside that of ``train``. Raises
    ``FileNotFoundError`` when no paired recording is selected.
    """
    recordings = checked_broadcast(select_recordings(common.catalog(spark, data_dir), cows, dates))
    n_recordings = recordings.count()
    if not n_recordings:
        raise FileNotFoundError(f"no paired recording of cows {sorted(cows)} on {sorted(dates)}")
    path = output_path(spark, data_dir, name)
    mdir = new_version(path)
    rows = labelled_dataset(common.readings(spark, data_dir), common.labels(spark, data_dir), recordings, include_mag)
    dataset = _stored(rows, f"{mdir}/dataset")
    _train_and_store(dataset, mdir, params or forest_ops.ForestParams(), list(cows), list(dates), include_mag)
    publish(spark, path, mdir)
    return mdir, n_recordings


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _train_and_store(
    dataset: DataFrame, mdir: str, params: forest_ops.ForestParams, cows: list[str], dates: list[str], include_mag: bool,
    fingerprint: str | None = None,
) -> None:
    """Split ``dataset``, fit and evaluate the forest, and store everything in the new folder ``mdir``."""
    spark = dataset.sparkSession
    fingerprint = fingerprint or forest_ops.dataset_fingerprint(dataset)
    features = feature_columns(include_mag)
    quotas = reliable_checkpoint(split_ops.split_quotas(dataset, params.test_size))
    classes = split_ops.check_trainable(quotas)
    sided = _stored(split_ops.stratified_split(dataset, quotas, params.seed), f"{mdir}/split")

    train_rows = sided.where(F.col("side") == "train")
    weights = split_ops.balanced_class_weights(quotas.select("behavior", "n_train"))
    model = forest_ops.fit_forest(weighted(train_rows, weights), features, classes, params)

    # Every second is scored once, for the held-out scores and for the check that the stored model gives the same.
    scored = forest_ops.score(model, sided.select(*KEY, *features, "behavior", "side"), classes)
    scored = _stored(scored.select(*KEY, "behavior", "side", "predicted"), f"{mdir}/scores_before_saving")
    test_rows = scored.where(F.col("side") == "test")
    predictions = test_rows.select(*KEY, F.col("behavior").alias("truth"), "predicted")
    counts = reliable_checkpoint(metric_ops.confusion_counts(predictions))
    tables = {
        "evaluation_report": metric_ops.classification_report(counts),
        "test_predictions": predictions,
        "confusion_matrix": metric_ops.confusion_matrix(counts),
        "feature_importance": forest_ops.feature_importance(model, features, spark),
    }
    report, *_ = forest_ops.run_together([functools.partial(_stored, rows, f"{mdir}/{name}") for name, rows in tables.items()])
    accuracy, macro_f1 = metric_ops.headline_scores(report)

    n = quotas.agg(F.sum("n_train").alias("tr"), F.sum("n_test").alias("te")).first()
    manifest = forest_ops.Manifest(
        cows=cows,
        dates=dates,
        include_mag=include_mag,
        feature_columns=features,
        classes_seen=classes,
        n_estimators=params.n_estimators,
        test_size=params.test_size,
        seed=params.seed,
        accuracy=accuracy,
        macro_f1=macro_f1,
        max_depth=params.max_depth,
        n_train=int(n["tr"]),
        n_test=int(n["te"]),
        dataset_fingerprint=fingerprint,
        forest_dir="forest-" + fingerprint.replace("-", "_"),
        max_fit_rows=params.max_fit_rows,
    )
    forest_ops.save_model(spark, model, manifest, mdir)


def train_behavior_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled seconds with a stratified holdout and report held-out scores."""
    mdir = train(spark, data_dir, reuse=False)
    m = forest_ops.load_manifest(spark, mdir)
    return spark.createDataFrame(
        [(m.n_train, m.n_test, len(m.feature_columns), [int(c) for c in m.classes_seen], m.accuracy, m.macro_f1)],
        "n_train bigint, n_test bigint, n_features bigint, classes array<bigint>, accuracy double, macro_f1 double",
    )


def train_on_selected_recordings(
    spark: SparkSession,
    data_dir: str,
    cows: tuple[str, ...] = ("C01", "C02", "C03", "C04", "C05"),
    dates: tuple[str, ...] = ("0725", "0731"),
    include_mag: bool = False,
) -> DataFrame:
    """Train on chosen cows and dates, by default without magnetometer, and report held-out scores."""
    mdir, n_recordings = train_on_recordings(spark, data_dir, list(cows), list(dates), include_mag)
    m = forest_ops.load_manifest(spark, mdir)
    return spark.createDataFrame(
        [(n_recordings, m.n_train, m.n_test, len(m.feature_columns), list(m.classes_seen), m.accuracy, m.macro_f1)],
        "n_recordings bigint, n_train bigint, n_test bigint, n_features bigint, classes array<bigint>, "
        "accuracy double, macro_f1 double",
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the held-out seconds."""
    return spark.read.parquet(f"{ensure_model(spark, data_dir)}/evaluation_report")


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts by real class IDs, zero cells included."""
    return spark.read.parquet(f"{ensure_model(spark, data_dir)}/confusion_matrix")


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs ranked by impurity-based importance."""
    return spark.read.parquet(f"{ensure_model(spark, data_dir)}/feature_importance")


def training_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest stored with the model."""
    m = forest_ops.load_manifest(spark, ensure_model(spark, data_dir))
    return spark.createDataFrame(
        [(
            list(m.cows), list(m.dates), bool(m.include_mag), list(m.feature_columns),
            [int(c) for c in m.classes_seen], int(m.n_estimators), float(m.test_size), int(m.seed),
            m.accuracy, m.macro_f1,
        )],
        "cows array<string>, dates array<string>, include_mag boolean, feature_columns array<string>, "
        "classes_seen array<bigint>, n_estimators bigint, test_size double, seed bigint, accuracy double, "
        "macro_f1 double",
    )


def model_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled second as scored by the model in memory, before it was saved, and by the stored one."""
    mdir = ensure_model(spark, data_dir)
    model, manifest = forest_ops.load_model(spark, mdir)
    before = spark.read.parquet(f"{mdir}/scores_before_saving").select(*KEY, F.col("predicted").alias("pred_before"))
    rows = spark.read.parquet(f"{mdir}/split").select(*KEY, *manifest.feature_columns)
    after = forest_ops.score(model, rows, manifest.classes_seen, "pred_after").select(*KEY, "pred_after")
    joined = before.join(after, KEY, "full_outer")
    return joined.withColumn("same", F.coalesce(F.col("pred_before") == F.col("pred_after"), F.lit(False)))


def split_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-class training and test row counts of the holdout."""
    return split_ops.split_quotas(common.dataset(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test side of every labelled second, reproducible for seed 42."""
    dataset = common.dataset(spark, data_dir)
    quotas = split_ops.split_quotas(dataset)
    return split_ops.stratified_split(dataset.select(*KEY, "behavior"), quotas, 42).select(*KEY, "behavior", "side")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights inversely proportional to training-side frequency."""
    quotas = split_ops.split_quotas(common.dataset(spark, data_dir))
    return split_ops.balanced_class_weights(quotas.select("behavior", "n_train"))


def time_based_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last fifth of each recording's labelled seconds as test."""
    dataset = common.dataset(spark, data_dir).select(*KEY)
    return split_ops.time_based_split(dataset).select(*KEY, "side")


def _persistence_pairs(dataset: DataFrame) -> DataFrame:
    prev = with_neighbours(dataset.select(*KEY, "behavior"), RECORDING, "ts_sec", ["behavior"])
    return prev.where(F.col("prev_ts_sec").isNotNull()).select(
        F.col("behavior").alias("truth"), F.col("prev_behavior").alias("predicted")
    )


def persistence_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of 'behaviour stays as in the previous labelled second'."""
    counts = metric_ops.confusion_counts(_persistence_pairs(common.dataset(spark, data_dir)))
    return metric_ops.classification_report(reliable_checkpoint(counts))


def persistence_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the previous-second baseline."""
    counts = metric_ops.confusion_counts(_persistence_pairs(common.dataset(spark, data_dir)))
    return metric_ops.confusion_matrix(reliable_checkpoint(counts))


def fit_and_score(
    train_rows: DataFrame, test_rows: DataFrame, params: forest_ops.ForestParams, features: list[str] | None = None
) -> DataFrame | None:
    """Keys, ``behavior`` and ``predicted`` of ``test_rows``, by a forest fitted to ``train_rows``; None below two classes.

    Class weights are balanced over ``train_rows``.
    """
    features = features or feature_columns(True)
    weights = reliable_checkpoint(train_side_weights(train_rows))
    classes = sorted(r["behavior"] for r in weights.select("behavior").collect())
    if len(classes) < 2:
        return None
    model = forest_ops.fit_forest(weighted(train_rows, weights), features, classes, params)
    return forest_ops.score(model, test_rows.select(*KEY, *features, "behavior"), classes).select(*KEY, "behavior", "predicted")


def report_on(scored: DataFrame) -> DataFrame:
    """The classification report of ``fit_and_score`` rows."""
    counts = metric_ops.confusion_counts(scored.select(F.col("behavior").alias("truth"), "predicted"))
    return metric_ops.classification_report(reliable_checkpoint(counts))


def time_split_evaluation(spark: SparkSession, data_dir: str, params: forest_ops.ForestParams | None = None) -> DataFrame:
    """Train on the early part of each recording and report on the later part."""
    dataset = preparation.build_labelled_dataset(spark, data_dir)
    sided = write_table(split_ops.time_based_split(dataset), output_path(spark, data_dir, "time_split"))
    early, late = sided.where("side = 'train'"), sided.where("side = 'test'")
    scored = fit_and_score(early, late, params or forest_ops.ForestParams())
    if scored is None:
        raise ValueError("the early part of the recordings holds fewer than two classes")
    return report_on(scored)


def leave_one_cow_out_evaluation(spark: SparkSession, data_dir: str, params: forest_ops.ForestParams | None = None) -> DataFrame:
    """For each cow, train on all other cows and score that cow's labelled seconds.

    The forests share one cached table, and several are fitted at the same time.
    Scores are null for a cow without two classes among the others.
    """
    params = params or forest_ops.ForestParams()
    dataset = preparation.build_labelled_dataset(spark, data_dir).persist()

    def evaluate(cow: str, n_test: int) -> tuple:
        scored = fit_and_score(dataset.where(F.col("cow_id") != cow), dataset.where(F.col("cow_id") == cow), params)
        return (cow, n_test, *(metric_ops.headline_scores(report_on(scored)) if scored is not None else (None, None)))

    try:
        cows = dataset.groupBy("cow_id").count().orderBy("cow_id").collect()
        results = forest_ops.run_together([functools.partial(evaluate, *row) for row in cows])
    finally:
        dataset.unpersist()
    return spark.createDataFrame(results, "cow_id string, n_test bigint, accuracy double, macro_f1 double")

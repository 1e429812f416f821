"""Jobs that hold labels and models against recordings that no model was fitted on.

- ``suspect_label_bouts``: labels that models of other cows contradict.
- ``refresh_model_with_new_day``: whether the newest day of labels makes a better model.
- ``improved_model_evaluation``: whether more features and smoothing do.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.operators import dataset as ds_ops
from herdline.operators import features as feat_ops
from herdline.operators import forest as forest_ops
from herdline.operators import metrics as metric_ops
from herdline.operators import split as split_ops
from herdline.operators import timeline as tl_ops
from herdline.plans import common, preparation, training
from herdline.session import output_path, reliable_checkpoint
from herdline.sources.writers import new_version, publish, write_table

KEY = ["cow_id", "date_code", "ts_sec"]
RECORDING = ["cow_id", "date_code"]
REFRESHED_MODEL = "refreshed_model"

#: The columns that the context, jerk, energy and percentile features add to the model inputs.
EXTRA_FEATURES = [
    "roll3_accel_mag_mean", "roll3_accel_mag_std", "n3", "roll5_accel_mag_mean", "roll5_accel_mag_std", "n5",
    "energy", "jerk_mean", "accel_mag_p25", "accel_mag_p75", "accel_mag_iqr",
]


def cow_folds(cows: dict[str, dict[int, int]], n_folds: int) -> list[list[str]]:
    """Groups of ``cows`` (rows by class of each), so that one forest can be fitted to all cows outside a group.

    Groups hold near equal numbers of rows. A group without two classes outside is
    halved until there are two, or one cow is left.
    """
    order = sorted(cows, key=lambda cow: (-sum(cows[cow].values()), cow))
    folds, sizes = [[] for _ in range(min(n_folds, len(cows)))], [0] * n_folds
    for cow in order:
        least = min(range(len(folds)), key=lambda i: (sizes[i], i))
        folds[least].append(cow)
        sizes[least] += sum(cows[cow].values())
    done = []
    while folds:
        fold = folds.pop()
        outside = {c for cow, classes in cows.items() if cow not in set(fold) for c in classes}
        if len(outside) < 2 and len(fold) > 1:
            folds += [fold[::2], fold[1::2]]
        else:
            done.append(sorted(fold))
    return sorted(done)


def predict_unseen_cows(dataset: DataFrame, params: forest_ops.ForestParams, n_folds: int = 5) -> DataFrame:
    """Keys, ``behavior`` and ``predicted`` of every row, each by a forest that saw no row of its cow.

    ``predicted`` is null only where all other cows together hold fewer than two classes.
    """
    rows = dataset.persist()
    try:
        cows: dict[str, dict[int, int]] = {}
        for cow, behavior, n in rows.groupBy("cow_id", "behavior").count().collect():  # a row for each cow and class
            cows.setdefault(cow, {})[behavior] = n

        def predict(fold: list[str]) -> DataFrame:
            inside = F.col("cow_id").isin(fold)
            scored = training.fit_and_score(rows.where(~inside), rows.where(inside), params)
            if scored is None:
                scored = rows.where(inside).select(*KEY, "behavior", F.lit(None).cast("bigint").alias("predicted"))
            return reliable_checkpoint(scored)

        parts = forest_ops.run_together([functools.partial(predict, fold) for fold in cow_folds(cows, n_folds)])
    finally:
        rows.unpersist()
    empty = dataset.select(*KEY, "behavior", F.lit(None).cast("bigint").alias("predicted")).limit(0)
    return functools.reduce(DataFrame.unionByName, parts, empty)


def contradicted_bouts(bouts: DataFrame, scored: DataFrame) -> DataFrame:
    """``bouts`` with at least one row of ``scored``: how many it has, how many were predicted as another class, and as which most."""
    seconds = bouts.withColumn("ts_sec", F.explode(F.sequence("bout_start", "bout_end")))
    joined = seconds.join(scored.select(*KEY, "predicted"), KEY)
    known = F.count("predicted") > 0
    return joined.groupBy(*RECORDING, "bout_start").agg(
        F.first("bout_end").alias("bout_end"),
        F.first("behavior").alias("behavior"),
        F.count(F.lit(1)).alias("n_scored"),
        F.when(known, F.count_if(F.col("predicted") != F.col("behavior"))).alias("n_contradicted"),
        F.mode("predicted", deterministic=True).alias("likely_behavior"),
    )


def suspect_label_bouts(spark: SparkSession, data_dir: str, params: forest_ops.ForestParams | None = None) -> DataFrame:
    """Labelled bouts against what models of other cows see in them, for annotators to look at again."""
    dataset = preparation.build_labelled_dataset(spark, data_dir)
    scored = predict_unseen_cows(dataset, params or forest_ops.ForestParams())
    return contradicted_bouts(tl_ops.bouts(common.labels(spark, data_dir), RECORDING, "behavior").drop("n_seconds"), scored)


def refresh_model_with_new_day(spark: SparkSession, data_dir: str, params: forest_ops.ForestParams | None = None) -> DataFrame:
    """Compare a model of all earlier days with one that also learned from the newest, on that day's last seconds.

    The day is the start of the date code (MMDD). The better model, or the current
    one if they are equal, is stored with its manifest as ``REFRESHED_MODEL``, for
    ``training.stored_model`` to find. Raises ``ValueError`` if there is only one
    day, or fewer than two classes before it.
    """
    params = params or forest_ops.ForestParams()
    day = F.substring("date_code", 1, 4)
    dataset = preparation.build_labelled_dataset(spark, data_dir)
    newest = dataset.agg(F.max(day)).first()[0]
    earlier = dataset.where(day < newest).withColumn("side", F.lit("earlier"))
    rows = reliable_checkpoint(earlier.unionByName(split_ops.time_based_split(dataset.where(day == newest))))
    sides = {"current": rows.where("side = 'earlier'"), "candidate": rows.where("side <> 'test'")}
    test = rows.where("side = 'test'")
    n_test = test.count()
    if sides["current"].isEmpty():
        raise ValueError(f"there is no labelled day before {newest}")
    features = feat_ops.feature_columns(True)

    def fit(name: str) -> tuple:
        weights = reliable_checkpoint(training.train_side_weights(sides[name]))
        counts = {r.behavior: r.n_train for r in weights.collect()}
        if len(counts) < 2:
            raise ValueError(f"the days before {newest} hold fewer than two behaviour classes: {sorted(counts)}")
        model = forest_ops.fit_forest(training.weighted(sides[name], weights), features, sorted(counts), params)
        scored = forest_ops.score(model, test.select(*KEY, *features, "behavior"), sorted(counts))
        return model, counts, *metric_ops.headline_scores(training.report_on(scored))

    fitted = dict(zip(sides, forest_ops.run_together([functools.partial(fit, name) for name in sides]), strict=True))
    kept = "candidate" if fitted["candidate"][3] > fitted["current"][3] else "current"

    model, counts, accuracy, macro_f1 = fitted[kept]
    ids = sides[kept].agg(F.sort_array(F.collect_set("cow_id")), F.sort_array(F.collect_set("date_code"))).first()
    manifest = forest_ops.Manifest(
        cows=ids[0], dates=ids[1], include_mag=True, feature_columns=features, classes_seen=sorted(counts),
        n_estimators=params.n_estimators, test_size=params.test_size, seed=params.seed, accuracy=accuracy, macro_f1=macro_f1,
        max_depth=params.max_depth, n_train=sum(counts.values()), n_test=n_test,
        dataset_fingerprint=forest_ops.dataset_fingerprint(sides[kept].drop("side")), forest_dir="forest", max_fit_rows=params.max_fit_rows,
    )
    path = output_path(spark, data_dir, REFRESHED_MODEL)
    version = new_version(path)
    forest_ops.save_model(spark, model, manifest, version)
    publish(spark, path, version)
    return spark.createDataFrame(
        [(name, sum(counts.values()), n_test, acc, f1, name == kept) for name, (_, counts, acc, f1) in fitted.items()],
        "model string, n_train bigint, n_test bigint, accuracy double, macro_f1 double, kept boolean",
    )


def extended_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled dataset with ``EXTRA_FEATURES`` of each row's sensor file and second."""
    catalog = common.broadcast_catalog(spark, data_dir)
    readings = ds_ops.readings_by_recording(common.readings(spark, data_dir), catalog)
    context = feat_ops.rolling_context(feat_ops.second_features(readings, KEY, include_mag=False), RECORDING)
    rows = ds_ops.labelled_dataset(common.readings(spark, data_dir), common.labels(spark, data_dir), catalog)
    for more in (context, feat_ops.jerk_energy_features(readings, KEY), feat_ops.percentile_features(readings, KEY)):
        rows = rows.join(more, KEY)
    return rows


def smoothed_predictions(scored: DataFrame, seconds: int) -> DataFrame:
    """``scored`` with each prediction replaced by the most frequent one of its recording's rows around it."""
    if seconds == 1:
        return scored
    votes = tl_ops.majority_smoothing(scored.select(*KEY, "predicted"), RECORDING, "predicted", "voted", radius=(seconds - 1) // 2)
    return scored.drop("predicted").join(votes.select(*KEY, F.col("voted").alias("predicted")), KEY)


def improved_model_evaluation(spark: SparkSession, data_dir: str, params: forest_ops.ForestParams | None = None) -> DataFrame:
    """Scores on each recording's last seconds with and without more features, and with smoothing over 1, 3 and 5 seconds."""
    params = params or forest_ops.ForestParams()
    sided = write_table(split_ops.time_based_split(extended_dataset(spark, data_dir)), output_path(spark, data_dir, "extended_split"))
    rows = sided.persist()
    try:
        n_train, n_test = rows.where("side = 'train'").count(), rows.where("side = 'test'").count()

        def evaluate(name: str, features: list[str]) -> list[tuple]:
            scored = training.fit_and_score(rows.where("side = 'train'"), rows.where("side = 'test'"), params, features)
            if scored is None:
                raise ValueError("the early part of the recordings holds fewer than two classes")
            scored = reliable_checkpoint(scored)
            scores = [(w, *metric_ops.headline_scores(training.report_on(smoothed_predictions(scored, w)))) for w in (1, 3, 5)]
            return [(name, w, len(features), n_train, n_test, accuracy, f1) for w, accuracy, f1 in scores]

        base = feat_ops.feature_columns(True)
        sets = {"base": base, "extended": [*base, *EXTRA_FEATURES]}
        found = forest_ops.run_together([functools.partial(evaluate, *pair) for pair in sets.items()])
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [row for part in found for row in part],
        "feature_set string, smoothing_seconds bigint, n_features bigint, n_train bigint, n_test bigint, accuracy double, macro_f1 double",
    )

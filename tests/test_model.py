"""Model tests on made-up, learnable collar data built inside the test."""

import tempfile

import pytest
from pyspark.sql import functions as F

from herdline.operators import forest as forest_ops
from herdline.operators import split as split_ops
from herdline.operators.features import conform_to_features, feature_columns, second_features
from herdline.operators.readings import clean_readings

CLASSES = [0, 1, 4, 7]


@pytest.fixture(scope="module")
def learnable(spark):
    # 3 cows x 600 s x 10 Hz; the class cycles every 30 s and accel_x is the class plus noise.
    n = 3 * 600 * 10
    base = spark.range(n).select(
        (F.col("id") + 1).alias("reading_id"),
        (F.col("id") / 6000).cast("int").alias("cow"),
        (F.col("id") % 6000).alias("i"),
    )
    cls = F.element_at(F.array(*[F.lit(c) for c in CLASSES]), ((F.col("i") / 300).cast("int") % 4 + 1))
    lines = base.select(
        "reading_id",
        F.format_string("main_data/immu/T%02d/T%02d_0725.csv", F.col("cow") + 1, F.col("cow") + 1).alias("file_path"),
        (F.lit(1690261200.0) + F.col("i") / 10).cast("string").alias("timestamp"),
        (cls + (F.rand(1) - 0.5) / 5).cast("string").alias("accel_x_mps2"),
        ((F.rand(2) - 0.5)).cast("string").alias("accel_y_mps2"),
        (F.lit(9.8) + (F.rand(3) - 0.5)).cast("string").alias("accel_z_mps2"),
        F.lit("20").alias("mag_x_uT"), F.lit("5").alias("mag_y_uT"), F.lit("40").alias("mag_z_uT"),
        cls.alias("behavior"),
    )
    readings = clean_readings(lines).withColumnRenamed("tag_id", "cow_id")
    feats = second_features(readings, ["cow_id", "date_code", "ts_sec"], include_mag=True)
    labels = lines.select(
        F.regexp_extract("file_path", r"(T\d+)_", 1).alias("cow_id"), F.lit("0725").alias("date_code"),
        F.floor(F.col("timestamp").cast("double")).cast("bigint").alias("ts_sec"), F.col("behavior").cast("bigint"),
    ).distinct()
    return feats.join(labels, ["cow_id", "date_code", "ts_sec"]).cache()


def test_forest_learns_and_round_trips(spark, learnable):
    params = forest_ops.ForestParams(n_estimators=20, max_depth=8)
    quotas = split_ops.split_quotas(learnable)
    classes = split_ops.check_trainable(quotas)
    assert classes == CLASSES
    sided = split_ops.stratified_split(learnable, quotas, 42).cache()
    weights = split_ops.balanced_class_weights(quotas.select("behavior", "n_train"))
    train = sided.where("side = 'train'").join(F.broadcast(weights.select("behavior", "weight")), "behavior")
    features = feature_columns(True)
    model = forest_ops.fit_forest(train, features, classes, params)
    test = sided.where("side = 'test'").select("cow_id", "date_code", "ts_sec", *features, "behavior")
    scored = forest_ops.score(model, test, classes)
    acc = scored.agg(F.avg((F.col("predicted") == F.col("behavior")).cast("double"))).first()[0]
    assert acc > 0.95
    assert {r.predicted for r in scored.select("predicted").distinct().collect()} <= set(CLASSES)

    imp = forest_ops.feature_importance(model, features, spark).collect()
    assert len(imp) == 26 and abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in imp) and sorted(r.rank for r in imp) == list(range(1, 27))

    folder = tempfile.mkdtemp(prefix="herdline-model-")
    manifest = forest_ops.Manifest(
        cows=["C01"], dates=["0725"], include_mag=True, feature_columns=features, classes_seen=classes,
        n_estimators=20, test_size=0.2, seed=42, accuracy=acc, macro_f1=None, max_depth=8, n_train=1, n_test=1,
        dataset_fingerprint="x", forest_dir="forest",
    )
    forest_ops.save_model(spark, model, manifest, folder)
    reloaded, m2 = forest_ops.load_model(spark, folder)
    again = forest_ops.score(reloaded, test, m2.classes_seen, "again")
    joined = scored.join(again.select("cow_id", "date_code", "ts_sec", "again"), ["cow_id", "date_code", "ts_sec"])
    assert joined.where(F.col("predicted") != F.col("again")).count() == 0
    assert m2.feature_columns == features

    # A file without magnetometer gets the five mag_mag columns as 0.0 and still scores.
    no_mag = learnable.select("cow_id", "date_code", "ts_sec", *feature_columns(False))
    conformed = conform_to_features(no_mag, ["cow_id", "date_code", "ts_sec"], features)
    assert conformed.columns[3:] == features
    assert conformed.where(F.col("mag_mag_mean") != 0.0).count() == 0
    assert forest_ops.score(reloaded, conformed, classes).count() == no_mag.count()


def test_missing_model_is_refused(spark):
    with pytest.raises(FileNotFoundError):
        forest_ops.load_model(spark, tempfile.mkdtemp(prefix="herdline-empty-"))


def test_a_forest_depends_on_its_rows_only(spark, learnable):
    features, params = feature_columns(True), forest_ops.ForestParams(n_estimators=6)
    rows = learnable.withColumn("weight", F.lit(1.0))
    rows = rows.where("ts_sec % 3 > 0")
    forests = [forest_ops.fit_forest(rows.repartition(n), features, CLASSES, params) for n in (2, 7)]
    first, second = ([tuple(map(str, r)) for r in forest.trees.orderBy("tree").collect()] for forest in forests)
    assert first == second and len(set(r[1:] for r in first)) == 6


def test_missing_inputs_are_refused(spark, learnable):
    rows = learnable.withColumns({"weight": F.lit(1.0), "accel_x_mps2_std": F.lit(None).cast("double")})
    with pytest.raises(Exception, match="a model input is null"):
        forest_ops.fit_forest(rows, feature_columns(True), CLASSES, forest_ops.ForestParams(n_estimators=2))

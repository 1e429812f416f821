"""What the training and prediction jobs promise, on one stored model."""

import pytest
from pyspark.sql import functions as F

from herdline.operators import forest as forest_ops
from herdline.operators.features import feature_columns
from herdline.plans import preparation, training
from herdline.session import output_path
from herdline.sources.writers import read_csv, write_csv


@pytest.fixture(scope="module")
def trained(spark, sf01):
    return training.train_behavior_model(spark, sf01).first()


def test_evaluation_tables_agree(spark, sf01, trained):
    quotas = training.split_quotas(spark, sf01).agg(F.sum("n_train"), F.sum("n_test")).first()
    assert (trained.n_train, trained.n_test) == tuple(quotas) and trained.n_features == 26
    assert trained.accuracy > 0.8
    matrix = training.holdout_confusion_matrix(spark, sf01)
    assert matrix.agg(F.sum(matrix.columns[-1])).first()[0] == trained.n_test
    assert matrix.count() == len(trained.classes) ** 2
    importance = training.feature_importance_ranking(spark, sf01).collect()
    assert len(importance) == 26 and abs(sum(r.importance for r in importance) - 1) < 1e-9
    manifest = training.training_manifest(spark, sf01).first()
    assert manifest.include_mag and manifest.accuracy == trained.accuracy and manifest.classes_seen == trained.classes
    assert training.evaluation_report(spark, sf01).count() >= len(trained.classes)
    assert training.model_roundtrip_check(spark, sf01).where("NOT same").count() == 0


def test_csv_keeps_every_value(spark, sf01):
    # Made-up cells that CSV readers tend to change.
    texts = ["", " a ", "0725", 'a "b", c', "back\\slash\\", "two\nlines", "cr\rlf\r\n", "\u00e9\u00df", "\\N", "null", '"', '\\"', "\t", "#x"]
    rows = spark.createDataFrame([(t, i, 0.1 * i) for i, t in enumerate(texts)] + [("x", None, None)], "t string, n bigint, d double")
    path = output_path(spark, sf01, "odd_csv")
    for _ in range(2):
        write_csv(rows, path)
    key = lambda r: (r[0], r[1] or 0)
    assert sorted(map(tuple, read_csv(spark, path, rows.schema).collect()), key=key) == sorted(map(tuple, rows.collect()), key=key)
    # Means may differ in the last digit between two runs, so only the exact columns are compared.
    exact = ["cow_id", "date_code", "ts_sec", "accel_x_mps2_min", "accel_x_mps2_max", "samples_per_sec", "behavior"]
    dataset = preparation.labelled_dataset_csv_export(spark, sf01).select(exact)
    written = preparation.build_labelled_dataset(spark, sf01).select(exact)
    assert dataset.exceptAll(written).count() == 0 and dataset.count() == written.count()


def test_training_scores_each_second_once(spark, tmp_path, monkeypatch):
    features = feature_columns(False)
    rows = spark.range(200).select(
        F.lit("C1").alias("cow_id"), F.lit("0725").alias("date_code"), F.col("id").alias("ts_sec"),
        *[(F.col("id") % 2 + F.lit(k)).cast("double").alias(c) for k, c in enumerate(features)], (F.col("id") % 2).alias("behavior"),
    )
    scored, score = [], forest_ops.score
    monkeypatch.setattr(forest_ops, "score", lambda model, rows, *more: scored.append(rows.count()) or score(model, rows, *more))
    training._train_and_store(rows, str(tmp_path), forest_ops.ForestParams(n_estimators=3), ["C1"], ["0725"], include_mag=False)
    assert scored == [200]
    assert spark.read.parquet(f"{tmp_path}/test_predictions").where("truth = predicted").count() == 40

"""Jobs that judge labels and models, with small forests on made-up motion."""

import math

import pytest
from pyspark.sql import functions as F

from herdline.operators import forest as forest_ops
from herdline.operators import timeline as tl_ops
from herdline.operators.features import feature_columns
from herdline.operators.quality import upload_precheck
from herdline.operators.readings import clean_readings
from herdline.plans import preparation, training, validation

SMALL = forest_ops.ForestParams(n_estimators=10, max_depth=6)
KEY = ["cow_id", "date_code", "ts_sec"]


def made_up_dataset(spark, cows=4, days=("0725", "0726"), classes=(0, 1, 4), seconds=120, wrong=()):
    """A labelled dataset whose motion tells the class, in bouts of 20 seconds; the bouts ``wrong`` (cow, day, number) have another label."""
    rows = []
    for cow in range(cows):
        for day in days:
            for t in range(seconds):
                moves = classes[t // 20 % len(classes)]
                label = classes[(t // 20 + 2) % len(classes)] if (cow, day, t // 20) in wrong else moves
                rows.append((f"C{cow}", day, t, *[moves + math.sin(7 * t + k + cow) / 9 for k in range(25)], 10 + t % 3, label))
    return spark.createDataFrame(rows, ", ".join(["cow_id string, date_code string, ts_sec bigint", *[f"{c} double" for c in feature_columns(True)[:-1]], "samples_per_sec bigint, behavior bigint"]))


@pytest.fixture
def dataset(spark, monkeypatch):
    def use(rows):
        stored = rows.cache()
        monkeypatch.setattr(preparation, "build_labelled_dataset", lambda *_: stored)
        return stored

    return use


def test_thinned_classes_keep_their_weight(spark):
    rows = made_up_dataset(spark, cows=6, classes=(0, 0, 0, 0, 0, 1), seconds=240)
    weighted = training.weighted(rows, training.train_side_weights(rows))
    drawn = forest_ops.rows_to_fit(weighted, 500, 42)
    totals = lambda df: {r.behavior: (r.n, r.weight) for r in df.groupBy("behavior").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight")).collect()}
    before, after = totals(weighted), totals(drawn)
    assert before[0][1] == pytest.approx(before[1][1])
    assert after[0][0] < before[0][0] / 3
    for behavior in (0, 1):
        assert after[behavior][1] == pytest.approx(before[behavior][1], rel=0.25)
    rare = rows.where("behavior = 1").limit(3).unionByName(rows.where("behavior = 0"))
    drawn = totals(forest_ops.rows_to_fit(training.weighted(rare, training.train_side_weights(rare)), 400, 42))
    assert drawn[1][0] == 3 and drawn[0][1] == pytest.approx(drawn[1][1], rel=0.25)


def test_folds_leave_two_classes_outside():
    cows = {f"C{i}": {0: 10 * i + 1, 1: 3} for i in range(12)}
    folds = validation.cow_folds(cows, 5)
    assert len(folds) == 5 and sorted(sum(folds, [])) == sorted(cows)
    sizes = [sum(sum(cows[c].values()) for c in fold) for fold in folds]
    assert max(sizes) < 1.5 * min(sizes)
    # Only C0 and C1 have class 1, so they mustn't share a fold.
    cows = {"C0": {0: 9, 1: 9}, "C1": {0: 1, 1: 1}, "C2": {0: 9}, "C3": {0: 10}}
    assert not any({"C0", "C1"} <= set(fold) for fold in validation.cow_folds(cows, 1))
    assert validation.cow_folds({}, 5) == []


def test_mislabelled_bouts_are_contradicted(spark):
    rows = made_up_dataset(spark, classes=(0, 1, 4, 7), wrong={(1, "0725", 2), (3, "0726", 0)})
    scored = validation.predict_unseen_cows(rows, SMALL, n_folds=2)
    assert scored.count() == rows.count()
    bouts = tl_ops.bouts(rows.select(*KEY, "behavior"), ["cow_id", "date_code"], "behavior")
    found = validation.contradicted_bouts(bouts, scored).collect()
    assert sum(r.n_scored for r in found) == rows.count()
    suspects = {(r.cow_id, r.date_code): r for r in found if r.n_contradicted > 0}
    assert set(suspects) == {("C1", "0725"), ("C3", "0726")}
    assert all(r.n_contradicted == 20 and r.likely_behavior != r.behavior for r in suspects.values())


def test_cows_without_classes_among_the_others_are_not_judged(spark):
    rows = made_up_dataset(spark, cows=1).unionByName(made_up_dataset(spark, cows=2, classes=(4,)).where("cow_id = 'C1'"))
    scored = {(r.cow_id, r.predicted is None) for r in validation.predict_unseen_cows(rows, SMALL).collect()}
    assert scored == {("C0", True), ("C1", False)}


def test_new_day_is_kept_only_if_it_wins(spark, dataset, tmp_path):
    folder = str(tmp_path)
    # The newest day has a class that earlier days lack, so only the candidate can know it.
    old = made_up_dataset(spark, days=("0725", "0726"), classes=(0, 1))
    dataset(old.unionByName(made_up_dataset(spark, days=("0727_b",), classes=(0, 1, 7))))
    got = {r.model: r for r in validation.refresh_model_with_new_day(spark, folder, SMALL).collect()}
    assert (got["current"].n_train, got["candidate"].n_train) == (960, 960 + 4 * 96) and {r.n_test for r in got.values()} == {96}
    assert got["candidate"].kept and not got["current"].kept and got["candidate"].macro_f1 > got["current"].macro_f1
    model, manifest = forest_ops.load_model(spark, training.stored_model(spark, folder, validation.REFRESHED_MODEL))
    assert manifest.classes_seen == [0, 1, 7] and manifest.dates == ["0725", "0726", "0727_b"]

    # Equally good models: the current one stays.
    dataset(made_up_dataset(spark, days=("0725", "0726")))
    got = {r.model: r.kept for r in validation.refresh_model_with_new_day(spark, folder, SMALL).collect()}
    assert got == {"current": True, "candidate": False}
    _, manifest = forest_ops.load_model(spark, training.stored_model(spark, folder, validation.REFRESHED_MODEL))
    assert manifest.dates == ["0725"]
    with pytest.raises(FileNotFoundError):  # the model of the training job isn't touched
        training.stored_model(spark, folder)

    dataset(made_up_dataset(spark, days=("0725",)))
    with pytest.raises(ValueError, match="no labelled day"):
        validation.refresh_model_with_new_day(spark, folder, SMALL)
    dataset(made_up_dataset(spark, days=("0725",), classes=(4,)).unionByName(made_up_dataset(spark, days=("0726",))))
    with pytest.raises(ValueError, match="fewer than two"):
        validation.refresh_model_with_new_day(spark, folder, SMALL)


def test_smoothing_uses_predictions_of_one_recording(spark):
    rows = [("C1", "0725", t, 9, p) for t, p in enumerate([1, 1, 2, 1, 1])] + [("C2", "0725", t, 9, 2) for t in (0, 1, 4, 5)]
    rows += [("C1", "0726", t, 9, p) for t, p in ((0, 3), (1, 2))]
    scored = spark.createDataFrame(rows, "cow_id string, date_code string, ts_sec bigint, behavior bigint, predicted bigint")
    for seconds in (1, 3, 5):
        want = {}
        for cow, day, t, _, own in rows:
            near = [p for c, d, u, _, p in rows if (c, d) == (cow, day) and 2 * abs(u - t) <= seconds - 1]
            want[cow, day, t] = min(near, key=lambda p: (-near.count(p), p))
        got = validation.smoothed_predictions(scored, seconds).collect()
        assert {(r.cow_id, r.date_code, r.ts_sec): r.predicted for r in got} == want and {r.behavior for r in got} == {9}


def test_evaluations_on_unseen_recordings(spark, dataset, tmp_path):
    rows = dataset(made_up_dataset(spark, cows=3).unionByName(made_up_dataset(spark, cows=4, classes=(4,)).where("cow_id = 'C3'")))
    got = {r.cow_id: r for r in training.leave_one_cow_out_evaluation(spark, str(tmp_path), SMALL).collect()}
    assert {c: r.n_test for c, r in got.items()} == {"C0": 240, "C1": 240, "C2": 240, "C3": 240}
    assert all(r.accuracy > 0.9 for r in got.values())
    report = {r.label: r for r in training.time_split_evaluation(spark, str(tmp_path), SMALL).collect()}
    assert report["accuracy"].support == 8 * 24 and report["accuracy"].f1 > 0.9

    dataset(rows.where("cow_id IN ('C2', 'C3')"))
    alone = {r.cow_id: r.accuracy for r in training.leave_one_cow_out_evaluation(spark, str(tmp_path), SMALL).collect()}
    assert alone["C2"] is None and alone["C3"] is not None


def test_more_features_and_smoothing_are_compared(spark, sf001):
    got = validation.improved_model_evaluation(spark, sf001, SMALL).collect()
    assert {(r.feature_set, r.smoothing_seconds, r.n_features) for r in got} == {(s, w, n) for s, n in (("base", 26), ("extended", 37)) for w in (1, 3, 5)}
    sides = {r.side: r["count"] for r in training.time_based_split(spark, sf001).groupBy("side").count().collect()}
    assert {(r.n_train, r.n_test) for r in got} == {(sides["train"], sides["test"])}
    assert all(0 <= r.macro_f1 <= 1 and 0.5 < r.accuracy <= 1 for r in got)


def test_precheck_measures_each_upload(spark):
    received = "2023-07-25 05:00:10"  # 1690261210
    cells = lambda t, x, y, z: (str(t), str(x), str(y), str(z), None, None, None, received)
    first = [cells(t, 1, 0, 0) for t in (1690261200, 1690261200.5, 1690261201, 1690261206, 1690261211)]
    files = {"a b.CSV": [*first, cells("x", 1, 1, 1), cells(1690261202, "ERR", 1, 1)], "empty": [cells("", "", "", "")], "flat": [cells(1690261200, 0, 0, 0)]}
    lines = spark.createDataFrame(
        [(path, i, *row) for path, rows in files.items() for i, row in enumerate(rows, 1)],
        "file_path string, line_no bigint, timestamp string, accel_x_mps2 string, accel_y_mps2 string, accel_z_mps2 string, "
        "mag_x_uT string, mag_y_uT string, mag_z_uT string, first_received_at string",
    ).withColumn("first_received_at", F.col("first_received_at").cast("timestamp"))
    herd = clean_readings(lines.limit(0), id_col="line_no").unionByName(
        spark.createDataFrame([(0.0, 0.0, 9.0), (0.0, 0.0, 11.0)], "accel_x_mps2 double, accel_y_mps2 double, accel_z_mps2 double"), allowMissingColumns=True
    )
    reference = spark.createDataFrame(
        [(0.0, 0.0, 5.0, 1.0), (0.2, 0.0, 5.0, 2.0)], "accel_x_mps2_mean double, accel_y_mps2_mean double, accel_z_mps2_mean double, accel_mag_std double"
    )
    got = {r.file_path: r for r in upload_precheck(lines, herd, reference).collect()}
    a = got["a b.CSV"]
    assert (a.n_lines, a.bad_timestamps, a.n_valid, a.future_timestamps, a.n_seconds, a.mean_rate, a.longest_gap) == (7, 1, 5, 1, 4, 1.25, 4)
    assert a.angle_deg == pytest.approx(90) and a.max_abs_z == pytest.approx(0.9 / math.sqrt(0.02)) and a.drifted
    assert tuple(got["empty"])[1:] == (1, 1, 0, 0, 0, None, None, None, None, None)
    flat = got["flat"]
    assert (flat.longest_gap, flat.angle_deg) == (0, None) and flat.max_abs_z == pytest.approx(1.5 / math.sqrt(0.5))
    assert upload_precheck(lines, herd.limit(0), reference).where("angle_deg IS NOT NULL").isEmpty()

"""Golden cases on small hand-built rows (all rows here are made up for the tests)."""

import math

import pytest
from pyspark.sql import functions as F

from herdline.functions import parse_number, tag_for_cow
from herdline.operators import dataset as ds_ops
from herdline.operators import features as feat_ops
from herdline.operators import labels as label_ops
from herdline.operators import metrics as metric_ops
from herdline.operators import quality as quality_ops
from herdline.operators import readings as reading_ops
from herdline.operators import split as split_ops
from herdline.operators import timeline as tl_ops
from herdline.operators.field import late_beyond_watermark
from herdline.operators.catalog import recording_catalog

IMU_SCHEMA = (
    "reading_id bigint, file_path string, timestamp string, accel_x_mps2 string, accel_y_mps2 string, "
    "accel_z_mps2 string, mag_x_uT string, mag_y_uT string, mag_z_uT string"
)
LABEL_SCHEMA = "label_id bigint, file_path string, timestamp string, behavior string"
SENSOR = "main_data/immu/T01/T01_0725.csv"

SAMPLE_LINES = [
    ("1690261200.0", "1", "2", "2", "3", "4", "0"),
    ("1690261200.1", "2", "3", "6", "0", "0", "10"),
    ("1690261200.5", "4", "4", "7", "bad", "1", "1"),
    ("1690261200.9", "2", "6", "9", "9", "12", "0"),
    ("1690261201.0", "0", "3", "4", "", "", ""),
    ("1690261201.5", "abc", "1", "1", "1", "1", "1"),
    ("1690261202.0", "NaN", "1", "1", "1", "1", "1"),
    ("", "1", "1", "1", "1", "1", "1"),
    ("1690261204.0", "-1", "-2", "2", "0", "0", "1"),
    ("1690261204.0", "-1", "-2", "2", "0", "0", "1"),
]


def _imu(spark, lines=SAMPLE_LINES, path=SENSOR, start=1):
    rows = [(start + i, path, *cells) for i, cells in enumerate(lines)]
    return spark.createDataFrame(rows, IMU_SCHEMA)


def test_number_rule(spark):
    cells = ["1", "-0", "+2.5", ".5", "5.", "9.810000e+00", "1e999", "NaN", "nan", "inf", "-inf", "ERR", "--",
             "12,5", "1.#IND", "n/a", "", " 1", "1d", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string").select("c", parse_number("c").alias("v"))
    got = {r.c: r.v for r in df.collect()}
    assert got["1"] == 1.0 and got["-0"] == 0.0 and got["+2.5"] == 2.5 and got[".5"] == 0.5 and got["5."] == 5.0
    assert got["9.810000e+00"] == pytest.approx(9.81)
    for bad in ["1e999", "NaN", "nan", "inf", "-inf", "ERR", "--", "12,5", "1.#IND", "n/a", "", " 1", "1d", None]:
        assert got[bad] is None, bad


def test_tag_for_cow(spark):
    df = spark.createDataFrame([("C01",), ("C1",), ("C3",), ("C123",), ("C1007",), ("C000",)], "cow string")
    got = [r.t for r in df.select(tag_for_cow("cow").alias("t")).collect()]
    assert got == ["T01", "T01", "T03", "T123", "T1007", "T00"]


def test_per_second_features_golden(spark):
    readings = reading_ops.clean_readings(_imu(spark))
    feats = {r.ts_sec: r for r in feat_ops.second_features(readings, ["ts_sec"], include_mag=True).collect()}
    assert sorted(feats) == [1690261200, 1690261201, 1690261204]
    expected = {
        1690261200: {"accel_x_mps2": (2.25, 1.258306, 1, 4, 2), "accel_y_mps2": (3.75, 1.707825, 2, 6, 3.5),
                     "accel_z_mps2": (6, 2.943920, 2, 9, 6.5), "accel_mag": (7.5, 3.415650, 3, 11, 8),
                     "mag_mag": (10, 5, 5, 15, 10)},
        1690261201: {"accel_x_mps2": (0, 0, 0, 0, 0), "accel_y_mps2": (3, 0, 3, 3, 3),
                     "accel_z_mps2": (4, 0, 4, 4, 4), "accel_mag": (5, 0, 5, 5, 5), "mag_mag": (0, 0, 0, 0, 0)},
        1690261204: {"accel_x_mps2": (-1, 0, -1, -1, -1), "accel_y_mps2": (-2, 0, -2, -2, -2),
                     "accel_z_mps2": (2, 0, 2, 2, 2), "accel_mag": (3, 0, 3, 3, 3), "mag_mag": (1, 0, 1, 1, 1)},
    }
    counts = {1690261200: 4, 1690261201: 1, 1690261204: 2}
    for ts, signals in expected.items():
        row = feats[ts]
        assert row.samples_per_sec == counts[ts]
        for sig, stats in signals.items():
            for stat, value in zip(feat_ops.STATS, stats):
                assert row[f"{sig}_{stat}"] == pytest.approx(value, abs=1e-6), (ts, sig, stat)


def test_feature_laws(spark):
    readings = reading_ops.clean_readings(_imu(spark))
    feats = feat_ops.second_features(readings, ["ts_sec"], include_mag=True).collect()
    assert sum(r.samples_per_sec for r in feats) == readings.count()
    for r in feats:
        for sig in feat_ops.signals(True):
            assert r[f"{sig}_min"] <= r[f"{sig}_median"] <= r[f"{sig}_max"]
            assert r[f"{sig}_min"] - 1e-12 <= r[f"{sig}_mean"] <= r[f"{sig}_max"] + 1e-12


def test_adding_a_file_leaves_other_files_unchanged(spark):
    one = _imu(spark)
    other = _imu(spark, path="main_data/immu/T02/T02_0725.csv", start=100)
    keys = ["tag_id", "date_code", "ts_sec"]
    alone = feat_ops.second_features(reading_ops.clean_readings(one), keys, True)
    both = feat_ops.second_features(reading_ops.clean_readings(one.unionByName(other)), keys, True)
    assert sorted(alone.collect()) == sorted(both.where(F.col("tag_id") == "T01").collect())


def test_quarantine_explains_every_rejected_line(spark):
    imu = _imu(spark)
    q = reading_ops.quarantine_lines(imu, ["reading_id"])
    assert q.count() + reading_ops.clean_readings(imu).count() == imu.count()
    reasons = {r.reading_id: (r.reason, r.raw_value) for r in q.collect()}
    assert reasons == {6: ("bad_accel", "abc"), 7: ("bad_accel", "NaN"), 8: ("bad_timestamp", "")}


def test_labels_first_valid_line_wins(spark):
    path = "behavior_labels/individual/C01_0725.csv"
    rows = [("1690261200", "x"), ("1690261200.7", "2"), ("1690261200", "1"), ("1690261201", "7.9"),
            ("1690261202", "3"), ("", "4")]
    lines = spark.createDataFrame([(i + 1, path, *r) for i, r in enumerate(rows)], LABEL_SCHEMA)
    got = sorted((r.ts_sec, r.behavior) for r in label_ops.clean_labels(lines).collect())
    assert got == [(1690261200, 2), (1690261201, 7), (1690261202, 3)]
    bad = {r.label_id: r.reason for r in label_ops.quarantine_bad_labels(lines, label_ops.clean_labels(lines)).collect()}
    assert bad == {1: "bad_behavior", 6: "bad_timestamp"}


def test_catalogue_pairs_by_tag_and_exact_date(spark):
    labels = ["C01_0725.csv", "C02_0725.csv", "C01_0725_b.csv", "C3_0725.csv", "C123_0725.csv", "C04_0725.csv",
              "Calf_0725.csv"]
    sensors = ["T01/T01_0725.csv", "T02/T02_0725.csv", "T01/T01_0725_b.csv", "T03/T03_0725.csv",
               "T123/T123_0725.csv", "T05/T05_0725.csv"]
    lf = spark.createDataFrame([("behavior_labels/individual/" + f, 10) for f in labels], "file_path string, n_lines bigint")
    sf = spark.createDataFrame([("main_data/immu/" + f, 10) for f in sensors], "file_path string, n_lines bigint")
    got = sorted((r.cow_id, r.tag_id, r.date_code) for r in recording_catalog(sf, lf).collect())
    assert got == [("C01", "T01", "0725"), ("C01", "T01", "0725_b"), ("C02", "T02", "0725"),
                   ("C123", "T123", "0725"), ("C3", "T03", "0725")]


def test_split_quotas_and_weights(spark):
    rows = [(i, 0) for i in range(11)] + [(100 + i, 1) for i in range(7)] + [(200 + i, 7) for i in range(5)]
    ds = spark.createDataFrame(rows, "ts_sec bigint, behavior bigint").select(
        F.lit("C01").alias("cow_id"), F.lit("0725").alias("date_code"), "ts_sec", "behavior")
    quotas = split_ops.split_quotas(ds)
    got = {r.behavior: (r.n_train, r.n_test) for r in quotas.collect()}
    assert got == {0: (9, 2), 1: (5, 2), 7: (4, 1)}
    weights = {r.behavior: r.weight for r in split_ops.balanced_class_weights(quotas.select("behavior", "n_train")).collect()}
    assert weights[0] == pytest.approx(0.666667, abs=1e-6)
    assert weights[1] == pytest.approx(1.2) and weights[7] == pytest.approx(1.5)
    sides = split_ops.stratified_split(ds, quotas, 42)
    tests = {r.behavior: r.n for r in sides.where("side = 'test'").groupBy("behavior").agg(F.count("*").alias("n")).collect()}
    assert tests == {0: 2, 1: 2, 7: 1}
    again = split_ops.stratified_split(ds.repartition(5).orderBy(F.rand(7)), quotas, 42)
    assert sorted(sides.collect()) == sorted(again.collect())


def test_split_quotas_of_billions_are_exact(spark):
    counts = {0: 5_000_000_001, 1: 3_333_333_333, 2: 7}
    quotas = split_ops.quotas_of_counts(spark.createDataFrame(list(counts.items()), "behavior bigint, n_rows bigint"))
    n = sum(counts.values())
    n_train = n - math.ceil(0.2 * n)
    share = {c: divmod(n_train * m, n) for c, m in counts.items()}
    left = n_train - sum(s for s, _ in share.values())
    more = sorted(share, key=lambda c: (-share[c][1], c))[:left]
    assert {r.behavior: r.n_train for r in quotas.collect()} == {c: share[c][0] + (c in more) for c in counts}


def test_two_label_files_of_one_recording_do_not_double_its_readings(spark):
    readings = spark.createDataFrame([("s.csv", "0725", 5, 1.0)] * 3, "file_path string, date_code string, ts_sec bigint, x double")
    catalog = spark.createDataFrame(
        [("s.csv", "C01", "0725", "C01_0725.csv"), ("s.csv", "C01", "0725", "c01_0725.csv"), ("s.csv", "C1", "0725", "C1_0725.csv")],
        "sensor_file string, cow_id string, date_code string, label_file string",
    )
    rows = ds_ops.readings_by_recording(readings, catalog).groupBy("cow_id").count().collect()
    assert {r.cow_id: r["count"] for r in rows} == {"C01": 3, "C1": 3}


def test_watermark_lateness_equals_one_global_window(spark):
    n = 40_000
    # Made-up uploads: three files, arrival in shuffled minutes, many lines for each.
    dedup = spark.range(n).select(
        F.concat(F.lit("f"), F.col("id") % 3).alias("file_path"), F.col("id").alias("line_no"),
        F.timestamp_seconds(F.floor(F.pmod(F.xxhash64("id"), F.lit(40_000)) / 600) * 600).alias("first_received_at"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(40_000)).cast("string").alias("timestamp"),
    )
    got = {(r.file_path, r.line_no, r.watermark_sec) for r in late_beyond_watermark(dedup, 3600, block_lines=500).collect()}
    want, top = set(), None
    for r in sorted(dedup.collect(), key=lambda r: (r.first_received_at, r.file_path, r.line_no)):
        if top is not None and int(r.timestamp) < top - 3600:
            want.add((r.file_path, r.line_no, top - 3600))
        top = max(top or 0, int(r.timestamp))
    assert got == want and want


def test_dead_collar_has_no_orientation(spark):
    rows = [("dead", "T1", "0725", 0.0, 0.0, 0.0), ("live", "T2", "0725", 0.0, 0.0, 9.8)]
    readings = spark.createDataFrame(rows, "file_path string, tag_id string, date_code string, accel_x_mps2 double, accel_y_mps2 double, accel_z_mps2 double")
    got = {r.tag_id: (r.gz, r.angle_deg) for r in quality_ops.collar_orientation(readings).collect()}
    assert got["T1"] == (None, None) and got["T2"] == (1.0, 0.0)


def test_number_cell_with_line_break_is_missing(spark):
    cells = spark.createDataFrame([("12",), ("12\n",), ("12\r\n",)], "cell string")
    assert [r.v for r in cells.select(parse_number("cell").alias("v")).collect()] == [12.0, None, None]


def test_trainability_guards(spark):
    one_class = spark.createDataFrame([(0, 5)], "behavior bigint, n_rows bigint")
    with pytest.raises(ValueError):
        split_ops.check_trainable(one_class)
    single_row = spark.createDataFrame([(0, 5), (1, 1)], "behavior bigint, n_rows bigint")
    with pytest.raises(ValueError):
        split_ops.check_trainable(single_row)


def test_metrics_golden(spark):
    pairs = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 7), (4, 0), (4, 1)]
    df = spark.createDataFrame(pairs, "truth bigint, predicted bigint")
    counts = metric_ops.confusion_counts(df)
    report = {r.label: r for r in metric_ops.classification_report(counts).collect()}
    expect = {"0": (0.75, 0.75, 0.75, 4), "1": (0.333333, 0.5, 0.4, 2), "4": (0, 0, 0, 2), "7": (0, 0, 0, 0),
              "macro avg": (0.270833, 0.3125, 0.2875, 8), "weighted avg": (0.458333, 0.5, 0.475, 8),
              "accuracy": (0.5, 0.5, 0.5, 8)}
    assert set(report) == set(expect)
    for label, (p, r, f1, s) in expect.items():
        row = report[label]
        assert (row.precision, row.recall, row.f1) == pytest.approx((p, r, f1), abs=1e-6)
        assert row.support == s
    grid = {(r.truth, r.predicted): r.n for r in metric_ops.confusion_matrix(counts).collect()}
    classes = [0, 1, 4, 7]
    assert [[grid[(t, p)] for p in classes] for t in classes] == [[3, 1, 0, 0], [0, 1, 0, 1], [1, 1, 0, 0], [0, 0, 0, 0]]


def test_bouts_smoothing_transitions(spark):
    seq = [(1, 0), (2, 0), (3, 1), (4, 0), (5, 0), (7, 0), (8, 2), (9, 2), (10, 2)]
    tl = spark.createDataFrame([("C01", "0725", t, b) for t, b in seq],
                               "cow_id string, date_code string, ts_sec bigint, behavior bigint")
    rec = ["cow_id", "date_code"]
    bouts = sorted((r.bout_start, r.bout_end, r.behavior, r.n_seconds) for r in tl_ops.bouts(tl, rec, "behavior").collect())
    assert bouts == [(1, 2, 0, 2), (3, 3, 1, 1), (4, 5, 0, 2), (7, 7, 0, 1), (8, 10, 2, 3)]
    smooth = {r.ts_sec: r.smoothed_behavior for r in tl_ops.majority_smoothing(tl, rec, "behavior", "smoothed_behavior").collect()}
    # window of t=3 is seconds 1..5: four 0s and one 1; t=8 is 7..10 with 0,2,2,2; t=7 is 5..9 with 0,0,2,2 (tie to 0)
    assert smooth[3] == 0 and smooth[8] == 2 and smooth[7] == 0
    trans = {(r.from_behavior, r.to_behavior): r.n for r in tl_ops.transition_counts(tl, rec).collect()}
    assert trans == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (0, 2): 1, (2, 2): 2}


def test_bouts_cross_block_edges(spark):
    # One long run crossing several one-hour blocks, then a short one.
    seq = [(t, 3) for t in range(3590, 11000)] + [(11000, 4)]
    tl = spark.createDataFrame([("C01", "0725", t, b) for t, b in seq],
                               "cow_id string, date_code string, ts_sec bigint, behavior bigint")
    got = sorted(tuple(r) for r in tl_ops.bouts(tl, ["cow_id", "date_code"], "behavior")
                 .select("bout_start", "bout_end", "behavior", "n_seconds").collect())
    assert got == [(3590, 10999, 3, 7410), (11000, 11000, 4, 1)]


def test_bout_duration_profile_matches_brute_force(spark):
    # Odd cases: a class with one bout, even and odd bout counts, repeated lengths,
    # and a null class, which forms its own group.
    bouts = [(0, 2), (0, 2), (0, 5), (0, 9), (1, 7), (2, 1), (2, 4), (2, 4), (None, 3), (None, 6)]
    df = spark.createDataFrame(bouts, "behavior bigint, n_seconds bigint")
    got = {r.behavior: tuple(r)[1:] for r in tl_ops.bout_duration_profile(df).collect()}
    expected = {}
    for cls in {c for c, _ in bouts}:
        lengths = sorted(n for c, n in bouts if c == cls)
        mid = len(lengths) // 2
        median = lengths[mid] if len(lengths) % 2 else (lengths[mid - 1] + lengths[mid]) / 2
        expected[cls] = (len(lengths), sum(lengths), lengths[0], sum(lengths) / len(lengths), median, lengths[-1])
    assert got.keys() == expected.keys()
    for cls, row in expected.items():
        assert got[cls] == pytest.approx(row), cls


def test_class_names_unknown(spark):
    tl = spark.createDataFrame([(0,), (1,), (7,)], "pred_behavior bigint")
    names = spark.createDataFrame([(0, "rest"), (7, "3")], "class_id bigint, class_name string")
    got = {r.pred_behavior: r.name for r in tl_ops.name_classes(tl, names, "pred_behavior", "name").collect()}
    assert got == {0: "rest", 1: "unknown", 7: "3"}


def _best_shift_brute_force(labels, sensors, k):
    curve = {s: sum(1 for t in labels if t + s in sensors) for s in range(-k, k + 1)}
    best = max(curve, key=lambda s: (curve[s], -abs(s), -s))
    return curve[0], (best if curve[best] > 0 else None), curve[best]


def test_recording_alignment_offset_matches_brute_force(spark):
    from herdline.operators import alignment as align_ops

    k = 20
    # Odd cases: fragmented runs on both sides, a label file 7 s late, a tie
    # between +3 and -3 (goes to -3), a best shift exactly at the range edge,
    # a shift beyond the range, and recordings missing one side entirely.
    cases = {
        ("C01", "0725"): ([*range(100, 130), *range(140, 145), 150, 152, 154], [*range(107, 137), *range(147, 150), 157, 161]),
        ("C02", "0725"): ([10, 11], [7, 8, 13, 14]),
        ("C03", "0725"): (list(range(500, 510)), list(range(520, 530))),
        ("C04", "0725"): (list(range(0, 5)), list(range(100, 105))),
        ("C05", "0725"): ([1, 2, 3], []),
        ("C06", "0725"): ([], [1, 2, 3]),
        ("C07", "0725"): ([*range(0, 3600, 2)], [*range(3590, 7300)]),
    }
    lab = [(c, d, t) for (c, d), (ls, _) in cases.items() for t in ls]
    sen = [(c, d, t) for (c, d), (_, ss) in cases.items() for t in ss]
    schema = "cow_id string, date_code string, ts_sec bigint"
    recs = spark.createDataFrame(list(cases), "cow_id string, date_code string")
    got = align_ops.recording_alignment_offset(
        spark.createDataFrame(sen, schema), spark.createDataFrame(lab, schema), recs, max_shift=k, bucket_width=50
    ).collect()
    assert len(got) == len(cases)
    for row in got:
        ls, ss = cases[(row.cow_id, row.date_code)]
        unshifted, best, at_best = _best_shift_brute_force(ls, set(ss), k)
        assert (row.label_seconds, row.sensor_seconds) == (len(ls), len(ss))
        assert (row.joined_seconds_unshifted, row.best_shift_sec, row.joined_seconds_at_best) == (unshifted, best, at_best), row
        assert row.gain_seconds == at_best - unshifted
    by_key = {(r.cow_id, r.date_code): r for r in got}
    assert by_key[("C01", "0725")].best_shift_sec == 7
    assert by_key[("C02", "0725")].best_shift_sec == -3
    assert by_key[("C03", "0725")].best_shift_sec == 20
    assert by_key[("C04", "0725")].best_shift_sec is None


def _activity_brute_force(rows, min_hour_seconds, min_peers, z_threshold):
    import math
    from collections import Counter, defaultdict

    per_hour = defaultdict(Counter)
    for f, t, c in rows:
        per_hour[(f, t - t % 3600)][c] += 1
    by_hod = defaultdict(list)
    for (f, h), v in per_hour.items():
        by_hod[(h % 86400) // 3600].append(((f, h), v))
    out = {}
    for hod, hours in by_hod.items():
        classes = set().union(*(v.keys() for _, v in hours))
        for c in classes:
            shares = [v[c] / sum(v.values()) for _, v in hours]
            norm = [s for s, (_, v) in zip(shares, hours) if sum(v.values()) >= min_hour_seconds]
            mean = sum(norm) / len(norm) if norm else None
            var = sum((s - mean) ** 2 for s in norm) / len(norm) if norm else 0
            std = math.sqrt(var) if var >= 1e-12 else 0.0
            for ((f, h), v), s in zip(hours, shares):
                z = (s - mean) / std if std > 0 else None
                enough = sum(v.values()) >= min_hour_seconds
                alert = enough and len(norm) >= min_peers and z is not None and abs(z) >= z_threshold
                out[(f, h, c)] = (v[c], sum(v.values()), s, mean, std, len(norm), z, alert)
    return out


def test_duplicates_share_all_their_text(spark):
    cells = ("1", "2", "3")
    lines = [
        (1, SENSOR, "5", *cells, None, "7", None), (2, SENSOR, "5", *cells, "7", None, None), (3, SENSOR, "5", *cells, None, "7", None),
        (4, SENSOR, "5.0", *cells, None, "7", None), (5, SENSOR + "x", "5", *cells, None, "7", None), (6, SENSOR, "5", *cells, None, "7", None),
    ]
    found = reading_ops.duplicate_readings(spark.createDataFrame(lines, IMU_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [(1, SENSOR, "5", 3)]
    # Only lines that share a hash are grouped by their text.
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()

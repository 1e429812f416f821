"""Approximate jobs checked against exact values computed from the same rows."""

import math

import pytest
from pyspark.sql import functions as F

from herdline.plans import common, reports


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.tag_id, r.date_code): r for r in reports.approx_accel_quantiles(spark, data_dir).collect()}
    values = (
        common.readings(spark, data_dir)
        .groupBy("tag_id", "date_code")
        .agg(F.sort_array(F.collect_list("accel_mag")).alias("v"))
        .collect()
    )
    assert len(values) == len(got)
    for row in values:
        v = row.v
        n = len(v)
        est = got[(row.tag_id, row.date_code)]
        assert est.n_valid == n
        for q, value in ((0.1, est.p10), (0.5, est.p50), (0.9, est.p90)):
            lo = v[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = v[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= value <= hi


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_seconds_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = (
        common.readings(spark, data_dir)
        .groupBy("tag_id")
        .agg(F.count_distinct("date_code", "ts_sec").alias("n"), F.count_distinct("date_code").alias("files"))
        .collect()
    )
    got = {r.tag_id: r for r in reports.approx_distinct_seconds(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for row in exact:
        est = got[row.tag_id]
        assert est.n_files == row.files
        if row.n < 1000:
            assert est.approx_seconds == row.n
        else:
            assert abs(est.approx_seconds - row.n) <= 0.02 * row.n

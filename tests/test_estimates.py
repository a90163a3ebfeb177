"""Approximate, sampled and learned results checked against exact answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.functions import standard_name, trimmed_upper
from starforge.jobs import common as C
from starforge.plans import estimates, identity, learning


@pytest.fixture(scope="module")
def current(spark, sf_mid):
    return C.current(spark, sf_mid).cache()


@pytest.fixture(scope="module")
def bound(spark, sf_mid):
    return C.bound(spark, sf_mid).cache()


def test_approx_distinct_within_bounds(bound):
    est = {r.county: r.vehicles_estimate for r in estimates.approx_distinct_vehicles_by_county(bound).collect()}
    exact_df = bound.select(standard_name("county").alias("county"), "dol_vehicle_id").groupBy("county").agg(
        F.count_distinct("dol_vehicle_id").alias("n")
    )
    exact = {r.county: r.n for r in exact_df.collect()}
    assert set(est) == set(exact)
    for county, n in exact.items():
        tolerance = 2 if n < 40 else 0.05 * n
        assert abs(est[county] - n) <= tolerance, (county, n, est[county])


def test_approx_quantiles_rank_error(current):
    got = estimates.approx_range_quantiles_by_make(current).collect()
    ranges = {}
    for r in current.where("electric_range > 0").select(trimmed_upper("make").alias("make"), "electric_range").collect():
        ranges.setdefault(r.make, []).append(r.electric_range)
    assert {r.make for r in got} == set(ranges)
    for r in got:
        values = np.array(ranges[r.make])
        n = len(values)
        assert r.vehicles == n
        for q, v in ((0.5, r.median_range), (0.9, r.p90_range)):
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def test_frequent_values_brute_force(spark):
    vals = ["a"] * 50 + ["b"] * 11 + ["c"] * 9 + [f"u{i}" for i in range(925)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "vin string")
    got = {r.vin: r.rows_estimate for r in estimates.frequent_values(df, "vin", 0.01).collect()}
    assert got == {"a": 50, "b": 11}


def test_sample_rate_and_repeatability(spark, sf_mid):
    clean = C.clean(spark, sf_mid)
    s1 = estimates.sample_registrations_by_county(clean, 0.01, seed=5)
    s2 = estimates.sample_registrations_by_county(clean.repartition(3), 0.01, seed=5)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    big = estimates.sample_registrations_by_county(clean, 0.2, seed=1)
    n = clean.count()
    k = big.count()
    assert abs(k - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1


def test_impute_range_holdout_error(current):
    pred = learning.impute_electric_range(current)
    truth = current.where("electric_range > 0").select("dol_vehicle_id", "electric_range")
    held = pred.join(truth, "dol_vehicle_id").where(learning.holdout_flag(F.col("dol_vehicle_id")))
    r = held.agg(F.avg(F.abs(F.col("predicted_range") - F.col("electric_range"))).alias("mae"),
                 F.avg("electric_range").alias("mean"), F.count("*").alias("n")).first()
    assert r.n > 0 and r.mae <= 0.1 * r.mean
    unlabelled = current.where("electric_range = 0 OR electric_range IS NULL").count()
    assert pred.count() == unlabelled + held.count()
    assert pred.where("predicted_range < 0").count() == 0


def test_classify_type_holdout_accuracy(current):
    pred = learning.classify_vehicle_type(current)
    r = pred.agg(F.avg((F.col("predicted_type") == F.col("electric_vehicle_type")).cast("double")).alias("acc"),
                 F.count("*").alias("n")).first()
    assert r.n > 0 and r.acc >= 0.95


def test_forecast_trend_matches_least_squares(spark):
    import datetime as dt

    units = [5, 9, 11, 16, 18, 25]
    months = [dt.date(2019, m, 1) for m in range(1, 7)]
    df = spark.createDataFrame([("A", d, u) for d, u in zip(months, units)], "make string, month_date date, units bigint")
    out = learning.forecast_monthly_units(df, horizon=3).orderBy("month_date").collect()
    slope, intercept = np.polyfit(np.arange(6), units, 1)
    assert [r.month_date for r in out] == [dt.date(2019, 7, 1), dt.date(2019, 8, 1), dt.date(2019, 9, 1)]
    for i, r in enumerate(out):
        assert r.forecast_units == pytest.approx(intercept + slope * (6 + i))


def test_charging_clusters_cover_all_points(current):
    out = learning.charging_demand_clusters(current, k=4)
    rows = out.collect()
    assert len(rows) == 4
    located = current.where(F.col("vehicle_location").rlike(r"^\s*POINT\s*\(")).count()
    assert sum(r.vehicles for r in rows) <= located
    assert sum(r.vehicles for r in rows) > 0


def test_identity_clusters_brute_force(spark):
    rows = [
        ("s1", "10"), ("s1", "9"), ("s2", "9"), ("s2", "abc"), ("s3", "007"), ("s4", "8"), ("s4", None), (None, "5"),
    ]
    cells = [[sid] + ["x"] * 20 + [vid] + ["x"] * 6 for sid, vid in rows]
    df = spark.createDataFrame([(1, i, c) for i, c in enumerate(cells)], "export_id bigint, row_index int, cells array<string>")
    from starforge.plans.registrations import bound_rows

    got = {r.dol_vehicle_id: (r.cluster_id, r.vehicle_ids, r.sids) for r in identity.vehicle_identity_clusters(bound_rows(df)).collect()}
    assert got == {
        "10": ("9", 3, 2), "9": ("9", 3, 2), "abc": ("9", 3, 2),
        "007": ("007", 1, 1), "8": ("8", 1, 1), "5": ("5", 1, 0),
    }

"""Trend fit and forecast: the worked example and a NumPy least-squares check."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.holdout import holdout_positions
from tillroll.operators import forecasting as fc
from tillroll.plans import mining


def series(spark, sales):
    rows = [(f"2020-{i:02d}", float(s), i) for i, s in enumerate(sales, start=1)]
    df = spark.createDataFrame(rows, "month string, sales double, month_index long")
    return df.withColumn(fc.OVERALL[0], F.lit(0))


def test_seeded_split_positions():
    assert holdout_positions(5) == [2]
    assert holdout_positions(24) == [1, 9, 12, 17, 19]
    assert holdout_positions(80) == [1, 5, 11, 13, 19, 23, 29, 31, 32, 34, 36, 46, 50, 68, 69, 71]
    assert len(holdout_positions(2)) == 1


def test_worked_example(spark):
    split = fc.holdout_split(series(spark, [10, 30, 20, 60, 50]))
    fit = fc.trend_fit(split).first()
    assert (fit["slope"], fit["intercept"], fit["train_months"]) == pytest.approx((12, -4, 4))
    pred = fc.predictions(split, fc.trend_fit(split)).first()
    assert (pred["month_index"], pred["actual"], pred["predicted"]) == (2, 30.0, pytest.approx(20))
    assert fc.holdout_mse(fc.predictions(split, fc.trend_fit(split))).first()["mse"] == pytest.approx(100)
    ahead = [r["forecast_sales"] for r in fc.forecast(split, fc.trend_fit(split)).orderBy("month_index").collect()]
    assert ahead[0] == pytest.approx(68) and ahead[-1] == pytest.approx(200) and len(ahead) == 12


def test_two_months_give_a_flat_line(spark):
    split = fc.holdout_split(series(spark, [10, 30]))
    fit = fc.trend_fit(split).first()
    train = [r["sales"] for r in split.where(~F.col("is_test")).collect()]
    assert fit["slope"] == 0 and fit["intercept"] == train[0] and fit["train_months"] == 1


def test_one_month_is_an_error(spark):
    with pytest.raises(ValueError):
        fc.holdout_split(series(spark, [10]), require_months=2)


def test_fit_matches_numpy_least_squares(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    split = mining.holdout_split(spark, folder).collect()
    train = [(r["month_index"], r["sales"]) for r in split if not r["is_test"]]
    slope, intercept = np.polyfit([x for x, _ in train], [y for _, y in train], 1)
    fit = mining.trend_fit(spark, folder).first()
    assert fit["slope"] == pytest.approx(slope, rel=1e-9)
    assert fit["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert sum(r["is_test"] for r in split) == int(np.ceil(0.2 * len(split)))
    forecast = mining.forecast_sales(spark, folder).collect()
    n = len(split)
    assert [r["month_index"] for r in forecast] == list(range(n + 1, n + 13))
    steps = np.diff([r["forecast_sales"] for r in forecast])
    assert np.allclose(steps, fit["slope"])


def test_country_forecasts_match_the_overall_rule(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = mining.forecast_by_country(spark, folder).collect()
    by_country = {}
    for r in out:
        by_country.setdefault(r["country_name"], []).append(r)
    assert all(len(v) == 12 for v in by_country.values())

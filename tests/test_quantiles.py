"""Exact percentiles by rank selection against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import quantiles

P = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]


def check(spark, groups):
    rows = [(m, float(v)) for m, values in groups.items() for v in values]
    frame = spark.createDataFrame(rows, "measure string, value double").withColumn("n", F.lit(1))
    found = quantiles.exact_percentiles(frame, P)
    assert set(found) == {m for m, values in groups.items() if len(values)}
    for m, percentiles in found.items():
        np.testing.assert_allclose(percentiles, np.quantile(groups[m], P), rtol=1e-12, atol=1e-12)


def test_ties_negatives_extremes_and_single_values(spark):
    rng = np.random.default_rng(3)
    check(spark, {"few": [5.0], "two": [1.0, 2.0], "none": [], "same": [7.5] * 100,
                  "skewed": np.concatenate([np.ones(500), rng.integers(-30, 90_000, 300)]),
                  "tiny": [1e-9, 2e-9, 3e-9, 0.0], "wide": [-1e300, -1.0, 0.0, 1.0, 1e300]})


@pytest.mark.parametrize("slices", [2, 1024])
def test_many_distinct_values(spark, monkeypatch, slices):
    monkeypatch.setattr(quantiles, "SLICES", slices)
    monkeypatch.setattr(quantiles, "SLICES_PER_DOUBLING", 1)
    rng = np.random.default_rng(4)
    check(spark, {"normal": rng.normal(size=3000), "prices": rng.lognormal(3, 1, 3000).round(3)})


def test_weights_count_as_repeats(spark):
    frame = spark.createDataFrame([("m", 1.0, 3), ("m", 10.0, 1)], "measure string, value double, n long")
    assert quantiles.exact_percentiles(frame, [0.5, 1.0]) == {"m": [1.0, 10.0]}

"""Column helpers and the opt-in cached sales view."""

import os

import pytest

from tillroll.functions.frames import feature_projection, lower_case_columns, rename_by_position
from tillroll.operators.reporting import SalesFilter, filter_sales, headline_figures
from tillroll.operators.star import cached_sales_view, sales_star_join
from tillroll.sources.tables import read_star


def test_column_names(spark):
    df = spark.createDataFrame([(1, 2.5)], "CustomerID long, TotalSpend double")
    assert lower_case_columns(df).columns == ["customerid", "totalspend"]
    assert rename_by_position(df, ["a", "b"]).columns == ["a", "b"]
    with pytest.raises(ValueError):
        rename_by_position(df, ["a"])
    projected = feature_projection(df, ["CustomerID"], keep=["TotalSpend"])
    assert projected.dtypes == [("TotalSpend", "double"), ("CustomerID", "double")]


def test_cached_view_answers_like_the_join(spark, data_dir):
    star = read_star(spark, os.path.join(data_dir, "sf0.01"))
    cached = cached_sales_view(star, "2024-01-01", "2024-06-30")
    try:
        for country in ("France", "Germany", None):
            f = SalesFilter("2024-01-01", "2024-06-30", country)
            got = headline_figures(filter_sales(cached, f)).first()
            expected = headline_figures(filter_sales(sales_star_join(star), f)).first()
            assert got == expected
    finally:
        cached.unpersist()

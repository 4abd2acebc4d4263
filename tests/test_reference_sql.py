"""Every job with reference SQL gives the same rows as DuckDB on that SQL."""

import os

import pytest

from tillroll.plans import dashboard, insights, loading, mining, raw
from tillroll.plans.reference import reference_names, reference_sql

from .compare import duck, duck_rows, normalise, same_multiset, spark_rows

JOBS = {}
for module in (loading, dashboard, mining, raw, insights):
    for name in reference_names():
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            JOBS[name] = fn

ORDERED = {"daily_sales_ordered", "top_products", "raw_lines_top_products", "month_index",
           "monthly_sales", "country_options", "product_options", "sales_by_country"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    """The regular tables, and the small copy with nulls, repeats and repeated keys."""
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_every_reference_has_a_job():
    assert sorted(JOBS) == reference_names()


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference(spark, folder, con, name):
    df = JOBS[name](spark, folder)
    cols, expected = duck_rows(con, reference_sql(name))
    assert df.columns == cols
    got = spark_rows(df)
    ok, diff = same_multiset(got, expected)
    assert ok, diff
    if name in ORDERED:
        assert normalise(got) == normalise(expected)

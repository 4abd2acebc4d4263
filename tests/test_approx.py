"""Approximate reports stay within their stated error of the exact answers."""

import bisect
import os

import pytest

from tillroll.operators import approx, reporting
from tillroll.operators.reporting import SalesFilter
from tillroll.plans import loading
from tillroll.sources.tables import read_star


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def view(request, spark, data_dir):
    star = read_star(spark, os.path.join(data_dir, request.param))
    return reporting.filtered_sales(star, SalesFilter())


def test_distinct_counts_within_five_percent(view):
    exact = reporting.headline_figures(view).first()
    assert abs(approx.approx_customer_count(view).first()[0] - exact["customers"]) <= 0.05 * exact["customers"]
    assert abs(approx.approx_product_count(view).first()[0] - exact["products"]) <= 0.05 * exact["products"]
    exact_months = {r["month"]: r["customers"] for r in reporting.kpis_by_month(view).collect()}
    approx_months = {r["month"]: r["customers"] for r in approx.approx_monthly_customers(view).collect()}
    assert set(exact_months) == set(approx_months)
    assert all(abs(approx_months[m] - c) <= 0.05 * c for m, c in exact_months.items())


def test_empty_view_counts_zero(view):
    empty = reporting.filter_product(view, "no such product")
    assert approx.approx_customer_count(empty).first()[0] == 0
    assert approx.approx_product_count(empty).first()[0] == 0
    assert approx.approx_price_quantiles(empty).count() == 0


@pytest.mark.parametrize("capacity", [approx.SUMMARY_CAPACITY, 20])
def test_top_products_estimates(view, capacity):
    units = {r["description"]: r["quantity"] for r in reporting.units_by_product(view).collect()}
    quantities = [r[0] for r in view.where("description IS NOT NULL").select("quantity").collect()]
    positive_total = sum(q for q in quantities if q is not None and q > 0)
    allowed = max(0.001 * positive_total, positive_total / (capacity + 1)) \
        if capacity < approx.SUMMARY_CAPACITY else 0.001 * positive_total
    got = approx.approx_top_products(view, capacity=capacity).collect()
    assert len(got) <= 10 and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["quantity"] - units[r["description"]]) <= allowed
    if capacity == approx.SUMMARY_CAPACITY:
        tenth = sorted(units.values(), reverse=True)[min(9, len(units) - 1)]
        names = {r["description"] for r in got}
        assert all(d in names for d, q in units.items() if q > tenth + 0.002 * positive_total)


def test_price_quantile_ranks(view):
    values = sorted(r[0] for r in view.select("total_price").collect() if r[0] is not None)
    n = len(values)
    for r in approx.approx_price_quantiles(view).collect():
        lo = bisect.bisect_left(values, r["value"])
        hi = bisect.bisect_right(values, r["value"])
        target = r["p"] * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_outlier_bounds_ranks(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    rows = loading._trim_input(spark, folder).select("Quantity", "UnitPrice").collect()
    bounds = {r["measure"]: r for r in loading.approx_outlier_bounds(spark, folder).collect()}
    for measure in ("Quantity", "UnitPrice"):
        values = sorted(float(r[measure]) for r in rows if r[measure] is not None)
        n = len(values)
        for p, v in ((0.01, bounds[measure]["lower"]), (0.99, bounds[measure]["upper"])):
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo - 0.001 * n <= p * n <= hi + 0.001 * n
        assert bounds[measure]["lower"] <= bounds[measure]["upper"]


def test_returns_in_another_partition_are_subtracted(spark):
    rows = [("mug", 5000)] * 3 + [("mug", -4500)] * 3 + [(f"item {i}", 600) for i in range(12)] + [("gone", -10), (None, 9)]
    view = spark.createDataFrame(rows, "description string, quantity long").repartition(len(rows))
    top = approx.approx_top_products(view, n=2).collect()
    assert [tuple(r) for r in top] == [(1, "mug", 1500), (2, "item 0", 600)]

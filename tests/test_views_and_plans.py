"""Materialised view laws, and plan checks: pushdown, pruning, no Python in SQL jobs."""

import contextlib
import io
import os

import pytest

from tillroll.operators import reporting
from tillroll.operators.reporting import SalesFilter
from tillroll.operators.star import sales_star_join
from tillroll.plans import dashboard, exports, loading, mining
from tillroll.session import run_folder
from tillroll.sources.tables import read_star


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_materialised_view_reads_back_and_filters_like_the_join(spark, folder):
    target = run_folder(spark, "test_view")
    view = sales_star_join(read_star(spark, folder))
    exports.materialize_sales_view(view, target)
    back = exports.read_sales_view(spark, target)
    assert back.columns == view.columns
    assert back.exceptAll(view).count() == 0 and view.exceptAll(back).count() == 0
    ranged = exports.read_sales_view(spark, target, "2024-02-10", "2024-04-20")
    expected = reporting.filter_date_range(view, "2024-02-10", "2024-04-20")
    assert ranged.exceptAll(expected).count() == 0 and expected.exceptAll(ranged).count() == 0
    text = plan_text(ranged)
    assert "PartitionFilters:" in text and "year" in text.split("PartitionFilters:")[1].split("\n")[0]


def test_reload_replaces_the_view(spark, folder):
    target = run_folder(spark, "test_view_reload")
    view = sales_star_join(read_star(spark, folder))
    first = exports.materialize_sales_view(view.limit(10), target)
    second = exports.materialize_sales_view(view, target)
    assert first != second
    assert exports.read_sales_view(spark, target).count() == view.count()


def test_dates_reach_the_fact_scan(spark, folder):
    df = dashboard.top_products(spark, folder, SalesFilter("2024-03-01", "2024-05-31", "France"))
    text = plan_text(df)
    assert "GreaterThanOrEqual(time_key,20240301)" in text
    assert "EqualTo(country_name,France)" in text
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", [dashboard.sales_dashboard, dashboard.kpis_by_country,
                                 dashboard.top_products_by_month, dashboard.country_share_by_month,
                                 mining.customer_rfm, mining.monthly_rollup,
                                 loading.dimension_conflicts, loading.build_customer_dim])
def test_sql_jobs_stay_in_the_jvm(spark, folder, job):
    text = plan_text(job(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan_text(dashboard.kpi_total_sales(spark, folder))
    assert "ReadSchema: struct<time_key:int,customer_id:bigint,product_id:string," \
           "total_price:decimal(18,3)>" in text
    assert "sales_id" not in text.split("ReadSchema")[1].split("\n")[0]

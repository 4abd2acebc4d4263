"""Property tests on small generated tables (laws that must hold for any input)."""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll import schemas
from tillroll.functions.holdout import holdout_positions
from tillroll.operators import cleaning, dimensions, reporting
from tillroll.operators.star import sales_star_join

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

# Generated (made-up) raw lines: small domains so keys repeat and collide.
line = st.tuples(
    st.sampled_from(["1", "2", "C3", "4"]),
    st.sampled_from(["A", "B", "C", "90001"]),
    st.one_of(st.none(), st.sampled_from(["mug", "Mug", " mug", "lamp", "Crème"])),
    st.one_of(st.none(), st.integers(-5, 60)),
    st.one_of(st.none(), st.datetimes(dt.datetime(2023, 12, 1), dt.datetime(2024, 3, 31))
              .map(lambda d: d.replace(second=0, microsecond=0))),
    st.one_of(st.none(), st.decimals(Decimal("0"), Decimal("50"), places=3)),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.sampled_from(["UK", "FR", "Germany", "Germany "])),
)


def raw_frame(spark, rows):
    stamped = [r + ("f.xlsx", dt.datetime(2024, 4, 1)) for r in rows]
    return spark.createDataFrame(stamped, schemas.RAW_LINES)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40))
def test_star_load_keeps_rows_and_revenue(spark, rows):
    cleaned, _ = cleaning.clean_lines(raw_frame(spark, rows))
    from pyspark.sql import functions as F
    ids = cleaned.withColumn("line_id", F.monotonically_increasing_id().cast("string"))
    star = dimensions.build_star(ids, "line_id")
    assert star.sales_fact.count() == cleaned.count()
    fact_total = star.sales_fact.agg(F.sum("total_price")).first()[0]
    clean_total = cleaned.agg(F.sum("TotalPrice")).first()[0]
    assert fact_total == clean_total
    for name, key in dimensions.DIMENSION_KEYS.items():
        dim = getattr(star, name)
        assert dim.count() == dim.select(key).distinct().count()


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40))
def test_report_totals_agree(spark, rows):
    cleaned, _ = cleaning.clean_lines(raw_frame(spark, rows))
    from pyspark.sql import functions as F
    star = dimensions.build_star(
        cleaned.withColumn("line_id", F.monotonically_increasing_id().cast("string")), "line_id")
    view = sales_star_join(star)
    total = reporting.headline_figures(view).first()["total_sales"]
    by_country = sum(r["total_price"] for r in reporting.sales_by_country(view).collect())
    by_month = sum(r["total_price"] for r in reporting.monthly_sales(view).collect())
    assert total == by_country == by_month
    shares = [r["share"] for r in reporting.country_share(view).collect()]
    if total != 0:
        assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)
    else:
        assert all(s is None for s in shares)


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 400))
def test_holdout_partitions_the_months(n):
    test = holdout_positions(n)
    assert len(test) == math.ceil(0.2 * n) == len(set(test))
    assert all(1 <= p <= n for p in test)

"""Hand-worked cleaning, dashboard and RFM values on eleven made-up lines."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import schemas
from tillroll.operators import cleaning, dimensions
from tillroll.operators.star import sales_star_join, sales_time_join


def ts(text):
    return dt.datetime.fromisoformat(text)


# Made-up invoice lines: each one exercises one cleaning rule.
LINES = [
    ("1001", "A", "mug", 1, ts("2020-01-05 08:30"), Decimal("2"), 1, "UK"),
    ("1001", "B", None, 2, ts("2020-01-05 08:30"), Decimal("2"), 1, "UK"),
    ("1002", "A", "mug", 2, ts("2020-01-31 23:59"), Decimal("2"), 2, "FR"),
    ("1003", "C", "lamp", 3, ts("2020-03-01 10:00"), Decimal("5"), 2, "FR"),
    ("1003", "C", "lamp", 3, ts("2020-03-01 10:00"), Decimal("5"), 2, "FR"),
    ("1004", "D", "rug", 3, ts("2020-03-02 09:00"), Decimal("90"), 3, "DE"),
    ("1005", "A", "mug", 4, ts("2020-04-10 09:00"), None, 3, "DE"),
    ("1006", "A", "mug", 500, ts("2020-04-11 09:00"), Decimal("2"), 3, "DE"),
    ("1007", "A", "mug", 7, ts("2020-04-12 09:00"), Decimal("2"), None, "DE"),
    ("1008", "A", "mug", -2, ts("2020-04-13 09:00"), Decimal("2"), 1, "UK"),
    ("1009", "A", "mug", 0, ts("2020-04-14 09:00"), Decimal("2"), 1, "UK"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r + ("f.xlsx", ts("2020-05-01 00:00")) for r in LINES]
    return spark.createDataFrame(rows, schemas.RAW_LINES)


@pytest.fixture(scope="module")
def cleaned(raw):
    lines, bounds = cleaning.clean_lines(raw)
    return lines, bounds


def test_bounds_are_interpolated_on_the_rows_left_by_the_row_rules(cleaned):
    _, bounds = cleaned
    assert bounds.values["Quantity"] == pytest.approx((1.07, 465.28))
    assert bounds.values["UnitPrice"] == pytest.approx((2.0, 84.9))


def test_cleaned_rows(cleaned):
    lines, _ = cleaned
    got = sorted((r["InvoiceNo"], r["StockCode"], r["Description"], r["InvoiceDate"], r["TotalPrice"])
                 for r in lines.collect())
    assert got == [
        ("1001", "B", "No Description", dt.date(2020, 1, 5), Decimal("4.000")),
        ("1002", "A", "mug", dt.date(2020, 1, 31), Decimal("4.000")),
        ("1003", "C", "lamp", dt.date(2020, 3, 1), Decimal("15.000")),
        ("1003", "C", "lamp", dt.date(2020, 3, 1), Decimal("15.000")),
    ]


def test_money_display_rounds_half_up(spark):
    from tillroll.functions.columns import money_display
    values = [(Decimal("1234.505"),), (Decimal("-1234567.5"),), (Decimal("0.004"),), (None,)]
    df = spark.createDataFrame(values, "v decimal(28,3)")
    assert [r[0] for r in df.select(money_display("v")).collect()] == [
        "$1,234.51", "-$1,234,567.50", "$0.00", None]


def test_latest_value_wins_with_ties_to_greatest(spark):
    rows = [(1, "UK", dt.date(2020, 1, 1)), (1, "FR", dt.date(2020, 2, 1)),
            (1, "DE", dt.date(2020, 2, 1)), (2, "ES", None), (2, "IT", None),
            (3, None, dt.date(2020, 1, 1)), (4, "PT", None), (4, "NL", dt.date(2019, 1, 1))]
    df = spark.createDataFrame(rows, "CustomerID long, Country string, InvoiceDate date")
    got = {r["CustomerID"]: r["w"] for r in
           df.groupBy("CustomerID").agg(dimensions.latest_value("Country").alias("w")).collect()}
    assert got == {1: "FR", 2: "IT", 3: None, 4: "NL"}

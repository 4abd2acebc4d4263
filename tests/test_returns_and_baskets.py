"""Returns against a plain stack, baskets against plain counts."""

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.baskets import basket_rules
from tillroll.operators.returns import trace_returns
from tillroll.plans import insights


def plain_trace(lines):
    """Reverse units one by one, the latest bought first."""
    sums = Counter()
    for line in lines:
        if None not in (line["CustomerID"], line["InvoiceDate"], line["Quantity"]) and line["Quantity"]:
            back = line["Quantity"] < 0
            sums[line["CustomerID"], line["StockCode"], line["InvoiceDate"], back, line["InvoiceNo"]] += abs(line["Quantity"])
    stacks, rows = defaultdict(list), Counter()
    for (customer, code, at, back, invoice), units in sorted(sums.items()):
        stack = stacks[customer, code]
        for _ in range(units):
            if not back:
                stack.append((invoice, at))
            else:
                rows[(customer, code, invoice, at, *(stack.pop() if stack else (None, None)))] += 1
    return {(*key, units) for key, units in rows.items()}


def test_returns_reverse_the_latest_purchases(spark):
    """Invented lines with many returns of few products, at few different times."""
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"{draw.randrange(12)}", f"P{draw.randrange(3)}", None, draw.choice([None, 0, 1, 2, 9, -1, -2, -7]),
             draw.choice([None] + [start + dt.timedelta(hours=h) for h in range(9)]), None, draw.choice([None, 1, 1, 2]),
             None, "f", start) for _ in range(3000)]
    lines = spark.createDataFrame(rows, schemas.RAW_LINES)
    found = [tuple(r) for r in trace_returns(lines).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trace(lines.collect())
    assert trace_returns(lines.where("Quantity > 0")).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_returns_of_the_raw_lines(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    lines = spark.read.parquet(f"{folder}/invoice_lines.parquet")
    returned = {(r["CustomerID"], r["StockCode"]) for r in lines.where("Quantity < 0").collect()}
    traced = [r.asDict() for r in lines.collect() if (r["CustomerID"], r["StockCode"]) in returned]
    assert {tuple(r) for r in insights.trace_returns(spark, folder).collect()} == plain_trace(traced)


@pytest.mark.parametrize("support", [0.01, 0.1, 0.3])
def test_basket_rules_equal_plain_counts(spark, support):
    draw = random.Random(6)
    baskets = [{f"p{int(draw.paretovariate(0.7)) % 60}" for _ in range(draw.choice([1, 3, 8, 40]))} for _ in range(200)]
    rows = [(f"b{i}", p) for i, basket in enumerate(baskets) for p in [*basket, min(basket)]]
    single = Counter(p for basket in baskets for p in basket)
    pairs = Counter(pair for basket in baskets for pair in itertools.permutations(basket, 2))
    expected = {pair: (n, n / 200, n / single[pair[0]], n * 200 / (single[pair[0]] * single[pair[1]]))
                for pair, n in pairs.items() if n >= round(support * 200)}
    found = basket_rules(spark.createDataFrame(rows, "basket string, product string"), support).collect()
    assert {(r["antecedent"], r["consequent"]): r["baskets"] for r in found} == {k: v[0] for k, v in expected.items()}
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r["antecedent"], r["consequent"]])


def test_no_baskets_give_no_rules(spark):
    assert basket_rules(spark.range(0).select(F.col("id").alias("basket"), F.col("id").alias("product"))).collect() == []

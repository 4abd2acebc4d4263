"""Recommendations against the products with most buyers, and inside groups that share nothing."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tillroll.operators.recommendations import recommend_products
from tillroll.plans import mining

DATED = "sales_id string, customer_id long, product_id string, quantity long, total_price decimal(18,3), invoice_date date"


def plain(dated):
    """Each customer's purchase days by product."""
    bought = defaultdict(lambda: defaultdict(list))
    for r in dated.where("customer_id IS NOT NULL AND quantity > 0").collect():
        bought[r["customer_id"]][r["product_id"]].append(r["invoice_date"])
    return bought


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_picks_find_as_many_purchases_as_the_best_known_products(spark, data_dir, name):
    dated = mining.dated_sales(spark, os.path.join(data_dir, name))
    bought = plain(dated)
    latest = max(max(days) for products in bought.values() for days in products.values())
    rows = defaultdict(list)
    for r in recommend_products(dated).collect():
        rows[r["as_of"], r["customer_id"]].append(r)
    hits = picks = best_hits = best_picks = 0
    for day in (latest, latest - dt.timedelta(days=90)):
        known = {c: {p for p, days in products.items() if min(days) <= day} for c, products in bought.items()}
        buyers = Counter(p for products in known.values() for p in products)
        leading = [p for p, _ in buyers.most_common()]
        customers = {c for c, products in known.items() if products}
        assert {c for as_of, c in rows if as_of == day} == customers
        for c in customers:
            found = sorted(rows[day, c], key=lambda r: r["rank"])
            assert [r["rank"] for r in found] == list(range(1, min(10, len(buyers) - len(known[c])) + 1))
            names = {r["product_id"] for r in found}
            assert len(names) == len(found) and names <= buyers.keys() - known[c]
            if day == latest:
                assert all(r["bought"] is None for r in found)
                continue
            soon = {p for p, days in bought[c].items() if any(day < d <= day + dt.timedelta(days=90) for d in days)}
            assert all(r["bought"] == (r["product_id"] in soon) for r in found)
            best = [p for p in leading if p not in known[c]][:10]
            hits, picks = hits + sum(r["bought"] for r in found), picks + len(found)
            best_hits, best_picks = best_hits + len(soon & set(best)), best_picks + len(best)
    assert hits / picks >= 0.9 * best_hits / best_picks


def test_picks_stay_inside_groups_that_share_no_product(spark):
    day = dt.date(2024, 5, 1)
    rows = [(f"{c}-{i}", c, f"{'ab'[c % 2]}{(c * 7 + i * 3) % 25}", 1, Decimal(1), day - dt.timedelta(days=(c + i) % 150))
            for c in range(40) for i in range(6 + 12 * (c % 2))]
    rows += [("x", 77, "lonely", 1, Decimal(1), day), ("y", None, "a1", 1, Decimal(1), day), ("z", 78, "a1", -1, Decimal(1), day)]
    found = [r for r in recommend_products(spark.createDataFrame(rows, DATED)).collect() if r["as_of"] == day]
    per_customer = Counter(r["customer_id"] for r in found)
    assert 78 not in per_customer and None not in per_customer and set(per_customer.values()) == {10}
    bought = defaultdict(set)
    for r in rows:
        bought[r[1]].add(r[2])
    for c in range(40):
        group = [r["product_id"][0] == "ab"[c % 2] for r in found if r["customer_id"] == c]
        assert sum(group) == min(10, 25 - len(bought[c]))


def test_no_sales_give_no_recommendations(spark):
    assert recommend_products(spark.createDataFrame([], DATED)).collect() == []

"""Repaired stars, unified names and restated sales against plain versions."""

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
import regex
from pyspark.sql import functions as F

from tillroll.operators import cleaning, repair
from tillroll.plans import insights, loading, mending
from tillroll.sources.tables import read_star


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_repaired_star_keeps_every_sale_once(spark, folder):
    star = read_star(spark, folder)
    facts = {r["sales_id"]: r for r in star.sales_fact.collect()}
    countries, products = defaultdict(set), defaultdict(set)
    for r in star.customer_dim.join(star.country_dim, "country_id").collect():
        countries[r["customer_id"]].add(r["country_name"])
    for r in star.product_dim.where("description IS NOT NULL").collect():
        products[r["product_id"]].add(r["description"])
    days = {r["time_key"]: r["invoice_date"] for r in star.time_dim.collect()}
    rows = mending.repair_star(spark, folder).collect()
    assert len(rows) == len(facts) == len({r["sales_id"] for r in rows})
    shown = defaultdict(set)
    for r in rows:
        fact = facts[r["sales_id"]]
        assert (r["quantity"], r["total_price"], r["customer_id"]) == (fact["quantity"], fact["total_price"], fact["customer_id"])
        assert r["country_name"] in (countries.get(r["customer_id"]) or {"No Country"})
        assert r["description"] in (products.get(fact["product_id"]) or {"No Description"})
        key = fact["time_key"]
        assert r["invoice_date"] == days.get(key, r["invoice_date"])
        assert r["invoice_date"] is None or int(r["invoice_date"].strftime("%Y%m%d")) == key
        shown["country", r["customer_id"]].add(r["country_name"])
        shown["product", fact["product_id"]].add(r["description"])
    assert all(len(names) == 1 for names in shown.values())


def test_repairing_twice_changes_nothing(spark, folder):
    once = repair.repair_star(read_star(spark, folder))
    twice = repair.repair_star(once)
    for name, table in once.tables().items():
        assert Counter(map(tuple, getattr(twice, name).collect())) == Counter(map(tuple, table.collect())), name


def test_unified_names(spark, folder):
    spellings = Counter()
    for r in loading.clean_in_memory(spark, folder).select("Country", "Description").collect():
        spellings["product", r["Description"]] += 1
        if r["Country"] is not None:
            spellings["country", r["Country"]] += 1
    names = {}
    for (kind, text), n in spellings.items():
        key = (kind, regex.sub(r"\s+", " ", text.lower()).strip(" "))
        names[key] = max(names.get(key, (0, "")), (n, text))
    expected = {(kind, text, names[kind, regex.sub(r"\s+", " ", text.lower()).strip(" ")][1], n)
                for (kind, text), n in spellings.items()}
    found = [tuple(r) for r in mending.unify_names(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_restated_sales(spark, folder):
    rows = insights.sales_restatements(spark, folder).collect()
    by_report = defaultdict(dict)
    for r in rows:
        by_report[r["report"]][r["month"]] = r
    reports = sorted(by_report)
    raw = loading.raw_lines(spark, folder)
    for report in (reports[1], reports[len(reports) // 2], reports[-1]):
        clean, _ = cleaning.clean_lines(raw.where(F.date_format("received_at", "yyyy-MM") <= report))
        expected = {r[0]: tuple(r)[1:] for r in clean.where("InvoiceDate IS NOT NULL").groupBy(
            F.date_format("InvoiceDate", "yyyy-MM")).agg(F.count("*"), F.sum("TotalPrice")).collect()}
        found = {m: (r["n_lines"], r["sales"]) for m, r in by_report[report].items()}
        assert {m: v for m, v in found.items() if v[0]} == expected
        assert all(v == (0, 0) for m, v in found.items() if m not in expected)
    totals = defaultdict(Decimal)
    for r in rows:
        totals[r["month"]] += r["change"]
    assert totals == {m: r["sales"] for m, r in by_report[reports[-1]].items()}
    assert insights.restatements.sales_restatements(raw.limit(0)).collect() == []

"""Legacy exports complete the star without counting an invoice twice.  All rows are made up."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from tillroll import schemas
from tillroll.plans.mending import backfill_star
from tillroll.plans.exports import run_csv_source
from tillroll.session import run_folder

AT = dt.datetime(2024, 2, 1, 9, 30)


def test_only_unknown_invoices_are_added(spark):
    raw = [("1", "A", "mug", 2, AT, Decimal("1.5"), 7, "UK", "f", AT), ("2", "A", "mug", -2, AT, Decimal("1.5"), 7, "UK", "f", AT),
           ("3", "B", None, 2, AT, Decimal("1.5"), 8, "FR", "f", AT)]
    exported = ["1,A,mug,2,2024-02-01,1.5,7,UK,3", "2,A,mug,2,2024-02-01,1.5,7,UK,3",  # known, though one is cleaned away
                "4,A,new mug,900,2024-02-03,50,9,Malta,45000", "4,A,new mug,900,2024-02-03,50,9,Malta,45000",
                ",C,,1,2024-01-05,2,7,Spain,2", "5,C,cup,1,2024-01-05,2,,UK,2", "6,C,cup,-1,2024-01-05,2,7,UK,-2"]
    lines = [("x.csv", i, text) for i, text in enumerate(exported)]
    out = run_folder(spark, "test_backfill")
    rows = run_csv_source(spark.createDataFrame(lines, schemas.CSV_ROWS), f"{out}/exports")
    star = backfill_star(spark, spark.createDataFrame(raw, schemas.RAW_LINES), rows, out)
    fact = star.sales_fact.collect()
    assert len({r["sales_id"] for r in fact}) == len(fact)
    assert Counter(tuple(r)[1:] for r in fact) == Counter([
        (20240201, 7, "A", 2, Decimal(3)), (20240201, 8, "B", 2, Decimal(3)), (20240203, 9, "A", 900, Decimal(45000)),
        (20240203, 9, "A", 900, Decimal(45000)), (20240105, 7, "C", 1, Decimal(2))])
    assert {tuple(r) for r in star.product_dim.collect()} == {("A", "new mug"), ("B", "No Description"), ("C", "No Description")}
    names = {r["country_id"]: r["country_name"] for r in star.country_dim.collect()}
    assert {r["customer_id"]: names[r["country_id"]] for r in star.customer_dim.collect()} == {7: "UK", 8: "FR", 9: "Malta"}

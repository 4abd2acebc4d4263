"""Segment movement against features counted anew, and repurchase predictions on held-out days."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import repurchase
from tillroll.plans import mining

DATED = "sales_id string, customer_id long, product_id string, quantity long, total_price decimal(18,3), invoice_date date"


def ranked_right(scores, bought):
    """How often a buyer has the greater score than a non-buyer; ties count half."""
    yes, no = scores[bought], scores[~bought]
    return ((yes[:, None] > no) + 0.5 * (yes[:, None] == no)).mean()


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_predictions_beat_the_share_of_buyers_and_the_frequency(spark, data_dir, name):
    dated = mining.dated_sales(spark, os.path.join(data_dir, name))
    rows = repurchase.repurchase_prediction(dated).toPandas()
    assert not rows.duplicated(["as_of", "customer_id"]).any()
    assert rows["probability"].between(0, 1).all()
    latest, checked = rows["as_of"].max(), rows[rows["as_of"] < rows["as_of"].max()]
    assert rows[rows["as_of"] == latest]["bought"].isna().all()
    bought, chance = checked["bought"].to_numpy(bool), checked["probability"].to_numpy()
    earlier = repurchase.customers_as_of(dated, latest - dt.timedelta(days=180))
    share = earlier.agg(F.avg(F.col("bought").cast("double"))).first()[0]
    assert ((chance - bought) ** 2).mean() <= ((share - bought) ** 2).mean()
    assert ranked_right(chance, bought) >= ranked_right(checked["purchase_frequency"].to_numpy(), bought) - 0.02


def test_predictions_do_not_see_later_sales(spark):
    """Sales after the earlier day must not change its predictions."""
    day = dt.date(2024, 12, 31)
    rows = [(f"{c}-{i}", c, "P", 1, Decimal(c + 1), day - dt.timedelta(days=c * 7 + i * (10 + c))) for c in range(30) for i in range(12)]
    rows.append(("last", 99, "P", 1, Decimal(1), day))
    cut = day - dt.timedelta(days=90)
    fewer = [r for r in rows if r[5] <= cut or r[1] % 2]

    def chances(sales):
        out = repurchase.repurchase_prediction(spark.createDataFrame(sales, DATED)).where(F.col("as_of") == F.lit(cut))
        return {r["customer_id"]: r["probability"] for r in out.collect()}

    assert chances(rows) == pytest.approx(chances(fewer))


def test_too_little_to_learn_from(spark):
    sale = spark.createDataFrame([("1", 5, "P", 1, Decimal(1), dt.date(2024, 5, 1)), ("2", None, "P", 1, None, None)], DATED)
    row, = repurchase.repurchase_prediction(sale).collect()
    assert (row["as_of"], row["bought"], row["probability"]) == (dt.date(2024, 5, 1), None, 0.5)
    assert repurchase.repurchase_prediction(sale.limit(0)).collect() == []

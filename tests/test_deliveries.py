"""The fact stored by month after a later delivery, and forecasts that ignore what they predict."""

from __future__ import annotations

import datetime as dt

import pytest
from emporium.plans.facts import fact_order_items_left
from emporium.plans.fulfilment import category_demand_forecast
from emporium.plans.shop import clean_orders


def test_forecast_follows_sales_and_ignores_the_weeks_it_predicts(spark):
    end = dt.datetime(2024, 3, 1, 12)
    rows = [(c, end - dt.timedelta(days=d)) for d in range(400) for c in ["lamps"] * 3 + ["chairs"]] + [(None, end), ("lamps", None)]
    schema = "product_category_name string, order_purchase_timestamp timestamp_ntz"
    got = {r[0]: r[1:] for r in category_demand_forecast(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"lamps": (pytest.approx(84), 84), "chairs": (pytest.approx(28), 28)}
    changed = rows + [("lamps", end - dt.timedelta(days=3))] * 50 + [("new", end)]
    again = {r[0]: r[1:] for r in category_demand_forecast(spark.createDataFrame(changed, schema)).collect()}
    assert again == {"lamps": (got["lamps"][0], 134), "chairs": got["chairs"]}
    assert category_demand_forecast(spark.createDataFrame([], schema)).collect() == []

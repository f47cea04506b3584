"""Erased buyers and compared exports, on small tables made up for the test."""

from __future__ import annotations

import pytest
from emporium.plans.privacy import erase_buyers


def test_erased_buyers_leave_their_orders(spark, tmp_path):
    customers = spark.createDataFrame([(1, "c1", "u1", 5, "x"), (2, "c2", "u2", 6, None), (3, "c1", "u1", 5, "x"), (4, None, "u1", None, "y"),
                                       (5, "c5", None, 7, "z")],
                                      "index long, customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string")
    orders = spark.createDataFrame([("o1", "c1"), ("o1", "c9"), ("o2", "c2"), (None, "c1"), ("o5", None)], "order_id string, customer_id string")
    reviews = spark.createDataFrame([(1, "o1", 5, "t", "m"), (2, "o2", 1, "t", None), (3, None, 2, "t", "m"), (4, "o5", 3, None, "m")],
                                    "index long, order_id string, review_score int, review_comment_title string, review_comment_message string")
    asked = spark.createDataFrame([("u1",), ("u1",), ("gone",)], "customer_unique_id string")
    got = {(r.table_name, r.column_name): (r.n_erased, r.n_left) for r in erase_buyers(customers, orders, reviews, asked, str(tmp_path / "a")).collect()}
    assert got == {("customers", "customer_unique_id"): (3, 1), ("customers", "customer_zip_code_prefix"): (2, 2),
                   ("customers", "customer_city"): (3, 1), ("order_reviews", "review_comment_title"): (1, 2),
                   ("order_reviews", "review_comment_message"): (1, 2)}
    stored = sorted(map(tuple, spark.read.parquet(str(tmp_path / "a/customers")).collect()))
    assert stored == [(1, "c1", None, None, None), (2, "c2", "u2", 6, None), (3, "c1", None, None, None), (4, None, None, None, None),
                      (5, "c5", None, 7, "z")]
    again = erase_buyers(spark.read.parquet(str(tmp_path / "a/customers")), orders, spark.read.parquet(str(tmp_path / "a/order_reviews")),
                         asked, str(tmp_path / "b"))
    assert {r.n_erased for r in again.collect()} == {0}

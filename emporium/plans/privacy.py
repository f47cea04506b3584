"""Buyers who ask to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What tells about a person, per table.
PERSONAL = {"customers": ("customer_unique_id", "customer_zip_code_prefix", "customer_city"),
            "order_reviews": ("review_comment_title", "review_comment_message")}


def _erased(df: DataFrame, keys: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """``df`` with these columns NULL where its key is among ``keys``; every row stays."""
    found = keys.select(F.col(key).alias("__key")).filter("__key IS NOT NULL").distinct()
    marked = df.join(found, F.col(key) == F.col("__key"), "left")
    return marked.select(*[F.when(F.col("__key").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def erase_buyers(customers: DataFrame, orders: DataFrame, reviews: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Write copies of ``customers`` and ``reviews`` under ``folder`` without what tells about some persons.

    ``requests`` holds the customer_unique_id of those who asked. Their customer rows lose
    person, zip and city, and the reviews of their orders both comments; orders, amounts and
    scores stay. Fails if a copy has lost a row or still names one of them.

    Returns a row for each of these columns: table_name, column_name, n_erased and n_left
    (values now NULL, and values that remain).
    """
    asked = customers.join(requests.select("customer_unique_id").distinct(), "customer_unique_id", "left_semi")
    their_orders = orders.join(asked.select("customer_id").distinct(), "customer_id", "left_semi")
    copies = {"customers": (customers, _erased(customers, requests, "customer_unique_id", PERSONAL["customers"])),
              "order_reviews": (reviews, _erased(reviews, their_orders, "order_id", PERSONAL["order_reviews"]))}
    report = []
    for name, (before, after) in copies.items():
        after.write.parquet(f"{folder}/{name}")
        stored = before.sparkSession.read.schema(before.schema).parquet(f"{folder}/{name}")
        values = [F.count("*"), *[F.count(c) for c in PERSONAL[name]]]
        had, left = before.agg(*values).first(), stored.agg(*values).first()
        if had[0] != left[0]:
            raise RuntimeError(f"the copy of {name} has {left[0]} rows instead of {had[0]}")
        if name == "customers" and not stored.join(requests, "customer_unique_id", "left_semi").isEmpty():
            raise RuntimeError("the copy of customers still names a buyer who asked to be erased")
        report += [(name, c, had[i] - left[i], left[i]) for i, c in enumerate(PERSONAL[name], 1)]
    return customers.sparkSession.createDataFrame(report, "table_name string, column_name string, n_erased long, n_left long")

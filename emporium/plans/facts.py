"""Fact tables: the order-line fact and customers with their location.

The order-line fact is a chain of full outer joins, in this order: lines to
orders on order_id, then customers on customer_id, sellers on seller_id and
products on product_id, NULL keys matching NULL keys. Besides the lines it
holds orders without lines, customers without orders, idle sellers and unsold
products, and repeated dimension keys multiply rows.

Each full outer step is a left join plus the dimension rows whose key the
fact-so-far lacks. The key sets needed for those anti joins are taken from the
base tables rather than from the chain itself, so every base table appears a
bounded number of times in the plan (no doubling per step):

* customer ids in the chain = all order customer ids, plus NULL when some line
  has no order;
* seller ids and product ids = those of the lines, plus NULL when the chain
  holds rows that did not come from a line (orders without lines, customers
  without orders, and for products also idle sellers).

Whether such a NULL key is present is decided before the plan is built, and only
where the table to join has a NULL key too.

Where customers, sellers and products have no NULL key, the order of the joins makes
no difference to the rows. Sellers and products are then joined to the lines, and customers
to the orders, before these two meet: the wide rows of the fact are never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import NULL_MONTH, whole_days_between, year_month
from emporium.functions.money import line_total
from emporium.operators.joins import MERGE_COL, anti_join, merge, semi_join
from emporium.plans.cleaned_tables_sql import with_tables

FACT_DERIVED = ("item_total", "year_month", "delivery_days")


def _with_null_key(keys: DataFrame, name: str, add: bool) -> DataFrame:
    """``keys`` plus one NULL key row when ``add`` is set."""
    if not add:
        return keys
    null_row = keys.sparkSession.range(1).select(F.lit(None).cast("string").alias(name))
    return keys.unionByName(null_row)


def add_fact_measures(df: DataFrame) -> DataFrame:
    """Line total, purchase month (``NaT`` when unknown) and delivery days."""
    cols = {"item_total": line_total("price", "freight_value"),
            "year_month": year_month("order_purchase_timestamp")}
    if "order_delivered_customer_date" in df.columns:
        cols["delivery_days"] = whole_days_between("order_purchase_timestamp",
                                                   "order_delivered_customer_date")
    return df.withColumns(cols)


def _has_null(df: DataFrame, key: str) -> bool:
    return not df.filter(F.col(key).isNull()).isEmpty()


def _fact_of_halves(items: DataFrame, buyers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """The joined rows of the fact, from lines with all about them and orders with their customers.

    ``buyers`` is the tagged full outer join of orders and customers. No key of customers,
    sellers or products may be NULL.
    """
    lines = merge(merge(items, sellers, "seller_id", how="left", indicator=False),
                  products, "product_id", how="left", indicator=False)
    idle = F.col(MERGE_COL) == "right_only"
    parts = [merge(lines, buyers.filter(~idle).drop(MERGE_COL), "order_id", how="full", indicator=False,
                   left_keys=items.select("order_id")),
             buyers.filter(idle).drop(MERGE_COL),
             anti_join(sellers, items, "seller_id"), anti_join(products, items, "product_id")]
    columns = dict.fromkeys([*items.columns, *buyers.drop(MERGE_COL).columns, *sellers.columns, *products.columns])
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts).select(*[F.col(f"`{c}`") for c in columns])


def _names_differ(*tables: DataFrame) -> bool:
    """Whether the tables share no column names but those of keys."""
    names = [c for t in tables for c in t.columns if c not in ("order_id", "customer_id", "seller_id", "product_id")]
    return len(names) == len(set(names))


def fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                     products: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    """The order-line fact by full outer joins (see module docstring).

    ``buyers`` may be a stored copy of the tagged full outer join of orders and customers.

    A NULL key in the chain matters only where the next table has a NULL key of
    its own to match. That is looked up first, in one column of that table; only
    then do anti joins settle whether the chain holds one.
    """
    if _names_differ(items, orders, customers, sellers, products) and not (
            _has_null(customers, "customer_id") or _has_null(sellers, "seller_id") or _has_null(products, "product_id")):
        if buyers is None:
            buyers = merge(orders, customers, "customer_id", how="full")
        return add_fact_measures(_fact_of_halves(items, buyers, sellers, products))

    f1 = merge(items, orders, "order_id", how="full", indicator=False,
               left_keys=items.select("order_id"))

    customer_keys = _with_null_key(
        orders.select("customer_id"), "customer_id",
        _has_null(customers, "customer_id") and not anti_join(items, orders, "order_id").isEmpty())
    f2 = merge(f1, customers, "customer_id", how="full", indicator=False,
               left_keys=customer_keys)

    @cache
    def rows_without_line() -> bool:
        return (not anti_join(orders, items, "order_id").isEmpty()
                or not anti_join(customers, customer_keys, "customer_id").isEmpty())

    seller_keys = _with_null_key(items.select("seller_id"), "seller_id",
                                 _has_null(sellers, "seller_id") and rows_without_line())
    f3 = merge(f2, sellers, "seller_id", how="full", indicator=False, left_keys=seller_keys)

    product_keys = _with_null_key(
        items.select("product_id"), "product_id",
        _has_null(products, "product_id")
        and (rows_without_line() or not anti_join(sellers, seller_keys, "seller_id").isEmpty()))
    f4 = merge(f3, products, "product_id", how="full", indicator=False, left_keys=product_keys)
    return add_fact_measures(f4)


def fact_order_items_left(items: DataFrame, orders: DataFrame, customers: DataFrame,
                          sellers: DataFrame, products: DataFrame) -> DataFrame:
    """The order-line fact from lines only: left joins, NULL keys matching."""
    f = merge(items, orders, "order_id", how="left", indicator=False)
    f = merge(f, customers, "customer_id", how="left", indicator=False)
    f = merge(f, sellers, "seller_id", how="left", indicator=False)
    f = merge(f, products, "product_id", how="left", indicator=False)
    return add_fact_measures(f)


def fact_of_months(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
                   months: Collection[str]) -> DataFrame:
    """The rows of :func:`fact_order_items_left` with these purchase months.

    Only the orders of these months, and their lines, are joined with anything. Lines without
    an order belong to ``NaT``.
    """
    chosen = orders.filter(year_month("order_purchase_timestamp").isin(*months))
    lines = semi_join(items, chosen, "order_id")
    if NULL_MONTH in months:
        lines = lines.unionByName(anti_join(items, orders, "order_id"))
    return fact_order_items_left(lines, chosen, customers, sellers, products)


def fact_customers_geoloc(customers: DataFrame, geoloc_per_zip: DataFrame) -> DataFrame:
    """Each customer with the location of its zip prefix (both zip columns
    kept), tagged ``both`` or ``left_only``. The location side has one row per
    zip, so there is one row per customer row."""
    return merge(customers, geoloc_per_zip, left_on="customer_zip_code_prefix",
                 right_on="geolocation_zip_code_prefix", how="left", indicator=True)


def run_fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    from emporium.plans.shop import ShopTables
    return ShopTables(spark, root).fact_order_items


def run_fact_order_items_left(spark: SparkSession, root: str) -> DataFrame:
    from emporium.plans.shop import ShopTables
    return ShopTables(spark, root).fact_order_items_left


def run_fact_customers_geoloc(spark: SparkSession, root: str) -> DataFrame:
    from emporium.plans.shop import ShopTables
    return ShopTables(spark, root).fact_customers_geoloc


# Reference SQL (DuckDB dialect, raw tables as views) for the two facts.
FACT_ORDER_ITEMS_SQL = with_tables("fact_order_items") + "SELECT * FROM fact_order_items"
FACT_CUSTOMERS_GEOLOC_SQL = (with_tables("fact_customers_geoloc")
                             + "SELECT * FROM fact_customers_geoloc")


FACT_ORDER_ITEMS_LEFT_SQL = with_tables("fact_order_items_left") + "SELECT * FROM fact_order_items_left"

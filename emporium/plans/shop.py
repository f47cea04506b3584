"""Raw and cleaned marketplace tables.

Cleaning rules, in the order they apply:

1. the export row number ``index`` is dropped;
2. known date columns are parsed (bad dates become NULL) *before* repeats are
   removed, so two rows whose date texts differ but parse alike count once;
3. rows equal in every column are removed (NULL equals NULL, text compared
   exactly);
4. review comments are dropped only after that, so two reviews differing only
   in a comment both remain;
5. products get a fill of category, description length and photo count, then
   any product still holding a NULL is dropped;
6. locations are reduced to the first row (smallest ``index``) per zip prefix.

Order snapshots are reduced separately to the latest row per order (largest
``index``), the current state of each order.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.cleaning import (
    dedup_rows, drop_columns, drop_export_index, drop_incomplete_rows, fill_missing,
    keep_first_per_key, keep_last_per_key, parse_date_columns,
)
from emporium.session import saved
from emporium.sources.tables import EXPORT_INDEX, RAW_TABLES, read_raw_table
from emporium.plans.cleaned_tables_sql import with_tables

# Text date columns of the raw exports, per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

REVIEW_COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")

# Fill values for products: unknown category label, zero counts.
PRODUCT_FILL = {
    "product_category_name": "Inconnu",
    "product_description_lenght": 0,
    "product_photos_qty": 0,
}

GEO_ZIP = "geolocation_zip_code_prefix"


def clean_orders(raw: DataFrame) -> DataFrame:
    return dedup_rows(parse_date_columns(drop_export_index(raw), DATE_COLUMNS["shop_orders"]))


def clean_order_items(raw: DataFrame) -> DataFrame:
    return dedup_rows(parse_date_columns(drop_export_index(raw), DATE_COLUMNS["order_items"]))


def clean_order_pymts(raw: DataFrame) -> DataFrame:
    return dedup_rows(drop_export_index(raw))


def clean_order_reviews(raw: DataFrame) -> DataFrame:
    parsed = parse_date_columns(drop_export_index(raw), DATE_COLUMNS["order_reviews"])
    return drop_columns(dedup_rows(parsed), REVIEW_COMMENT_COLUMNS)


def dim_customers(raw: DataFrame) -> DataFrame:
    return dedup_rows(drop_export_index(raw))


def dim_sellers(raw: DataFrame) -> DataFrame:
    return dedup_rows(drop_export_index(raw))


def fill_products(deduped: DataFrame) -> DataFrame:
    return fill_missing(deduped, PRODUCT_FILL)


def dim_products(raw: DataFrame) -> DataFrame:
    """Repeats removed, then the fill, then incomplete rows dropped (fill first,
    so a filled product is still dropped if another column is NULL)."""
    return drop_incomplete_rows(fill_products(dedup_rows(drop_export_index(raw))))


def clean_category_translation(raw: DataFrame) -> DataFrame:
    return dedup_rows(drop_export_index(raw))


def geoloc_first_per_zip(raw: DataFrame) -> DataFrame:
    """One row per zip prefix (NULL is one value): the smallest ``index``."""
    return drop_export_index(keep_first_per_key(raw, GEO_ZIP, EXPORT_INDEX))


def latest_order_state(raw: DataFrame) -> DataFrame:
    """One row per order_id (NULL is one value): the snapshot with the largest
    ``index``, dates parsed, ``index`` kept as ``source_index``."""
    parsed = parse_date_columns(raw, DATE_COLUMNS["shop_orders"])
    latest = keep_last_per_key(parsed, "order_id", EXPORT_INDEX)
    cols = [c for c in latest.columns if c != EXPORT_INDEX]
    return latest.select(*cols, F.col(EXPORT_INDEX).alias("source_index"))


class ShopTables:
    """Lazily planned raw and cleaned tables of one export under ``root``.

    Each property builds its plan once per instance; nothing is computed until
    a job runs an action.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The raw table as stored, ``index`` included; NaN read as NULL."""
        if name not in self._raw:
            self._raw[name] = read_raw_table(self.spark, self.root, name)
        return self._raw[name]

    def raw_without_index(self, name: str) -> DataFrame:
        return drop_export_index(self.raw(name))

    def all_raw(self) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in RAW_TABLES}

    def store(self, *names: str) -> None:
        """Compute these cleaned tables now and keep them as files, from which all later plans start."""
        for name in names:
            setattr(self, name, saved(getattr(self, name), name))

    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean_orders(self.raw("shop_orders"))

    @cached_property
    def clean_order_items(self) -> DataFrame:
        return clean_order_items(self.raw("order_items"))

    @cached_property
    def clean_order_pymts(self) -> DataFrame:
        return clean_order_pymts(self.raw("order_pymts"))

    @cached_property
    def clean_order_reviews(self) -> DataFrame:
        return clean_order_reviews(self.raw("order_reviews"))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.raw("customers"))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dim_sellers(self.raw("sellers"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.raw("products"))

    @cached_property
    def geoloc_first_per_zip(self) -> DataFrame:
        return geoloc_first_per_zip(self.raw("geoloc"))

    @cached_property
    def clean_category_translation(self) -> DataFrame:
        return clean_category_translation(self.raw("category_translation"))

    @cached_property
    def latest_order_state(self) -> DataFrame:
        return latest_order_state(self.raw("shop_orders"))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        from emporium.plans.facts import fact_order_items
        return fact_order_items(self.clean_order_items, self.clean_orders,
                                self.dim_customers, self.dim_sellers, self.dim_products)

    @cached_property
    def fact_order_items_left(self) -> DataFrame:
        from emporium.plans.facts import fact_order_items_left
        return fact_order_items_left(self.clean_order_items, self.clean_orders,
                                     self.dim_customers, self.dim_sellers, self.dim_products)

    @cached_property
    def valid_reviews(self) -> DataFrame:
        from emporium.plans.audits import valid_reviews
        return valid_reviews(self.clean_order_reviews, self.clean_orders)

    @cached_property
    def fact_customers_geoloc(self) -> DataFrame:
        from emporium.plans.facts import fact_customers_geoloc
        return fact_customers_geoloc(self.dim_customers, self.geoloc_first_per_zip)


def run_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).clean_orders


def run_clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).clean_order_items


def run_clean_order_pymts(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).clean_order_pymts


def run_clean_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).clean_order_reviews


def run_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).dim_customers


def run_dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).dim_sellers


def run_dim_products(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).dim_products


def run_geoloc_first_per_zip(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).geoloc_first_per_zip


def run_clean_category_translation(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).clean_category_translation


def run_latest_order_state(spark: SparkSession, root: str) -> DataFrame:
    return ShopTables(spark, root).latest_order_state


# Reference SQL (DuckDB dialect, raw tables as views) for the cleaned tables.
CLEAN_ORDERS_SQL = with_tables("clean_orders") + "SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS_SQL = with_tables("clean_order_items") + "SELECT * FROM clean_order_items"
CLEAN_ORDER_PYMTS_SQL = with_tables("clean_order_pymts") + "SELECT * FROM clean_order_pymts"
CLEAN_ORDER_REVIEWS_SQL = with_tables("clean_order_reviews") + "SELECT * FROM clean_order_reviews"
DIM_CUSTOMERS_SQL = with_tables("dim_customers") + "SELECT * FROM dim_customers"
DIM_SELLERS_SQL = with_tables("dim_sellers") + "SELECT * FROM dim_sellers"
DIM_PRODUCTS_SQL = with_tables("dim_products") + "SELECT * FROM dim_products"
GEOLOC_FIRST_PER_ZIP_SQL = with_tables("geoloc_first_per_zip") + "SELECT * FROM geoloc_first_per_zip"
CLEAN_CATEGORY_TRANSLATION_SQL = (with_tables("clean_category_translation")
                                  + "SELECT * FROM clean_category_translation")
LATEST_ORDER_STATE_SQL = with_tables("latest_order_state") + "SELECT * FROM latest_order_state"

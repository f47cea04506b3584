"""The cleaned tables and the two facts in plain SQL (DuckDB dialect).

The jobs build these tables with DataFrame operators. The same definitions,
written as SQL over the raw tables (registered as views under their own
names), state what each job returns in a form anyone can read and run
independently; the tests compare the jobs against them. Each query constant
in ``emporium.plans`` is ``WITH <the CTEs it needs> SELECT ...``.
"""

from __future__ import annotations

# The two accepted date layouts after surrounding blanks are removed.
_DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parsed(col: str) -> str:
    """SQL for a date text parsed to TIMESTAMP, NULL for anything else."""
    trimmed = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({trimmed}, '{_DATE_LAYOUT}') "
            f"THEN TRY_CAST({trimmed} AS TIMESTAMP) END")


def is_nan(col: str) -> str:
    """SQL that is true for NaN: neither finite nor infinite (``isnan`` alone
    misses some NaN values read from Parquet)."""
    return f"({col} IS NOT NULL AND NOT isfinite({col}) AND NOT isinf({col}))"


def nan_null(col: str) -> str:
    """SQL for a double with NaN read as NULL."""
    return f"CASE WHEN {is_nan(col)} THEN NULL ELSE {col} END"


_ORDER_DATES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date", "order_estimated_delivery_date")

_CTES: dict[str, str] = {
    "clean_orders": (
        "SELECT DISTINCT order_id, customer_id, order_status, "
        + ", ".join(f"{parsed(c)} AS {c}" for c in _ORDER_DATES)
        + " FROM shop_orders"),
    "clean_order_items": (
        "SELECT DISTINCT order_id, order_item_id, product_id, seller_id, "
        f"{parsed('shipping_limit_date')} AS shipping_limit_date, price, freight_value "
        "FROM order_items"),
    "clean_order_pymts": (
        "SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, "
        "payment_value FROM order_pymts"),
    "clean_order_reviews": (
        "SELECT review_id, order_id, review_score, review_creation_date, "
        "review_answer_timestamp FROM (SELECT DISTINCT review_id, order_id, review_score, "
        "review_comment_title, review_comment_message, "
        f"{parsed('review_creation_date')} AS review_creation_date, "
        f"{parsed('review_answer_timestamp')} AS review_answer_timestamp FROM order_reviews)"),
    "dim_customers": (
        "SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, "
        "customer_city, customer_state FROM customers"),
    "dim_sellers": (
        "SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state "
        "FROM sellers"),
    "dim_products": (
        "SELECT * FROM (SELECT product_id, "
        "coalesce(product_category_name, 'Inconnu') AS product_category_name, "
        "product_name_lenght, coalesce(product_description_lenght, 0) AS "
        "product_description_lenght, coalesce(product_photos_qty, 0) AS product_photos_qty, "
        "product_weight_g, product_length_cm, product_height_cm, product_width_cm "
        "FROM (SELECT DISTINCT * EXCLUDE (\"index\") FROM products)) p "
        "WHERE COLUMNS(*) IS NOT NULL"),
    "clean_category_translation": (
        "SELECT DISTINCT product_category_name, product_category_name_english "
        "FROM category_translation"),
    "valid_reviews": (
        "SELECT r.* FROM clean_order_reviews r WHERE EXISTS (SELECT 1 FROM clean_orders o "
        "WHERE o.order_id IS NOT DISTINCT FROM r.order_id)"),
    "geoloc_first_per_zip": (
        "SELECT geolocation_zip_code_prefix, "
        f"{nan_null('geolocation_lat')} AS geolocation_lat, "
        f"{nan_null('geolocation_lng')} AS geolocation_lng, geolocation_city, geolocation_state "
        "FROM (SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix "
        "ORDER BY \"index\") AS rn FROM geoloc) WHERE rn = 1"),
    "latest_order_state": (
        "SELECT order_id, customer_id, order_status, "
        + ", ".join(f"{parsed(c)} AS {c}" for c in _ORDER_DATES)
        + ", \"index\" AS source_index FROM (SELECT *, row_number() OVER "
        "(PARTITION BY order_id ORDER BY \"index\" DESC) AS rn FROM shop_orders) WHERE rn = 1"),
    "fact_order_items": (
        "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, "
        "freight_value, customer_id, order_status, "
        + ", ".join(_ORDER_DATES)
        + ", customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, "
        "seller_zip_code_prefix, seller_city, seller_state, product_category_name, "
        "product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, "
        "product_length_cm, product_height_cm, product_width_cm, "
        "price + freight_value AS item_total, "
        "coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'NaT') AS year_month, "
        "CAST(floor(date_diff('microsecond', order_purchase_timestamp, "
        "order_delivered_customer_date) / 86400000000.0) AS BIGINT) AS delivery_days "
        "FROM (SELECT f3.* EXCLUDE (product_id), coalesce(f3.product_id, p.product_id) "
        "AS product_id, p.* EXCLUDE (product_id) "
        "FROM (SELECT f2.* EXCLUDE (seller_id), coalesce(f2.seller_id, s.seller_id) "
        "AS seller_id, s.* EXCLUDE (seller_id) "
        "FROM (SELECT f1.* EXCLUDE (customer_id), coalesce(f1.customer_id, c.customer_id) "
        "AS customer_id, c.* EXCLUDE (customer_id) "
        "FROM (SELECT i.* EXCLUDE (order_id), coalesce(i.order_id, o.order_id) AS order_id, "
        "o.* EXCLUDE (order_id) "
        "FROM clean_order_items i FULL OUTER JOIN clean_orders o "
        "ON i.order_id IS NOT DISTINCT FROM o.order_id) f1 "
        "FULL OUTER JOIN dim_customers c ON f1.customer_id IS NOT DISTINCT FROM c.customer_id) f2 "
        "FULL OUTER JOIN dim_sellers s ON f2.seller_id IS NOT DISTINCT FROM s.seller_id) f3 "
        "FULL OUTER JOIN dim_products p ON f3.product_id IS NOT DISTINCT FROM p.product_id) f4"),
    "fact_order_items_left": (
        "SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, "
        "i.price, i.freight_value, o.customer_id, o.order_status, "
        + ", ".join(f"o.{c}" for c in _ORDER_DATES)
        + ", c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, "
        "c.customer_state, s.seller_zip_code_prefix, s.seller_city, s.seller_state, "
        "p.product_category_name, p.product_name_lenght, p.product_description_lenght, "
        "p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, "
        "p.product_width_cm, i.price + i.freight_value AS item_total, "
        "coalesce(strftime(o.order_purchase_timestamp, '%Y-%m'), 'NaT') AS year_month, "
        "CAST(floor(date_diff('microsecond', o.order_purchase_timestamp, "
        "o.order_delivered_customer_date) / 86400000000.0) AS BIGINT) AS delivery_days "
        "FROM clean_order_items i "
        "LEFT JOIN clean_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id "
        "LEFT JOIN dim_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id "
        "LEFT JOIN dim_sellers s ON i.seller_id IS NOT DISTINCT FROM s.seller_id "
        "LEFT JOIN dim_products p ON i.product_id IS NOT DISTINCT FROM p.product_id"),
    "fact_customers_geoloc": (
        "SELECT c.*, g.* EXCLUDE (g_present), "
        "CASE WHEN g.g_present THEN 'both' ELSE 'left_only' END AS _merge "
        "FROM dim_customers c LEFT JOIN "
        "(SELECT *, TRUE AS g_present FROM geoloc_first_per_zip) g "
        "ON c.customer_zip_code_prefix IS NOT DISTINCT FROM g.geolocation_zip_code_prefix"),
}

# Which CTEs each CTE reads, so a query pulls in exactly what it needs.
_NEEDS: dict[str, tuple[str, ...]] = {
    "valid_reviews": ("clean_order_reviews", "clean_orders"),
    "fact_order_items": ("clean_order_items", "clean_orders", "dim_customers", "dim_sellers",
                         "dim_products"),
    "fact_order_items_left": ("clean_order_items", "clean_orders", "dim_customers",
                              "dim_sellers", "dim_products"),
    "fact_customers_geoloc": ("dim_customers", "geoloc_first_per_zip"),
}


def with_tables(*names: str) -> str:
    """A ``WITH`` clause defining the named tables and everything they read."""
    ordered: list[str] = []

    def add(name: str) -> None:
        for dep in _NEEDS.get(name, ()):
            add(dep)
        if name not in ordered:
            ordered.append(name)

    for n in names:
        add(n)
    return "WITH " + ",\n".join(f"{n} AS ({_CTES[n]})" for n in ordered) + "\n"

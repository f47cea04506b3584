"""Load step: publish outputs to CSV folders and SQL tables.

Each output is computed once, into the shared folder. Its key columns are checked
there, and both copies are written from there, so they hold the same rows; the
metrics are computed from the stored fact table. Both sinks are replaced whole on
every write; a rerun after a stopped run replaces partial output.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.profiling import column_profile
from emporium.plans import audits, metrics
from emporium.plans.facts import fact_order_items
from emporium.plans.profiles import available_tables, stages_ready
from emporium.plans.shop import ShopTables
from emporium.plans.cleaned_tables_sql import with_tables
from emporium.session import saved, scratch_dir
from emporium.sources.csv import read_csv_exact, write_csv
from emporium.sources.sql_tables import read_table, sink_compatible, write_table
from emporium.sources.tables import table_path

# Published outputs, in manifest order.
MANIFEST: tuple[str, ...] = (
    "fact_order_items", "monthly_revenue", "top_categories", "delivery_metrics",
    "reviews_monthly", "dim_customers", "dim_sellers", "dim_products",
    "orders_customers", "orders_payments",
)

_FACT_SOURCES = ("order_items", "shop_orders", "customers", "sellers", "products")

# Raw tables that each output is made from.
OUTPUT_SOURCES: dict[str, tuple[str, ...]] = {
    "fact_order_items": _FACT_SOURCES, "monthly_revenue": _FACT_SOURCES, "top_categories": _FACT_SOURCES,
    "delivery_metrics": _FACT_SOURCES, "reviews_monthly": ("order_reviews", "shop_orders"),
    "dim_customers": ("customers",), "dim_sellers": ("sellers",), "dim_products": ("products",),
    "orders_customers": ("shop_orders", "customers"), "orders_payments": ("shop_orders", "order_pymts"),
}

# Cleaned tables that more than one output is made from, by their raw table.
SHARED_TABLES = {"shop_orders": "clean_orders", "customers": "dim_customers", "sellers": "dim_sellers",
                 "products": "dim_products"}

# Columns that identify a row of each output; an export stops when one of
# them is entirely empty.
OUTPUT_KEYS: dict[str, tuple[str, ...]] = {
    "monthly_revenue": ("year_month",),
    "top_categories": ("rank",),
    "delivery_metrics": ("year_month",),
    "reviews_monthly": ("year_month",),
}


@dataclass(frozen=True)
class PublishTarget:
    """Where outputs go: CSV folders under ``out_dir/csv`` and tables stored
    under ``out_dir/tables`` (or in a JDBC database when ``jdbc_url`` is set),
    named in ``database`` or else in the session's current one."""
    out_dir: str
    jdbc_url: str | None = None
    jdbc_properties: dict | None = None
    database: str | None = None

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def csv_path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/csv/{name}"

    def table_location(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/tables/{name}"


class ExportBlocked(RuntimeError):
    """Raised when an output's key column is entirely empty."""


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def export_report(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """(output_name, column_name, n_rows, n_null, empty) per output column."""
    parts = [column_profile(df, name).select(
        F.col("table_name").alias("output_name"), "column_name", "n_rows", "n_null",
        ((F.col("n_rows") == 0) | (F.col("n_null") == F.col("n_rows"))).alias("empty"))
        for name, df in outputs.items()]
    return _union(parts)


def check_export_ready(report: DataFrame, keys: Mapping[str, tuple[str, ...]] = OUTPUT_KEYS) -> None:
    """Raise :class:`ExportBlocked` when a key column of an output is empty.

    Collects only the report's empty rows (at most one per output column).
    """
    empty = report.filter(F.col("empty")).select("output_name", "column_name").collect()
    blocked = [(r["output_name"], r["column_name"]) for r in empty
               if r["column_name"] in keys.get(r["output_name"], ())]
    if blocked:
        raise ExportBlocked(f"empty key columns: {blocked}")


def publish_one(name: str, df: DataFrame, target: PublishTarget) -> None:
    """Write ``df``, a stored table, as table and as CSV folder."""
    write_table(df, target.table_name(name), None if target.jdbc_url else target.table_location(name),
                target.jdbc_url, target.jdbc_properties)
    write_csv(df, target.csv_path(name))


def read_published(spark: SparkSession, name: str, target: PublishTarget) -> DataFrame:
    """The table copy of an output."""
    return read_table(spark, target.table_name(name), target.jdbc_url, target.jdbc_properties)


def read_back_counts(spark: SparkSession, names, target: PublishTarget) -> DataFrame:
    """(output_name, sink, n_rows) counted from the written copies."""
    parts = []
    for name in names:
        table = read_published(spark, name, target)
        copies = {"csv": read_csv_exact(spark, target.csv_path(name), table.schema), "table": table}
        parts += [df.agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.lit(name).alias("output_name"), F.lit(sink).alias("sink"), "n_rows")
                  for sink, df in copies.items()]
    return _union(parts)


def publish_outputs(spark: SparkSession, outputs: Mapping[str, DataFrame], target: PublishTarget) -> None:
    """Check stored outputs, then publish all of them to both sinks."""
    check_export_ready(export_report(outputs))
    if target.database and not target.jdbc_url:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.database}`")
    for name, df in outputs.items():
        publish_one(name, df, target)


def manifest_outputs(t: ShopTables, fact: DataFrame | None = None,
                     names: Collection[str] = MANIFEST) -> dict[str, DataFrame]:
    """The named manifest outputs as lazily planned DataFrames.

    ``fact`` may be a written copy of the fact table, from which the metrics
    are then computed. Only the tables that the named outputs need are read.
    """
    def lines() -> DataFrame:
        return t.fact_order_items if fact is None else fact

    plans = {
        "fact_order_items": lines,
        "monthly_revenue": lambda: metrics.monthly_revenue(lines()),
        "top_categories": lambda: metrics.top_categories(metrics.category_revenue(lines())),
        "delivery_metrics": lambda: metrics.delivery_metrics(lines()),
        "reviews_monthly": lambda: metrics.reviews_monthly(t.valid_reviews),
        "dim_customers": lambda: t.dim_customers,
        "dim_sellers": lambda: t.dim_sellers,
        "dim_products": lambda: t.dim_products,
        "orders_customers": lambda: audits.orders_customers(t.clean_orders, t.dim_customers),
        "orders_payments": lambda: audits.orders_payments(t.clean_orders, t.clean_order_pymts),
    }
    return {name: plans[name]() for name in MANIFEST if name in names}


def stored_outputs(t: ShopTables, names: Collection[str] = MANIFEST) -> dict[str, DataFrame]:
    """The named outputs, each computed once and stored in types that both sinks take.

    The cleaned tables that several outputs need are stored before, and the fact starts
    from the stored audit of orders and customers.
    """
    sources = {source for name in names for source in OUTPUT_SOURCES[name]}
    t.store(*[table for source, table in SHARED_TABLES.items() if source in sources])
    done = {name: getattr(t, name) for name in SHARED_TABLES.values() if name in names}
    if "orders_customers" in names:
        done["orders_customers"] = saved(audits.orders_customers(t.clean_orders, t.dim_customers), "orders_customers")
    if "fact_order_items" in names:
        fact = fact_order_items(t.clean_order_items, t.clean_orders, t.dim_customers, t.dim_sellers, t.dim_products,
                                done.get("orders_customers"))
        done["fact_order_items"] = saved(sink_compatible(fact), "fact_order_items")
    return {name: done[name] if name in done else saved(sink_compatible(df), name)
            for name, df in manifest_outputs(t, done.get("fact_order_items"), names).items()}


def publish_delivered(spark: SparkSession, root: str, target: PublishTarget, absent: Collection[str] = ()) -> DataFrame:
    """Publish the outputs whose source tables were all delivered; leave the others as they are.

    A table counts as missing when it is in ``absent`` or not under ``root``. Returns
    (output_name, published, n_rows) for all ten outputs; the rows are counted in both
    copies, which must agree, and are NULL for an output that was skipped.
    """
    delivered = available_tables(spark, root).keys() - set(absent)
    names = [name for name in MANIFEST if delivered.issuperset(OUTPUT_SOURCES[name])]
    rows = {}
    if names:
        publish_outputs(spark, stored_outputs(ShopTables(spark, root), names), target)
        for r in read_back_counts(spark, names, target).collect():
            if rows.setdefault(r.output_name, r.n_rows) != r.n_rows:
                raise RuntimeError(f"the two copies of {r.output_name} differ in their number of rows")
    return spark.createDataFrame([(name, name in rows, rows.get(name)) for name in MANIFEST],
                                 "output_name string, published boolean, n_rows long")


def etl_full_run(spark: SparkSession, root: str, target: PublishTarget) -> DataFrame:
    """Extract, transform and load in one job.

    All nine raw tables must exist. Returns (output_name, file_name, table_name,
    n_rows) with rows counted from the written tables.
    """
    t = ShopTables(spark, root)
    t.all_raw()
    publish_outputs(spark, stored_outputs(t), target)
    return _union([read_published(spark, n, target).agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(n).alias("output_name"), F.lit(f"{n}.csv").alias("file_name"),
                           F.lit(n).alias("table_name"), "n_rows")
                   for n in MANIFEST])


def _digest(df: DataFrame) -> Column:
    """16 bytes that are equal for equal rows."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})))


def reconcile_exports(spark: SparkSession, names, target: PublishTarget) -> DataFrame:
    """Compare the CSV and table copies of each output: header order and rows
    as multisets.

    Only a digest of each row is shuffled, once for both directions.
    """
    parts = []
    for name in names:
        table = read_published(spark, name, target)
        header = spark.read.options(header="true", multiLine="true", escape='"').csv(
            target.csv_path(name)).columns
        csv = read_csv_exact(spark, target.csv_path(name), table.schema)
        surplus = (csv.select(_digest(csv).alias("row"), F.lit(1).alias("n"))
                   .unionByName(table.select(_digest(table).alias("row"), F.lit(-1).alias("n")))
                   .groupBy("row").agg(F.sum("n").alias("n")))
        parts.append(surplus.agg(F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)).alias("csv_only"),
                                 F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0)).alias("table_only"))
                     .select(F.lit(name).alias("output_name"), F.lit(header == table.columns).alias("header_match"),
                             F.col("csv_only").cast("bigint"), F.col("table_only").cast("bigint")))
    return _union(parts)


def transform_catalog(t: ShopTables) -> DataFrame:
    """(table_name, n_rows) for the eighteen tables the transform yields;
    stages lacking inputs are skipped."""
    present = available_tables(t.spark, t.root)
    ready = stages_ready(present)
    cleaned = {
        "shop_orders": ("clean_orders", lambda: t.clean_orders),
        "order_items": ("clean_order_items", lambda: t.clean_order_items),
        "order_pymts": ("clean_order_pymts", lambda: t.clean_order_pymts),
        "order_reviews": ("clean_order_reviews", lambda: t.clean_order_reviews),
        "customers": ("dim_customers", lambda: t.dim_customers),
        "sellers": ("dim_sellers", lambda: t.dim_sellers),
        "products": ("dim_products", lambda: t.dim_products),
        "geoloc": ("geoloc_first_per_zip", lambda: t.geoloc_first_per_zip),
        "category_translation": ("clean_category_translation",
                                 lambda: t.clean_category_translation),
    }
    tables: dict[str, DataFrame] = {name: build() for source, (name, build) in cleaned.items()
                                    if source in present}
    if ready.get("fact", False):
        fact = saved(t.fact_order_items, "fact_order_items")
        tables.update({
            "fact_order_items": fact,
            "orders_customers": audits.orders_customers(t.clean_orders, t.dim_customers),
            "monthly_revenue": metrics.monthly_revenue(fact),
            "top_categories": metrics.top_categories(metrics.category_revenue(fact)),
        })
        if "order_pymts" in present:
            op = audits.orders_payments(t.clean_orders, t.clean_order_pymts)
            tables["orders_payments"] = op
            tables["missing_payments"] = audits.missing_payments(op)
        if ready.get("delivery", False):
            tables["delivery_metrics"] = metrics.delivery_metrics(fact)
    if ready.get("geo", False):
        tables["fact_customers_geoloc"] = t.fact_customers_geoloc
    if ready.get("reviews", False):
        tables["reviews_monthly"] = metrics.reviews_monthly(t.valid_reviews)
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(n).alias("table_name"), "n_rows") for n, df in tables.items()])


# ---------------------------------------------------------------- jobs

def _rehearsal(spark: SparkSession, name: str) -> PublishTarget:
    """A target of its own, so that published tables stay as they are."""
    return PublishTarget(scratch_dir(spark, name), database="rehearsal")


def run_etl_full_run(spark: SparkSession, root: str) -> DataFrame:
    return etl_full_run(spark, root, PublishTarget(scratch_dir(spark, "etl")))


def run_publish_outputs(spark: SparkSession, root: str) -> DataFrame:
    target = _rehearsal(spark, "publish")
    publish_outputs(spark, stored_outputs(ShopTables(spark, root)), target)
    return read_back_counts(spark, MANIFEST, target)


def run_publish_partial_delivery(spark: SparkSession, root: str, absent: Collection[str] = ("order_reviews",)) -> DataFrame:
    return publish_delivered(spark, root, _rehearsal(spark, "partial"), absent)


def run_reconcile_exports(spark: SparkSession, root: str) -> DataFrame:
    target = _rehearsal(spark, "reconcile")
    publish_outputs(spark, stored_outputs(ShopTables(spark, root)), target)
    return reconcile_exports(spark, MANIFEST, target)


def run_validate_before_export(spark: SparkSession, root: str) -> DataFrame:
    return export_report(stored_outputs(ShopTables(spark, root)))


def run_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """clean_orders written as CSV twice (the second replaces the first) and read back."""
    df = ShopTables(spark, root).clean_orders
    path = f"{scratch_dir(spark, 'csv-export')}/clean_orders"
    write_csv(df, path)
    write_csv(df, path)
    return read_csv_exact(spark, path, df.schema)


def run_table_export(spark: SparkSession, root: str) -> DataFrame:
    """reviews_monthly written as a SQL table (replacing any old one) and read back.

    Without one of its source tables there is nothing to write, and no rows come back.
    """
    if not all(table_path(spark, root, name) for name in ("order_reviews", "shop_orders")):
        return spark.createDataFrame([], "year_month string, avg_review_score double, review_count bigint")
    target = _rehearsal(spark, "table-export")
    df = metrics.reviews_monthly(ShopTables(spark, root).valid_reviews)
    publish_outputs(spark, {"reviews_monthly": saved(df, "reviews_monthly")}, target)
    return read_published(spark, "reviews_monthly", target)


def run_transform_catalog(spark: SparkSession, root: str) -> DataFrame:
    return transform_catalog(ShopTables(spark, root))


# Reference SQL (DuckDB dialect, raw tables as views): row counts of the
# eighteen tables the transform yields.
_CATALOG_TABLES = ("clean_orders", "clean_order_items", "clean_order_pymts", "clean_order_reviews",
                   "dim_customers", "dim_sellers", "dim_products", "geoloc_first_per_zip",
                   "clean_category_translation", "fact_order_items", "fact_customers_geoloc")

TRANSFORM_CATALOG_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, (SELECT count(*) FROM ({with_tables(n)} SELECT * FROM {n})) "
     "AS n_rows" for n in _CATALOG_TABLES]
    + [f"SELECT '{n}' AS table_name, (SELECT count(*) FROM ({sql})) AS n_rows" for n, sql in (
        ("orders_customers", audits.ORDERS_CUSTOMERS_SQL),
        ("orders_payments", audits.ORDERS_PAYMENTS_SQL),
        ("missing_payments", audits.MISSING_PAYMENTS_SQL),
        ("monthly_revenue", metrics.MONTHLY_REVENUE_SQL),
        ("top_categories", metrics.TOP_CATEGORIES_SQL),
        ("delivery_metrics", metrics.DELIVERY_METRICS_SQL),
        ("reviews_monthly", metrics.REVIEWS_MONTHLY_SQL))])

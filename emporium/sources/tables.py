"""The nine raw marketplace tables.

Each nightly export is one table per entity, stored as Parquet under a root
folder as ``<root>/<name>.parquet`` (or ``.csv``). Every table starts with
``index``, the export row number, which gives file order. Known columns are
cast to their declared types; other columns pass through unchanged. NaN in
double columns means "missing" in the exports and is read as NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.files import exists

EXPORT_INDEX = "index"

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the raw exports, in stored column order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("index", _L), ("customer_id", _S), ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _I), ("customer_city", _S), ("customer_state", _S)),
    "shop_orders": _schema(
        ("index", _L), ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _S), ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S), ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S)),
    "order_items": _schema(
        ("index", _L), ("order_id", _S), ("order_item_id", _I), ("product_id", _S),
        ("seller_id", _S), ("shipping_limit_date", _S), ("price", _M), ("freight_value", _M)),
    "order_pymts": _schema(
        ("index", _L), ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _M)),
    "order_reviews": _schema(
        ("index", _L), ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _S), ("review_answer_timestamp", _S)),
    "products": _schema(
        ("index", _L), ("product_id", _S), ("product_category_name", _S),
        ("product_name_lenght", _I), ("product_description_lenght", _I),
        ("product_photos_qty", _I), ("product_weight_g", _I), ("product_length_cm", _I),
        ("product_height_cm", _I), ("product_width_cm", _I)),
    "sellers": _schema(
        ("index", _L), ("seller_id", _S), ("seller_zip_code_prefix", _I),
        ("seller_city", _S), ("seller_state", _S)),
    "geoloc": _schema(
        ("index", _L), ("geolocation_zip_code_prefix", _I), ("geolocation_lat", _D),
        ("geolocation_lng", _D), ("geolocation_city", _S), ("geolocation_state", _S)),
    "category_translation": _schema(
        ("index", _L), ("product_category_name", _S), ("product_category_name_english", _S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def simple_type_name(data_type: T.DataType) -> str:
    """Short SQL name of a type: string, int, bigint, double, decimal(18,2)..."""
    return data_type.simpleString()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float/double column."""
    cols = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(cols) if cols else df


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns that are present to their declared types.

    Columns outside the schema pass through; absent declared columns are
    not invented. Column order is kept.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    casts = {
        f.name: F.col(f.name).cast(declared[f.name])
        for f in df.schema.fields
        if f.name in declared and f.dataType != declared[f.name]
    }
    return df.withColumns(casts) if casts else df


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Location of a raw table under ``root``; None when no export exists."""
    for ext in (".parquet", ".csv", ""):
        path = f"{root.rstrip('/')}/{name}{ext}"
        if exists(spark, path):
            return path
    return None


def read_raw_table(spark: SparkSession, root: str, name: str,
                   keep_index: bool = True) -> DataFrame:
    """Read one raw table; raises FileNotFoundError when it is absent."""
    path = table_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"raw table {name!r} not found under {root!r}")
    schema = RAW_SCHEMAS.get(name)
    if path.endswith(".csv"):
        from emporium.sources.csv import read_csv
        df = read_csv(spark, path, schema=schema,
                      multi_line=(name == "order_reviews"))
    else:
        df = spark.read.parquet(path)
        if schema is not None:
            df = conform_schema(df, schema)
    df = nan_to_null(df)
    if not keep_index and EXPORT_INDEX in df.columns:
        df = df.drop(EXPORT_INDEX)
    return df


def read_sources(spark: SparkSession, root: str,
                 names: Iterable[str] = RAW_TABLES,
                 keep_index: bool = True) -> Mapping[str, DataFrame]:
    """Read the named raw tables lazily; every one must exist."""
    return {n: read_raw_table(spark, root, n, keep_index=keep_index) for n in names}

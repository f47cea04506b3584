"""English names for product categories.

Categories map by exact text (case and blanks matter); a category without a
row in the name map keeps its own name. The map is small and does not grow
with the data, so Spark's size check broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.money import percentage
from emporium.plans import metrics
from emporium.plans.cleaned_tables_sql import with_tables
from emporium.plans.shop import ShopTables


def name_map(translation: DataFrame) -> DataFrame:
    """One row per mapped category: the smallest English name when several
    exist (NULL only when the map gives none), and a match marker."""
    return (translation.filter(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name")
            .agg(F.min("product_category_name_english").alias("__en"),
                 F.lit(True).alias("__hit")))


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product category with its English name. A category is mapped when
    the map has a row for it, even if that row's English name is NULL; an
    unmapped category keeps its own name."""
    cats = products.filter(F.col("product_category_name").isNotNull()) \
        .select("product_category_name").distinct()
    joined = cats.join(name_map(translation), "product_category_name", "left")
    hit = F.col("__hit").isNotNull()
    return joined.select("product_category_name",
                         F.when(hit, F.col("__en")).otherwise(F.col("product_category_name"))
                         .alias("english_name"),
                         hit.alias("mapped"))


def translation_coverage(translated: DataFrame, cat_revenue: DataFrame) -> DataFrame:
    """Share of categories mapped, by count and by revenue."""
    flags = translated.select(F.col("product_category_name").alias("product_category"), "mapped")
    rev = cat_revenue.join(flags, "product_category", "left")
    rev_all = rev.agg(F.sum("revenue")).scalar()
    rev_mapped = rev.agg(F.sum(F.when(F.col("mapped"), F.col("revenue")).otherwise(F.lit(0)))).scalar()
    return (translated.agg(F.count(F.lit(1)).alias("n_categories"),
                           F.count_if(F.col("mapped")).alias("n_mapped"))
            .select("n_categories", "n_mapped",
                    percentage("n_mapped", "n_categories").alias("coverage_pct"),
                    percentage(rev_mapped, rev_all).alias("revenue_mapped_pct")))


def translated_top_categories(top: DataFrame, translated: DataFrame) -> DataFrame:
    names = translated.select(F.col("product_category_name").alias("product_category"),
                              F.col("english_name").alias("__en"))
    return (top.join(names, "product_category", "left")
            .select("rank", "product_category",
                    F.coalesce(F.col("__en"), F.col("product_category")).alias("english_name"),
                    "revenue")
            .orderBy("rank"))


def run_translate_categories(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return translate_categories(t.dim_products, t.clean_category_translation)


def run_translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return translation_coverage(translate_categories(t.dim_products, t.clean_category_translation),
                                metrics.category_revenue(t.fact_order_items))


def run_translated_top_categories(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    top = metrics.top_categories(metrics.category_revenue(t.fact_order_items))
    return translated_top_categories(top, translate_categories(t.dim_products,
                                                               t.clean_category_translation))


# Reference SQL (DuckDB dialect, raw tables as views) for the category name map.
TRANSLATE_CATEGORIES_SQL = with_tables("dim_products", "clean_category_translation") + """
SELECT d.product_category_name,
       CASE WHEN t.product_category_name IS NULL THEN d.product_category_name ELSE t.en END
         AS english_name,
       t.product_category_name IS NOT NULL AS mapped
FROM (SELECT DISTINCT product_category_name FROM dim_products) d
LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS en
           FROM clean_category_translation GROUP BY product_category_name) t
  ON t.product_category_name = d.product_category_name
"""

TRANSLATION_COVERAGE_SQL = """
WITH tc AS (""" + TRANSLATE_CATEGORIES_SQL + """),
cr AS (""" + metrics.CATEGORY_REVENUE_SQL + """)
SELECT (SELECT count(*) FROM tc) AS n_categories,
       (SELECT count(*) FROM tc WHERE mapped) AS n_mapped,
       CASE WHEN (SELECT count(*) FROM tc) = 0 THEN NULL
            ELSE 100.0 * (SELECT count(*) FROM tc WHERE mapped) / (SELECT count(*) FROM tc) END
         AS coverage_pct,
       CASE WHEN coalesce((SELECT sum(revenue) FROM cr), 0) = 0 THEN NULL
            ELSE 100.0 * CAST(coalesce((SELECT sum(cr.revenue) FROM cr JOIN tc
                                        ON tc.product_category_name = cr.product_category
                                        WHERE tc.mapped), 0) AS DOUBLE)
                 / CAST((SELECT sum(revenue) FROM cr) AS DOUBLE) END AS revenue_mapped_pct
"""

TRANSLATED_TOP_CATEGORIES_SQL = """
WITH tc AS (""" + TRANSLATE_CATEGORIES_SQL + """),
top AS (""" + metrics.TOP_CATEGORIES_SQL + """)
SELECT top.rank, top.product_category, coalesce(tc.english_name, top.product_category) AS english_name,
       top.revenue
FROM top LEFT JOIN tc ON tc.product_category_name = top.product_category
"""

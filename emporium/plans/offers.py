"""What to offer a buyer next: sellers close by, categories that follow, products others bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.geo import haversine_km
from emporium.functions.money import percentage
from emporium.operators.nearest import with_nearest
from emporium.plans.cleaned_tables_sql import with_tables
from emporium.plans.customers import person_orders
from emporium.plans.shop import GEO_ZIP, ShopTables
from emporium.session import saved

NEAREST = 3
RECOMMENDED = 10


def nearest_category_sellers(items: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame,
                             geo_per_zip: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest sellers of each product category for every zip prefix with buyers.

    A seller offers the categories of what it has sold. One that is listed at several places
    counts at its nearest. Zip prefixes without a point are left out.
    """
    located = geo_per_zip.filter("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL").select(
        F.col(GEO_ZIP).alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    at = (sellers.filter("seller_id IS NOT NULL").join(located, F.col("seller_zip_code_prefix") == F.col("zip"))
          .select("seller_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")).distinct())
    offered = (items.join(products.select("product_id", F.col("product_category_name").alias("product_category")), "product_id")
               .select("seller_id", "product_category").distinct())
    # Of the nearest places, this many hold k different sellers.
    most = k * (at.groupBy("seller_id").count().agg(F.max("count")).first()[0] or 1)
    same_place = Window.partitionBy("product_category", "to_lat", "to_lng").orderBy("seller_id")
    places = saved(offered.join(at, "seller_id").withColumn("nth", F.row_number().over(same_place))
                   .filter(F.col("nth") <= most).drop("nth"), "category-sellers")
    categories = sorted(r[0] for r in places.select("product_category").distinct().collect())
    points = (customers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(located, "zip")
              .withColumn("product_category", F.explode(F.lit(categories).cast("array<string>"))))
    near = (with_nearest(points, places, "product_category", most)
            .groupBy("zip", "product_category", "seller_id").agg(F.min(haversine_km("to_lat", "to_lng", "lat", "lng")).alias("distance_km")))
    order = Window.partitionBy("zip", "product_category").orderBy("distance_km", "seller_id")
    return (near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("zip").alias("customer_zip_code_prefix"), "product_category", "rank", "seller_id", "distance_km"))


def category_purchase_sequences(orders: DataFrame, fact: DataFrame, min_persons: int = 2) -> DataFrame:
    """Categories that at least ``min_persons`` buyers bought one after another, in separate orders.

    ``orders`` are the orders of persons. Sequences grow by one category at a time. Of each
    person who follows one only the earliest end is kept, since whatever comes after any
    end comes after that; sequences with too few followers are not extended.
    """
    held = (fact.filter("order_id IS NOT NULL AND product_category_name IS NOT NULL")
            .select("order_id", F.col("product_category_name").alias("category")).distinct())
    bought = saved(orders.filter("order_purchase_timestamp IS NOT NULL").join(held, "order_id")
                   .select("customer_unique_id", F.col("order_purchase_timestamp").alias("at"), "category").distinct(), "category-purchases")
    ends = bought.groupBy("customer_unique_id", F.array("category").alias("categories")).agg(F.min("at").alias("end"))
    found, before = None, None
    while True:
        ends = saved(ends, "sequence-ends")
        common = saved(ends.groupBy("categories").agg(F.count("*").alias("n_persons")).filter(F.col("n_persons") >= min_persons),
                       "sequences")
        if before is not None:
            longer = common.join(before.withColumnRenamed("n_persons", "n_before").withColumnRenamed("categories", "prefix"),
                                 F.slice("categories", F.lit(1), F.size("categories") - 1) == F.col("prefix"))
            longer = longer.select("categories", "n_persons", "n_before", percentage("n_persons", "n_before").alias("next_pct"))
            found = longer if found is None else found.unionByName(longer)
            if common.isEmpty():
                return found
        before = common
        ends = (ends.join(common, "categories", "left_semi").join(bought, "customer_unique_id").filter("at > end")
                .groupBy("customer_unique_id", F.array_append("categories", F.col("category")).alias("categories"))
                .agg(F.min("at").alias("end")))


def product_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Who bought which product in which order: each once."""
    lines = items.filter("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    return orders.filter("order_purchase_timestamp IS NOT NULL").join(lines, "order_id")


def without_last_orders(bought: DataFrame) -> DataFrame:
    """``bought`` without the last order of each person who has several."""
    order = F.struct("order_purchase_timestamp", "order_id")
    ends = bought.groupBy("customer_unique_id").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    return (bought.join(ends, "customer_unique_id").filter((order != F.col("last")) | (F.col("first") == F.col("last")))
            .drop("first", "last"))


def recommend_products(bought: DataFrame, products: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """``k`` products for each person that the person has not bought.

    Half of them are what buyers of the person's main category bought most, the others what
    all buyers did, in turn; where these run out, further popular products fill up.
    """
    bought = saved(bought.select("customer_unique_id", "order_id", "product_id"), "product-purchases")
    categories = products.groupBy("product_id").agg(F.coalesce(F.min("product_category_name"), F.lit("")).alias("category"))
    owned = bought.select("customer_unique_id", "product_id").distinct()
    liked = owned.join(categories, "product_id", "left").groupBy("customer_unique_id", F.coalesce("category", F.lit("")).alias("category")).count()
    main = liked.groupBy("customer_unique_id").agg(F.max_by("category", F.struct("count", "category")).alias("category"))
    persons = saved(owned.groupBy("customer_unique_id").agg(F.collect_set("product_id").alias("own")).join(main, "customer_unique_id"),
                    "person-products")

    rank = Window.partitionBy("category").orderBy(F.desc("n"), "product_id")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("rank", "product_id"))), lambda p: p["product_id"])
    by_category = (persons.select("category", F.explode("own").alias("product_id")).groupBy("category", "product_id")
                   .agg(F.count("*").alias("n")).withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= 2 * k)
                   .groupBy("category").agg(in_order.alias("theirs")))
    # Long enough for whoever bought most.
    length = k + (persons.agg(F.max(F.size("own"))).first()[0] or 0)
    everybody = (bought.groupBy("product_id").agg(F.count_distinct("order_id").alias("n"))
                 .orderBy(F.desc("n"), "product_id").limit(length).agg(
                     F.transform(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank"), "product_id"))),
                                 lambda p: p["product_id"]).alias("popular")))
    mixed = F.array_compact(F.flatten(F.zip_with("theirs", F.slice("popular", 1, 2 * k), lambda a, b: F.array(a, b))))
    enough = F.slice("popular", F.lit(1), F.size("own") + k)
    offered = F.slice(F.array_except(F.array_distinct(F.concat(mixed, enough)), "own"), 1, k)
    return (persons.join(by_category, "category").join(F.broadcast(everybody))  # a single row
            .select("customer_unique_id", F.posexplode(offered).alias("rank", "product_id"))
            .withColumn("rank", F.col("rank") + 1))


# ---------------------------------------------------------------- jobs

def run_nearest_category_sellers(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return nearest_category_sellers(t.clean_order_items, t.dim_products, t.dim_sellers, t.dim_customers, t.geoloc_first_per_zip)


def run_category_purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return category_purchase_sequences(person_orders(t.latest_order_state, t.dim_customers), t.fact_order_items_left)


def run_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations learned without each buyer's last order, which is held out to judge them."""
    t = ShopTables(spark, root)
    bought = product_purchases(person_orders(t.latest_order_state, t.dim_customers), t.clean_order_items)
    return recommend_products(without_last_orders(bought), t.raw("products"))


# Reference SQL (DuckDB dialect, raw tables as views).
NEAREST_CATEGORY_SELLERS_SQL = with_tables("clean_order_items", "dim_products", "dim_sellers", "dim_customers", "geoloc_first_per_zip") + """,
points AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
           FROM geoloc_first_per_zip WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL),
offers AS (SELECT DISTINCT p.product_category_name AS category, s.seller_id, g.lat, g.lng
           FROM clean_order_items i JOIN dim_products p ON p.product_id = i.product_id
           JOIN dim_sellers s ON s.seller_id = i.seller_id JOIN points g ON g.zip = s.seller_zip_code_prefix),
ways AS (SELECT b.zip, o.category, o.seller_id, min(2.0 * 6371.0 * asin(sqrt(least(greatest(pow(sin(radians(b.lat - o.lat) / 2), 2)
                + cos(radians(o.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - o.lng) / 2), 2), 0.0), 1.0)))) AS way
         FROM (SELECT DISTINCT customer_zip_code_prefix AS zip FROM dim_customers) c JOIN points b USING (zip), offers o
         GROUP BY ALL)
SELECT zip AS customer_zip_code_prefix, category AS product_category,
       CAST(row_number() OVER (PARTITION BY zip, category ORDER BY way, seller_id) AS INTEGER) AS rank, seller_id, way AS distance_km
FROM ways QUALIFY rank <= 3
"""

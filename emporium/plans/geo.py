"""Location analytics: zip centroids, unusable points, city spellings,
seller-to-customer distances and delivery zones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.geo import haversine_km
from emporium.functions.text import normalize_text
from emporium.plans.shop import GEO_ZIP, ShopTables
from emporium.plans.cleaned_tables_sql import is_nan, nan_null, with_tables


@dataclass(frozen=True)
class ServiceRegion:
    """Bounding box of usable points, in degrees (inclusive)."""
    lat_min: float = -35.0
    lat_max: float = 6.0
    lng_min: float = -75.0
    lng_max: float = -30.0


def usable_point(region: ServiceRegion = ServiceRegion()) -> Column:
    """Zip, latitude and longitude present (NaN was read as NULL) and inside
    the region."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    present = F.col(GEO_ZIP).isNotNull() & lat.isNotNull() & lng.isNotNull() \
        & ~F.isnan(lat) & ~F.isnan(lng)
    inside = lat.between(region.lat_min, region.lat_max) & lng.between(region.lng_min, region.lng_max)
    return F.coalesce(present & inside, F.lit(False))


def zip_centroids(geoloc: DataFrame, region: ServiceRegion = ServiceRegion()) -> DataFrame:
    """Mean usable position per zip, with usable, distinct and rejected counts.

    One grouping by zip; the hot zip is reduced map-side by partial
    aggregation.
    """
    ok = usable_point(region)
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return (geoloc.groupBy(GEO_ZIP)
            .agg(F.count_if(ok).alias("n_points"),
                 F.count_distinct(F.when(ok, F.struct(lat, lng))).alias("n_distinct"),
                 F.avg(F.when(ok, lat)).alias("lat"), F.avg(F.when(ok, lng)).alias("lng"),
                 F.count_if(~ok).alias("n_rejected"))
            .filter(F.col("n_points") > 0))


def geoloc_outlier_points(geoloc: DataFrame, region: ServiceRegion = ServiceRegion()) -> DataFrame:
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    missing = F.col(GEO_ZIP).isNull() | lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng)
    return (geoloc.filter(~usable_point(region))
            .select("index", GEO_ZIP, F.nanvl(lat, F.lit(None).cast("double")).alias("geolocation_lat"),
                    F.nanvl(lng, F.lit(None).cast("double")).alias("geolocation_lng"),
                    F.when(missing, F.lit("missing")).otherwise(F.lit("outside")).alias("reason")))


def city_name_variants(customers: DataFrame, sellers: DataFrame, geoloc: DataFrame) -> DataFrame:
    """Per zip: pairs, raw and normalised spellings, and the usual name.

    (zip, raw city) pairs are counted first, JVM-side; the normalisation then
    runs once per distinct raw spelling per zip rather than once per row.
    """
    pairs = (customers.select(F.col("customer_zip_code_prefix").alias("zip"),
                              F.col("customer_city").alias("city"))
             .unionByName(sellers.select(F.col("seller_zip_code_prefix").alias("zip"),
                                         F.col("seller_city").alias("city")))
             .unionByName(geoloc.select(F.col(GEO_ZIP).alias("zip"),
                                        F.col("geolocation_city").alias("city")))
             .filter(F.col("zip").isNotNull() & F.col("city").isNotNull()))
    raw_counts = pairs.groupBy("zip", "city").agg(F.count(F.lit(1)).alias("n"))
    per_norm = (raw_counts.withColumn("norm", normalize_text("city"))
                .groupBy("zip", "norm")
                .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_raw")))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("norm").alias("name")))
    return (per_norm.groupBy("zip")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.sum("n_raw").cast("bigint").alias("n_raw"),
                 F.count(F.lit(1)).alias("n_normalized"), best.alias("__best"))
            .select(F.col("zip").cast("int").alias("zip_code_prefix"), "n_rows", "n_raw",
                    "n_normalized", F.col("__best.name").alias("city_name")))


def locate_ends(lines: DataFrame, geo_per_zip: DataFrame, how: str) -> DataFrame:
    """Lines with the seller's and the customer's zip point (``__slat``,
    ``__slng``, ``__clat``, ``__clng``). The point table holds one row per zip
    prefix, so the joins never multiply lines; it is bounded by the number of
    prefixes, not by the orders."""
    pts = geo_per_zip.filter(F.col("geolocation_lat").isNotNull()
                             & F.col("geolocation_lng").isNotNull()
                             & F.col(GEO_ZIP).isNotNull())
    sp = pts.select(F.col(GEO_ZIP).alias("seller_zip_code_prefix"),
                    F.col("geolocation_lat").alias("__slat"), F.col("geolocation_lng").alias("__slng"))
    cp = pts.select(F.col(GEO_ZIP).alias("customer_zip_code_prefix"),
                    F.col("geolocation_lat").alias("__clat"), F.col("geolocation_lng").alias("__clng"))
    return (lines.join(sp, "seller_zip_code_prefix", how)
            .join(cp, "customer_zip_code_prefix", how))


def seller_customer_distance(fact: DataFrame, geo_per_zip: DataFrame) -> DataFrame:
    """Haversine km from seller to customer per fact line, with freight."""
    lines = fact.filter(F.col("order_item_id").isNotNull())
    located = locate_ends(lines, geo_per_zip, "inner")
    dist = haversine_km("__slat", "__slng", "__clat", "__clng")
    out = located.select("order_id", "order_item_id", "seller_id", "customer_id",
                         dist.alias("distance_km"), "freight_value")
    per_km = F.when(F.col("distance_km") != 0,
                    F.col("freight_value").cast("double") / F.col("distance_km"))
    return out.withColumn("freight_per_km", per_km)


def state_to_state_freight(fact: DataFrame, geo_per_zip: DataFrame) -> DataFrame:
    """Per seller state and customer state (NULL a group of its own): order
    lines, their mean freight, the lines whose two zips have a point, and the
    mean seller-to-customer distance of those, for pricing carrier routes.

    Lines without a point keep their freight in the mean; the grouping on the
    two states combines map-side, so a route carrying a third of all lines
    costs one partial row per task."""
    lines = fact.filter(F.col("order_item_id").isNotNull())
    located = locate_ends(lines, geo_per_zip, "left")
    dist = haversine_km("__slat", "__slng", "__clat", "__clng")
    return (located.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.try_divide(F.sum("freight_value").cast("double"),
                              F.count("freight_value")).alias("avg_freight"),
                 F.count(dist).alias("n_located"),
                 F.avg(dist).alias("avg_distance_km"))
            .orderBy("seller_state", "customer_state"))


def zone_points(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Customer zips with a centroid, weighted by their customer rows."""
    weights = (customers.filter(F.col("customer_zip_code_prefix").isNotNull())
               .groupBy(F.col("customer_zip_code_prefix").alias(GEO_ZIP))
               .agg(F.count(F.lit(1)).alias("weight")))
    return weights.join(centroids.select(GEO_ZIP, "lat", "lng"), GEO_ZIP)


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (squared plain distance, first on ties)."""
    best = None
    best_d = None
    for i, (clat, clng) in enumerate(centres):
        d = F.pow(F.col("lat") - F.lit(clat), 2) + F.pow(F.col("lng") - F.lit(clng), 2)
        if best is None:
            best, best_d = F.lit(i), d
        else:
            best = F.when(d < best_d, F.lit(i)).otherwise(best)
            best_d = F.least(d, best_d)
    return best


def _own_distance(centres: list[tuple[float, float]]) -> Column:
    """Squared distance of each assigned point to the centre of its zone."""
    lat_of = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("zone") + 1)
    lng_of = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("zone") + 1)
    return F.pow(F.col("lat") - lat_of, 2) + F.pow(F.col("lng") - lng_of, 2)


def _first_centres(points: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    """Centres to start from, by Spark ML's k-means, which may find fewer than ``k``."""
    if k == 1:
        return [tuple(points.select("lat", "lng").first())]
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=100, tol=0.0).fit(vectors)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def delivery_zone_clusters(points: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Weighted k-means of customer zip centroids into ``k`` zones, or as many
    as there are distinct positions.

    Spark ML's k-means finds where to start; then every centre moves to the
    weighted mean of its points, round by round, until no point changes its
    zone. A zone without points starts anew at the point farthest from its own
    centre. Only the ``k`` centres reach the driver; points stay distributed.
    """
    pts = points.select(GEO_ZIP, "weight", "lat", "lng").persist()
    n_zones = pts.select("lat", "lng").distinct().limit(k).count()
    centres = _first_centres(pts, n_zones, seed) if n_zones else [(0.0, 0.0)]
    members = None
    while n_zones:
        zoned = pts.withColumn("zone", _nearest(centres))
        stats = (zoned.groupBy("zone")
                 .agg((F.sum(F.col("lat") * F.col("weight")) / F.sum("weight")).alias("lat"),
                      (F.sum(F.col("lng") * F.col("weight")) / F.sum("weight")).alias("lng"),
                      F.bit_xor(F.xxhash64(GEO_ZIP)).alias("members"))
                 .orderBy("zone").collect())
        for r in stats:
            centres[r["zone"]] = (r["lat"], r["lng"])
        before, members = members, [(r["zone"], r["members"]) for r in stats]
        if len(stats) < n_zones:
            far = zoned.orderBy(_own_distance(centres).desc(), GEO_ZIP).select("lat", "lng").first()
            empty = min(set(range(n_zones)) - {r["zone"] for r in stats})
            centres[empty:empty + 1] = [tuple(far)]
        elif members == before:
            break
    pts.unpersist()
    lat_of = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("zone") + 1)
    lng_of = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("zone") + 1)
    return (points.withColumn("zone", _nearest(centres))
            .select(GEO_ZIP, "weight", F.col("zone").cast("int").alias("zone"),
                    lat_of.alias("center_lat"), lng_of.alias("center_lng")))


# ---------------------------------------------------------------- jobs

def run_zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return zip_centroids(ShopTables(spark, root).raw("geoloc"))


def run_geoloc_outlier_points(spark: SparkSession, root: str) -> DataFrame:
    return geoloc_outlier_points(ShopTables(spark, root).raw("geoloc"))


def run_city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return city_name_variants(t.dim_customers, t.dim_sellers, t.raw("geoloc"))


def run_seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return seller_customer_distance(t.fact_order_items_left, t.geoloc_first_per_zip)


def run_state_to_state_freight(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return state_to_state_freight(t.fact_order_items_left, t.geoloc_first_per_zip)


def run_delivery_zone_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return delivery_zone_clusters(zone_points(t.dim_customers, zip_centroids(t.raw("geoloc"))))


# Reference SQL (DuckDB dialect, raw tables as views) for the location reports.
_USABLE = ("coalesce(geolocation_zip_code_prefix IS NOT NULL AND isfinite(geolocation_lat) "
           "AND isfinite(geolocation_lng) "
           "AND geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30, FALSE)")

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix,
       count(*) FILTER (WHERE """ + _USABLE + """) AS n_points,
       count(DISTINCT row(geolocation_lat, geolocation_lng)) FILTER (WHERE """ + _USABLE + """)
         AS n_distinct,
       avg(geolocation_lat) FILTER (WHERE """ + _USABLE + """) AS lat,
       avg(geolocation_lng) FILTER (WHERE """ + _USABLE + """) AS lng,
       count(*) FILTER (WHERE NOT """ + _USABLE + """) AS n_rejected
FROM geoloc GROUP BY geolocation_zip_code_prefix
HAVING count(*) FILTER (WHERE """ + _USABLE + """) > 0
"""

GEOLOC_OUTLIER_POINTS_SQL = """
SELECT "index", geolocation_zip_code_prefix,
       """ + nan_null("geolocation_lat") + """ AS geolocation_lat,
       """ + nan_null("geolocation_lng") + """ AS geolocation_lng,
       CASE WHEN geolocation_zip_code_prefix IS NULL OR geolocation_lat IS NULL
                 OR geolocation_lng IS NULL OR """ + is_nan("geolocation_lat") + """
                 OR """ + is_nan("geolocation_lng") + """
            THEN 'missing' ELSE 'outside' END AS reason
FROM geoloc WHERE NOT coalesce(""" + _USABLE + """, FALSE)
"""

SELLER_CUSTOMER_DISTANCE_SQL = with_tables("fact_order_items", "geoloc_first_per_zip") + """
SELECT order_id, order_item_id, seller_id, customer_id, distance_km, freight_value,
       CASE WHEN distance_km = 0 THEN NULL
            ELSE CAST(freight_value AS DOUBLE) / distance_km END AS freight_per_km
FROM (SELECT f.order_id, f.order_item_id, f.seller_id, f.customer_id, f.freight_value,
             2.0 * 6371.0 * asin(sqrt(least(greatest(
               pow(sin(radians(c.geolocation_lat - s.geolocation_lat) / 2), 2)
               + cos(radians(s.geolocation_lat)) * cos(radians(c.geolocation_lat))
                 * pow(sin(radians(c.geolocation_lng - s.geolocation_lng) / 2), 2), 0.0), 1.0)))
               AS distance_km
      FROM fact_order_items f
      JOIN geoloc_first_per_zip s ON s.geolocation_zip_code_prefix = f.seller_zip_code_prefix
      JOIN geoloc_first_per_zip c ON c.geolocation_zip_code_prefix = f.customer_zip_code_prefix
      WHERE f.order_item_id IS NOT NULL
        AND s.geolocation_lat IS NOT NULL AND s.geolocation_lng IS NOT NULL
        AND c.geolocation_lat IS NOT NULL AND c.geolocation_lng IS NOT NULL)
"""

STATE_TO_STATE_FREIGHT_SQL = with_tables("fact_order_items", "geoloc_first_per_zip") + """
SELECT seller_state, customer_state, count(*) AS n_lines,
       CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS avg_freight,
       count(distance_km) AS n_located, avg(distance_km) AS avg_distance_km
FROM (SELECT f.seller_state, f.customer_state, f.freight_value,
             2.0 * 6371.0 * asin(sqrt(least(greatest(
               pow(sin(radians(c.geolocation_lat - s.geolocation_lat) / 2), 2)
               + cos(radians(s.geolocation_lat)) * cos(radians(c.geolocation_lat))
                 * pow(sin(radians(c.geolocation_lng - s.geolocation_lng) / 2), 2), 0.0), 1.0)))
               AS distance_km
      FROM fact_order_items f
      LEFT JOIN (SELECT * FROM geoloc_first_per_zip
                 WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) s
        ON s.geolocation_zip_code_prefix = f.seller_zip_code_prefix
      LEFT JOIN (SELECT * FROM geoloc_first_per_zip
                 WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) c
        ON c.geolocation_zip_code_prefix = f.customer_zip_code_prefix
      WHERE f.order_item_id IS NOT NULL)
GROUP BY seller_state, customer_state
"""

"""Jobs whose answer is an estimate, a clustering or a model, checked against
exact brute-force answers within their stated error, against the fixed-point
conditions of the clustering, or by held-out accuracy."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from emporium.plans import customers, geo, sketches
from emporium.plans.cleaned_tables_sql import with_tables
from frames import duck_connection


@pytest.fixture(scope="module")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_persons_within_two_percent(spark, sf_mid):
    got = {r["year_month"]: r for r in
           customers.run_approx_distinct_persons_monthly(spark, sf_mid).collect()}
    exact = duck_connection(sf_mid).execute(with_tables("dim_customers", "latest_order_state") + """
        SELECT strftime(l.order_purchase_timestamp, '%Y-%m') AS ym,
               count(DISTINCT c.customer_unique_id) AS persons, count(DISTINCT l.order_id) AS orders
        FROM dim_customers c JOIN latest_order_state l ON l.customer_id = c.customer_id
        WHERE c.customer_unique_id IS NOT NULL AND l.order_id IS NOT NULL
          AND l.order_purchase_timestamp IS NOT NULL
        GROUP BY 1""").fetchall()
    assert set(got) == {ym for ym, _, _ in exact}
    for ym, persons, orders in exact:
        row = got[ym]
        assert row["n_orders"] == orders
        assert abs(row["n_persons_approx"] - persons) <= 0.02 * persons
        assert row["n_persons_approx"] <= orders * 1.02


def test_persons_are_estimated_with_one_sketch_a_month_not_one_an_order(spark):
    """An order of two persons counts once; no grouping by order holds a sketch."""
    po = spark.sql("""SELECT concat('p', id % 40) AS customer_unique_id, concat('o', id DIV 2) AS order_id,
                             TIMESTAMP_NTZ'2024-01-05 00:00:00' AS order_purchase_timestamp FROM range(100)""")
    monthly = customers.approx_distinct_persons_monthly(po)
    assert [tuple(r) for r in monthly.collect()] == [("2024-01", 40, 50)]
    plan = monthly._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if ("hll" in line or "approx_count_distinct" in line) and "keys=" in line]
    assert sketches and not [line for line in sketches if "order_id" in line.split("functions=")[0]]


def test_approx_delivery_percentiles_rank_error_within_one_percent(spark, sf_mid):
    got = {r["year_month"]: r for r in sketches.run_approx_delivery_percentiles(spark, sf_mid).collect()}
    rows = duck_connection(sf_mid).execute(with_tables("fact_order_items") + """
        SELECT year_month, delivery_days FROM fact_order_items
        WHERE delivery_days IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for ym, d in rows:
        groups[ym].append(d)
    assert set(got) == set(groups)
    for ym, values in groups.items():
        values = np.sort(np.array(values))
        n = len(values)
        row = got[ym]
        assert row["n"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            assert hi > lo, "estimate must be a value of the group"
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_products_keep_heavy_and_drop_light(spark, sf_mid):
    got = {r["product_id"]: r for r in sketches.run_approx_top_products(spark, sf_mid).collect()}
    exact = dict(duck_connection(sf_mid).execute(with_tables("clean_order_items") + """
        SELECT product_id, count(*) FROM clean_order_items
        WHERE product_id IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(exact.values())
    for pid, c in exact.items():
        if c >= 0.005 * n:
            assert pid in got
        if c < 0.004 * n:
            assert pid not in got
    for pid, row in got.items():
        assert abs(row["est_lines"] - exact[pid]) <= 0.001 * n
    ordered = sorted(got.values(), key=lambda r: (-r["est_lines"], r["product_id"]))
    assert [r["rank"] for r in ordered] == list(range(1, len(ordered) + 1))


def _normalized(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


def test_city_name_variants_equal_brute_force(spark, sf_small):
    con = duck_connection(sf_small)
    pairs = con.execute(with_tables("dim_customers", "dim_sellers") + """
        SELECT customer_zip_code_prefix, customer_city FROM dim_customers
        UNION ALL SELECT seller_zip_code_prefix, seller_city FROM dim_sellers
        UNION ALL SELECT geolocation_zip_code_prefix, geolocation_city FROM geoloc""").fetchall()
    by_zip = defaultdict(list)
    for z, city in pairs:
        if z is not None and city is not None:
            by_zip[z].append(city)
    want = {}
    for z, cities in by_zip.items():
        counts = Counter(_normalized(c) for c in cities)
        best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want[z] = (len(cities), len(set(cities)), len(counts), best)
    got = {r["zip_code_prefix"]: (r["n_rows"], r["n_raw"], r["n_normalized"], r["city_name"])
           for r in geo.run_city_name_variants(spark, sf_small).collect()}
    assert got == want


def test_delivery_zones_are_a_weighted_lloyd_fixed_point(spark, sf_mid):
    rows = geo.run_delivery_zone_clusters(spark, sf_mid).collect()
    centroids = {r["geolocation_zip_code_prefix"]: (r["lat"], r["lng"])
                 for r in geo.run_zip_centroids(spark, sf_mid).collect()}
    zones = sorted({r["zone"] for r in rows})
    assert zones == list(range(len(zones))) and 1 <= len(zones) <= 8
    centre = {r["zone"]: (r["center_lat"], r["center_lng"]) for r in rows}
    sums = defaultdict(lambda: [0.0, 0.0, 0.0])
    for r in rows:
        lat, lng = centroids[r["geolocation_zip_code_prefix"]]
        s = sums[r["zone"]]
        s[0] += r["weight"] * lat
        s[1] += r["weight"] * lng
        s[2] += r["weight"]
        own = (lat - centre[r["zone"]][0]) ** 2 + (lng - centre[r["zone"]][1]) ** 2
        for z, (clat, clng) in centre.items():
            assert own <= (lat - clat) ** 2 + (lng - clng) ** 2 + 1e-9
    for z, (wlat, wlng, w) in sums.items():
        assert abs(wlat / w - centre[z][0]) < 1e-6 and abs(wlng / w - centre[z][1]) < 1e-6


@pytest.mark.parametrize("positions", [[(1.0, 1.0)], [(1.0, 1.0), (2.0, 5.0), (9.0, 3.0)]])
def test_few_positions_make_as_many_zones(spark, positions):
    rows = [(zip_code, 1 + zip_code % 4, *positions[zip_code % len(positions)]) for zip_code in range(12)]
    points = spark.createDataFrame(rows, "geolocation_zip_code_prefix int, weight long, lat double, lng double")
    zones = geo.delivery_zone_clusters(points).collect()
    assert len(zones) == 12 and {z["zone"] for z in zones} == set(range(len(positions)))
    for z in zones:
        at = positions[z["geolocation_zip_code_prefix"] % len(positions)]
        assert (z["center_lat"], z["center_lng"]) == pytest.approx(at)
    assert geo.delivery_zone_clusters(points.limit(0)).count() == 0

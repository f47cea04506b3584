"""What buyers are offered, against searches by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from emporium.plans.offers import category_purchase_sequences, recommend_products, without_last_orders

DAY = dt.datetime(2024, 1, 1)


def followed(visits):
    """Every sequence of categories that orders hold one after another; ``visits`` is (time, category)."""
    found = set()
    times = sorted({t for t, _ in visits})
    for n in range(1, len(times) + 1):
        for chosen in combinations(times, n):
            ways = [()]
            for t in chosen:
                ways = [(*w, c) for w in ways for c in {c for at, c in visits if at == t}]
            found.update(ways)
    return found


def test_sequences_match_a_search_by_hand(spark):
    generator = random.Random(1)
    orders, lines, visits = [], [], defaultdict(list)
    for person in range(40):
        for i in range(generator.randrange(1, 5)):
            order, at = f"{person}.{i}", DAY + dt.timedelta(days=generator.randrange(4))
            orders.append((f"p{person}", order, at))
            for category in generator.choices(["lamps", "chairs", "Chairs", None, "toys"], k=generator.randrange(3)):
                lines.append((order, category))
                if category:
                    visits[person].append((at, category))
    orders += [("none", "x", None), ("none", "y", DAY)]
    lines += [("x", "lamps"), (None, "lamps"), ("unknown", "toys")]
    count = defaultdict(int)
    for own in visits.values():
        for sequence in followed(own):
            count[sequence] += 1
    for least in (2, 6):
        got = category_purchase_sequences(
            spark.createDataFrame(orders, "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz"),
            spark.createDataFrame(lines, "order_id string, product_category_name string"), least).collect()
        assert {(tuple(r.categories), r.n_persons, r.n_before) for r in got} == {
            (s, n, count[s[:-1]]) for s, n in count.items() if len(s) > 1 and n >= least}
        assert all(abs(r.next_pct - 100 * r.n_persons / r.n_before) < 1e-9 for r in got)


def test_recommendations_are_new_and_follow_the_buyer(spark):
    generator = random.Random(2)
    products = [(f"{c}{i}", c) for c in ("lamps", "toys") for i in range(30)] + [("odd", None)]
    rows = []
    for person in range(300):
        taste = ("lamps", "toys")[person % 2]
        for order in range(generator.randrange(1, 4)):
            rows.append((f"p{person}", f"{person}.{order}", DAY + dt.timedelta(days=order), f"{taste}{int(generator.paretovariate(0.7)) % 30}"))
    rows += [("greedy", "g", DAY, p) for p, _ in products[:55]] + [("odd one", "o", DAY, "odd")]
    bought = spark.createDataFrame(rows, "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, product_id string")
    kept = without_last_orders(bought)
    last = {p: max(r[2:0:-1] for r in rows if r[0] == p) for p in {r[0] for r in rows}}
    several = {p for p in last if len({r[1] for r in rows if r[0] == p}) > 1}
    want = sorted(r for r in rows if r[0] not in several or r[2:0:-1] != last[r[0]])
    assert sorted(map(tuple, kept.collect())) == want

    offers = defaultdict(dict)
    for r in recommend_products(kept, spark.createDataFrame(products, "product_id string, product_category_name string")).collect():
        offers[r.customer_unique_id][r.rank] = r.product_id
    own = defaultdict(set)
    for person, _, _, product in want:
        own[person].add(product)
    known = {r[3] for r in want}
    for person, products_owned in own.items():
        offered = offers.get(person, {})
        assert sorted(offered) == list(range(1, min(10, len(known - products_owned)) + 1))
        assert len(set(offered.values())) == len(offered) and not products_owned & set(offered.values())
    assert offers["p0"] != offers["p1"] and sum(p.startswith("lamps") for p in offers["p0"].values()) >= 5

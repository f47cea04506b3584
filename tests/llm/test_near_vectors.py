"""Near-duplicate vectors against the cosine of every pair."""

from __future__ import annotations

import numpy as np
import pytest

from emporium.llm import links
from emporium.llm.near_vectors import bucket_plan, group_near_vectors, likely_pairs, rotation, vector_code


def by_hand(vectors):
    usable = [v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v) for v in vectors]
    near = np.zeros((len(vectors), len(vectors)), bool)
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors):
            if i != j and usable[i] and usable[j] and len(a) == len(b):
                a, b = np.array(a, float), np.array(b, float)
                near[i, j] = a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.95
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.array([min([group[i], *group[near[i]]]) for i in range(len(vectors))])
    return near.sum(axis=1), group


@pytest.mark.parametrize("part_rows", [500, 9])
def test_groups_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(links, "PART_ROWS", part_rows)
    generator = np.random.default_rng(2)
    vectors = []
    for _ in range(60):
        base = generator.standard_normal(32)
        for _ in range(generator.integers(1, 9)):
            vectors.append((base + generator.uniform(0, 0.35) * generator.standard_normal(32)).astype("f4").tolist())
    # Made up for the test: vectors without a direction, copies, other sizes.
    vectors += [None, [], [0.0] * 32, [0.0] * 32, [None, *[1.0] * 31], [float("nan")] * 32, [float("inf")] * 32,
                vectors[0], vectors[0], [2 * x for x in vectors[0]], [1.0], [3.0], [-1.0], [1.0, 0.1], [1.0, 0.2]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, item string").repartition(3)
    got = {r.record.vec_id: r for r in group_near_vectors(frame).collect()}
    n_links, group = by_hand(vectors)
    assert [got[i].n_links for i in range(len(vectors))] == n_links.tolist()
    assert [got[i].group_id for i in range(len(vectors))] == group.tolist()
    assert all(r.kept == (i == r.group_id) for i, r in got.items())


def test_no_vectors(spark):
    assert group_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_more_rows_take_more_bits_and_tables():
    plans = [bucket_plan(n, 0.95) for n in (0, 1_000, 1_000_000, 10 ** 10)]
    assert plans == sorted(plans) and plans[0][1] >= 1


def test_codes_miss_no_similar_pair_and_rule_out_others():
    generator = np.random.default_rng(3)
    base = generator.standard_normal((300, 256))
    vectors = np.concatenate([base, base[:150] + 0.3 * generator.standard_normal((150, 256))])
    codes = [vector_code(v) for v in vectors]
    assert len(codes[0]) == 8 + 256
    may_link = set(zip(*(x.tolist() for x in likely_pairs(codes))))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = set(zip(*(x.tolist() for x in np.nonzero(np.triu(unit @ unit.T >= 0.95, 1)))))
    assert near and near <= may_link and len(may_link) < 1000


def test_estimates_are_unbiased():
    """Over many vectors of one cosine, signs times vector over the correction factor gives it on average."""
    generator = np.random.default_rng(4)
    estimates = []
    for _ in range(3000):
        a, b = np.linalg.qr(generator.standard_normal((64, 2)))[0].T
        turned = np.stack([a, 0.8 * a + 0.6 * b]) @ rotation(64)
        signs = np.sign(turned[0]) / 8
        estimates.append(signs @ turned[1] / (signs @ turned[0]))
    assert abs(np.mean(estimates) - 0.8) < 0.005

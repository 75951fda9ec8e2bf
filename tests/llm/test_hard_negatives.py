"""Hard negatives against a plain search through all items."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landkeep.llm import hard_negatives
from landkeep.llm.hard_negatives import items_of, mine_hard_negatives


def expected_negatives(rows):
    items = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        item = (label, [math.floor(256 * x) for x in vector])
        items[vec_id] = min(item, items.get(vec_id, item))
    found = []
    for anchor, (label, vector) in items.items():
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in items.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            found += [(anchor, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(fitting, 1)]
    return found


@pytest.mark.parametrize("cell_components", [1 << 22, 200])  # the second deals items and anchors into many parts
def test_negatives_equal_a_full_search(spark, monkeypatch, cell_components):
    monkeypatch.setattr(hard_negatives, "CELL_COMPONENTS", cell_components)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) / (1 + i % 3)).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(40)]  # ties
    rows += [(500, None, 1), (510, [1.0, None], 1), (520, [1.0, float("nan")], 1), (530, [float("inf")], 1), (540, [1.0, 2.0], None), (None, [1.0], 1)]
    rows += [(550, [], 1), (560, [0.5, 1.0], 0), (560, [0.5, 0.0], 2), rows[10], rows[10]]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, embedding array<double>, label int, id string")
    found = mine_hard_negatives(items_of(table, "vec_id", "embedding", F.col("label")), F.col("id") % 10 == 0).collect()
    assert sorted(tuple(row) for row in found) == sorted(expected_negatives(rows))


def test_every_part_of_the_items_meets_the_anchors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).tolist(), i % 3) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # as with tables too large for one task
    try:
        found = mine_hard_negatives(items_of(table, "vec_id", "embedding", F.col("label")), F.col("id") % 10 == 0).collect()
    finally:
        spark.conf.unset(key)
    assert sorted(tuple(row) for row in found) == sorted(expected_negatives(rows))


def test_scores_beyond_the_whole_numbers_of_doubles(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=8) * 2**21
    rows = [(i, (centre + rng.normal(size=8) * 2 ** (i % 20)).tolist(), i % 3) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    expected = expected_negatives(rows)
    assert max(row[4] for row in expected) > 2**59
    found = mine_hard_negatives(items_of(table, "vec_id", "embedding", F.col("label")), F.col("id") % 10 == 0).collect()
    assert sorted(tuple(row) for row in found) == sorted(expected)


def test_inner_products_are_exact_up_to_64_bits():
    rng = np.random.default_rng(4)
    for bits in (5, 26, 30, 31, 40, 62):
        left, right = (rng.integers(-(2**bits), 2**bits, size=(20, 7)) for _ in range(2))
        most = 2**63 - 1
        exact = [[min(max(sum(int(a) * int(b) for a, b in zip(x, y)), -most), most) for y in right] for x in left]
        assert hard_negatives.inner_products(left, right).tolist() == exact


def test_a_close_cluster_ends_its_walk_early():
    rng = np.random.default_rng(2)
    near, far = np.array([1000.0, 0, 0]) + rng.normal(size=(40, 3)), np.array([0, 1000.0, 0]) + rng.normal(size=(5000, 3))
    looked_at = []

    def allowed(anchors, items):
        looked_at.append(len(items))
        return np.ones((len(anchors), len(items)), bool)

    anchors, items = near[:4], np.concatenate([near, far])
    nothing = np.full(4, np.inf)
    row, _, score = hard_negatives.walk(anchors, -nothing, nothing, items, np.arange(len(items)), allowed, np.array([1.0, 0, 0]), 5)
    assert sorted(score) == sorted(np.sort(anchors @ items.T, axis=1)[:, -5:].ravel()) and len(row) == 20
    assert sum(looked_at) <= len(items)


def test_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert mine_hard_negatives(items_of(table, "vec_id", "embedding", F.col("label")), F.col("id") % 100 == 0).count() == 0

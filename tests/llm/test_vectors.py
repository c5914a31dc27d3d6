"""Vector operators against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolens.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>"
#: Rows without a direction, of another length, and repeated rows.
ODD = [(9001, None), (9002, [0.0] * 16), (9003, [1.0, None] + [0.0] * 14), (9004, [float("nan")] * 16),
       (9005, [float("inf")] + [0.0] * 15), (9006, []), (9007, [1.0, 2.0]), (9008, [2.0, 4.0]), (None, [1.0] * 16)]


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(4)
    v = r.standard_normal((700, 16))
    v[300:400] = v[:100] + r.standard_normal((100, 16)) * r.uniform(0, .6, (100, 1))  # around the limit
    v[400:500] = v[0] + r.standard_normal((100, 16)) * .05  # one dense group
    v[500:520] = v[1] * 3  # copies of another length
    v[520:540] = v[2]
    return v.astype(np.float32)


def cosines(v):
    u = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    return u @ u.T


@pytest.mark.parametrize("bucket_rows", [4096, 30])
def test_near_duplicates_equal_all_pairs(spark, vectors, monkeypatch, bucket_rows):
    monkeypatch.setattr(near_vectors, "BUCKET_ROWS", bucket_rows)  # a small number splits the buckets
    near = cosines(vectors) >= 0.9
    np.fill_diagonal(near, False)
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)] + ODD, SCHEMA)
    got = {r["vec_id"]: r for r in near_vectors.near_duplicates(rows).collect()}
    assert len(got) == len(vectors) + len(ODD)
    found = sum(got[i]["n_links"] for i in range(len(vectors)))
    assert 0.99 * near.sum() <= found <= near.sum()
    assert all(got[i]["n_links"] <= near[i].sum() for i in range(len(vectors)))
    group = np.arange(len(vectors))
    for _ in group:
        group = np.minimum(group, np.where(near, group, len(group)).min(axis=1))
    assert np.mean([got[i]["component_id"] == g for i, g in enumerate(group)]) > 0.99
    assert got[9007]["n_links"] == got[9008]["n_links"] == 1 and got[9008]["component_id"] == 9007
    for i in (9001, 9002, 9003, 9004, 9005, 9006):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert near_vectors.near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [8192, 100])
def test_nearest_reach_the_recall_of_brute_force(spark, vectors, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "VECTOR_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", max(5, block_rows // 20))
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)] + ODD, SCHEMA)
    got = defaultdict(list)
    for r in neighbours.nearest(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r)
    all_cosines, hits = cosines(vectors), 0
    for i in range(0, len(vectors), 10):
        near = all_cosines[i].copy()
        near[i] = -2
        best = set(np.lexsort((np.arange(len(near)), -near.round(12)))[:5])
        hits += len(best & {r["vec_id"] for r in got[i]})
        assert [r["rank"] for r in got[i]] == [1, 2, 3, 4, 5]
        assert all(r["score"] == pytest.approx(near[r["vec_id"]], abs=1e-12) for r in got[i])
        order = [(-r["score"], r["vec_id"]) for r in got[i]]
        assert order == sorted(order)
    assert hits >= 0.95 * 5 * len(range(0, len(vectors), 10))
    assert [r["vec_id"] for r in got[520]] == [2, 521, 522, 523, 524]  # ties go to the smaller id


def test_copies_do_not_end_the_search_early(spark):
    """Nearly half of all rows are one vector; the others' neighbours are found all the same."""
    r = np.random.default_rng(7)
    v = r.standard_normal((2000, 64))
    v[r.permutation(2000)[:900]] = v[3]
    hits, near = 0, cosines(v.astype(np.float32))
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v.astype(np.float32))], SCHEMA)
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0).collect()
    for i in range(0, 2000, 20):
        near[i, i] = -2
        fifth = np.sort(near[i])[-5]
        hits += sum(q["score"] >= fifth - 1e-9 for q in found if q["query_id"] == i)
    assert len(found) == 500 and hits >= 0.95 * 500


def test_few_candidates_are_all_returned(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0]), (3, None)], SCHEMA)
    got = neighbours.nearest(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 0.0), (1, -1.0)]
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0

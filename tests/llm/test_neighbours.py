"""Nearest neighbours against a search through all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwash.llm import neighbours
from cardwash.llm.neighbours import hadamard, nearest_buckets, nearest_neighbours, widths

VECTORS = "vec_id long, embedding array<double>, rank int"


def brute_force(rows, queries, k=10):
    sound = {i: np.array(v, float) for i, v, *_ in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in sound:
            near = sorted((float(np.sqrt(((v - sound[q]) ** 2).sum())), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))
            out[q] = near[:k]
    return out


def found(frame, k=10):
    out = {}
    for r in nearest_neighbours(frame.where(F.col("vec_id") % 10 == 0), frame, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_transform_keeps_distances_and_own_bucket_is_best():
    x = np.random.default_rng(1).standard_normal((50, 16))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    width = widths(3_000_000, 16)
    assert len(width) > 1
    some, all_ = nearest_buckets(x, 0, width, 40), nearest_buckets(x, 0, width, int(np.prod(width)))
    assert (some == all_[:, :40]).all() and (np.sort(all_, 1) == np.arange(np.prod(width))).all()


@pytest.mark.parametrize("block", [7, 4096])
def test_finds_most_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    pick = np.random.default_rng(block)
    centres = pick.standard_normal((30, 24)) * pick.uniform(0.1, 9, (30, 1))  # of very different lengths
    rows = [(i, (centres[i % 30] + 0.4 * pick.standard_normal(24)).tolist(), 1) for i in range(1500)]
    true, got = brute_force(rows, range(0, 1500, 10)), found(spark.createDataFrame(rows, VECTORS))
    assert got.keys() == true.keys() and all(len(x) == 10 for x in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in true[q]}) for q in true)
    assert hits >= 0.9 * 10 * len(true)
    assert all(abs(s - np.linalg.norm(np.array(rows[q][1]) - rows[i][1])) < 1e-12 for q in got for s, i in got[q])


def test_odd_vectors(spark):
    same = [1.0, 2.0, 0.0]
    rows = [(i, same, 0) for i in range(40)] + [(40, [0.0] * 3, 0), (41, None, 0), (50, [1.0, None, 0.0], 0), (60, [float("nan"), 1.0, 1.0], 0)]
    rows += [(70, [float("inf"), 1.0, 0.0], 0), (80, [], 0), (90, [3.0], 0), (91, [-4.0], 0), (100, [1.0, 2.5, 0.0], 0), (None, same, 0)]
    assert found(spark.createDataFrame(rows, VECTORS)) == brute_force(rows, range(0, 101, 10))


def test_small_tables(spark):
    assert found(spark.createDataFrame([], VECTORS)) == {}
    assert found(spark.createDataFrame([(10, [1.0, 1.0], 0)], VECTORS)) == {}
    rows = [(10, [1.0, 1.0], 0), (11, [-1.0, 5.0], 0), (20, [2.0, 1.0], 0)]
    assert found(spark.createDataFrame(rows, VECTORS)) == brute_force(rows, [10, 20])

"""Vector operators against all pairs, with copies, dense groups and vectors that cannot be compared."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.llm import components, nearest, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, v string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((900, 16)).astype(np.float32)
    x[100:300] = x[0] + 0.05 * rng.standard_normal((200, 16))  # a dense group
    x[300:340] = x[1]  # exact copies
    x[340:380] = x[2:42] * 3 + 0.1 * rng.standard_normal((40, 16))
    return x


@pytest.fixture(scope="module")
def rows(spark, vectors):
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    data = [(i, v.tolist(), 0, "x", "y") for i, v in enumerate(vectors)] + [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(data, SCHEMA).repartition(3).cache()


def test_vector_groups_match_all_pairs(rows, vectors):
    x = vectors.astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    np.fill_diagonal(close, True)
    label = np.arange(len(x))
    while not (label == (new := np.where(close, label[None, :], len(x)).min(axis=1))).all():
        label = new
    expected = {i: (int(close[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(x))}
    expected |= {1000 + i: (0, 1000 + i, True) for i in range(7)}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.vector_groups(rows).collect()}
    assert found == expected


def test_links_are_found_where_vectors_lie_close_together(spark):
    rng = np.random.default_rng(6)

    def turned(x: np.ndarray, cosine: float) -> np.ndarray:
        """Unit vectors at ``cosine`` to each row of ``x``."""
        y = rng.standard_normal(x.shape)
        y -= (y * x).sum(axis=1, keepdims=True) * x
        return cosine * x + np.sqrt(1 - cosine**2) * y / np.linalg.norm(y, axis=1, keepdims=True)

    centre = np.eye(1, 128)
    crowd = turned(np.repeat(centre, 6000, axis=0), 0.9**0.5)  # any two at a cosine of about 0.9
    x = np.vstack([crowd, turned(crowd[:1000], 0.951), rng.standard_normal((11000, 128))])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    component = {r.vec_id: r.component_id for r in vector_dedup.vector_groups(rows).select("vec_id", "component_id").collect()}
    assert [i for i in range(1000) if component[i] != component[6000 + i]] == []


def test_nearest_has_high_recall_and_exact_scores(rows, vectors):
    found = nearest.nearest(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    x, hits = vectors.astype(np.float64), 0
    by_query: dict[int, list] = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append(r)
        assert np.isclose(r.score, x[r.query_id] @ x[r.vec_id], rtol=1e-12) and r.vec_id != r.query_id
    assert sorted(by_query) == list(range(0, 900, 20))
    for query, own in by_query.items():
        assert [r.rank for r in own] == list(range(1, 21))
        scores = (x * x[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(900), -scores))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(by_query)


def test_nearest_finds_neighbours_in_other_leaves(rows, vectors, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 64)
    test_nearest_has_high_recall_and_exact_scores(rows, vectors)


def test_few_and_no_vectors(spark, rows):
    some = nearest.nearest(rows.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert [r.rank for r in some] == [1, 2, 3, 4]
    none = rows.limit(0)
    assert nearest.nearest(none, F.col("vec_id") == 0).count() == 0
    assert vector_dedup.vector_groups(none).count() == 0


def test_vectors_meet_those_of_their_own_length(spark):
    data = [(0, [1.0, 2.0, 3.0]), (1, [3.0, 1.0, 1.0]), (2, [1.0, 2.0, 3.0]), (3, [2.0, 1.0]), (4, [4.0, 2.0]), (5, [1.0])]
    rows = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    groups = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.vector_groups(rows).collect()}
    assert groups == {0: (1, 0), 1: (0, 1), 2: (1, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
    found = nearest.nearest(rows, F.col("vec_id").isin(0, 3, 5)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 2, 14.0), (0, 2, 1, 8.0), (3, 1, 4, 10.0)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 500: 500}


def test_paired_blocks_let_all_rows_of_a_group_meet(spark):
    rows = spark.range(100).withColumn("g", F.when(F.col("id") < 90, 1).otherwise(2))
    together: dict[tuple, set[int]] = {}
    for r in components.paired_blocks(rows, "g", "id", 20).collect():
        together.setdefault((r.g, r.block_a, r.block_b), set()).add(r.id)
    met = {(a, b) for ids in together.values() for a in ids for b in ids}
    assert met == {(a, b) for a in range(100) for b in range(100) if (a < 90) == (b < 90)}
    assert max(map(len, together.values())) < 80

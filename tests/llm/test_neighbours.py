"""Test nearest neighbour search against a brute-force inner product search."""

import numpy as np
import pytest

from cropledger.llm import neighbours
from cropledger.llm.cross_polytope import (
    CrossPolytopeHash,
    QuerySearch,
    Shard,
    hadamard,
)
from cropledger.llm.neighbours import build_index, nearest_neighbours
from cropledger.llm.queries import embedding_neighbours, read_table
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors: np.ndarray, k: int = 20) -> list[tuple]:
    """Return the exact top-k neighbours of every twentieth vector, using row indices as ids."""
    rows = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_k = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def search(spark, vectors: np.ndarray, **search_options) -> list:
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return nearest_neighbours(
        build_index(df), df.filter("vec_id % 20 = 0"), 20, **search_options
    ).collect()


def assert_recall(actual: list, vectors: np.ndarray) -> None:
    expected = brute_force_neighbours(vectors)
    assert len(actual) == len(expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    exact_scores = [
        vectors[row.query_id].astype(float) @ vectors[row.vec_id].astype(float)
        for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_sample_recall(spark, sample_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, sample_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    assert_recall(embedding_neighbours(spark, sample_dir).collect(), vectors)


@pytest.mark.parametrize(("dimensions", "spread"), [(64, 0.0), (100, 0.7), (5, 0.3)])
def test_recall_with_many_shards_and_varying_norms(
    spark, monkeypatch, dimensions, spread
):
    monkeypatch.setattr(neighbours, "SHARD_CELLS", 1 << 15)
    monkeypatch.setattr(neighbours, "SHARDS_PER_TASK", 3)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_CELLS", 1)
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(4000, dimensions)) * rng.lognormal(0, spread, (4000, 1))
    ).astype(np.float32)
    assert_recall(search(spark, vectors), vectors)


def test_full_recall_is_exact_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 24)).astype(np.float32)
    vectors[::3] = vectors[0]
    assert_same_rows(
        search(spark, vectors, recall=1.0), brute_force_neighbours(vectors)
    )


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(200, 64)), 50, axis=0) + 0.4 * rng.normal(
        size=(10_000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hash_family = CrossPolytopeHash(64, tables=32, seed=0)
    shard, (first_orders, second_orders) = Shard.build(
        np.arange(10_000), vectors, hash_family
    ), hash_family.vertex_orders(vectors[:1])
    query = QuerySearch(0, vectors[0], first_orders[0], second_orders[0], k=20)
    query.visit(shard, hash_family, hash_family.probe_plan(0.95), exclude_own_id=True)
    assert query.compared < 300
    assert query.ids.tolist() == np.argsort(-vectors @ vectors[0])[1:21].tolist()


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(5):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert hadamard(np.eye(32, dtype=np.float32)) == pytest.approx(matrix / 32**0.5)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -1.0]),
        (2, [3.0]),
        (3, [0.0, 1.0]),
        (3, [1.0, 1.0]),
        (0, [1.0, 2.0]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (20, None),
        (40, []),
        (60, [0.0, -0.0]),
        (80, [1.0, None]),
    ]
    rows += [(4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0])]
    df = with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    actual = nearest_neighbours(build_index(df), df.filter("vec_id % 20 = 0"), 20)
    assert_same_rows(actual, [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -3.0)])


def test_handles_empty_and_single_vector_tables(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_df = spark.createDataFrame([(0, [1.0, 1.0])], VECTORS_SCHEMA)
    index = build_index(single_df)
    assert nearest_neighbours(build_index(empty_df), single_df, 5).isEmpty()
    assert (
        nearest_neighbours(index, empty_df, 5).isEmpty()
        and nearest_neighbours(index, single_df, 5).isEmpty()
    )
    assert nearest_neighbours(index, single_df, 5, exclude_own_id=False).collect() == [
        (0, 1, 0, 2.0)
    ]

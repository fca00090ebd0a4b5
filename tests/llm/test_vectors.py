"""Tests for nearest-neighbour search and embedding deduplication against brute-force results."""

import math

import duckdb
import numpy as np
import pytest

from shelfcast.llm.definitions import EMBEDDING_COMPONENTS_SQL
from shelfcast.llm.embedding_dedup import Tile, embedding_near_duplicates
from shelfcast.llm.kmeans_tree import KMeansTree
from shelfcast.llm.neighbours import IndexSettings, VectorIndex
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import stored, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"
EMBEDDING_DIM = 12
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    *([value] + [1.0] * (EMBEDDING_DIM - 1) for value in (None, math.nan, math.inf)),
]


def make_clustered_vectors(count, cluster_std, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(20, EMBEDDING_DIM)) * np.linspace(
        2, 0.3, EMBEDDING_DIM
    )
    vectors = centroids[rng.integers(20, size=count)] + cluster_std * rng.normal(
        size=(count, EMBEDDING_DIM)
    )
    return (vectors * rng.lognormal(0, 0.4, size=(count, 1))).astype(np.float32)


def test_search_meets_recall_target_with_exact_scores_despite_duplicate_vectors(spark):
    vectors = make_clustered_vectors(3000, 0.6, seed=1)
    vectors[::3] = 2 * vectors[0]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate([*vectors.tolist(), *INVALID_EMBEDDINGS, [1.0]])
    ]
    df = with_conflicting_columns(stored(spark, rows, SCHEMA))
    index = VectorIndex.build(
        df, IndexSettings(sample_rows=1500, leaf_rows=32, block_rows=150)
    )
    queries_df = df.where("vec_id % 5 = 0 OR vec_id >= 3000")
    results_pdf = (
        index.search(queries_df, 10)
        .toArrow()
        .to_pandas()
        .sort_values(["query_id", "rank"])
    )

    assert index.leaf_sizes.sum() == 3000
    assert index.calibrate(queries_df, 10).visits < len(index.leaf_sizes) / 4
    assert sorted(set(results_pdf["query_id"])) == list(range(0, 3000, 5))
    vectors_f64, recalls = vectors.astype(float), []
    for query_id, hits in results_pdf.groupby("query_id"):
        scores = (vectors_f64 * vectors_f64[query_id]).cumsum(axis=1)[:, -1]
        true_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:10]
        assert list(hits["rank"]) == list(range(1, 11))
        assert list(hits["score"]) == list(scores[hits["vec_id"]])
        assert list(hits["vec_id"]) == sorted(
            set(hits["vec_id"]) - {query_id}, key=lambda i: (-scores[i], i)
        )
        recalls.append(len(set(true_top_k) & set(hits["vec_id"])) / 10)
    assert np.mean(recalls) >= 0.93


def test_search_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(
    spark,
):
    rows = [
        (3, [1, 0], 0),
        (3, [1, 0], 0),
        (1, [1, 0], 0),
        (2, [-1, 0], None),
        (0, [2, 1], 0),
        (None, [9, 9], 0),
    ]
    df = stored(spark, rows, SCHEMA)
    results_df = VectorIndex.build(df).search(df.where("vec_id = 0"), 20)
    assert to_sorted_tuples(results_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]], ids=["empty", "single"])
def test_search_without_candidates_returns_no_neighbours(spark, rows):
    df = stored(spark, rows, SCHEMA)
    assert (
        to_sorted_tuples(
            VectorIndex.build(df).search(df, 5), "query_id", "rank", "vec_id", "score"
        )
        == []
    )


def test_traversal_visits_every_leaf_once():
    vectors = make_clustered_vectors(800, 0.5, seed=2).astype(float)
    tree = KMeansTree.fit(vectors, branching=3, leaf_rows=20, seed=0)
    assert sorted(tree.best_bins_first(vectors[0])) == list(range(tree.leaf_count))
    assert (
        KMeansTree.fit(np.ones((100, 3)), branching=3, leaf_rows=20, seed=0).leaf_count
        == 1
    )


def test_near_duplicates_match_reference_sql_across_multiple_tiles(spark):
    vectors = make_clustered_vectors(600, 0.45, seed=3)
    vectors[::3] = vectors[0]
    edge_cases = [*INVALID_EMBEDDINGS, *INVALID_EMBEDDINGS, [1.0, 0.0], [1.0, 0.1]]
    rows = [
        (vec_id, vector, [1, 1, 1, 2, None][vec_id % 5])
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    df = stored(
        spark,
        [*rows, *((-1 - i, vector, 1) for i, vector in enumerate(edge_cases))],
        SCHEMA,
    )
    with duckdb.connect() as connection:
        connection.register("embeddings", df.toArrow())
        expected = connection.sql(EMBEDDING_COMPONENTS_SQL).to_arrow_table()
    assert len(set(expected["n_links"].to_pylist())) > 6
    assert_same_rows(
        embedding_near_duplicates(with_conflicting_columns(df), tile_rows=40), expected
    )


def test_duplicate_rows_match_each_other_and_null_id_is_not_kept(spark):
    df = stored(
        spark,
        [(1, [1, 0], 0), (1, [1, 0], 0), (None, [3, 0], 0), (2, [0, 1], 0)],
        SCHEMA,
    )
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True), (None, 2, 1, False)]
    assert to_sorted_tuples(embedding_near_duplicates(df)) == expected


def test_empty_table_has_no_near_duplicates(spark):
    assert embedding_near_duplicates(stored(spark, [], SCHEMA)).isEmpty()


def test_cosine_similarity_threshold_is_inclusive():
    basis = np.linalg.qr(np.random.default_rng(4).normal(size=(4, 4)))[0]
    tile = Tile.of(np.array([[3.0, 4, 0, 0], [1, 0, 0, 0]]), basis)
    left_indices = np.array([0])
    right_indices = np.array([1])
    assert len(tile.close_pairs(left_indices, right_indices, 0.6)[0]) == 1
    assert (
        len(tile.close_pairs(left_indices, right_indices, np.nextafter(0.6, 1))[0]) == 0
    )

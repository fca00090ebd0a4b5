"""Approximate nearest neighbour search by inner product, using a k-means tree with a calibrated probe count.

The tree is fitted on a bounded sample and each vector is stored with its leaf id. Exact search on a sample of queries
provides ground truth, and the probe count is increased until they reach the target recall. All queries then probe that
many leaves. Queries and vectors are cogrouped in bounded blocks, so neither side is broadcast and skewed leaves are
split across tasks.
"""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)

from shelfcast.execution import repartition_for_fanout
from shelfcast.llm.groups import bounded_sample
from shelfcast.llm.kmeans_tree import KMeansTree
from shelfcast.llm.tasks import Batches, map_batches
from shelfcast.llm.vectors import (
    as_matrix,
    most_common_dimension,
    is_valid_vector,
    paired_products,
)
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.scratch import materialize

_log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_BLOCK_PAIR_KEY = ("cell", "row_block", "query_block")
_MIN_SAMPLES_PER_LEAF = 16
_QUERY_BATCH_SIZE = 256
# Relative to the product of two vectors' norms; well above the rounding error of their inner product.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building and searching the index.

    Attributes:
        sample_rows: Maximum number of vectors used to fit the tree. Bounds the size of the broadcast tree.
        branching: Maximum number of children per node.
        leaf_rows: Approximate maximum number of vectors per leaf, limited by the resolution of the sample.
        recall: Target fraction of the true neighbours to retrieve.
        calibration_queries: Maximum number of queries searched by brute force to measure recall.
        block_rows: Approximate maximum number of vectors, and of queries, compared in one task.
        seed: Random seed for both samples and for clustering.
    """

    sample_rows: int = 50_000
    branching: int = 16
    leaf_rows: int = 128
    recall: float = 0.95
    calibration_queries: int = 256
    block_rows: int = 8192
    seed: int = 42


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall measured against brute-force search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """The materialized ``rows`` (``vec_id``, ``embedding``, ``leaf``) and the k-means tree that indexes them.

    Both indexed rows and queries are dropped if the id is null, or if the vector is null, zero, has a null or
    non-finite component, or does not match the most common dimension in the index. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """

    rows: DataFrame
    tree: Broadcast[KMeansTree]
    leaf_sizes: np.ndarray
    width: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Fit the tree on a sample of ``vectors`` and materialize all valid vectors with their leaf ids."""
        valid_df = materialize(_clean_vectors(vectors))
        dimension, num_vectors = most_common_dimension(valid_df)
        valid_df = valid_df.filter(array_size("embedding") == dimension)
        sample = (
            bounded_sample(valid_df, "vec_id", settings.sample_rows, settings.seed)
            .toArrow()
            .sort_by("vec_id")
        )
        points = as_matrix(sample["embedding"]) if num_vectors else np.empty((0, 0))
        leaf_rows = max(
            _MIN_SAMPLES_PER_LEAF,
            settings.leaf_rows * len(sample) // max(num_vectors, 1),
        )
        fitted_tree = KMeansTree.fit(
            points, settings.branching, leaf_rows, settings.seed
        )
        tree = vectors.sparkSession.sparkContext.broadcast(fitted_tree)

        def assign_leaves(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "leaf",
                    pa.array(tree.value.leaves_of(as_matrix(batch["embedding"]))),
                )

        indexed_df = materialize(
            map_batches(valid_df, assign_leaves, f"{valid_df.schema.toDDL()}, leaf int")
        )
        leaf_sizes = np.zeros(fitted_tree.leaf_count, np.int64)
        for leaf, size in indexed_df.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(indexed_df, tree, leaf_sizes, dimension, settings)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find each query's ``k`` approximate nearest neighbours (all if there are fewer), excluding its own id.

        ``queries`` must have ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank`` (1-based, ties broken
        by smaller id), ``vec_id`` and ``score`` (the exact inner product). The result is empty if there are no queries
        or no indexed vectors.
        """
        queries = materialize(self._searchable(queries))
        calibration = self.calibrate(queries, k)
        _log.info(
            "%d of %d leaves give a recall of %.3f",
            calibration.visits,
            len(self.leaf_sizes),
            calibration.recall,
        )
        if not calibration.visits:
            return create_literal_df(queries.sparkSession, [], _RESULT_SCHEMA)
        cells = _cells(self.leaf_sizes, self.settings.block_rows)
        route = partial(
            _route_queries,
            self.tree,
            self.leaf_sizes.tolist(),
            cells.tolist(),
            calibration.visits,
            k,
        )
        routed_schema = f"{queries.schema.toDDL()}, cell int, leaves array<int>"
        routed_queries = materialize(
            map_batches(repartition_for_fanout(queries, "vec_id"), route, routed_schema)
        )
        return _rank_candidates(self._scan(routed_queries, cells, k), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(self, queries: DataFrame, k: int) -> Calibration:
        """Increase the probe count until mean recall on sampled ``queries``, minus two standard errors, meets the target."""
        settings = self.settings
        sample = bounded_sample(
            self._searchable(queries),
            "vec_id",
            settings.calibration_queries,
            settings.seed + 1,
        )
        sample = sample.toArrow().sort_by("vec_id")
        if not len(sample):
            return Calibration(0, 1.0)
        ground_truth = self._leaves_of_true_neighbours(sample, k)
        traversals = [
            (self.tree.value.best_bins_first(query), ground_truth[query_id])
            for query_id, query in zip(
                sample["vec_id"].to_pylist(),
                as_matrix(sample["embedding"]),
                strict=True,
            )
            if query_id in ground_truth
        ]
        if not traversals:
            return Calibration(1, 1.0)
        recalls = np.zeros(len(traversals))
        for num_probes in range(1, len(self.leaf_sizes) + 1):
            recalls += [
                hits_per_leaf[next(leaves)] / hits_per_leaf.total()
                for leaves, hits_per_leaf in traversals
            ]
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= settings.recall
            ):
                break
        return Calibration(num_probes, float(recalls.mean()))

    def _searchable(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(array_size("embedding") == self.width)

    def _leaves_of_true_neighbours(
        self, queries: pa.Table, k: int
    ) -> dict[int, Counter[int]]:
        """Run brute-force search for a bounded set of queries and count each query's true neighbours per leaf."""
        broadcast_queries = self.rows.sparkSession.sparkContext.broadcast(queries)

        def brute_force_search(batches: Batches) -> Batches:
            top_k = []
            for batch in batches:
                top_k = [
                    _top_k_per_query(
                        pa.concat_tables(
                            [
                                *top_k,
                                _search_block(
                                    broadcast_queries.value, pa.table(batch), k
                                ),
                            ]
                        ),
                        k,
                    )
                ]
            for table in top_k:
                yield from table.to_batches()

        neighbour_counts: dict[int, Counter[int]] = defaultdict(Counter)
        for neighbour in _rank_candidates(
            map_batches(self.rows, brute_force_search, _CANDIDATE_SCHEMA), k
        ).collect():
            neighbour_counts[neighbour.query_id][neighbour.leaf] += 1
        return neighbour_counts

    def _scan(self, visits: DataFrame, cells: np.ndarray, k: int) -> DataFrame:
        """Split each cell's vectors and routed queries into blocks, and return each query's top ``k`` per block pair."""
        spark = visits.sparkSession
        block_rows = self.settings.block_rows
        row_blocks = (
            np.ceil(np.bincount(cells, self.leaf_sizes) / block_rows)
            .astype(int)
            .tolist()
        )
        block_counts = [
            {
                "cell": cell,
                "row_blocks": row_blocks[cell],
                "query_blocks": math.ceil(num_queries / block_rows),
            }
            for cell, num_queries in visits.groupBy("cell").count().collect()
        ]
        num_block_pairs = sum(
            cell["row_blocks"] * cell["query_blocks"] for cell in block_counts
        )
        num_partitions = max(
            1, min(num_block_pairs, int(spark.conf.get("spark.sql.shuffle.partitions")))
        )

        def group_by_block_pair(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            return (
                df.join(
                    broadcast(
                        create_literal_df(
                            spark,
                            block_counts,
                            "cell int, row_blocks int, query_blocks int",
                        )
                    ),
                    "cell",
                )
                .withColumn(salt_col, pmod(F.hash("vec_id"), col(f"{salt_col}s")))
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
                )
                .repartition(num_partitions, *_BLOCK_PAIR_KEY)
                .groupBy(*_BLOCK_PAIR_KEY)
            )

        leaf_cells = [
            {"leaf": leaf, "cell": cell} for leaf, cell in enumerate(cells.tolist())
        ]
        vectors = self.rows.join(
            broadcast(create_literal_df(spark, leaf_cells, "leaf int, cell int")),
            "leaf",
        )
        cogrouped = group_by_block_pair(visits, "query_block", "row_block").cogroup(
            group_by_block_pair(vectors, "row_block", "query_block")
        )
        return cogrouped.applyInArrow(
            lambda queries, rows: _search_block(queries, rows, k), _CANDIDATE_SCHEMA
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _cells(leaf_sizes: np.ndarray, max_rows: int) -> np.ndarray:
    """Group adjacent leaves into cells of up to ``max_rows`` vectors, so queries are routed per cell, not per leaf."""
    cells, cell, cell_size = [], 0, 0
    for leaf_size in leaf_sizes.tolist():
        if cell_size and cell_size + leaf_size > max_rows:
            cell, cell_size = cell + 1, 0
        cell_size += leaf_size
        cells.append(cell)
    return np.array(cells)


def _route_queries(
    tree: Broadcast[KMeansTree],
    leaf_sizes: list[int],
    cells: list[int],
    visits: int,
    k: int,
    batches: Batches,
) -> Batches:
    """Emit one row per query and cell, listing the leaves to probe in that cell.

    Probing continues past ``visits`` leaves if needed to cover more than ``k`` vectors.
    """

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, num_candidates = [], 0
        for num_probes, leaf in enumerate(tree.value.best_bins_first(query), start=1):
            if leaf_sizes[leaf]:
                leaves.append(leaf)
                num_candidates += leaf_sizes[leaf]
            if num_probes >= visits and num_candidates > k:
                break
        return sorted(leaves)

    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch.slice(start, _QUERY_BATCH_SIZE)
            routes = [
                (query_idx, cell, list(leaves))
                for query_idx, query in enumerate(as_matrix(queries["embedding"]))
                for cell, leaves in groupby(select_leaves(query), cells.__getitem__)
            ]
            query_indices, cell_column, leaves_column = zip(*routes, strict=True)
            routed = queries.take(list(query_indices)).append_column(
                "cell", pa.array(cell_column, pa.int32())
            )
            yield routed.append_column(
                "leaves", pa.array(leaves_column, pa.list_(pa.int32()))
            )


def _search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` among the ``rows`` in its ``leaves``, or among all rows if that column is absent."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "leaf": pa.int32(),
        }
    )
    results = [schema.empty_table()]
    if not len(rows):
        return results[0]
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = as_matrix(rows["embedding"])
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        query_matrix = as_matrix(batch["embedding"])
        if "leaves" in batch.column_names:
            scores = _score_probed_leaves(
                query_matrix, batch["leaves"], vectors, leaves
            )
        else:
            scores = query_matrix @ vectors.T
        scores[query_ids[:, None] == ids] = -np.inf
        kth_scores = np.partition(scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        thresholds = np.maximum(
            kth_scores - _TOLERANCE * max_norm * np.linalg.norm(query_matrix, axis=1),
            np.finfo(float).min,
        )
        query_idx, vector_idx = np.nonzero(scores >= thresholds[:, None])
        exact_scores = paired_products(query_matrix, vectors, query_idx, vector_idx)
        results.append(
            _top_k_per_query(
                pa.table(
                    [
                        query_ids[query_idx],
                        ids[vector_idx],
                        exact_scores,
                        leaves[vector_idx],
                    ],
                    schema=schema,
                ),
                k,
            )
        )
    return pa.concat_tables(results)


def _score_probed_leaves(
    queries: np.ndarray, probes: pa.ListArray, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its probed leaves. All other scores are ``-inf``."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    probe_query_idx = np.repeat(
        np.arange(len(queries)), probes.value_lengths().to_numpy()
    )
    probed_leaves = probes.flatten().to_numpy()
    for leaf in np.unique(probed_leaves):
        query_idx = probe_query_idx[probed_leaves == leaf]
        leaf_slice = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        scores[query_idx, leaf_slice] = queries[query_idx] @ vectors[leaf_slice].T
    return scores


def _top_k_per_query(candidates: pa.Table, k: int) -> pa.Table:
    ordered = candidates.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(ordered)) - np.searchsorted(query_ids, query_ids) < k
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Rank candidates by score and keep the top ``k`` per query.

    Spark applies the limit before the shuffle, so each task shuffles at most ``k`` rows per query.
    """
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)

"""Near-duplicate embedding detection using a tiled cosine similarity join with PCA-based pruning.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity. Each label's vectors are sorted
along the first axis and split into tiles, and each tile pair is one task. Dot products are accumulated over the leading
axes first. The remaining axes contribute at most the product of the suffix norms, so most pairs are pruned early.
Pruning is exact: there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
)

from shelfcast.execution import repartition_for_fanout
from shelfcast.llm.arrays import to_list_array
from shelfcast.llm.components import union_components, with_component_minimum
from shelfcast.llm.groups import join_groups, summarize_groups
from shelfcast.llm.tasks import Batches, map_batches
from shelfcast.llm.vectors import (
    as_matrix,
    most_common_dimension,
    is_valid_vector,
    paired_products,
)
from shelfcast.sources.scratch import materialize

MIN_COSINE = 0.93
TILE_ROWS = 4096

# Well above the floating-point error of a cosine. Bounds are widened by this margin, and similarities within it of the
# threshold are recomputed.
_TOLERANCE = 1e-9
_STRIP_ROWS = 256
_EXACT_DUPLICATE_KEY = ["label", "embedding"]


def embedding_near_duplicates(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows matched directly), ``component_id``
    (minimum id in the connected component) and ``kept`` (whether that is the row's own id). Rows never match if their
    label is null or their vector is null, zero or has a null or non-finite element. Vectors of different dimensions
    never match. Duplicate rows match each other. A row with a null id can match, but is kept only if every id in its
    component is null. Other columns are ignored. Exact duplicates are compared once, and no task holds more than two
    tiles of ``tile_rows`` vectors.
    """
    input_df = vectors.select("vec_id", *_EXACT_DUPLICATE_KEY)
    valid_df = input_df.filter(col("label").isNotNull() & is_valid_vector("embedding"))
    aggregates = F.min("vec_id").alias("first"), F.count("*").alias("copies")
    groups = summarize_groups(valid_df, _EXACT_DUPLICATE_KEY, "vec_id", *aggregates)
    groups = materialize(groups.withColumn("node", monotonically_increasing_id()))

    broadcast_axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(groups))
    tiles = materialize(_build_tiles(groups, broadcast_axes.value, tile_rows))

    def compare_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, broadcast_axes.value, min_cosine)

    by_pair = repartition_for_fanout(
        _candidate_tile_pairs(tiles, min_cosine), "pair"
    ).groupBy("pair")
    matches = materialize(
        by_pair.applyInArrow(compare_pair, "node long, linked long, root long")
    )

    edges = matches.select(col("node").alias("left"), col("root").alias("right"))
    link_counts = groups.join(
        matches.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
    )
    components = with_component_minimum(
        groups.select("node", "first"), edges, "first", "component_id"
    )
    joined = join_groups(
        input_df,
        link_counts.join(components.drop("first"), "node"),
        _EXACT_DUPLICATE_KEY,
        "vec_id",
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        (coalesce("linked", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the PCA axes of the normalized vectors of the most common dimension, as columns by descending variance."""
    dim, count = most_common_dimension(vectors)
    if not count:
        return np.eye(1)

    def accumulate_moments(batches: Batches) -> Batches:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_l2_normalize(as_matrix(batch["embedding"])), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "total": gram.ravel()[cells]})

    embeddings = vectors.select("embedding").filter(array_size("embedding") == dim)
    sums = (
        map_batches(embeddings, accumulate_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[sums[0].to_numpy()] = sums[1].to_numpy() / count
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.ascontiguousarray(np.linalg.eigh(covariance)[1][:, ::-1])


@dataclass(frozen=True)
class Tile:
    """Vectors prepared for comparison: the originals, and their unit vectors rotated onto the principal axes."""

    original: np.ndarray
    rotated: np.ndarray
    # suffix_norms[i, j] is the L2 norm of rotated[i, j:].
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, original: np.ndarray, axes: np.ndarray) -> Tile:
        """Build a tile. Rotation is skipped if the dimension does not match ``axes``; the bounds still hold."""
        rotated = (
            _l2_normalize(original) @ axes
            if original.shape[1] == len(axes)
            else _l2_normalize(original)
        )
        squares = np.pad(rotated**2, ((0, 0), (0, 1)))
        return cls(
            original, rotated, np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
        )

    def close_pairs(
        self, rows: np.ndarray, columns: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs in ``rows`` x ``columns`` whose cosine similarity is at least ``min_cosine``."""
        dim = self.rotated.shape[1]
        cosines = np.zeros((len(rows), len(columns)))
        for start, stop in pairwise(sorted({0, dim // 4, dim // 2, dim})):
            cosines += (
                self.rotated[rows, start:stop] @ self.rotated[columns, start:stop].T
            )
            upper_bounds = np.outer(
                self.suffix_norms[rows, stop], self.suffix_norms[columns, stop]
            )
            is_candidate = (
                np.add(upper_bounds, cosines, out=upper_bounds)
                >= min_cosine - _TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            cosines = cosines[row_mask][:, column_mask]
            if not cosines.size:
                break
        row_indices, column_indices = np.nonzero(cosines >= min_cosine - _TOLERANCE)
        rows = rows[row_indices]
        columns = columns[column_indices]
        is_match = cosines[row_indices, column_indices] > min_cosine + _TOLERANCE
        is_match[~is_match] = (
            self._exact_cosines(rows[~is_match], columns[~is_match]) >= min_cosine
        )
        return rows[is_match], columns[is_match]

    def _exact_cosines(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        products = partial(paired_products, self.original, self.original)
        return products(rows, columns) / (
            np.sqrt(products(rows, rows)) * np.sqrt(products(columns, columns))
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_tiles(groups: DataFrame, axes: np.ndarray, tile_rows: int) -> DataFrame:
    """Return one row per ``tile`` with its vectors, first-axis range and ``family`` blocking key (label, dimension)."""

    def project(batches: Batches) -> Batches:
        for batch in batches:
            has_same_dim = batch["embedding"].value_lengths().to_numpy() == len(
                first_axis
            )
            projections = np.zeros(len(batch))
            if has_same_dim.any():
                projections[has_same_dim] = (
                    _l2_normalize(as_matrix(batch["embedding"].filter(has_same_dim)))
                    @ first_axis
                )
            yield batch.append_column("lead", pa.array(projections))

    def pack_tiles(batches: Batches) -> Batches:
        for chunk in _chunk_by_family(batches, tile_rows):
            projections = chunk["lead"].to_numpy()
            arrays = {
                name: chunk[name].combine_chunks()
                for name in ("node", "copies", "embedding")
            }
            packed = {
                name: to_list_array(values, np.array([0, len(chunk)]))
                for name, values in arrays.items()
            }
            yield pa.record_batch(
                {
                    "family": [chunk["family"][0]],
                    "low": projections[:1],
                    "high": projections[-1:],
                    **packed,
                }
            )

    first_axis = axes[:, 0].copy()
    dtype = groups.schema["embedding"].dataType.simpleString()
    blocking_key = to_json(
        struct("label", array_size("embedding").alias("width"))
    ).alias("family")
    keyed_df = groups.select(blocking_key, "node", "copies", "embedding")
    # Materialize so that floating-point differences on a task retry cannot move a vector to another range partition.
    projected = materialize(
        map_batches(
            keyed_df,
            project,
            f"family string, node long, copies long, embedding {dtype}, lead double",
        )
    )
    sort_cols = ["family", "lead", "node"]
    schema = f"family string, low double, high double, node array<long>, copies array<long>, embedding array<{dtype}>"
    tiles = map_batches(
        projected.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        pack_tiles,
        schema,
    )
    return tiles.withColumn("tile", monotonically_increasing_id())


def _chunk_by_family(batches: Batches, max_rows: int) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables with a single ``family`` and at most ``max_rows`` rows."""

    def split_by_family() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for family, run in groupby(batch["family"].to_pylist()):
                batch_slice = batch.slice(start, len(list(run)))
                start += len(batch_slice)
                yield family, batch_slice

    for _, slices in groupby(split_by_family(), key=lambda entry: entry[0]):
        buffer: list[pa.RecordBatch] = []
        for _, batch_slice in slices:
            pending = pa.Table.from_batches([*buffer, batch_slice])
            while len(pending) > max_rows:
                yield pending.slice(0, max_rows)
                pending = pending.slice(max_rows)
            buffer = pending.to_batches()
        yield pa.Table.from_batches(buffer)


def _candidate_tile_pairs(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return one row per tile in each candidate ``pair``, pruning pairs that are too far apart on the first axis."""
    max_gap = math.sqrt(max(0.0, 2 - 2 * min_cosine) + 4 * _TOLERANCE)
    extents = tiles.select("family", "tile", "low", "high")
    # Salt the left side of the self-join to spread pair generation for a skewed family across many tasks.
    extents = extents.join(
        extents.groupBy("family").agg(ceil(sqrt(F.count("*"))).alias("salts")), "family"
    )
    left_df = extents.withColumn("salt", pmod(F.hash("tile"), "salts")).alias("first")
    right_df = extents.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    ).alias("second")
    pairs = (
        left_df.join(right_df, ["family", "salt"])
        .filter(
            (col("first.tile") <= col("second.tile"))
            & (col("second.low") - col("first.high") <= max_gap)
        )
        .select(array_distinct(array("first.tile", "second.tile")).alias("pair"))
    )
    tile_data = tiles.select("tile", "node", "copies", "embedding")
    return pairs.withColumn("tile", explode("pair")).join(tile_data, "tile")


def _compare_tiles(
    tile_pair: pa.Table, axes: np.ndarray, min_cosine: float
) -> pa.Table:
    """Return the matching row count (``linked``) and local component ``root`` of each matched vector in a tile pair."""
    arrays = {
        name: tile_pair[name].combine_chunks().flatten()
        for name in ("node", "copies", "embedding")
    }
    nodes = arrays["node"].to_numpy()
    duplicate_counts = arrays["copies"].to_numpy()
    tile = Tile.of(as_matrix(arrays["embedding"]), axes)
    left_size = len(tile_pair["node"][0])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, left_size, _STRIP_ROWS):
        left_indices = np.arange(start, min(start + _STRIP_ROWS, left_size))
        right_indices = np.arange(
            start if len(tile_pair) == 1 else left_size, len(nodes)
        )
        rows, columns = tile.close_pairs(left_indices, right_indices, min_cosine)
        rows, columns = rows[rows < columns], columns[rows < columns]
        np.add.at(link_counts, rows, duplicate_counts[columns])
        np.add.at(link_counts, columns, duplicate_counts[rows])
        roots = union_components(roots, rows, columns)
    return pa.table(
        {"node": nodes, "linked": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)

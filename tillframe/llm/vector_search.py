"""Exact top-k inner product search over a vector-approximation file (VA-file).

Each component is quantised into one of a few equal-frequency cells (Weber, Schek and Blott, "A
Quantitative Analysis and Performance Study for Similarity-Search Methods", 1998). A vector's cells
give lower and upper bounds on its score for any query; distance here is the negated score. A search
scans the cells, then scores exact vectors in descending order of upper bound until no bound can
beat the k-th result. Each pair of a query block and a vector block forms a tile, and the per-tile
top-k results are merged for each query. A row is replicated once per block of the other input, so
blocks are as large as task memory and the core count allow.

Vectors are arrays of integers, which are scored exactly, or of floats. A row is skipped if its id
or vector is null, if any component is null or non-finite, or if its norm is so large that a score
could overflow. Shorter vectors are treated as zero-padded. Ties are broken by the smaller id.
Duplicate rows count as separate candidates and separate queries. The result is empty if there are
no vectors or no queries. Other columns are not read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
)
from tillframe.llm.rows import get_shuffle_partitions
from tillframe.llm.tasks import Batches, map_batches
from tillframe.operators.running import top_n_per_group
from tillframe.session import materialize

CELL_BITS = 6

# Approximate maximum number of values in a vector block or query block, including results.
BLOCK_NUMBERS = 1 << 21
MIN_ROWS_PER_BLOCK = 1_024

_BOUNDS_PER_SCAN = 1 << 20
# Inner products cannot overflow the element type if both squared norms are below this limit.
_MAX_SQUARED_LENGTH = {"bigint": 2.0**62, "double": 1e300}
# Bounds are widened by this fraction of their terms, which exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index. ``rows`` holds ``vec_id``, ``vector`` and ``cells`` (a byte per component).

    Cell ``c`` of dimension ``d`` covers the range from ``marks[d, c]`` to ``marks[d, c + 1]``.
    """

    rows: DataFrame
    marks: np.ndarray


def build_approximations(
    vectors: DataFrame, bits: int = CELL_BITS
) -> ApproximationFile:
    """Index every valid ``vec_id`` and ``vector``, fitting the cell boundaries to all of them."""
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has from 1 to 8 bits")
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    boundaries = _compute_cell_boundaries(valid_df, 1 << bits)

    def quantise(batches: Batches) -> Batches:
        for batch in batches:
            values, lengths = flatten_list_array(batch["vector"])
            matrix, mask = _to_padded_matrix(values, lengths, len(boundaries))
            cells = np.empty(matrix.shape, np.uint8)
            for dimension, edges in enumerate(boundaries):
                cells[:, dimension] = np.searchsorted(edges[1:-1], matrix[:, dimension])
            yield batch.append_column(
                "cells", to_binary_array(cells[mask], lengths_to_offsets(lengths))
            )

    quantised_df = map_batches(
        valid_df, quantise, f"{valid_df.schema.toDDL()}, cells binary"
    )
    return ApproximationFile(materialize(quantised_df, "approximations"), boundaries)


def search(index: ApproximationFile, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each ``query_id`` and ``vector`` in ``queries``.

    Each match has a ``rank``, ``vec_id`` and ``score``. Vectors with the query's id are excluded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df = _filter_valid_vectors(queries, "query_id").withColumn(
        "query", monotonically_increasing_id()
    )
    query_df = materialize(query_df, "queries")
    boundaries = index.marks
    cores = queries.sparkSession.sparkContext.defaultParallelism
    vector_blocks, query_blocks = choose_tile_grid(
        index.rows.count(), query_df.count(), len(boundaries) + k, cores
    )
    num_tasks = min(
        vector_blocks * query_blocks,
        max(get_shuffle_partitions(queries.sparkSession), cores),
    )

    def partition_by_tile(
        rows: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        # Hashing the file position spreads out even identical rows and is stable across retries.
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        bucketed = rows.withColumn(
            block_col, pmod(position_hash, lit(num_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        # Tiles have equal cost, so assign them round-robin; hash partitioning would cause skew.
        tile_id = col("vector_block").cast("long") * query_blocks + col("query_block")
        assigned = replicated.withColumn("task", (tile_id % num_tasks).cast("int"))
        return assigned.repartitionById(num_tasks, "task")

    def search_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_tile(vectors, queries, boundaries, k)

    tile_keys = ["vector_block", "query_block", "task"]
    vector_df = partition_by_tile(
        index.rows, tile_keys[0], vector_blocks, tile_keys[1], query_blocks
    )
    query_df = partition_by_tile(
        query_df, tile_keys[1], query_blocks, tile_keys[0], vector_blocks
    )
    is_integral = _component_type(vector_df) == _component_type(query_df) == "bigint"
    schema = f"query long, query_id long, vec_id long, score {'long' if is_integral else 'double'}"
    tile_results = (
        vector_df.groupBy(*tile_keys)
        .cogroup(query_df.groupBy(*tile_keys))
        .applyInArrow(search_tile, schema)
    )
    top_k = top_n_per_group(
        tile_results, ["query"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def choose_tile_grid(
    num_vectors: int, num_queries: int, values_per_row: int, cores: int
) -> tuple[int, int]:
    """Return the number of vector blocks and query blocks. Square tiles minimise replication."""
    target_rows = max(
        math.isqrt(num_vectors * num_queries // cores),
        num_vectors // cores,
        MIN_ROWS_PER_BLOCK,
    )
    block_rows = max(min(target_rows, BLOCK_NUMBERS // values_per_row), 1)
    return max(math.ceil(num_vectors / block_rows), 1), max(
        math.ceil(num_queries / block_rows), 1
    )


def compute_score_bounds(
    queries: np.ndarray, midpoints: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper score bounds for each query and bounding box."""
    estimates = queries @ midpoints.T
    margins = np.abs(queries) @ radii.T
    return estimates - margins, estimates + margins


def refine_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` row indices of ``vectors``, their scores and the number of rows scored.

    Ties are broken by the lower row index. Rows with bounds of negative infinity are excluded.
    """
    threshold = np.partition(lower_bounds, -k)[-k] if len(lower_bounds) > k else -np.inf
    candidates = np.flatnonzero((upper_bounds >= threshold) & (upper_bounds > -np.inf))
    candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
    rows = candidates[:0]
    scores = vectors[:0] @ query
    num_scored = 0
    while num_scored < len(candidates):
        candidate = candidates[num_scored]
        if len(rows) == k and (scores[-1], -rows[-1]) > (
            upper_bounds[candidate],
            -candidate,
        ):
            break
        batch = candidates[num_scored : num_scored + max(k, num_scored // 2)]
        rows = np.append(rows, batch)
        scores = np.append(scores, (vectors[batch] * query).sum(axis=1))
        top_k = np.lexsort((rows, -scores))[:k]
        rows = rows[top_k]
        scores = scores[top_k]
        num_scored = num_scored + len(batch)
    return rows, scores, num_scored


def _component_type(rows: DataFrame) -> str:
    is_integral = isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
    return "bigint" if is_integral else "double"


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    element_type = _component_type(rows)
    typed_df = rows.select(
        col(id_column).cast("long"), col("vector").cast(f"array<{element_type}>")
    )
    # A null, infinite or NaN component propagates to the sum, so the row fails the limit check.
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(
        col(id_column).isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH[element_type])
    )


def _compute_cell_boundaries(valid_df: DataFrame, num_cells: int) -> np.ndarray:
    """Return each dimension's cell boundaries: exact min and max with approximate quantiles between.

    The inner boundaries need not be exact because they do not affect search results.
    """
    value = col("col").cast("double")
    quantiles = percentile_approx(
        value, [i / num_cells for i in range(1, num_cells)], 4 * num_cells
    )
    boundaries = concat(array(F.min(value)), quantiles, array(F.max(value)))
    boundary_rows = sorted(
        valid_df.select(posexplode("vector")).groupBy("pos").agg(boundaries).collect()
    )
    return np.array([row[1] for row in boundary_rows]).reshape(-1, num_cells + 1)


def _to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate or zero-pad ragged rows to ``width``; return the matrix and a non-padding mask."""
    mask = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix[:, :width], mask[:, :width]


def _compute_bounding_boxes(
    cells: pa.Array, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell midpoint and radius for each component of each vector."""
    cell_ids, offsets = flatten_binary_array(cells)
    cell_ids, mask = _to_padded_matrix(
        cell_ids.astype(np.int64), np.diff(offsets), len(boundaries)
    )
    dimensions = np.arange(len(boundaries))
    low = boundaries[dimensions, cell_ids] * mask
    high = boundaries[dimensions, cell_ids + 1] * mask
    return (low + high) / 2, (high - low) / 2 + _ROUNDING_TOLERANCE * np.maximum(
        -low, high
    )


def _search_tile(
    vectors: pa.Table, queries: pa.Table, boundaries: np.ndarray, k: int
) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    vec_ids = vectors["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    midpoints, radii = _compute_bounding_boxes(
        vectors["cells"].combine_chunks(), boundaries
    )
    vector_matrix, _ = _to_padded_matrix(
        *flatten_list_array(vectors["vector"]), len(boundaries)
    )
    query_matrix, _ = _to_padded_matrix(
        *flatten_list_array(queries["vector"]), len(boundaries)
    )

    rows = np.full((len(query_matrix), min(k, len(vec_ids))), -1)
    scores = np.zeros(rows.shape, np.result_type(vector_matrix, query_matrix))
    batch_size = _BOUNDS_PER_SCAN // max(len(vec_ids), 1) + 1
    for start in range(0, len(query_matrix), batch_size):
        query_batch = query_matrix[start : start + batch_size].astype(np.float64)
        bounds = zip(*compute_score_bounds(query_batch, midpoints, radii), strict=True)
        for i, (lower_bounds, upper_bounds) in enumerate(bounds, start):
            is_self_match = vec_ids == query_ids[i]
            lower_bounds[is_self_match] = upper_bounds[is_self_match] = -np.inf
            top_rows, top_scores, _ = refine_top_k(
                query_matrix[i], vector_matrix, lower_bounds, upper_bounds, k
            )
            rows[i, : len(top_rows)], scores[i, : len(top_rows)] = top_rows, top_scores
    is_match = rows >= 0
    result = queries.select(["query", "query_id"]).take(np.nonzero(is_match)[0])
    result = result.append_column("vec_id", [vec_ids[rows[is_match]]])
    return result.append_column("score", [scores[is_match]])

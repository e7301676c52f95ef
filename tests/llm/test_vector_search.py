"""Compare vector search with a brute-force reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_matches_sql, get_physical_plan, collect_rows
from tests.llm.samples import add_conflicting_columns
from tillframe.llm import definitions, jobs, vector_search
from tillframe.llm.vector_search import (
    build_approximations,
    refine_top_k,
    compute_score_bounds,
    search,
    choose_tile_grid,
)
from tillframe.session import create_local_dataframe


def table(spark, rows, id_column, element_type):
    rows = create_local_dataframe(
        spark, rows, f"{id_column} long, vector array<{element_type}>"
    )
    return add_conflicting_columns(rows.coalesce(2))


def brute_force_search(vectors, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("bits", "k"), [(1, 7), (6, 7), (3, 1000)])
def test_integer_search_matches_brute_force_with_ties_and_edge_cases(
    spark, monkeypatch, bits, k
):
    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", 12 * (300 + k))
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-3, 4, (150, 5)).tolist())
    )
    vectors += [(200 + i, [3, 3, 3, 3, 3]) for i in range(80)]
    vectors += [(300, []), (301, [9]), (301, [9]), (302, [1] * 300)]
    # These vectors' scores are indistinguishable in double precision.
    vectors += [(400, [2**30, 1]), (401, [2**30, 2]), (402, [2**30, 3])]
    queries = [*vectors[::20], *vectors[-7:], (-1, [0, 0]), (-2, [-1] * 400)]
    invalid_rows = [(500, None), (501, [1, None]), (None, [5, 5]), (502, [2**40])]

    index = build_approximations(
        table(spark, vectors + invalid_rows, "vec_id", "long"), bits
    )
    queries_df = table(spark, queries + invalid_rows, "query_id", "long")
    actual = search(index, queries_df, k)
    assert "hashpartitioning(vector_block" not in get_physical_plan(actual)
    assert Counter(collect_rows(actual)) == Counter(
        brute_force_search(vectors, queries, k)
    )


def test_float_search_matches_brute_force(spark):
    vectors = list(enumerate(np.random.default_rng(1).normal(size=(300, 8)).tolist()))
    invalid_rows = [(400, [math.nan] * 8), (401, [math.inf] * 8)]
    index = build_approximations(
        table(spark, vectors + invalid_rows, "vec_id", "double")
    )
    actual = search(
        index, table(spark, vectors[:9] + invalid_rows, "query_id", "double"), 5
    )
    assert np.allclose(
        sorted(collect_rows(actual)), list(brute_force_search(vectors, vectors[:9], 5))
    )


def test_refine_top_k_reads_few_exact_vectors():
    vectors = np.random.default_rng(2).normal(size=(5000, 16))
    cell_width = 0.125
    midpoints = (np.floor(vectors / cell_width) + 0.5) * cell_width
    (lower_bounds,), (upper_bounds,) = compute_score_bounds(
        vectors[:1], midpoints, np.full_like(vectors, cell_width / 2)
    )
    top_indices, _, num_read = refine_top_k(
        vectors[0], vectors, lower_bounds, upper_bounds, k=10
    )
    assert top_indices.tolist() == np.argsort(-vectors @ vectors[0])[:10].tolist()
    assert num_read < 100


@pytest.mark.parametrize("numbers_per_row", [84, 1_044])
def test_tile_grid_uses_all_cores_and_respects_block_size_limit(numbers_per_row):
    assert choose_tile_grid(0, 0, numbers_per_row, cores=8) == (1, 1)
    for row_counts in [(50_000, 2_500), (10**6, 1), (10**9, 10**7)]:
        block_counts = choose_tile_grid(*row_counts, numbers_per_row, cores=64)
        assert math.prod(block_counts) >= 64
        assert (
            max(np.divide(row_counts, block_counts)) * numbers_per_row
            <= vector_search.BLOCK_NUMBERS
        )


def test_nearest_embeddings_matches_sql(spark, large_data):
    actual = jobs.nearest_embeddings(spark, large_data)
    assert_matches_sql(actual, large_data, definitions.NEAREST_EMBEDDINGS_SQL)

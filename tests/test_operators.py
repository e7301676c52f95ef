"""Compare operators with naive implementations on skewed data, with broadcast joins disabled."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc, lit, rank, spark_partition_id

from tests.by_hand import find_connected_components
from tests.compare import collect_sorted_rows, get_physical_plan, collect_rows
from tillframe.operators.components import connected_components
from tillframe.operators.joins import (
    compute_key_ranges,
    skew_aware_join,
    prune_for_join,
    unseen,
)
from tillframe.operators.running import (
    SLICE_COLUMN,
    top_n_per_group,
    with_preceding_aggregates,
    rank_descending,
    assign_range_slices,
)
from tillframe.session import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 997) AS key", "id % 13 AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_parent", [0, 1])
def test_skew_aware_join_matches_standard_join(spark, skewed, how, first_parent):
    lookup_df = spark.range(first_parent, 600).selectExpr(
        "int(id) AS key", "-id AS label"
    )
    actual = skew_aware_join(skewed, lookup_df, "key", how, spread_by="id")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, skewed):
    joined_df = skew_aware_join(
        skewed, spark.range(997).toDF("key"), "key", spread_by="id"
    )
    partition_sizes = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 4


def test_skew_aware_join_salts_array_keys_with_different_nullability(spark, skewed):
    lookup_df = create_local_dataframe(spark, [([0],), ([None],)], "key array<long>")
    array_key_df = skewed.withColumn("key", array(coalesce("key", lit(0))))
    joined_df = skew_aware_join(array_key_df, lookup_df, "key", spread_by="id")
    assert joined_df.count() == skewed.filter("key = 0").count()


def test_outlier_key_does_not_widen_scanned_key_ranges(spark):
    keys = [-(2**63), 7, *range(10**12, 10**12 + 50), 2**63 - 1]
    batch = create_local_dataframe(spark, [(key,) for key in keys], "id long")
    assert compute_key_ranges(batch.filter("id BETWEEN 0 AND 1e13"), "id") == [
        (7, 7),
        (keys[2], keys[-2]),
    ]
    assert collect_rows(prune_for_join(spark.range(1000), batch, "id")) == [(7,)]
    assert collect_sorted_rows(
        unseen(batch, batch.filter("id < 0 OR id > 7"), "id")
    ) == [(7,)]
    assert collect_rows(prune_for_join(batch, batch.limit(0), "id")) == []


def test_skew_aware_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(skewed, skewed, "key", "full", spread_by="id")


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_match_window_functions(skewed, group):
    order_by = [desc("value"), "id"]
    actual = with_preceding_aggregates(
        skewed,
        order_by,
        {agg_name: (agg_name, "id") for agg_name in ("sum", "min", "max")},
        group,
    )
    window = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_aggs = [aggregate("id").over(window) for aggregate in (F.sum, F.min, F.max)]
    expected = skewed.select("id", coalesce(window_aggs[0], lit(0)), *window_aggs[1:])
    assert collect_sorted_rows(
        actual.select("id", "sum", "min", "max")
    ) == collect_sorted_rows(expected)


def test_assign_range_slices_splits_skewed_group(skewed):
    slice_sizes = (
        assign_range_slices(skewed, ["key", "id"]).groupBy(SLICE_COLUMN).count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 4


def test_rank_descending_assigns_same_rank_to_ties(skewed):
    expected = skewed.select("id", rank().over(Window.orderBy(desc("key"))))
    actual = rank_descending(skewed, "key", "rank", spread_by="id")
    assert collect_sorted_rows(actual.select("id", "rank")) == collect_sorted_rows(
        expected
    )


def test_top_n_per_group_limits_rows_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in get_physical_plan(
        top_n_per_group(skewed, ["key"], ["id"], 2, "place")
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-(10**12), 10**12), 3000)
    edges = [*pairwise(nodes[:500]), *[(nodes[500], node) for node in nodes[501:2000]]]
    edges += [(rng.choice(nodes[2000:]), rng.choice(nodes[2000:])) for _ in range(600)]
    edges += [(nodes[0], nodes[0]), *edges[:50]]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), "a", "b"
    )
    roots = find_connected_components(nodes, edges)
    assert collect_sorted_rows(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def _create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_local_dataframe(spark, rows, "basket long, item long")

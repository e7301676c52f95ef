"""Running aggregates and row numbers that avoid shuffling a whole group to one task.

A plain window sorts each group in a single task. Here rows are range-partitioned into slices, each
slice is windowed independently, and one summary row per slice carries the totals to later slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from tillframe.functions.money import zero_if_null
from tillframe.operators.joins import skew_aware_join
from tillframe.session import materialize

SLICE_COLUMN = "_slice"

# Maps each aggregate type to its aggregate function and a function to merge two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda acc, partial: zero_if_null(acc) + zero_if_null(partial)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}

Aggregates = Mapping[str, tuple[str, Column | str]]


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add the ascending partition id as ``SLICE_COLUMN``.

    The result is materialized because all consumers must see the same slice boundaries.
    """
    sliced_df = df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return materialize(sliced_df, "slices")


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``aggregates`` maps each output column to an aggregate type (sum, min or max) and a value. On a
    group's first row, sum is 0 and min and max are null. ``order_by`` must be unique within a
    group, and the ``group`` columns must not be null. A skewed group is split across many slices.
    """
    sliced_df = assign_range_slices(df, [*group, *order_by])
    return with_preceding_aggregates_by_slice(
        sliced_df, SLICE_COLUMN, order_by, aggregates, group
    ).drop(SLICE_COLUMN)


def with_preceding_aggregates_by_slice(
    df: DataFrame,
    slice_column: str,
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
    group: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_preceding_aggregates`, for rows that already have an ascending slice id."""
    slice_keys = [*group, slice_column]
    preceding_rows = _preceding_rows_window(slice_keys, order_by)
    preceding_slices = _preceding_rows_window(group, [slice_column])

    slice_aggs = []
    carry_aggs = []
    output_columns = {}
    for name, (agg_type, value) in aggregates.items():
        aggregate, combine = _AGGREGATE_FUNCTIONS[agg_type]
        slice_aggs.append(aggregate(value).alias(name))
        carry_aggs.append(aggregate(name).over(preceding_slices).alias(name))
        output_columns[name] = combine(col(name), aggregate(value).over(preceding_rows))

    # Only a group that began in an earlier slice has totals to carry: at most one row per slice.
    carry_df = (
        df.groupBy(*slice_keys)
        .agg(*slice_aggs)
        .select(
            *slice_keys,
            *carry_aggs,
            count("*").over(preceding_slices).alias("_slices_before"),
        )
        .filter("_slices_before > 0")
        .drop("_slices_before")
    )
    return df.join(carry_df, slice_keys, "left").withColumns(output_columns)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column``, a 1-based bigint row number within each group, sorted by ``order_by``."""
    counted_df = with_preceding_aggregates(
        df, order_by, {output_column: ("sum", lit(1))}, group
    )
    return counted_df.withColumn(output_column, col(output_column) + 1)


def rank_descending(
    df: DataFrame, value_column: str, output_column: str, spread_by: str
) -> DataFrame:
    """Add a rank as ``output_column``: 1 plus the number of rows with a higher ``value_column``."""
    materialized_df = materialize(df, "ranked-rows")
    value_counts = materialized_df.groupBy(value_column).count()
    higher_counts = with_preceding_aggregates(
        value_counts, [desc(value_column)], {output_column: ("sum", "count")}
    )
    ranks = higher_counts.select(
        value_column, (col(output_column) + 1).alias(output_column)
    )
    return skew_aware_join(materialized_df, ranks, value_column, spread_by=spread_by)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_column``.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so a skewed group
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(col(output_column) <= n)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)

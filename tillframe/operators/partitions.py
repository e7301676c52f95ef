"""Scale shuffle partition counts with input size to keep the data per task bounded.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's
configured partition count. Narrow rows take twenty times their compressed size in a sort or hash
table, and more if the task explodes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Target rows per sort or aggregation task, and their approximate on-disk size in a fact table.
ROWS_PER_TASK = 1_000_000
STORED_BYTES_PER_TASK = 8 << 20

# Above this limit, the overhead of tracking partitions outweighs the cost of spilling.
MAX_TASKS = 100_000


def estimate_tasks_from_rows(row_count: int | None) -> int:
    """Estimate the number of tasks needed to sort or group ``row_count`` rows."""
    return min((row_count or 0) // ROWS_PER_TASK + 1, MAX_TASKS)


def estimate_tasks_from_size(*dfs: DataFrame) -> int:
    """Like :func:`estimate_tasks_from_rows`, but based on source table sizes. Triggers no job."""
    return min(
        sum(map(_estimate_source_bytes, dfs)) // STORED_BYTES_PER_TASK + 1, MAX_TASKS
    )


def get_default_shuffle_tasks(spark: SparkSession) -> int:
    """Return the number of tasks Spark uses by default for a moderately sized shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition into at least ``num_tasks`` partitions so grouping by ``keys`` needs no shuffle."""
    return rows.repartition(
        max(num_tasks, get_default_shuffle_tasks(rows.sparkSession)), *keys
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the source table sizes of ``rows``, skipping bucketed tables and those of unknown size."""
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for source in map(sources.apply, range(sources.size())):
        node_name = source.nodeName()
        if (
            node_name not in ("LogicalRelation", "LocalRelation", "Range")
            or source.isStreaming()
        ):
            continue
        if node_name == "LogicalRelation":
            table = source.catalogTable()
            if table.isDefined() and table.get().bucketSpec().isDefined():
                continue
        if (size := int(source.stats().sizeInBytes())) < default_size:
            total_bytes += size
    return total_bytes

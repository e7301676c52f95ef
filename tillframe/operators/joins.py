"""Skew-aware joins, and scan pruning for joining a small batch to a large table."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillframe.operators.partitions import (
    repartition_by_keys,
    estimate_tasks_from_size,
    get_default_shuffle_tasks,
)
from tillframe.session import materialize

# Skew detection samples this fraction of the rows or this many bytes of keys, whichever is larger.
# The sample only determines which keys are salted: the join still processes every row and returns
# the same result either way, so recent detection results are safe to cache and reuse.
SKEW_SAMPLE_FRACTION = 0.01
SKEW_SAMPLE_BYTES = 1 << 20
SKEW_CACHE_SIZE = 64
MIN_HOT_KEY_SAMPLES = 20

# At most this many keys are salted. A join with more hot keys relies on adaptive query execution.
MAX_HOT_KEYS = 500

# Approximate size of a sequential id in a Parquet file.
STORED_BYTES_PER_ID = 4

SALTS_PER_PARTITION = 8
_SALT_COLUMN = "_salt"

# A batch's keys are grouped into this many bins, then merged into at most this many ranges.
KEY_RANGE_BINS = 1_024
MAX_KEY_RANGES = 16

_skew_cache: deque[tuple[tuple[int, int], dict[int, int]]] = deque(
    maxlen=SKEW_CACHE_SIZE
)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate of ``df`` is within the session's broadcast threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast_by_row_count(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold when each row is sized as a single id.

    Spark estimates from file size, so it does not broadcast narrow rows that compress poorly, even
    though they use no more memory. Triggers a job to count the rows.
    """
    max_rows = (
        df.sparkSession._jconf.autoBroadcastJoinThreshold() // STORED_BYTES_PER_ID
    )
    return max_rows > 0 and df.count() <= max_rows


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per join key.

    Spark broadcasts a small lookup table, which makes skew harmless. Otherwise each hot key is
    salted across partitions by a hash of the ``spread_by`` column, and only the lookup rows for hot
    keys are replicated. Salting is deterministic across task retries. The partition count scales
    with the size of the tables, so the amount each task sorts stays bounded.

    ``how`` is inner, left, left_semi or left_anti. ``keys_from`` is a cheaper DataFrame with the
    same keys as ``df``, used to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)

    key_hash = _key_hash(df, keys)
    num_tasks = estimate_tasks_from_size(df, lookup_df)
    salt_counts = _estimate_salt_counts(
        df if keys_from is None else keys_from, key_hash, num_tasks
    )
    if salt_counts:
        salt_count_map = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )
        num_salts = when(
            key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
        ).otherwise(1)
        df = df.withColumn(
            _SALT_COLUMN, pmod(xxhash64(spread_by), num_salts).cast("int")
        )
        lookup_df = lookup_df.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
        )
        keys.append(_SALT_COLUMN)
    if (
        num_tasks > get_default_shuffle_tasks(df.sparkSession)
        and len(salt_counts) < MAX_HOT_KEYS
    ):
        df = repartition_by_keys(df, keys, num_tasks)
        lookup_df = repartition_by_keys(lookup_df, keys, num_tasks)
    return df.join(lookup_df, keys, how).drop(_SALT_COLUMN)


def has_hot_key(df: DataFrame, keys: Sequence[str], num_tasks: int) -> Column:
    """Return a predicate for rows whose key would overload one of ``num_tasks`` tasks."""
    key_hash = _key_hash(df, keys)
    return key_hash.isin(list(_estimate_salt_counts(df, key_hash, num_tasks)))


def is_skewed(df: DataFrame, keys: Sequence[str], num_tasks: int) -> bool:
    """Return whether ``df`` has any hot key. Shares its cached result with :func:`has_hot_key`."""
    return bool(_estimate_salt_counts(df, _key_hash(df, keys), num_tasks))


def prune_for_join(
    table_df: DataFrame, batch_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Prune ``table_df`` for a join with ``batch_df``. The first join key must be an integer.

    A small table is returned as is. Otherwise the batch's key ranges are pushed down to the scan
    and only matching rows are kept. An outlier key adds a narrow range instead of spanning the gap.
    """
    if fits_broadcast(table_df):
        return table_df
    keys = [on] if isinstance(on, str) else list(on)
    batch_keys = materialize(batch_df.select(keys).distinct(), "batch-keys")
    predicates = [
        f"{keys[0]} BETWEEN {low} AND {high}"
        for low, high in compute_key_ranges(batch_keys, keys[0])
    ]
    matched_df = table_df.filter(" OR ".join(predicates) or "false").join(
        batch_keys, keys, "left_semi"
    )
    return materialize(matched_df.select(table_df.columns), "rows-in-play")


def unseen(
    batch_df: DataFrame, table_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return batch rows whose keys are not in ``table_df``, at the cost of :func:`prune_for_join`."""
    return batch_df.join(
        prune_for_join(table_df.select(on), batch_df, on), on, "left_anti"
    ).select(batch_df.columns)


def compute_key_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover an integer column, excluding its widest gaps."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bin_id = expr(f"{key} div {(max_key - min_key) // KEY_RANGE_BINS + 1}")
    bins = sorted(df.groupBy(bin_id).agg(F.min(key), F.max(key)).collect())
    gaps = [
        (prev_bin[2], next_bin[1])
        for prev_bin, next_bin in pairwise(bins)
        if next_bin[1] > prev_bin[2] + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_KEY_RANGES - 1]
    bounds = [
        min_key,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_key,
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    types = dict(df.dtypes)
    return xxhash64(*[col(key).cast(types[key]) for key in keys])


def _estimate_salt_counts(
    df: DataFrame, key_hash: Column, num_tasks: int
) -> dict[int, int]:
    """Return salt counts by key hash for keys estimated to fill at least half a partition."""
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), num_tasks
    )
    keys_df = df.select(key_hash.alias("key"))
    cache_key = keys_df.semanticHash(), num_partitions
    if (salt_counts := dict(_skew_cache.copy()).get(cache_key)) is not None:
        return salt_counts

    fraction = min(
        max(
            SKEW_SAMPLE_FRACTION,
            SKEW_SAMPLE_BYTES / max(_estimate_size_bytes(keys_df), 1),
        ),
        1.0,
    )
    key_counts = keys_df.sample(fraction, seed=0).groupBy("key").count()
    if fraction > SKEW_SAMPLE_FRACTION:
        key_counts = key_counts.coalesce(
            1
        )  # The sample is no larger than SKEW_SAMPLE_BYTES.
    share = col("count") / key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.filter(col("count") >= MIN_HOT_KEY_SAMPLES).select(
        "key", share.alias("share")
    )
    hot_keys = hot_keys.filter(col("share") >= 0.5 / num_partitions)
    hot_keys = hot_keys.orderBy(desc("share"), "key").take(MAX_HOT_KEYS)
    salt_counts = {
        row.key: math.ceil(row.share * num_partitions * SALTS_PER_PARTITION)
        for row in hot_keys
    }
    _skew_cache.append((cache_key, salt_counts))
    return salt_counts

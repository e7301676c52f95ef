"""Sharding by extendible hashing, so that every shard fits a byte limit.

A row's shard is determined by its hash prefix. All rows start in one bucket, and buckets over the
limit are split on the next bit until all fit (Fagin et al., "Extendible Hashing", 1979). When the
data grows, only the shards that overflow change. A shard id is its prefix with a leading sentinel 1
bit, so shard ``n`` splits into ``2n`` and ``2n + 1``. Only DataFrame operations are used.

Nulls are hashed like any other value, and a null size counts as 0. Rows with the same hash key stay
in the same shard. If such a group or a single row exceeds the limit, it gets a dedicated shard
flagged ``oversized``. A bucket exactly at the limit is not split. Empty buckets, and therefore empty
input, produce no shards. All columns pass through; an existing ``shard_id`` is overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from tillframe.llm.rows import broadcast_if_small
from tillframe.session import materialize

HASH_BITS = 62

# Number of additional hash bits resolved by each pass over the rows of overflowing buckets.
BITS_PER_PASS = 12


def build_directory(
    rows: DataFrame, hash_cols: Sequence[str], size: Column, max_bytes: int
) -> DataFrame:
    """Return each shard's id, ``depth``, bit ``prefix``, row and byte counts and ``oversized``."""
    sizes_df = rows.select(
        _hash_with_sentinel_bit(hash_cols), coalesce(size, lit(0)).alias("bytes")
    )
    pending_df = materialize(sizes_df, "row-sizes")
    shard_dfs = []
    for min_depth in range(0, HASH_BITS, BITS_PER_PASS):
        max_depth = min(min_depth + BITS_PER_PASS, HASH_BITS)
        buckets_df = materialize(
            _aggregate_buckets(pending_df, min_depth, max_depth, max_bytes), "buckets"
        )
        split_df = buckets_df.filter("splits")
        child_ids = array(2 * col("shard_id"), 2 * col("shard_id") + 1)
        children_df = split_df.select(explode(child_ids).alias("shard_id"))
        unsplit_df = buckets_df.filter("NOT splits")
        shard_dfs += [
            unsplit_df.filter("depth = 0"),
            unsplit_df.join(children_df, "shard_id", "left_semi"),
        ]

        overflow_df = split_df.filter(col("depth") == max_depth).select("shard_id")
        if overflow_df.isEmpty():
            break
        prefix_matches = _hash_prefix(col("hash"), lit(max_depth)) == col("shard_id")
        pending_df = pending_df.join(
            broadcast_if_small(overflow_df), prefix_matches, "left_semi"
        )
        pending_df = materialize(pending_df, "row-sizes")

    directory_df = reduce(DataFrame.unionByName, shard_dfs).select(
        "shard_id",
        "depth",
        substr(F.bin("shard_id"), lit(2)).alias("prefix"),
        "shard_rows",
        "shard_bytes",
        (col("shard_bytes") > max_bytes).alias("oversized"),
    )
    return materialize(directory_df, "directory")


def assign_shards(
    rows: DataFrame, hash_cols: Sequence[str], directory_df: DataFrame
) -> DataFrame:
    """Add ``shard_id`` to the rows that ``directory_df`` was built from.

    The directory is indexed by the hash prefix at the minimum shard depth, and each slot lists the
    few shards under it. Indexing at the maximum depth would double its size for each extra bit.
    """
    min_depth = lit(directory_df.agg(F.min("depth")).first()[0] or 0)
    slot = call_function("shiftright", "shard_id", col("depth") - min_depth).alias(
        "slot"
    )
    candidate_shards = collect_list(struct("shard_id", "depth")).alias("below")
    slots_df = directory_df.groupBy(slot).agg(candidate_shards)

    hashed_df = rows.select(
        struct("*").alias("row"), _hash_with_sentinel_bit(hash_cols)
    )
    keyed_df = hashed_df.withColumn("slot", _hash_prefix(col("hash"), min_depth))
    keyed_df = keyed_df.join(broadcast_if_small(slots_df), "slot")
    matches = F.filter(
        "below", lambda shard: _hash_prefix(col("hash"), shard.depth) == shard.shard_id
    )
    assigned_row = col("row").withField("shard_id", matches[0].shard_id)
    return keyed_df.select(assigned_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write one Parquet file per shard into the new ``folder``, and return the rows read back."""
    sharded_df.repartition("shard_id").write.partitionBy("shard_id").parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _hash_with_sentinel_bit(hash_cols: Sequence[str]) -> Column:
    """Return a ``HASH_BITS``-bit hash prefixed with a sentinel 1 bit."""
    hash_value = shiftrightunsigned(xxhash64(*hash_cols), 64 - HASH_BITS)
    return hash_value.bitwiseOR(1 << HASH_BITS).alias("hash")


def _hash_prefix(hash_with_sentinel: Column, depth: Column) -> Column:
    return call_function("shiftright", hash_with_sentinel, HASH_BITS - depth)


def _aggregate_buckets(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate non-empty buckets from ``min_depth`` to ``max_depth`` and flag those to split."""
    deepest_df = sizes_df.groupBy(_hash_prefix(col("hash"), lit(max_depth))).agg(
        count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    return (
        deepest_df.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy(_hash_prefix(col("lowest"), col("depth")).alias("shard_id"), "depth")
        .agg(
            F.sum("rows").alias("shard_rows"),
            F.sum("bytes").alias("shard_bytes"),
            ((F.sum("bytes") > max_bytes) & (F.min("lowest") < F.max("highest"))).alias(
                "splits"
            ),
        )
    )

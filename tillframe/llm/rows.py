"""Key, sampling and join helpers for rows whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Narrow tables (keys and a few numeric columns) are broadcast up to this size, and shuffled above.
MAX_BROADCAST_ROWS = 500_000

# For larger tables, broadcast a Bloom filter of this many 64-bit words unless it would saturate.
FILTER_WORDS = 1 << 20
MAX_KEYS_PER_WORD = 32


def document_key() -> Column:
    """Return a non-null ``key`` column that is equal only for rows with the same id and text."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("key")


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``seeds``."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. This runs a count, so materialise ``df`` first."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the rows of ``docs`` for up to ``max_examples`` ids in ``labels``, sampled by hash."""
    ids_df = labels.select("doc_id").dropna().distinct()
    # Downsample first so that the limit does not collect max_examples rows from every partition.
    candidates_df = ids_df.filter(
        deterministic_uniform("doc_id") * ids_df.count() < 2 * max_examples
    )
    sample_df = candidates_df.orderBy(deterministic_uniform("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.join(broadcast(sample_df), "doc_id", "left_semi")


def exclude_keys(docs: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``key``, leaving the remaining rows unchanged."""
    keyed_df = docs.select(struct("*").alias("row"), key.alias("key"))
    return join_by_key(keyed_df, excluded_df.select("key"), "left_anti").select("row.*")


def join_by_key(
    wide_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run an inner, left or left_anti join on ``key``, minimising the shuffle of ``wide_df``.

    ``lookup_df`` should be materialised. If it is too large to broadcast, rows of ``wide_df`` that
    a Bloom filter rules out bypass the shuffle. The result equals a regular join at any size.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"rows cannot go around a {how} join")
    lookup_count = lookup_df.count()
    if lookup_count <= MAX_BROADCAST_ROWS:
        return wide_df.join(broadcast(lookup_df), "key", how)
    if lookup_count > FILTER_WORDS * MAX_KEYS_PER_WORD:
        return wide_df.join(lookup_df, "key", how)

    word_index, mask = _bloom_word_and_mask(
        col("key").cast(dict(lookup_df.dtypes)["key"])
    )
    bloom_df = lookup_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    probed_df = wide_df.join(broadcast(bloom_df), word_index == bloom_df.word, "left")
    may_match = bloom_df.bits.bitwiseAND(mask).eqNullSafe(mask)
    wide_cols = [wide_df[name] for name in wide_df.columns]
    joined_df = (
        probed_df.filter(may_match).select(wide_cols).join(lookup_df, "key", how)
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        probed_df.filter(~may_match).select(wide_cols), allowMissingColumns=True
    )


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for ``key`` and the mask of its three bits."""
    key_hash = xxhash64(key)
    # shiftleft uses only the lowest six bits of the shift amount.
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(key_hash, lit(seed)))
        for seed in range(3)
    )
    return pmod(key_hash, lit(FILTER_WORDS)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )

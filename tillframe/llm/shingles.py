"""Build the distinct shingle sets of a corpus and find the shingles shared between sets.

A shingle is a 64-bit hash of consecutive words. Shingles far outnumber documents, so both shuffles
in this module pack them into arrays, one per bucket and text batch, instead of one row per shingle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
)

from tillframe.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    sum_segments,
    find_runs,
    mix_bits,
)
from tillframe.llm.rows import document_key, join_by_key, get_shuffle_partitions
from tillframe.llm.tasks import Batches, map_batches, slice_text_batches, encode_utf8
from tillframe.llm.words import split_words
from tillframe.session import materialize

# A set is identified by a 128-bit fingerprint made of two sums over its shingles.
FINGERPRINT_COLUMNS = ["sum_a", "sum_b"]

SHINGLES_PER_BUCKET = 1_000_000

# A shingle that repeats this often within input batches is a hot key and is salted across all
# buckets. The threshold is raised as needed to broadcast at most MAX_HOT_SHINGLES. It never
# affects results.
HOT_SHINGLE_THRESHOLD = 64
MAX_HOT_SHINGLES = 500_000
_HOT_RANK_OFFSET = 1 << 40

# Set ids are taken modulo this prime before bucketing; otherwise their high bits would be ignored.
_PRIME = 1_000_000_007


@dataclass(frozen=True)
class ShingleSets:
    """The documents of a corpus and their shingle sets.

    ``members`` holds the ``key``, ``size`` and fingerprint of each input row. ``sets`` has one row
    per distinct non-empty set: ``set_id``, fingerprint, ``size``, ``copies``, minimum ``key`` and
    number of ``probes``. ``hot`` holds the frequent shingles that would cause bucket skew.
    """

    docs: DataFrame
    width: int
    probe_share: float
    members: DataFrame
    sets: DataFrame
    hot: Broadcast[pd.DataFrame]


@dataclass(frozen=True)
class SharedShingles:
    """Shingles that occur in at least two sets, sorted by set and then by ascending frequency.

    A shingle's ``home`` identifies the lowest set that contains it. It is the same for every
    occurrence of the shingle, and usually the same for other shingles of the same sets.
    """

    set_ids: np.ndarray
    shingles: np.ndarray
    homes: np.ndarray


def extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as one flat array, and the count per text.

    ASCII letters are lowercased. A text with at least one word but fewer than ``width`` produces
    a single shingle.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    remaining = words.remaining()
    shingles = np.zeros_like(hashes)
    for offset in range(width):
        shingles = mix_bits(shingles + np.roll(hashes, -offset) * (remaining > offset))
    is_start = remaining >= width
    is_start[lengths_to_offsets(words.per_text)[:-1][words.per_text > 0]] = True
    shingles = shingles[is_start]
    text_indices = words.owners()[is_start]
    is_first = ~_is_duplicate(shingles + mix_bits(text_indices.view(np.uint64)))
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def is_probe(shingles: np.ndarray, fraction: float) -> np.ndarray:
    """Return a mask of the shingles in the lowest ``fraction`` of the hash space."""
    return shingles < int(fraction * 2**64)


def build_distinct_sets(docs: DataFrame, width: int, probe_share: float) -> ShingleSets:
    """Fingerprint each document's shingle set and count the copies of each distinct set."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles, sizes = extract_shingles(batch["text"], width)
            sum_a = sum_segments(shingles, sizes, np.uint64)
            is_repeat = _is_duplicate(shingles) & np.repeat(
                ~_is_duplicate(sum_a), sizes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "size": sizes,
                    "probes": sum_segments(is_probe(shingles, probe_share), sizes),
                    "sum_a": sum_a.view(np.int64),
                    "sum_b": sum_segments(mix_bits(shingles), sizes, np.uint64).view(
                        np.int64
                    ),
                    "recurring": to_list_array(
                        shingles[is_repeat].view(np.int64),
                        sum_segments(is_repeat, sizes),
                    ),
                }
            )

    docs = docs.select(col("doc_id").cast("long"), "text").select(
        document_key(), encode_utf8()
    )
    schema = (
        "doc_id long, digest long, size long, probes long, sum_a long, sum_b long,"
        " recurring array<long>"
    )
    members = map_batches(docs.select("key.*", "text"), compute_fingerprints, schema)
    members = members.withColumn("key", struct("doc_id", "digest")).drop(
        "doc_id", "digest"
    )
    members = materialize(members, "fingerprints")
    sets = (
        members.filter("size > 0")
        .groupBy(*FINGERPRINT_COLUMNS, "size", "probes")
        .agg(F.count("*").alias("copies"), min_key_by_id().alias("key"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    sets = materialize(sets, "shingle-sets")
    return ShingleSets(
        docs, width, probe_share, members, sets, _broadcast_hot_shingles(members)
    )


def min_key_by_id() -> Column:
    """Return an aggregate expression for the ``key`` with the lowest id, with nulls last."""
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def map_shared_shingles(
    corpus: ShingleSets,
    func: Callable[[SharedShingles, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Bucket the sets and apply ``func`` to each bucket's shared shingles and ``sets`` rows."""
    num_buckets = estimate_bucket_count(corpus.sets, "size")
    hot_shingles = corpus.hot

    def filter_shared(postings: pa.Table) -> pa.Table:
        shared = _find_shared_postings(postings, hot_shingles.value)
        return pa.table(
            pack_by_bucket(shared["set_ids"] % _PRIME % num_buckets, shared)
        )

    def process_bucket(postings: pa.Table, sets: pa.Table) -> pa.Table:
        set_ids, shingles, homes, frequencies = (
            flatten_list_array(postings[name])[0]
            for name in ("set_ids", "shingles", "homes", "holders")
        )
        order = np.lexsort((shingles, homes, frequencies, set_ids))
        # Deduplicate postings: identical rows read by different tasks emit the same set repeatedly.
        is_first = np.ones(len(order), bool)
        is_first[1:] = (np.diff(shingles[order]) != 0) | (np.diff(set_ids[order]) != 0)
        order = order[is_first]
        return func(SharedShingles(set_ids[order], shingles[order], homes[order]), sets)

    shared = (
        _build_postings(corpus, num_buckets)
        .groupBy("bucket")
        .applyInArrow(
            filter_shared,
            build_packed_schema("set_ids", "shingles", "homes", "holders"),
        )
    )
    bucket = (col("set_id") % _PRIME % num_buckets).alias("bucket")
    sets = corpus.sets.select(bucket, "set_id", "size", "copies")
    return (
        shared.groupBy("bucket")
        .cogroup(sets.groupBy("bucket"))
        .applyInArrow(process_bucket, schema)
    )


def estimate_bucket_count(sets: DataFrame, count: str) -> int:
    """Estimate the number of buckets needed, given the postings per set in column ``count``."""
    total = sets.agg(F.sum(count)).first()[0] or 0
    return max(
        total // SHINGLES_PER_BUCKET + 1, get_shuffle_partitions(sets.sparkSession)
    )


def pack_by_bucket(
    bucket: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values collected into an array."""
    # Downcast first, because NumPy sorts narrow integer types in linear time.
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(bucket[order])
    list_arrays = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[starts]].astype(np.int64), **list_arrays}
    )


def build_packed_schema(*columns: str) -> str:
    return ", ".join(["bucket long", *(f"{name} array<long>" for name in columns)])


def mark_first_occurrences(values: np.ndarray, seen: set[int]) -> np.ndarray:
    """Return a mask of first occurrences not already in ``seen``, and add all values to it."""
    value_list = values.tolist()
    is_seen = np.fromiter(map(seen.__contains__, value_list), bool)
    seen.update(value_list)
    return ~is_seen & ~_is_duplicate(values)


def _broadcast_hot_shingles(members: DataFrame) -> Broadcast[pd.DataFrame]:
    """Broadcast the hot shingles, each with a home and a rank used as a proxy for its frequency."""
    total = members.agg(F.sum(size("recurring"))).first()[0] or 0
    hot_shingles = (
        members.select(explode("recurring").alias("shingle"), "sum_a")
        .groupBy("shingle")
        .agg(F.count("*").alias("sightings"), F.min("sum_a").alias("home"))
        .filter(
            col("sightings") >= max(HOT_SHINGLE_THRESHOLD, total / MAX_HOT_SHINGLES)
        )
    )
    lookup = hot_shingles.toArrow().to_pandas().set_index("shingle")
    return members.sparkSession.sparkContext.broadcast(lookup)


def _build_postings(corpus: ShingleSets, num_buckets: int) -> DataFrame:
    """Build each distinct set's postings, bucketed by shingle and salted by set id if hot."""
    width, hot_shingles = corpus.width, corpus.hot

    def emit_postings(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in slice_text_batches(batches):
            batch = batch.filter(
                mark_first_occurrences(batch["set_id"].to_numpy(), seen)
            )
            shingles, sizes = extract_shingles(batch["text"], width)
            set_ids = np.repeat(batch["set_id"].to_numpy(), sizes)
            is_hot = hot_shingles.value.index.get_indexer(shingles.view(np.int64)) >= 0
            bucket = mix_bits(shingles + set_ids.view(np.uint64) * is_hot) % num_buckets
            yield pack_by_bucket(
                bucket, {"set_ids": set_ids, "shingles": shingles.view(np.int64)}
            )

    texts = join_by_key(corpus.docs, corpus.sets.select("key", "set_id"))
    return map_batches(
        texts.select("set_id", "text"),
        emit_postings,
        build_packed_schema("set_ids", "shingles"),
    )


def _find_shared_postings(
    postings: pa.Table, hot_shingles: pd.DataFrame
) -> dict[str, np.ndarray]:
    """Return one bucket's postings for shared shingles, with each shingle's home and frequency."""
    shingles = flatten_list_array(postings["shingles"])[0]
    set_ids = flatten_list_array(postings["set_ids"])[0]
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = set_ids[order]
    starts, lengths = find_runs(shingles)
    homes = np.minimum.reduceat(set_ids, starts)
    frequencies = lengths.copy()

    hot_indices = hot_shingles.index.get_indexer(shingles[starts])
    is_hot = hot_indices >= 0
    homes[is_hot] = hot_shingles["home"].to_numpy()[hot_indices[is_hot]]
    frequencies[is_hot] = (
        hot_shingles["sightings"].to_numpy()[hot_indices[is_hot]] + _HOT_RANK_OFFSET
    )

    is_shared = frequencies > 1
    posting_mask = np.repeat(is_shared, lengths)
    return {
        "set_ids": set_ids[posting_mask],
        "shingles": shingles[posting_mask],
        "homes": np.repeat(homes[is_shared], lengths[is_shared]),
        "holders": np.repeat(frequencies[is_shared], lengths[is_shared]),
    }


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    return pd.Series(values).duplicated().to_numpy()

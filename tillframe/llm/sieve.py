"""Cheaply prune sets that cannot match any other set, ahead of the full shingle shuffle.

A set that shares ``min_percent`` of its shingles with another can have only a limited number of
shingles unique to it. To show that a set exceeds this limit, it is usually enough to check its
*probes*: the shingles whose hash falls in a fixed range. Sets not ruled out proceed to the join.

Each probe is shuffled as a single integer, with the high bits holding a short hash of the shingle
and the rest holding a *tag* for the set. Hash collisions, tag collisions and duplicate texts can
only make a probe appear shared, so the filter allows false positives but never false negatives.

Each shared probe is then shuffled back to its set as just the tag, again packed into arrays. One
row per set and bucket would scale with both counts, and therefore quadratically with corpus size.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod

from tillframe.llm.arrays import flatten_list_array, sum_segments, find_runs, mix_bits
from tillframe.llm.shingles import (
    ShingleSets,
    estimate_bucket_count,
    pack_by_bucket,
    build_packed_schema,
    mark_first_occurrences,
    is_probe,
    extract_shingles,
)
from tillframe.llm.tasks import Batches, map_batches, slice_text_batches
from tillframe.session import materialize

# Leaves 26 bits for the shingle hash, giving a 1.5% collision rate in a bucket of a million probes.
TAG_BITS = 38

# How far the probe fraction exceeds the maximum fraction of unique shingles in a matching set.
PROBE_MARGIN = 0.125

# Sentinel hash for hot shingles. They are assumed to be shared, so they need not be co-located.
_KNOWN_SHARED = 0


def probe_share(min_percent: int) -> float:
    """Return the fraction of shingles to use as probes for the given similarity threshold."""
    return 1 - min_percent / 100 + PROBE_MARGIN


def filter_candidate_sets(corpus: ShingleSets, min_percent: int) -> ShingleSets:
    """Return the corpus without the ``sets`` that provably cannot match any other set."""
    tag_bits = TAG_BITS
    num_buckets = estimate_bucket_count(corpus.sets, "probes")

    def filter_shared(postings: pa.Table) -> pa.Table:
        short_hashes, tags = np.divmod(
            np.sort(flatten_list_array(postings["probes"])[0]), 1 << tag_bits
        )
        _, lengths = find_runs(short_hashes)
        is_shared = np.repeat(lengths > 1, lengths) | (short_hashes == _KNOWN_SHARED)
        tags = np.sort(tags[is_shared])  # Runs of identical tags compress well.
        return pa.table(pack_by_bucket(tags % num_buckets, {"tags": tags}))

    def count_shared(packed_tags: pa.Table) -> pa.Table:
        tags, _ = flatten_list_array(packed_tags["tags"])
        return pa.table(list(np.unique(tags, return_counts=True)), ["tag", "shared"])

    shared_counts = (
        _build_probe_postings(corpus, tag_bits, num_buckets)
        .groupBy("bucket")
        .applyInArrow(filter_shared, build_packed_schema("tags"))
        .groupBy("bucket")
        .applyInArrow(count_shared, "tag long, shared long")
    )
    tagged_sets = corpus.sets.withColumn("tag", pmod("sum_a", lit(1 << tag_bits)))
    unshared_count = col("probes") - coalesce("shared", lit(0))
    is_candidate = 100 * (col("size") - unshared_count) >= min_percent * col("size")
    candidates = (
        tagged_sets.join(shared_counts, "tag", "left")
        .filter(is_candidate)
        .select(corpus.sets.columns)
    )
    return replace(corpus, sets=materialize(candidates, "sieved-sets"))


def _build_probe_postings(
    corpus: ShingleSets, tag_bits: int, num_buckets: int
) -> DataFrame:
    """Build bucketed probe postings for all texts, deduplicating sets within each task."""
    width = corpus.width
    fraction = corpus.probe_share
    hot_shingles = corpus.hot

    def emit_postings(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in slice_text_batches(batches):
            shingles, sizes = extract_shingles(batch["text"], width)
            set_hashes = sum_segments(shingles, sizes, np.uint64)
            probe_mask = is_probe(shingles, fraction) & np.repeat(
                mark_first_occurrences(set_hashes, seen), sizes
            )
            shingles = shingles[probe_mask]
            tags = np.repeat(set_hashes % (1 << tag_bits), sizes)[probe_mask]
            is_hot = hot_shingles.value.index.get_indexer(shingles.view(np.int64)) >= 0
            short_hashes = np.where(
                is_hot, _KNOWN_SHARED, mix_bits(shingles) >> tag_bits
            )
            probes = (short_hashes << tag_bits | tags).view(np.int64)
            yield pack_by_bucket(
                (shingles + tags * is_hot) % num_buckets, {"probes": probes}
            )

    return map_batches(
        corpus.docs.select("text"), emit_postings, build_packed_schema("probes")
    )

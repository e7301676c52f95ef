"""Near-duplicate clustering using an exact Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets are collapsed into a single set with a duplicate count.
2. Only shingles shared by two or more sets can contribute to an intersection, so the rest are just
   counted. A set with too few shared shingles cannot match and is pruned. ``sieve`` prunes most
   sets using a subset of their shingles, and only the remaining sets are shuffled in full.
3. With shingles ordered rarest first, two similar sets share two shingles among their first few,
   their *prefixes*. Each set is replicated to the buckets (``home``) of its prefix shingles.
4. An oversized bucket is split into tiles of bounded size. In each tile the size-aware join in
   ``overlap_join`` finds overlapping prefixes, and those candidate pairs are verified in full.
   A pair is counted only in the lowest bucket containing both sets, so it is counted exactly once.
5. Pairs are never shuffled. A tile emits one row per matched set: its match count and the lowest
   set id in its tile-local component. The connected components of those rows are the clusters.

Counting the matches among ``n`` distinct, mutually similar texts takes quadratic time, distributed
over many tiles. Clustering alone can be cheaper, as it skips comparisons between sets that are
already known to be connected.

A null text or one without words has an empty set and no matches. Texts are never truncated. Every
row is a document: repeated rows are duplicates of each other, and rows with the same id but
different texts are independent. A null id identifies a cluster only if the cluster has no other id.
The similarity threshold is inclusive. Empty input gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillframe.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    concat_ranges,
)
from tillframe.llm.overlap_join import (
    MIN_OVERLAP,
    choose_size_boundary,
    find_overlapping_sets,
)
from tillframe.llm.rows import document_key, join_by_key, exclude_keys
from tillframe.llm.shingles import (
    FINGERPRINT_COLUMNS,
    SharedShingles,
    build_distinct_sets,
    min_key_by_id,
    map_shared_shingles,
)
from tillframe.llm.sieve import filter_candidate_sets, probe_share
from tillframe.operators.components import connected_components
from tillframe.operators.joins import skew_aware_join
from tillframe.session import materialize

SHINGLE_WIDTH = 5
MIN_SIMILARITY_PERCENT = 75

# A tile joins two blocks, each limited to roughly this many sets and this many shingles.
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 500_000

_CANDIDATE_SCHEMA = (
    "home long, set_id long, size long, copies long, prefix long,"
    " shared array<long>, lower_homes array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

    Two rows match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``min_percent`` percent. ``component_id`` is the lowest id in the row's connected component,
    and ``n_links`` is the number of other rows it matches directly.
    """
    clusters = _assign_clusters(docs, width, min_percent, count_links).select(
        col("key.doc_id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, in each :func:`cluster_near_duplicates` cluster."""
    matched = _assign_clusters(docs, width, min_percent, all_links=False).filter(
        "n_links > 0"
    )
    key_counts = matched.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR count > 1"), "near-duplicates"
    )
    unique_docs = exclude_keys(docs, document_key(), duplicate_keys)

    # Exact duplicates of a cluster leader share its key, so they are deduplicated separately.
    duplicate_leader_keys = duplicate_keys.filter("leads").select("key")
    if duplicate_leader_keys.isEmpty():
        return unique_docs
    keyed_docs = docs.select(struct("*").alias("row"), document_key())
    deduplicated_leaders = join_by_key(
        keyed_docs, duplicate_leader_keys
    ).dropDuplicates(["key"])
    return unique_docs.union(deduplicated_leaders.select("row.*"))


def _assign_clusters(
    docs: DataFrame, width: int, min_percent: int, all_links: bool
) -> DataFrame:
    """Return each row's ``key``, ``size``, cluster ``leader`` key and matches found (``n_links``)."""
    if width < 1 or not 50 < min_percent <= 100:
        raise ValueError(
            "width must be positive and min_percent above 50 and at most 100"
        )

    def generate_candidates(shared: SharedShingles, sets: pa.Table) -> pa.Table:
        return _generate_candidates(shared, sets, min_percent)

    corpus = build_distinct_sets(docs, width, probe_share(min_percent))
    candidate_sets = filter_candidate_sets(corpus, min_percent)
    candidates = materialize(
        map_shared_shingles(candidate_sets, generate_candidates, _CANDIDATE_SCHEMA),
        "visits",
    )
    candidates = candidates.withColumn("settled", lit(False))
    edges = (
        _find_similarity_edges(_build_tiles(candidates), min_percent)
        if all_links
        else _find_spanning_edges(candidates, min_percent)
    )
    components = connected_components(edges, "set_id", "relative").withColumnRenamed(
        "node", "set_id"
    )
    match_counts = edges.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    matched_sets = (
        corpus.sets.join(match_counts, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            *FINGERPRINT_COLUMNS,
            "key",
            coalesce("root", "set_id").alias("root"),
            (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    matched_sets = materialize(matched_sets.filter("n_links > 0"), "linked-sets")
    leaders = matched_sets.groupBy("root").agg(min_key_by_id().alias("leader"))
    clusters = skew_aware_join(
        matched_sets.drop("key"), leaders, "root", spread_by="sum_a"
    )
    return skew_aware_join(
        corpus.members, clusters, FINGERPRINT_COLUMNS, "left", spread_by="key"
    ).select(
        "key",
        "size",
        coalesce("leader", "key").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _find_similarity_edges(tiles: DataFrame, min_percent: int) -> DataFrame:
    """Return each matched set's local root (``relative``) and match count (``partners``) per tile.

    Each row of ``tiles`` is a candidate assigned to ``block``, to be compared with block ``other``.
    ``settles`` is true if the tile newly connects the set to a ``settled`` one.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_percent)

    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    grouped = tiles.withColumns(tile_keys).groupBy("home", *tile_keys)
    schema = "home long, set_id long, relative long, partners long, settles boolean"
    return materialize(grouped.applyInArrow(join_tile, schema), "links")


def _required_block_count(condition: Column) -> Column:
    """Build an aggregate for the number of blocks needed by the rows matching ``condition``."""
    num_sets = count_if(condition)
    num_shingles = F.sum(when(condition, col("size")))
    return least(
        ceil(greatest(num_sets / SETS_PER_BLOCK, num_shingles / SHINGLES_PER_BLOCK)),
        num_sets,
    )


def _build_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles that cover each pair of sets in a bucket once, unless both are ``settled``."""
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    buckets = candidates.groupBy("home").agg(
        _required_block_count(~is_settled).alias("open_blocks"),
        _required_block_count(is_settled).alias("settled_blocks"),
    )
    large_buckets = materialize(
        buckets.filter("open_blocks != 1 OR settled_blocks != 0"), "crowded-homes"
    )
    with_counts = skew_aware_join(
        candidates, large_buckets, "home", "left", spread_by="set_id"
    )
    with_counts = with_counts.fillna({"open_blocks": 1, "settled_blocks": 0}).filter(
        open_blocks > 0
    )

    set_hash = xxhash64("set_id")
    block = when(is_settled, open_blocks + pmod(set_hash, "settled_blocks"))
    num_tiles = when(is_settled, open_blocks).otherwise(
        open_blocks + col("settled_blocks")
    )
    return with_counts.select(
        *candidates.columns,
        block.otherwise(pmod(set_hash, open_blocks)).alias("block"),
        explode(sequence(lit(0), num_tiles - 1)).alias("other"),
    )


def _find_spanning_edges(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Find enough edges to preserve the connected components of the full similarity graph.

    The first pass compares each block only with itself and its bucket's hub, the most
    representative set. Sets connected to the hub are marked ``settled``. The second pass compares
    only the remaining candidates with the other blocks.
    """
    hub = F.max(struct(col("prefix") / col("size"), "set_id"))["set_id"]
    buckets = candidates.groupBy("home").agg(
        _required_block_count(lit(True)).alias("blocks"), hub.alias("hub")
    )
    large_buckets = materialize(buckets.filter("blocks > 1"), "crowded-homes")
    with_counts = skew_aware_join(
        candidates, large_buckets, "home", "left", spread_by="set_id"
    ).fillna({"blocks": 1})
    with_counts = with_counts.withColumn(
        "settled", col("set_id").eqNullSafe(col("hub"))
    )
    hub_blocks = when(col("settled"), expr("sequence(0, blocks - 1)"))
    blocks = hub_blocks.otherwise(array(pmod(xxhash64("set_id"), "blocks")))
    diagonal_tiles = with_counts.select(
        *candidates.columns, explode(blocks).alias("block")
    )
    edges = _find_similarity_edges(
        diagonal_tiles.withColumn("other", col("block")), min_percent
    )
    if large_buckets.isEmpty():
        return edges

    hub_connected = edges.filter("settles").select("home", "set_id", "settles")
    second_pass = with_counts.filter("blocks > 1").join(
        hub_connected, ["home", "set_id"], "left"
    )
    second_pass = second_pass.withColumn(
        "settled", coalesce("settles", "settled")
    ).select(candidates.columns)
    return edges.union(_find_similarity_edges(_build_tiles(second_pass), min_percent))


def _generate_candidates(
    shared: SharedShingles, sets: pa.Table, min_percent: int
) -> pa.Table:
    """Apply prefix filtering to emit one row per set and bucket in which it may have a match."""
    set_ids = sets["set_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    starts = np.searchsorted(shared.set_ids, set_ids)
    counts = np.searchsorted(shared.set_ids, set_ids, side="right") - starts
    slack = counts - (sizes * min_percent + 99) // 100
    # The first common shingle of a matching pair is among the first ``slack + 1`` shared ones.
    probe_lengths = np.where(sizes >= MIN_OVERLAP, np.maximum(slack + 1, 0), 0)
    assignments = {
        "row": np.repeat(np.arange(len(sets)), probe_lengths),
        "home": shared.homes[concat_ranges(starts, probe_lengths)],
    }
    row, bucket = (
        pd.DataFrame(assignments)
        .drop_duplicates()
        .sort_values(["row", "home"])
        .to_numpy()
        .T
    )
    row_starts = np.searchsorted(row, row)
    bucket_rank = np.arange(len(row)) - row_starts
    return pa.table(
        {
            "home": bucket,
            "set_id": set_ids[row],
            "size": sizes[row],
            "copies": sets["copies"].to_numpy()[row],
            "prefix": slack[row] + MIN_OVERLAP,
            "shared": to_list_array(
                shared.shingles[concat_ranges(starts[row], counts[row])], counts[row]
            ),
            "lower_homes": to_list_array(
                bucket[concat_ranges(row_starts, bucket_rank)], bucket_rank
            ),
        }
    )


def _build_bitsets(lists: pa.ChunkedArray) -> np.ndarray:
    """Encode each list as a bitset over the values that occur in at least two lists."""
    values, lengths = flatten_list_array(lists)
    codes, _ = pd.factorize(values)
    is_shared = np.bincount(codes) > 1
    row_indices = np.repeat(np.arange(len(lengths)), lengths)[is_shared[codes]]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bits = np.zeros((len(lengths), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        row_indices * bits.shape[1] + bit_indices // 64,
        1 << bit_indices.view(np.uint64) % 64,
    )
    return bits


def _join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    tile = tile.sort_by("prefix")
    set_ids, sizes, copies, block, prefix_sizes = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "copies", "block", "prefix")
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    shingles, counts = flatten_list_array(tile["shared"])
    prefixes, _ = pd.factorize(
        shingles[concat_ranges(lengths_to_offsets(counts)[:-1], prefix_sizes)]
    )
    shingle_bits = _build_bitsets(tile["shared"])
    lower_bucket_bits = _build_bitsets(tile["lower_homes"])

    roots = set_ids.copy()
    match_counts = np.zeros(len(tile), np.int64)
    boundary = choose_size_boundary(prefixes, prefix_sizes)
    for probe, candidates in find_overlapping_sets(prefixes, prefix_sizes, boundary):
        shares_lower_bucket = (
            lower_bucket_bits[candidates] & lower_bucket_bits[probe]
        ).any(axis=1)
        candidates = candidates[
            ~shares_lower_bucket & (is_diagonal | (block[candidates] != block[probe]))
        ]
        overlap = np.bitwise_count(shingle_bits[candidates] & shingle_bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= min_percent * (sizes[probe] + sizes[candidates] - overlap)
        ]
        match_counts[probe] += copies[matches].sum()
        match_counts[matches] += copies[probe]
        if (roots[matches] != roots[probe]).any():
            merged_roots = np.unique(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    is_settled = tile["settled"].to_numpy()
    newly_settled = np.isin(roots, roots[is_settled]) & ~is_settled
    columns = {
        "set_id": set_ids,
        "relative": roots,
        "partners": match_counts,
        "settles": newly_settled,
    }
    return pa.table({"home": tile["home"], **columns}).filter(match_counts > 0)

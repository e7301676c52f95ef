"""Extract the main text of web pages by diffing each against the page with the most similar URL.

Pages with similar URLs on the same host share a template. Pages are sorted by host and path, and
the neighbour with the longer common path prefix becomes each page's reference page. Their lines are
aligned by longest common subsequence (LCS) and the aligned lines are removed. This does not rely on
markup, but it has two limitations, which markup hints address where available:

- Adverts, comments and teasers vary between pages. Lines remaining after the diff are also dropped
  if they are marked as boilerplate or lie outside a declared article.
- Two articles may share a sentence. A shared paragraph is retained if it is in a declared article,
  or in the element that holds most of the page's unique text.

Diffing against a duplicate would remove the article along with the template. A run of adjacent
exact or near-duplicates of any length is therefore treated as one page: each member's neighbours
are the pages on either side of the run. Short articles in a long template also look like such a
run, so members are compared with each other if they differ in more than numbers and share no text
with those neighbours.

Pages are range-partitioned evenly, so large hosts do not cause skew. The text is shuffled once and
read twice: first to find the neighbours across partition boundaries, using the line hashes of four
pages per partition, and then to diff the pages.

Null HTML is treated as empty and produces empty text. Pages are never truncated. A page has no
reference page if it has no host, or if its host has only duplicates of it. A page without text
neither has nor serves as a reference page. Every input row produces one output row, including rows
with null ids. Ties between neighbours go to the earlier one. Empty input produces empty output.
Only the ``page_id``, ``url`` and ``html`` columns are read.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from os.path import commonprefix
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tillframe.llm.markup import Line, extract_host, page_lines, extract_path
from tillframe.llm.rows import get_shuffle_partitions
from tillframe.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_text_batches,
    encode_utf8,
)

# A neighbour containing more than this fraction of a page's text may be a duplicate of its article.
DUPLICATE_THRESHOLD = 0.9

_SEPARATOR = "\x01"
_NUMERALS = b"0123456789.,"
_ROWS_PER_BATCH = 64
_PARSED_SCHEMA = (
    "slice int, address string, page_id long, url string,"
    " lines array<struct<text: string, furniture: boolean, prose_in: int, declared: boolean>>"
)
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_chars long, partner_id long,"
    " n_shared_lines long, n_marked_lines long"
)


class _PageSignature(NamedTuple):
    """The per-line hashes and lengths used to compare pages. Boilerplate lines have length 0.

    ``wording`` is a hash of the text with boilerplate and numbers removed.
    """

    address: str
    page_id: int | None
    digests: list[int]
    lengths: list[int]
    wording: int


class _Page(NamedTuple):
    outline: _PageSignature
    url: str | None
    lines: list[Line]


class _Neighbours(NamedTuple):
    """The adjacent non-empty page on one side of a page, and the first past its duplicate run."""

    adjacent: _PageSignature | None = None
    beyond: _PageSignature | None = None


class _PageMatch(NamedTuple):
    """Indices of the lines a page shares with another, and the fraction of its text they cover."""

    partner_id: int | None
    shared: set[int]
    share: float


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract the main ``text`` and its ``n_chars`` for each ``page_id``, ``url`` and ``html``.

    Text blocks are separated by a blank line. ``partner_id`` identifies the reference page,
    ``n_shared_lines`` counts the lines removed by the diff, and ``n_marked_lines`` counts those
    removed afterwards based on markup.
    """
    key_parts = extract_host("url"), extract_path("url"), col("page_id").cast("string")
    address = make_valid_utf8(concat_ws(_SEPARATOR, *key_parts)).alias("address")
    bounds = _compute_partition_bounds(pages_df.select(address))
    parsed_schema, result_schema = (
        to_arrow_schema(StructType.fromDDL(schema))
        for schema in (_PARSED_SCHEMA, _EXTRACTED_SCHEMA)
    )

    def parse_pages(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows = []
            for address, page_id, url, html in zip(
                *batch.to_pydict().values(), strict=True
            ):
                partition_id = max(bisect_right(bounds, address) - 1, 0)
                rows.append((partition_id, address, page_id, url, page_lines(html)))
            yield _to_record_batch(rows, parsed_schema)

    url = make_valid_utf8("url").alias("url")
    raw_df = pages_df.select(
        address, col("page_id").cast("long"), url, encode_utf8("html")
    )
    parsed_df = map_batches(raw_df, parse_pages, _PARSED_SCHEMA).repartitionById(
        max(len(bounds), 1), "slice"
    )
    sort_keys = "slice", F.size("lines") > 0, "address", xxhash64("url", "lines")
    sorted_df = _pin_shuffle(parsed_df).sortWithinPartitions(*sort_keys)
    partition_neighbours = _find_partition_neighbours(sorted_df)

    def diff_pages(batches: Batches) -> Batches:
        rows, size = [], 0
        for partition_id, pages in _group_pages_by_partition(batches):
            for page, neighbours in _iter_pages_with_neighbours(
                pages, *partition_neighbours.get(partition_id, [_Neighbours()] * 2)
            ):
                text, *diff_stats = _extract_page_text(page, neighbours)
                rows.append(
                    (page.outline.page_id, page.url, text, len(text), *diff_stats)
                )
                if (
                    size := size + len(text) + len(page.outline.address)
                ) >= SLICE_BYTES:
                    yield _to_record_batch(rows, result_schema)
                    rows, size = [], 0
        yield _to_record_batch(rows, result_schema)

    return map_batches(sorted_df, diff_pages, _EXTRACTED_SCHEMA)


def find_aligned_lines(left: Sequence[Hashable], right: Sequence[Hashable]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    codes = {line: code for code, line in enumerate(set(left) & set(right))}
    indices = [i for i, line in enumerate(left) if line in codes]
    left_codes = np.array([codes[left[i]] for i in indices], np.int32)
    right_codes = np.array([codes[line] for line in right if line in codes], np.int32)
    return {indices[i] for i in _align(left_codes, right_codes, 0)}


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield the LCS indices in ``left`` plus ``offset``, using Hirschberg's linear-space method."""
    if np.array_equal(left, right) or (len(left) == 1 and left[0] in right):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        suffix_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(_compute_lcs_lengths(left[:mid], right) + suffix_lengths))
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for code in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == code)))
    return row


def _compute_partition_bounds(addresses_df: DataFrame) -> list[str]:
    """Return the lowest address of each range partition.

    The partition count is explicit, or Spark would size it for the addresses instead of the pages.
    """
    partitioned_df = addresses_df.repartitionByRange(
        get_shuffle_partitions(addresses_df.sparkSession), "address"
    )
    by_partition = partitioned_df.withColumn("slice", spark_partition_id()).groupBy(
        "slice"
    )
    return sorted(bound for _, bound in by_partition.agg(F.min("address")).collect())


def _pin_shuffle(df: DataFrame) -> DataFrame:
    """Back ``df`` with a single RDD so that all jobs on it reuse the same shuffle files."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _group_pages_by_partition(
    batches: Batches,
) -> Iterator[tuple[int, Iterator[_Page]]]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for partition_id, partition_rows in groupby(rows, itemgetter("slice")):
        yield partition_id, map(_row_to_page, partition_rows)


def _row_to_page(row: dict) -> _Page:
    lines = [Line(**line) for line in row["lines"]]
    digests = [xxh3_64_intdigest(line.text.encode()) for line in lines]
    lengths = [0 if line.furniture else len(line.text) for line in lines]
    text = "".join(line.text for line in lines if not line.furniture)
    content_hash = xxh3_64_intdigest(text.encode().translate(None, _NUMERALS))
    signature = _PageSignature(
        row["address"], row["page_id"], digests, lengths, content_hash
    )
    return _Page(signature, row["url"], lines)


def _find_partition_neighbours(
    sorted_df: DataFrame,
) -> dict[int, tuple[_Neighbours, _Neighbours]]:
    """Map each partition with text to the neighbours before its first page and after its last."""

    def find_boundaries(batches: Batches) -> Batches:
        for partition_id, pages in _group_pages_by_partition(batches):
            if boundary := _get_boundary_pages(
                page.outline for page in pages if page.lines
            ):
                yield pa.record_batch(
                    {"slice": [partition_id], "rim": [pickle.dumps(boundary)]}
                )

    rows = sorted(
        map_batches(sorted_df, find_boundaries, "slice long, rim binary").collect()
    )
    boundaries = [
        (partition_id, pickle.loads(payload)) for partition_id, payload in rows
    ]
    before = dict(_iter_preceding_neighbours(boundaries))
    after = dict(
        _iter_preceding_neighbours(
            (partition_id, pages[::-1]) for partition_id, pages in reversed(boundaries)
        )
    )
    return {
        partition_id: (before[partition_id], after[partition_id])
        for partition_id in before
    }


def _get_boundary_pages(pages: Iterator[_PageSignature]) -> list[_PageSignature | None]:
    """Return the four boundary pages of a partition, or an empty list if it has no pages.

    These are the first page, the page after the first duplicate run, the page before the last run,
    and the last page. The middle two are None if the whole partition is a single run.
    """
    first = last = next(pages, None)
    after_first_run = before_last_run = None
    for page in pages:
        if not _are_near_duplicates(last, page):
            after_first_run = after_first_run or page
            before_last_run = last
        last = page
    return [first, after_first_run, before_last_run, last] if first else []


def _iter_preceding_neighbours(
    boundaries: Iterable[tuple[int, list]],
) -> Iterator[tuple[int, _Neighbours]]:
    """Yield the neighbours preceding each partition. Duplicate runs may span many partitions."""
    adjacent = beyond = None
    for partition_id, (first, _, before_last_run, last) in boundaries:
        if adjacent and not _are_near_duplicates(adjacent, first):
            beyond = adjacent
        yield partition_id, _Neighbours(adjacent, beyond)
        adjacent, beyond = last, before_last_run or beyond


def _iter_pages_with_neighbours(
    pages: Iterator[_Page], before: _Neighbours, after_partition: _Neighbours
) -> Iterator[tuple[_Page, list[_Neighbours]]]:
    """Yield each page in a partition with its neighbours. Pages without text must come first.

    Pages in a duplicate run are buffered until the run ends, spilling to disk if it is large.
    """
    with SpooledTemporaryFile(SLICE_BYTES) as buffer:
        num_buffered = 0
        for page, next_page in pairwise(chain(pages, [None])):
            if not page.lines:
                yield page, []
            elif next_page and _are_near_duplicates(page.outline, next_page.outline):
                pickle.dump((page, before, next_page.outline), buffer)
                before, num_buffered = (
                    _Neighbours(page.outline, before.beyond),
                    num_buffered + 1,
                )
            else:
                after = (
                    _Neighbours(next_page.outline, next_page.outline)
                    if next_page
                    else after_partition
                )
                buffer.seek(0)
                for _ in range(num_buffered):
                    buffered_page, preceding, adjacent = pickle.load(buffer)
                    yield buffered_page, [
                        preceding,
                        _Neighbours(adjacent, after.beyond),
                    ]
                buffer.seek(0)
                yield page, [before, after]
                before, num_buffered = _Neighbours(page.outline, page.outline), 0


def _is_same_host(page: _PageSignature, other: _PageSignature) -> bool:
    host = page.address.partition(_SEPARATOR)[0]
    return bool(host) and other.address.startswith(host + _SEPARATOR)


def _compare_pages(page: _PageSignature, other: _PageSignature) -> _PageMatch:
    shared_indices = find_aligned_lines(page.digests, other.digests)
    shared_length = sum(page.lengths[i] for i in shared_indices)
    return _PageMatch(
        other.page_id, shared_indices, shared_length / (sum(page.lengths) or 1)
    )


def _are_near_duplicates(page: _PageSignature, other: _PageSignature) -> bool:
    """Return whether two pages are near-duplicates on the same host.

    Either each contains nearly all of the other's text, or one is fully contained in the other and
    makes up more than half of it.
    """
    if (
        not _is_same_host(page, other)
        or (overlap := _compare_pages(page, other).share) <= 0.5
    ):
        return False
    min_overlap, max_overlap = sorted([overlap, _compare_pages(other, page).share])
    return min_overlap > DUPLICATE_THRESHOLD or (max_overlap == 1 and min_overlap > 0.5)


def _compare_same_host_pages(
    page: _PageSignature, candidates: Iterable[_PageSignature | None]
) -> list[_PageMatch]:
    """Compare ``page`` with the ``candidates`` on its host, longest common path prefix first."""
    host_and_path = _SEPARATOR.join(page.address.split(_SEPARATOR)[:2])
    same_host_pages = [
        other for other in candidates if other and _is_same_host(page, other)
    ]
    same_host_pages.sort(
        key=lambda other: -len(commonprefix([host_and_path, other.address]))
    )
    return [_compare_pages(page, other) for other in same_host_pages]


def _select_reference_match(
    page: _PageSignature, neighbours: list[_Neighbours]
) -> _PageMatch:
    """Return the match with the nearest page that is not a duplicate of ``page``."""
    outside_matches = [
        match
        for match in _compare_same_host_pages(page, (s.beyond for s in neighbours))
        if match.share < 1
    ]
    run_pages = [side.adjacent for side in neighbours if side.adjacent != side.beyond]
    run_matches = _compare_same_host_pages(
        page, (other for other in run_pages if other.wording != page.wording)
    )
    # A short article in a long template looks like a duplicate of every page with that template.
    if fallbacks := [
        match for match in run_matches if DUPLICATE_THRESHOLD < match.share < 1
    ]:
        preferred = [match for match in outside_matches if match.shared]
    else:
        fallbacks = outside_matches
        preferred = [
            match for match in outside_matches if match.share <= DUPLICATE_THRESHOLD
        ]
    if preferred:
        return preferred[0]
    fallbacks = fallbacks or [match for match in run_matches if match.share < 1]
    return min(fallbacks, key=attrgetter("share"), default=_PageMatch(None, set(), 0))


def _extract_page_text(
    page: _Page, neighbours: list[_Neighbours]
) -> tuple[str, int | None, int, int]:
    """Return the main text, reference page id, and counts of lines removed by diff and markup."""
    reference_id, shared_indices, _ = _select_reference_match(page.outline, neighbours)
    chars_by_element: Counter[int] = Counter()
    for i, line in enumerate(page.lines):
        if i not in shared_indices and not line.furniture:
            chars_by_element[line.prose_in] += len(line.text)
    main_element = max(chars_by_element, key=chars_by_element.get, default=0)

    remaining = [
        line
        for i, line in enumerate(page.lines)
        if i not in shared_indices
        or (line.prose_in and (line.declared or line.prose_in == main_element))
    ]
    blocks = [line.text for line in remaining if not line.furniture]
    return (
        "\n\n".join(blocks),
        reference_id,
        len(page.lines) - len(remaining),
        len(remaining) - len(blocks),
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

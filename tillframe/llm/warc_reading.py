"""Read WARC files of any size in parallel by verifying chains of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore lists all candidate records in its byte range, along with the offset where the next
record would have to start. The real records are exactly those reachable from offset 0 through
these links. Pointer jumping resolves them at two levels: first within a range, to find where each
candidate's chain exits it, and then across ranges using joins. The number of join passes is
logarithmic in the number of ranges per file.

Empty files and directories yield no records. A file with a broken chain raises an error, since
skipping it would silently lose data. Records of any length are read in full, and duplicates are
preserved.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_type

from tillframe.llm import warc_records as records
from tillframe.llm.rows import get_shuffle_partitions
from tillframe.llm.tasks import SLICE_BYTES, Batches, map_batches
from tillframe.session import materialize

RANGE_BYTES = 4 << 20

_RECORD_TYPE = pa.struct(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("http_header", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files at ``path``.

    Each row has the record's ``file``, ``offset`` and header ``fields`` (a map with lowercase keys).
    HTTP messages are split into ``http_header`` and ``payload``; other blocks are all ``payload``.
    Executors open the files through Arrow, so they may be local, on HDFS or in an object store.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = listing.select(col("path").alias("file"), col("length").alias("size"))
    files = materialize(files.filter("size > 0"), "archives")
    num_partitions = get_shuffle_partitions(spark)

    def scan_ranges(batches: Batches) -> Batches:
        for batch in batches:
            for split in batch.to_pylist():
                yield _find_candidate_records(
                    **split, end=min(split["start"] + range_bytes, split["size"])
                )

    starts = explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    ranges = files.withColumn("start", starts).repartition(
        num_partitions, "file", "start"
    )
    candidates = map_batches(ranges, scan_ranges, "file string, offset long, exit long")
    max_file_size = files.agg(F.max("size")).first()[0] or 1
    spans = _filter_reachable_candidates(
        materialize(candidates, "candidates"), (max_file_size - 1) // range_bytes
    )
    _validate_complete_archives(files, spans)

    schema = from_arrow_type(_RECORD_TYPE).toDDL()
    return map_batches(
        spans.repartition(num_partitions, "file", "offset"), _read_spans, schema
    )


def _find_candidate_records(
    file: str, size: int, start: int, end: int
) -> pa.RecordBatch:
    """Find the candidate records in a byte range, each with the ``exit`` offset of its chain."""
    compressed = file.endswith(".gz")
    magic = records.GZIP_MAGIC if compressed else records.PLAIN_MAGIC
    links = []
    with records.open_archive(file) as archive:
        archive.seek(start)
        for match in magic.finditer(archive.read(end - start + records.MAGIC_BYTES)):
            if (offset := start + match.start()) < end:
                archive.seek(offset)
                with suppress(records.InvalidRecordError):
                    links.append(
                        (
                            offset,
                            records.validate_and_skip_record(archive, size, compressed),
                        )
                    )
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T

    # Pointer jumping: a chain's last candidate points to itself, and each pass doubles every jump.
    has_successor = np.isin(successors, offsets)
    jump = np.where(
        has_successor, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        jump = jump[jump]
    file_paths = pa.array([file] * len(offsets), pa.string())
    return pa.record_batch(
        {"file": file_paths, "offset": offsets, "exit": successors[jump]}
    )


def _filter_reachable_candidates(candidates: DataFrame, max_hops: int) -> DataFrame:
    """Return the candidates where the chain from offset 0 enters a range, with their exits."""
    join_keys = ["file", "offset"]
    entry_points = candidates.select(
        "file", explode(array(lit(0), "exit")).alias("offset")
    )
    hops = candidates.join(entry_points.distinct(), join_keys, "left_semi")
    hops = hops.withColumns({"jump": col("exit"), "reached": col("offset") == 0})
    hops = materialize(hops, "hops")
    for _ in range(max_hops.bit_length()):
        reached_targets = hops.filter("reached").selectExpr(
            "file", "jump AS offset", "true AS landed"
        )
        next_hops = hops.selectExpr("file", "offset AS jump", "jump AS further")
        hops = hops.join(reached_targets, join_keys, "left").join(
            next_hops, ["file", "jump"], "left"
        )
        reached = (col("reached") | col("landed").isNotNull()).alias("reached")
        jump = coalesce("further", "jump").alias("jump")
        hops = materialize(hops.select(*join_keys, "exit", jump, reached), "hops")
    return hops.filter("reached").select(*join_keys, "exit")


def _validate_complete_archives(files: DataFrame, spans: DataFrame) -> None:
    end_offsets = files.join(
        spans.groupBy("file").agg(F.max("exit").alias("end")), "file", "left"
    )
    if (
        incomplete := end_offsets.fillna(0)
        .filter("end != size")
        .orderBy("file")
        .first()
    ):
        raise ValueError(
            f"{incomplete.file} has no whole WARC record at offset {incomplete.end}"
        )


def _read_spans(batches: Batches) -> Batches:
    buffer, buffer_size = [], 0
    for batch in batches:
        for span in zip(*batch.to_pydict().values(), strict=True):
            for record in _read_records_in_range(*span):
                buffer.append(record)
                buffer_size += len(record[-1]) + sum(map(len, record[2].values()))
                if buffer_size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(buffer, _RECORD_TYPE)
                    )
                    buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_TYPE))


def _read_records_in_range(file: str, start: int, end: int) -> Iterator[tuple]:
    with records.open_archive(file) as archive:
        archive.seek(start)
        while (offset := archive.tell()) < end:
            for fields, block in records.read_records(archive, file.endswith(".gz")):
                if fields.get("content-type", "").startswith("application/http"):
                    header, _, payload = block.partition(records.BLANK_LINE)
                    yield file, offset, fields, header.decode("latin-1"), payload
                else:
                    yield file, offset, fields, None, block

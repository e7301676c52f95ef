"""Write pages to WARC files, deduplicating large payloads.

Null html is written as an empty payload, and html is never truncated. A null url is written as
``urn:unknown``; spaces and control characters in URLs are percent-encoded. Null ids sort lowest.
Each row produces one record. Duplicate rows produce identical records, so rows tied for the highest
id and url are all responses. An empty table produces an empty folder. Other columns are ignored.
"""

from __future__ import annotations

import re
import uuid
import zlib
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
)

from tillframe.llm.tasks import Batches, map_batches, slice_text_batches, encode_utf8
from tillframe.llm.warc_records import GZIP_WINDOW, format_record, resolve_filesystem
from tillframe.operators.joins import skew_aware_join
from tillframe.session import materialize

# Below this payload size, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1000
GZIP_LEVEL = 1

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to a new ``folder``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the highest id is written
    as a response and the rest as revisits of it. The id is stored in the custom ``Page-ID`` header.

    Each partition is written to a temporary file and renamed on completion, so task retries are
    safe. Returns the file paths and their record counts.
    """
    folder = _create_folder(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        context = TaskContext.get()
        file_name = f"part-{context.partitionId():05d}.warc{'.gz' * compress}"
        fs, path = resolve_filesystem(folder)
        temp_path = f"{path}/_attempt-{context.taskAttemptId()}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for page in chain([first_row], rows):
                record = _format_page_record(date, **page)
                if compress:
                    record = zlib.compress(record, GZIP_LEVEL, GZIP_WINDOW)
                archive.write(record)
                record_count += 1
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [f"{folder}/{file_name}"], "records": [record_count]}
        )

    prepared_df = _with_original_pages(pages, min_revisit_bytes)
    return materialize(
        map_batches(prepared_df, write_partition, "file string, records long"),
        "archives",
    )


def index_archived_pages(records: DataFrame) -> DataFrame:
    """Build an index of the responses and revisits in the parsed WARC ``records``.

    Each row has the ``page_id``, the ``record_type``, and the size and SHA-1 of the payload as
    read. A revisit takes its size and digest from the response whose page id is in ``refers_to``.
    """
    fields = col("fields")
    index = records.select(
        fields["page-id"].try_cast("long").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    index = materialize(index, "record-index")
    responses = index.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = index.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = skew_aware_join(
        revisits, originals, "response_id", "left", spread_by="page_id"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _create_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder, which must not already exist, and return its fully qualified URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def _with_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload ``digest`` and, for large duplicate payloads, the ``original`` page."""
    url = coalesce(make_valid_utf8("url"), lit("urn:unknown")).alias("url")
    hashed_df = pages.select(col("page_id").cast("long"), url, encode_utf8("html"))
    hashed_df = hashed_df.withColumn("digest", sha1("text"))
    sizes_df = hashed_df.withColumn("bytes", octet_length("text")).drop("text")
    sizes_df = materialize(sizes_df, "payload-digests")
    duplicates_df = (
        sizes_df.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .filter("pages > 1")
    )
    duplicates_df = materialize(duplicates_df.drop("pages"), "recurring-payloads")
    return skew_aware_join(
        hashed_df,
        duplicates_df,
        "digest",
        "left",
        spread_by="page_id",
        keys_from=sizes_df,
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str,
    text: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, {"page_id": page_id, "url": url}):
        return format_record(fields, _HTTP_HEADER % len(text) + text)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields, _HTTP_HEADER % len(text))


def _make_record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    """Return a deterministic record id, so any task can compute it for any page."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_id} {url}').urn}>"


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)

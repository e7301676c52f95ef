"""Sequence packing by power-of-two decomposition, without padding or cross-document sequences.

Each document is split into maximum-length chunks, followed by one chunk per set bit of the
remaining length, longest first. Each chunk is a training sequence. Sequences are bucketed by
length, and batches with equal token counts are drawn from each bucket (Pouransari et al., "Dataset
Decomposition", 2024).

Null or empty text produces only the end token. Texts are never truncated. Duplicate rows and rows
with a null id are packed like any other row, each into its own sequences. Empty input produces no
chunks. Only the ``doc_id`` and ``text`` columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tillframe.llm.arrays import to_binary_array, lengths_to_offsets
from tillframe.llm.tasks import Batches, map_batches, slice_text_batches, encode_utf8
from tillframe.llm.tokens import TOKEN_ID_DTYPE, worker_encoder
from tillframe.operators.running import with_row_number
from tillframe.session import materialize

MAX_LENGTH = 2048
BATCH_TOKENS = 1 << 19


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the tokens into chunks, without a shuffle.

    Each chunk has its ``start`` offset in the document, its ``length``, the document's token count
    (``doc_tokens``), and its token ``ids`` as little-endian unsigned 32-bit integers.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_config = docs.sparkSession.sparkContext.broadcast(file.read())

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, token_counts = worker_encoder(tokenizer_config.value).encode(
                batch["text"]
            )
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            doc_lengths = token_counts + 1
            doc_indices, chunk_lengths = _split_power_of_two_chunks(
                doc_lengths, max_length
            )
            offsets = lengths_to_offsets(chunk_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize),
                }
            )

    text_df = docs.select(col("doc_id").cast("long"), encode_utf8())
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(text_df, chunk_batches, schema)


def bucket_chunks(
    chunks: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``batch_id`` to the chunks from :func:`tokenize_and_chunk`.

    Both ids are consecutive from 0, assigned to buckets in descending length. Order within a bucket
    is pseudorandom and determined by ``seed``. Each batch holds equal-length sequences totalling
    ``batch_tokens`` tokens; a bucket's last batch may be smaller. No bucket is collected into a
    single task.
    """
    chunks_df = materialize(
        chunks.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    sort_keys = [xxhash64(lit(seed), "doc_id", "start"), "doc_id", "start", "serial"]
    keys_df = chunks_df.select("serial", "doc_id", "start", "length")
    ranked_df = with_row_number(keys_df, sort_keys, "place", group=["length"])

    length = col("length")
    position = col("place") - 1
    seq_id = batch_id = lit(None).cast("long")
    seq_offset = batch_offset = 0
    for bucket_length, count in sorted(
        chunks_df.groupBy("length").count().collect(), reverse=True
    ):
        batch_size = max(batch_tokens // bucket_length, 1)
        batch_index = batch_offset + floor(position / batch_size)
        seq_id = when(length == bucket_length, seq_offset + position).otherwise(seq_id)
        batch_id = when(length == bucket_length, batch_index).otherwise(batch_id)
        seq_offset += count
        batch_offset += -(-count // batch_size)
    ids_df = ranked_df.select(
        "serial", seq_id.alias("sequence_id"), batch_id.alias("batch_id")
    )
    return chunks_df.join(ids_df, "serial").drop("serial")


def _split_power_of_two_chunks(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, in token order."""
    powers = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // powers
    chunk_counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(powers, len(doc_lengths)), chunk_counts.ravel()
    )

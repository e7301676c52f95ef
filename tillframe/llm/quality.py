"""Quality filtering with two heuristic rules followed by a hashed n-gram likelihood ratio.

Two multinomials over hashed unigrams and bigrams are estimated, one from trusted texts and one
from the whole raw corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A text's score is its mean log ratio per n-gram: near zero or above if it
resembles the trusted corpus, and well below zero if it is dominated by n-grams found only in the
raw corpus. A fixed threshold replaces resampling, so filtering is deterministic. The trusted corpus
should be representative of the target data: languages missing from it score low.

Null text is treated as empty. Empty text has zero counts, scores 0 and fails the heuristic rules.
Texts are never truncated. Rows are evaluated independently, so duplicate rows and null ids are
preserved. The score threshold is inclusive. Only the ``doc_id`` and ``text`` columns are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from tillframe.llm.arrays import flatten_binary_array, sum_segments, mix_bits
from tillframe.llm.tasks import (
    Batches,
    apply_text_udf,
    sum_partition_vectors,
    slice_text_batches,
    encode_utf8,
)
from tillframe.llm.words import (
    WHITESPACE_BYTE_CLASSES,
    PUNCTUATION_BYTE_CLASSES,
    EncodedWords,
    split_words,
    translate,
)

NUM_BUCKETS = 1 << 16
MIN_SCORE = -0.2
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Smoothing pseudocount added to every bucket, so that rare buckets have little effect on the score.
PRIOR_COUNT = 5.0
# Mixture weight of the raw corpus in the trusted model; it caps the penalty for any one n-gram.
RAW_SHARE = 0.05

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_BEGINS_WORD_CHARACTER = bytes(
    WHITESPACE_BYTE_CLASSES[byte] and byte >> 6 != 0b10 for byte in range(256)
)

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, score double"
)


def fit_log_ratios(
    trusted_df: DataFrame, raw_df: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of trusted to raw probability for each n-gram bucket.

    N-grams are counted over the ``text`` column of both inputs, without sampling. If either has no
    words, all log ratios are 0 and filtering falls back to the heuristic rules.
    """
    trusted_counts = _count_ngrams_by_bucket(trusted_df, num_buckets)
    raw_counts = _count_ngrams_by_bucket(raw_df, num_buckets)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(num_buckets)
    expected = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log(
        RAW_SHARE
        + (1 - RAW_SHARE) * (trusted_counts + PRIOR_COUNT) / (expected + PRIOR_COUNT)
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the quality metrics and filter verdict for each row of ``docs``.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words
    covered by a repeated trigram. ``base_failed`` flags text that is too short or too repetitive.
    Any other text is marked ``kept`` if its ``score`` is at least ``min_score``.
    """
    verdict = _build_verdict_column(docs, log_ratios, min_score)
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged and without a shuffle."""
    verdict = _build_verdict_column(docs, log_ratios, min_score)
    scored_df = docs.select(struct("*").alias("row"), verdict.alias("verdict"))
    return scored_df.filter("verdict.kept").select("row.*")


def _build_verdict_column(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float
) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        metrics = _compute_basic_metrics(texts)
        num_words = metrics["n_words"]
        num_repeated = metrics["n_repeat_words"]
        failed = (num_words < MIN_WORDS) | (
            100 * num_repeated > MAX_REPEAT_PERCENT * num_words
        )
        score = _mean_log_ratio(texts, log_ratios)
        metrics |= {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }
        return pa.record_batch(metrics).to_struct_array()

    return apply_text_udf(
        docs.sparkSession, encode_utf8(), evaluate_batch, _VERDICT_SCHEMA
    )


def _hash_ngrams(
    texts: pa.Array, num_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the bucket ids and per-text counts for unigrams and for bigrams.

    Punctuation runs are separate tokens and case is preserved, as both help detect low quality.
    """
    tokens = split_words(texts, kinds=PUNCTUATION_BYTE_CLASSES)
    unigrams = tokens.hashes()
    bigrams = mix_bits(mix_bits(unigrams[:-1]) + unigrams[1:])[
        tokens.remaining()[:-1] > 1
    ]
    return [
        ((unigrams % num_buckets).view(np.int64), tokens.per_text),
        ((bigrams % num_buckets).view(np.int64), np.maximum(tokens.per_text - 1, 0)),
    ]


def _count_ngrams_by_bucket(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_text_batches(batches):
            for bucket_ids, _ in _hash_ngrams(batch["text"], num_buckets):
                counts += np.bincount(bucket_ids, minlength=num_buckets)
        return counts

    return sum_partition_vectors(docs.select(encode_utf8()), count_ngrams, num_buckets)


def _mean_log_ratio(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    ngrams = _hash_ngrams(texts, len(log_ratios))
    total = sum(
        sum_segments(log_ratios[bucket_ids], counts, np.float64)
        for bucket_ids, counts in ngrams
    )
    return total / np.maximum(sum(counts for _, counts in ngrams), 1)


def _compute_basic_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_binary_array(texts)
    words = split_words(texts)
    return {
        "n_words": words.per_text,
        "word_chars": sum_segments(
            translate(data, _BEGINS_WORD_CHARACTER), np.diff(offsets)
        ),
        "n_symbols": sum_segments(translate(data, _IS_SYMBOL), np.diff(offsets)),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.to_pylist()), np.int64
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_windows(words: EncodedWords) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    # Factorise one word at a time, so window ids are collision-free and fit in 64 bits.
    window_ids = words.owners()[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids, _ = pd.factorize(
            window_ids * len(words.distinct) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return sum_segments(is_covered, words.per_text)

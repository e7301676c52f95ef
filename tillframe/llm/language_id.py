"""Language identification that combines a text model with page metadata.

By Bayes' rule, the posterior of a language is proportional to the product of

- the likelihood of the text under a hashed character trigram model;
- the likelihood of the language declared in the markup, estimated from how often declarations
  agree with the text across the corpus; and
- the host prior. This is the language distribution of the host's other pages, smoothed
  hierarchically towards the rest of its domain, the rest of its top-level domain, and finally the
  whole corpus. Each level is a grouped sum of text-only posteriors.

The text likelihood therefore dominates for long texts, while short, ambiguous texts fall back on
the host prior.

Null texts and texts without letters are assigned a language from the other evidence but are not
kept. Texts that match no known language are labelled ``und``, as are all texts if there were no
training examples. Texts are never truncated. Null declarations are ignored, and rows without a
host share one prior. Every row is counted and classified separately, including duplicates. Ties
are broken alphabetically. Empty input produces empty output. Other columns are not read.
"""

from __future__ import annotations

import string
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    greatest,
    lit,
    log,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillframe.llm.arrays import to_list_array, flatten_binary_array, sum_segments
from tillframe.llm.rows import document_key, exclude_keys
from tillframe.llm.tasks import (
    Batches,
    apply_text_udf,
    sum_partition_vectors,
    slice_text_batches,
    encode_utf8,
)
from tillframe.llm.words import translate
from tillframe.operators.joins import skew_aware_join
from tillframe.session import create_local_dataframe, materialize

UNKNOWN = "und"
MIN_CONFIDENCE = 0.9
MAX_LANGUAGES = 250
BUCKET_BITS = 16

# Fraction of a language's trigrams modelled as uniform noise, such as those from foreign names.
NOISE_SHARE = 0.01
# Smoothing strength: the weight of the parent level's prior, as a pseudo-count of pages.
PRIOR_PAGES = 5.0

# Lowercases ASCII letters and maps every other ASCII character to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class TextModel:
    """Trigram bucket log probabilities, one row per language. The last row is ``UNKNOWN``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_text_model(examples: DataFrame) -> TextModel:
    """Fit a trigram model on ``text`` for each ``lang``, ignoring unlabelled rows."""
    examples = examples.filter(col("lang") != UNKNOWN)
    language_rows = (
        examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    languages = (*sorted(row.lang for row in language_rows), UNKNOWN)
    vector_size = len(languages) << BUCKET_BITS

    def count_trigrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(vector_size, np.int64)
        for batch in slice_text_batches(batches):
            buckets, trigrams_per_text = _hash_trigrams(batch["text"])
            row_offsets = np.repeat(
                batch["place"].to_numpy() << BUCKET_BITS, trigrams_per_text
            )
            np.add.at(counts, row_offsets + buckets, 1)
        return counts

    lang_index = (array_position(lit(list(languages)), col("lang")) - 1).alias("place")
    counts = sum_partition_vectors(
        examples.select(lang_index, _pad_text("text")), count_trigrams, vector_size
    )
    counts = counts.reshape(len(languages), -1)
    counts[-1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - NOISE_SHARE) * frequencies + NOISE_SHARE / counts.shape[1]
    return TextModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    accepted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Classify rows with the columns ``key`` (any type), ``text``, ``host`` and ``declared``.

    Returns ``key``, the most probable ``language``, its posterior as ``confidence``, the text-only
    prediction ``text_language``, and ``kept``. A row is kept if it contains letters, meets
    ``min_confidence`` and is in an ``accepted`` language (by default, any known to the model).
    """
    languages = lit(list(model.languages))
    # A declared language that the model does not know is evidence for UNKNOWN.
    is_null_or_known = col("declared").isNull() | array_contains(
        languages, col("declared")
    )
    evidence = docs.select(
        "key",
        coalesce("host", lit("")).alias("host"),
        when(is_null_or_known, col("declared")).otherwise(UNKNOWN).alias("declared"),
        _score_languages(docs, model).alias("text"),
    )
    evidence = materialize(
        evidence.select("key", "host", "declared", "text.*"), "text-evidence"
    )

    scored = (
        skew_aware_join(
            evidence, _aggregate_host_votes(evidence, model), "host", spread_by="key"
        )
        .join(
            broadcast(_estimate_declaration_likelihoods(evidence, model)),
            "declared",
            "left",
        )
        .withColumn("joint", array(*map(_log_joint, range(len(model.languages)))))
        .withColumn("best", array_max("joint"))
    )
    total_odds = aggregate("joint", lit(0.0), lambda acc, x: acc + exp(x - col("best")))
    predictions = scored.select(
        "key",
        _most_likely_language(languages, "joint").alias("language"),
        (1 / total_odds).alias("confidence"),
        when(array_max("votes") > 0, _most_likely_language(languages, "votes")).alias(
            "text_language"
        ),
    )
    is_accepted = col("language").isin(
        list(model.languages[:-1] if accepted is None else accepted)
    )
    is_confident = col("text_language").isNotNull() & (
        col("confidence") >= min_confidence
    )
    return predictions.withColumn("kept", is_accepted & is_confident)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    declared: Column | None = None,
    accepted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`identify_languages` marks as kept, unchanged."""
    hints = host.alias("host"), lit(declared).cast("string").alias("declared")
    key = struct(document_key(), xxhash64(*hints).alias("hints")).alias("key")
    predictions = identify_languages(
        docs.select(key, "text", *hints), model, accepted, min_confidence
    )
    rejected_keys = materialize(
        predictions.filter("NOT kept").select("key").distinct(), "other-languages"
    )
    return exclude_keys(docs, key, rejected_keys)


def _pad_text(text_col: str) -> Column:
    """Pad the text with spaces so trigrams never span adjacent texts, and encode it as UTF-8."""
    return encode_utf8(concat(lit(" "), text_col, lit(" ")))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte trigram centred on each letter byte; return buckets and per-text counts."""
    data, offsets = flatten_binary_array(texts)
    letters = translate(data, _LETTER_TRANSLATION_TABLE)
    is_letter = letters != ord(" ")
    codes = letters.astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[is_letter[1:-1]]
    # Fibonacci hashing: the multiplier is roughly 2**32 divided by the golden ratio.
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    return buckets.astype(np.int64), sum_segments(is_letter, np.diff(offsets))


def _score_languages(docs: DataFrame, model: TextModel) -> Column:
    """Return a struct of per-language log ``likelihoods`` and text-only posteriors (``votes``)."""
    log_probs = model.log_probabilities

    def score_batch(texts: pa.Array) -> pa.Array:
        buckets, trigrams_per_text = _hash_trigrams(texts)
        sums = np.stack(
            [
                sum_segments(row.take(buckets), trigrams_per_text, np.float64)
                for row in log_probs
            ],
            1,
        )
        # Trigrams overlap and repeat, so use sqrt(n) as the effective sample size.
        log_likelihoods = sums / np.sqrt(np.maximum(trigrams_per_text, 1))[:, None]
        log_likelihoods -= log_likelihoods.max(axis=1, keepdims=True)
        votes = np.exp(log_likelihoods)
        votes *= (trigrams_per_text > 0)[:, None] / votes.sum(axis=1, keepdims=True)
        lengths = np.full(len(texts), len(log_probs))
        arrays = [
            to_list_array(matrix.ravel(), lengths)
            for matrix in (log_likelihoods, votes)
        ]
        return pa.StructArray.from_arrays(arrays, ["likelihoods", "votes"])

    schema = "likelihoods array<double>, votes array<double>"
    return apply_text_udf(docs.sparkSession, _pad_text("text"), score_batch, schema)


def _sum_votes_by_key(
    df: DataFrame, key: str, votes: str, model: TextModel
) -> DataFrame:
    """Group by ``key`` and sum the ``votes`` array column element-wise into ``<key>_votes``."""
    sums = [F.sum(col(votes)[i]) for i in range(len(model.languages))]
    return df.groupBy(key).agg(array(*sums).alias(f"{key}_votes"))


def _aggregate_host_votes(evidence: DataFrame, model: TextModel) -> DataFrame:
    """Return each host's per-language vote totals and the ``prior`` from its parent levels."""
    levels = {
        "domain": substring_index("host", ".", -2),
        "suffix": substring_index("host", ".", -1),
        "corpus": lit(""),
    }
    hosts = materialize(
        _sum_votes_by_key(evidence, "host", "votes", model).withColumns(levels), "hosts"
    )
    totals = _sum_votes_by_key(hosts, "corpus", "host_votes", model).first()
    totals = np.add(
        totals.corpus_votes if totals else np.zeros(len(model.languages)), 1
    )

    priors = hosts.withColumn(
        "prior", lit((PRIOR_PAGES * totals / totals.sum()).tolist())
    )
    for level in ("suffix", "domain"):
        level_votes = _sum_votes_by_key(hosts, level, "host_votes", model)
        priors = skew_aware_join(priors, level_votes, level, spread_by="host")
    for level, child_level in (("suffix", "domain"), ("domain", "host")):
        sibling_votes = zip_with(f"{level}_votes", f"{child_level}_votes", _without)
        priors = (
            priors.withColumn(
                "prior", zip_with(sibling_votes, "prior", lambda a, b: a + b)
            )
            .withColumn("pages", aggregate("prior", lit(0.0), lambda acc, x: acc + x))
            .withColumn(
                "prior", transform("prior", lambda n: PRIOR_PAGES * n / col("pages"))
            )
        )
    return materialize(priors.select("host", "host_votes", "prior"), "host-priors")


def _estimate_declaration_likelihoods(
    evidence: DataFrame, model: TextModel
) -> DataFrame:
    """Estimate log P(declared language | true language), with one row per declared language."""
    counts = 1 + PRIOR_PAGES * len(model.languages) * np.eye(len(model.languages))
    for row in _sum_votes_by_key(
        evidence.dropna(subset="declared"), "declared", "votes", model
    ).collect():
        counts[model.languages.index(row.declared)] += row.declared_votes
    rows = zip(
        model.languages, np.log(counts / counts.sum(axis=0)).tolist(), strict=True
    )
    return create_local_dataframe(
        evidence.sparkSession, rows, "declared string, declaring array<double>"
    )


def _without(votes: Column, excluded_votes: Column) -> Column:
    return greatest(votes - excluded_votes, lit(0.0))


def _log_joint(place: int) -> Column:
    prior = (
        _without(col("host_votes")[place], col("votes")[place]) + col("prior")[place]
    )
    declared_log_likelihood = coalesce(col("declaring")[place], lit(0.0))
    return col("likelihoods")[place] + declared_log_likelihood + log(prior)


def _most_likely_language(languages: Column, scores_col: str) -> Column:
    return element_at(
        languages, array_position(scores_col, array_max(scores_col)).cast("int")
    )

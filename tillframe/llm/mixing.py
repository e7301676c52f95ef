"""Corpus resampling to match target domain weights, using soft domain assignments.

A naive Bayes classifier, fitted on labelled rows, assigns each document a posterior over the
domains. A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes an
expected ``r t p`` tokens to the domains. Projected gradient descent finds bounded rates that
minimise the squared error between those totals and the targets. Everything runs as DataFrame
operations; each descent step is a single aggregation that returns one value per domain.

Tokens are words. Null or empty texts have no tokens, a posterior equal to the prior, and rate 0.
Texts are never truncated. Rows with the same id (including null) and text share a rate and are
counted in ``n_rows``. A domain without training examples gets no documents, and its weight is
redistributed to the others; with no examples at all, the posteriors are uniform and all rates are
equal. Empty input produces empty output. Other columns are not read, and :func:`resample` passes
them through unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from tillframe.llm.rows import document_key, join_by_key, deterministic_uniform
from tillframe.session import materialize

NUM_BUCKETS = 1 << 17

# Smoothing weight: the fraction of a domain's words assumed to come from the pooled distribution.
POOLED_SHARE = 0.02

# Matches once per word and captures the classifier's feature: the first run of letters and digits.
WORD_PATTERN = r"(?=\S)[^\p{L}\p{N}\s]*+([\p{L}\p{N}]*+)\S*+"

# Words are correlated, so treating them as independent pushes every posterior to 0 or 1. Scale the
# mean per-word log likelihood by at most this many words so that mixed texts get soft posteriors.
EVIDENCE_WORDS = 4

TOLERANCE = 1e-4
MAX_STEPS = 200
_MATERIALIZE_INTERVAL = 8


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes domain classifier.

    ``log_likelihoods`` has at most ``NUM_BUCKETS`` rows, each a ``bucket`` and a per-domain array.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling rates, with the target and expected token counts for each domain."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    steps: int


def fit_domain_classifier(
    examples: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Fit a naive Bayes classifier on hashed words, using the ``text`` and ``domain`` columns.

    Examples with a null or unlisted domain are ignored. A domain's prior is its share of the words.
    """
    words = examples.select("domain", explode(_extract_words()).alias("word"))
    counts_array = array(*[count_if(col("domain") == name) for name in domains])
    counts = materialize(
        words.groupBy(_word_bucket()).agg(counts_array.alias("seen")), "domain-words"
    )
    domain_counts = _unpack_domain_array("seen", domains)
    totals = [total or 0 for total in counts.agg(*map(F.sum, domain_counts)).first()]

    pooled_freq = sum(domain_counts) / (sum(totals) or 1)
    freqs = [
        count / (total or 1) for count, total in zip(domain_counts, totals, strict=True)
    ]
    log_probs = [
        log((1 - POOLED_SHARE) * freq + POOLED_SHARE * pooled_freq) for freq in freqs
    ]
    prior_counts = totals if any(totals) else [1] * len(domains)
    return DomainClassifier(
        tuple(domains),
        tuple(
            math.log(n / sum(prior_counts)) if n else -math.inf for n in prior_counts
        ),
        counts.select("bucket", array(*log_probs).alias("log_likelihood")),
    )


def predict_domain_memberships(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` and the domain ``posterior`` for each document ``key``."""
    words = docs.select(document_key(), "text").select(
        "key", posexplode_outer(_extract_words()).alias("position", "word")
    )
    sums = array(
        *map(F.sum, _unpack_domain_array("log_likelihood", classifier.domains))
    )
    doc_stats = (
        words.select("key", "position", _word_bucket())
        .join(broadcast(classifier.log_likelihoods), "bucket", "left")
        .groupBy("key")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
            coalesce(F.max("position") + 1, lit(0)).cast("long").alias("n_tokens"),
            sums.alias("evidence"),
        )
    )
    n_tokens = col("n_tokens")
    weight = try_divide(least(n_tokens, lit(EVIDENCE_WORDS)), n_tokens * col("n_rows"))
    log_terms = zip(
        classifier.log_priors,
        _unpack_domain_array("evidence", classifier.domains),
        strict=True,
    )
    # Each term is at least exp(-EVIDENCE_WORDS * log(training words)), so a double won't underflow.
    odds = array(
        *[
            exp(log_prior + coalesce(log_lik * weight, lit(0.0)))
            for log_prior, log_lik in log_terms
        ]
    )
    joint_probs = _unpack_domain_array("odds", classifier.domains)
    posterior = array(*[p / sum(joint_probs) for p in joint_probs]).alias("posterior")
    return doc_stats.withColumn("odds", odds).select(
        "key", "n_rows", "n_tokens", posterior
    )


def compute_max_budget_share(
    memberships: DataFrame, weights: Mapping[str, float], max_rate: float
) -> float:
    """Return the ``budget_share`` at which the first domain runs out of tokens at ``max_rate``.

    Domains with no tokens or zero weight impose no limit.
    """
    tokens = col("n_rows") * col("n_tokens")
    sums = memberships.agg(
        *[F.sum(tokens * p) for p in _unpack_domain_array("posterior", weights)]
    ).first()
    available = [total or 0.0 for total in sums]
    active = [
        (a, w)
        for a, w in zip(available, weights.values(), strict=True)
        if a > 0 and w > 0
    ]
    budget = min((a / w for a, w in active), default=0.0) * sum(w for _, w in active)
    return max_rate * budget / (sum(available) or 1)


def fit_rates(
    memberships: DataFrame,
    weights: Mapping[str, float],
    budget_share: float = 1.0,
    max_rate: float = 4.0,
) -> Mixture:
    """Fit each document's sampling ``rate`` and derive ``copies`` by hash-based random rounding.

    ``weights`` must list the domains in the same order as the posteriors. The token budget is
    ``budget_share`` times the corpus size. Rates start equal and are clipped to ``[0, max_rate]``;
    if that makes the targets infeasible, the result is the constrained least-squares solution.
    Stops when the totals change by at most ``TOLERANCE`` times the budget, or after ``MAX_STEPS``.
    """
    if min(weights.values()) < 0 or budget_share < 0 or max_rate <= 0:
        raise ValueError(
            "weights and budget_share must not be negative, and max_rate be positive"
        )
    posterior = _unpack_domain_array("posterior", weights)

    def clip_rate(rate: Column) -> Column:
        clipped = greatest(least(rate, lit(float(max_rate))), lit(0.0))
        return when(col("n_tokens") > 0, clipped).otherwise(0.0)

    def compute_expected_tokens(df: DataFrame, rate: Column) -> list[float]:
        sampled_tokens = rate * col("n_rows") * col("n_tokens")
        return [
            total or 0.0
            for total in df.agg(*[F.sum(sampled_tokens * p) for p in posterior]).first()
        ]

    initial_rate = clip_rate(lit(float(budget_share)))
    df = materialize(
        memberships.withColumns({"rate": initial_rate, "last_rate": initial_rate}),
        "rates",
    )
    available = compute_expected_tokens(df, lit(1.0))
    budget = budget_share * sum(available)
    active_weights = [
        weight * (a > 0) for weight, a in zip(weights.values(), available, strict=True)
    ]
    targets = [
        budget * weight / (sum(active_weights) or 1) for weight in active_weights
    ]

    totals = prev_totals = [
        min(budget_share, max_rate) * tokens for tokens in available
    ]
    for step in range(1, MAX_STEPS + 1):
        # Nesterov momentum. Residuals are normalised by each domain's available tokens and
        # gradients by each document's tokens, which makes 1 the largest safe step size.
        momentum = (step - 1) / (step + 2)
        by_domain = zip(totals, prev_totals, targets, available, strict=True)
        residuals = [
            (current + momentum * (current - prev) - target) / (tokens or 1)
            for current, prev, target, tokens in by_domain
        ]
        gradient = sum(
            p * residual for p, residual in zip(posterior, residuals, strict=True)
        )
        lookahead = col("rate") + momentum * (col("rate") - col("last_rate"))
        df = df.withColumns(
            {"rate": clip_rate(lookahead - gradient), "last_rate": col("rate")}
        )
        if step % _MATERIALIZE_INTERVAL == 0:
            df = materialize(df, "rates")
        prev_totals, totals = totals, compute_expected_tokens(df, col("rate"))
        if math.dist(totals, prev_totals) <= TOLERANCE * budget:
            break

    rates = df.drop("last_rate").withColumn(
        "copies", floor(col("rate") + deterministic_uniform("key"))
    )
    tokens_by_domain = [
        dict(zip(weights, tokens, strict=True)) for tokens in (targets, totals)
    ]
    return Mixture(materialize(rates, "rates"), *tokens_by_domain, step)


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, according to its ``copies`` in ``mixture``."""
    copy_counts = mixture.rates.filter("copies != 1").select("key", "copies")
    joined = join_by_key(
        docs.select(struct("*").alias("row"), document_key()), copy_counts, "left"
    )
    copies = coalesce("copies", lit(1)).cast("int")
    return joined.select("row", explode(array_repeat(lit(0), copies))).select("row.*")


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 1)


def _word_bucket() -> Column:
    """Hash ``word`` to a bucket. Punctuation-only words get null and contribute no evidence."""
    word = col("word")
    return when(word != "", pmod(F.hash(word), lit(NUM_BUCKETS))).alias("bucket")


def _unpack_domain_array(
    array_col: str, domains: Sequence[str] | Mapping[str, float]
) -> list[Column]:
    return [col(array_col)[i] for i in range(len(domains))]

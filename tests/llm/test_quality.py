"""Tests for the basic quality metrics and the likelihood-ratio filter."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    create_documents_df,
    generate_text,
    split_into_words,
)
from tillframe.llm import definitions, jobs, quality
from tillframe.llm.rows import sample_labelled_docs
from tillframe.llm.words import split_words

ZERO_LOG_RATIOS = np.zeros(16)


@given(st.lists(st.text("aB é\t\n\x0b\x1c ", max_size=12), min_size=1), st.booleans())
def test_split_words_matches_regex_tokenizer(texts, lower):
    column = pa.array([b"not part of the slice", *map(str.encode, texts)]).slice(1)
    actual = split_words(column, lower=lower)
    expected = [split_into_words(text, lower) for text in texts]
    assert actual.per_text.tolist() == list(map(len, expected))
    assert actual.distinct.take(actual.codes).cast(pa.string()).to_pylist() == sum(
        expected, []
    )


def test_quality_metrics_match_expected_values(spark):
    verdicts = quality.evaluate_quality(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), ZERO_LOG_RATIOS
    )
    assert [row[1:] for row in sorted(collect_rows(verdicts))] == [
        (*counts, True, False, 0.0)
        for counts in [
            *[(0, 0, 0, 0, 0)] * 3,
            (1, 3, 0, 0, 0),
            (2, 8, 0, 0, 0),
            (
                len(split_into_words(EDGE_CASE_TEXTS[5])),
                len(EDGE_CASE_TEXTS[5].replace(" ", "")),
                4,
                0,
                0,
            ),
            (8, 24, 8, 1, 6),
            (5, 11, 0, 0, 4),
        ]
    ]


def test_quality_rules_at_threshold_boundaries(spark):
    def make_text(num_unique, num_repeated):
        return " ".join([*map(str, range(num_unique)), *["same"] * num_repeated])

    texts = [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
    verdicts = quality.evaluate_quality(
        create_documents_df(spark, enumerate(texts)), ZERO_LOG_RATIOS, min_score=0
    )
    assert [row.kept for row in sorted(verdicts.collect())] == [
        False,
        True,
        True,
        False,
    ]


def test_filter_drops_low_quality_docs_and_preserves_valid_edge_cases(spark):
    low_quality_rows = [
        (900 + seed, generate_text(seed, 200).replace(" ", "*** "))
        for seed in range(30)
    ]
    docs = create_documents_df(spark, make_edge_case_documents() + low_quality_rows)
    log_ratios = quality.fit_log_ratios(docs.filter("doc_id < 900"), docs)
    expected = [
        row
        for row in collect_rows(docs)
        if len(split_into_words(row[1])) >= 50 and "*" not in row[1]
    ]
    assert Counter(
        collect_rows(quality.filter_by_quality(docs, log_ratios))
    ) == Counter(expected)


def test_score_is_mean_log_ratio(spark):
    # The trusted text has 3 of the 6 unigrams and bigrams, so expected counts are halved.
    docs = create_documents_df(spark, [(1, "x y"), (2, "x z")])
    log_ratios = quality.fit_log_ratios(docs.filter("doc_id = 1"), docs)
    scores = [
        row.score
        for row in sorted(quality.evaluate_quality(docs, log_ratios).collect())
    ]
    assert np.allclose(
        scores, [2 / 3 * math.log(0.05 + 0.95 * observed / 5.5) for observed in (6, 5)]
    )
    assert not quality.fit_log_ratios(docs.limit(0), docs).any()


def test_verdicts_match_sql_and_labels_on_generated_documents(spark, medium_data):
    verdicts = jobs.quality_verdicts(spark, medium_data).toArrow()
    metrics = verdicts.drop_columns(["kept", "score"])
    assert_matches_sql(metrics, medium_data, definitions.BASIC_QUALITY_METRICS_SQL)
    labels = dict(
        collect_rows(
            jobs.read_table(spark, medium_data, "labels").select("doc_id", "quality")
        )
    )
    eligible_rows = [row for row in verdicts.to_pylist() if not row["base_failed"]]
    is_correct = [
        row["kept"] == labels[row["doc_id"]]
        for row in eligible_rows
        if row["doc_id"] in labels
    ]
    assert np.mean(is_correct) > 0.99


def test_held_out_accuracy_with_small_trusted_sample(spark, medium_data):
    docs, labels = (
        jobs.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    trusted = sample_labelled_docs(docs, labels.filter("quality = 1"), max_examples=100)
    verdicts = quality.evaluate_quality(docs, quality.fit_log_ratios(trusted, docs))
    held_out = verdicts.join(trusted, "doc_id", "left_anti").join(labels, "doc_id")
    assert trusted.count() == 100
    assert (
        np.mean([r.kept == r.quality for r in held_out.collect() if not r.base_failed])
        > 0.98
    )

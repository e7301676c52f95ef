"""Tests for each language ID signal on synthetic sites, and for accuracy on the generated tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tests.llm.samples import (
    SYLLABLES,
    make_edge_case_documents,
    create_documents_df,
    generate_text,
    split_into_words,
)
from tillframe.llm import jobs, language_id, markup
from tillframe.session import create_local_dataframe

ITEMS_SCHEMA = "key string, text string, host string, declared string"

# A word that is equally frequent in the training examples of every language.
AMBIGUOUS_TEXT = "kiwi"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (f"{generate_text(0, 4000, lang)[:15_000]} {AMBIGUOUS_TEXT}", lang)
        for lang in SYLLABLES
    ]
    examples += [("no language", None), (None, "en")]
    return language_id.fit_text_model(
        create_local_dataframe(spark, examples, "text string, lang string")
    )


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    host_languages = {
        "a.shop.de": "de",
        "fr.wiki.org": "fr",
        "en.wiki.org": "en",
        "a.paris.com": "fr",
    }
    host_languages |= {f"site{i}.com": "en" for i in range(6)}
    crawl_rows = [
        ("crawl", generate_text(seed, 40, lang), host, lang)
        for host, lang in host_languages.items()
        for seed in range(40)
    ]
    cases = {
        ("host", AMBIGUOUS_TEXT, "fr.wiki.org", None): "fr",
        ("domain", AMBIGUOUS_TEXT, "new.paris.com", None): "fr",
        ("suffix", AMBIGUOUS_TEXT, "new.de", None): "de",
        ("corpus", AMBIGUOUS_TEXT, None, None): "en",
        ("declared", AMBIGUOUS_TEXT, "new.net", "de"): "de",
        ("text", generate_text(1, 60, "en"), "a.shop.de", "de"): "en",
        ("unknown", "совсем другой язык " * 20, "site1.com", "ru"): "und",
        ("empty", None, "fr.wiki.org", "fr"): "fr",
    }
    items_df = create_local_dataframe(
        spark, [*crawl_rows, *cases], ITEMS_SCHEMA
    ).coalesce(2)
    predictions = {
        row.key: row
        for row in language_id.identify_languages(items_df, model).collect()
    }
    assert {case: predictions[case[0]].language for case in cases} == cases
    assert [predictions[key].kept for key in ("text", "unknown", "empty")] == [
        True,
        False,
        False,
    ]
    assert predictions["empty"].text_language is None


def test_tie_resolves_to_first_language(spark, model):
    all_null_df = create_local_dataframe(spark, [(None,) * 4], ITEMS_SCHEMA)
    (row,) = language_id.identify_languages(all_null_df, model).collect()
    assert row == (None, "de", pytest.approx(0.25), None, False)


def test_filter_preserves_edge_case_rows_in_accepted_languages(spark, model):
    english_rows = [
        row for row in make_edge_case_documents() if len(split_into_words(row[1])) > 50
    ]
    non_english_rows = [
        (1, None),
        (2, "12 + 34"),
        (500, generate_text(1, 50, "de")),
        (None, generate_text(1, 50, "fr")),
    ]
    docs = create_documents_df(spark, english_rows + non_english_rows)
    filtered_df = language_id.filter_by_language(
        docs, model, col("host"), accepted=["en"]
    )
    assert Counter(collect_rows(filtered_df)) == Counter(
        collect_rows(create_documents_df(spark, english_rows))
    )


def test_extracts_host_path_and_declared_language(spark):
    rows = [
        ("HTTPS://me@WWW.Shop.DE:80/a/b?c#d", "<HTML class=x LANG='de-AT'>"),
        ("mailto:someone", '<html><p lang="fr">'),
        (None, None),
    ]
    columns = (
        markup.extract_host("url"),
        markup.extract_path("url"),
        markup.extract_declared_language("html"),
    )
    actual = collect_rows(
        create_local_dataframe(spark, rows, "url string, html string").select(*columns)
    )
    assert actual == [("www.shop.de", "/a/b?c", "de"), ("", "", None), ("", "", None)]


def test_accuracy_on_pages_and_held_out_documents(spark, medium_data):
    docs, labels, pages = (
        jobs.read_table(spark, medium_data, name)
        for name in ("documents", "labels", "pages")
    )
    predictions = {
        row[:2]: row for row in jobs.identified_languages(spark, medium_data).collect()
    }
    expected = {
        (r.doc_id, None): r.lang
        for r in docs.join(labels, "doc_id", "left_anti").collect()
    }
    expected |= {(None, row.page_id): row.url.split("/")[3] for row in pages.collect()}
    assert len(predictions) == docs.count() + pages.count()
    assert (
        np.mean(
            [
                predictions[key].kept and predictions[key].language == expected[key]
                for key in expected
            ]
        )
        > 0.99
    )

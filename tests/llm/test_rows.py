"""Compare ``join_by_key`` with a standard Spark join."""

from collections import Counter

import pytest

from tests.llm.samples import make_edge_case_documents, create_documents_df
from tillframe.llm import rows
from tillframe.session import materialize


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("words", [1, rows.FILTER_WORDS])
def test_join_by_key_matches_standard_join_regardless_of_filter_size(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(rows, "FILTER_WORDS", words)
    docs = create_documents_df(spark, make_edge_case_documents())
    selected_docs = docs.filter("doc_id IS NULL OR doc_id % 3 != 1")
    lookup_df = materialize(
        selected_docs.select(rows.document_key(), "copies").distinct(), "chosen"
    )
    # IDs cast to a narrower type hash differently but must still match in the join.
    int_id_docs = docs.withColumn("doc_id", docs.doc_id.cast("int"))
    wide_df = int_id_docs.select(rows.document_key(), "text", "word")

    actual = rows.join_by_key(wide_df, lookup_df, how)
    expected = wide_df.join(lookup_df, "key", how)
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())

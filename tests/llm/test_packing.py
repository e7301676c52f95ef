"""Round-trip tests for tokenization and chunking against the reference tokenizer's output."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    create_documents_df,
)
from tillframe.llm import jobs, packing, tokens

ALPHABET = "aS'lΣİ1.<|> \t\n\x0b\x01\x1c\x85 ̸́가😀"


def get_tokenizer_path(filename=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@cache
def both_encoders(filename):
    tokenizer_json = Path(get_tokenizer_path(filename)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokens.Encoder(tokenizer_json)


def get_reference_token_ids(text, filename=jobs.TOKENIZER_FILE):
    return both_encoders(filename)[0].encode(text or "", add_special_tokens=False).ids


def split_into_greedy_chunks(rows):
    for doc_id, text in rows:
        ids = np.array([*get_reference_token_ids(text), 1], "<u4")
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), ids[start : start + length].tobytes()
            start += length


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(ALPHABET) | st.text(), min_size=1, max_size=4))
@example(EDGE_CASE_TEXTS[1:])
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder = both_encoders(name)[1]
    expected = [get_reference_token_ids(text, name) for text in texts]
    ids, token_counts = encoder.encode(pa.array(list(map(str.encode, texts))))
    assert encoder.wordwise == (name == jobs.TOKENIZER_FILE)
    assert (ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2)
    for text in ["one two three four", "four five one six", "six seven two"]:
        ids, _ = both_encoders(jobs.TOKENIZER_FILE)[1].encode(pa.array([text.encode()]))
        assert ids.tolist() == get_reference_token_ids(text)


def test_edge_case_rows_round_trip_through_bucketing(spark, as_if_large):
    rows = [*make_edge_case_documents(), (600, "a " * 2047), (601, "a " * 2048)]
    chunks_df = packing.tokenize_and_chunk(
        create_documents_df(spark, rows), get_tokenizer_path(), end_id=1
    )
    bucketed_chunks = sorted(
        collect_rows(packing.bucket_chunks(chunks_df, 256)), key=lambda chunk: chunk[5]
    )
    assert Counter(chunk[:5] for chunk in bucketed_chunks) == Counter(
        split_into_greedy_chunks(rows)
    )
    assert [chunk[5] for chunk in bucketed_chunks] == list(range(len(bucketed_chunks)))

    batches = defaultdict(list)
    for _, _, length, *_, batch_id in bucketed_chunks:
        batches[batch_id].append(length)
    assert list(batches) == list(range(len(batches)))
    for batch_index, lengths in batches.items():
        is_last_in_bucket = batches.get(batch_index + 1, [0])[0] < lengths[0]
        assert len(set(lengths)) == 1
        assert sum(lengths) == max(256, lengths[0]) or (
            is_last_in_bucket and sum(lengths) < 256
        )


def test_packing_plan_matches_reference_on_generated_documents(spark, small_data):
    rows = collect_rows(
        jobs.read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    plan_df = jobs.packing_plan(spark, small_data).drop("sequence_id", "batch_id")
    assert sorted(collect_rows(plan_df)) == sorted(
        (doc_id, start, length, zlib.crc32(ids), doc_tokens, 0)
        for doc_id, start, length, doc_tokens, ids in split_into_greedy_chunks(rows)
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.tokenize_and_chunk(
            create_documents_df(spark, []),
            get_tokenizer_path(),
            end_id=1,
            max_length=1000,
        )

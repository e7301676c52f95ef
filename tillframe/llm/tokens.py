"""Encode full texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillframe.llm.arrays import flatten_binary_array, sum_segments
from tillframe.llm.words import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Approximate capacity of each worker's word cache. On overflow the newer half is evicted,
# since the words seen first tend to be the most frequent.
REMEMBERED_WORDS = 800_000
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_binary()})

# Uncached words are tokenised as one text, with this delimiter marking where each word's ids end.
_MARKER = b"\x01"
_WORDS_PER_CALL = 250

# Normalisers and pre-tokenizers that allow each word to be tokenised independently of its context.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLITS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


class Encoder:
    """Tokenizer wrapper that encodes texts without special tokens, truncation or padding.

    If the tokenizer first splits on whitespace and discards it, each distinct word is encoded once
    and cached, which is many times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        self.wordwise = _is_wordwise(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary text column, returning flattened token ids and the count per text."""
        if not self.wordwise:
            encoded = list(map(self._ids, texts.to_pylist()))
            return np.concatenate(encoded), np.array(list(map(len, encoded)))

        words = split_words(texts)
        data, offsets = flatten_binary_array(
            self._ids_of_words(words.distinct).take(words.codes)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            sum_segments(np.diff(offsets), words.per_text) // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids(self, text: bytes) -> np.ndarray:
        batch = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > REMEMBERED_WORDS:
            self._known = self._known.slice(0, len(self._known) // 2)
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        cache_misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        )
        ids = map(
            self._ids_of_new_words, batched(cache_misses.to_pylist(), _WORDS_PER_CALL)
        )
        new_entries = pa.table(
            [cache_misses, list(chain.from_iterable(ids))], schema=_WORD_CACHE_SCHEMA
        )
        self._known, lookup = (
            pa.concat_tables([table, new_entries])
            for table in (self._known, cache_hits)
        )
        return (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, lookup["word"]))
        )

    def _ids_of_new_words(self, words: tuple[bytes, ...]) -> list[bytes]:
        marker_ids = self._ids(_MARKER)
        ids = self._ids((b" %b " % _MARKER).join([*words, b""]))
        ends = np.flatnonzero(np.isin(ids, marker_ids)).tolist()
        if len(marker_ids) != 1 or len(ends) != len(words):
            return [self._ids(word).tobytes() for word in words]
        return [
            ids[prev_end + 1 : end].tobytes() for prev_end, end in pairwise([-1, *ends])
        ]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> Encoder:
    """Return a cached encoder shared by all tasks in a Python worker.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


def _is_wordwise(config: dict) -> bool:
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    added_token_text = "".join(token["content"] for token in config["added_tokens"])
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
        in _WORDWISE_SPLITS
        and not any(map(str.isspace, added_token_text))
    )

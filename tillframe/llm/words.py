"""Vectorized word tokenization for a column of UTF-8 texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillframe.llm.arrays import to_binary_array, flatten_binary_array

# A word is a run of bytes of the same class. Class 0 (ASCII whitespace) is only a delimiter.
_SPACE = string.whitespace.encode()
_MARKS = string.punctuation.encode()
WHITESPACE_BYTE_CLASSES = bytes(0 if byte in _SPACE else 1 for byte in range(256))
PUNCTUATION_BYTE_CLASSES = bytes(
    2 if byte in _MARKS else WHITESPACE_BYTE_CLASSES[byte] for byte in range(256)
)

_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class EncodedWords:
    """Flattened, dictionary-encoded words of a text batch: word ``i`` is ``distinct[codes[i]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.per_text), self.per_text) - np.arange(
            len(self.codes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through the lookup ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(
    texts: pa.Array, *, lower: bool = False, kinds: bytes = WHITESPACE_BYTE_CLASSES
) -> EncodedWords:
    """Tokenize a non-null binary column into words. ``lower`` lowercases ASCII A-Z only."""
    data, text_offsets = flatten_binary_array(texts)
    byte_classes = translate(data, kinds)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0

    segments = to_binary_array(
        translate(data, _LOWERCASE_TABLE) if lower else data, boundaries
    )
    encoded = segments.filter(pa.array(is_word)).dictionary_encode()
    word_counts = np.diff(np.searchsorted(boundaries[:-1][is_word], text_offsets))
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), word_counts
    )

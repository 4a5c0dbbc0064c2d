"""Columnar word splitting shared by the text operators.

A batch of texts becomes one flat array of word codes plus the distinct words of the batch,
so per-word Python work runs once per distinct word and everything else is array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

# Everything in ASCII that is neither a digit nor a lower-case letter.
ASCII_NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BLOCK_BYTES = 8 << 20


class Words(NamedTuple):
    """The words of a batch: document ``i`` holds ``codes[starts[i]:starts[i + 1]]``, and
    ``vocabulary[code]`` is the word itself."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def filled(texts: pa.Array) -> pa.Array:
    """The texts as one array, with null as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts, "")


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space (space and U+0009 to U+000D); null has none."""
    lists = pc.ascii_split_whitespace(filled(texts))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        real = codes != blank
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return Words(starts, codes, coded.dictionary)


def split_lower_words(texts: pa.Array) -> Words:
    """``split_words`` after lower-casing A-Z."""
    return split_words(pc.ascii_lower(filled(texts)))


def split_plain_words(texts: pa.Array) -> Words:
    """Runs of a-z, 0-9 and non-ASCII characters, after lower-casing A-Z."""
    lowered = pc.ascii_lower(filled(texts))
    return split_words(pc.replace_substring_regex(lowered, ASCII_NON_WORD, " "))


def sum_by_document(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each document's slice of ``values`` (0 for an empty slice)."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``block_bytes`` of text each (at least one row), so that memory
    follows the block and not the batch that Spark sends."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + block_bytes, side="right")))
        yield start, end
        start = end
    # Workers live on after their task; what Arrow holds in reserve would add up.
    pa.default_memory_pool().release_unused()


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each distinct word."""
    words = vocabulary.to_numpy(zero_copy_only=False).astype(object)
    return hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)

"""Sets of five-word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from workforce_lake.llm.words import mix, split_lower_words, word_hashes

WIDTH = 5


def shingle_hashes(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words (repeats included) and where each text starts.

    Words stand between ASCII white space, with A-Z lower-cased. A text with fewer words has
    one shingle, its whole word sequence; a text without words has none.
    """
    words = split_lower_words(texts)
    hashes = word_hashes(words.vocabulary)[words.codes]
    counts = words.counts
    shingles = np.where(counts == 0, 0, np.maximum(1, counts - width + 1))
    starts = np.concatenate([[0], np.cumsum(shingles)])
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = words.starts[owner] + np.arange(starts[-1]) - starts[owner]
    length = np.minimum(counts, width)[owner]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    value = length.astype(np.uint64)
    for k in range(width):
        value = np.where(k < length, mix(value * np.uint64(0x9E3779B97F4A7C15) + padded[first + k]), value)
    return value, starts

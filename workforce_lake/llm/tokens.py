"""Token ids of whole texts at the cost of their distinct words.

Tokenisers split text into words before they merge symbols, so equal words always get equal
ids. A batch is therefore cut into chunks at places where the tokeniser would split as well,
each distinct chunk is encoded once by the tokenizers library, and the ids are put together
with array operations. Frequent chunks stay cached in the worker.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from workforce_lake.llm.words import filled, in_blocks

CACHED_CHUNKS = 200_000
# White space on both sides of a space: the one case where a byte-level tokeniser does not
# split before a space.
UNSPLIT_SPACES = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizers JSON file and how its words are bounded.

    ``keeps_spaces`` is for byte-level files, where a word takes the space before it along;
    without it, white space is dropped and letter case does not matter. ``end_id`` closes every
    document. ``block_bytes`` of text are encoded at a time: more of it repeats more words, which
    saves time and takes memory.
    """

    path: str
    keeps_spaces: bool
    end_id: int
    block_bytes: int = 4 << 20


@dataclass
class _Encoder:
    file: TokenizerFile
    cache: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(self.file.path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.bounds = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, k in vocabulary.items():
            self.bounds[k] = token.startswith("\u0120") if self.file.keeps_spaces else token.endswith("</w>")

    def _one_by_one(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``chunks`` and how many each has."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(chunks))
        return np.fromiter(chain.from_iterable(encoded), "<u4", sizes.sum()), sizes

    def _together(self, words: list[str], ends: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The same for chunks of letters alone or, where words keep their space, without white space inside.
        They are encoded as one text, where ids tell the space before a word or the end of one; if those
        don't add up, one by one. Chunks of letters and the marks after them have two ``ends`` each."""
        between = "" if self.file.keeps_spaces else " "
        ids, _ = self._one_by_one([between.join(words[k:k + 500]) for k in range(0, len(words), 500)])
        at = np.flatnonzero(self.bounds[ids])
        if len(at) != ends * len(words):
            return self._one_by_one(words)
        at = at[ends - 1::ends]
        return ids, np.diff(at, append=len(ids)) if self.file.keeps_spaces else np.diff(at, prepend=-1)

    def encode(self, chunks: list[str], repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and where those of each chunk start and how many they are; ``repeated``
        chunks are remembered."""
        found = [self.cache.get(c) for c in chunks]
        missing = np.array([k for k, ids in enumerate(found) if ids is None], np.int64)
        known = b"".join(ids for ids in found if ids is not None)
        sizes = np.array([0 if ids is None else len(ids) // 4 for ids in found], np.int64)
        first = np.cumsum(sizes) - sizes
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        parts, done = [np.frombuffer(known, "<u4")], len(known) // 4
        if self.file.keeps_spaces:
            plain = np.array([chunks[k][:1] == " " and chunks[k].split() == [chunks[k][1:]] for k in missing.tolist()], bool)
            marked = np.zeros(len(missing), bool)
        else:
            plain = np.array([chunks[k].isalpha() for k in missing.tolist()], bool)
            # Marks after a word are a word of their own.
            marked = ~plain & np.array([chunks[k].rstrip(string.punctuation).isalpha() for k in missing.tolist()], bool)
        for group, encode in ((missing[plain], self._together), (missing[marked], partial(self._together, ends=2)),
                              (missing[~plain & ~marked], self._one_by_one)):
            for at in range(0, len(group), 20_000):
                part = group[at:at + 20_000]
                ids, length = encode([chunks[k] for k in part.tolist()])
                ends = np.cumsum(length)
                sizes[part], first[part] = length, done + ends - length
                parts.append(ids)
                done += len(ids)
                raw, kept = ids.tobytes(), repeated[part]
                for k, a, b in zip(part[kept].tolist(), (4 * (ends - length)[kept]).tolist(), (4 * ends[kept]).tolist()):
                    self.cache[chunks[k]] = raw[a:b]
        return np.concatenate(parts), first, sizes


_ENCODERS: dict[TokenizerFile, _Encoder] = {}


def _chunks(texts: pa.Array, keeps_spaces: bool) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Chunk codes, where each text's codes start, and the distinct chunks."""
    if not keeps_spaces:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = lists.flatten().dictionary_encode()
        return (coded.indices.to_numpy(zero_copy_only=False), lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py(),
                coded.dictionary.to_pylist())
    whole = pc.match_substring_regex(texts, UNSPLIT_SPACES)
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    heads = pc.if_else(whole, texts, pc.list_element(lists, 0)).dictionary_encode()
    codes[starts[:-1]] = heads.indices.to_numpy(zero_copy_only=False) + len(coded.dictionary)
    return codes, starts, [f" {c}" for c in coded.dictionary.to_pylist()] + heads.dictionary.to_pylist()


def encode_documents(texts: pa.Array, file: TokenizerFile) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, each closed by the end id, and where each text
    starts. A null text is empty and has the end id alone."""
    encoder = _ENCODERS.get(file) or _ENCODERS.setdefault(file, _Encoder(file))
    codes, starts, chunks = _chunks(filled(texts), file.keeps_spaces)
    seen = np.bincount(codes, minlength=len(chunks))
    used = np.flatnonzero(seen)
    first, sizes = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64)
    flat, first[used], sizes[used] = encoder.encode([chunks[k] for k in used.tolist()], seen[used] > 1)
    length = sizes[codes]
    done = np.concatenate([[0], np.cumsum(length)])
    bounds = done[starts]
    documents = np.arange(len(texts))
    ids = np.full(bounds[-1] + len(texts), file.end_id, np.uint32)
    target = np.arange(done[-1]) + np.repeat(documents, np.diff(bounds))
    ids[target] = flat[np.arange(done[-1]) + np.repeat(first[codes] - done[:-1], length)]
    return ids, bounds + np.arange(len(texts) + 1)


def encoded_blocks(batches: Iterator[pa.RecordBatch], file: TokenizerFile) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``doc_id`` values, ids and starts of successive blocks of documents. At the end the worker,
    which may go on to other work, forgets the chunks it has met."""
    for batch in batches:
        for a, b in in_blocks(batch.column("text"), file.block_bytes):
            yield batch.column("doc_id").slice(a, b - a), *encode_documents(batch.column("text").slice(a, b - a), file)
    if file in _ENCODERS:
        _ENCODERS[file].cache.clear()


def encode_plainly(text: str | None, file: TokenizerFile) -> list[int]:
    """The same ids from the library alone, for single texts."""
    encoder = _ENCODERS.get(file) or _ENCODERS.setdefault(file, _Encoder(file))
    return list(chain(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, [file.end_id]))

"""Find and cut benchmark passages out of training text with FM-indexes.

The test phrases are windows of ten consecutive words of each benchmark item (a shorter item
is one window). Training text is taken shard by shard; each shard gets an FM-index over its
words: the Burrows-Wheeler transform of the suffix order, with symbol ranks in a wavelet
matrix. Backward search narrows all phrases at once, one word per step; their occurrences are
located by walking back to the nearest sampled suffix position. Overlapping occurrences merge
into removal spans.

Words that no phrase contains can't be part of an occurrence, so the index leaves them out and
only breaks the text there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_lake.llm.words import Words, in_blocks, split_plain_words

WINDOW = 10
SHARD_BYTES = 8 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20
SAMPLE_STEP = 8
SPANS = "array<struct<first: long, last: long>>"
PLAIN_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class Phrases:
    """Distinct windows as word codes (from 1; 0 pads on the left), and the items they are in."""

    vocabulary: pa.Array
    windows: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def phrases_of(item_ids: list, texts: pa.Array, window: int = WINDOW) -> Phrases:
    """The windows of benchmark texts; texts without words have none."""
    words = split_plain_words(texts)
    counts = words.counts
    per_item = np.where(counts == 0, 0, np.maximum(1, counts - window + 1))
    owner = np.repeat(np.arange(len(counts)), per_item)
    first = words.starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    length = np.minimum(counts, window)[owner]
    codes = np.concatenate([words.codes.astype(np.int64) + 1, np.zeros(window, np.int64)])
    grid = np.stack([np.where(k >= window - length, codes[first + np.maximum(0, k - window + length)], 0)
                     for k in range(window)], axis=1) if len(owner) else np.zeros((0, window), np.int64)
    windows, which = np.unique(grid, axis=0, return_inverse=True)
    names = [None if i is None else str(i) for i in item_ids]
    order = np.argsort(which.ravel(), kind="stable")
    starts = np.searchsorted(which.ravel()[order], np.arange(len(windows) + 1))
    return Phrases(words.vocabulary, windows, (windows > 0).sum(axis=1), starts, owner[order], names)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``codes`` in lexicographic order.

    Code 0 is a break; breaks differ from each other and order by position, so no comparison
    runs past one. Prefix doubling, which after each step sorts only what is still tied.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    place = np.arange(n)
    heads = np.ones(n, bool)
    heads[1:] = codes[order[1:]] != codes[order[:-1]]
    heads[codes[order] == 0] = True
    rank = np.zeros(n + 1, np.int64)
    rank[n] = -1
    head = np.maximum.accumulate(np.where(heads, place, 0))
    rank[order] = head
    single = heads & np.append(heads[1:], True)
    tied, step = place[~single], 1
    while len(tied):
        members = order[tied]
        key = rank[members] * (n + 1) + rank[np.minimum(members + step, n)] + 1
        by_key = np.argsort(key)
        members, key = members[by_key], key[by_key]
        order[tied] = members
        heads = np.ones(len(tied), bool)
        heads[1:] = key[1:] != key[:-1]
        rank[members] = np.maximum.accumulate(np.where(heads, tied, 0))
        tied = tied[~(heads & np.append(heads[1:], True))]
        step *= 2
    return order


class WaveletMatrix:
    """Ranks of any symbol in a sequence: bit by bit from the highest, with the zeros of each
    level moved before its ones."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(bits - 1, -1, -1):
            ones = ((symbols >> bit) & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its end position."""
        low, high = np.zeros_like(ends), ends
        for bit, before, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            ones_low, ones_high = before[low], before[high]
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return high - low


class FmIndex:
    """Full-text index of a word sequence whose runs are each ended by a 0."""

    def __init__(self, codes: np.ndarray, symbols: int) -> None:
        order = suffix_order(codes)
        self.last = codes[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=symbols))])
        self.ranks = WaveletMatrix(self.last, max(1, int(symbols - 1).bit_length()))
        # Positions at run starts are sampled too, so no walk back crosses a break.
        sampled = (order % SAMPLE_STEP == 0) | (self.last == 0)
        self.sample_row = np.where(sampled, np.cumsum(sampled) - 1, -1)
        self.samples = order[sampled]
        self.size = len(codes)

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.ranks.rank(symbols, rows)

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur, with their first and end row in the suffix order."""
        live = np.arange(len(windows))
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size, np.int64)
        for k in range(windows.shape[1] - 1, -1, -1):
            symbol = windows[live, k]
            real = symbol > 0
            low = np.where(real, self.step(symbol, low), low)
            high = np.where(real, self.step(symbol, high), high)
            found = high > low
            live, low, high = live[found], low[found], high[found]
        return live, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix order."""
        result, walked = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for steps in range(SAMPLE_STEP + 1):
            sample = self.sample_row[rows]
            known = sample >= 0
            result[walked[known]] = self.samples[sample[known]] + steps
            rows, walked = rows[~known], walked[~known]
            if not len(rows):
                break
            rows = self.step(self.last[rows], rows)
        return result


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a window in the shard: the window, and the word it starts at."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.windows) or not len(words.codes):
        return none
    known = pc.fill_null(pc.index_in(words.vocabulary, value_set=phrases.vocabulary), -1).to_numpy(zero_copy_only=False)
    codes = (known[words.codes] + 1).astype(np.int64)
    # Runs of known words, broken where a document starts; those under the shortest window go.
    starts_run = codes > 0
    fresh = np.zeros(len(codes), bool)
    fresh[words.starts[:-1][words.counts > 0]] = True
    begins = np.flatnonzero(starts_run & (fresh | ~np.concatenate([[False], starts_run[:-1]])))
    after = np.concatenate([codes[1:] == 0, [True]]) | np.concatenate([fresh[1:], [True]])
    ends = np.flatnonzero(starts_run & after) + 1
    long_enough = ends - begins >= phrases.lengths.min()
    begins, sizes = begins[long_enough], (ends - begins)[long_enough]
    if not len(begins):
        return none
    at = np.concatenate([[0], np.cumsum(sizes + 1)])
    place = np.arange(at[-1]) - np.repeat(at[:-1], sizes + 1) + np.repeat(begins, sizes + 1)
    text = np.append(codes, 0)[place]
    text[at[1:] - 1] = 0
    index = FmIndex(text, len(phrases.vocabulary) + 1)
    window, low, high = index.search(phrases.windows)
    found = high - low
    rows = np.repeat(low, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return np.repeat(window, found), place[index.locate(rows)]


def spans_in_shard(texts: pa.Array, phrases: Phrases) -> pa.Array:
    """Per text: number of words, merged spans of hit words, and the items that occur."""
    words = split_plain_words(texts)
    window, at = occurrences(words, phrases)
    change = (np.bincount(at, minlength=len(words.codes) + 1)
              - np.bincount(at + phrases.lengths[window], minlength=len(words.codes) + 1))
    hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edge = np.zeros(len(words.codes) + 1, bool)
    edge[words.starts] = True
    first = np.flatnonzero(hit[1:] & (~hit[:-1] | edge))
    last = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[1:]))
    owner = np.searchsorted(words.starts, first, side="right") - 1
    kind = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    spans = pa.StructArray.from_arrays([pa.array(first - words.starts[owner]), pa.array(last - words.starts[owner])],
                                       fields=list(kind))
    documents = np.arange(len(texts) + 1)
    span_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, documents).astype(np.int32)), spans)

    per_window = np.diff(phrases.item_starts)[window]
    item = phrases.items[np.repeat(phrases.item_starts[window], per_window) + np.arange(per_window.sum())
                         - np.repeat(np.cumsum(per_window) - per_window, per_window)]
    in_document = np.repeat(np.searchsorted(words.starts, at, side="right") - 1, per_window)
    pairs = np.unique(in_document * max(1, len(phrases.item_ids)) + item)
    doc, item = np.divmod(pairs, max(1, len(phrases.item_ids)))
    names = pa.array([phrases.item_ids[i] for i in item], pa.string())
    item_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, documents).astype(np.int32)), names)
    return pa.StructArray.from_arrays([pa.array(words.counts.astype(np.int64)), span_lists, item_lists],
                                      names=["n_words", "spans", "items"])


def benchmark_blocks(benchmark: DataFrame) -> list[Broadcast]:
    """The phrases of ``benchmark`` (``item_id``, ``text``) in blocks of bounded size, each
    small enough to send to every executor."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BENCHMARK_BLOCK_BYTES))
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        phrases = phrases_of(block.item_id.tolist(), pa.array(block.text, pa.string()))
        found.append(benchmark.sparkSession.sparkContext.broadcast(phrases))
    return found


def _search(phrases: Broadcast, text: str) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        parts = [spans_in_shard(texts.slice(a, b - a), phrases.value) for a, b in in_blocks(texts, SHARD_BYTES)]
        return pa.concat_arrays(parts) if parts else spans_in_shard(texts, phrases.value)

    return F.arrow_udf(search, f"struct<n_words: long, spans: {SPANS}, items: array<string>>").asNondeterministic()(F.col(text))


def _merged(spans: Column) -> Column:
    """Overlapping and touching spans as one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["last"] >= span["first"] - 1),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.lit([]).cast(SPANS), add)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leak") -> DataFrame:
    """``docs`` with a column ``into``: ``n_words``, merged ``spans`` of words (first and last,
    from 0) that lie in a benchmark window, and the ids of the ``items`` found.

    A null or wordless text has no words and no hits; an item without an id marks words but is
    not listed. A column that has the name already is replaced.
    """
    blocks = benchmark_blocks(benchmark)
    names = [f"_{into}_{k}" for k in range(len(blocks))]
    for name, phrases in zip(names, blocks):
        docs = docs.withColumn(name, _search(phrases, text))
    spans = F.col(names[0])["spans"]
    items = F.col(names[0])["items"]
    if len(names) > 1:
        spans = _merged(reduce(F.concat, [F.col(n)["spans"] for n in names]))
        items = reduce(F.concat, [F.col(n)["items"] for n in names])
    return docs.withColumn(into, F.struct(
        F.col(names[0])["n_words"].alias("n_words"), spans.alias("spans"),
        F.array_sort(F.array_distinct(F.array_compact(items))).alias("items"))).drop(*names)


def cut_spans(text: str, spans: list[dict]) -> str:
    """``text`` without the words of ``spans`` and what stands between them; spans may overlap."""
    places = [m.span() for m in PLAIN_WORD.finditer(text.translate(LOWER))]
    kept, at, last = [], 0, -2
    for span in sorted(spans, key=lambda s: s["first"]):
        if span["first"] > last + 1:
            kept.append(text[at:places[span["first"]][0]])
        last = max(last, span["last"])
        at = places[last][1]
    return "".join(kept) + text[at:]


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; rows and columns stay. A null text
    stays null."""
    blocks = benchmark_blocks(benchmark)

    def cut(texts: pa.Array) -> pa.Array:
        parts = [texts.slice(0, 0)]
        for a, b in in_blocks(texts, SHARD_BYTES):
            shard = texts.slice(a, b - a)
            found = [spans_in_shard(shard, phrases.value).field("spans") for phrases in blocks]
            hit = np.any([pc.list_value_length(spans).to_numpy(zero_copy_only=False) > 0 for spans in found], axis=0)
            cleaned = [cut_spans(shard[k].as_py(), [s for spans in found for s in spans[k].as_py()]) for k in np.flatnonzero(hit).tolist()]
            parts.append(pc.replace_with_mask(shard, pa.array(hit), pa.array(cleaned, shard.type)))
        return pa.concat_arrays(parts)

    return docs.withColumn("text", F.arrow_udf(cut, "string").asNondeterministic()("text"))

"""Score texts with a class-based n-gram language model.

Words are tied to classes, and a text's probability is the product of class-to-class
transitions and of each word's share of its class. Exchange clustering forms the classes: a
word moves to the class that raises the likelihood of the corpus most. It starts with the most
frequent words, moved one after another. Then every word of the corpus, those included, is moved
in rounds: tasks count the classes beside each word and choose its best class against the class
table of the round. A round moves only a share of the words, so that neighbours don't swap for ever.

Counts come from the whole training corpus. The frequent words' counts travel to every task;
the counts of the rest stay a distributed table, which the rare words of the texts join. A word's
class stands in a slot table of at most 16 MB, at the word's hash. Once a corpus has more
distinct words than slots, some words share a slot and so their class, but never their count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_lake.llm.stored import stored
from workforce_lake.llm.words import in_blocks, split_lower_words, sum_by_document, word_hashes

BINS_PER_E = 50.0


# One task moves the words of this many slots; its table of neighbouring classes has a fixed size.
RANGE = 1 << 16
MOST_SLOTS = 1 << 24
# Text is split and scored in blocks of this size, whose arrays take many times as much memory.
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class ClassSettings:
    """``frequent`` bounds the words whose counts are sent to every task. ``classes`` (at most 120)
    start from the ``first`` most frequent words, in ``sweeps``; ``rounds`` then move all words,
    one of ``shares`` parts of them in each."""

    frequent: int = 300_000
    classes: int = 64
    first: int = 2_000
    sweeps: int = 6
    rounds: int = 4
    shares: int = 2
    smoothing: float = 0.5


@dataclass(frozen=True)
class ClassModel:
    """Frequent words with their counts; the class in each slot; transition log10 probabilities
    between classes.

    The last two classes are the slots without a training word and the end of a text, which has
    the last slot.
    """

    words: pa.Array
    counts: np.ndarray
    class_of_slot: np.ndarray
    transitions: np.ndarray
    log_class_mass: np.ndarray
    tokens: int
    vocabulary: int
    documents: int


def _blocks(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for a, b in in_blocks(batch.column("text"), BLOCK_BYTES):
            yield batch.slice(a, b - a), split_lower_words(batch.column("text").slice(a, b - a))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over the ``text`` of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _blocks(batches):
            n = np.bincount(words.codes, minlength=len(words.vocabulary)).astype(np.int64)
            used = pa.array(n > 0)
            yield pa.record_batch({"word": words.vocabulary.filter(used), "n": pa.array(n).filter(used)})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_clusters(pairs: np.ndarray, words: int, classes: int, sweeps: int) -> np.ndarray:
    """Classes for the first ``words`` units of the square matrix of successor counts ``pairs``.

    The other units keep a class each, after the ``classes`` that words can move between.
    Ties go to the lower class.
    """
    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    units = len(pairs)
    of = np.concatenate([np.arange(words) % classes, classes + np.arange(units - words)])
    total = classes + units - words
    member = np.zeros((units, total))
    member[np.arange(units), of] = 1
    to_class, from_class = pairs @ member, pairs.T @ member
    table = member.T @ to_class
    movable = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in range(words):
            old, after, before, self_pairs = of[w], to_class[w].copy(), from_class[w].copy(), pairs[w, w]
            after[old] -= self_pairs
            before[old] -= self_pairs
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            rows, columns = table[:classes], table[:, :classes].T
            gain = (weight(rows + after) - weight(rows)).sum(axis=1) + (weight(columns + before) - weight(columns)).sum(axis=1)
            own = table[movable, movable]
            gain += (weight(own + after[:classes] + before[:classes] + self_pairs) + weight(own)
                     - weight(own + after[:classes]) - weight(own + before[:classes]))
            out, into = rows.sum(axis=1), columns.sum(axis=1)
            gain -= weight(out + after.sum() + self_pairs) - weight(out) + weight(into + before.sum() + self_pairs) - weight(into)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pairs
            if new != old:
                moved += 1
                of[w] = new
                # Column `old` and `new` of every neighbour's profile change by its pairs with w.
                to_class[:, old] -= pairs[:, w]
                to_class[:, new] += pairs[:, w]
                from_class[:, old] -= pairs[w]
                from_class[:, new] += pairs[w]
        if not moved:
            break
    return of


def word_slots(vocabulary: pa.Array, slots: int) -> np.ndarray:
    """The slot of each distinct word; ``slots`` is a power of two."""
    return (word_hashes(vocabulary) & np.uint64(slots - 1)).astype(np.uint32)


def slot_sequences(docs: DataFrame, slots: int) -> DataFrame:
    """The ``text`` of ``docs`` as ``tokens``: slots as 32-bit integers, in blocks of whole texts.
    The end of a text, ``slots``, stands before the first text of a block and after each."""
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _blocks(batches):
            tokens = np.insert(word_slots(words.vocabulary, slots)[words.codes], words.starts, slots)
            yield pa.record_batch({"tokens": pa.array([tokens.tobytes()], pa.binary())})

    return docs.select("text").mapInArrow(sequences, "tokens binary")


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for tokens in batch.column("tokens"):
            yield np.frombuffer(tokens.as_buffer(), np.uint32)


def successor_counts(sequences: DataFrame, unit_of_slot: np.ndarray, units: int) -> np.ndarray:
    """How often a token of each unit follows one of each unit, as a square matrix."""
    shared = sequences.sparkSession.sparkContext.broadcast(unit_of_slot)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units * units, np.int64)
        for tokens in _tokens(batches):
            unit = shared.value[tokens].astype(np.int64)
            total += np.bincount(unit[:-1] * units + unit[1:], minlength=units * units)
        pair = np.flatnonzero(total)
        yield pa.record_batch({"pair": pair, "n": total[pair]})

    table = sequences.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(units * units)
    matrix[table["pair"].to_numpy()] = table["n"].to_numpy()
    shared.unpersist()
    return matrix.reshape(units, units)


def best_classes(beside: np.ndarray, now: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that suits each word best against the successor counts ``table`` of the classes.

    ``beside`` has a row per word: how often each class stands before it, then how often after
    it. ``now`` is its present class, whose counts include the word. Words can't join the last two classes.
    """
    classes = len(table) - 2

    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    # Counts between each neighbour and each class that a word can join.
    between = np.vstack([table[:, :classes], table[:classes].T])
    word, neighbour = np.nonzero(beside)
    n = beside[word, neighbour].astype(np.float64)
    kinds, kind = np.unique(np.stack([neighbour, n]), axis=1, return_inverse=True)
    there = between[kinds[0].astype(np.int64)]
    rise = (weight(there + kinds[1][:, None]) - weight(there))[kind.ravel()]
    own = now[word]
    member = own < classes
    here = between[neighbour[member], own[member]]
    rise[member, own[member]] = weight(here) - weight(here - n[member])
    gain = np.zeros((len(beside), classes))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if len(word):
        gain[word[first]] = np.add.reduceat(rise, first, axis=0)
    size = beside[:, :len(table)].sum(axis=1).astype(np.float64)
    for total in (table.sum(axis=1)[:classes], table.sum(axis=0)[:classes]):
        fall = weight(total + size[:, None]) - weight(total)
        at = np.flatnonzero(now < classes)
        fall[at, now[at]] = weight(total[now[at]]) - weight(total[now[at]] - size[at])
        gain -= fall
    return gain.argmax(axis=1)


def move_words(sequences: DataFrame, class_of_slot: np.ndarray, table: np.ndarray, share: int, shares: int) -> np.ndarray:
    """The class of every slot after the words of one share have moved to their best class.

    Each task of the second step has one range of slots, so its memory is fixed, and blocks are
    added up before they are sent, so a frequent word costs no more than any other.
    """
    slots, width = len(class_of_slot) - 1, 2 * len(table)
    shared = sequences.sparkSession.sparkContext.broadcast(class_of_slot)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            at = np.flatnonzero((tokens % shares == share) & (tokens < slots))
            cell = tokens[at] * np.uint32(width)
            beside = shared.value[tokens]
            cells, n = np.unique(np.concatenate([cell + beside[at - 1], cell + beside[at + 1] + np.uint32(width // 2)]),
                                 return_counts=True)
            part = cells // np.uint32(RANGE * width)
            first = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
            ends = np.append(first[1:], len(cells))
            # Gaps between sorted cells and small counts compress well.
            gaps = np.diff(cells, prepend=np.uint32(0))
            gaps[first] = cells[first] - part[first] * np.uint32(RANGE * width)
            n = n.astype(np.uint32)
            yield pa.record_batch({"part": pa.array(part[first].astype(np.int32)),
                                   "gaps": pa.array([gaps[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                                   "n": pa.array([n[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())})

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beside, part = None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                if beside is None:
                    beside, part = np.zeros(RANGE * width, np.int64), batch.column("part")[row].as_py()
                cells = np.cumsum(np.frombuffer(batch.column("gaps")[row].as_buffer(), np.uint32), dtype=np.int64)
                beside[cells] += np.frombuffer(batch.column("n")[row].as_buffer(), np.uint32)
        if beside is None:
            return
        classes = shared.value[part * RANGE:(part + 1) * RANGE].copy()
        beside = beside.reshape(RANGE, width)
        for a in range(0, RANGE, 1024):
            found = a + np.flatnonzero(beside[a:a + 1024].any(axis=1))
            classes[found] = best_classes(beside[found], classes[found], table)
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "classes": pa.array([classes.tobytes()], pa.binary())})

    moved = (sequences.mapInArrow(count, "part int, gaps binary, n binary").repartitionById(slots // RANGE, "part")
             .mapInArrow(move, "part int, classes binary").collect())
    after = class_of_slot.copy()
    for r in moved:
        after[r.part * RANGE:(r.part + 1) * RANGE] = np.frombuffer(r.classes, after.dtype)
    shared.unpersist()
    return after


def first_classes(sequences: DataFrame, words: pa.Array, slots: int, settings: ClassSettings) -> np.ndarray:
    """The class of every slot once the most frequent of ``words``, given in that order, are clustered."""
    taken, at = np.unique(word_slots(words.slice(0, settings.first), slots), return_index=True)
    taken = taken[np.argsort(at)]
    unit = np.full(slots + 1, len(taken), np.int16)
    unit[taken], unit[slots] = np.arange(len(taken)), len(taken) + 1
    pairs = successor_counts(sequences, unit, len(taken) + 2)
    classes = np.full(slots + 1, settings.classes, np.uint8)
    classes[taken] = exchange_clusters(pairs, len(taken), settings.classes, settings.sweeps)[:len(taken)]
    classes[slots] = settings.classes + 1
    return classes


def class_masses(counts: DataFrame, class_of_slot: np.ndarray, classes: int) -> np.ndarray:
    """Sum of count + 0.5 over the words of each class, and over one word that training lacks."""
    shared = counts.sparkSession.sparkContext.broadcast(class_of_slot)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes)
        for batch in batches:
            of = shared.value[word_slots(batch.column("word"), len(shared.value) - 1)]
            total += np.bincount(of, batch.column("n").to_numpy() + 0.5, classes)
        yield pa.record_batch({"class": np.arange(classes), "mass": total})

    mass = np.full(classes, 0.5)
    for r in counts.mapInArrow(add, "class long, mass double").groupBy("class").agg(F.sum("mass").alias("mass")).collect():
        mass[r["class"]] += r.mass
    mass[classes - 1] = 1.0
    return mass


def train_class_model(docs: DataFrame, settings: ClassSettings = ClassSettings()) -> tuple[ClassModel, DataFrame]:
    """The model of the ``text`` of ``docs``, and the table of the rare words' counts
    (``word`` as a 64-bit hash, ``n``)."""
    documents = docs.count()
    counts = stored(word_counts(docs), "word-counts")
    size = F.floor(F.log("n") * BINS_PER_E)
    bins = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).collect()
    bins.sort(key=lambda r: -r.size)
    room, lowest = settings.frequent, None
    for r in bins:
        room -= r.words
        if room < 0:
            break
        lowest = r.size
    frequent = counts.where(size >= lowest if lowest is not None else F.lit(False)).toArrow()
    order = np.lexsort((frequent["word"].to_numpy(), -frequent["n"].to_numpy()))
    words = frequent["word"].combine_chunks().take(pa.array(order))
    if isinstance(words, pa.ChunkedArray):
        words = pa.concat_arrays(words.chunks) if words.num_chunks else pa.array([], pa.string())
    n = frequent["n"].to_numpy()[order].astype(np.int64)
    tokens = sum(r.tokens for r in bins) + documents
    distinct = sum(r.words for r in bins)

    slots = min(MOST_SLOTS, max(RANGE, 1 << (4 * distinct).bit_length()))
    sequences = stored(slot_sequences(docs, slots), "word-slots")
    classes = settings.classes + 2
    class_of_slot = first_classes(sequences, words, slots, settings)
    for r in range(settings.rounds):
        table = successor_counts(sequences, class_of_slot, classes)
        class_of_slot = move_words(sequences, class_of_slot, table, r % settings.shares, settings.shares)
    between = successor_counts(sequences, class_of_slot, classes) + settings.smoothing
    transitions = np.log10(between) - np.log10(between.sum(axis=1, keepdims=True))
    model = ClassModel(words, n, class_of_slot, transitions, np.log10(class_masses(counts, class_of_slot, classes)), int(tokens),
                       int(distinct + (documents > 0)), documents)
    rare = counts.where(size < lowest) if lowest is not None else counts

    def hashed(column: pa.Array) -> pa.Array:
        return pa.array(word_hashes(column).view(np.int64))

    return model, rare.select(F.arrow_udf(hashed, "long")("word").alias("word"), "n")


def score_documents(docs: DataFrame, model: ClassModel, rare_counts: DataFrame) -> DataFrame:
    """Log10 probabilities of the ``text`` of ``docs``.

    Returns per row ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training has), ``base_score`` (word frequencies alone, add-half) and ``score`` (the class
    model). A null text is empty: its one token is the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        end_class, slots = len(m.transitions) - 1, len(m.class_of_slot) - 1
        log_count = np.append(np.log10(m.counts + 0.5), 0.0)
        for batch, words in _blocks(batches):
            at = pc.fill_null(pc.index_in(words.vocabulary, value_set=m.words), -1).to_numpy(zero_copy_only=False)
            here = m.class_of_slot[word_slots(words.vocabulary, slots)][words.codes]
            follows = np.insert(here, words.starts, end_class)
            steps = np.append(m.transitions[follows[:-1], follows[1:]], 0.0)
            place = at[words.codes]
            common = sum_by_document(log_count[place], words.starts)
            # A text's steps: one into each word, and one into its end.
            by_class = (common - sum_by_document(m.log_class_mass[here], words.starts)
                        + sum_by_document(steps, words.starts + np.arange(batch.num_rows + 1)))
            owner = np.repeat(np.arange(batch.num_rows), words.counts)
            unknown = place < 0
            pairs, n = np.unique(owner[unknown] * max(1, len(words.vocabulary)) + words.codes[unknown], return_counts=True)
            owner, code = np.divmod(pairs, max(1, len(words.vocabulary)))
            rare = pa.StructArray.from_arrays([pa.array(word_hashes(words.vocabulary).view(np.int64)[code]), pa.array(n.astype(np.int32))],
                                              names=["word", "n"])
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": words.counts.astype(np.int64) + 1,
                "n_common": sum_by_document((~unknown).astype(np.int64), words.starts).astype(np.int64),
                "common": common, "by_class": by_class, "rare": pa.ListArray.from_arrays(pa.array(bounds), rare)})

    id_type = dict(docs.dtypes)["doc_id"]
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_common long, common double, by_class double, "
               "rare array<struct<word: long, n: int>>").withColumn("row", F.monotonically_increasing_id()), "scored")
    looked_up = (scored.select("row", F.explode("rare").alias("found")).select("row", "found.word", F.col("found.n").alias("times"))
                 .join(rare_counts, "word", "left")
                 .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"),
                                     F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_rare")))
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    end = float(np.log10(model.documents + 0.5))
    spread = float(np.log10(model.tokens + 0.5 * (model.vocabulary + 1)))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(model.documents > 0)).alias("n_known"),
        (F.col("common") + rare_score + end - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("by_class") + rare_score).alias("score"))

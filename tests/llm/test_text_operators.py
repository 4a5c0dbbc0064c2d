"""The text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pytest

from workforce_lake.llm import class_model, components, decontamination, fingerprints, languages, licenses
from workforce_lake.llm import near_duplicates, packing, preferences, quality, token_files, tokens
from workforce_lake.llm.words import split_plain_words

DOCS = "doc_id long, text string, score string"
RANDOM = random.Random(5)
WORDS = [f"w{k}" for k in range(400)]


def text(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, wordless, repeated and very long texts, and a column named like a result."""
    long = text(30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "!!"), (5, "one"), (5, "one"), (None, "one two"), (7, long), (8, long + " end"),
            (9, "a  b   c \n \n d ")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def byte_level():
    return tokens.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), True, 0)


def word_level():
    return tokens.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), False, 1)


def test_quality_learns_shouting(spark, odd_docs, no_docs):
    good = [(k, text(60)) for k in range(0, 80, 2)]
    bad = [(k, " ".join(w.upper() + "!!" for w in text(60).split())) for k in range(1, 80, 2)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS label").where("doc_id < 60")
    weights = quality.train_quality_model(docs, labels)
    scored = docs.where("doc_id >= 60").withColumn("score", quality.quality_score(docs, weights)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored)
    assert odd_docs.withColumn("score", quality.quality_score(odd_docs, weights)).where("score BETWEEN 0 AND 1").count() == 10
    unlearned = quality.train_quality_model(no_docs, labels.limit(0))
    assert {r.score for r in odd_docs.withColumn("score", quality.quality_score(odd_docs, unlearned)).collect()} == {0.5}


def test_language_mixture(spark, odd_docs):
    english, german = "the house and the garden with them ", "das haus und der garten mit ihnen "
    docs = spark.createDataFrame([(k, (english, german)[k % 2] * 9, ("en", "de")[k % 2]) for k in range(20)],
                                 "doc_id long, text string, lang string")
    models = languages.learn_languages(docs)
    tried = spark.createDataFrame([(1, english * 3), (2, german * 30 + english * 10), (3, None), (4, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in tried.withColumn("found", languages.language_mixture(tried, models)).collect()}
    assert (found[1].lang, found[2].lang, found[3].lang, found[4].lang) == ("en", "de", "und", "und")
    assert [m.lang for m in found[1].mixture] == ["en"]
    assert {m.lang for m in found[2].mixture} == {"de", "en"} and 0.65 < found[2].share < 0.85
    assert odd_docs.withColumn("score", languages.language_mixture(odd_docs, models)).count() == 10


def shingle_set(value: str | None) -> frozenset:
    w = (value or "").lower().split()
    return frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rows, shared = [], text(60)
    for k in range(12):
        words = text(150).split()
        for _ in range(6):
            rows.append(" ".join(words))
            words[RANDOM.randrange(150)] = "changed"
    rows += [shared + " " + text(15) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    sets, root = [shingle_set(t) for t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[k].component_id for k in range(len(rows))] == root
    assert all(found[k].kept == (root[k] == k) for k in found)
    left = near_duplicates.without_near_duplicates(odd_docs)
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 2, 3, 4, 5, 7, 9] and left.columns == odd_docs.columns
    assert near_duplicates.without_near_duplicates(no_docs).count() == 0


def test_large_buckets_join_like_small_ones(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGE", 3)
    places = spark.createDataFrame([(b, k) for b, n in ((1, 20), (2, 3), (3, 2), (4, 1)) for k in range(n)], "band long, node long")
    buckets = places.groupBy("band").agg({"node": "max", "*": "count"}).toDF("band", "last", "n").where("n > 1")
    found = sorted(map(tuple, near_duplicates._with_bucket(places, buckets).select("band", "node", "last", "n").collect()))
    assert found == sorted((b, k, n - 1, n) for b, n in ((1, 20), (2, 3), (3, 2)) for k in range(n))


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_benchmark_spans_equal_brute_force(spark, odd_docs, no_docs):
    few = ["x", "y", "z"]
    items = [" ".join(RANDOM.choices(few, k=n)) for n in (3, 10, 14, 25)] + ["", None]
    docs = [" ".join(RANDOM.choices([*few, "other"], weights=[9, 9, 9, 1], k=n)) + "!" for n in (0, 2, 40, 3000)]
    docs += [f"Start {items[3].upper()} end", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    windows = {(i, tuple(w[k:k + 10])) for i, t in enumerate(items) for w in [(t or "").split()] if w for k in range(max(1, len(w) - 9))}
    for row in decontamination.benchmark_hits(frame, benchmark).collect():
        words = (docs[row.doc_id] or "").lower().replace("!", "").split()
        places = [(i, k, len(w)) for i, w in windows for k in range(len(words)) if tuple(words[k:k + len(w)]) == w]
        hit = {p for _, k, n in places for p in range(k, k + n)}
        assert {p for s in row.leak.spans for p in range(s.first, s.last + 1)} == hit and row.leak.n_words == len(words)
        assert row.leak["items"] == sorted({str(i) for i, _, _ in places})
    cut = {r.doc_id: r.text for r in decontamination.without_benchmark_text(frame, benchmark.where("item_id = 3")).collect()}
    assert cut[4] == "Start  end" and cut[5] is None
    assert decontamination.benchmark_hits(odd_docs, benchmark, into="score").count() == 10
    assert decontamination.benchmark_hits(frame, no_docs.selectExpr("doc_id AS item_id", "text")).where("size(leak.spans) > 0").count() == 0


@pytest.mark.parametrize("file", [byte_level, word_level])
def test_chunked_encoding_equals_the_library(file):
    pieces = [" ", "  ", "\n", " \n", "\t", " ", " ", "Don't", "ABC", "é", "ß", "12", "...", "<|endoftext|>", "日本"]
    texts = [None, ""] + ["".join(RANDOM.choices(pieces, k=RANDOM.randrange(1, 14))) for _ in range(400)]
    ids, starts = tokens.encode_documents(pa.array(texts), file())
    for k, t in enumerate(texts):
        assert ids[starts[k]:starts[k + 1]].tolist() == tokens.encode_plainly(t, file()), repr(t)


def test_words_with_punctuation_are_encoded_together():
    encoder, sizes = tokens._Encoder(byte_level()), []
    alone = encoder._one_by_one
    encoder._one_by_one = lambda chunks: (sizes.append(len(chunks)), alone(chunks))[1]
    chunks = [f" {a}{b}{mark}" for a in "abcdefghij" for b in "klmnopqrst" for mark in (",", "'s", ".", "-1")]
    ids, first, length = encoder.encode(chunks, np.zeros(len(chunks), bool))
    assert sum(sizes) == 1
    assert [ids[a:a + n].tolist() for a, n in zip(first, length)] == [encoder.tokenizer.encode(c, add_special_tokens=False).ids for c in chunks]


def test_words_with_marks_after_them_are_encoded_together():
    encoder, sizes = tokens._Encoder(word_level()), []
    alone = encoder._one_by_one
    encoder._one_by_one = lambda chunks: (sizes.append(len(chunks)), alone(chunks))[1]
    chunks = [f"{a}{b}{mark}" for a in "abcdefghij" for b in "klmnopqrst" for mark in (",", "!!", ".", "...")]
    ids, first, length = encoder.encode(chunks, np.zeros(len(chunks), bool))
    assert sum(sizes) == 1
    assert [ids[a:a + n].tolist() for a, n in zip(first, length)] == [encoder.tokenizer.encode(c, add_special_tokens=False).ids for c in chunks]


def test_packing_places_every_token_once(spark, odd_docs, no_docs):
    packed = packing.pack_documents(odd_docs, byte_level(), keep_ids=True).toPandas()
    expected = sum(len(tokens.encode_plainly(r.text, byte_level())) for r in odd_docs.collect())
    assert packed.length.sum() == expected and (packed.ids.map(zlib.crc32) == packed.ids_crc32).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 1024
    assert packing.pack_documents(no_docs, byte_level()).count() == 0
    patterns = packing.packing_patterns({700: 5, 300: 7, 24: 9}, 1024)
    assert patterns == [((300, 300) + (24,) * 9, 1), ((700, 300), 5)]


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    files = token_files.write_token_files(odd_docs, word_level(), str(tmp_path))
    read = token_files.read_token_files(files, str(tmp_path)).orderBy("start").collect()
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.doc_id for r in read] == [r.doc_id for r in rows]
    assert sorted(bytes(r.ids) for r in read) == sorted(np.array(tokens.encode_plainly(r.text, word_level()), "<u4").tobytes() for r in rows)
    name = files.first().path
    with pyarrow.fs.LocalFileSystem().open_input_file(str(tmp_path / name)) as stream:
        reader = token_files.TokenFileReader(stream)
        assert reader.document(0).tobytes() == next(reader.documents())[1]
    damaged = bytearray((tmp_path / name).read_bytes())
    damaged[12] ^= 1
    (tmp_path / name).write_bytes(damaged)
    with pyarrow.fs.LocalFileSystem().open_input_file(str(tmp_path / name)) as stream, pytest.raises(Exception):
        list(token_files.TokenFileReader(stream).documents())


def test_class_model_scores(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(k, " ".join(["red wine", "old cheese"][k % 2].split() * 20)) for k in range(30)], "doc_id long, text string")
    model, rare = class_model.train_class_model(docs, class_model.ClassSettings(classes=4))
    tried = spark.createDataFrame([(1, "red wine red wine"), (2, "red cheese wine old"), (3, "new"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in class_model.score_documents(tried, model, rare).collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score) and got[1].score > got[2].score
    tokens_seen, distinct = 30 * 41, 5
    assert model.tokens == tokens_seen and (got[3].n_tokens, got[3].n_known, got[4].n_tokens) == (2, 1, 1)
    assert got[4].base_score == pytest.approx(np.log10(30.5 / (tokens_seen + 0.5 * (distinct + 1))))
    assert class_model.score_documents(odd_docs, *class_model.train_class_model(no_docs)).count() == 10


def test_fingerprints(spark, odd_docs, no_docs):
    a, b = text(3000), text(3000)
    one, two, both = fingerprints.bottom_k(pa.array([a, b, f"{a} {b}"]))
    assert abs(fingerprints.resemblance(one, both) - 0.5) < 0.15 and fingerprints.containment(one, both) > 0.8
    assert abs(fingerprints.distinct_shingles(both) / 6000 - 1) < 0.3
    assert (fingerprints.from_text(fingerprints.as_text(one)) == one).all()
    assert len(np.setdiff1d(fingerprints.merged(one, two), both)) <= 4
    docs = [(k, text(k)) for k in range(40)]
    got = {r.doc_id: r for r in fingerprints.neighbour_likeness(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for k, own in docs:
        edited = own[:len(own) - len(own) // 3] + docs[k - 1][1][:len(own) // 3]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.neighbour_likeness(odd_docs).count() == 10
    assert fingerprints.neighbour_likeness(no_docs).count() == 0


def test_licences(spark, odd_docs):
    texts = ["Released under the GNU General Public License, version 3 or later.", "MIT License. mit license", "summit licenses", None,
             "CC BY-SA 4.0"]
    got = {r.doc_id: r.licences for r in licenses.licence_detections(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {p.label for p in got[0].places} == {"gpl", "gpl-3"}
    assert [p.first for p in got[1].places if p.always] == [0, 2] and not got[2].places and not got[3].places
    assert {p.label for p in got[4].places} == {"cc-by", "cc-by-sa-4.0"} and got[4].n_words == 5
    assert len(licenses.signature_rules()) > 200
    counts = {r.text: r.score.n_words for r in licenses.licence_detections(odd_docs, into="score").collect()}
    assert all(n == split_plain_words(pa.array([t], pa.string())).counts[0] for t, n in counts.items())


def test_licences_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([("MIT License", 1, 2)], "text string, _plain int, _Places int")
    row = licenses.licence_detections(docs).first()
    assert (row._plain, row._Places, row.licences.places[0].label) == (1, 2, "mit")


def shortest_match(pattern: str) -> str:
    """A text that the pattern of a licence rule matches as a whole, without its optional parts."""
    left = re.sub(r"\[(.)[^]]*\]", r"\1", pattern.removeprefix("(?<= )").removesuffix("(?= )"))
    while "(?:" in left:
        left = re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], left)
    return re.sub(r".\?", "", left)


def test_every_licence_rule_finds_its_own_match(spark):
    rules = licenses.signature_rules()
    texts = spark.createDataFrame([(r.place, shortest_match(r.pattern)) for r in rules], "doc_id long, text string")
    got = {r.doc_id: {p.label for p in r.licences.places} for r in licenses.licence_detections(texts).collect()}
    assert [(r.label, r.pattern) for r in rules if r.label not in got[r.place]] == []


def test_licence_wording(spark):
    expected = {
        "released under the GNU GPL license": "gpl", "Expat License": "mit", "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: Unlicense": "unlicense", "GPLv3": "gpl-3",
        "released under the GPL": "gpl", "Permission is hereby granted, free of charge": "mit", "BSD-3-Clause": "bsd-3",
        "Redistribution and use in source and binary forms": "bsd", "available under Apache 2.0": "apache-2.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3",
        "published by MIT": None, "PHP 3.0 and Apache 2.0.52 run the limits": None}
    texts = spark.createDataFrame([(t,) for t in expected], "text string")
    for row in licenses.licence_detections(texts).collect():
        labels = {p.label for p in row.licences.places}
        assert expected[row.text] in labels if expected[row.text] else not labels, (row.text, labels)


def test_preferences(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 0, "user", "Bye"), (3, None, None, None), (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "What"), (1, 2, "user", "?")]
    schema = "conv_id long, turn int, role string, text string"
    got = {r.conv_id: r for r in preferences.preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2, 3} and got[1].n_shared == 1
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n"
    trained = [got[1].rejected.text[s.first:s.end] for s in got[1].rejected.trained]
    assert trained == ["What<|im_end|>"] and got[2].rejected.text == "" and got[2].chosen.trained == []

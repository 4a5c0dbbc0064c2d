"""Find licence statements with ordered signature rules.

A rule is a regular expression over the plain words of a text. Rules come from three tables:
full names, short names, and sentences that only one licence text or notice has. Names are
written as an SPDX tag, as a grant ("licensed under ..."), with a version, and alone. Before an
expression is tried, the text must hold its keyword: the longest plain part that every match
has. Rules are ordered; where detections overlap, one that lies inside a detection of an
earlier rule is dropped. The whole scan is built from Spark functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_lake.llm.words import ASCII_NON_WORD

# Licence label, name in plain words, versions in plain words.
LICENCES = [
    ("gpl", "gnu general public licen[sc]e", "1 0|2 0|3 0|1|2|3"),
    ("gpl", "gnu gpl licen[sc]e", "1 0|2 0|3 0|1|2|3"),
    ("lgpl", "gnu lesser general public licen[sc]e", "2 1|3 0|3"),
    ("lgpl", "gnu library general public licen[sc]e", "2 0|2"),
    ("agpl", "(?:gnu )?affero general public licen[sc]e", "1 0|3 0|3"),
    ("gfdl", "gnu free documentation licen[sc]e", "1 1|1 2|1 3"),
    ("apache", "apache (?:software )?licen[sc]e", "1 0|1 1|2 0|2"),
    ("mit", "mit licen[sc]e", ""),
    ("mit", "expat licen[sc]e", ""),
    ("bsd", "(?:[0234] clause |new |modified |simplified )?bsd licen[sc]e", "2|3|4"),
    ("cc0", "cc0(?: public domain dedication)?", "1 0"),
    ("cc-by", "cc by", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "cc by sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "cc by nc", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "cc by nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "cc by nc sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "cc by nc nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by", "creative commons attribution(?: international)?(?: licen[sc]e)?", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "creative commons attribution share ?alike(?: licen[sc]e)?", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "creative commons attribution non ?commercial(?: licen[sc]e)?", "2 0|2 5|3 0|4 0"),
    ("mpl", "mozilla public licen[sc]e", "1 0|1 1|2 0"),
    ("epl", "eclipse public licen[sc]e", "1 0|2 0"),
    ("cddl", "common development and distribution licen[sc]e", "1 0|1 1"),
    ("cpl", "common public licen[sc]e", "1 0"),
    ("eupl", "european union public licen[sc]e", "1 0|1 1|1 2"),
    ("artistic", "artistic licen[sc]e", "1 0|2 0"),
    ("bsl", "boost software licen[sc]e", "1 0"),
    ("busl", "business source licen[sc]e", "1 0|1 1"),
    ("isc", "isc licen[sc]e", ""),
    ("zlib", "zlib(?: libpng)? licen[sc]e", ""),
    ("unlicense", "(?:the )?unlicense", ""),
    ("wtfpl", "do what the fuck you want to public licen[sc]e", "1|2"),
    ("psf", "python software foundation licen[sc]e", "2 0|2"),
    ("php", "php licen[sc]e", "3 0|3 01"),
    ("ofl", "sil open font licen[sc]e", "1 0|1 1"),
    ("odbl", "open database licen[sc]e", "1 0"),
    ("odc-by", "open data commons attribution licen[sc]e", "1 0"),
    ("ogl", "open government licen[sc]e", "1 0|2 0|3 0"),
    ("postgresql", "postgresql licen[sc]e", ""),
    ("openssl", "openssl licen[sc]e", ""),
    ("ms-pl", "microsoft public licen[sc]e", ""),
    ("ms-rl", "microsoft reciprocal licen[sc]e", ""),
    ("osl", "open software licen[sc]e", "1 0|2 0|2 1|3 0"),
    ("afl", "academic free licen[sc]e", "2 0|2 1|3 0"),
    ("qpl", "q public licen[sc]e", "1 0"),
    ("public-domain", "(?:released (?:in)?to|in|dedicated to) the public domain", ""),
]
# Licence label, short name, versions, and whether the short name means nothing else. One that
# does ("MIT", "Apache") counts only after a grant or before the word licence.
SHORT_NAMES = [
    ("gpl", "gpl", "1 0|2 0|3 0|1|2|3", True),
    ("lgpl", "lgpl", "2 0|2 1|3 0|2|3", True),
    ("agpl", "agpl", "1 0|3 0|3", True),
    ("gfdl", "gfdl", "1 1|1 2|1 3", True),
    ("apache", "apache", "1 0|1 1|2 0|2", False),
    ("mit", "mit", "", False),
    ("bsd", "bsd", "", False),
    ("isc", "isc", "", False),
    ("zlib", "zlib", "", False),
    ("mpl", "mpl", "1 0|1 1|2 0", False),
    ("epl", "epl", "1 0|2 0", False),
    ("cddl", "cddl", "1 0|1 1", True),
    ("eupl", "eupl", "1 0|1 1|1 2", True),
    ("wtfpl", "wtfpl", "", True),
    ("odbl", "odbl", "1 0", True),
]
# Names in SPDX tags that differ from the label.
SPDX_NAMES = {"psf": "(?:psf|python)", "ogl": "ogl(?: uk)?"}
# Licence label and words that only its text or notice has.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("mit", "permission is hereby granted free of charge"),
    ("bsd-4", "all advertising materials mentioning features or use of this software must display"),
    ("bsd-3", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("bsd-2", "bsd 2 clause"), ("bsd-2", "2 clause bsd"),
    ("bsd-3", "bsd 3 clause"), ("bsd-3", "3 clause bsd"),
    ("bsd-4", "bsd 4 clause"), ("bsd-4", "4 clause bsd"),
    ("bsd-0", "0bsd"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("apache-2.0", "you may not use this file except in compliance with the licen[sc]e"),
    ("apache-2.0", "terms and conditions for use reproduction and distribution"),
    ("gpl", "the gnu general public licen[sc]e is a free copyleft licen[sc]e"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("cc0-1.0", "waived all copyright and related or neighbou?ring rights"),
    ("artistic-1.0", "the intent of this document is to state the conditions under which a package may be copied"),
    ("openssl", "software developed by the openssl project for use in the openssl toolkit"),
    ("ms-pl", "this licen[sc]e governs use of the accompanying software"),
    ("wtfpl", "you just do what the fuck you want to"),
]
# Phrases that always count, whatever other rules find around them.
PHRASES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]
# A text is scanned only if it has one of these or the keyword of a sentence; every match of
# the other rules has one.
ANCHORS = ["licen", "released under", "distributed under", "available under", "published under", "provided under", "covered under",
           "gpl", "gfdl", "cddl", "eupl", "wtfpl", "odbl", "cc by", "cc0", "public domain", "creative commons", "bsd"]
UNDER = "(?:licen[sc]ed|released|distributed|available|published|provided|covered) under (?:the |an? )?(?:terms of (?:the )?)?"
GRANT = UNDER.replace(" under ", " (?:under|by) ")
LATER = "(?: or (?:any )?later(?: version)?)?"
# How notices of the Free Software Foundation's licences name the version.
PUBLISHED = "(?:as published by the free software foundation (?:either )?)?"


@dataclass(frozen=True)
class Rule:
    """``place`` orders the rules: a lower one wins; ``always`` rules are never dropped."""

    place: int
    keyword: str
    pattern: str
    label: str
    confidence: float
    always: bool = False


def keyword_of(pattern: str) -> str:
    """The longest plain text that every match of ``pattern`` holds. Patterns have alternatives
    only inside groups."""
    left = re.sub(r"\[[^]]*\]", "\0", pattern)
    while "(?:" in left:
        left = re.sub(r"\(\?:[^()]*\)\??", "\0", left)
    return max(re.sub(r".\?", "\0", left).split("\0"), key=len)


def signature_rules() -> list[Rule]:
    """All rules in order: tags, grants with a version, names with a version, sentences, grants
    and names without a version, and at last the phrases that always count."""
    tags, grants, versioned, plain_tags, plain_grants, plain = [], [], [], [], [], []
    names = [(label, name, versions, GRANT, " " + PUBLISHED, True) for label, name, versions in LICENCES]
    names += [(label, name, versions, UNDER, " ?", alone) for label, name, versions, alone in SHORT_NAMES]
    for label, name, versions, grant, gap, alone in names:
        tag = f"spdx licen[sc]e identifier {SPDX_NAMES.get(label, label.replace('-', ' '))}"
        licence = "" if alone else " licen[sc]e"
        for version in filter(None, versions.split("|")):
            to, numbered = f"{label}-{version.replace(' ', '.')}", f"{name}{gap}(?:version |v ?)?{version}"
            tags.append((tag, f"{tag} {version}(?: only| or later)?", to, 1.0))
            grants.append((name, f"{grant}{numbered}{LATER}", to, 0.98))
            versioned.append((name, f"{numbered}{licence}{LATER}", to, 0.9))
        plain_tags.append((tag, tag, label, 1.0))
        plain_grants.append((name, f"{grant}{name}", label, 0.95))
        plain.append((name, f"{name}{licence}", label, 0.8))
    sentences = [(words, words, label, 0.9) for label, words in SENTENCES]
    found = [(*rule, False) for rule in dict.fromkeys(tags + plain_tags + grants + versioned + sentences + plain_grants + plain)]
    found += [(phrase, phrase, label, 0.8, True) for label, phrase in PHRASES]
    return [Rule(place, keyword_of(part), f"(?<= )(?:{pattern})(?= )", *rest) for place, (part, pattern, *rest) in enumerate(found)]


def anchors() -> list[str]:
    """Texts of which every match of a rule has at least one."""
    keywords = [keyword_of(words) for _, words in SENTENCES]
    return ANCHORS + [k for k in keywords if not any(a in k for a in ANCHORS)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(text: Column, rule: Column) -> Column:
    """Every place in ``text`` (words with one space around each) where the rule matches."""
    gaps, matches = F.split(text, rule["pattern"], -1), F.regexp_extract_all(text, rule["pattern"], F.lit(0))

    def add(state: Column, pair: Column) -> Column:
        first = state["spaces"] + _spaces(pair["gap"])
        inside = _spaces(pair["match"])
        place = F.struct(rule["place"].alias("place"), rule["label"].alias("label"), rule["confidence"].alias("confidence"),
                         rule["always"].alias("always"), (first - 1).cast("long").alias("first"),
                         (first - 1 + inside).cast("long").alias("last"))
        return F.when(pair["match"].isNull(), state).otherwise(
            F.struct((first + inside).alias("spaces"), F.concat(state["places"], F.array(place)).alias("places")))

    start = F.struct(F.lit(0).alias("spaces"), F.lit([]).cast(PLACES).alias("places"))
    pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.aggregate(pairs, start, add, lambda state: state["places"])


PLACES = "array<struct<place: int, label: string, confidence: double, always: boolean, first: long, last: long>>"


def licence_detections(docs: DataFrame, text: str = "text", into: str = "licences") -> DataFrame:
    """``docs`` with a column ``into``: ``n_words``, and ``places`` with label, confidence, first
    and last word (from 0) of every detection that no earlier rule covers.

    Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z. A null or
    wordless text has no places. A column that has the name already is replaced.
    """
    rules = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in vars(r).items()]) for r in signature_rules()])
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, ASCII_NON_WORD, " ")), F.lit(" "))
    taken = {c.lower() for c in [*docs.columns, into]}
    plain_name, places_name = (next(n for k in range(len(taken) + 1) if (n := name + "_" * k) not in taken) for name in ("_plain", "_places"))
    words = F.col(plain_name)
    anchored = F.lit(False)
    for anchor in anchors():
        anchored = anchored | F.contains(words, F.lit(anchor))
    tried = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
    places = F.when(anchored, F.flatten(F.transform(tried, lambda r: _detections(words, r)))).otherwise(F.lit([]).cast(PLACES))
    found = docs.withColumn(plain_name, plain).withColumn(places_name, places)
    covered = F.filter(places_name, lambda d: d["always"] | ~F.exists(
        places_name, lambda e: (e["place"] < d["place"]) & (e["first"] <= d["first"]) & (e["last"] >= d["last"])))
    n_words = F.when(words == "  ", 0).otherwise(_spaces(words) - 1).cast("long")
    return found.withColumn(into, F.struct(n_words.alias("n_words"), covered.alias("places"))).drop(plain_name, places_name)

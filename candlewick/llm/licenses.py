"""Detect licences in texts with ordered signature rules.

Each rule is a pattern over the words of a text, joined by single blanks, with
a keyword that every match must hold.  One automaton finds the keywords of a
text; only the rules of those keywords run.  Of the detections, the one of the
best priority stands first, and it suppresses every detection that lies inside
its interval.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.text_arrays import ALPHANUMERIC, Words, slices, with_fields


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches whole words; lower ``priority`` goes first; ``score`` is how sure a match is."""

    label: str
    keyword: str
    pattern: str
    priority: int
    score: float


#: Phrases that name a licence by themselves, with their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Label, name in running text, SPDX identifier in words, keyword that every spelling holds.
NAMES = (
    ("mit", "mit|expat", "mit", ""),
    ("apache", "apache(?: software)?", r"apache \d \d", "apache"),
    ("apache-2.0", r"apache(?: software)? license (?:version |v )?2(?: 0)?", "apache 2 0", "apache"),
    ("gpl", "gnu gpl|gnu general public", r"gpl \d \d(?: only| or later)?", ""),
    ("gpl-2.0", r"(?:gnu )?(?:gpl|general public license) (?:version |v )?2(?: 0)?", "gpl 2 0(?: only| or later)?", ""),
    ("gpl-3.0", r"(?:gnu )?(?:gpl|general public license) (?:version |v )?3(?: 0)?", "gpl 3 0(?: only| or later)?", ""),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public", r"lgpl \d \d(?: only| or later)?", ""),
    ("agpl", "(?:gnu )?affero general public", r"agpl \d \d(?: only| or later)?", ""),
    ("bsd", "bsd|berkeley software distribution", r"bsd \d clause", ""),
    ("bsd-2-clause", "(?:simplified|2 clause) bsd|freebsd", "bsd 2 clause", "bsd"),
    ("bsd-3-clause", "(?:new|revised|modified|3 clause) bsd", "bsd 3 clause", "bsd"),
    ("bsd-4-clause", "(?:original|4 clause) bsd", "bsd 4 clause", "bsd"),
    ("mpl", "mozilla public", r"mpl \d \d", ""),
    ("epl", "eclipse public", r"epl \d \d", ""),
    ("cddl", "common development and distribution", r"cddl \d \d", ""),
    ("cpl", "common public(?! attribution)", r"cpl \d \d", ""),
    ("cpal", "common public attribution", r"cpal \d \d", ""),
    ("eupl", "european union public", r"eupl \d \d", ""),
    ("isc", "isc|internet systems consortium", "isc", ""),
    ("zlib", "zlib(?: libpng)?", "zlib", "zlib"),
    ("boost", "boost software", "bsl 1 0", ""),
    ("artistic", "artistic", r"artistic \d \d", "artistic"),
    ("python", "python software foundation|psf", r"(?:psf|python) \d \d", ""),
    ("php", "php", r"php \d \d+", "php"),
    ("ruby", "ruby", "ruby", "ruby"),
    ("ofl", "sil open font|open font", r"ofl \d \d", ""),
    ("unlicense", "the unlicense", "unlicense", "unlicense"),
    ("wtfpl", "do what the fuck you want to public", "wtfpl", ""),
    ("cc-by", "creative commons attribution", r"cc by \d \d", ""),
    ("cc-by-sa", "creative commons attribution share ?alike", r"cc by sa \d \d", ""),
    ("cc-by-nc", "creative commons attribution non ?commercial", r"cc by nc \d \d", ""),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s?", r"cc by nd \d \d", ""),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", r"cc by nc sa \d \d", ""),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?", r"cc by nc nd \d \d", ""),
    ("cc0", "creative commons zero|cc0", r"cc0 \d \d", ""),
    ("odbl", "open database", r"odbl \d \d", ""),
    ("odc-by", "open data commons attribution", r"odc by \d \d", ""),
    ("openssl", "openssl", "openssl", "openssl"),
    ("ms-pl", "microsoft public", "ms pl", ""),
    ("ms-rl", "microsoft reciprocal", "ms rl", ""),
    ("osl", "open software", r"osl \d \d", ""),
    ("afl", "academic free", r"afl \d \d", ""),
    ("apsl", "apple public source", r"apsl \d \d", ""),
    ("ibm-pl", "ibm public", r"ipl \d \d", ""),
    ("nasa", "nasa open source", r"nasa \d \d", ""),
    ("qpl", "q public|qt public", r"qpl \d \d", ""),
    ("sleepycat", "sleepycat", "sleepycat", "sleepycat"),
    ("upl", "universal permissive", r"upl \d \d", ""),
    ("vim", "vim", "vim", "vim"),
    ("x11", "x11|x consortium", "x11", ""),
    ("bsl", "business source", r"busl \d \d", ""),
    ("sspl", "server side public", r"sspl \d \d", ""),
    ("elastic", "elastic", r"elastic \d \d", "elastic"),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
)
#: Ways in which a text refers to a licence by name: pattern, keyword, priority, score.
FORMS = (
    ("spdx license identifier {spdx}", "spdx", 10, 1.0),
    ("(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?(?:{name}) licen[sc]e", "licen", 30, 0.95),
    ("licen[sc]ed under (?:the )?(?:terms of the )?(?:{name})", "licen", 40, 0.9),
    ("licen[sc]e (?:the )?(?:{name}|{spdx})", "licen", 50, 0.8),
    ("(?:{name}) licen[sc]ed?", "licen", 60, 0.7),
)
#: Sentences of licence texts, each found by one telling word.
SENTENCES = (
    Rule("mit", "sublicense", "permission is hereby granted free of charge to any person obtaining a copy(?: [^ ]+){0,40} sublicense", 5, 1.0),
    Rule("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 5, 1.0),
    Rule("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 6, 1.0),
    Rule("bsd-3-clause", "endorse", "neither the name of(?: [^ ]+){1,12} (?:may|nor)(?: [^ ]+){0,10} endorse or promote products", 4, 1.0),
    Rule("apache-2.0", "apache", "you may not use this file except in compliance with the license(?: [^ ]+){0,20} apache", 5, 1.0),
    Rule("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license", 5, 1.0),
    Rule("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license", 4, 1.0),
    Rule("agpl", "affero", "under the terms of the gnu affero general public license", 4, 1.0),
    Rule("mpl", "mozilla", "subject to the terms of the mozilla public license", 5, 1.0),
    Rule("zlib", "altered", "altered source versions must be plainly marked as such", 5, 1.0),
    Rule("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 5, 1.0),
    Rule("wtfpl", "fuck", "you just do what the fuck you want to", 5, 1.0),
    Rule("apache-2.0", "apache", "apache (?:software )?license (?:version |v )?2(?: 0)?", 45, 0.9),
    Rule("gpl-2.0", "public", "(?:gnu )?general public license (?:version |v )?2(?: 0)?", 45, 0.9),
    Rule("gpl-3.0", "public", "(?:gnu )?general public license (?:version |v )?3(?: 0)?", 45, 0.9),
    Rule("public-domain", "domain", "(?:dedicated|released|placed) (?:in)?to the public domain", 40, 0.8),
    Rule("proprietary", "reserved", "all rights reserved", 90, 0.3),
    Rule("proprietary", "confidential", "proprietary and confidential", 70, 0.6),
)


@cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules in order: licence sentences, and each form for each licence name; of equals, labels with a version first."""
    named = [
        Rule(label, keyword or gate, form.format(name=name, spdx=spdx), priority, score)
        for label, name, spdx, keyword in NAMES
        for form, gate, priority, score in FORMS
    ]
    return tuple(sorted((*SENTENCES, *named), key=lambda rule: (rule.priority, "-" not in rule.label, rule.label)))


class LicenseScanner:
    """Runs ``rules`` and counts ``phrases`` in the joined words of a text."""

    def __init__(self, rules: Sequence[Rule], phrases: Sequence[tuple[str, str]]):
        self.rules = [(rule, re.compile(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])")) for rule in rules]
        self.phrases = [(re.compile(rf"(?<![^ ])(?={re.escape(phrase)}(?![^ ]))"), label) for phrase, label in phrases]
        gates: dict[str, list[int]] = {}
        for i, rule in enumerate(rules):
            gates.setdefault(rule.keyword, []).append(i)
        for phrase, _ in phrases:
            gates.setdefault(max(phrase.split(), key=len), [])
        self.keywords = ahocorasick.Automaton()
        for keyword, own in gates.items():
            self.keywords.add_word(keyword, own)
        self.keywords.make_automaton()

    def gated(self, text: str) -> list[int] | None:
        """The rules whose keyword the lower-case ``text`` has; None if it has no keyword at all."""
        found = {id(own): own for _, own in self.keywords.iter(text)}
        return sorted(i for own in found.values() for i in own) if found else None

    def detections(self, words: str, rules: list[int]) -> list[tuple[int, int, Rule]]:
        """(start, end, rule) in characters of ``words``, without those inside one of a better priority."""
        kept: list[tuple[int, int, Rule]] = []
        for i in rules:
            rule, pattern = self.rules[i]
            for match in pattern.finditer(words):
                start, end = match.span()
                if not any(a <= start and end <= b for a, b, _ in kept):
                    kept.append((start, end, rule))
        return kept

    def places(self, words: str) -> list[tuple[int, str]]:
        """(first word, label) wherever a phrase stands."""
        return sorted((words.count(" ", 0, match.start()), label) for pattern, label in self.phrases for match in pattern.finditer(words))


def detect_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None, phrases: Sequence[tuple[str, str]] = PHRASES, keep_text: bool = True
) -> DataFrame:
    """``documents`` with n_words, places (word, label of each phrase), detections (start, end in words, label, score) and score.

    A word is a run of digits, letters and non-ASCII characters; A-Z count as
    a-z.  ``score`` is the best detection's, at least 0.7 where a phrase stands, and
    0 for texts without either, null and empty ones included.  A document column
    that has a new column's name is replaced.
    """
    rules = signature_rules() if rules is None else tuple(rules)
    separators = {i: " " for i in range(128) if not chr(i).isalnum()} | {i: i + 32 for i in range(65, 91)}
    place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("score", pa.float64())]))
    added = (
        "n_words long, places array<struct<word: long, label: string>>, "
        "detections array<struct<start: long, end: long, label: string, score: double>>, score double"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(rules, phrases)
        for batch in batches:
            counts = [Words(data, offsets, ALPHANUMERIC).counts() for _, data, offsets in slices(batch["text"])]
            places, detections, scores = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                own = scanner.gated(text.lower())
                found, hits = [], []
                if own is not None:
                    words = " ".join(filter(None, text.translate(separators).split(" ")))
                    found, hits = scanner.places(words), scanner.detections(words, own)
                places.append([{"word": word, "label": label} for word, label in found])
                detections.append([
                    {"start": words.count(" ", 0, a), "end": words.count(" ", 0, b) + 1, "label": rule.label, "score": rule.score} for a, b, rule in sorted(hits, key=lambda x: x[:2])
                ])
                scores.append(max([0.7 * bool(found), *(rule.score for _, _, rule in hits)]))
            new = {
                "n_words": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                "places": pa.array(places, place), "detections": pa.array(detections, span), "score": pa.array(scores, pa.float64()),
            }
            gone = set(new) | (set() if keep_text else {"text"})
            yield pa.RecordBatch.from_pydict({name: batch[name] for name in batch.schema.names if name not in gone} | new)

    documents = documents.drop("n_words", "places", "detections", "score")
    return documents.mapInArrow(scan, with_fields(documents.schema, set() if keep_text else {"text"}, added))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Where licence phrases stand in each document, and the labels of all licences found."""
    found = detect_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), keep_text=False)
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        labels("places.label").alias("base_labels"),
        labels("places.label", "detections.label").alias("labels"),
        "score",
    )

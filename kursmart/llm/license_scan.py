"""License statements in documents, found by ordered signature rules.

Texts are normalized to words in lower case joined by one space. Each rule is a regular expression
over that form with a label, a priority and keywords; only rules of which a keyword occurs are
tried. Where detections overlap, one that lies inside another of the same or a higher priority is
dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.llm.license_notices import NOTICES, SHORT_NAMES
from kursmart.llm.words import text_buffer

# bytes that belong to words: 0-9, a-z (A-Z as a-z) and everything outside ASCII
_WORDS = bytearray(b" " * 256)
_WORDS[0x30:0x3A] = range(0x30, 0x3A)
_WORDS[0x61:0x7B] = _WORDS[0x41:0x5B] = range(0x61, 0x7B)
_WORDS[0x80:] = range(0x80, 0x100)
WORD_BYTES = bytes(_WORDS)

# phrases that always count, whatever else a text says, and their labels
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: (keywords, how a license is named, its versions, its short name in tags); all in normalized form
LICENSES = {
    "mit": ("mit", r"(?:the )?mit(?: x11| expat)?", "", "mit"),
    "apache": ("apache", r"(?:the )?apache(?: software)?", r"1 0|1 1|2 0|2", "apache"),
    "gpl": ("general public|gpl", r"(?:the )?(?:gnu )?(?:general public|gpl)", r"1|2|3|1 0|2 0|3 0", "gpl"),
    "lgpl": ("general public|lgpl", r"(?:the )?(?:gnu )?(?:lesser|library) general public", r"2|2 0|2 1|3|3 0", "lgpl"),
    "agpl": ("affero|agpl", r"(?:the )?(?:gnu )?affero general public", r"1|1 0|3|3 0", "agpl"),
    "fdl": ("free documentation|gfdl", r"(?:the )?gnu free documentation", r"1 1|1 2|1 3", "gfdl"),
    "bsd": ("bsd", r"(?:the )?(?:new |modified |simplified |revised |[0234] clause )?bsd(?: [0234] clause)?", "", r"bsd [0234] clause"),
    "mpl": ("mozilla|mpl", r"(?:the )?mozilla public", r"1 0|1 1|2 0", "mpl"),
    "epl": ("eclipse|epl", r"(?:the )?eclipse public", r"1 0|2 0", "epl"),
    "eupl": ("european union|eupl", r"(?:the )?european union public", r"1 0|1 1|1 2", "eupl"),
    "cddl": ("common development|cddl", r"(?:the )?common development and distribution", r"1 0|1 1", "cddl"),
    "isc": ("isc", r"(?:the )?isc", "", "isc"),
    "artistic": ("artistic", r"(?:the )?(?:perl )?artistic", r"1 0|2 0", "artistic"),
    "boost": ("boost|bsl", r"(?:the )?boost software", "1 0", "bsl"),
    "zlib": ("zlib", r"(?:the )?zlib(?: libpng)?", "", "zlib"),
    "unlicense": ("unlicense", r"(?:the )?unlicense", "", "unlicense"),
    "wtfpl": ("do what the|wtfpl", r"(?:the )?do what the fuck you want to public", "2", "wtfpl"),
    "ofl": ("sil open|ofl", r"(?:the )?sil open font", "1 0|1 1", "ofl"),
    "python": ("python|psf", r"(?:the )?python software foundation", "2", "psf"),
    "cc-by": ("cc by|creative commons", r"(?:a |the )?(?:creative commons|cc)(?: by| attribution)", r"1 0|2 0|2 5|3 0|4 0", "cc by"),
    "cc-by-sa": ("cc by|creative commons", r"(?:a |the )?(?:creative commons|cc)(?: by sa| attribution share ?alike)", r"1 0|2 0|2 5|3 0|4 0", "cc by sa"),
    "cc-by-nd": ("cc by|creative commons", r"(?:a |the )?(?:creative commons|cc)(?: by nd| attribution no ?deriv(?:ative)?s)", r"1 0|2 0|2 5|3 0|4 0", "cc by nd"),
    "cc-by-nc": ("cc by|creative commons", r"(?:a |the )?(?:creative commons|cc)(?: by nc| attribution non ?commercial)", r"1 0|2 0|2 5|3 0|4 0", "cc by nc"),
    "cc-by-nc-sa": ("cc by|creative commons", r"(?:a |the )?(?:creative commons|cc)(?: by nc sa| attribution non ?commercial share ?alike)", r"1 0|2 0|2 5|3 0|4 0", "cc by nc sa"),
    "cc-by-nc-nd": ("cc by|creative commons", r"(?:a |the )?(?:creative commons|cc)(?: by nc nd| attribution non ?commercial no ?deriv(?:ative)?s)", r"1 0|2 0|2 5|3 0|4 0", "cc by nc nd"),
    "cc0": ("cc0|cc zero|creative commons zero", r"(?:the )?(?:cc0|cc zero|creative commons zero)", "1 0", "cc0"),
}

# how texts state a license: (priority, weight of the evidence, pattern); {name}, {version} and {tag} are filled in
STATEMENTS = [
    (9, 1.0, r"spdx license identifier {tag}(?: (?:{version}))?(?: only| or later)?"),
    (8, 1.0, r"(?:re)?(?:licensed|released|distributed|published|available|provided) under (?:the terms of )?{name}(?: licen[sc]e)?(?: version| v)?(?: (?:{version}))?"),
    (8, 1.0, r"(?:use|modify|redistribute|copy)(?: \w+){{0,6}} under the terms of {name} licen[sc]e(?: version| v)?(?: (?:{version}))?"),
    (7, 1.0, r"subject to (?:the terms of )?{name} licen[sc]e(?: version| v)?(?: (?:{version}))?"),
    (6, 0.9, r"{name} licen[sc]e (?:version |v)?(?:{version})"),
    (5, 0.9, r"licen[sc]e (?:is |type |name )?{name}(?: (?:{version}))?"),
    (4, 0.8, r"{name} licen[sc]es?"),
    (3, 0.7, r"{tag} (?:{version})(?: only| or later)"),
]

# how texts state a license by its short name; {name} is filled in
SHORT_STATEMENTS = [
    (8, 1.0, r"(?:under|subject to|covered by) (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?(?: only| or later| or newer| or any later version)?"),
    (5, 0.9, r"licen[sc]e (?:is |type |name )?(?:the )?{name}(?: only| or later)?"),
    (4, 0.8, r"{name} licen[sc](?:es?|ed|ing)"),
]

# a short name occurs only in texts with one of these
SHORT_KEYWORDS = {label: (label.encode(),) for label in SHORT_NAMES} | {
    "gpl": (b" gpl",),
    "lgpl": (b"lgpl", b"lesser gpl", b"library gpl"),
    "agpl": (b"agpl", b"affero gpl"),
    "fdl": (b"fdl",),
    "apache": (b"apache", b" asl", b" al2"),
    "boost": (b"boost", b" bsl"),
    "python": (b"psf",),
}

# names joined to their version leave no doubt, wherever they stand
JOINED_VERSIONS = {
    "gpl": r"gplv?[123](?: 0)?",
    "lgpl": r"lgplv?[23](?: [01])?",
    "agpl": r"agplv?[13](?: 0)?",
    "mpl": r"mplv?[12](?: [01])?",
    "epl": r"eplv[12](?: 0)?",
    "eupl": r"euplv1(?: [012])?",
    "cddl": r"cddlv1(?: [01])?",
    "apache": r"apachev2(?: 0)?",
}

# sentences from the licenses' own texts and notices of ownership
PASSAGES = [
    ("mit", 9, 1.0, "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", 9, 1.0, "binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", 9, 1.0, "without fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"),
    ("zlib", 9, 1.0, "implied warranty", r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("gpl", 9, 1.0, "free software", r"this program is free software you can redistribute it and or modify it"),
    ("unlicense", 9, 1.0, "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", 5, 0.8, "public domain", r"(?:dedicated to|released into|placed in|in) the public domain"),
    ("proprietary", 5, 0.8, "rights reserved", r"all rights reserved"),
    ("proprietary", 6, 0.9, "proprietary and", r"proprietary and confidential"),
    ("proprietary", 6, 0.9, "may not be", r"may not be (?:reproduced|copied|distributed) without(?: \w+){0,4} permission"),
]

# no statement of a license matches a text without one of these
STATEMENT_KEYWORDS = (b"licen", b" under ", b"subject to", b"covered by", b"spdx", b" only ", b" later ")


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    weight: float
    keywords: tuple[bytes, ...]
    pattern: re.Pattern


@lru_cache(maxsize=1)
def signature_rules() -> tuple[tuple[Rule, ...], tuple[Rule, ...]]:
    """The license names in each form of statement, and the passages and notices."""
    whole = lambda pattern: re.compile(rb"(?<= )" + pattern.encode() + rb"(?= )")
    statements = []
    for label, (keywords, name, versions, tag) in LICENSES.items():
        for priority, weight, form in STATEMENTS:
            if not versions:
                form = form.replace("(?: (?:{version}))?", "")
                if "{version}" in form:
                    continue
            pattern = whole(form.format(name=name, version=versions, tag=tag))
            statements.append(Rule(label, priority, weight, tuple(k.encode() for k in keywords.split("|")), pattern))
    for label, name in SHORT_NAMES.items():
        for priority, weight, form in SHORT_STATEMENTS:
            statements.append(Rule(label, priority, weight, SHORT_KEYWORDS[label], whole(form.format(name=name))))
    passages = [Rule(label, priority, weight, (keyword.encode(),), whole(p)) for label, priority, weight, keyword, p in PASSAGES]
    for label, name in JOINED_VERSIONS.items():
        passages.append(Rule(label, 3, 0.7, (f" {label}".encode(),), whole(name)))
    for label, notices in NOTICES.items():
        for notice in filter(str.strip, notices.split("\n")):
            words = b" ".join(notice.encode().translate(WORD_BYTES).split())
            passages.append(Rule(label, 9, 1.0, (words,), whole(words.decode())))
    return tuple(statements), tuple(passages)


def detections(text: bytes) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of the detections that stand in a normalized text, in order of their start."""
    statements, passages = signature_rules()
    rules = passages + statements if any(k in text for k in STATEMENT_KEYWORDS) else passages
    found = [(m.start(), m.end(), rule) for rule in rules if any(k in text for k in rule.keywords) for m in rule.pattern.finditer(text)]
    # by start, longest first; then only an earlier one can hold a later one of the same priority
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority))
    kept = []
    reach: dict[int, int] = {}  # priority -> where its detections so far end at the latest
    for start, end, rule in found:
        if not any(priority >= rule.priority and end <= last for priority, last in reach.items()):
            kept.append((start, end, rule))
        reach[rule.priority] = max(end, reach.get(rule.priority, 0))
    return kept


def scan(text: bytes) -> dict:
    """Word count, places of the base phrases, labels and score of one text."""
    words = text.translate(WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    words_before = lambda places: np.searchsorted(spaces, np.array(places, np.int64)).tolist()
    places, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        at = line.find(f" {phrase} ".encode())
        while at >= 0:
            places.append(at)
            base.add(label)
            at = line.find(f" {phrase} ".encode(), at + 1)
    found = detections(line)
    rules = [rule for _, _, rule in found]
    return {
        "n_words": len(words),
        "places": words_before(sorted(places)),
        "base_labels": sorted(base),
        "labels": sorted(base | {rule.label for rule in rules}),
        "score": max([1.0 * bool(base), *(rule.weight for rule in rules)]),
        "spans": [(a - 1, b, rule.label) for a, b, rule in zip(words_before([a for a, _, _ in found]), words_before([b for _, b, _ in found]), rules)],
    }


SCANNED = (
    "id long, n_words long, places array<long>, base_labels array<string>, labels array<string>, score double, "
    "spans array<struct<first_word:long,end_word:long,label:string>>"
)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_words, places, base_labels, labels, score, spans).

    ``places`` are the words (from 0) at which a base phrase starts; ``spans`` are the detections
    that no other suppressed; ``score`` is the weight of the strongest evidence, 0 if there is none.

    * null and empty texts have no words and no labels;
    * null ids and repeated rows are kept as they are.

    Other columns of ``docs`` are neither read nor returned.
    """
    schema = pa.schema([
        ("id", pa.int64()), ("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("base_labels", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())), ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string())]))),
    ])

    def rows(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            found = [scan(data[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            for f in found:
                f["spans"] = [dict(zip(("first_word", "end_word", "label"), s)) for s in f["spans"]]
            columns = [pa.array([f[k.name] for f in found], k.type) for k in list(schema)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=schema)

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(rows, SCANNED)
        .withColumnRenamed("id", id_col)
    )

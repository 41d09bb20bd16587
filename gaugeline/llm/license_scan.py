"""Find licence notices with ordered signature rules.

A text becomes lower-case words joined by single spaces, so that one regular
expression covers every way of punctuating and wrapping a notice.  A keyword
automaton reads each text once and names the few rules worth trying.  Where
detections overlap, one that lies inside another of equal or higher priority
is dropped: "gnu lesser general public license version 3" is not also a GPL
notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-case letters, digits and everything beyond ASCII make words; A-Z is lower-cased first.
WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence families: label | keywords, one of which any notice by name holds | the licence's names | its short identifiers.
#: Names and identifiers are regular expressions over normalised words.
FAMILIES = """
gpl-1.0 | general public, gpl | {gnu}(?:general public licen[sc]e|gpl) {version}1(?: 0)?{later}|gplv1(?: 0)?{later}|version 1(?: 0)? of the {gnu}(?:general public licen[sc]e|gpl) | gpl ?v?1(?: 0)?(?: only| or later)?
gpl-2.0 | general public, gpl | {gnu}(?:general public licen[sc]e|gpl) {version}2(?: 0)?{later}|gplv2(?: 0)?{later}|version 2(?: 0)? of the {gnu}(?:general public licen[sc]e|gpl) | gpl ?v?2(?: 0)?(?: only| or later)?
gpl-3.0 | general public, gpl | {gnu}(?:general public licen[sc]e|gpl) {version}3(?: 0)?{later}|gplv3(?: 0)?{later}|version 3(?: 0)? of the {gnu}(?:general public licen[sc]e|gpl) | gpl ?v?3(?: 0)?(?: only| or later)?
lgpl-2.0 | general public, gpl | {gnu}(?:(?:library|lesser) general public licen[sc]e|lgpl) {version}2(?: 0)?{later}|lgplv2(?: 0)?{later}|version 2(?: 0)? of the {gnu}(?:(?:library|lesser) general public licen[sc]e|lgpl) | lgpl ?v?2(?: 0)?(?: only| or later)?
lgpl-2.1 | general public, gpl | {gnu}(?:(?:library|lesser) general public licen[sc]e|lgpl) {version}2 1{later}|lgplv2 1{later}|version 2 1 of the {gnu}(?:(?:library|lesser) general public licen[sc]e|lgpl) | lgpl ?v?2 1(?: only| or later)?
lgpl-3.0 | general public, gpl | {gnu}(?:(?:library|lesser) general public licen[sc]e|lgpl) {version}3(?: 0)?{later}|lgplv3(?: 0)?{later}|version 3(?: 0)? of the {gnu}(?:(?:library|lesser) general public licen[sc]e|lgpl) | lgpl ?v?3(?: 0)?(?: only| or later)?
agpl-3.0 | general public, gpl | {gnu}(?:affero general public licen[sc]e|agpl) {version}3(?: 0)?{later}|agplv3(?: 0)?{later}|version 3(?: 0)? of the {gnu}(?:affero general public licen[sc]e|agpl) | agpl ?v?3(?: 0)?(?: only| or later)?
gpl | general public, gpl | gnu (?:general public licen[sc]e|gpl)|gpl licen[sc]ed? | gpl
lgpl | general public, gpl | gnu (?:(?:library|lesser) general public licen[sc]e|lgpl)|lgpl licen[sc]ed? | lgpl
agpl | general public, gpl | gnu (?:affero general public licen[sc]e|agpl)|agpl licen[sc]ed? | agpl
gfdl | free documentation | gnu free documentation licen[sc]e(?: version 1 [123])? | gfdl 1 [123](?: only| or later)?
apache-1.1 | apache | apache (?:software )?licen[sc]e (?:version |v )?1 1 | apache 1 1
apache-2.0 | apache, asl | apache (?:software )?licen[sc]e {version}2(?: 0)?|apache {version}2(?: 0)? licen[sc]e|asl 2 0 | apache ?v?2(?: 0)?
mit | mit licen, expat licen, x11 licen | (?:the )?(?:mit|expat|mit x11|x11) licen[sc]ed? | mit|expat
mit-0 | no attribution, mit 0 | mit no attribution(?: licen[sc]e)?|mit 0 licen[sc]e | mit 0
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|(?:2|two) clause bsd|freebsd)(?: simplified)? licen[sc]e | bsd 2(?: clause)?|(?:2|two) clause bsd
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|(?:3|three) clause bsd)(?: new)?(?: or revised)? licen[sc]e | bsd 3(?: clause)?|(?:3|three) clause bsd
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|(?:4|four) clause bsd) licen[sc]e | bsd 4(?: clause)?|(?:4|four) clause bsd
bsd | bsd | bsd(?: style| type)? licen[sc]ed? | bsd
0bsd | bsd | (?:zero clause bsd|bsd zero clause|0bsd) licen[sc]e | 0bsd
isc | isc licen | isc licen[sc]e | isc
mpl-1.1 | mozilla, mpl | mozilla public licen[sc]e {version}1 1|mpl ?v?1 1 | mpl 1 1
mpl-2.0 | mozilla, mpl | mozilla public licen[sc]e {version}2(?: 0)?|mpl ?v?2(?: 0)? | mpl ?v?2(?: 0)?
mpl | mozilla | mozilla public licen[sc]e | mpl
epl-1.0 | eclipse | eclipse public licen[sc]e (?:version |v )?1(?: 0)? | epl 1 0
epl-2.0 | eclipse | eclipse public licen[sc]e (?:version |v )?2(?: 0)? | epl 2 0
cddl-1.0 | common development | common development and distribution licen[sc]e(?: (?:version |v )?1 0)? | cddl 1 0
cpl-1.0 | common public | common public licen[sc]e(?: (?:version |v )?1 0)? | cpl 1 0
eupl-1.2 | european union | european union public licen[sc]e(?: (?:version |v )?1 [12])? | eupl 1 [12]
artistic-2.0 | artistic | artistic licen[sc]e(?: (?:version |v )?[12] 0)? | artistic [12] 0
bsl-1.0 | boost | boost software licen[sc]e(?: (?:version |v )?1 0)? | bsl 1 0
zlib | zlib | zlib(?: libpng)? licen[sc]e | zlib
unlicense | unlicense | (?:the )?unlicense | unlicense
wtfpl | want to public, wtfpl | do what the (?:fuck|f k) you want to public licen[sc]e|wtfpl | wtfpl
cc0-1.0 | cc0, creative commons zero | (?:cc0|creative commons zero)(?: 1 0)?(?: universal)? | cc0(?: 1 0)?
cc-by-2.0 | cc by | cc by 2 [05] | cc by 2 [05]
cc-by-3.0 | cc by | cc by 3 0 | cc by 3 0
cc-by-4.0 | cc by | cc by 4 0 | cc by 4 0
cc-by-sa | cc by | cc by sa(?: [1234] [05])? | cc by sa [1234] [05]
cc-by-nc | cc by | cc by nc(?: [1234] [05])? | cc by nc [1234] [05]
cc-by-nd | cc by | cc by nd(?: [1234] [05])? | cc by nd [1234] [05]
cc-by-nc-sa | cc by | cc by nc sa(?: [1234] [05])? | cc by nc sa [1234] [05]
cc-by-nc-nd | cc by | cc by nc nd(?: [1234] [05])? | cc by nc nd [1234] [05]
cc-by | creative commons | creative commons attribution(?: [1234] [05])?(?: international| unported| generic)?(?: public)?(?: licen[sc]e)? | cc by
cc-by-sa | creative commons | creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)? | cc by sa
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)? | cc by nc
odbl-1.0 | open database | open (?:data commons open )?database licen[sc]e(?: (?:version |v )?1 0)? | odbl 1 0
pddl-1.0 | public domain dedication | (?:open data commons )?public domain dedication and licen[sc]e(?: (?:version |v )?1 0)? | pddl 1 0
ofl-1.1 | open font | sil open font licen[sc]e(?: (?:version |v )?1 [01])? | ofl 1 [01]
psf-2.0 | python software | python software foundation licen[sc]e(?: (?:version |v )?2)? | psf 2 0
php-3.01 | php licen | php licen[sc]e(?: (?:version |v )?3 0?1)? | php 3 01
postgresql | postgresql licen | postgresql licen[sc]e | postgresql
openssl | openssl licen | openssl licen[sc]e | openssl
w3c | w3c | w3c software(?: notice)?(?: and)? licen[sc]e | w3c
ms-pl | microsoft public | microsoft public licen[sc]e | ms pl
ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e | ms rl
osl-3.0 | open software licen | open software licen[sc]e(?: (?:version |v )?3 0)? | osl 3 0
afl-3.0 | academic free | academic free licen[sc]e(?: (?:version |v )?3 0)? | afl 3 0
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[sc]e | ncsa
upl-1.0 | universal permissive | universal permissive licen[sc]e(?: (?:version |v )?1 0)? | upl 1 0
busl-1.1 | business source | business source licen[sc]e(?: (?:version |v )?1 1)? | busl 1 1
sspl-1.0 | server side | server side public licen[sc]e(?: (?:version |v )?1)? | sspl 1 0
llama | llama | (?:meta )?llama [234](?: [123])? community licen[sc]e(?: agreement)? | llama [234](?: [123])?
openrail | openrail, open rail | (?:creativeml |bigscience )?open ?rail(?: ?m)?(?: licen[sc]e)? | openrail
"""

#: Parts that many names share.
PARTS = {
    "{gnu}": "(?:gnu )?",
    "{version}": "(?:as published by the free software foundation(?: inc)? )?(?:either )?(?:version |v ?)?",
    "{later}": "(?: of the licen[sc]e)?(?: only)?(?: or(?: at your option)? (?:any )?later(?: version)?)?",
}

#: Ways to give notice of a licence, strongest first: priority | score | keywords or "-" for the family's | expression.
NOTICES = """
4 | 1.0 | spdx | spdx licen[sc]e identifier {short}
3 | 0.9 | - | (?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?{name}
2 | 0.8 | - | under (?:the )?terms (?:and conditions )?of (?:the )?{name}
1 | 0.7 | - | {name}
1 | 0.6 | licensed under, licenced under, released under, distributed under, available under, published under | (?:licen[sc]ed|released|distributed|available|published) under (?:the )?{short}
1 | 0.6 | license, licence | licen[sc]e {short}(?! licen[sc]e)
"""

#: Wordings of the licences themselves, which often don't name them: label | keywords | expression.
#: {bsd} opens every BSD-like text; {gap} skips the words up to the clause that tells them apart.
TEXTS = """
mit | obtaining a copy of this software | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal in the software without restriction
mit-0 | obtaining a copy of this software | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal in the software without restriction{gap} furnished to do so the software is provided
ncsa | obtaining a copy of this software | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal with the software without restriction
bsl-1.0 | person or organization obtaining | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
ofl-1.1 | copy of the font software | permission is hereby granted free of charge to any person obtaining a copy of the font software
isc | for any purpose with or without fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | for any purpose with or without fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
postgresql | without a written agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd-2-clause | use in source and binary forms | {bsd}
bsd-3-clause | use in source and binary forms | {bsd}{gap} (?:neither the names? of|the names? of) {gap_name}(?:may|must) (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause | use in source and binary forms | {bsd}{gap} all advertising materials mentioning features or use of this software must display{gap} (?:neither the names? of|the names? of) {gap_name}(?:may|must) (?:not )?be used to endorse or promote products derived from this software
apache-1.1 | use in source and binary forms | {bsd}{gap} the names apache and apache software foundation must not be used to endorse or promote products derived from this software
zlib | alter it and redistribute it freely | permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
wtfpl | you just do what | you just do what the (?:fuck|f k) you want to
mpl-2.0 | source code form is subject | this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0
"""
TEXT_PARTS = {
    "{bsd}": "redistribution and use in source and binary forms with or without modifications? are permitted",
    "{gap_name}": r"(?:[^ ]+ ){1,40}?",
    "{gap}": r"(?: (?!redistribution and use |all advertising |permission is hereby )[^ ]+){0,200}?",
}


@dataclass(frozen=True)
class Rule:
    """A signature: tried where any of ``keywords`` occurs; higher ``priority`` wins overlaps."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    score: float


def table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in text.strip().splitlines()]


def filled(pattern: str, parts: dict[str, str]) -> str:
    for name, part in parts.items():
        pattern = pattern.replace(name, part)
    return pattern


def signature_rules() -> list[Rule]:
    """The licences' own wordings, every family in every kind of notice, and the bare phrases last."""
    several = lambda keywords: tuple(keywords.split(", "))
    texts = [Rule(label, several(keywords), filled(pattern, TEXT_PARTS), 5, 1.0) for label, keywords, pattern in table(TEXTS)]
    notices = [
        Rule(
            label, several(family if keywords == "-" else keywords),
            filled(pattern, {"{name}": f"(?:{filled(name, PARTS)})", "{short}": f"(?:{short})"}), int(priority), float(score),
        )
        for priority, score, keywords, pattern in table(NOTICES)
        for label, family, name, short in table(FAMILIES)
    ]
    return texts + notices + [Rule(label, (phrase,), phrase, 0, 0.5) for phrase, label in PHRASES.items()]


@dataclass(frozen=True)
class Detection:
    label: str
    first_word: int
    words: int
    priority: int
    score: float


def uncontained(found: list[Detection]) -> list[Detection]:
    """Detections that don't lie inside another of equal or higher priority, in text order.

    Of two that cover the same words the higher priority stays, then the
    first label in the alphabet.
    """
    kept: list[Detection] = []
    reached: dict[int, int] = {}  # by priority, the last word that detections so far cover
    for one in sorted(found, key=lambda d: (d.first_word, -d.words, -d.priority, d.label)):
        stop = one.first_word + one.words
        if not any(end >= stop for priority, end in reached.items() if priority >= one.priority):
            kept.append(one)
            reached[one.priority] = max(stop, reached.get(one.priority, 0))
    return kept


def word_positions(spaced: str, starts: Iterable[int]) -> Iterator[int]:
    """Number of the word that begins at each of the rising character positions."""
    word = at = 0
    for start in starts:
        word += spaced.count(" ", at, start)
        at = start
        yield word - 1


class Scanner:
    """Rules compiled for use on many texts."""

    def __init__(self, rules: Sequence[Rule]):
        import ahocorasick

        self.rules = [(rule, re.compile(f"(?<= )(?:{rule.pattern})(?= )")) for rule in rules]
        self.by_keyword: dict[str, list[int]] = {}
        for number, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.by_keyword.setdefault(keyword, []).append(number)
        self.keywords = ahocorasick.Automaton()
        for keyword in self.by_keyword:
            self.keywords.add_word(keyword, keyword)
        self.keywords.make_automaton()

    def scan(self, spaced: str) -> list[Detection]:
        """Detections in words that have one space before, between and after them."""
        found = []
        for number in {n for k in {k for _, k in self.keywords.iter(spaced)} for n in self.by_keyword[k]}:
            rule, pattern = self.rules[number]
            matches = list(pattern.finditer(spaced))
            for m, first in zip(matches, word_positions(spaced, (m.start() for m in matches))):
                found.append(Detection(rule.label, first, m[0].count(" ") + 1, rule.priority, rule.score))
        return uncontained(found)


def phrase_starts(spaced: str, phrase: str) -> Iterator[int]:
    """Character positions at which the phrase's words stand together."""
    at = spaced.find(f" {phrase} ")
    while at >= 0:
        yield at + 1
        at = spaced.find(f" {phrase} ", at + 1)


@lru_cache(maxsize=1)
def default_scanner() -> Scanner:
    return Scanner(signature_rules())


RESULT = (
    "struct<n_words: bigint, phrases: array<struct<label: string, first_word: bigint>>, "
    "detections: array<struct<label: string, first_word: bigint, words: bigint, priority: int, score: double>>>"
)
ARROW_RESULT = pa.struct({
    "n_words": pa.int64(),
    "phrases": pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64()})),
    "detections": pa.list_(pa.struct({
        "label": pa.string(), "first_word": pa.int64(), "words": pa.int64(), "priority": pa.int32(), "score": pa.float64()
    })),
})


def scan_text(text: str | None) -> dict:
    words = (text or "").encode().translate(WORD_BYTES).split()
    spaced = f" {b' '.join(words).decode()} "
    phrases = [
        {"label": label, "first_word": word}
        for phrase, label in PHRASES.items()
        for word in word_positions(spaced, phrase_starts(spaced, phrase))
    ]
    found = [vars(d) for d in default_scanner().scan(spaced)]
    return {"n_words": len(words), "phrases": phrases, "detections": found}


def scan_texts(texts: pa.Array) -> pa.Array:
    return pa.array([scan_text(t.as_py()) for t in texts], ARROW_RESULT)


def scan_documents(docs: DataFrame, *, text_col: str = "text", result_col: str = "licences") -> DataFrame:
    """The table with each text's number of words, plain phrases and detections by rule.

    They come as one struct column.  Missing and empty texts have no words
    and no detections.
    """
    return docs.withColumn(result_col, F.arrow_udf(scan_texts, RESULT)(F.col(text_col)))

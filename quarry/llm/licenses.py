"""Licence scan: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton finds every phrase and tag in a single pass over a
text's words. What follows an ``SPDX-License-Identifier:`` tag is an expression
of licences with ``and``, ``or`` and ``with``; a shunting-yard parser evaluates
it to the licences named and to whether its terms allow reuse.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.arrow import map_texts, utf8
from quarry.llm.words import plain_words

#: Phrases whose places are counted.
COUNTED = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: More notice phrases; they only add labels.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
}
TAG = "spdx license identifier"
_TAGGED = re.compile(rb"(?i)spdx-license-identifier\s*:[ \t]*([^\r\n]*)")
_TOKENS = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")

#: Licence families by the start of their identifier; longer ones first.
FAMILIES = ("agpl", "lgpl", "gpl", "apache", "mit", "bsd", "isc", "mpl", "epl", "cc-by-nc", "cc-by-nd", "cc-by-sa", "cc-by", "cc0", "unlicense")
PERMISSIVE = frozenset({"apache", "mit", "bsd", "isc", "cc-by", "cc0", "unlicense"})
_BINDS = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """``Apache-2.0`` -> ``apache``; an unknown identifier in lower case."""
    name = identifier.lower()
    return next((x for x in FAMILIES if re.match(rf"{x}(?![a-z0-9])", name)), name)


def evaluate(expression: str) -> tuple[frozenset[str], bool] | None:
    """Licences that an expression names, and whether some choice that it offers
    is permissive throughout. None if it isn't a well-formed expression; text
    after a complete expression, such as the end of a comment, is ignored.

    >>> evaluate("MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)")
    (frozenset({'mit', 'gpl'}), True)
    """
    values: list[tuple[frozenset[str], bool]] = []
    operators: list[str] = []

    def apply() -> None:
        (right, free), (left, also) = values.pop(), values.pop()
        values.append({"with": (left, also), "and": (left | right, also and free), "or": (left | right, also or free)}[operators.pop()])

    wants_value = True
    for token in _TOKENS.findall(expression):
        word = token.lower()
        if wants_value:
            if token == "(":
                operators.append(token)
            elif token == ")" or word in _BINDS:
                return None
            else:
                name = family(token)
                values.append((frozenset({name}), name in PERMISSIVE))
                wants_value = False
        elif token == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                return None
            operators.pop()
        elif word in _BINDS:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[word]:
                apply()
            operators.append(word)
            wants_value = True
        else:
            break
    if wants_value or "(" in operators:
        return None
    while operators:
        apply()
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **COUNTED, TAG: None}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in COUNTED))
    found.make_automaton()
    return found


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score, permissive."""
    words = plain_words(text)
    joined = f" {b' '.join(words).decode()} "
    base, labels, verdicts = set(), set(), []
    n_base, first, last, tagged = 0, len(joined), -1, False
    for end, (length, label, counted) in automaton.iter(joined):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        if counted:
            base.add(label)
            n_base, first, last = n_base + 1, min(first, end - length), max(last, end - length)
    for match in _TAGGED.finditer(text) if tagged else ():
        if value := evaluate(match[1].decode(errors="replace")):
            labels |= value[0]
            verdicts.append(value[1])
    score = 1.0 if verdicts else 1 - 0.4 ** len(labels)
    permissive = all(verdicts) if verdicts else labels <= PERMISSIVE if labels else None
    first, last = (joined.count(" ", 0, x) if n_base else None for x in (first, last))
    return len(words), n_base, first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, permissive


def license_scan(docs: DataFrame) -> DataFrame:
    """Licences that each document names.

    n_base counts the places of the ``COUNTED`` phrases, first_word and last_word
    are the least and largest word they start at (null without any). labels adds
    the other notices and the tagged expressions. score is the certainty that
    the text states its licence: 1 with a well-formed tag, else more with each
    licence noticed, 0 without any. permissive tells whether the stated terms
    allow free reuse (null if none are stated). Null texts are empty; repeated
    rows are scanned each by itself; columns but doc_id and text are ignored.
    """
    automaton = _automaton()

    def run(batch: pa.RecordBatch) -> dict:
        return dict(enumerate([batch.column("doc_id"), *map(list, zip(*(scan(x, automaton) for x in utf8(batch)), strict=True))]))

    return map_texts(
        docs.select("doc_id", "text"),
        run,
        """doc_id long, n_words long, n_base long, first_word long, last_word long,
        base_labels string, labels string, score double, permissive boolean""",
    )

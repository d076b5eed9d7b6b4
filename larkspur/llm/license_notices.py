"""Licence notices and licence expressions in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
single walk over a text's words.  What follows an identifier tag is a licence
expression (``MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause)``),
which a shunting-yard pass turns into the licences it names and how freely it
lets the text be reused.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from larkspur.llm.hashed_words import NOT_ALPHANUMERIC
from larkspur.llm.texts import map_texts

#: Phrases whose places are counted, and the label of each.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Further notices: they add labels, but no places.
NOTICES = {
    "apache license": "apache-2.0",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "public domain": "public-domain",
}

#: The words of the tag that a licence expression follows.
IDENTIFIER_TAG = "spdx license identifier"

#: How freely each licence lets a text be reused; others count as ``UNKNOWN``.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0,
    "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "apache-2.0": 0.9, "cc-by": 0.9,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5,
    "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.5

_TO_WORDS = bytes(32 if NOT_ALPHANUMERIC[b] else b + 32 * (0x41 <= b <= 0x5A) for b in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_PART = re.compile(r"[()]|[A-Za-z0-9.+:-]+", re.ASCII)
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    """Freedom of a licence name, by the longest known name that starts it."""
    parts = label.split("-")
    for n in range(len(parts), 0, -1):
        if (value := FREEDOM.get("-".join(parts[:n]))) is not None:
            return value
    return UNKNOWN


def evaluate(expression: str) -> tuple[frozenset[str], float] | None:
    """Licences named by an expression and its freedom; None if it has none at its start.

    ``OR`` lets the reader choose (the freer side counts), ``AND`` binds to both
    (the stricter side counts), ``WITH`` names an exception, which goes half-way
    to full freedom.  ``WITH`` binds closest, then ``AND``.  Reading stops where
    the text no longer continues the expression; open brackets are closed there.
    """
    values: list[tuple[frozenset[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        (right, free_right), (left, free_left) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, (1 + free_left) / 2))
        else:
            values.append((left | right, (max if operator == "or" else min)(free_left, free_right)))

    wants_name, depth = True, 0
    for part in _PART.findall(expression):
        name = part.lower()
        if wants_name and name == "(":
            operators.append(name)
            depth += 1
        elif wants_name and name not in _BINDS and name != ")":
            values.append((frozenset([name]), freedom(name)))
            wants_name = False
        elif not wants_name and name == ")" and depth:
            while operators[-1] != "(":
                apply()
            operators.pop()
            depth -= 1
        elif not wants_name and name in _BINDS:
            while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= _BINDS[name]:
                apply()
            operators.append(name)
            wants_name = True
        else:
            break
    if wants_name:  # an operator or bracket without a name after it
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return values[0] if values else None


@lru_cache(maxsize=4)
def _automaton(counted: tuple[tuple[str, str], ...], others: tuple[tuple[str, str], ...]):
    import ahocorasick

    found: dict[str, tuple[int, str | None, str | None]] = {}
    for phrase, label in others:
        found[phrase] = (len(phrase.split()), None, label)
    for phrase, label in counted:
        found[phrase] = (len(phrase.split()), label, found.get(phrase, (0, None, None))[2])
    machine = ahocorasick.Automaton()
    for phrase, value in found.items():
        machine.add_word(f" {phrase} ", value)
    machine.make_automaton()
    return machine


def find_licenses(docs: DataFrame, *, text: str = "text", keep: Sequence[str] = ("doc_id",),
                  phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Licence phrases, labels and freedom of every text.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z
    lower-cased.  Returns the ``keep`` columns with ``n_words``; ``n_base``, the
    places where a phrase of ``phrases`` stands (overlapping ones too), and the
    numbers of their smallest and largest first word (null without any);
    ``base_labels`` of those phrases; ``labels`` of phrases, notices and licence
    expressions; and ``score``, the freedom of the strictest of them (``UNKNOWN``
    without any).  Labels are distinct, sorted and comma-joined.  A null text is
    an empty one: no words, no labels.
    """
    counted = tuple(phrases.items())
    others = (*notices.items(), (IDENTIFIER_TAG, ""))

    def scan(texts: pa.Array) -> list[list]:
        machine = _automaton(counted, others)
        rows = []
        for value in texts.to_pylist():
            words = (value or "").encode("utf-8", "replace").translate(_TO_WORDS).split()
            run = f" {b' '.join(words).decode('latin-1')} "
            places, base, noted, named, scores = [], set(), set(), set(), []
            at = before = 0
            for end, (length, own, other) in machine.iter(run):
                before += run.count(" ", at, end)
                at = end
                if own is not None:
                    places.append(before - length)
                    base.add(own)
                if other is not None:
                    noted.add(other)
            if "" in noted:
                noted.remove("")
                for read in filter(None, map(evaluate, _EXPRESSION.findall(value))):
                    named |= read[0]
                    scores.append(read[1])
            scores += [freedom(label) for label in base | noted]
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | noted | named)), min(scores, default=UNKNOWN)))
        return [list(c) for c in zip(*rows)]

    return map_texts(docs, text, keep, "n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double", scan)

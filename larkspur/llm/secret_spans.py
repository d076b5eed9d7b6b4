"""Credentials in texts: by their form, and by how random they look.

Three patterns find named values, access keys and long hexadecimal strings.
Beyond them, any long run of letters and digits may be a secret, if it looks drawn
at random.  Each run is tested against what identifiers and words look like in
its encoding: how evenly it uses the alphabet (chi-squared), how often the kind of
character changes (runs), and how far neighbouring characters are correlated.
The three are combined, and a false-discovery bound that expects more of short
runs than of long ones decides which runs of a text count.  Runs with and without
digits are decided apart, so that many long words do not hide a key.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from larkspur.llm.texts import map_texts

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_NAMES = ("passw", "secret", "token", "api")  # one of them is in every named value
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_DIGIT = re.compile(r"[0-9]")
_SEPARATOR = re.compile(r"[+/_-]")

#: Alphabets from narrow to wide.  For each: how far ordinary text in it is from
#: even use (a times the chance that two characters agree, less 1), and how often
#: the kind of character changes there.
_ENCODINGS = (
    (frozenset(string.digits + "abcdef"), 16, 0.6, 0.12),
    (frozenset(string.digits + "ABCDEF"), 16, 0.6, 0.12),
    (frozenset(string.ascii_uppercase + "234567"), 32, 1.1, 0.12),
    (frozenset(string.ascii_letters + string.digits), 62, 3.1, 0.35),
)
_KIND = {c: 0 for c in string.digits} | {c: 1 for c in string.ascii_lowercase} | {c: 2 for c in string.ascii_uppercase}


def _below(z: float) -> float:
    return max(0.5 * math.erfc(-z / math.sqrt(2)), 1e-300)


def text_likeness(run: str) -> float:
    """Chance that ordinary text of this length looks as random as ``run``.

    Words and identifiers are near 1; random strings are near 0, the more so the
    longer they are.  Ruled lines, with at most one character between separators, are 1.
    """
    run = _SEPARATOR.sub("", run)  # joined words and dates are no more random than their parts
    n = len(run)
    if n < 2:
        return 1.0
    used = set(run)
    _, size, unevenness, changes = next((e for e in _ENCODINGS if used <= e[0]), _ENCODINGS[-1])
    expected = n / size
    chi = sum(c * c for c in Counter(run).values()) / expected - n
    even = _below((chi - (size - 1) - n * unevenness) / math.sqrt(2 * (size - 1) + 4 * n * unevenness))
    kinds = [_KIND.get(c, 3) for c in run]
    changed = sum(a != b for a, b in zip(kinds, kinds[1:]))
    runs = _below((changes * (n - 1) - changed) / math.sqrt(changes * (1 - changes) * (n - 1)))
    codes = [ord(c) for c in run]
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / spread if spread else 1.0
    correlated = _below((abs(serial) - 0.5) * math.sqrt(n))
    half = -(math.log(even) + math.log(runs) + math.log(correlated))
    return math.exp(-half) * (1 + half + half * half / 2)  # Fisher's sum of three tests


def random_runs(runs: Sequence[str], false_share: float) -> list[bool]:
    """Which runs of one text look random, with at most ``false_share`` of them by chance.

    Benjamini-Hochberg over chances weighted by length, so that short runs need
    stronger evidence than long ones.
    """
    mean = sum(map(len, runs)) / max(len(runs), 1)
    chances = [text_likeness(r) * mean / len(r) for r in runs]
    passed = [p for k, p in enumerate(sorted(chances), 1) if p <= false_share * k / len(runs)]
    return [p <= passed[-1] for p in chances] if passed else [False] * len(runs)


def secret_spans(text: str, false_share: float) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every secret in ``text``, in order."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found.sort()
    starts = [start for start, _, _ in found]
    reach = list(accumulate((end for _, _, end in found), max))  # how far the spans up to each one go
    with_digit, without = [], []
    for m in _RUN.finditer(text):
        (with_digit if _DIGIT.search(m[0]) else without).append(m)
    for runs in (with_digit, without):
        for m, looks_random in zip(runs, random_runs([m[0] for m in runs], false_share)):
            before = bisect_left(starts, m.end())
            if looks_random and not (before and reach[before - 1] > m.start()):
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, *, text: str = "text", keep: Sequence[str] = ("doc_id",),
                 false_share: float = 0.001) -> DataFrame:
    """Spans of secrets in every text, in code points with the end exclusive.

    Returns the ``keep`` columns with ``n_assign``, ``n_access`` and ``n_hex``
    (spans of each pattern: named values of 6 or more characters, access keys of
    20 or more, hexadecimal strings of 24 or more), ``spans`` as
    ``kind:start:end`` joined by commas in order of start and then kind, and
    ``base_sha256``, the SHA-256 of the spans of the three patterns joined alike.
    A run that only looks random is listed as ``random`` where no pattern matched.
    A null text is an empty one; without secrets ``spans`` is empty.
    """

    def joined(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def scan(texts: pa.Array) -> list[list]:
        rows = []
        for value in texts.to_pylist():
            spans = secret_spans(value or "", false_share)
            base = [s for s in spans if s[1] < 3]
            rows.append((*(sum(s[1] == kind for s in base) for kind in range(3)),
                         hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
        return [list(c) for c in zip(*rows)]

    return map_texts(docs, text, keep, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
                     scan)

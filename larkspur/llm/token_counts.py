"""Exact token counts of every prefix of a text, for byte-level BPE vocabularies.

The last token of a byte-pair encoding fixes where the encoding before it ends,
and two tokens may stand side by side exactly when encoding their joined text
gives the two back.  So the encodings of all prefixes of a word follow from left
to right: the last token of a prefix is the one vocabulary entry that ends there
and may follow the last token of the shorter prefix, and the count is one more
than that prefix's.  Each distinct word is worked out once per worker.

A text's table holds, for each character, by how much the count changes when the
prefix grows by it.  Its sums answer how many tokens any prefix has and how much
of the text fits a budget, without encoding anything again.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larkspur.llm.texts import map_texts

#: Words and token pairs whose results a worker remembers; it starts afresh beyond.
REMEMBERED = 1_000_000

#: How byte-level vocabularies cut text into words before any merge.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")
_SPLIT_ENDINGS = ("'re", "'ve", "'ll")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PrefixCounter(dict):
    """Prefix tables of texts; as a dict, the tables of the words seen so far."""

    def __init__(self, tokenizer_json: str) -> None:
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        settings = json.loads(tokenizer_json)
        pre = settings.get("pre_tokenizer") or {}
        special = settings.get("added_tokens") or []
        if (settings["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or settings.get("normalizer")
                or pre.get("add_prefix_space") or not pre.get("use_regex", True)
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
            raise ValueError("prefix counts need a byte-level BPE vocabulary without a normalizer")
        self._model = Tokenizer.from_str(tokenizer_json).model
        self._names = ["", *settings["model"]["vocab"]]
        self._vocabulary = {name: i for i, name in enumerate(self._names) if i}
        self._longest = max(map(len, self._names))
        self._letters = _byte_letters()
        self._words = regex.compile(WORD_PATTERN).findall
        self._gaps = regex.compile(r"\s{2,}(?=\S)").finditer
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._pairs: dict[int, bool] = {}

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether encoding the joined text of two tokens gives the two back."""
        got = [t.value for t in self._model.tokenize(before + token)]
        return got == ([before, token] if before else [token])

    def word_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of one word, from its first character to all of it."""
        data = word.encode("utf-8", "replace")
        letters = data.decode("latin-1").translate(self._letters)
        tokens, pairs = self._vocabulary, self._pairs
        last, counts = [0], [0]  # number of the last token of each prefix, and their count
        for end in range(1, len(letters) + 1):
            # The shortest candidates come first: most last tokens are short.
            for start in range(end - 1, max(0, end - self._longest) - 1, -1):
                token = tokens.get(letters[start:end])
                if token is None:
                    continue
                pair = last[start] << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._may_follow(self._names[last[start]], letters[start:end])
                if fits:
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError(f"no token of the vocabulary ends {word[:40]!r}")
        if len(data) > len(word):
            counts = [n for i, n in enumerate(counts) if i in (0, len(data)) or data[i] & 0xC0 != 0x80]
        if word in _SPLIT_ENDINGS:  # cut short, the ending is a quote and a letter
            counts[2] = 2
        return counts

    def __missing__(self, word: str) -> bytes:
        counts = self.word_counts(word)
        steps = bytes([after - before & 0xFF for before, after in zip(counts, counts[1:])])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self._pairs) >= REMEMBERED:
            self._pairs.clear()
        self[word] = steps
        return steps

    def _plain_steps(self, text: str) -> np.ndarray:
        steps = np.frombuffer(b"".join(map(self.__getitem__, self._words(text))), np.int8)
        # A run of white space before a word gives its last character to that word,
        # but a prefix that ends with the run keeps the run whole.
        for gap in self._gaps(text):
            if not steps.flags.writeable:
                steps = steps.copy()
            start, end = gap.span()
            whole = self.word_counts(gap[0])[-1] - int(steps[start:end].sum())
            steps[end - 1] += whole
            steps[end] -= whole
        return steps

    def steps(self, text: str) -> np.ndarray:
        """Change of the token count with each character of ``text``."""
        pieces = self._special.split(text) if self._special else [text]
        if len(pieces) == 1:
            return self._plain_steps(text)
        out = []
        for before, name in zip(pieces[::2], [*pieces[1::2], ""]):
            plain = self._plain_steps(before)
            out.append(plain)
            if name:  # a special string is plain text until its last character
                words = self._words(before)
                tail = words[-1] if words else ""
                cut = np.cumsum(self._plain_steps(tail + name), dtype=np.int64)[len(tail):]
                own = self.word_counts(tail)[-1]
                cut[-1] = own + 1
                out.append(np.diff(cut, prepend=own).astype(np.int8))
        return np.concatenate(out)


def tokens_in_prefix(steps: bytes, characters: int) -> int:
    """Tokens of the first ``characters`` characters, from a text's prefix table."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def longest_prefix(steps: bytes | np.ndarray, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int32)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


_counters: dict[int, PrefixCounter] = {}


def _counter(tokenizer_json: str) -> PrefixCounter:
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PrefixCounter(tokenizer_json)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int, *, text: str = "text",
                 keep: Sequence[str] = ("doc_id",), tables: bool = True) -> DataFrame:
    """Token counts of every text, and how much of it fits ``budget`` tokens.

    Returns the ``keep`` columns with ``n_tokens`` (no begin, end or padding
    tokens; special strings inside a text count as one token), ``fitting_chars``
    (characters of the longest prefix within the budget) and, with ``tables``,
    ``prefix_steps`` for ``tokens_in_prefix`` and ``longest_prefix``.  Null and
    empty texts have no tokens.  Every row gives one row; the driver reads the
    vocabulary once and sends it along, so executors need no file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def count(texts: pa.Array) -> list:
        counter = _counter(vocabulary)
        tokens, fitting, stored = [], [], []
        for value in texts.to_pylist():
            steps = counter.steps(value or "")
            total = int(steps.sum(dtype=np.int64))
            tokens.append(total)
            # A prefix of a text within the budget may exceed it, so only the whole text is safe.
            fitting.append(len(steps) if total <= budget else longest_prefix(steps.tobytes(), budget))
            if tables:
                stored.append(steps.tobytes())
        return [tokens, fitting, stored] if tables else [tokens, fitting]

    return map_texts(docs, text, keep, "n_tokens long, fitting_chars long" + ", prefix_steps binary" * tables, count)

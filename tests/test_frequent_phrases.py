"""Frequent phrases against counting every phrase of every line."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from larkspur.jobs import text
from larkspur.operators.phrases import frequent_phrases
from larkspur.sources.tables import read_table
from tests.conftest import data_dir


def counted(lines, least: int = 10, one_in: int = 10_000) -> set[tuple]:
    split = [(line or "").split() for line in lines]
    frequent, length, starts = {}, 2, [range(len(words)) for words in split]
    while any(starts):
        seen = Counter()
        for words, places in zip(split, starts):
            seen.update({tuple(words[i:i + length]) for i in places if i + length <= len(words)})
        level = {p: n for p, n in seen.items() if n >= least and n * one_in >= len(split)}
        frequent |= level
        starts = [[i for i in places if tuple(words[i:i + length]) in level] for words, places in zip(split, starts)]
        length += 1
    part = {(p, n) for longer, n in frequent.items() for p in (longer[1:], longer[:-1])}
    return {(" ".join(p), len(p), n) for p, n in frequent.items() if (p, n) not in part}


def test_made_up_lines(spark):
    pick = random.Random(9)
    lines = [pick.choice([" ", "  ", "\t"]).join(pick.choice("aaabcdé") for _ in range(pick.randrange(12))) for _ in range(150)]
    lines += ["all rights are reserved by the owner"] * 4 + ["x x x x x"] * 3 + [None, "", " ", "a"]
    df = spark.createDataFrame([(line,) for line in lines], "line string").repartition(5)
    got = [tuple(r) for r in frequent_phrases(df, "line", least=3, one_in=50).collect()]
    expected = counted(lines, 3, 50)
    assert len(got) == len(expected) > 100 and set(got) == expected
    assert ("all rights are reserved by the owner", 7, 4) in expected


def test_no_lines(spark):
    assert frequent_phrases(spark.createDataFrame([], "line string"), "line").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_lines(spark, scale):
    lines = [r.line for r in read_table(spark, data_dir(scale), "text_lines").select("line").collect()]
    got = text.frequent_phrases(spark, data_dir(scale))
    assert got.columns == ["phrase", "words", "line_count"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == counted(lines)

"""Titles one edit apart against comparing all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from larkspur.jobs import catalogue
from larkspur.plans.catalogue import similar_titles
from larkspur.sources.tables import read_table
from tests.conftest import data_dir


def distance(a: str, b: str) -> int | None:
    """0 for equal titles, 1 for titles of three characters or more that one edit turns into each other."""
    if a == b:
        return 0
    if min(len(a), len(b)) < 3 or abs(len(a) - len(b)) > 1:
        return None
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rests = {(a[start + 1:], b[start + 1:]), (a[start:], b[start + 1:]), (a[start + 1:], b[start:])}
    return 1 if any(x == y for x, y in rests) else None


def all_pairs(rows) -> set[tuple]:
    found: dict[tuple, int] = {}
    years: dict[int, set] = {}
    for film, title, year in rows:
        if title and year is not None:
            years.setdefault(year, set()).add((film, title))
    for films in years.values():
        for (i, a), (j, b) in combinations(sorted(films), 2):
            d = distance(a, b)
            if i != j and d is not None:
                found[i, j] = min(d, found.get((i, j), d))
    return {(*pair, d) for pair, d in found.items()}


def test_made_up_titles(spark):
    pick = random.Random(3)
    rows = [(pick.randrange(250), "".join(pick.choice("aab 情é🎬") for _ in range(pick.randrange(7))), pick.choice([1999, 2000]))
            for _ in range(400)]
    rows += [(900, None, 1999), (901, "abc", None), (902, "abc", 1999), (902, "abd", 1999), (903, "ab", 1999), *rows[:20]]
    got = similar_titles(spark.createDataFrame(rows, "film_id long, title string, year int")).collect()
    expected = all_pairs(rows)
    assert len(got) == len(expected) > 100 and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalogue(spark, scale):
    rows = read_table(spark, data_dir(scale), "films").select("film_id", "title", "year").collect()
    assert {tuple(r) for r in catalogue.similar_titles(spark, data_dir(scale)).collect()} == all_pairs(rows)

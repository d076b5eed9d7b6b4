"""Director scores against solving the whole system at once."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest

from larkspur.jobs import catalogue
from larkspur.plans.catalogue import director_rank
from larkspur.sources.tables import read_table
from tests.conftest import data_dir


def solved(rows) -> dict[str, float]:
    films: dict[int, set] = {}
    for film, directors in rows:
        films.setdefault(film, set()).update(d for d in (directors or "").split(" / ") if d)
    names = sorted({d for team in films.values() if len(team) > 1 for d in team})
    place = {d: i for i, d in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for team in films.values():
        for a, b in permutations(team, 2):
            links[place[a], place[b]] += 1
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * links / links.sum(0), np.full(len(names), 0.15))
    return dict(zip(names, scores))


def check(got, rows) -> None:
    expected, found = solved(rows), {r.director: r.score for r in got}
    assert len(got) == len(found) and found.keys() == expected.keys()
    assert all(abs(found[d] - score) <= 1e-6 * score for d, score in expected.items())


def test_made_up_teams(spark):
    pick = random.Random(5)
    # A few directors take part in most films, and one film has very many.
    names = [f"d{min(pick.randrange(120), pick.randrange(120))}" for _ in range(500)]
    rows = [(pick.randrange(150), " / ".join(pick.sample(names, pick.randrange(1, 5)))) for _ in range(200)]
    rows += [(900, " / ".join(f"d{i}" for i in range(100))), (901, None), (902, ""), (903, "alone"), (904, "a /  / a"),
             (905, "x / y"), (906, "e/f / E/F"), *rows[:10]]
    got = director_rank(spark.createDataFrame(rows, "film_id long, directors string")).collect()
    check(got, rows)
    scores = {r.director: r.score for r in got}
    assert scores["x"] == pytest.approx(1) and "alone" not in scores and "a" not in scores


def test_nobody_shares_a_film(spark):
    assert director_rank(spark.createDataFrame([(1, "a"), (2, None)], "film_id long, directors string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalogue(spark, scale):
    rows = read_table(spark, data_dir(scale), "films").select("film_id", "directors").collect()
    check(catalogue.director_rank(spark, data_dir(scale)).collect(), rows)

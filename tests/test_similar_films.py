"""Most similar films against a comparison of every film with every other."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from larkspur.operators.alike import most_alike
from larkspur.plans import catalogue as plan
from larkspur.sources.tables import read_table
from tests.conftest import data_dir


def feature_sets(rows) -> dict[int, set]:
    films = defaultdict(set)
    for row in rows:
        films[row.film_id] |= {("d", x) for x in (row.directors or "").split(" / ") if x}
        films[row.film_id] |= {("g", x) for x in (row.genres or "").split("/") if x}
        films[row.film_id] |= {("c", row.countries)} if row.countries else set()
    return films


def check(got: list, sets: dict[int, set], weight: dict, n: int) -> None:
    """Ranks without gaps, true similarities, and at every rank as much as the best there is."""
    found = defaultdict(list)
    for film, rank, other, similarity in sorted(got):
        found[film].append((rank, other, similarity))
    holders = defaultdict(set)
    for film, features in sets.items():
        for feature in features:
            holders[feature].add(film)
    for film, features in sets.items():
        score = Counter()
        for feature in features:
            for other in holders[feature]:
                score[other] += weight[feature]
        del score[film]
        best = sorted((s for s in score.values() if s > 0), reverse=True)[:n]
        listed = found.get(film, [])
        assert [rank for rank, _, _ in listed] == list(range(1, len(best) + 1))
        assert len({other for _, other, _ in listed}) == len(listed)
        for (_, other, similarity), most in zip(listed, best):
            assert math.isclose(similarity, score[other], rel_tol=1e-9)
            assert math.isclose(similarity, most, rel_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_films_equal_brute_force(spark, scale):
    films = read_table(spark, data_dir(scale), "films")
    sets = feature_sets(films.select("film_id", "directors", "genres", "countries").collect())
    count = Counter(feature for features in sets.values() for feature in features)
    weight = {feature: math.log(len(sets) / c) for feature, c in count.items()}
    result = plan.similar_films(films)
    assert result.columns == ["film_id", "rank", "similar_id", "similarity"]
    check([tuple(r) for r in result.collect()], sets, weight, 5)


def test_items_with_many_features_are_compared_too(spark):
    sets = {i: {f for f in range(12) if (i * 7 + f * f) % 5 < 3} for i in range(60)}
    weight = {f: 0.5 + f for f in range(12)}
    rows = [(i, f, weight[f]) for i, features in sets.items() for f in features]
    features = spark.createDataFrame(rows, "item long, feature long, weight double")
    sizes = {len(s) for s in sets.values()}
    limit = sorted(sizes)[len(sizes) // 2 - 1]
    assert min(sizes) <= limit < max(sizes)  # both ways of comparing are in use
    check([tuple(r) for r in most_alike(features, "item", 4, most_combined=limit).collect()], sets, weight, 4)

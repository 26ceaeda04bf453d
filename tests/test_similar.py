"""Similar titles on made-up credits, against a comparison of all pairs."""

import random
from collections import defaultdict

import pytest

from cinestar.plans.catalogue import Catalogue
from cinestar.plans.similar import _through_people, similar_titles


def expected(traits, k):
    rows = {}
    for one, mine in traits.items():
        near = sorted((-len(mine & other) / len(mine | other), name) for name, other in traits.items() if name != one and mine & other)
        rows.update({(one, n): (name, -minus) for n, (minus, name) in enumerate(near[:k], 1)})
    return rows


@pytest.mark.parametrize("many", [0, 8, 1000])
def test_equals_a_comparison_of_all_pairs(spark, many):
    """However many titles make a person too common: everyone, a few people or nobody."""
    rng = random.Random(3)
    titles = range(120)
    # Person 1 is on a third of the titles, 2 and 3 on many; titles 110 to 119 have no people, 119 nothing at all.
    cast = [(t, p) for t in range(110) for p in rng.sample(range(4, 90), rng.randint(0, 5)) + [s for s in (1, 2, 3) if rng.random() < 0.35 / s]]
    crew = rng.sample(cast, 40) + [(t, rng.randrange(4, 90)) for t in range(0, 110, 9)]
    genres = [(t, g) for t in range(119) for g in rng.sample(range(1, 8), rng.randint(1, 4))]
    cat = Catalogue(spark, "made-up")
    cat.set_gold("dim_title", spark.createDataFrame([(t, f"tt{(t * 37) % 120:03}") for t in titles], "TitleKey int, Tconst string"))
    cat.set_gold("dim_principals", spark.createDataFrame(cast + cast[:30], "TitleKey int, NameKey int"))
    cat.set_gold("bridge_title_crew", spark.createDataFrame(crew, "TitleKey int, NameKey int"))
    cat.set_gold("bridge_title_genre", spark.createDataFrame(genres + genres[:9], "TitleKey int, GenreKey int"))
    traits = defaultdict(set)
    for kind, rows in (("person", cast + crew), ("genre", genres)):
        for t, trait in rows:
            traits[f"tt{(t * 37) % 120:03}"].add((kind, trait))
    found = {(r.Tconst, r.position): (r.similar_tconst, r.similarity) for r in similar_titles(cat, 10, many).collect()}
    assert found == expected(traits, 10)


def test_pairs_below_the_least_similarity_are_dropped(spark):
    people = spark.createDataFrame([(t, 2) for t in (1, 2, 3)], "TitleKey int, trait bigint")
    # Made-up titles that share one person; the third has many other people, and takes any partner.
    titles = spark.createDataFrame([(1, "a", 2, [], [], 0.2), (2, "b", 2, [], [], 0.2), (3, "c", 9, [], [], 0.0)],
                                   "TitleKey int, Tconst string, size int, genres array<bigint>, stars array<bigint>, least double")
    got = {(r.Tconst, r.similar_tconst): r.similarity for r in _through_people(people, titles).collect()}
    assert got == {("a", "b"): 1 / 3, ("b", "a"): 1 / 3, ("c", "a"): 0.1, ("c", "b"): 0.1}

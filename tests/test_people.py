"""Reports about people on made-up credits, against plain Python."""

import random
from collections import defaultdict

from cinestar.plans import people as P
from cinestar.plans.catalogue import Catalogue


def test_distances_equal_a_breadth_first_search(spark):
    rng = random.Random(8)
    # A chain of titles, a crowd around its start, a pair apart from all, and people without credits.
    credits = [(t, p) for t in range(7) for p in (t, t + 1)] + [(50, p) for p in rng.sample(range(20, 40), 12)] + [(50, 0), (51, 0), (60, 70), (60, 71)]
    cat = Catalogue(spark, "made-up")
    cat.set_gold("dim_principals", spark.createDataFrame(credits + credits[:5], "TitleKey int, NameKey int"))
    cat.set_gold("dim_name", spark.createDataFrame([(i, f"nm{99 - i}") for i in range(75)], "NameKey int, NCONST string"))
    cast = defaultdict(set)
    for title, person in credits:
        cast[title].add(person)
    distance, front = {0: 0}, [0]  # person 0 has three titles, more than anyone else
    while front:
        near = {p for f in front for c in cast.values() if f in c for p in c} - set(distance)
        distance.update({p: distance[front[0]] + 1 for p in near})
        front = list(near)
    assert {r.NCONST: r.distance for r in P.collaboration_distance(cat).collect()} == {f"nm{99 - i}": distance.get(i) for i in range(75)}


def test_person_mart(spark):
    cat = Catalogue(spark, "made-up")
    tables = {
        "dim_name": ([(1, "nm1", "Ann", 1950, -9999), (2, "nm2", "Bo", -9999, -9999)], "NameKey int, NCONST string, PrimaryName string, BirthYear int, DeathYear int"),
        "dim_title": ([(1, 2000), (2, -9999), (3, 1990)], "TitleKey int, ReleaseYear int"),
        "dim_principals": ([(1, 1), (1, 1), (2, 1)], "TitleKey int, NameKey int"),
        "bridge_title_crew": ([(1, 1, 1), (3, 1, 1), (3, 1, 1), (3, 1, 2)], "TitleKey int, NameKey int, CrewKey int"),
        "fact_title_ratings": ([(1, 5.7, 10), (1, 9.0, 2), (3, 8.0, 1)], "TitleKey int, AverageRating float, NumVotes int"),
        "bridge_title_genre": ([(1, 1), (1, 2), (3, 1), (3, 2), (2, 3)], "TitleKey int, GenreKey int"),
        "dim_genre": ([(1, "War"), (2, "Drama"), (3, "Action")], "GenreKey int, GenreName string"),
        "bridge_profession": ([(1, 1), (1, 2), (1, 1)], "NameKey int, ProfessionKey int"),
        "dim_profession": ([(1, "Writer"), (2, "Actor")], "ProfessionKey int, Profession string")}
    for name, (rows, schema) in tables.items():
        cat.set_gold(name, spark.createDataFrame(rows, schema))
    assert sorted(tuple(r) for r in P.person_mart(cat).collect()) == [
        ("nm1", "Ann", 1950, None, ["Actor", "Writer"], 3, 2, 1, 1990, 2000, "Drama", 2, 6.85),
        ("nm2", "Bo", None, None, [], 0, 0, 0, None, None, None, 0, None)]

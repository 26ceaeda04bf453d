"""Rankings with known answers, ties included, on titles and people made up for the test."""

import pytest

from cinestar.plans import analytics as A
from cinestar.plans.catalogue import Catalogue


@pytest.fixture(scope="module")
def cat(spark):
    cat = Catalogue(spark, "made-up")
    titles = [(1, "tt1", "One", "movie", 2023), (2, "tt2", "Two", "movie", 2023), (3, "tt3", "Three", "movie", 2023), (4, "tt4", "Four", "movie", 2022),
              (5, "tt5", "Five", "short", 2023), (6, "tt6", "Six", "movie", 2023), (7, "tt7", "Seven", "movie", 2023)]
    tables = {
        "dim_title": ([(*t, True) for t in titles] + [(8, "tt1", "Old", "movie", 2023, False)],
                      "TitleKey int, Tconst string, PrimaryTitle string, TitleType string, ReleaseYear int, IsCurrent boolean"),
        # Titles 1 and 2 tie on rating and votes, 6 has too few votes, 7 no first genre.
        "fact_title_ratings": ([(1, 8.1, 2000), (2, 8.1, 2000), (3, 8.1, 3000), (4, 9.9, 5000), (5, 9.9, 5000), (6, 9.9, 999), (7, 9.9, 5000)],
                               "TitleKey int, AverageRating float, NumVotes int"),
        "bridge_title_genre": ([(1, 1, 0), (1, 2, 1), (2, 2, 0), (3, 1, 0), (4, 1, 0), (5, 1, 0), (6, 1, 0), (7, 2, 1)], "TitleKey int, GenreKey int, GenreOrder int"),
        "dim_genre": ([(1, "Drama"), (2, "War")], "GenreKey int, GenreName string"),
        # Ann and Bo direct the same two dramas, Cy others, Di only writes, and Ed has a single title.
        "bridge_title_crew": ([(1, 1, 1), (1, 1, 1), (3, 1, 1), (1, 2, 1), (3, 2, 1), (1, 3, 1), (4, 3, 1), (4, 4, 2), (5, 4, 2), (4, 5, 1)],
                              "TitleKey int, NameKey int, CrewKey int"),
        "dim_name": ([(i, f"nm{i}", n) for i, n in enumerate(("Ann", "Bo", "Cy", "Di", "Ed"), 1)], "NameKey int, NCONST string, PrimaryName string")}
    for name, (rows, schema) in tables.items():
        cat.set_gold(name, spark.createDataFrame(rows, schema))
    return cat


def test_top_rated_movies_of_a_year(cat):
    got = [(r.PrimaryTitle, r.GenreName, r.NumVotes) for r in A.top_rated_movies_of_year(cat).collect()]
    assert got == [("Three", "Drama", 3000), ("One", "Drama", 2000), ("Two", "War", 2000)]
    assert [r.PrimaryTitle for r in A.top_rated_movies_of_year(cat, k=2).collect()] == ["Three", "One"]


def test_directors_with_equal_means_share_a_rank(cat):
    got = sorted((r.GenreName, r["rank"], r.PrimaryName, r.rated_titles, r.avg_rating) for r in A.top_directors_by_genre(cat, min_titles=2).collect())
    assert got == [("Drama", 1, "Cy", 2, 9.0), ("Drama", 2, "Ann", 2, 8.1), ("Drama", 2, "Bo", 2, 8.1)]

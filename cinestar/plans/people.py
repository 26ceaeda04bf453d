"""Reports about people: the wide table behind the crew dashboard, and how far apart people are by shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.context import new_scratch_dir
from cinestar.functions.cleansing import UNKNOWN_INT
from cinestar.operators.lookup import broadcast_if_small
from cinestar.plans.catalogue import Catalogue, title_rating


def _known(c: str):
    return F.nullif(F.col(c), F.lit(UNKNOWN_INT))


def person_mart(cat: Catalogue) -> DataFrame:
    """One row per person with professions, career span, titles, genres and ratings, stored as one table.

    A person's titles are those they are credited on or listed for as director or writer.  Titles are joined by
    title, so someone on a tenth of all credits is pre-aggregated in every task.
    """
    crew = cat.gold("bridge_title_crew").select("TitleKey", "NameKey", "CrewKey").distinct()
    links = cat.stage(cat.gold("dim_principals").select("TitleKey", "NameKey").union(crew.select("TitleKey", "NameKey")).distinct(), "titles-of-people")
    titles = cat.gold("dim_title").select("TitleKey", _known("ReleaseYear").alias("year")).join(
        title_rating(cat.gold("fact_title_ratings")).select("TitleKey", "rating"), "TitleKey", "left")
    career = links.join(titles, "TitleKey").groupBy("NameKey").agg(
        F.count(F.lit(1)).alias("titles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("rating").alias("rated_titles"),
        F.try_divide(F.sum((F.col("rating") * 10).cast("bigint")), F.count("rating") * 10).alias("avg_rating"))
    roles = crew.groupBy("NameKey").agg(F.count_if(F.col("CrewKey") == 1).alias("directed"), F.count_if(F.col("CrewKey") == 2).alias("written"))
    genres = cat.gold("bridge_title_genre").select("TitleKey", "GenreKey").distinct()
    favourite = (links.join(genres, "TitleKey").groupBy("NameKey", "GenreKey").agg(F.count(F.lit(1)).alias("n"))
                 .join(broadcast_if_small(cat.gold("dim_genre").select("GenreKey", "GenreName")), "GenreKey")
                 .groupBy("NameKey").agg(F.min(F.struct(-F.col("n"), "GenreName")).alias("top")).select("NameKey", F.col("top.GenreName").alias("top_genre")))
    jobs = (cat.gold("bridge_profession").join(broadcast_if_small(cat.gold("dim_profession").select("ProfessionKey", "Profession")), "ProfessionKey")
            .groupBy("NameKey").agg(F.array_sort(F.collect_set("Profession")).alias("professions")))
    mart = cat.gold("dim_name").select("NameKey", "NCONST", "PrimaryName", _known("BirthYear").alias("BirthYear"), _known("DeathYear").alias("DeathYear"))
    for part in (jobs, career, roles, favourite):
        mart = mart.join(part, "NameKey", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("titles", "directed", "written", "rated_titles")}
    mart = mart.withColumns({**counts, "professions": F.coalesce("professions", F.array().cast("array<string>"))}).select(
        "NCONST", "PrimaryName", "BirthYear", "DeathYear", "professions", "titles", "directed", "written", "first_year", "last_year",
        "top_genre", "rated_titles", "avg_rating")
    return cat.stage(mart, "person_mart")


def collaboration_distance(cat: Catalogue) -> DataFrame:
    """How many shared titles lead from the person with the most titles to everyone else; NULL where none do.

    Each round goes from the people reached last to their titles, and from those to people not reached before, so a
    title with a large cast costs one row per person, not one per pair.  Rounds are stored, and the last one is empty.
    """
    spark, root = cat.spark, new_scratch_dir(cat.spark, "distances")
    credits = cat.stage(cat.gold("dim_principals").select("TitleKey", "NameKey").distinct(), "cast-of-titles")
    people = cat.gold("dim_name").select("NameKey", "NCONST")
    found = credits.groupBy("NameKey").agg(F.count(F.lit(1)).alias("n")).join(people, "NameKey").orderBy(F.desc("n"), "NCONST").limit(1)
    found, nth = found.select("NameKey"), 0
    while True:
        found.write.parquet(f"{root}/distance={nth}")
        last = spark.read.parquet(f"{root}/distance={nth}")
        reached = spark.read.parquet(root)
        if last.isEmpty():
            return people.join(reached, "NameKey", "left").select("NCONST", "distance")
        titles = credits.join(broadcast_if_small(last), "NameKey", "left_semi").select("TitleKey").distinct()
        found = (credits.join(titles, "TitleKey", "left_semi").select("NameKey").distinct()
                 .join(reached.select("NameKey"), "NameKey", "left_anti"))
        nth += 1

"""Catalogue questions answered on the gold star schema.

All queries read current titles and keep sentinels out of measures.  Joins
to small dimensions are broadcast after a size check; grouped measures are
partially aggregated before their shuffle; top-k per group is a ranking
window filtered by rank, which Spark turns into a per-partition group limit
before the shuffle so a large group never reaches one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestar.functions.cleansing import UNKNOWN_INT, UNKNOWN_TEXT, known
from cinestar.functions.common import mean_of_one_decimal, one_decimal, pct
from cinestar.operators.lists import list_length
from cinestar.operators.lookup import broadcast_if_small, key_coverage, resolve_key_salted, stored_hot_keys
from cinestar.operators.profile import side_by_side
from cinestar.plans.catalogue import Catalogue, title_rating


def _titles(cat: Catalogue, *cols: str) -> DataFrame:
    return cat.gold("dim_title").filter(F.col("IsCurrent")).select(*cols)


def _names(cat: Catalogue, *cols: str) -> DataFrame:
    return cat.gold("dim_name").select(*cols)


def _genres(cat: Catalogue) -> DataFrame:
    return broadcast_if_small(cat.gold("dim_genre").select("GenreKey", "GenreName"))


def _movies(cat: Catalogue, *cols: str) -> DataFrame:
    return cat.gold("dim_title").filter(F.col("IsCurrent") & (F.col("TitleType") == "movie")).select(*cols)


# ------------------------------------------------------------ title lookups

def adult_split(cat: Catalogue) -> DataFrame:
    """Adult and non-adult title counts (one row per IsAdult value)."""
    return (_titles(cat, "IsAdult").groupBy("IsAdult")
            .agg(F.count(F.lit(1)).alias("title_count")))


def titles_in_year(cat: Catalogue, year: int = 2023) -> DataFrame:
    """Titles of any type released in ``year``."""
    return (_titles(cat, "Tconst", "PrimaryTitle", "TitleType", "ReleaseYear")
            .filter(F.col("ReleaseYear") == F.lit(year))
            .select("Tconst", "PrimaryTitle", "TitleType"))


def title_genres(cat: Catalogue) -> DataFrame:
    """Genres of every title with their 0-based list position."""
    b = cat.gold("bridge_title_genre").select("TitleKey", "GenreKey", "GenreOrder")
    return (b.join(_titles(cat, "TitleKey", "Tconst", "PrimaryTitle"), "TitleKey")
             .join(_genres(cat), "GenreKey")
             .select("Tconst", "PrimaryTitle", "GenreName", "GenreOrder"))


def titles_by_genre(cat: Catalogue, genre: str = "Drama") -> DataFrame:
    """Titles carrying ``genre`` at any position, with its lowest position."""
    keys = cat.gold("dim_genre").filter(F.col("GenreName") == F.lit(genre)).select("GenreKey")
    b = (cat.gold("bridge_title_genre").join(F.broadcast(keys), "GenreKey", "left_semi")
         .groupBy("TitleKey").agg(F.min("GenreOrder").alias("GenreOrder")))
    return (b.join(_titles(cat, "TitleKey", "Tconst", "PrimaryTitle", "ReleaseYear"), "TitleKey")
             .select("Tconst", "PrimaryTitle", "ReleaseYear", "GenreOrder"))


def _akas_known(cat: Catalogue, key: str, dim: str, code: str, desc: str) -> DataFrame:
    links = (cat.gold("bridge_akas").filter(F.col(key) != F.lit(UNKNOWN_INT))
             .select("TitleKey", key).distinct())
    d = broadcast_if_small(cat.gold(dim).select(key, code, desc))
    return links.join(d, key).select("TitleKey", code, desc)


def title_languages(cat: Catalogue) -> DataFrame:
    """Distinct known languages in which each title was released."""
    return (_akas_known(cat, "LanguageKey", "dim_language", "LanguageCode", "LanguageDescription")
            .join(_titles(cat, "TitleKey", "Tconst"), "TitleKey")
            .select("Tconst", "LanguageCode", "LanguageDescription").distinct())


def title_regions(cat: Catalogue) -> DataFrame:
    """Distinct known regions in which each title was released."""
    return (_akas_known(cat, "RegionKey", "dim_region", "RegionCode", "RegionDescription")
            .join(_titles(cat, "TitleKey", "Tconst"), "TitleKey")
            .select("Tconst", "RegionCode", "RegionDescription").distinct())


def regional_releases(cat: Catalogue) -> DataFrame:
    """Distinct titles per known region, most first."""
    return (_akas_known(cat, "RegionKey", "dim_region", "RegionCode", "RegionDescription")
            .groupBy("RegionCode", "RegionDescription")
            .agg(F.count_distinct("TitleKey").alias("title_count"))
            .orderBy(F.desc("title_count"), "RegionCode"))


def language_coverage(cat: Catalogue) -> DataFrame:
    """Distinct titles per known language, most first."""
    return (_akas_known(cat, "LanguageKey", "dim_language", "LanguageCode", "LanguageDescription")
            .groupBy("LanguageCode", "LanguageDescription")
            .agg(F.count_distinct("TitleKey").alias("title_count"))
            .orderBy(F.desc("title_count"), "LanguageCode"))


# ------------------------------------------------------------ credits

def crew_of_title(cat: Catalogue) -> DataFrame:
    """Directors and writers of each title, by role and name."""
    crew = broadcast_if_small(cat.gold("dim_crew").select("CrewKey", "Crew_Role"))
    links = cat.gold("bridge_title_crew").select("TitleKey", "NameKey", "CrewKey")
    # One person may be linked to a large share of all titles.
    named = resolve_key_salted(links, cat.gold("dim_name"), "NameKey", "NameKey", "PrimaryName", "DirectorName",
                               hot=stored_hot_keys(links, "NameKey"))
    return (named.join(_titles(cat, "TitleKey", "Tconst", "PrimaryTitle"), "TitleKey")
            .join(crew, "CrewKey")
            .select("Tconst", "PrimaryTitle", "DirectorName", "Crew_Role")
            .orderBy("Tconst", "Crew_Role", "DirectorName"))


def _with_title_id(cat: Catalogue, per_title: DataFrame) -> DataFrame:
    """``per_title`` (aggregated by ``TitleKey``, so that credits are never shuffled one by one) with ``Tconst`` in its place."""
    return per_title.join(_titles(cat, "TitleKey", "Tconst"), "TitleKey").select(
        "Tconst", *[c for c in per_title.columns if c != "TitleKey"])


def title_categories(cat: Catalogue) -> DataFrame:
    """Credit count per title and category."""
    return _with_title_id(cat, cat.gold("dim_principals").groupBy("TitleKey", "Category")
                          .agg(F.count(F.lit(1)).alias("credit_count")))


def title_jobs(cat: Catalogue) -> DataFrame:
    """Distinct known jobs per title."""
    return _with_title_id(cat, cat.gold("dim_principals").filter(F.col("Job") != F.lit(UNKNOWN_TEXT))
                          .select("TitleKey", "Job").distinct())


def title_characters(cat: Catalogue) -> DataFrame:
    """Distinct known characters per title (a multi-character credit is one value)."""
    return _with_title_id(cat, cat.gold("dim_principals").filter(F.col("Characters") != F.lit(UNKNOWN_TEXT))
                          .select("TitleKey", "Characters").distinct())


def crew_diversity(cat: Catalogue) -> DataFrame:
    """Distinct people and distinct categories per credited title."""
    return _with_title_id(cat, cat.gold("dim_principals").groupBy("TitleKey")
                          .agg(F.count_distinct("NameKey").alias("people_count"),
                               F.count_distinct("Category").alias("category_count")))


def _ranked(df: DataFrame, part: str, measure: str, k: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.desc(measure))
    return df.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def crew_popularity(cat: Catalogue, k: int = 10) -> DataFrame:
    """Directors and writers ranked per role by total votes on their distinct titles."""
    votes = (cat.gold("fact_title_ratings").groupBy("TitleKey")
             .agg(F.max("NumVotes").alias("votes")))
    links = cat.gold("bridge_title_crew").select("CrewKey", "NameKey", "TitleKey").distinct()
    totals = (links.join(votes, "TitleKey", "left")
              .groupBy("CrewKey", "NameKey")
              .agg(F.sum(F.coalesce("votes", F.lit(0))).cast("bigint").alias("total_votes")))
    crew = broadcast_if_small(cat.gold("dim_crew").select("CrewKey", "Crew_Role"))
    ranked = _ranked(totals.join(crew, "CrewKey"), "Crew_Role", "total_votes", k)
    return (ranked.join(_names(cat, "NameKey", "NCONST", "PrimaryName"), "NameKey")
            .select("Crew_Role", "NCONST", "PrimaryName", "total_votes",
                    F.col("rank").cast("int").alias("rank")))


def prolific_people(cat: Catalogue, k: int = 10) -> DataFrame:
    """Most titles per person as director, writer and actor."""
    crew = (cat.gold("bridge_title_crew")
            .select(F.when(F.col("CrewKey") == 1, F.lit("director")).otherwise(F.lit("writer")).alias("role"),
                    "NameKey", "TitleKey"))
    actors = (cat.gold("dim_principals").filter(F.col("Category").isin("actor", "actress"))
              .select(F.lit("actor").alias("role"), "NameKey", "TitleKey"))
    counts = (crew.unionByName(actors).groupBy("role", "NameKey")
              .agg(F.count_distinct("TitleKey").alias("title_count")))
    ranked = _ranked(counts, "role", "title_count", k)
    return (ranked.join(_names(cat, "NameKey", "NCONST", "PrimaryName"), "NameKey")
            .select("role", "NCONST", "PrimaryName", "title_count", F.col("rank").cast("int").alias("rank")))


def person_professions(cat: Catalogue) -> DataFrame:
    """Primary and secondary professions of every person."""
    prof = broadcast_if_small(cat.gold("dim_profession").select("ProfessionKey", "Profession"))
    return (cat.gold("bridge_profession").select("NameKey", "ProfessionKey", "IsPrimary")
            .join(prof, "ProfessionKey")
            .join(_names(cat, "NameKey", "NCONST", "PrimaryName"), "NameKey")
            .select("NCONST", "PrimaryName", "Profession", "IsPrimary").distinct())


def multi_profession_people(cat: Catalogue, min_count: int = 2) -> DataFrame:
    """People holding at least ``min_count`` distinct professions."""
    counts = (cat.gold("bridge_profession").groupBy("NameKey")
              .agg(F.count_distinct("ProfessionKey").alias("profession_count"))
              .filter(F.col("profession_count") >= F.lit(min_count)))
    return (counts.join(_names(cat, "NameKey", "NCONST", "PrimaryName"), "NameKey")
            .select("NCONST", "PrimaryName", "profession_count"))


# ------------------------------------------------------------ series

def episodes_per_season(cat: Catalogue) -> DataFrame:
    """Episodes per series and known season."""
    counts = (cat.gold("fact_episodes").filter(F.col("SeasonNumber") != F.lit(UNKNOWN_INT))
              .groupBy("SeriesTitleKey", "SeasonNumber").agg(F.count(F.lit(1)).alias("EpisodeCount")))
    series = _titles(cat, F.col("TitleKey").alias("SeriesTitleKey"),
                     F.col("Tconst").alias("SeriesTconst"), F.col("PrimaryTitle").alias("SeriesTitle"))
    return (counts.join(series, "SeriesTitleKey")
            .select("SeriesTconst", "SeriesTitle", "SeasonNumber", "EpisodeCount")
            .orderBy("SeriesTconst", "SeasonNumber"))


def season_distribution(cat: Catalogue) -> DataFrame:
    """Episodes per season number above zero, over all series."""
    return (cat.gold("fact_episodes").filter(F.col("SeasonNumber") > 0)
            .groupBy("SeasonNumber").agg(F.count(F.lit(1)).alias("episode_count"))
            .orderBy("SeasonNumber"))


def series_size_vs_rating(cat: Catalogue) -> DataFrame:
    """Pearson correlation of series size (seasons, episodes) with the series' rating."""
    sizes = (cat.gold("fact_episodes").groupBy(F.col("SeriesTitleKey").alias("TitleKey"))
             .agg(F.count_distinct(known("SeasonNumber")).alias("seasons"),
                  F.count(F.lit(1)).alias("episodes")))
    rated = sizes.join(title_rating(cat.gold("fact_title_ratings")), "TitleKey") \
                 .join(_titles(cat, "TitleKey"), "TitleKey", "left_semi")
    r = F.col("rating").cast("double")

    def corr(x):
        x = F.col(x).cast("double")
        return F.try_divide(F.covar_samp(x, r), F.stddev_samp(x) * F.stddev_samp(r))

    return rated.agg(F.count(F.lit(1)).alias("series_count"),
                     corr("seasons").alias("corr_seasons_rating"),
                     corr("episodes").alias("corr_episodes_rating"))


# ------------------------------------------------------------ ratings

def _exact(c):
    """Interpolated quantiles of one-decimal ratings have at most 3 decimals; drop float noise."""
    return F.round(c, 6)


def _rated_titles(cat: Catalogue) -> DataFrame:
    return title_rating(cat.gold("fact_title_ratings")).join(
        _titles(cat, "TitleKey", "Tconst", "PrimaryTitle", "TitleType", "ReleaseYear"), "TitleKey")


def top_rated_movies_of_year(cat: Catalogue, year: int = 2023, min_votes: int = 1000,
                             k: int = 10) -> DataFrame:
    """The k best-rated movies of ``year`` with enough votes, each with its primary genre."""
    movies = (_movies(cat, "TitleKey", "Tconst", "PrimaryTitle", "ReleaseYear")
              .filter(F.col("ReleaseYear") == F.lit(year)))
    primary = (cat.gold("bridge_title_genre").filter(F.col("GenreOrder") == 0)
               .select("TitleKey", "GenreKey").join(_genres(cat), "GenreKey"))
    facts = (cat.gold("fact_title_ratings").filter(F.col("NumVotes") >= F.lit(min_votes))
             .select("TitleKey", "AverageRating", "NumVotes"))
    return (facts.join(movies, "TitleKey").join(primary, "TitleKey")
            .orderBy(F.desc("AverageRating"), F.desc("NumVotes"), F.asc("Tconst"))
            .limit(k)
            .select("PrimaryTitle", "ReleaseYear", "GenreName", "AverageRating", "NumVotes"))


def top_rated_by_year_genre(cat: Catalogue, k: int = 10, min_votes: int = 1000) -> DataFrame:
    """The k best-rated movies within each release year and genre."""
    rated = (title_rating(cat.gold("fact_title_ratings"))
             .filter(F.col("NumVotes") >= F.lit(min_votes))
             .join(_movies(cat, "TitleKey", "Tconst", "PrimaryTitle", "ReleaseYear")
                   .filter(F.col("ReleaseYear") != F.lit(UNKNOWN_INT)), "TitleKey"))
    genres = (cat.gold("bridge_title_genre").select("TitleKey", "GenreKey").distinct()
              .join(_genres(cat), "GenreKey"))
    w = Window.partitionBy("ReleaseYear", "GenreName").orderBy(
        F.desc("rating"), F.desc("NumVotes"), F.asc("Tconst"))
    return (rated.join(genres, "TitleKey")
            .withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select("ReleaseYear", "GenreName", F.col("position").cast("int").alias("position"),
                    "Tconst", "PrimaryTitle", F.col("rating").cast("decimal(3,1)").alias("AverageRating"),
                    "NumVotes"))


def rating_trend(cat: Catalogue) -> DataFrame:
    """Rated titles, mean and quartiles of title ratings per release year."""
    r = F.col("rating").cast("double")
    return (_rated_titles(cat).filter(F.col("ReleaseYear") != F.lit(UNKNOWN_INT))
            .groupBy("ReleaseYear")
            .agg(F.count(F.lit(1)).alias("rated_titles"),
                 mean_of_one_decimal("rating").alias("avg_rating"),
                 F.percentile(r, [0.25, 0.5, 0.75]).alias("q"))
            .select("ReleaseYear", "rated_titles", "avg_rating",
                    _exact(F.col("q")[0]).alias("p25"), _exact(F.col("q")[1]).alias("median"),
                    _exact(F.col("q")[2]).alias("p75"))
            .orderBy("ReleaseYear"))


def approx_rating_quantiles(cat: Catalogue, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per release year (rank error below 1/accuracy)."""
    r = F.col("rating").cast("double")
    return (_rated_titles(cat).filter(F.col("ReleaseYear") != F.lit(UNKNOWN_INT))
            .groupBy("ReleaseYear")
            .agg(F.count(F.lit(1)).alias("rated_titles"),
                 F.percentile_approx(r, [0.5, 0.9], accuracy).alias("q"))
            .select("ReleaseYear", "rated_titles", F.col("q")[0].alias("approx_median"),
                    F.col("q")[1].alias("approx_p90")))


def rating_by_genre(cat: Catalogue) -> DataFrame:
    """Rated titles, mean and median rating per genre (any list position)."""
    genres = (cat.gold("bridge_title_genre").select("TitleKey", "GenreKey").distinct()
              .join(_genres(cat), "GenreKey"))
    rated = title_rating(cat.gold("fact_title_ratings")).join(_titles(cat, "TitleKey"), "TitleKey")
    return (rated.join(genres, "TitleKey").groupBy("GenreName")
            .agg(F.count(F.lit(1)).alias("rated_titles"),
                 mean_of_one_decimal("rating").alias("avg_rating"),
                 _exact(F.percentile(F.col("rating").cast("double"), 0.5)).alias("median_rating"))
            .orderBy(F.desc("avg_rating"), "GenreName"))


def top_directors_by_genre(cat: Catalogue, k: int = 10, min_titles: int = 3) -> DataFrame:
    """Directors ranked within each genre by the mean rating of their rated titles there."""
    rated = title_rating(cat.gold("fact_title_ratings")).join(_titles(cat, "TitleKey"), "TitleKey")
    genres = (cat.gold("bridge_title_genre").select("TitleKey", "GenreKey").distinct())
    directed = (cat.gold("bridge_title_crew").filter(F.col("CrewKey") == 1)
                .select("NameKey", "TitleKey").distinct())
    per_pair = (directed.join(genres, "TitleKey").join(rated, "TitleKey")
                .groupBy("GenreKey", "NameKey")
                .agg(F.count(F.lit(1)).alias("rated_titles"),
                     (F.sum((F.col("rating") * 10).cast("bigint")) / (F.count("rating") * 10)).alias("avg_rating"))
                .filter(F.col("rated_titles") >= F.lit(min_titles)))
    ranked = _ranked(per_pair, "GenreKey", "avg_rating", k)
    return (ranked.join(_genres(cat), "GenreKey")
            .join(_names(cat, "NameKey", "NCONST", "PrimaryName"), "NameKey")
            .select("GenreName", "NCONST", "PrimaryName", "rated_titles", "avg_rating",
                    F.col("rank").cast("int").alias("rank")))


def rating_coverage(cat: Catalogue) -> DataFrame:
    """Share of current titles with a rating, in percent with one decimal."""
    rated = cat.gold("fact_title_ratings").agg(F.count_distinct("TitleKey").alias("rated_titles"))
    current = cat.gold("dim_title").agg(F.count_if(F.col("IsCurrent")).alias("current_titles"))
    return side_by_side(rated, current).select(
        "rated_titles", "current_titles",
        pct("rated_titles", "current_titles", 1).alias("coverage_pct"))


def rating_summary(cat: Catalogue) -> DataFrame:
    """Lowest, highest and mean rating, total votes and rated titles of the ratings fact."""
    r = one_decimal("AverageRating")
    return cat.gold("fact_title_ratings").agg(
        F.min(r).try_cast("decimal(3,1)").alias("min_rating"),
        F.max(r).try_cast("decimal(3,1)").alias("max_rating"),
        mean_of_one_decimal(r).try_cast("decimal(5,2)").alias("avg_rating"),
        F.sum(F.col("NumVotes").cast("bigint")).alias("total_votes"),
        F.count_distinct("TitleKey").alias("rated_titles"))


def runtime_trend(cat: Catalogue) -> DataFrame:
    """Movie count and mean known runtime per release year."""
    return (_movies(cat, "ReleaseYear", "RuntimeMinutes")
            .filter(F.col("ReleaseYear") != F.lit(UNKNOWN_INT))
            .groupBy("ReleaseYear")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.avg(known("RuntimeMinutes")).alias("avg_runtime"))
            .orderBy("ReleaseYear"))


def runtime_distribution(cat: Catalogue, width: int = 10) -> DataFrame:
    """Histogram of known movie runtimes in ``width``-minute buckets."""
    bucket = (F.floor(F.col("RuntimeMinutes") / F.lit(width)) * F.lit(width)).cast("int")
    return (_movies(cat, "RuntimeMinutes").filter(F.col("RuntimeMinutes") != F.lit(UNKNOWN_INT))
            .groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("movie_count"))
            .orderBy("bucket_start"))


def top_genres(cat: Catalogue, k: int = 10) -> DataFrame:
    """The k genres with the most title links, all positions counted."""
    counts = (cat.gold("bridge_title_genre").groupBy("GenreKey")
              .agg(F.count(F.lit(1)).alias("title_count")).join(_genres(cat), "GenreKey"))
    w = Window.orderBy(F.desc("title_count"), F.asc("GenreName"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int").alias("rank"), "GenreName", "title_count"))


# ------------------------------------------------------------ silver-level summaries

def value_frequencies(cat: Catalogue) -> DataFrame:
    """Rows per silver title type and per silver credit category, most frequent first."""
    types = cat.silver("title_basics").select(F.lit("titleType").alias("column_name"),
                                              F.col("titleType").alias("value"))
    cats = cat.silver("title_principals").select(F.lit("category").alias("column_name"),
                                                 F.col("category").alias("value"))
    return (types.unionByName(cats).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("column_name", F.desc("row_count"), "value"))


def bridge_conditional_counts(cat: Catalogue) -> DataFrame:
    """Primary vs secondary professions, director vs writer links, matched vs unknown codes."""
    prof = cat.gold("bridge_profession").agg(
        F.count_if(F.col("IsPrimary") == 1).alias("primary_professions"),
        F.count_if(F.col("IsPrimary") == 0).alias("secondary_professions"))
    crew = cat.gold("bridge_title_crew").agg(
        F.count_if(F.col("CrewKey") == 1).alias("director_links"),
        F.count_if(F.col("CrewKey") == 2).alias("writer_links"))
    unknown = F.lit(UNKNOWN_INT)
    akas = cat.gold("bridge_akas").agg(
        F.count_if(F.col("RegionKey") != unknown).alias("matched_regions"),
        F.count_if(F.col("RegionKey") == unknown).alias("unknown_regions"),
        F.count_if(F.col("LanguageKey") != unknown).alias("matched_languages"),
        F.count_if(F.col("LanguageKey") == unknown).alias("unknown_languages"))
    return side_by_side(prof, crew, akas)


def list_outlier_flags(cat: Catalogue, max_directors: int = 50, max_writers: int = 100) -> DataFrame:
    """Silver crew rows with more than 50 directors or 100 writers, flagged, not dropped."""
    def count(c):
        return F.when(F.col(c) == F.lit(UNKNOWN_TEXT), F.lit(0)).otherwise(list_length(c)).cast("int")

    rows = cat.silver("title_crew").select("tconst", count("directors").alias("director_count"),
                                           count("writers").alias("writer_count"))
    return (rows.withColumn("too_many_directors", F.col("director_count") > F.lit(max_directors))
                .withColumn("too_many_writers", F.col("writer_count") > F.lit(max_writers))
                .filter(F.col("too_many_directors") | F.col("too_many_writers")))


# Joins measured by join_coverage: (name, left source, left column).  The
# right side is always the titles source keyed by tconst, except for the
# credits-to-people join.
COVERAGE_JOINS = [
    ("credits_title", "title_principals", "tconst", "title_basics", "tconst"),
    ("credits_person", "title_principals", "nconst", "name_basics", "nconst"),
    ("crew_title", "title_crew", "tconst", "title_basics", "tconst"),
    ("episode_title", "title_episode", "tconst", "title_basics", "tconst"),
    ("episode_series", "title_episode", "parentTconst", "title_basics", "tconst"),
    ("ratings_title", "title_ratings", "tconst", "title_basics", "tconst"),
    ("akas_title", "title_akas", "titleId", "title_basics", "tconst"),
]


def join_coverage(cat: Catalogue) -> DataFrame:
    """Key coverage and fan-out of the catalogue's silver joins; joins to one table are measured together."""
    parts = []
    for right, key in dict.fromkeys((right, key) for *_, right, key in COVERAGE_JOINS):
        lefts = {name: cat.silver(left).select(column) for name, left, column, *target in COVERAGE_JOINS if target == [right, key]}
        parts.append(key_coverage(lefts, cat.silver(right).select(key)))
    return reduce(DataFrame.union, parts).select(
        F.col("child").alias("join_name"), F.col("child_keys").alias("left_distinct"), F.col("parent_keys").alias("right_distinct"),
        F.col("matched_keys").alias("matched_distinct"), pct("matched_keys", "child_keys", 2).alias("match_pct"),
        F.col("most_child_rows").alias("max_left_rows"), F.col("most_parent_rows").alias("max_right_rows"))

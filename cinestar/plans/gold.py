"""Gold layer: the star schema built from silver tables.

Dimensions pick one survivor per natural key (pre-aggregated per key),
bridges and facts resolve natural keys to surrogate keys with equi-joins,
and every table gets a gapless surrogate key from :func:`dense_keys`.
Small code-list dimensions are broadcast after a size check; large lookups
are shuffle joins.  Lookups with known hot keys (a person on a large share of
all credits or crew lists, a series with episodes everywhere) find those keys
once on the staged silver input, store them, and salt their rows over many
join tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.context import OPEN_END, RunContext
from cinestar.functions.cleansing import UNKNOWN_INT, UNKNOWN_TEXT
from cinestar.operators.keys import KEY_TYPE, dense_keys, survivors
from cinestar.operators.lists import explode_items, explode_positions, split_list, stack_roles
from cinestar.operators.lookup import (broadcast_if_small, resolve_key, resolve_key_salted,
                                        resolve_or_unknown, stored_hot_keys)

TITLE_SURVIVOR_ORDER = ["titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                        "endYear", "runtimeMinutes", "genres"]
NAME_SURVIVOR_ORDER = ["primaryName", "birthYear", "deathYear", "primaryProfession",
                       "knownForTitles"]
# Crew list items that name nobody, compared case-insensitively.
CREW_EMPTY_ITEMS = ("unknown", "\\N")
CREW_ROLES = {"directors": 1, "writers": 2}


def with_gold_audit(df: DataFrame, ctx: RunContext) -> DataFrame:
    return df.select("*", ctx.user_col().alias("loaded_by"), ctx.ts().alias("load_timestamp"))


def _key(c: str) -> F.Column:
    return F.col(c).cast(KEY_TYPE)


# ---------------------------------------------------------------- dimensions

def dim_genre(silver_titles: DataFrame, ctx: RunContext) -> DataFrame:
    """Distinct genre names over all silver titles; ``Unknown`` is an ordinary member."""
    names = (explode_items(silver_titles.select("genres"), "genres", "GenreName")
             .select("GenreName").distinct())
    return with_gold_audit(dense_keys(names, ["GenreName"], "GenreKey"), ctx)


def dim_profession(silver_names: DataFrame, ctx: RunContext) -> DataFrame:
    """Distinct professions over all silver people; ``Unknown`` sorts first."""
    names = (explode_items(silver_names.select("primaryProfession"), "primaryProfession",
                           "Profession").select("Profession").distinct())
    return with_gold_audit(dense_keys(names, ["Profession"], "ProfessionKey"), ctx)


def dim_crew(spark: SparkSession, ctx: RunContext) -> DataFrame:
    """The two crew roles."""
    roles = spark.createDataFrame([(1, "director"), (2, "writer")], "CrewKey int, Crew_Role string")
    return with_gold_audit(roles.select(_key("CrewKey").alias("CrewKey"), "Crew_Role"), ctx)


def _code_dim(codes: DataFrame, code: str, desc: str, key: str, ctx: RunContext) -> DataFrame:
    pairs = (codes.select(code, desc)
             .filter((F.length(F.trim(code)) > 0) & (F.length(F.trim(desc)) > 0))
             .distinct())
    keyed = dense_keys(pairs, [code, desc], key)
    unknown = codes.sparkSession.createDataFrame(
        [(UNKNOWN_INT, UNKNOWN_TEXT, UNKNOWN_TEXT)], f"{key} int, {code} string, {desc} string")
    unknown = unknown.select(_key(key).alias(key), code, desc)
    return with_gold_audit(keyed.unionByName(unknown), ctx)


def dim_region(region_codes: DataFrame, ctx: RunContext) -> DataFrame:
    """Current (non-historical) region codes plus the unknown member ``-9999``."""
    current = region_codes.filter(F.col("IsHistorical") == F.lit("0"))
    return _code_dim(current, "RegionCode", "RegionDescription", "RegionKey", ctx)


def dim_language(language_codes: DataFrame, ctx: RunContext) -> DataFrame:
    """Language codes plus the unknown member ``-9999``."""
    return _code_dim(language_codes, "LanguageCode", "LanguageDescription", "LanguageKey", ctx)


def name_survivors_keyed(silver_names: DataFrame) -> DataFrame:
    """One survivor per nconst with its NameKey; keeps the profession list for the bridge."""
    surv = survivors(silver_names.select("nconst", *NAME_SURVIVOR_ORDER), "nconst",
                     NAME_SURVIVOR_ORDER)
    return dense_keys(surv, ["nconst"], "NameKey")


def dim_name(names_keyed: DataFrame, ctx: RunContext) -> DataFrame:
    """Type 1 person dimension, one row per person id."""
    return with_gold_audit(names_keyed.select(
        "NameKey", F.col("nconst").alias("NCONST"), F.col("primaryName").alias("PrimaryName"),
        F.col("birthYear").alias("BirthYear"), F.col("deathYear").alias("DeathYear"),
        ctx.ts().alias("ModifiedDate")), ctx)


def title_survivors_keyed(silver_titles: DataFrame) -> DataFrame:
    """One survivor per tconst with its TitleKey; keeps the genre list for the bridge."""
    surv = survivors(silver_titles.select("tconst", *TITLE_SURVIVOR_ORDER), "tconst",
                     TITLE_SURVIVOR_ORDER)
    return dense_keys(surv, ["tconst"], "TitleKey")


def dim_title(titles_keyed: DataFrame, ctx: RunContext) -> DataFrame:
    """Type 2 title dimension, initial load: every title current from the run time."""
    return with_gold_audit(titles_keyed.select(
        "TitleKey", F.col("tconst").alias("Tconst"), F.col("titleType").alias("TitleType"),
        F.col("primaryTitle").alias("PrimaryTitle"), F.col("originalTitle").alias("OriginalTitle"),
        F.col("isAdult").alias("IsAdult"), F.col("startYear").alias("ReleaseYear"),
        F.col("endYear").alias("EndYear"), F.col("runtimeMinutes").alias("RuntimeMinutes"),
        ctx.ts().alias("EffectiveDate"), F.lit(OPEN_END).cast("timestamp").alias("EndDate"),
        F.lit(True).alias("IsCurrent"), ctx.ts().alias("CreatedDate"),
        ctx.ts().alias("ModifiedDate")), ctx)


# ------------------------------------------------------------------- bridges

def genre_links(titles_keyed: DataFrame) -> DataFrame:
    """(TitleKey, GenreOrder, item) for every listed genre of every current title."""
    return explode_positions(titles_keyed.select("TitleKey", "genres"), "genres", "item",
                             "GenreOrder").select("TitleKey", "GenreOrder", "item")


def bridge_title_genre(titles_keyed: DataFrame, genres: DataFrame, ctx: RunContext) -> DataFrame:
    """Title to genre links with the 0-based list position; unmatched items dropped."""
    lookup = broadcast_if_small(genres.select("GenreKey", F.col("GenreName").alias("item")))
    links = genre_links(titles_keyed).join(lookup, "item").select("TitleKey", "GenreKey", "GenreOrder")
    keyed = dense_keys(links, ["TitleKey", "GenreOrder"], "TitleGenreKey")
    return with_gold_audit(keyed, ctx)


def bridge_profession(names_keyed: DataFrame, professions: DataFrame, ctx: RunContext) -> DataFrame:
    """Person to profession links; the first listed profession is primary."""
    items = explode_positions(names_keyed.select("NameKey", "primaryProfession"),
                              "primaryProfession", "item", "position")
    lookup = broadcast_if_small(professions.select("ProfessionKey", F.col("Profession").alias("item")))
    links = items.join(lookup, "item").select(
        "ProfessionKey", "NameKey", F.when(F.col("position") == 0, 1).otherwise(0).alias("IsPrimary"),
        "position")
    keyed = dense_keys(links, ["NameKey", "position"], "titleProfessionKey")
    return with_gold_audit(keyed.drop("position"), ctx)


def crew_items(silver_crew: DataFrame) -> DataFrame:
    """(tconst, CrewKey, list column, item) for every named director and writer."""
    stacked = stack_roles(silver_crew, {c: r for c, r in CREW_ROLES.items()}, ["tconst"],
                          role="CrewKey", values="list")
    roles = F.create_map(*[x for c, r in CREW_ROLES.items() for x in (F.lit(r), F.lit(c))])
    return (explode_items(stacked, "list", "item", CREW_EMPTY_ITEMS)
            .select("tconst", "CrewKey", roles[F.col("CrewKey")].alias("list_column"), "item"))


def has_crew_item() -> Column:
    """Whether a silver crew row names any director or writer."""
    def named(item: Column) -> Column:
        return (F.trim(item) != "") & ~F.lower(F.trim(item)).isin([i.lower() for i in CREW_EMPTY_ITEMS])
    return F.coalesce(F.exists(split_list("directors"), named), F.lit(False)) | F.coalesce(
        F.exists(split_list("writers"), named), F.lit(False))


def bridge_title_crew(silver_crew: DataFrame, titles: DataFrame, names: DataFrame,
                      ctx: RunContext) -> DataFrame:
    """Title to person links per crew role; items that resolve to no person are dropped."""
    items = crew_items(silver_crew)
    with_title = resolve_key(items.drop("list_column"), titles, "tconst", "Tconst", "TitleKey").drop("tconst")
    with_name = resolve_key_salted(with_title, names, "item", "NCONST", "NameKey",
                                   hot=stored_hot_keys(items, "item"))
    links = with_name.select(_key("CrewKey").alias("CrewKey"), "TitleKey", "NameKey")
    return with_gold_audit(dense_keys(links, ["TitleKey", "CrewKey", "NameKey"], "titleCrewKey"), ctx)


def bridge_akas(silver_akas: DataFrame, titles: DataFrame, regions: DataFrame,
                languages: DataFrame, ctx: RunContext) -> DataFrame:
    """Localised titles of current titles; unknown or former codes map to ``-9999``."""
    rows = resolve_key(silver_akas, titles, "titleId", "Tconst", "TitleKey")
    rows = resolve_or_unknown(rows, regions, "region", "RegionCode", "RegionKey")
    rows = resolve_or_unknown(rows, languages, "language", "LanguageCode", "LanguageKey")
    links = rows.select("TitleKey", "RegionKey", "LanguageKey", F.col("title").alias("AkasTitle"),
                        F.col("isOriginalTitle").alias("IsOriginalTitle"), "ordering")
    keyed = dense_keys(links, ["TitleKey", "RegionKey", "LanguageKey", "ordering"], "TitleAkasKey")
    return with_gold_audit(keyed.drop("ordering"), ctx)


# --------------------------------------------------------------------- facts

def dim_principals(silver_credits: DataFrame, titles: DataFrame, names: DataFrame,
                   ctx: RunContext) -> DataFrame:
    """Credits whose title and person both resolve."""
    # Only what the table keeps goes through the lookups, which hash and shuffle whole rows.
    rows = silver_credits.select("tconst", "nconst", "ordering", "category", "job", "characters")
    rows = resolve_key(rows, titles, "tconst", "Tconst", "TitleKey").drop("tconst")
    rows = resolve_key_salted(rows, names, "nconst", "NCONST", "NameKey",
                              hot=stored_hot_keys(silver_credits, "nconst"))
    credits = rows.select("NameKey", "TitleKey", F.col("ordering").cast("int").alias("Ordering"),
                          F.col("category").alias("Category"), F.col("job").alias("Job"),
                          F.col("characters").alias("Characters"))
    keyed = dense_keys(credits, ["TitleKey", "Ordering", "NameKey", "Category", "Job", "Characters"],
                       "PrincipalKey")
    return with_gold_audit(keyed.withColumn("ModifiedDate", ctx.ts()), ctx)


def fact_title_ratings(silver_ratings: DataFrame, titles: DataFrame, ctx: RunContext) -> DataFrame:
    """Ratings of current titles; NULL measures kept."""
    rows = resolve_key(silver_ratings, titles, "tconst", "Tconst", "TitleKey")
    facts = rows.select("TitleKey", F.col("averageRating").alias("AverageRating"),
                        F.col("numVotes").alias("NumVotes"))
    return with_gold_audit(dense_keys(facts, ["TitleKey", "AverageRating", "NumVotes"], "RatingKey"), ctx)


def fact_episodes(silver_episodes: DataFrame, titles: DataFrame, ctx: RunContext) -> DataFrame:
    """Episodes whose own id and series id both resolve to current titles."""
    rows = silver_episodes.select("tconst", "parentTconst", "seasonNumber", "episodeNumber")
    rows = resolve_key(rows, titles, "tconst", "Tconst", "TitleKey").drop("tconst")
    rows = resolve_key_salted(rows, titles, "parentTconst", "Tconst", "TitleKey", alias="SeriesTitleKey",
                              hot=stored_hot_keys(silver_episodes, "parentTconst"))
    facts = rows.select("TitleKey", "SeriesTitleKey", F.col("seasonNumber").alias("SeasonNumber"),
                        F.col("episodeNumber").alias("EpisodeNumber"))
    keyed = dense_keys(facts, ["SeriesTitleKey", "TitleKey", "SeasonNumber", "EpisodeNumber"],
                       "EpisodeKey")
    return with_gold_audit(keyed, ctx)


# ------------------------------------------------------------------ calendar

def dim_date(titles: DataFrame) -> DataFrame:
    """Calendar dimension covering every day of the known release years of the titles.

    ``DateKey`` is ``YYYYMMDD``.  Days come from a distributed range, so only
    the two boundary years reach the driver.
    """
    spark = titles.sparkSession
    # A year outside the calendar's 1 to 9999 is as good as unknown.
    years = titles.filter(F.col("ReleaseYear").between(1, 9999)).agg(
        F.min("ReleaseYear").alias("lo"), F.max("ReleaseYear").alias("hi")).first()
    if years["lo"] is None:
        return spark.createDataFrame([], "DateKey int, FullDate date, Year int, Quarter int, Month int, "
                                         "MonthName string, Day int, DayOfWeek int, DayName string, "
                                         "WeekOfYear int, IsWeekend boolean")
    import datetime as _dt
    start = _dt.date(years["lo"], 1, 1)
    days = (_dt.date(years["hi"], 12, 31) - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("FullDate")).select(
        F.date_format("FullDate", "yyyyMMdd").cast("int").alias("DateKey"), "FullDate",
        F.year("FullDate").alias("Year"), F.quarter("FullDate").alias("Quarter"),
        F.month("FullDate").alias("Month"), F.date_format("FullDate", "MMMM").alias("MonthName"),
        F.dayofmonth("FullDate").alias("Day"), F.dayofweek("FullDate").alias("DayOfWeek"),
        F.date_format("FullDate", "EEEE").alias("DayName"), F.weekofyear("FullDate").alias("WeekOfYear"),
        F.dayofweek("FullDate").isin(1, 7).alias("IsWeekend"))

"""Reference SQL for the catalogue queries, as plain single-process SQL (DuckDB dialect).

Each constant computes one query's result from the raw source tables,
registered as views under their own names, without Spark: cleansing,
survivors, surrogate keys and lookups are written out row-by-row with
window functions.  The tests run both sides on the same tables and compare.
Text and ordering follow Spark: binary string order, NULLs first.
"""

from __future__ import annotations

from cinestar.plans.model import LIST_COLUMNS, SOURCE_KEYS, SOURCES


def _nul(c: str) -> str:
    return f"CASE WHEN {c} = '\\N' THEN NULL ELSE {c} END"


def _missing(c: str, extra: tuple[str, ...] = ()) -> str:
    markers = ", ".join(f"'{m}'" for m in ("", "\\n", "none") + extra)
    return f"({c} IS NULL OR lower(trim({c}, ' ')) IN ({markers}))"


def _int(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END)")


def _sent(c: str) -> str:
    return f"coalesce({_int(c)}, -9999)"


# Unicode title case of letters whose title form is not their upper-case form
# (ligatures, digraphs, sharp s).  Like Spark's initcap, the first letter of a
# word is title-cased as delivered and the rest of the word lower-cased.
TITLE_CASE_SPECIALS = {"ß": "Ss", "ﬀ": "Ff", "ﬁ": "Fi", "ﬂ": "Fl", "ﬃ": "Ffi", "ﬄ": "Ffl", "ﬅ": "St", "ﬆ": "St",
                       "Ǆ": "ǅ", "ǅ": "ǅ", "ǆ": "ǅ", "Ǉ": "ǈ", "ǈ": "ǈ", "ǉ": "ǈ", "Ǌ": "ǋ", "ǋ": "ǋ", "ǌ": "ǋ",
                       "Ǳ": "ǲ", "ǲ": "ǲ", "ǳ": "ǲ"}


# Unicode lower case that is longer than one letter: dotted capital I.
LOWER_CASE_SPECIALS = {"\u0130": "i\u0307"}


def _lower(x: str) -> str:
    for k, v in LOWER_CASE_SPECIALS.items():
        x = f"replace({x}, '{k}', '{v}')"
    return f"lower({x})"


def _title_char(c: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TITLE_CASE_SPECIALS.items())
    return f"(CASE {c} {cases} ELSE upper({c}) END)"


def _initcap(x: str) -> str:
    return (f"array_to_string(list_transform(string_split({x}, ' '), "
            f"lambda w: {_title_char('w[1:1]')} || {_lower('w[2:]')}), ' ')")


def _text(c: str, case: str, extra: tuple[str, ...] = ()) -> str:
    t = f"trim({c}, ' ')"
    cased = {"initcap": _initcap(t), "lower": f"lower({t})", "upper": f"upper({t})", "keep": t}[case]
    return f"(CASE WHEN {_missing(c, extra)} THEN 'Unknown' ELSE {cased} END)"


def _characters(c: str) -> str:
    return (f"(CASE WHEN {_missing(c)} THEN 'Unknown' "
            f"WHEN coalesce(json_valid({c}), false) AND json_type({c}) = 'ARRAY' "
            f"THEN array_to_string(from_json({c}, '[\"VARCHAR\"]'), ',') "
            f"ELSE regexp_replace(regexp_replace({c}, '^\\[\"', ''), '\"\\]$', '') END)")


def _rating(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(trim({c}, ' ') AS FLOAT) END)")


def _bronze(source: str) -> str:
    cols = ", ".join(f"{_nul(c)} AS {c}" for c in SOURCES[source])
    return f"b_{source} AS (SELECT {cols} FROM {source})"


_KEY = "CAST(row_number() OVER (ORDER BY {order}) AS DECIMAL(10,0))"


def _key(order: str) -> str:
    return _KEY.format(order=order)


SILVER_CTES = {
    "title_basics": (
        "s_title_basics AS (SELECT tconst, " + _text("titleType", "lower") + " AS titleType, "
        + _text("primaryTitle", "initcap") + " AS primaryTitle, " + _text("originalTitle", "initcap")
        + " AS originalTitle, coalesce(" + _int("isAdult") + ", 0) AS isAdult, " + _sent("startYear")
        + " AS startYear, " + _sent("endYear") + " AS endYear, " + _sent("runtimeMinutes")
        + " AS runtimeMinutes, " + _text("genres", "keep") + " AS genres FROM b_title_basics "
        "WHERE tconst IS NOT NULL)"),
    "name_basics": (
        "s_name_basics AS (SELECT nconst, " + _text("primaryName", "initcap") + " AS primaryName, "
        + _sent("birthYear") + " AS birthYear, " + _sent("deathYear") + " AS deathYear, "
        + _text("primaryProfession", "lower") + " AS primaryProfession, " + _text("knownForTitles", "lower")
        + " AS knownForTitles FROM b_name_basics WHERE nconst IS NOT NULL)"),
    "title_crew": (
        "s_title_crew AS (SELECT tconst, " + _text("directors", "lower") + " AS directors, "
        + _text("writers", "lower") + " AS writers FROM b_title_crew WHERE tconst IS NOT NULL)"),
    "title_episode": (
        "s_title_episode AS (SELECT tconst, parentTconst, " + _sent("seasonNumber") + " AS seasonNumber, "
        + _sent("episodeNumber") + " AS episodeNumber FROM b_title_episode "
        "WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL)"),
    "title_principals": (
        "s_title_principals AS (SELECT tconst, CAST(" + _int("ordering") + " AS BIGINT) AS ordering, nconst, "
        + _text("category", "lower") + " AS category, " + _text("job", "keep", ("null", "n/a"))
        + " AS job, " + _characters("characters") + " AS characters FROM b_title_principals "
        "WHERE tconst IS NOT NULL AND nconst IS NOT NULL)"),
    "title_ratings": (
        "s_title_ratings AS (SELECT tconst, " + _rating("averageRating") + " AS averageRating, "
        + _int("numVotes") + " AS numVotes FROM b_title_ratings WHERE NOT " + _missing("tconst") + ")"),
    "title_akas": (
        "s_title_akas AS (SELECT titleId, " + _int("ordering") + " AS ordering, " + _text("title", "initcap")
        + " AS title, " + _text("region", "upper") + " AS region, " + _text("language", "lower")
        + " AS language, " + _text("types", "lower") + " AS types, " + _text("attributes", "keep")
        + " AS attributes, coalesce(" + _int("isOriginalTitle") + ", 0) AS isOriginalTitle "
        "FROM b_title_akas WHERE titleId IS NOT NULL)"),
}

_T_ORDER = ("titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres")
_N_ORDER = "primaryName, birthYear, deathYear, primaryProfession, knownForTitles"


def _nf(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


GOLD_CTES = {
    "titles": (
        "titles AS (SELECT " + _key("tconst ASC NULLS FIRST") + " AS TitleKey, * FROM ("
        "SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY " + _nf(_T_ORDER) + ") AS rn "
        "FROM s_title_basics) WHERE rn = 1)"),
    "names": (
        "names AS (SELECT " + _key("nconst ASC NULLS FIRST") + " AS NameKey, * FROM ("
        "SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY " + _nf(_N_ORDER) + ") AS rn "
        "FROM s_name_basics) WHERE rn = 1)"),
    "dim_title": (
        "dim_title AS (SELECT TitleKey, tconst AS Tconst, titleType AS TitleType, primaryTitle AS PrimaryTitle, "
        "originalTitle AS OriginalTitle, isAdult AS IsAdult, startYear AS ReleaseYear, endYear AS EndYear, "
        "runtimeMinutes AS RuntimeMinutes, true AS IsCurrent FROM titles)"),
    "dim_name": (
        "dim_name AS (SELECT NameKey, nconst AS NCONST, primaryName AS PrimaryName, birthYear AS BirthYear, "
        "deathYear AS DeathYear FROM names)"),
    "dim_genre": (
        "dim_genre AS (SELECT " + _key("GenreName") + " AS GenreKey, GenreName FROM ("
        "SELECT DISTINCT trim(g, ' ') AS GenreName FROM s_title_basics, unnest(string_split(genres, ',')) u(g) "
        "WHERE trim(g, ' ') <> ''))"),
    "dim_profession": (
        "dim_profession AS (SELECT " + _key("Profession") + " AS ProfessionKey, Profession FROM ("
        "SELECT DISTINCT trim(g, ' ') AS Profession FROM s_name_basics, "
        "unnest(string_split(primaryProfession, ',')) u(g) WHERE trim(g, ' ') <> ''))"),
    "dim_crew": "dim_crew AS (SELECT * FROM (VALUES (1::DECIMAL(10,0), 'director'), (2::DECIMAL(10,0), 'writer')) v(CrewKey, Crew_Role))",
    "bridge_title_genre": (
        "bridge_title_genre AS (SELECT " + _key("TitleKey, GenreOrder") + " AS TitleGenreKey, TitleKey, GenreKey, "
        "GenreOrder FROM (SELECT t.TitleKey, CAST(i - 1 AS INTEGER) AS GenreOrder, "
        "trim(string_split(t.genres, ',')[i], ' ') AS item FROM titles t, "
        "range(1, len(string_split(t.genres, ',')) + 1) r(i) WHERE t.genres <> 'Unknown') x "
        "JOIN dim_genre g ON g.GenreName = x.item)"),
    "bridge_profession": (
        "bridge_profession AS (SELECT " + _key("NameKey, pos") + " AS titleProfessionKey, ProfessionKey, NameKey, "
        "CASE WHEN pos = 0 THEN 1 ELSE 0 END AS IsPrimary FROM (SELECT n.NameKey, i - 1 AS pos, "
        "trim(string_split(n.primaryProfession, ',')[i], ' ') AS item FROM names n, "
        "range(1, len(string_split(n.primaryProfession, ',')) + 1) r(i) WHERE n.primaryProfession <> 'Unknown') x "
        "JOIN dim_profession p ON p.Profession = x.item)"),
    "bridge_title_crew": (
        "crew_items AS (SELECT tconst, CrewKey, trim(item, ' ') AS item FROM ("
        "SELECT tconst, 1 AS CrewKey, unnest(string_split(directors, ',')) AS item FROM s_title_crew UNION ALL "
        "SELECT tconst, 2 AS CrewKey, unnest(string_split(writers, ',')) AS item FROM s_title_crew) "
        "WHERE trim(item, ' ') <> '' AND lower(trim(item, ' ')) NOT IN ('unknown', '\\n')), "
        "bridge_title_crew AS (SELECT " + _key("t.TitleKey, c.CrewKey, n.NameKey") + " AS titleCrewKey, "
        "CAST(c.CrewKey AS DECIMAL(10,0)) AS CrewKey, t.TitleKey, n.NameKey FROM crew_items c "
        "JOIN dim_title t ON t.Tconst = c.tconst JOIN dim_name n ON n.NCONST = c.item)"),
    "dim_principals": (
        "dim_principals AS (SELECT " + _key("t.TitleKey, CAST(p.ordering AS INTEGER) NULLS FIRST, n.NameKey, "
                                           "p.category, p.job, p.characters")
        + " AS PrincipalKey, n.NameKey, t.TitleKey, CAST(p.ordering AS INTEGER) AS Ordering, "
        "p.category AS Category, p.job AS Job, p.characters AS Characters FROM s_title_principals p "
        "JOIN dim_title t ON t.Tconst = p.tconst JOIN dim_name n ON n.NCONST = p.nconst)"),
    "fact_title_ratings": (
        "fact_title_ratings AS (SELECT " + _key("t.TitleKey, r.averageRating NULLS FIRST, r.numVotes NULLS FIRST")
        + " AS RatingKey, t.TitleKey, r.averageRating AS AverageRating, r.numVotes AS NumVotes "
        "FROM s_title_ratings r JOIN dim_title t ON t.Tconst = r.tconst)"),
    "fact_episodes": (
        "fact_episodes AS (SELECT " + _key("s.TitleKey, t.TitleKey, e.seasonNumber, e.episodeNumber")
        + " AS EpisodeKey, t.TitleKey, s.TitleKey AS SeriesTitleKey, e.seasonNumber AS SeasonNumber, "
        "e.episodeNumber AS EpisodeNumber FROM s_title_episode e JOIN dim_title t ON t.Tconst = e.tconst "
        "JOIN dim_title s ON s.Tconst = e.parentTconst)"),
    "title_rating": (
        "title_rating AS (SELECT TitleKey, arg_max(CAST(AverageRating AS DECIMAL(12,1)), "
        "(coalesce(NumVotes, -2147483648), CAST(AverageRating AS DECIMAL(12,1)))) AS rating, "
        "max(NumVotes) AS NumVotes FROM fact_title_ratings WHERE AverageRating IS NOT NULL GROUP BY TitleKey)"),
}

# Layers each gold CTE needs, in definition order.
_NEEDS = {
    "titles": ["s:title_basics"], "names": ["s:name_basics"], "dim_title": ["titles"],
    "dim_name": ["names"], "dim_genre": ["s:title_basics"], "dim_profession": ["s:name_basics"],
    "dim_crew": [], "bridge_title_genre": ["titles", "dim_genre"],
    "bridge_profession": ["names", "dim_profession"],
    "bridge_title_crew": ["s:title_crew", "dim_title", "dim_name"],
    "dim_principals": ["s:title_principals", "dim_title", "dim_name"],
    "fact_title_ratings": ["s:title_ratings", "dim_title"],
    "fact_episodes": ["s:title_episode", "dim_title"], "title_rating": ["fact_title_ratings"],
}


def with_layers(needed: list[str], body: str) -> str:
    """``WITH`` the bronze, silver and gold layers ``needed`` (and their dependencies), then ``body``."""
    order: list[str] = []

    def visit(n):
        if n in order:
            return
        for d in _NEEDS.get(n, []):
            visit(d)
        order.append(n)

    for n in needed:
        visit(n)
    ctes = []
    for n in order:
        if n.startswith("s:"):
            src = n[2:]
            ctes += [_bronze(src), SILVER_CTES[src]]
        else:
            ctes.append(GOLD_CTES[n])
    return "WITH " + ",\n".join(ctes) + "\n" + body


ADULT_SPLIT_SQL = with_layers(["dim_title"], "SELECT IsAdult, count(*) AS title_count FROM dim_title GROUP BY IsAdult")

TITLES_IN_YEAR_SQL = with_layers(
    ["dim_title"], "SELECT Tconst, PrimaryTitle, TitleType FROM dim_title WHERE ReleaseYear = 2023")

TITLE_GENRES_SQL = with_layers(
    ["bridge_title_genre", "dim_title"],
    "SELECT t.Tconst, t.PrimaryTitle, g.GenreName, b.GenreOrder FROM bridge_title_genre b "
    "JOIN dim_title t USING (TitleKey) JOIN dim_genre g USING (GenreKey)")

TITLES_BY_GENRE_SQL = with_layers(
    ["bridge_title_genre", "dim_title"],
    "SELECT t.Tconst, t.PrimaryTitle, t.ReleaseYear, min(b.GenreOrder) AS GenreOrder FROM bridge_title_genre b "
    "JOIN dim_genre g USING (GenreKey) JOIN dim_title t USING (TitleKey) WHERE g.GenreName = 'Drama' "
    "GROUP BY ALL")

CREW_OF_TITLE_SQL = with_layers(
    ["bridge_title_crew", "dim_crew"],
    "SELECT t.Tconst, t.PrimaryTitle, n.PrimaryName AS DirectorName, c.Crew_Role FROM bridge_title_crew b "
    "JOIN dim_title t USING (TitleKey) JOIN dim_name n USING (NameKey) JOIN dim_crew c USING (CrewKey) "
    "ORDER BY t.Tconst, c.Crew_Role, DirectorName")

_PRINCIPALS = "FROM dim_principals p JOIN dim_title t USING (TitleKey)"

TITLE_CATEGORIES_SQL = with_layers(
    ["dim_principals"], f"SELECT t.Tconst, p.Category, count(*) AS credit_count {_PRINCIPALS} GROUP BY ALL")

TITLE_JOBS_SQL = with_layers(
    ["dim_principals"], f"SELECT DISTINCT t.Tconst, p.Job {_PRINCIPALS} WHERE p.Job <> 'Unknown'")

TITLE_CHARACTERS_SQL = with_layers(
    ["dim_principals"], f"SELECT DISTINCT t.Tconst, p.Characters {_PRINCIPALS} WHERE p.Characters <> 'Unknown'")

CREW_DIVERSITY_SQL = with_layers(
    ["dim_principals"],
    f"SELECT t.Tconst, count(DISTINCT p.NameKey) AS people_count, count(DISTINCT p.Category) AS category_count "
    f"{_PRINCIPALS} GROUP BY ALL")

CREW_POPULARITY_SQL = with_layers(
    ["bridge_title_crew", "fact_title_ratings", "dim_crew"],
    "SELECT Crew_Role, NCONST, PrimaryName, total_votes, CAST(rk AS INTEGER) AS rank FROM ("
    "SELECT c.Crew_Role, n.NCONST, n.PrimaryName, x.total_votes, "
    "rank() OVER (PARTITION BY c.Crew_Role ORDER BY x.total_votes DESC) AS rk FROM ("
    "SELECT l.CrewKey, l.NameKey, CAST(sum(coalesce(v.votes, 0)) AS BIGINT) AS total_votes FROM "
    "(SELECT DISTINCT CrewKey, NameKey, TitleKey FROM bridge_title_crew) l LEFT JOIN "
    "(SELECT TitleKey, max(NumVotes) AS votes FROM fact_title_ratings GROUP BY TitleKey) v USING (TitleKey) "
    "GROUP BY ALL) x JOIN dim_crew c USING (CrewKey) JOIN dim_name n USING (NameKey)) WHERE rk <= 10")

PROLIFIC_PEOPLE_SQL = with_layers(
    ["bridge_title_crew", "dim_principals"],
    "SELECT role, NCONST, PrimaryName, title_count, CAST(rk AS INTEGER) AS rank FROM ("
    "SELECT x.role, n.NCONST, n.PrimaryName, x.title_count, "
    "rank() OVER (PARTITION BY x.role ORDER BY x.title_count DESC) AS rk FROM ("
    "SELECT role, NameKey, count(DISTINCT TitleKey) AS title_count FROM ("
    "SELECT CASE WHEN CrewKey = 1 THEN 'director' ELSE 'writer' END AS role, NameKey, TitleKey "
    "FROM bridge_title_crew UNION ALL SELECT 'actor', NameKey, TitleKey FROM dim_principals "
    "WHERE Category IN ('actor', 'actress')) GROUP BY ALL) x JOIN dim_name n USING (NameKey)) WHERE rk <= 10")

PERSON_PROFESSIONS_SQL = with_layers(
    ["bridge_profession", "dim_name"],
    "SELECT DISTINCT n.NCONST, n.PrimaryName, p.Profession, b.IsPrimary FROM bridge_profession b "
    "JOIN dim_profession p USING (ProfessionKey) JOIN dim_name n USING (NameKey)")

MULTI_PROFESSION_PEOPLE_SQL = with_layers(
    ["bridge_profession", "dim_name"],
    "SELECT n.NCONST, n.PrimaryName, count(DISTINCT b.ProfessionKey) AS profession_count "
    "FROM bridge_profession b JOIN dim_name n USING (NameKey) GROUP BY ALL HAVING count(DISTINCT b.ProfessionKey) >= 2")

EPISODES_PER_SEASON_SQL = with_layers(
    ["fact_episodes"],
    "SELECT t.Tconst AS SeriesTconst, t.PrimaryTitle AS SeriesTitle, e.SeasonNumber, count(*) AS EpisodeCount "
    "FROM fact_episodes e JOIN dim_title t ON t.TitleKey = e.SeriesTitleKey WHERE e.SeasonNumber <> -9999 "
    "GROUP BY ALL ORDER BY SeriesTconst, SeasonNumber")

SEASON_DISTRIBUTION_SQL = with_layers(
    ["fact_episodes"],
    "SELECT SeasonNumber, count(*) AS episode_count FROM fact_episodes WHERE SeasonNumber > 0 "
    "GROUP BY ALL ORDER BY SeasonNumber")

SERIES_SIZE_VS_RATING_SQL = with_layers(
    ["fact_episodes", "title_rating"],
    "SELECT count(*) AS series_count, "
    "CASE WHEN stddev_samp(seasons) > 0 AND stddev_samp(r) > 0 THEN covar_samp(seasons, r) / "
    "(stddev_samp(seasons) * stddev_samp(r)) END AS corr_seasons_rating, "
    "CASE WHEN stddev_samp(episodes) > 0 AND stddev_samp(r) > 0 THEN covar_samp(episodes, r) / "
    "(stddev_samp(episodes) * stddev_samp(r)) END AS corr_episodes_rating FROM ("
    "SELECT s.*, CAST(tr.rating AS DOUBLE) AS r FROM (SELECT SeriesTitleKey AS TitleKey, "
    "CAST(count(DISTINCT CASE WHEN SeasonNumber <> -9999 THEN SeasonNumber END) AS DOUBLE) AS seasons, "
    "CAST(count(*) AS DOUBLE) AS episodes FROM fact_episodes GROUP BY 1) s JOIN title_rating tr USING (TitleKey))")

_MOVIES = "dim_title t WHERE t.TitleType = 'movie'"

TOP_RATED_MOVIES_OF_YEAR_SQL = with_layers(
    ["fact_title_ratings", "bridge_title_genre"],
    "SELECT t.PrimaryTitle, t.ReleaseYear, g.GenreName, f.AverageRating, f.NumVotes FROM fact_title_ratings f "
    "JOIN dim_title t USING (TitleKey) JOIN bridge_title_genre b ON b.TitleKey = f.TitleKey AND b.GenreOrder = 0 "
    "JOIN dim_genre g ON g.GenreKey = b.GenreKey WHERE t.TitleType = 'movie' AND t.ReleaseYear = 2023 "
    "AND f.NumVotes >= 1000 ORDER BY f.AverageRating DESC, f.NumVotes DESC, t.Tconst LIMIT 10")

TOP_RATED_BY_YEAR_GENRE_SQL = with_layers(
    ["title_rating", "bridge_title_genre"],
    "SELECT ReleaseYear, GenreName, CAST(position AS INTEGER) AS position, Tconst, PrimaryTitle, "
    "CAST(rating AS DECIMAL(3,1)) AS AverageRating, NumVotes FROM (SELECT t.ReleaseYear, g.GenreName, t.Tconst, "
    "t.PrimaryTitle, r.rating, r.NumVotes, row_number() OVER (PARTITION BY t.ReleaseYear, g.GenreName "
    "ORDER BY r.rating DESC, r.NumVotes DESC, t.Tconst) AS position FROM title_rating r "
    "JOIN dim_title t USING (TitleKey) JOIN (SELECT DISTINCT TitleKey, GenreKey FROM bridge_title_genre) b "
    "USING (TitleKey) JOIN dim_genre g USING (GenreKey) WHERE t.TitleType = 'movie' AND t.ReleaseYear <> -9999 "
    "AND r.NumVotes >= 1000) WHERE position <= 10")

RATING_TREND_SQL = with_layers(
    ["title_rating", "dim_title"],
    "SELECT ReleaseYear, count(*) AS rated_titles, CAST(round(avg(rating), 2) AS DOUBLE) AS avg_rating, "
    "round(quantile_cont(CAST(rating AS DOUBLE), 0.25), 6) AS p25, "
    "round(quantile_cont(CAST(rating AS DOUBLE), 0.5), 6) AS median, "
    "round(quantile_cont(CAST(rating AS DOUBLE), 0.75), 6) AS p75 FROM title_rating JOIN dim_title USING (TitleKey) "
    "WHERE ReleaseYear <> -9999 GROUP BY ReleaseYear ORDER BY ReleaseYear")

RATING_BY_GENRE_SQL = with_layers(
    ["title_rating", "bridge_title_genre"],
    "SELECT g.GenreName, count(*) AS rated_titles, CAST(round(avg(r.rating), 2) AS DOUBLE) AS avg_rating, "
    "round(quantile_cont(CAST(r.rating AS DOUBLE), 0.5), 6) AS median_rating FROM title_rating r "
    "JOIN (SELECT DISTINCT TitleKey, GenreKey FROM bridge_title_genre) b USING (TitleKey) "
    "JOIN dim_genre g USING (GenreKey) GROUP BY g.GenreName ORDER BY avg_rating DESC, g.GenreName")

TOP_DIRECTORS_BY_GENRE_SQL = with_layers(
    ["title_rating", "bridge_title_genre", "bridge_title_crew"],
    "SELECT GenreName, NCONST, PrimaryName, rated_titles, avg_rating, CAST(rk AS INTEGER) AS rank FROM ("
    "SELECT g.GenreName, n.NCONST, n.PrimaryName, x.rated_titles, x.avg_rating, "
    "rank() OVER (PARTITION BY x.GenreKey ORDER BY x.avg_rating DESC) AS rk FROM ("
    "SELECT b.GenreKey, d.NameKey, count(*) AS rated_titles, CAST(sum(r.rating) AS DOUBLE) / count(*) AS avg_rating "
    "FROM (SELECT DISTINCT NameKey, TitleKey FROM bridge_title_crew WHERE CrewKey = 1) d "
    "JOIN (SELECT DISTINCT TitleKey, GenreKey FROM bridge_title_genre) b USING (TitleKey) "
    "JOIN title_rating r USING (TitleKey) GROUP BY ALL HAVING count(*) >= 3) x "
    "JOIN dim_genre g USING (GenreKey) JOIN dim_name n USING (NameKey)) WHERE rk <= 10")

RATING_COVERAGE_SQL = with_layers(
    ["fact_title_ratings"],
    "SELECT r.rated_titles, c.current_titles, CAST(round(100 * CAST(r.rated_titles AS DECIMAL(38,10)) / "
    "nullif(c.current_titles, 0), 1) AS DOUBLE) AS coverage_pct FROM "
    "(SELECT count(DISTINCT TitleKey) AS rated_titles FROM fact_title_ratings) r, "
    "(SELECT count(*) AS current_titles FROM dim_title WHERE IsCurrent) c")

RATING_SUMMARY_SQL = with_layers(
    ["fact_title_ratings"],
    "SELECT CAST(min(CAST(AverageRating AS DECIMAL(12,1))) AS DECIMAL(3,1)) AS min_rating, "
    "CAST(max(CAST(AverageRating AS DECIMAL(12,1))) AS DECIMAL(3,1)) AS max_rating, "
    "CAST(round(avg(CAST(AverageRating AS DECIMAL(12,1))), 2) AS DECIMAL(5,2)) AS avg_rating, "
    "CAST(sum(NumVotes) AS BIGINT) AS total_votes, count(DISTINCT TitleKey) AS rated_titles "
    "FROM fact_title_ratings")

RUNTIME_TREND_SQL = with_layers(
    ["dim_title"],
    "SELECT ReleaseYear, count(*) AS movie_count, avg(CASE WHEN RuntimeMinutes <> -9999 THEN RuntimeMinutes END) "
    f"AS avg_runtime FROM {_MOVIES} AND ReleaseYear <> -9999 GROUP BY ReleaseYear ORDER BY ReleaseYear")

RUNTIME_DISTRIBUTION_SQL = with_layers(
    ["dim_title"],
    "SELECT CAST(floor(RuntimeMinutes / 10) * 10 AS INTEGER) AS bucket_start, count(*) AS movie_count "
    f"FROM {_MOVIES} AND RuntimeMinutes <> -9999 GROUP BY 1 ORDER BY 1")

TOP_GENRES_SQL = with_layers(
    ["bridge_title_genre"],
    "SELECT CAST(rk AS INTEGER) AS rank, GenreName, title_count FROM (SELECT g.GenreName, count(*) AS title_count, "
    "row_number() OVER (ORDER BY count(*) DESC, g.GenreName) AS rk FROM bridge_title_genre b "
    "JOIN dim_genre g USING (GenreKey) GROUP BY g.GenreName) WHERE rk <= 10")

VALUE_FREQUENCIES_SQL = with_layers(
    ["s:title_basics", "s:title_principals"],
    "SELECT column_name, value, count(*) AS row_count FROM (SELECT 'titleType' AS column_name, titleType AS value "
    "FROM s_title_basics UNION ALL SELECT 'category', category FROM s_title_principals) GROUP BY ALL "
    "ORDER BY column_name, row_count DESC, value")

LIST_OUTLIER_FLAGS_SQL = with_layers(
    ["s:title_crew"],
    "SELECT tconst, director_count, writer_count, director_count > 50 AS too_many_directors, "
    "writer_count > 100 AS too_many_writers FROM (SELECT tconst, "
    "CAST(CASE WHEN directors = 'Unknown' THEN 0 ELSE len(string_split(directors, ',')) END AS INTEGER) "
    "AS director_count, CAST(CASE WHEN writers = 'Unknown' THEN 0 ELSE len(string_split(writers, ',')) END "
    "AS INTEGER) AS writer_count FROM s_title_crew) WHERE director_count > 50 OR writer_count > 100")

SOURCE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{s}' AS dataset, count(*) AS row_count, {len(c)} AS column_count FROM {s}" for s, c in SOURCES.items()]
    + ["SELECT 'TOTAL', (" + " + ".join(f"(SELECT count(*) FROM {s})" for s in SOURCES) + f"), "
       f"{sum(len(c) for c in SOURCES.values())}"])


def _profile_one(source: str, column: str) -> str:
    v = _nul(column)
    return (f"SELECT '{source}' AS dataset, '{column}' AS column_name, count(*) AS total_rows, "
            f"count(*) - count({v}) AS null_count, "
            f"CAST(round(100 * CAST(count(*) - count({v}) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS null_pct, "
            f"count(DISTINCT {v}) AS unique_count, "
            f"CAST(round(100 * CAST(count(DISTINCT {v}) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS cardinality_pct, "
            f"count(*) FILTER (WHERE trim({v}, ' ') = '') AS empty_string_count, "
            f"count(*) FILTER (WHERE lower(trim({v}, ' ')) = 'none') AS none_literal_count FROM {source}")


PROFILE_SOURCES_SQL = "\nUNION ALL\n".join(_profile_one(s, c) for s, cols in SOURCES.items() for c in cols)

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _key_profile(source: str, keys: list[str]) -> str:
    cols = ", ".join(f"{_nul(k)} AS {k}" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{source}' AS dataset, '{','.join(keys)}' AS key_columns, CAST(sum(n) AS BIGINT) AS total_rows, "
            f"CAST(coalesce(sum(n) FILTER (WHERE {any_null}), 0) AS BIGINT) AS null_key_rows, "
            f"count(*) FILTER (WHERE n > 1) AS duplicated_keys, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, "
            f"coalesce(sum(n) FILTER (WHERE {any_null}), 0) = 0 AND count(*) FILTER (WHERE n > 1) = 0 AS is_valid "
            f"FROM (SELECT {', '.join(keys)}, count(*) AS n FROM (SELECT {cols} FROM {source}) GROUP BY ALL)")


PROFILE_SOURCE_KEYS_SQL = _union([_key_profile(s, k) for s, k in SOURCE_KEYS.items()])

_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

LIKELY_NUMERIC_COLUMNS_SQL = _union([
    f"SELECT '{s}' AS dataset, '{c}' AS column_name, count({_nul(c)}) AS non_null, "
    f"count(*) FILTER (WHERE regexp_full_match(trim({_nul(c)}, ' '), {_NUMBER})) AS numeric, "
    f"coalesce(count(*) FILTER (WHERE regexp_full_match(trim({_nul(c)}, ' '), {_NUMBER})) > 0.8 * count({_nul(c)}), "
    f"false) AS likely_numeric FROM {s}"
    for s, cols in SOURCES.items() for c in cols])

COLUMN_SAMPLE_VALUES_SQL = _union([
    f"SELECT '{s}' AS dataset, '{c}' AS column_name, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS sample_rank, "
    f"v AS value FROM (SELECT DISTINCT {_nul(c)} AS v FROM {s} WHERE {_nul(c)} IS NOT NULL) "
    f"QUALIFY row_number() OVER (ORDER BY v) <= 5"
    for s, cols in SOURCES.items() for c in cols])

COLUMN_QUALITY_FLAGS_SQL = (
    "SELECT dataset, column_name, null_pct, empty_string_count, none_literal_count FROM ("
    + PROFILE_SOURCES_SQL + ") WHERE null_count > 0 OR empty_string_count > 0 OR none_literal_count > 0 "
    "ORDER BY null_pct DESC, dataset, column_name")


def _list_profile(source: str, column: str) -> str:
    v = _nul(column)
    return (f"SELECT '{source}' AS dataset, '{column}' AS column_name, l.min_items, l.max_items, l.avg_items, "
            f"d.distinct_items, coalesce(t.top_items, []) AS top_items FROM "
            f"(SELECT CAST(min(len(string_split(v, ','))) AS INTEGER) AS min_items, "
            f"CAST(max(len(string_split(v, ','))) AS INTEGER) AS max_items, avg(len(string_split(v, ','))) AS avg_items "
            f"FROM (SELECT {v} AS v FROM {source}) WHERE v IS NOT NULL) l, "
            f"(SELECT count(DISTINCT item) AS distinct_items FROM items_{source}_{column}) d, "
            f"(SELECT list(item ORDER BY n DESC, item) AS top_items FROM (SELECT item, count(*) AS n "
            f"FROM items_{source}_{column} GROUP BY item ORDER BY n DESC, item LIMIT 10)) t")


PROFILE_LIST_COLUMNS_SQL = (
    "WITH " + ", ".join(
        f"items_{s}_{c} AS (SELECT item FROM (SELECT unnest(string_split(v, ',')) AS item FROM "
        f"(SELECT {_nul(c)} AS v FROM {s}) WHERE v IS NOT NULL) WHERE trim(item, ' ') <> '')"
        for s, c in LIST_COLUMNS)
    + "\n" + _union([_list_profile(s, c) for s, c in LIST_COLUMNS]))

_COVERAGE = [("credits_title", "title_principals", "tconst", "title_basics", "tconst"),
             ("credits_person", "title_principals", "nconst", "name_basics", "nconst"),
             ("crew_title", "title_crew", "tconst", "title_basics", "tconst"),
             ("episode_title", "title_episode", "tconst", "title_basics", "tconst"),
             ("episode_series", "title_episode", "parentTconst", "title_basics", "tconst"),
             ("ratings_title", "title_ratings", "tconst", "title_basics", "tconst"),
             ("akas_title", "title_akas", "titleId", "title_basics", "tconst")]

JOIN_COVERAGE_SQL = with_layers(
    [f"s:{src}" for src in SOURCES],
    _union([
        f"SELECT '{name}' AS join_name, count(l.k) AS left_distinct, count(r.k) AS right_distinct, "
        f"count(*) FILTER (WHERE l.k IS NOT NULL AND r.k IS NOT NULL) AS matched_distinct, "
        f"CAST(round(100 * CAST(count(*) FILTER (WHERE l.k IS NOT NULL AND r.k IS NOT NULL) AS DECIMAL(38,10)) "
        f"/ nullif(count(l.k), 0), 2) AS DOUBLE) AS match_pct, "
        f"max(l.n) FILTER (WHERE r.k IS NOT NULL) AS max_left_rows, max(r.n) FILTER (WHERE l.k IS NOT NULL) AS max_right_rows "
        f"FROM (SELECT {lc} AS k, count(*) AS n FROM s_{left} WHERE {lc} IS NOT NULL GROUP BY 1) l "
        f"FULL OUTER JOIN (SELECT {rc} AS k, count(*) AS n FROM s_{right} WHERE {rc} IS NOT NULL GROUP BY 1) r "
        f"ON l.k = r.k"
        for name, left, lc, right, rc in _COVERAGE]))

DOMAIN_CHECKS_SQL = with_layers(
    ["s:title_akas", "s:title_basics", "s:title_ratings", "s:title_principals"],
    _union([
        "SELECT 'akas_region_not_upper' AS check_name, count(*) FILTER (WHERE region <> 'Unknown' "
        "AND region <> upper(region)) AS violations FROM s_title_akas",
        "SELECT 'akas_language_not_lower', count(*) FILTER (WHERE language <> 'Unknown' AND language <> lower(language)) "
        "FROM s_title_akas",
        "SELECT 'akas_flag_not_binary', count(*) FILTER (WHERE isOriginalTitle NOT IN (0, 1)) FROM s_title_akas",
        "SELECT 'title_adult_not_binary', count(*) FILTER (WHERE isAdult NOT IN (0, 1)) FROM s_title_basics",
        "SELECT 'rating_out_of_range', count(*) FILTER (WHERE averageRating < 1 OR averageRating > 10) "
        "FROM s_title_ratings",
        "SELECT 'characters_leftover_bracket', count(*) FILTER (WHERE starts_with(characters, '[\"')) "
        "FROM s_title_principals"]))

SILVER_ROW_CONSERVATION_SQL = with_layers(
    [f"s:{src}" for src in SOURCES],
    _union([f"SELECT 'silver_{s}' AS table_name, (SELECT count(*) FROM {s}) AS bronze_rows, "
            f"(SELECT count(*) FROM {s}) - (SELECT count(*) FROM s_{s}) AS rejected_rows, "
            f"(SELECT count(*) FROM s_{s}) AS silver_rows, true AS balanced" for s in SOURCES]))

LAND_BRONZE_SQL = _union(
    [f"SELECT 'bronze_{s}' AS table_name, count(*) AS source_rows, count(*) AS bronze_rows, 'MATCH' AS status "
     f"FROM {s}" for s in SOURCES]
    + ["SELECT 'TOTAL', " + " + ".join(f"(SELECT count(*) FROM {s})" for s in SOURCES) + ", "
       + " + ".join(f"(SELECT count(*) FROM {s})" for s in SOURCES) + ", NULL"])


# Query name -> reference SQL, for the queries whose result it fully states.
REFERENCE_SQL = {
    "adult_split": ADULT_SPLIT_SQL,
    "titles_in_year": TITLES_IN_YEAR_SQL,
    "title_genres": TITLE_GENRES_SQL,
    "titles_by_genre": TITLES_BY_GENRE_SQL,
    "crew_of_title": CREW_OF_TITLE_SQL,
    "title_categories": TITLE_CATEGORIES_SQL,
    "title_jobs": TITLE_JOBS_SQL,
    "title_characters": TITLE_CHARACTERS_SQL,
    "crew_diversity": CREW_DIVERSITY_SQL,
    "crew_popularity": CREW_POPULARITY_SQL,
    "prolific_people": PROLIFIC_PEOPLE_SQL,
    "person_professions": PERSON_PROFESSIONS_SQL,
    "multi_profession_people": MULTI_PROFESSION_PEOPLE_SQL,
    "episodes_per_season": EPISODES_PER_SEASON_SQL,
    "season_distribution": SEASON_DISTRIBUTION_SQL,
    "series_size_vs_rating": SERIES_SIZE_VS_RATING_SQL,
    "top_rated_movies_of_year": TOP_RATED_MOVIES_OF_YEAR_SQL,
    "top_rated_by_year_genre": TOP_RATED_BY_YEAR_GENRE_SQL,
    "rating_trend": RATING_TREND_SQL,
    "rating_by_genre": RATING_BY_GENRE_SQL,
    "top_directors_by_genre": TOP_DIRECTORS_BY_GENRE_SQL,
    "rating_coverage": RATING_COVERAGE_SQL,
    "rating_summary": RATING_SUMMARY_SQL,
    "runtime_trend": RUNTIME_TREND_SQL,
    "runtime_distribution": RUNTIME_DISTRIBUTION_SQL,
    "top_genres": TOP_GENRES_SQL,
    "value_frequencies": VALUE_FREQUENCIES_SQL,
    "list_outlier_flags": LIST_OUTLIER_FLAGS_SQL,
    "source_overview": SOURCE_OVERVIEW_SQL,
    "profile_sources": PROFILE_SOURCES_SQL,
    "profile_source_keys": PROFILE_SOURCE_KEYS_SQL,
    "likely_numeric_columns": LIKELY_NUMERIC_COLUMNS_SQL,
    "column_sample_values": COLUMN_SAMPLE_VALUES_SQL,
    "column_quality_flags": COLUMN_QUALITY_FLAGS_SQL,
    "profile_list_columns": PROFILE_LIST_COLUMNS_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "domain_checks": DOMAIN_CHECKS_SQL,
    "silver_row_conservation": SILVER_ROW_CONSERVATION_SQL,
    "land_bronze": LAND_BRONZE_SQL,
}

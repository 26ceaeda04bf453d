"""The catalogue model as data: sources, their keys, and the gold schema.

One declaration per table drives reading, cleansing, key order, checks,
export and layout, so adding a column means editing one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw sources and their columns, in file order.
SOURCES: dict[str, list[str]] = {
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                    "knownForTitles"],
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                     "startYear", "endYear", "runtimeMinutes", "genres"],
    "title_crew": ["tconst", "directors", "writers"],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
    "title_akas": ["titleId", "ordering", "title", "region", "language", "types", "attributes",
                   "isOriginalTitle"],
}

# Declared primary key of each raw source.
SOURCE_KEYS: dict[str, list[str]] = {
    "title_basics": ["tconst"],
    "name_basics": ["nconst"],
    "title_akas": ["titleId", "ordering"],
    "title_crew": ["tconst"],
    "title_episode": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "title_ratings": ["tconst"],
}

# Comma-separated list columns of the raw sources.
LIST_COLUMNS: list[tuple[str, str]] = [
    ("name_basics", "primaryProfession"),
    ("name_basics", "knownForTitles"),
    ("title_basics", "genres"),
    ("title_crew", "directors"),
    ("title_crew", "writers"),
]

KEY = "decimal(10,0)"
TS = "timestamp"


@dataclass(frozen=True)
class GoldTable:
    """Declared warehouse table: columns with types, limits, defaults and layout."""

    name: str
    columns: list[tuple[str, str]]
    max_length: dict[str, int] = field(default_factory=dict)
    not_null: list[str] = field(default_factory=list)
    defaults: dict[str, object] = field(default_factory=dict)
    clustering: list[str] = field(default_factory=list)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def stored_name(self) -> str:
        return f"gold_{self.name}"


_AUDIT = [("loaded_by", "string"), ("load_timestamp", TS)]


def _t(name, cols, max_length=None, not_null=None, defaults=None, clustering=None):
    max_length = dict(max_length or {})
    max_length["loaded_by"] = 200
    return GoldTable(name, cols + _AUDIT, max_length, not_null or [], defaults or {},
                     clustering or [])


# The 14 gold tables in dependency order: fixed dimensions, people and
# titles, bridges, facts.  Length limits and NOT NULL columns follow the
# warehouse schema the model is published to.
GOLD_TABLES: list[GoldTable] = [
    _t("dim_genre", [("GenreKey", KEY), ("GenreName", "string")],
       {"GenreName": 100}, ["GenreKey", "GenreName"]),
    _t("dim_profession", [("ProfessionKey", KEY), ("Profession", "string")],
       {"Profession": 200}, ["ProfessionKey", "Profession"]),
    _t("dim_crew", [("CrewKey", KEY), ("Crew_Role", "string")],
       {"Crew_Role": 50}, ["CrewKey", "Crew_Role"]),
    _t("dim_region", [("RegionKey", KEY), ("RegionCode", "string"), ("RegionDescription", "string")],
       {"RegionCode": 10, "RegionDescription": 200},
       ["RegionKey", "RegionCode", "RegionDescription"]),
    _t("dim_language", [("LanguageKey", KEY), ("LanguageCode", "string"),
                        ("LanguageDescription", "string")],
       {"LanguageCode": 10, "LanguageDescription": 200},
       ["LanguageKey", "LanguageCode", "LanguageDescription"]),
    _t("dim_name", [("NameKey", KEY), ("NCONST", "string"), ("PrimaryName", "string"),
                    ("BirthYear", "int"), ("DeathYear", "int"), ("ModifiedDate", TS)],
       {"NCONST": 20, "PrimaryName": 500}, ["NameKey", "NCONST", "PrimaryName"]),
    _t("dim_title", [("TitleKey", KEY), ("Tconst", "string"), ("TitleType", "string"),
                     ("PrimaryTitle", "string"), ("OriginalTitle", "string"), ("IsAdult", "int"),
                     ("ReleaseYear", "int"), ("EndYear", "int"), ("RuntimeMinutes", "int"),
                     ("EffectiveDate", TS), ("EndDate", TS), ("IsCurrent", "boolean"),
                     ("CreatedDate", TS), ("ModifiedDate", TS)],
       {"Tconst": 20, "TitleType": 50, "PrimaryTitle": 1000, "OriginalTitle": 1000},
       ["TitleKey", "Tconst", "TitleType", "PrimaryTitle", "OriginalTitle"],
       clustering=["ReleaseYear", "TitleType"]),
    _t("dim_principals", [("PrincipalKey", KEY), ("NameKey", KEY), ("TitleKey", KEY),
                          ("Ordering", "int"), ("Category", "string"), ("Job", "string"),
                          ("Characters", "string"), ("ModifiedDate", TS)],
       {"Category": 100, "Job": 1000, "Characters": 2000},
       ["PrincipalKey", "NameKey", "TitleKey", "Category", "Job", "Characters"],
       defaults={"Job": "Unknown", "Characters": "Unknown"}, clustering=["TitleKey"]),
    _t("fact_title_ratings", [("RatingKey", KEY), ("TitleKey", KEY), ("AverageRating", "float"),
                              ("NumVotes", "int")],
       not_null=["RatingKey", "TitleKey"], clustering=["TitleKey"]),
    _t("fact_episodes", [("EpisodeKey", KEY), ("TitleKey", KEY), ("SeriesTitleKey", KEY),
                         ("SeasonNumber", "int"), ("EpisodeNumber", "int")],
       not_null=["EpisodeKey", "TitleKey", "SeriesTitleKey"], clustering=["SeriesTitleKey"]),
    _t("bridge_title_genre", [("TitleGenreKey", KEY), ("TitleKey", KEY), ("GenreKey", KEY),
                              ("GenreOrder", "int")],
       not_null=["TitleGenreKey", "TitleKey", "GenreKey"], clustering=["TitleKey", "GenreKey"]),
    _t("bridge_profession", [("titleProfessionKey", KEY), ("ProfessionKey", KEY),
                             ("NameKey", KEY), ("IsPrimary", "int")],
       not_null=["titleProfessionKey", "ProfessionKey", "NameKey"]),
    _t("bridge_title_crew", [("titleCrewKey", KEY), ("CrewKey", KEY), ("TitleKey", KEY),
                             ("NameKey", KEY)],
       not_null=["titleCrewKey", "CrewKey", "TitleKey", "NameKey"], clustering=["TitleKey"]),
    _t("bridge_akas", [("TitleAkasKey", KEY), ("TitleKey", KEY), ("RegionKey", KEY),
                       ("LanguageKey", KEY), ("AkasTitle", "string"), ("IsOriginalTitle", "int")],
       {"AkasTitle": 2000}, ["TitleAkasKey", "TitleKey", "RegionKey", "LanguageKey", "AkasTitle"],
       clustering=["TitleKey"]),
]

GOLD: dict[str, GoldTable] = {t.name: t for t in GOLD_TABLES}

# The 15 foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("dim_principals", "NameKey", "dim_name", "NameKey"),
    ("dim_principals", "TitleKey", "dim_title", "TitleKey"),
    ("fact_title_ratings", "TitleKey", "dim_title", "TitleKey"),
    ("fact_episodes", "TitleKey", "dim_title", "TitleKey"),
    ("fact_episodes", "SeriesTitleKey", "dim_title", "TitleKey"),
    ("bridge_title_genre", "TitleKey", "dim_title", "TitleKey"),
    ("bridge_title_genre", "GenreKey", "dim_genre", "GenreKey"),
    ("bridge_profession", "ProfessionKey", "dim_profession", "ProfessionKey"),
    ("bridge_profession", "NameKey", "dim_name", "NameKey"),
    ("bridge_title_crew", "CrewKey", "dim_crew", "CrewKey"),
    ("bridge_title_crew", "TitleKey", "dim_title", "TitleKey"),
    ("bridge_title_crew", "NameKey", "dim_name", "NameKey"),
    ("bridge_akas", "TitleKey", "dim_title", "TitleKey"),
    ("bridge_akas", "RegionKey", "dim_region", "RegionKey"),
    ("bridge_akas", "LanguageKey", "dim_language", "LanguageKey"),
]

# Expected row-count bands per gold table; the fixed dimensions have fixed
# bands, the others default to "any non-empty size" unless a run passes its own.
FIXED_BANDS: dict[str, tuple[int, int]] = {
    "dim_genre": (20, 35),
    "dim_profession": (40, 55),
    "dim_crew": (2, 2),
    "dim_region": (200, 300),
    "dim_language": (150, 220),
}

# Rows of each gold table after one full delivery.
DELIVERY_ROWS: dict[str, int] = {
    "dim_genre": 29, "dim_profession": 47, "dim_crew": 2, "dim_region": 245, "dim_language": 184,
    "dim_name": 15_122_182, "dim_title": 12_323_467, "dim_principals": 98_060_957,
    "fact_title_ratings": 1_641_397, "fact_episodes": 9_512_634, "bridge_title_genre": 19_175_783,
    "bridge_profession": 16_847_080, "bridge_title_crew": 23_883_164, "bridge_akas": 55_294_741,
}

"""Checks over the silver and gold layers, returned as DataFrames.

Every check is a small aggregation; results are stacked into one report.
Gates (``raise_on_*``) turn a report into a stop of the run; otherwise the
checks only report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.context import OPEN_END
from cinestar.functions.cleansing import UNKNOWN_INT, UNKNOWN_TEXT
from cinestar.functions.common import pct
from cinestar.operators.lookup import key_coverage, orphans
from cinestar.operators.profile import side_by_side, union_all
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.gold import crew_items, has_crew_item
from cinestar.plans.model import DELIVERY_ROWS, FIXED_BANDS, FOREIGN_KEYS, GOLD_TABLES

# A decimal(10,0) key cannot number more rows than this.
KEY_CAPACITY = 9_999_999_999


class CheckFailed(RuntimeError):
    """A gate found a violation that stops the run."""


def upper_name(name: str) -> str:
    return name.upper()


def _gold(cat_or_tables, name: str) -> DataFrame:
    if isinstance(cat_or_tables, Catalogue):
        return cat_or_tables.gold(name)
    return cat_or_tables[name]


# ------------------------------------------------------------ gold structure

def integrity_suite(gold) -> DataFrame:
    """Row count, duplicate primary keys and NULL primary keys per gold table.

    ``gold`` is a Catalogue or a mapping of table name to DataFrame.
    """
    parts = []
    for t in GOLD_TABLES:
        k = F.col(t.key)
        row = _gold(gold, t.name).agg(F.count(F.lit(1)).alias("row_count"),
                                      F.count_distinct(k).alias("__distinct"),
                                      F.count_if(k.isNull()).alias("null_keys"))
        parts.append(row.select(
            F.lit(upper_name(t.name)).alias("table_name"),
            F.inline(F.array(
                F.struct(F.lit("row_count").alias("check_name"), F.col("row_count").alias("value")),
                F.struct(F.lit("duplicate_keys").alias("check_name"),
                         (F.col("row_count") - F.col("__distinct")).alias("value")),
                F.struct(F.lit("null_keys").alias("check_name"), F.col("null_keys").alias("value"))))))
    return union_all(parts)


def foreign_key_checks(gold) -> DataFrame:
    """Orphan rows for each of the 15 foreign keys; a NULL key is an orphan.  Each parent meets all its children at once."""
    parts = []
    for parent, key in dict.fromkeys((parent, key) for _, _, parent, key in FOREIGN_KEYS):
        children = {f"{upper_name(child)}.{column}": _gold(gold, child).select(column)
                    for child, column, *target in FOREIGN_KEYS if target == [parent, key]}
        name = F.split("child", r"\.")
        parts.append(key_coverage(children, _gold(gold, parent).select(key)).select(
            name[0].alias("child_table"), name[1].alias("child_column"), F.lit(upper_name(parent)).alias("parent_table"), "orphan_rows"))
    return union_all(parts)


def write_band(name: str, row_count: int, bands: dict[str, tuple[int, int]] | None = None) -> tuple:
    """(table_name, row_count, min, max, status) for one written table; zero rows stops the run."""
    if row_count == 0:
        raise CheckFailed(f"gold table {upper_name(name)} was written with 0 rows")
    lo, hi = (bands or {}).get(name, FIXED_BANDS.get(name, (1, KEY_CAPACITY)))
    return (upper_name(name), row_count, lo, hi, "PASS" if lo <= row_count <= hi else "FAIL")


WRITE_BAND_SCHEMA = ("table_name string, row_count bigint, expected_min bigint, "
                     "expected_max bigint, status string")


def write_bands(gold, bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Row count against its expected band for every gold table."""
    counts = union_all([_gold(gold, t.name).agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(t.name).alias("t"), "row_count") for t in GOLD_TABLES])
    rows = [write_band(r["t"], r["row_count"], bands) for r in counts.collect()]
    spark = _gold(gold, GOLD_TABLES[0].name).sparkSession
    return spark.createDataFrame(rows, WRITE_BAND_SCHEMA)


def raise_on_failed_checks(report: DataFrame, what: str) -> DataFrame:
    """Stop the run when any row of a ``check_name, observed, passed`` report failed."""
    failed = [r["check_name"] for r in report.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise CheckFailed(f"{what} failed: {', '.join(failed)}")
    return report


# ------------------------------------------------------------ sentinels and domains

SENTINEL_COLUMNS = [
    ("dim_title", "ReleaseYear", UNKNOWN_INT), ("dim_title", "EndYear", UNKNOWN_INT),
    ("dim_title", "RuntimeMinutes", UNKNOWN_INT),
    ("dim_name", "BirthYear", UNKNOWN_INT), ("dim_name", "DeathYear", UNKNOWN_INT),
    ("fact_episodes", "SeasonNumber", UNKNOWN_INT), ("fact_episodes", "EpisodeNumber", UNKNOWN_INT),
    ("bridge_akas", "RegionKey", UNKNOWN_INT), ("bridge_akas", "LanguageKey", UNKNOWN_INT),
    ("dim_principals", "Job", UNKNOWN_TEXT), ("dim_principals", "Characters", UNKNOWN_TEXT),
]
# Code lookups where a majority of unknown codes means the lookup is broken.
LOOKUP_COLUMNS = {"RegionKey", "LanguageKey"}
SUSPECT_PCT = 50.0


def tallies(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """``name, total_rows, hits``: for each named condition the rows of ``df`` that meet it, from one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_if(c).alias(f"hits{i}") for i, c in enumerate(conditions.values())])
    return counts.select("total_rows", F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(f"hits{i}").alias("hits")) for i, name in enumerate(conditions)])))


def sentinel_rates(gold) -> DataFrame:
    """How often each sentinel stands in for a missing value; flags broken code lookups.  Each table is read once."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in SENTINEL_COLUMNS):
        sentinels = {c: s for t, c, s in SENTINEL_COLUMNS if t == table}
        found = tallies(_gold(gold, table), {c: F.col(c) == F.lit(s) for c, s in sentinels.items()})
        of_column = F.create_map(*[F.lit(str(x)) for pair in sentinels.items() for x in pair])
        parts.append(found.select(F.lit(upper_name(table)).alias("table_name"), F.col("name").alias("column_name"),
                                  of_column[F.col("name")].alias("sentinel"), "total_rows", F.col("hits").alias("sentinel_rows"),
                                  pct("hits", "total_rows", 2).alias("sentinel_pct")))
    broken = F.col("column_name").isin(*LOOKUP_COLUMNS) & F.coalesce(F.col("sentinel_pct") >= F.lit(SUSPECT_PCT), F.lit(False))
    return union_all(parts).withColumn("suspect", broken)


def domain_checks(cat: Catalogue) -> DataFrame:
    """Silver values breaking domain rules, counted per rule.  Each table is read once."""
    unknown, rating = F.lit(UNKNOWN_TEXT), F.col("averageRating")
    rules = {
        "title_akas": {
            "akas_region_not_upper": (F.col("region") != unknown) & (F.col("region") != F.upper("region")),
            "akas_language_not_lower": (F.col("language") != unknown) & (F.col("language") != F.lower("language")),
            "akas_flag_not_binary": ~F.col("isOriginalTitle").isin(0, 1)},
        "title_basics": {"title_adult_not_binary": ~F.col("isAdult").isin(0, 1)},
        "title_ratings": {"rating_out_of_range": (rating < 1) | (rating > 10)},
        "title_principals": {"characters_leftover_bracket": F.col("characters").startswith('["')},
    }
    return union_all([tallies(cat.silver(table), checks).select(F.col("name").alias("check_name"), F.col("hits").alias("violations"))
                      for table, checks in rules.items()])


def dimension_member_checks(gold) -> DataFrame:
    """One unknown member in region and language; no expired or doubled title versions."""
    def member(table, key):
        return _gold(gold, table).agg(F.count_if(F.col(key) == F.lit(UNKNOWN_INT)).alias("observed"))

    region = member("dim_region", "RegionKey").select(F.lit("region_unknown_members").alias("check_name"),
                                                      "observed", (F.col("observed") == 1).alias("passed"))
    language = member("dim_language", "LanguageKey").select(
        F.lit("language_unknown_members").alias("check_name"), "observed",
        (F.col("observed") == 1).alias("passed"))
    titles = _gold(gold, "dim_title")
    expired = titles.agg(F.count_if(~F.col("IsCurrent") | (F.col("EndDate") != F.lit(OPEN_END).cast("timestamp")))
                         .alias("observed")).select(
        F.lit("title_expired_rows").alias("check_name"), "observed", (F.col("observed") == 0).alias("passed"))
    doubled = (titles.filter(F.col("IsCurrent")).groupBy("Tconst").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.count_if(F.col("n") > 1).alias("observed"))
               .select(F.lit("title_current_per_tconst").alias("check_name"), "observed",
                       (F.col("observed") == 0).alias("passed")))
    return union_all([region, language, expired, doubled])


def contract_rules() -> list[tuple[str, str, str, int | None]]:
    """(table, column, rule, limit) for the declared NOT NULL and maximum-length limits.

    NOT NULL applies to every key column and each length-limited column
    except ``loaded_by``.
    """
    rules = []
    for t in GOLD_TABLES:
        for c in t.column_names:
            if c.endswith("Key") or (c in t.max_length and c != "loaded_by"):
                rules.append((t.name, c, "not_null", None))
            if c in t.max_length:
                rules.append((t.name, c, "max_length", t.max_length[c]))
    return rules


def contract_violations(gold) -> DataFrame:
    """Values breaking the warehouse schema's NOT NULL and VARCHAR limits (reported only)."""
    parts = []
    by_table: dict[str, list] = {}
    for table, col, rule, limit in contract_rules():
        by_table.setdefault(table, []).append((col, rule, limit))
    for table, rules in by_table.items():
        aggs = []
        for i, (col, rule, limit) in enumerate(rules):
            bad = F.col(col).isNull() if rule == "not_null" else F.length(col) > F.lit(limit)
            aggs.append(F.count_if(bad).alias(f"v{i}"))
        row = _gold(gold, table).agg(*aggs)
        cells = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                                   F.lit(limit).cast("int").alias("limit_value"),
                                   F.col(f"v{i}").alias("violations"))
                          for i, (col, rule, limit) in enumerate(rules)])
        parts.append(row.select(F.lit(upper_name(table)).alias("table_name"), F.inline(cells)))
    return union_all(parts)


# ------------------------------------------------------------ dropped rows

def gold_orphans(cat: Catalogue) -> DataFrame:
    """Every silver row gold drops for an unresolved title or person, with the failing value."""
    titles = cat.gold("dim_title").select("Tconst")
    names = cat.gold("dim_name").select("NCONST")

    def missing(df, col, parent, pcol, table, ref_name, source_key):
        return orphans(df, parent, col, pcol).select(
            F.lit(table).alias("gold_table"), F.col(source_key).alias("source_key"),
            F.lit(ref_name).alias("reference_column"), F.col(col).alias("reference_value"))

    credits = cat.silver("title_principals")
    episodes = cat.silver("title_episode")
    crew = crew_items(cat.silver("title_crew"))
    crew_missing = orphans(crew, names, "item", "NCONST").select(
        F.lit("BRIDGE_TITLE_CREW").alias("gold_table"), F.col("tconst").alias("source_key"),
        F.col("list_column").alias("reference_column"), F.col("item").alias("reference_value"))
    return union_all([
        missing(credits, "tconst", titles, "Tconst", "DIM_PRINCIPALS", "tconst", "tconst"),
        missing(credits, "nconst", names, "NCONST", "DIM_PRINCIPALS", "nconst", "tconst"),
        missing(cat.silver("title_ratings"), "tconst", titles, "Tconst", "FACT_TITLE_RATINGS", "tconst",
                "tconst"),
        missing(episodes, "tconst", titles, "Tconst", "FACT_EPISODES", "tconst", "tconst"),
        missing(episodes, "parentTconst", titles, "Tconst", "FACT_EPISODES", "parentTconst", "tconst"),
        missing(cat.silver("title_akas"), "titleId", titles, "Tconst", "BRIDGE_AKAS", "titleId", "titleId"),
        missing(cat.silver("title_crew").filter(has_crew_item()), "tconst", titles, "Tconst", "BRIDGE_TITLE_CREW", "tconst",
                "tconst"),
        crew_missing,
    ])


# ------------------------------------------------------------ code lists

# (check, band low, band high) for the extracted code lists.
CODE_LIST_BANDS = {"language_rows": (150, 220), "region_rows": (200, 300), "region_historical": (5, 5)}


def code_list_checks(languages: DataFrame, regions: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Size bands, NULL counts and the number of former regions of the two code lists.

    Any failed check stops the run when ``raise_on_failure`` is set.
    """
    lang = languages.agg(F.count(F.lit(1)).alias("language_rows"),
                         F.count_if(F.col("LanguageCode").isNull()).alias("language_null_codes"),
                         F.count_if(F.col("LanguageDescription").isNull()).alias("language_null_descriptions"))
    reg = regions.agg(F.count(F.lit(1)).alias("region_rows"),
                      F.count_if(F.col("IsHistorical") == "1").alias("region_historical"),
                      F.count_if(F.col("RegionCode").isNull()).alias("region_null_codes"),
                      F.count_if(F.col("RegionDescription").isNull()).alias("region_null_descriptions"))
    names = ["language_rows", "language_null_codes", "language_null_descriptions", "region_rows",
             "region_historical", "region_null_codes", "region_null_descriptions"]
    both = side_by_side(lang, reg)

    def passed(name):
        lo, hi = CODE_LIST_BANDS.get(name, (0, 0))
        return F.col(name).between(lo, hi)

    cells = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("observed"),
                               passed(n).alias("passed")) for n in names])
    report = both.select(F.inline(cells))
    if raise_on_failure:
        raise_on_failed_checks(report, "code list checks")
    return report


def row_count_checks(gold, expected: dict[str, int] = DELIVERY_ROWS) -> DataFrame:
    """Each gold table's row count against the exact count expected of it.

    The default expects one full delivery; other deliveries pass their own counts.  A mismatch is only reported.
    """
    parts = []
    for name, want in expected.items():
        parts.append(_gold(gold, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(upper_name(name)).alias("table_name"), "row_count", F.lit(want).cast("bigint").alias("expected"),
            (F.col("row_count") == F.lit(want)).alias("matches")))
    return union_all(parts)

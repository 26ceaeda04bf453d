"""Silver layer: clean and type each bronze source, quarantining rows without keys.

Each job is one filter and one projection over the bronze scan, so Catalyst
fuses cleansing into the read.  ``clean(name, bronze, ctx)`` returns the
accepted rows and the reject-log rows; writing, appending and the
row-conservation gate are done by :mod:`cinestar.plans.pipeline`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.context import RunContext
from cinestar.functions.cleansing import (
    marker_to_null,
    JOB_MISSING_MARKERS, clean_text, flag_or_default, int_or_sentinel, is_missing, parse_bigint,
    parse_int, parse_rating, unwrap_json_list)

NULL_KEY_LABEL = "NULL_TCONST"
REJECT_COLUMNS = ["pk_value", "source_table", "rejection_reason", "rejection_timestamp"]
SILVER_AUDIT = ["ingestion_timestamp", "source_file", "source_table", "loaded_by"]


@dataclass(frozen=True)
class SilverRule:
    """How one source is cleaned: columns, reject predicate, reason and logged key."""

    source: str
    columns: Callable[[], list[Column]]
    rejected: Callable[[], Column]
    reason: str
    pk_value: Callable[[], Column]


def _c(name):
    return F.col(name)


def _null_pk():
    return F.lit(None).cast("string")


def _tconst_or_label():
    return F.coalesce(_c("tconst"), F.lit(NULL_KEY_LABEL))


SILVER_RULES: dict[str, SilverRule] = {
    "name_basics": SilverRule(
        "name_basics",
        lambda: [_c("nconst"),
                 clean_text("primaryName", "initcap").alias("primaryName"),
                 int_or_sentinel("birthYear").alias("birthYear"),
                 int_or_sentinel("deathYear").alias("deathYear"),
                 clean_text("primaryProfession", "lower").alias("primaryProfession"),
                 clean_text("knownForTitles", "lower").alias("knownForTitles")],
        lambda: _c("nconst").isNull(), "null_primary_key_nconst", _null_pk),
    "title_basics": SilverRule(
        "title_basics",
        lambda: [_c("tconst"),
                 clean_text("titleType", "lower").alias("titleType"),
                 clean_text("primaryTitle", "initcap").alias("primaryTitle"),
                 clean_text("originalTitle", "initcap").alias("originalTitle"),
                 flag_or_default("isAdult").alias("isAdult"),
                 int_or_sentinel("startYear").alias("startYear"),
                 int_or_sentinel("endYear").alias("endYear"),
                 int_or_sentinel("runtimeMinutes").alias("runtimeMinutes"),
                 clean_text("genres", "keep").alias("genres")],
        lambda: _c("tconst").isNull(), "null_primary_key_tconst", _null_pk),
    "title_crew": SilverRule(
        "title_crew",
        lambda: [_c("tconst"),
                 clean_text("directors", "lower").alias("directors"),
                 clean_text("writers", "lower").alias("writers")],
        lambda: _c("tconst").isNull(), "null_primary_key_tconst", _null_pk),
    "title_episode": SilverRule(
        "title_episode",
        lambda: [_c("tconst"), _c("parentTconst"),
                 int_or_sentinel("seasonNumber").alias("seasonNumber"),
                 int_or_sentinel("episodeNumber").alias("episodeNumber")],
        lambda: _c("tconst").isNull() | _c("parentTconst").isNull(),
        "null_tconst_or_parentTconst", _tconst_or_label),
    "title_principals": SilverRule(
        "title_principals",
        lambda: [_c("tconst"),
                 parse_bigint("ordering").alias("ordering"),
                 _c("nconst"),
                 clean_text("category", "lower").alias("category"),
                 clean_text("job", "keep", JOB_MISSING_MARKERS).alias("job"),
                 unwrap_json_list("characters").alias("characters")],
        lambda: _c("tconst").isNull() | _c("nconst").isNull(),
        "null_tconst_or_nconst", _tconst_or_label),
    "title_ratings": SilverRule(
        "title_ratings",
        lambda: [_c("tconst"),
                 parse_rating("averageRating").alias("averageRating"),
                 parse_int("numVotes").alias("numVotes")],
        lambda: is_missing("tconst"), "null_or_empty_tconst", _tconst_or_label),
    "title_akas": SilverRule(
        "title_akas",
        lambda: [_c("titleId"),
                 parse_int("ordering").alias("ordering"),
                 clean_text("title", "initcap").alias("title"),
                 clean_text("region", "upper").alias("region"),
                 clean_text("language", "lower").alias("language"),
                 clean_text("types", "lower").alias("types"),
                 clean_text("attributes", "keep").alias("attributes"),
                 flag_or_default("isOriginalTitle").alias("isOriginalTitle")],
        lambda: _c("titleId").isNull(), "null_primary_key_titleId", _null_pk),
}

SILVER_SOURCES = list(SILVER_RULES)


def bronze_name(source: str) -> str:
    return f"bronze_{source}"


def silver_name(source: str) -> str:
    return f"silver_{source}"


def with_bronze_audit(raw: DataFrame, source: str, ctx: RunContext) -> DataFrame:
    """Bronze audit columns: ingestion time, source file and loading user."""
    return raw.select("*", ctx.ts().alias("ingestion_timestamp"),
                      F.lit(source).alias("source_file"), ctx.user_col().alias("loaded_by"))


def clean(source: str, bronze: DataFrame, ctx: RunContext) -> tuple[DataFrame, DataFrame]:
    """(accepted silver rows, reject-log rows) for one bronze source."""
    rule = SILVER_RULES[source]
    rejected = rule.rejected()
    table = bronze_name(source)
    accepted = bronze.filter(~rejected).select(
        *rule.columns(),
        ctx.ts().alias("ingestion_timestamp"),
        (F.col("source_file") if "source_file" in bronze.columns else F.lit(source)).alias("source_file"),
        F.lit(table).alias("source_table"),
        ctx.user_col().alias("loaded_by"))
    rejects = bronze.filter(rejected).select(
        rule.pk_value().cast("string").alias("pk_value"),
        F.lit(table).alias("source_table"),
        F.lit(rule.reason).alias("rejection_reason"),
        ctx.ts().alias("rejection_timestamp"))
    return accepted, rejects


def clean_snapshot(snapshot: DataFrame, source: str, extra: list[str]) -> DataFrame:
    """Clean a later delivery with the silver rules of ``source``; keyless rows dropped.

    ``extra`` columns (such as ``snapshot_ts``) are carried through unchanged.
    """
    rule = SILVER_RULES[source]
    text = [f.name for f in snapshot.schema.fields if f.dataType.typeName() == "string"]
    snapshot = snapshot.withColumns({c: marker_to_null(c) for c in text})
    return snapshot.filter(~rule.rejected()).select(*rule.columns(), *[F.col(c) for c in extra])

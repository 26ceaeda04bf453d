"""Gold table jobs: build one table, overwrite its stored copy, check it, and log its report.

Checks stop the run; reports are small aggregates written to the log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.context import OPEN_END
from cinestar.functions.cleansing import UNKNOWN_INT
from cinestar.operators.profile import side_by_side
from cinestar.plans import analytics as A
from cinestar.plans import quality as Q
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.gold import crew_items, genre_links

log = logging.getLogger("cinestar.gold")


def _fail_if(condition: bool, message: str) -> None:
    if condition:
        raise Q.CheckFailed(message)


def _unique(df: DataFrame, *cols: str) -> None:
    for c in cols:
        row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(c).alias("d")).first()
        _fail_if(row["n"] != row["d"], f"{c} is not unique")


def _one_unknown(key: str):
    def check(df: DataFrame) -> None:
        n = df.filter(F.col(key) == F.lit(UNKNOWN_INT)).count()
        _fail_if(n != 1, f"{n} unknown members in {key}")
    return check


def _no_expired(df: DataFrame) -> None:
    _unique(df, "TitleKey")
    n = df.filter(~F.col("IsCurrent") | (F.col("EndDate") != F.lit(OPEN_END).cast("timestamp"))).count()
    _fail_if(n > 0, f"{n} expired title versions after an initial load")


CHECKS = {
    "dim_region": _one_unknown("RegionKey"),
    "dim_language": _one_unknown("LanguageKey"),
    "dim_name": lambda df: _unique(df, "NameKey", "NCONST"),
    "dim_title": _no_expired,
}


def _rows(df: DataFrame) -> list[str]:
    return [", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in df.collect()]


def _unmatched_genres(cat: Catalogue) -> DataFrame:
    links = genre_links(cat._titles_keyed())
    names = cat.gold("dim_genre").select(F.col("GenreName").alias("item"))
    return (links.join(names, "item", "left_anti").groupBy("item")
            .agg(F.count(F.lit(1)).alias("links")).orderBy(F.desc("links"), "item"))


def _unresolved_crew(cat: Catalogue) -> DataFrame:
    # Items are counted per person before the anti-join, so a hot person costs one row per task.
    per_item = (crew_items(cat.silver("title_crew")).groupBy("list_column", "item")
                .agg(F.count(F.lit(1)).alias("n")))
    names = cat.gold("dim_name").select(F.col("NCONST").alias("item")).filter(F.col("item").isNotNull())
    missing = per_item.join(names, per_item["item"] == names["item"], "left_anti")
    return missing.groupBy("list_column").agg(F.sum("n").alias("unresolved_items"))


def _dropped_credits(cat: Catalogue) -> DataFrame:
    silver = cat.silver("title_principals").agg(F.count(F.lit(1)).alias("silver_rows"))
    kept = cat.gold("dim_principals").agg(F.count(F.lit(1)).alias("gold_rows"))
    return side_by_side(silver, kept).withColumn("dropped", F.col("silver_rows") - F.col("gold_rows"))


REPORTS = {
    "bridge_title_genre": [("unmatched genres", _unmatched_genres)],
    "bridge_title_crew": [("unresolved crew items", _unresolved_crew)],
    "dim_principals": [("dropped credits", _dropped_credits),
                       ("category frequency", lambda cat: cat.gold("dim_principals").groupBy("Category")
                        .agg(F.count(F.lit(1)).alias("credits")).orderBy(F.desc("credits"), "Category"))],
    "fact_title_ratings": [("rating summary", A.rating_summary)],
    "fact_episodes": [("episodes per season", A.season_distribution)],
    "bridge_akas": [("unknown-code rates", lambda cat: Q.sentinel_rates(cat).filter(
        F.col("table_name") == "BRIDGE_AKAS"))],
}


def publish_gold_table(cat: Catalogue, name: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite ``gold_<name>`` with the built table, check it, log its report, return it."""
    spark = cat.spark
    out_dir = out_dir or cat.warehouse_dir()
    path = f"{out_dir}/gold_{name}"
    cat.gold(name).write.mode("overwrite").parquet(path, compression="zstd")
    stored = spark.read.parquet(path)
    Q.write_band(name, stored.count())
    if name in CHECKS:
        CHECKS[name](stored)
    for title, report in REPORTS.get(name, []):
        for line in _rows(report(cat)):
            log.info("%s %s: %s", name, title, line)
    return stored

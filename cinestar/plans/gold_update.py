"""The whole gold model brought forward with later deliveries, its links following each title's current version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestar.context import new_scratch_dir
from cinestar.functions.cleansing import marker_to_null
from cinestar.operators.keys import survivors
from cinestar.operators.lookup import broadcast_if_small, resolve_key
from cinestar.operators.profile import side_by_side, union_all
from cinestar.plans import gold as G
from cinestar.plans import quality as Q
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.history import scd2_title_history, upsert_dim_name
from cinestar.plans.model import GOLD_TABLES, SOURCES

# Sources with later snapshots, and the tables that hold those.
DELIVERED = {"title_basics": "title_snapshots", "name_basics": "name_snapshots", "title_ratings": "rating_snapshots"}
TITLE_LINKS = ["TitleKey", "SeriesTitleKey"]


def newest_rows(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``rows`` where every id (the first column) found in ``snapshots`` has the rows of its newest snapshot instead."""
    key = rows.columns[0]
    sent = snapshots.select("snapshot_ts", *[marker_to_null(c).alias(c) for c in rows.columns]).filter(F.col(key).isNotNull())
    nth = F.rank().over(Window.partitionBy(key).orderBy(F.desc("snapshot_ts")))
    newest = sent.withColumn("nth", nth).filter("nth = 1").select(*rows.columns)
    return rows.join(newest.select(key).distinct(), key, "left_anti").select(*rows.columns).unionByName(newest)


def updated_catalogue(cat: Catalogue, history: DataFrame, people: DataFrame) -> Catalogue:
    """A catalogue over the delivered sources whose titles and people keep the keys of ``history`` and ``people``."""
    after = Catalogue(cat.spark, cat.source_dir, cat.ctx, cat.fmt, cat.language_url, cat.region_url)
    for source, feed in DELIVERED.items():
        after.set_raw(source, newest_rows(cat.raw(source).select(*SOURCES[source]), cat.table(feed)))
    current = history.filter("IsCurrent")
    titles = survivors(after.silver("title_basics").select("tconst", *G.TITLE_SURVIVOR_ORDER), "tconst", G.TITLE_SURVIVOR_ORDER)
    names = survivors(after.silver("name_basics").select("nconst", *G.NAME_SURVIVOR_ORDER), "nconst", G.NAME_SURVIVOR_ORDER)
    after.set_keyed(after.stage(resolve_key(titles, current, "tconst", "Tconst", "TitleKey"), "keyed_titles"),
                    after.stage(resolve_key(names, people, "nconst", "NCONST", "NameKey"), "keyed_names"))
    after.set_gold("dim_title", current)
    after.set_gold("dim_name", people)
    return after


def gold_after_deliveries(cat: Catalogue, root: str | None = None) -> DataFrame:
    """Store all gold tables as the later deliveries leave them; rows before and after, and rows linked to versioned titles.

    Known titles and people keep their keys, and rows whose title or person was unknown before are loaded.  A row
    without its parent, or linked to a version that is no longer current, stops the job.
    """
    spark, root = cat.spark, root or new_scratch_dir(cat.spark, "gold-after-deliveries")
    before = cat.build_gold()
    history, people = cat.stage(scd2_title_history(cat), "title_history"), cat.stage(upsert_dim_name(cat), "people")
    built = updated_catalogue(cat, history, people).build_gold()
    stored = {}
    for t in GOLD_TABLES:
        path = f"{root}/{t.stored_name}"
        (history if t.name == "dim_title" else built[t.name]).write.mode("overwrite").parquet(path, compression="zstd")
        stored[t.name] = spark.read.parquet(path)
    # Against current versions alone, so the check of the parents is also one of the versions.
    lost = Q.foreign_key_checks({**stored, "dim_title": stored["dim_title"].filter("IsCurrent")}).filter("orphan_rows > 0").collect()
    if lost:
        raise Q.CheckFailed("rows without a current parent: " + ", ".join(f"{r.child_table}.{r.child_column}" for r in lost))
    versioned = stored["dim_title"].groupBy("Tconst").agg(F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("IsCurrent"), F.col("TitleKey"))).alias("__title"))
    versioned = broadcast_if_small(cat.stage(versioned.filter("n > 1").select("__title"), "versioned_titles"))
    report = []
    for name, rows in stored.items():
        links = [c for c in TITLE_LINKS if c in rows.columns and name != "dim_title"]
        marked = rows.select(*links)
        for c in links:
            marked = marked.join(versioned.withColumnRenamed("__title", f"__{c}"), F.col(c) == F.col(f"__{c}"), "left")
        met = reduce(lambda a, b: a | b, [F.col(f"__{c}").isNotNull() for c in links], F.lit(False))
        after = marked.agg(F.count(F.lit(1)).alias("rows_after"), F.count_if(met).alias("rekeyed"))
        held = before[name].agg(F.count(F.lit(1)).alias("rows_before"))
        report.append(side_by_side(held, after).select(F.lit(name.upper()).alias("table_name"), "rows_before", "rows_after", "rekeyed"))
    return union_all(report)

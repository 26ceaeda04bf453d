"""Publishing the warehouse: exports, clustered layouts, serving views and namespaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cinestar.context import new_scratch_dir
from cinestar.operators.frequent import frequent_values
from cinestar.plans import silver as S
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.model import GOLD, GOLD_TABLES, SOURCES
from cinestar.plans.pipeline import REJECT_LOG, Pipeline, new_pipeline
from cinestar.sources import export as X
from cinestar.sources.curve import files_to_read, write_along_curve

LAYERS = ["bronze", "silver", "gold", "serving"]


def clustering_keys(name: str) -> str | None:
    keys = GOLD[name].clustering
    return ",".join(keys) if keys else None


def export_gold(cat: Catalogue, out_dir: str | None = None) -> DataFrame:
    """Export the 14 gold tables to ``<out_dir>/<name>`` with tiered file counts."""
    out_dir = out_dir or new_scratch_dir(cat.spark, "export")
    return X.export_tables(cat.spark, {t.name: cat.gold(t.name) for t in GOLD_TABLES}, out_dir)


def export_and_manifest(cat: Catalogue) -> DataFrame:
    """Export the gold model, then inventory the export folder."""
    out_dir = new_scratch_dir(cat.spark, "export")
    export_gold(cat, out_dir)
    return X.manifest(cat.spark, out_dir)


def export_and_load_conformed(cat: Catalogue) -> DataFrame:
    """Export the gold model, then load it back into the declared warehouse schema."""
    root = new_scratch_dir(cat.spark, "export")
    export_gold(cat, f"{root}/export")
    return X.load_conformed(cat.spark, f"{root}/export", f"{root}/conformed")


def clustered_layout(cat: Catalogue, out_dir: str | None = None, rows_per_file: int = 1_000_000,
                     namespace: str | None = None) -> DataFrame:
    """Rewrite the tables with clustering keys, ordered by them, and record the keys.

    With ``namespace`` the rewritten tables are registered there with a
    ``clustering_keys`` table property.
    """
    spark = cat.spark
    out_dir = out_dir or new_scratch_dir(spark, "clustered")
    rows = []
    for t in GOLD_TABLES:
        if not t.clustering:
            continue
        path = f"{out_dir}/{t.stored_name}"
        n = X.write_clustered(cat.gold(t.name), t.clustering, path, rows_per_file)
        if namespace:
            register_table(spark, namespace, t.stored_name, path, clustering_keys(t.name))
        rows.append((t.name, ",".join(t.clustering), n))
    return spark.createDataFrame(rows, "table_name string, clustering_keys string, row_count bigint")


def curve_layout(cat: Catalogue, out_dir: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write the tables with several clustering keys along a curve through all of them, and report what filters read.

    One row per table and key: how many of the table's files a filter on the key's most frequent value has to read.
    """
    spark = cat.spark
    out_dir = out_dir or new_scratch_dir(spark, "curve")
    rows = []
    for t in GOLD_TABLES:
        if len(t.clustering) < 2:
            continue
        path = f"{out_dir}/{t.stored_name}"
        n = write_along_curve(cat.gold(t.name), t.clustering, path, rows_per_file)
        stored = spark.read.parquet(path)
        files = len(stored.inputFiles())
        for key in t.clustering:
            common = frequent_values(stored, key, 1).first()
            rows.append((t.name, key, n, files, str(common.value) if common else None,
                         files_to_read(stored, key, common.value) if common else 0))
    return spark.createDataFrame(rows, "table_name string, key_column string, row_count bigint, files int, common_value string, files_to_read int")


# Bucket column per table for the co-located layout: title-keyed tables on
# TitleKey (episodes on their own title, since one series may hold a large
# share of all episodes), person-keyed tables on NameKey.
BUCKET_COLUMNS = {
    "dim_title": "TitleKey", "dim_principals": "TitleKey", "fact_title_ratings": "TitleKey",
    "fact_episodes": "TitleKey", "bridge_title_genre": "TitleKey", "bridge_title_crew": "TitleKey",
    "bridge_akas": "TitleKey", "dim_name": "NameKey", "bridge_profession": "NameKey",
}


def bucketed_layout(cat: Catalogue, namespace: str = "gold_bucketed", buckets: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the large gold tables bucketed and sorted on their join key, as catalog tables.

    Tables bucketed on the same column into the same number of buckets join
    without a shuffle, so queries joining credits, ratings, bridges and titles
    on ``TitleKey`` reuse one partitioning.  Rows are brought to their bucket
    before writing, so a bucket is one file, or several where adaptive
    execution splits a large one.
    """
    spark = cat.spark
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = out_dir or new_scratch_dir(spark, "bucketed")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_sql_ident(namespace)} LOCATION '{root}/{namespace}.db'")
    rows = []
    for name, column in BUCKET_COLUMNS.items():
        table = f"{_sql_ident(namespace)}.{_sql_ident(GOLD[name].stored_name)}"
        unregister_external(spark, namespace, GOLD[name].stored_name)
        (cat.gold(name).hint("rebalance", n, column).write.bucketBy(n, column).sortBy(column).mode("overwrite")
         .option("path", f"{root}/{GOLD[name].stored_name}").saveAsTable(table))
        rows.append((name, column, n, spark.table(table).count()))
    return spark.createDataFrame(rows, "table_name string, bucket_column string, buckets int, row_count bigint")


def serving_projection(df: DataFrame) -> list:
    """Every column; timestamps cut to whole milliseconds as UTC wall-clock ``timestamp_ntz``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.to_utc_timestamp(F.date_trunc("millisecond", c), F.current_timezone()).cast("timestamp_ntz")
        cols.append(c.alias(f.name))
    return cols


def serving_views(cat: Catalogue, prefix: str = "serving_") -> DataFrame:
    """One temporary reporting view per gold table; returns the title view."""
    for t in GOLD_TABLES:
        g = cat.gold(t.name)
        g.select(*serving_projection(g)).createOrReplaceTempView(f"{prefix}{t.name}")
    return cat.spark.table(f"{prefix}dim_title")


def _sql_ident(name: str) -> str:
    return f"`{name}`"


def ensure_namespaces(spark: SparkSession, root: str) -> None:
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_sql_ident(layer)} LOCATION '{root}/{layer}.db'")


def unregister_external(spark: SparkSession, namespace: str, name: str) -> None:
    """Remove an earlier external entry ``namespace.name``; its files stay where they are.

    A managed table of that name is left alone and stops the run, since
    dropping it would delete data this library did not write.
    """
    if not spark.catalog.tableExists(name, namespace):
        return
    kind = spark.catalog.getTable(f"{namespace}.{name}").tableType
    if kind != "EXTERNAL":
        raise RuntimeError(f"{namespace}.{name} exists as a {kind.lower()} table; not replacing it")
    spark.sql(f"DROP TABLE {_sql_ident(namespace)}.{_sql_ident(name)}")


def register_table(spark: SparkSession, namespace: str, name: str, path: str,
                   clustering: str | None = None) -> None:
    """Register Parquet files at ``path`` as an external table (replacing an earlier external entry)."""
    unregister_external(spark, namespace, name)
    props = f" TBLPROPERTIES ('clustering_keys'='{clustering}')" if clustering else ""
    spark.sql(f"CREATE TABLE {_sql_ident(namespace)}.{_sql_ident(name)} USING parquet "
              f"LOCATION '{path}'{props}")


def publish(pipeline: Pipeline) -> DataFrame:
    """Register a finished run's tables in the layer namespaces and create the serving views."""
    spark, wh = pipeline.spark, pipeline.wh
    ensure_namespaces(spark, wh.root)
    for source in SOURCES:
        register_table(spark, "bronze", S.bronze_name(source), wh.bronze(source))
        register_table(spark, "silver", S.silver_name(source), wh.silver(source))
    register_table(spark, "silver", REJECT_LOG, wh.reject_log())
    # The log has a folder per run and source, which the catalog has to be told of.
    spark.catalog.recoverPartitions(f"silver.{REJECT_LOG}")
    for t in GOLD_TABLES:
        register_table(spark, "gold", t.stored_name, wh.gold(t.name), clustering_keys(t.name))
        g = spark.table(f"gold.{t.stored_name}")
        spark.sql(f"DROP VIEW IF EXISTS serving.{_sql_ident(t.name)}")
        select = ", ".join(_serving_sql(f) for f in g.schema.fields)
        spark.sql(f"CREATE VIEW serving.{_sql_ident(t.name)} AS SELECT {select} "
                  f"FROM gold.{_sql_ident(t.stored_name)}")
    return published_objects(spark)


def _serving_sql(field) -> str:
    name = _sql_ident(field.name)
    if isinstance(field.dataType, TimestampType):
        return (f"CAST(to_utc_timestamp(date_trunc('millisecond', {name}), current_timezone()) "
                f"AS TIMESTAMP_NTZ) AS {name}")
    return name


def published_objects(spark: SparkSession) -> DataFrame:
    """Tables and views of the four layer namespaces with their clustering keys."""
    rows = []
    for layer in LAYERS:
        for t in spark.catalog.listTables(layer):
            if t.isTemporary:
                continue
            kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
            keys = None
            if kind == "TABLE":
                props = {r["key"]: r["value"] for r in
                         spark.sql(f"SHOW TBLPROPERTIES {_sql_ident(layer)}.{_sql_ident(t.name)}").collect()}
                keys = props.get("clustering_keys")
            rows.append((layer, t.name, kind, keys))
    return spark.createDataFrame(rows, "namespace string, object_name string, object_type string, "
                                       "clustering_keys string")


def publish_catalog(cat: Catalogue) -> DataFrame:
    """Run the whole load into a fresh warehouse, then publish it in the layer namespaces."""
    p = new_pipeline(Catalogue(cat.spark, cat.source_dir, cat.ctx, cat.fmt))
    p.run()
    return publish(p)

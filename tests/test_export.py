"""Export tiers, manifest, conformed load and clustered layout round trips."""

import os

import pytest

from cinestar.context import new_scratch_dir
from cinestar.plans.model import GOLD
from cinestar.sources import export as X


def test_file_count_tiers():
    assert [X.file_count(n) for n in (1_000_000, 1_000_001, 10_000_001, 50_000_001, 0)] == [1, 2, 4, 10, 1]


def test_export_manifest_and_conformed_load(spark):
    root = new_scratch_dir(spark, "test-export")
    genres = spark.createDataFrame([(1, "Drama", "u", None)], "GenreKey int, GenreName string, "
                                                              "loaded_by string, load_timestamp timestamp")
    credits = spark.createDataFrame([(1, 1, 1, 1, "actor")], "PrincipalKey int, NameKey int, "
                                                             "TitleKey int, Ordering int, Category string")
    out = X.export_tables(spark, {"dim_genre": genres, "dim_principals": credits}, f"{root}/export")
    assert {(r.table_name, r.row_count, r.file_count) for r in out.collect()} == {("dim_genre", 1, 1),
                                                                                  ("dim_principals", 1, 1)}
    os.makedirs(f"{root}/export/empty_folder".replace("file:", ""), exist_ok=True)
    man = {r.table_name: r for r in X.manifest(spark, f"{root}/export").collect()}
    assert man["dim_genre"].parquet_files == 1 and man["empty_folder"].parquet_files == 0
    assert man["TOTAL"].parquet_files == 2
    loaded = X.load_conformed(spark, f"{root}/export", f"{root}/conformed", ["dim_genre", "dim_principals"])
    assert {(r.table_name, r.row_count, r.conforms) for r in loaded.collect()} == {
        ("dim_genre", 1, True), ("dim_principals", 1, True)}
    back = spark.read.parquet(f"{root}/conformed/dim_principals").first()
    assert back.Job == "Unknown" and back.Characters == "Unknown" and back.loaded_by is None
    assert spark.read.parquet(f"{root}/conformed/dim_principals").columns == GOLD["dim_principals"].column_names


def _rows_per_file(spark, path):
    from pyspark.sql import functions as F
    return spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.count("id").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")).collect()


def test_a_large_table_is_exported_without_mixing_its_parts(spark):
    path = f"{new_scratch_dir(spark, 'test-export')}/t"
    assert X.export_table(spark.range(0, 1_200_000, 1, 8), path) == (1_200_000, 2)
    low, high = sorted(_rows_per_file(spark, path), key=lambda f: f.lo)
    assert low.n + high.n == 1_200_000 and low.hi < high.lo


def test_a_table_mostly_in_one_part_is_exported_in_even_files(spark):
    path = f"{new_scratch_dir(spark, 'test-export')}/t"
    uneven = spark.range(0, 1_100_000, 1, 1).union(spark.range(1_100_000, 1_200_000, 1, 7))
    assert X.export_table(uneven, path) == (1_200_000, 2)
    files = _rows_per_file(spark, path)
    assert len(files) == 2 and max(f.n for f in files) < 700_000


def test_clustered_files_hold_disjoint_ranges(spark):
    root = new_scratch_dir(spark, "test-cluster")
    df = spark.range(0, 1000).selectExpr("cast(id * 7 % 1000 as int) as k", "id")
    X.write_clustered(df, ["k"], f"{root}/t", rows_per_file=250)
    from pyspark.sql import functions as F
    ranges = (spark.read.parquet(f"{root}/t").withColumn("f", F.input_file_name())
              .groupBy("f").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect())
    assert len(ranges) == 4
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))


def test_a_key_on_most_rows_is_spread_over_clustered_files(spark):
    from pyspark.sql import functions as F
    root = new_scratch_dir(spark, "test-cluster")
    df = spark.range(0, 4000).selectExpr("if(id % 4 = 0, cast(id as int), -1) as k", "id")
    X.write_clustered(df, ["k"], f"{root}/t", rows_per_file=500)
    files = spark.read.parquet(f"{root}/t").groupBy(F.input_file_name()).agg(F.count("k").alias("n"), F.min("k").alias("lo"), F.max("k").alias("hi")).collect()
    assert sum(f.n for f in files) == 4000 and max(f.n for f in files) < 1000
    # A filter on another key still skips the files of the frequent one.
    assert sum(f.lo <= 2000 <= f.hi for f in files) == 1


def test_register_table_never_drops_a_managed_table(spark, tmp_path):
    from cinestar.plans.publish import register_table
    spark.sql(f"CREATE DATABASE IF NOT EXISTS reg_guard_test LOCATION '{tmp_path}/reg_guard_test.db'")
    spark.range(3).write.mode("overwrite").saveAsTable("reg_guard_test.kept")
    spark.range(2).write.parquet(str(tmp_path / "ext"))
    with pytest.raises(RuntimeError, match="managed"):
        register_table(spark, "reg_guard_test", "kept", str(tmp_path / "ext"))
    assert spark.table("reg_guard_test.kept").count() == 3
    register_table(spark, "reg_guard_test", "ext", str(tmp_path / "ext"))
    register_table(spark, "reg_guard_test", "ext", str(tmp_path / "ext"))
    assert spark.table("reg_guard_test.ext").count() == 2

"""Files along a curve: rows kept, files skipped for either column, hot values spread."""

from pyspark.sql import functions as F

from cinestar.context import new_scratch_dir
from cinestar.sources.curve import files_to_read, write_along_curve
from cinestar.sources.export import write_clustered


def test_a_filter_on_either_column_skips_files(spark):
    df = spark.range(6400).select((F.col("id") % 80).cast("int").alias("year"), F.format_string("kind%02d", F.floor(F.col("id") / 80)).alias("kind"))
    df = df.union(spark.createDataFrame([(None, "kind00"), (3, None)], "year int, kind string"))
    root = new_scratch_dir(spark, "test-curve")
    write_clustered(df, ["kind", "year"], f"{root}/sorted", rows_per_file=400)
    assert write_along_curve(df, ["kind", "year"], f"{root}/curve", rows_per_file=400) == 6402
    by_key, curve = spark.read.parquet(f"{root}/sorted"), spark.read.parquet(f"{root}/curve")
    assert curve.exceptAll(df).count() == df.exceptAll(curve).count() == 0
    assert files_to_read(by_key, "year", 40) >= 16
    assert files_to_read(curve, "year", 40) <= 9 and files_to_read(curve, "kind", "kind40") <= 9


def test_a_value_on_most_rows_fills_several_files(spark):
    df = spark.range(4000).select(F.when(F.col("id") < 3000, 7).otherwise(F.col("id")).alias("a"), F.lit(1).alias("b"), "id")
    path = new_scratch_dir(spark, "test-curve")
    write_along_curve(df, ["a", "b"], path, rows_per_file=500)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_an_empty_table(spark):
    path = new_scratch_dir(spark, "test-curve")
    assert write_along_curve(spark.range(0).select("id", F.lit("x").alias("b")), ["id", "b"], path) == 0
    assert spark.read.parquet(path).count() == 0

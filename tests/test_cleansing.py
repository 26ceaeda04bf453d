"""Column rules on edge cases, including malformed and padded values."""

from pyspark.sql import functions as F

from cinestar.functions.cleansing import (
    JOB_MISSING_MARKERS, clean_text, int_or_sentinel, is_decimal_number, is_missing, parse_rating,
    unwrap_json_list)
from cinestar.plans import silver as S


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_or_sentinel(spark):
    got = _one(spark, [None, "\\N", "", "None", "abc", "1.5", " 1999 ", "+7", "99999999999", "7,5"],
               int_or_sentinel)
    assert got == [-9999, -9999, -9999, -9999, -9999, -9999, 1999, 7, -9999, -9999]


# Names, titles and ids in these tests are made up.
def test_clean_text_cases(spark):
    assert _one(spark, ["jean-luc McDONALD", "  o'brien  jean "], lambda c: clean_text(c, "initcap")) == \
        ["Jean-luc Mcdonald", "O'brien  Jean"]
    assert _one(spark, ["NONE", " \\N ", None, " gb "], lambda c: clean_text(c, "upper")) == \
        ["Unknown", "Unknown", "Unknown", "GB"]


def test_job_markers_apply_to_jobs_only(spark):
    assert _one(spark, ["N/A", "null", "writer"], lambda c: clean_text(c, "keep", JOB_MISSING_MARKERS)) == \
        ["Unknown", "Unknown", "writer"]
    assert _one(spark, ["N/A"], lambda c: clean_text(c, "initcap")) == ["N/a"]


def test_missing_never_null(spark):
    assert _one(spark, [None, "x", " none "], is_missing) == [True, False, True]


def test_unwrap_json_list(spark):
    values = ['["Self"]', '["A","B"]', "Self", None, '["He said \\"hi\\""]', '["broken']
    assert _one(spark, values, unwrap_json_list) == ["Self", "A,B", "Self", "Unknown", 'He said "hi"', "broken"]


def test_rating_and_numbers(spark):
    assert _one(spark, ["7.5", "7,5", "11.0", " 8 ", "abc", None], parse_rating) == \
        [7.5, None, 11.0, 8.0, None, None]
    assert _one(spark, ["1e3", ".5", "-2.", "NaN", "1,5", "", None], is_decimal_number) == \
        [True, True, True, False, False, False, False]


def test_silver_rejects_and_labels(spark, ctx):
    episodes = spark.createDataFrame(
        [(None, "tt1", "1", "2"), ("tt2", None, "x", None), ("tt3", "tt1", " 3 ", "4")],
        "tconst string, parentTconst string, seasonNumber string, episodeNumber string")
    accepted, rejects = S.clean("title_episode", S.with_bronze_audit(episodes, "title_episode", ctx), ctx)
    assert [r["pk_value"] for r in rejects.orderBy("pk_value").collect()] == ["NULL_TCONST", "tt2"]
    assert [(r.tconst, r.seasonNumber) for r in accepted.collect()] == [("tt3", 3)]


def test_ratings_reject_blank_keys_but_titles_keep_them(spark, ctx):
    ratings = spark.createDataFrame([("", "7.0", "10"), (" none ", "1", "1"), ("tt1", "5.5", "x")],
                                    "tconst string, averageRating string, numVotes string")
    accepted, rejects = S.clean("title_ratings", ratings, ctx)
    assert sorted(r.pk_value for r in rejects.collect()) == ["", " none "]
    assert [(r.tconst, r.numVotes) for r in accepted.collect()] == [("tt1", None)]
    titles = spark.createDataFrame([("",) + ("x",) * 8], ", ".join(
        f"{c} string" for c in ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                                "startYear", "endYear", "runtimeMinutes", "genres"]))
    accepted, rejects = S.clean("title_basics", titles, ctx)
    assert accepted.count() == 1 and rejects.count() == 0

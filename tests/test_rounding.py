"""Means and shares are rounded once, and numbers and lists are recognised as a whole."""

import pytest
from pyspark.sql import functions as F

from cinestar.functions.cleansing import parse_int, parse_rating, unwrap_json_list
from cinestar.functions.common import mean_of_one_decimal, pct


def test_mean_just_below_a_half_rounds_down(spark):
    # 200,000 ratings whose mean is 7.124995.
    df = spark.range(200_000).select(F.when(F.col("id") < 49_999, 7.2).otherwise(7.1).cast("decimal(12,1)").alias("r"))
    assert df.agg(mean_of_one_decimal("r")).first()[0] == 7.12


@pytest.mark.parametrize("part, whole, want", [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (1, 0, None), (12345, 1000000, 1.23)])
def test_share(spark, part, whole, want):
    assert spark.range(1).select(pct(F.lit(part), F.lit(whole))).first()[0] == want


def test_a_line_break_after_a_number_is_no_number(spark):
    row = spark.range(1).select(parse_int(F.lit("12\n")), parse_int(F.lit(" 12 ")), parse_rating(F.lit("7.5\n"))).first()
    assert tuple(row) == (None, 12, None)


@pytest.mark.parametrize("text, want", [("[1,2]", "[1,2]"), ('["A"]x', 'A"]x'), ('["A", "B\\"c"]', 'A,B"c'), ('["A","B"]', "A,B")])
def test_only_whole_lists_of_strings_are_parsed(spark, text, want):
    assert spark.range(1).select(unwrap_json_list(F.lit(text))).first()[0] == want

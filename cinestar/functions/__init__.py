"""Column-level rules: cleansing, parsing and rounding, all built-in Spark expressions."""

from cinestar.functions.cleansing import (
    UNKNOWN_INT, UNKNOWN_TEXT, clean_text, flag_or_default, int_or_sentinel, is_decimal_number,
    is_missing, known, marker_to_null, parse_bigint, parse_int, parse_rating, unwrap_json_list)
from cinestar.functions.common import col_of, one_decimal, pct, round_half_up

__all__ = ["UNKNOWN_INT", "UNKNOWN_TEXT", "clean_text", "col_of", "flag_or_default", "int_or_sentinel",
           "is_decimal_number", "is_missing", "known", "marker_to_null", "one_decimal", "parse_bigint",
           "parse_int", "parse_rating", "pct", "round_half_up", "unwrap_json_list"]

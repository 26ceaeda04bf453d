"""Column rules for cleaning raw catalogue text.

Every function returns a Spark ``Column`` built from built-in expressions, so
cleaning stays inside whole-stage code generation and fuses with the scan.
Raw values are text; missing values become sentinels rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinestar.functions.common import col_of

# Sentinel for an unknown integer or an unknown dimension member.
UNKNOWN_INT = -9999
# Sentinel for unknown text.
UNKNOWN_TEXT = "Unknown"
# Literal marker for NULL in the raw files.
NULL_MARKER = "\\N"
# Values that mean "missing" after trimming spaces, compared case-insensitively.
MISSING_MARKERS = ("", "\\n", "none")
# Extra missing markers for the credit's job column, compared case-insensitively.
JOB_MISSING_MARKERS = ("null", "n/a")

INT_PATTERN = r"^[+-]?[0-9]+\z"
RATING_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def marker_to_null(c: Column | str) -> Column:
    """A value exactly ``\\N`` becomes NULL; everything else is kept as stored."""
    c = col_of(c)
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: Column | str, extra_markers: tuple[str, ...] = ()) -> Column:
    """NULL, or after trimming spaces empty, ``\\N`` or ``none`` in any case.

    Never NULL itself, so it can split a table into two complementary parts.
    """
    c = col_of(c)
    markers = [m.lower() for m in MISSING_MARKERS + extra_markers]
    return c.isNull() | F.coalesce(F.lower(F.trim(c)).isin(markers), F.lit(False))


def parse_int(c: Column | str) -> Column:
    """Optional spaces, optional sign, digits, optional spaces, within int range; else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_bigint(c: Column | str) -> Column:
    """As :func:`parse_int` but typed bigint (value still within int range)."""
    return parse_int(c).cast("bigint")


def int_or_sentinel(c: Column | str, sentinel: int = UNKNOWN_INT) -> Column:
    """The integer, or the sentinel when missing or malformed."""
    return F.coalesce(parse_int(c), F.lit(sentinel))


def flag_or_default(c: Column | str, default: int = 0) -> Column:
    """The integer if the text is one, else the default."""
    return F.coalesce(parse_int(c), F.lit(default))


def parse_rating(c: Column | str) -> Column:
    """Digits with an optional decimal point and digits, as float; else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(RATING_PATTERN), t.try_cast("float"))


def is_decimal_number(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number (``NaN``, ``1,5`` and empty are not)."""
    return F.coalesce(F.trim(col_of(c)).rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))


_CASES = {
    "initcap": F.initcap,
    "lower": F.lower,
    "upper": F.upper,
    "keep": lambda c: c,
}


def clean_text(c: Column | str, case: str = "keep",
               extra_markers: tuple[str, ...] = ()) -> Column:
    """Missing gives ``Unknown``; otherwise trimmed of spaces and cased.

    ``case`` is one of ``initcap`` (first letter of each space-separated word
    upper, the rest lower), ``lower``, ``upper`` or ``keep``.
    """
    c = col_of(c)
    return F.when(is_missing(c, extra_markers), F.lit(UNKNOWN_TEXT)).otherwise(
        _CASES[case](F.trim(c)))


# A JSON array of plain strings: no quotes, backslashes or control characters
# inside items and no spaces between tokens.  Unwrapping such text with string
# functions gives exactly the parsed items joined by commas.
SIMPLE_JSON_LIST = r'^\["[^"\\\x00-\x1f]*"(,"[^"\\\x00-\x1f]*")*\]\z'
# Any JSON array of strings, the whole text.
JSON_STRINGS = (r'^\s*\[\s*(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*,\s*"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)?\s*\]\s*\z')


def unwrap_json_list(c: Column | str) -> Column:
    """Character lists: a JSON array of strings becomes its items joined by commas.

    Missing gives ``Unknown``; text that is not wholly such an array loses a leading
    ``["`` and a trailing ``"]``.  Plain arrays are unwrapped with string
    functions; only the rest goes through the JSON parser.
    """
    c = col_of(c)
    inner = F.substring(c, F.lit(3), F.length(c) - F.lit(4))
    parsed = F.from_json(c, "array<string>")
    stripped = F.regexp_replace(F.regexp_replace(c, r'^\["', ""), r'"\]\z', "")
    return (F.when(is_missing(c), F.lit(UNKNOWN_TEXT))
            .when(c.rlike(SIMPLE_JSON_LIST), F.replace(inner, F.lit('","'), F.lit(",")))
            .when(c.rlike(JSON_STRINGS) & parsed.isNotNull(), F.array_join(parsed, ","))
            .otherwise(stripped))


def known(c: Column | str, sentinel=UNKNOWN_INT) -> Column:
    """The value, or NULL where it holds the sentinel (so aggregates skip it)."""
    c = col_of(c)
    return F.when(c != F.lit(sentinel), c)

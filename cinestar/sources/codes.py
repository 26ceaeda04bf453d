"""Language and region code lists extracted from web pages held in a table.

Pages are rows of a DataFrame (``page_id, url, html``).  Tables, rows, cells
and list items are pulled out with regular expressions and exploded with
their document positions, so each page is processed by Spark in parallel
and no page passes through the driver.  Nested tables are not supported.
"""

from __future__ import annotations

import html as _html
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TABLE_RE = r"(?is)<table\b[^>]*>(.*?)</table>"
_WIKITABLE_RE = r"""(?is)<table\b[^>]*class\s*=\s*["'][^"']*wikitable[^"']*["'][^>]*>(.*?)</table>"""
_ROW_RE = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL_RE = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"
_ITEM_RE = r"(?is)<li\b[^>]*>(.*?)</li>"


@lru_cache(maxsize=1)
def _unescape_udf():
    # Defined inside so the function ships to Python workers with the task.
    def unescape_batch(values: pd.Series) -> pd.Series:
        """Decode HTML entities (named and numeric) in a batch of strings."""
        return values.map(lambda v: None if v is None else _html.unescape(v))

    return F.pandas_udf(unescape_batch, "string")


def html_unescape(c: Column) -> Column:
    """Arrow-batched entity decoding (Spark has no built-in for numeric entities)."""
    return _unescape_udf()(c)


def cell_text(c: Column) -> Column:
    """Tags removed, entities decoded, ``[n]`` footnotes removed, then trimmed."""
    no_tags = F.regexp_replace(c, r"<[^>]*>", "")
    decoded = html_unescape(no_tags)
    no_notes = F.regexp_replace(decoded, r"\[\d+\]", "")
    return F.regexp_replace(no_notes, r"(?U)^\s+|\s+$", "")


def page(pages: DataFrame, url: str) -> DataFrame:
    return pages.filter(F.col("url") == F.lit(url)).select("page_id", "html")


def _rows_of(tables: DataFrame, table_col: str) -> DataFrame:
    """One row per table row with the text of its first two cells (NULL when absent)."""
    rows = tables.select("*", F.posexplode(F.regexp_extract_all(F.col(table_col), F.lit(_ROW_RE), 1))
                         .alias("row_pos", "row_html"))
    cells = F.regexp_extract_all("row_html", F.lit(_CELL_RE), 1)
    return (rows.withColumn("cell0", cell_text(F.get(cells, 0)))
                .withColumn("cell1", cell_text(F.get(cells, 1))))


def language_codes(pages: DataFrame, url: str) -> DataFrame:
    """(LanguageCode, LanguageDescription) from the first ``wikitable`` of the page.

    The first row is skipped; cell 0 is the name and cell 1 the code.  Kept:
    codes of exactly two lower-case ASCII letters with a non-empty name; the
    first kept row per code wins.
    """
    first = page(pages, url).select(
        "page_id", F.regexp_extract("html", _WIKITABLE_RE, 1).alias("table_html"))
    rows = (_rows_of(first, "table_html")
            .filter(F.col("row_pos") > 0)
            .select("page_id", "row_pos",
                    F.col("cell0").alias("name"), F.col("cell1").alias("code")))
    kept = rows.filter(F.col("code").rlike("^[a-z]{2}$") & (F.length("name") > 0))
    first_per_code = kept.groupBy("code").agg(
        F.min(F.struct("page_id", "row_pos", "name")).alias("w"))
    return first_per_code.select(F.col("code").alias("LanguageCode"),
                                 F.col("w.name").alias("LanguageDescription"))


def region_codes(pages: DataFrame, url: str) -> DataFrame:
    """(RegionCode, RegionDescription, IsHistorical) from list items and table rows.

    Current codes: ``<li>`` text of two lower-case letters, a space and a name
    of 3+ characters.  Former codes: table rows whose first cell is four
    lower-case letters and whose second cell has 3+ characters.  Current
    items precede table rows; the first row per code wins.
    """
    src = page(pages, url)
    items = (src.select("page_id", F.posexplode(F.regexp_extract_all("html", F.lit(_ITEM_RE), 1))
                        .alias("pos", "item_html"))
                .select("page_id", "pos", cell_text(F.col("item_html")).alias("text"))
                .filter(F.col("text").rlike(r"(?s)^[a-z]{2} .{3,}$"))
                .select(F.lit(0).alias("part"), "page_id", F.lit(0).alias("table_pos"), "pos",
                        F.substring("text", 1, 2).alias("code"),
                        F.expr("substring(text, 4)").alias("name"),
                        F.lit("0").alias("historical")))
    tables = src.select("page_id", F.posexplode(F.regexp_extract_all("html", F.lit(_TABLE_RE), 1))
                        .alias("table_pos", "table_html"))
    former = (_rows_of(tables, "table_html")
              .select("page_id", "table_pos", F.col("row_pos").alias("pos"),
                      F.col("cell0").alias("code"), F.col("cell1").alias("name"))
              .filter(F.col("code").rlike("^[a-z]{4}$") & (F.length("name") >= 3))
              .select(F.lit(1).alias("part"), "page_id", "table_pos", "pos", "code", "name",
                      F.lit("1").alias("historical")))
    both = items.unionByName(former)
    first_per_code = both.groupBy("code").agg(
        F.min(F.struct("part", "page_id", "table_pos", "pos", "name", "historical")).alias("w"))
    return first_per_code.select(F.col("code").alias("RegionCode"),
                                 F.col("w.name").alias("RegionDescription"),
                                 F.col("w.historical").alias("IsHistorical"))

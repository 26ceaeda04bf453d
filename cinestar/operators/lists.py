"""Expansion of comma-separated list columns into bridge rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.functions.common import col_of


def split_list(c: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator (quoted for the regular expression); empty items kept."""
    import re
    return F.split(col_of(c), re.escape(separator))


def explode_items(df: DataFrame, column: str, item: str = "item",
                  drop_items: tuple[str, ...] = ()) -> DataFrame:
    """One row per trimmed, non-empty item of a comma list.

    ``drop_items`` lists further items to drop, compared case-insensitively.
    """
    out = df.withColumn(item, F.explode(split_list(column))).withColumn(item, F.trim(item))
    keep = F.col(item) != F.lit("")
    if drop_items:
        keep = keep & ~F.lower(F.col(item)).isin([d.lower() for d in drop_items])
    return out.filter(keep)


def explode_positions(df: DataFrame, column: str, item: str = "item",
                      position: str = "position", skip_value: str | None = "Unknown") -> DataFrame:
    """One row per item with its 0-based position, assigned before empty items are dropped.

    Lists equal to ``skip_value`` produce no rows; items are trimmed of spaces.
    """
    src = df if skip_value is None else df.filter(F.col(column) != F.lit(skip_value))
    out = src.select("*", F.posexplode(split_list(column)).alias(position, item))
    return (out.withColumn(item, F.trim(item))
               .filter(F.col(item) != F.lit(""))
               .withColumn(position, F.col(position).cast("int")))


def stack_roles(df: DataFrame, roles: dict[str, int], key_cols: list[str],
                role: str = "role", values: str = "list") -> DataFrame:
    """Turn several list columns into one (key..., role, list) column pair, in one scan.

    ``roles`` maps each list column to the role value it carries.
    """
    pairs = [F.struct(F.lit(v).alias(role), F.col(c).alias(values)) for c, v in roles.items()]
    return (df.select(*key_cols, F.explode(F.array(*pairs)).alias("__r"))
              .select(*key_cols, F.col(f"__r.{role}").alias(role), F.col(f"__r.{values}").alias(values)))


def list_length(c: Column | str, separator: str = ",") -> Column:
    """Number of items of a comma list, empty items included; NULL for NULL."""
    return F.size(split_list(c, separator)).try_cast("int") * F.when(col_of(c).isNotNull(), 1)

"""Location rules: garbage detection, city token and canonical name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GARBAGE_MARK = "ago"          # relative times such as "3 days ago"
STREET_SEPARATOR = "\n/\n"    # "city\n/\nstreet" layout of positional cards
UNKNOWN_LOCATION = "UNKNOWN"


# A whole text that is a relative time, such as "3 days ago" or "an hour ago".
RELATIVE_TIME = r"(?i)^\s*(\d+|an?|one)\s+(second|minute|hour|day|week|month|year)s?\s+ago\s*$"


def is_garbage_location(c: Column, anchored: bool = False) -> Column:
    """True when the lower-cased text contains ``ago`` (so "Lagoons" counts too);
    with ``anchored`` only when the whole text is a relative time."""
    return c.rlike(RELATIVE_TIME) if anchored else F.lower(c).contains(GARBAGE_MARK)


def city_token(c: Column) -> Column:
    """Text before the first newline-slash-newline, second-to-last comma part
    (or the only one), space-trimmed and lower-cased."""
    head = F.substring_index(c, STREET_SEPARATOR, 1)
    parts = F.split(head, ",")
    pick = F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(F.element_at(parts, 1))
    return F.lower(F.trim(pick))


def with_canonical_location(df: DataFrame, col: str, aliases: DataFrame, out: str = "location") -> DataFrame:
    """Add ``out``: ``UNKNOWN`` for garbage, else the alias target of the city token,
    else the token with each space-separated word capitalised.

    ``aliases`` (alias, canonical) is a vocabulary; the join is planned as a
    broadcast hash join when it is small and as a shuffle join otherwise, so
    no per-row Python runs and nothing is collected.
    """
    token_col = "__city_token"
    alias_tbl = aliases.select(F.col("alias").alias(token_col), F.col("canonical").alias("__alias_target"))
    tokens = df.withColumn(token_col, city_token(F.col(col)))
    joined = tokens.join(alias_tbl, on=token_col, how="left")
    canonical = (
        F.when(F.col(col).isNull(), F.lit(None))
        .when(is_garbage_location(F.col(col)), F.lit(UNKNOWN_LOCATION))
        .otherwise(F.coalesce(F.col("__alias_target"), F.initcap(F.col(token_col))))
    )
    return joined.withColumn(out, canonical).drop(token_col, "__alias_target")

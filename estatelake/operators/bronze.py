"""Bronze: every portal listing row and every API record as six raw string fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.api import api_bronze_rows
from estatelake.sources.tables import LISTING_FIELDS

BRONZE_COLUMNS = ["source", *LISTING_FIELDS]


def portal_bronze_rows(listing_rows: DataFrame) -> DataFrame:
    """Landed portal rows projected to source and the six fields, unchanged."""
    return listing_rows.select(*BRONZE_COLUMNS)


def union_sources(frames: list[DataFrame], renames: list[dict[str, str]] | None = None) -> DataFrame:
    """Bag union by column name; per-source renames map source columns to shared names
    and absent columns become NULL."""
    renames = renames or [{} for _ in frames]
    out = None
    for df, ren in zip(frames, renames):
        for old, new in ren.items():
            df = df.withColumnRenamed(old, new)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def land_bronze(listing_rows: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Bag union of portal rows and API records (no value trimmed or changed)."""
    return union_sources([portal_bronze_rows(listing_rows), api_bronze_rows(api_responses)]).select(*BRONZE_COLUMNS)


def dedupe_exact(df: DataFrame, cols: list[str] = LISTING_FIELDS) -> DataFrame:
    """Distinct on the raw strings (NULLs equal); differently formatted copies survive."""
    return df.dropDuplicates(cols)


def dedupe_with_copies(bronze: DataFrame) -> DataFrame:
    """One row per distinct six-field combination with the number of bronze rows carrying it."""
    return bronze.groupBy(*LISTING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))

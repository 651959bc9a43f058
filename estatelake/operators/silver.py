"""Silver: deduplicated, parsed, validated listings with canonical locations.

The rules run in one projection and one filter over the deduplicated bronze
rows; the location lookup is a join against the alias vocabulary. The reject
reason of every row is computed by the same expressions, so the silver table,
the reject report and the layer counts can never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.locations import with_canonical_location
from estatelake.functions.parsing import (
    parse_area_first_number,
    parse_area_stripped,
    parse_bathrooms,
    parse_bedrooms,
    parse_price,
)
from estatelake.operators.bronze import dedupe_exact
from estatelake.sources.tables import LISTING_FIELDS

SILVER_COLUMNS = ["title", "price", "area", "bedrooms", "bathrooms", "location"]
REJECT_REASONS = [
    "price_missing", "area_missing", "location_missing", "bedrooms_missing",
    "bathrooms_missing", "not_positive", "overflow",
]


def with_parsed_numbers(df: DataFrame, area_rule: str = "first_number") -> DataFrame:
    """Add ``p_price``, ``p_area`` (double) and ``p_bedrooms``, ``p_bathrooms`` (int).

    ``area_rule`` is ``first_number`` (``130 Sq. M.`` is 130) or ``stripped``
    (digits and dots only, which loses that layout's areas).
    """
    area = parse_area_first_number("area") if area_rule == "first_number" else parse_area_stripped("area")
    return df.withColumns({
        "p_price": parse_price("price"),
        "p_area": area,
        "p_bedrooms": parse_bedrooms("bedrooms"),
        "p_bathrooms": parse_bathrooms("bathrooms"),
    })


def reject_reason() -> Column:
    """First failing rule of a parsed row, NULL when the row is accepted."""
    p, a, b, t = F.col("p_price"), F.col("p_area"), F.col("p_bedrooms"), F.col("p_bathrooms")
    return (
        F.when(p.isNull(), "price_missing")
        .when(a.isNull(), "area_missing")
        .when(F.col("location").isNull(), "location_missing")
        .when(b.isNull(), "bedrooms_missing")
        .when(t.isNull(), "bathrooms_missing")
        .when((p <= 0) | (a <= 0) | (b <= 0) | (t <= 0), "not_positive")
        .when(p.try_cast("bigint").isNull() | a.try_cast("int").isNull(), "overflow")
    )


def classify_rows(bronze: DataFrame, area_rule: str = "first_number") -> DataFrame:
    """Bronze rows with parsed numbers and their ``reason`` (NULL = accepted)."""
    return with_parsed_numbers(bronze, area_rule).withColumn("reason", reject_reason())


def to_silver(classified: DataFrame, aliases: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted rows with canonical location and final types (truncating casts), plus any ``keep`` columns."""
    accepted = classified.where(F.col("reason").isNull())
    located = with_canonical_location(accepted.withColumnRenamed("location", "raw_location"), "raw_location", aliases)
    return located.select(
        "title",
        F.col("p_price").try_cast("bigint").alias("price"),
        F.col("p_area").try_cast("int").alias("area"),
        F.col("p_bedrooms").alias("bedrooms"),
        F.col("p_bathrooms").alias("bathrooms"),
        "location", *(keep or []),
    )


def refresh_silver(bronze: DataFrame, aliases: DataFrame, area_rule: str = "first_number") -> DataFrame:
    """Bronze (source ignored) to silver: drop raw repeats, parse, validate, canonicalise."""
    distinct = dedupe_exact(bronze.select(*LISTING_FIELDS))
    return to_silver(classify_rows(distinct, area_rule), aliases)


def classify_distinct(bronze: DataFrame, area_rule: str = "first_number") -> DataFrame:
    """One row per distinct six-field combination with its number of bronze ``copies``,
    parsed numbers and ``reason``: a single shuffle serves both the silver table and
    the drop report."""
    grouped = bronze.groupBy(*LISTING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return classify_rows(grouped, area_rule)


def drop_report_from(classified: DataFrame) -> DataFrame:
    """(step, rows) from :func:`classify_distinct` output: raw repeats, each rule, accepted."""
    by_reason = classified.groupBy(F.coalesce("reason", F.lit("accepted")).alias("step")).agg(
        F.count(F.lit(1)).alias("rows"))
    repeats = classified.agg(F.lit("duplicate").alias("step"), F.sum(F.col("copies") - 1).alias("rows"))
    return repeats.unionByName(by_reason)


def drop_report(bronze: DataFrame, area_rule: str = "first_number") -> DataFrame:
    """Rows removed by each silver step: raw repeats first, then each rule in order.

    Returns (step, rows); ``accepted`` counts the rows that reach silver.
    """
    return drop_report_from(classify_distinct(bronze, area_rule))

"""Gold: typed listings with property type and unit price, and the four report tables.

Summaries are single ``groupBy`` aggregations: partial aggregation on the map
side absorbs hot locations before the shuffle, so a location holding a third
of all rows costs no more than any other. Means are exact (integer sums over
counts, rounded half away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.numeric import cents_of, mean_round_2, ratio_cents, round_ratio_2
from estatelake.functions.titles import classify_type, vocabulary

GOLD_COLUMNS = ["title", "price", "area", "bedrooms", "bathrooms", "location", "property_type", "price_per_sqm"]

# Floor-area segments: upper bound (inclusive) and label; anything above the last bound is the last label.
AREA_SEGMENTS = [
    (99, "Small (<100 SQM)"),
    (200, "Medium (100-200 SQM)"),
    (400, "Large (200-400 SQM)"),
]
LARGEST_SEGMENT = "Luxury / Mega (>400 SQM)"


def price_per_sqm(price: Column, area: Column) -> Column:
    """price / area rounded half away from zero to 2 decimals; NULL on zero area."""
    return round_ratio_2(price, area)


def gold_listings(silver: DataFrame, type_terms: DataFrame) -> DataFrame:
    """Silver rows plus property type (from the title) and unit price; repeats kept."""
    return silver.withColumn("_terms", vocabulary(type_terms, "priority", "term")).select(
        "title", "price", "area", "bedrooms", "bathrooms", "location",
        classify_type(F.col("title"), F.col("_terms")).alias("property_type"),
        price_per_sqm(F.col("price"), F.col("area")).alias("price_per_sqm"),
    )


def location_totals(gold: DataFrame, *by: str) -> DataFrame:
    """Counts, exact sums and price extremes per location (and ``by``), which can be added up further."""
    return gold.groupBy("location", *by).agg(
        F.count(F.lit(1)).alias("total_properties"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("_sp"),
        F.sum(F.col("area").cast("decimal(38,0)")).alias("_sa"),
        F.sum(cents_of(F.col("price_per_sqm"))).alias("_su"),
        F.count("price_per_sqm").alias("_nu"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    )


def location_means(totals: DataFrame, *by: str) -> DataFrame:
    """The summary columns of ``location_totals``, after ``by``."""
    avg_unit = F.when(F.col("_nu") == 0, F.lit(None)).otherwise(
        (ratio_cents(F.col("_su"), F.col("_nu") * 100) / F.lit(100)).cast("double"))
    return totals.select(
        *by, "location", "total_properties",
        mean_round_2(F.col("_sp"), F.col("total_properties")).alias("avg_price"),
        mean_round_2(F.col("_sa"), F.col("total_properties")).alias("avg_area"),
        avg_unit.alias("avg_price_per_sqm"),
        "max_price", "min_price",
    )


def location_summary(gold: DataFrame) -> DataFrame:
    """Per location: count, exact mean price / area / unit price, price extremes."""
    return location_means(location_totals(gold)).orderBy(F.col("total_properties").desc(), F.col("location").asc_nulls_last())


def type_summary(gold: DataFrame) -> DataFrame:
    """Per property type: count, exact mean price and mean area."""
    agg = gold.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("total_properties"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("_sp"),
        F.sum(F.col("area").cast("decimal(38,0)")).alias("_sa"),
    )
    return agg.select(
        "property_type", "total_properties",
        mean_round_2(F.col("_sp"), F.col("total_properties")).alias("avg_price_per_type"),
        mean_round_2(F.col("_sa"), F.col("total_properties")).alias("avg_area_per_type"),
    ).orderBy(F.col("total_properties").desc(), F.col("property_type").asc_nulls_last())


def area_segment(area: Column) -> Column:
    """Segment label of an integer area; NULL falls in the largest segment."""
    expr = None
    for bound, label in AREA_SEGMENTS:
        cond = area <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LARGEST_SEGMENT)


def area_segment_summary(silver: DataFrame) -> DataFrame:
    """Per segment: count and exact mean price, sorted by mean price descending."""
    agg = silver.groupBy(area_segment(F.col("area")).alias("area_segment")).agg(
        F.count(F.lit(1)).alias("total_properties"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("_sp"),
    )
    return agg.select(
        "area_segment", "total_properties",
        mean_round_2(F.col("_sp"), F.col("total_properties")).alias("avg_price"),
    ).orderBy(F.col("avg_price").desc(), F.col("area_segment"))


def top_expensive(silver: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` dearest listings with a total order (planned as a top-k, no full sort)."""
    return silver.select("title", "location", "price", "area").orderBy(
        F.col("price").desc(), F.col("area").desc(),
        F.col("title").asc_nulls_last(), F.col("location").asc_nulls_last(),
    ).limit(k)

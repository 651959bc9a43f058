"""A market cube over location, type and size, built from monthly summaries that can be merged.

Distinct listings and median prices cannot be added up, so each summary keeps a sketch for either: a HyperLogLog sketch
(standard error 0.8%) and a KLL quantile sketch (rank error well below 1%). Longer periods and coarser groups merge
sketches and never read a listing again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.titles import classify_type, vocabulary
from estatelake.operators.gold import area_segment, price_per_sqm
from estatelake.operators.silver import classify_rows, to_silver
from estatelake.sources.tables import LISTING_FIELDS

DIMENSIONS = ["location", "property_type", "area_segment"]
DISTINCT_LG_K = 14
QUANTILE_K = 1000


def monthly_summaries(dated: DataFrame, aliases: DataFrame, type_terms: DataFrame) -> DataFrame:
    """One summary per month, location, type and area segment of accepted raw listings (``month`` and the six fields)."""
    # A marker keeps NULL apart from empty text, and neighbouring fields apart from each other.
    raw = F.xxhash64(*(F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in LISTING_FIELDS))
    accepted = to_silver(classify_rows(dated.withColumn("raw", raw)), aliases, keep=["month", "raw"])
    typed = accepted.withColumn("_terms", vocabulary(type_terms, "priority", "term")).select(
        "month", "location", classify_type(F.col("title"), F.col("_terms")).alias("property_type"),
        area_segment(F.col("area")).alias("area_segment"), "raw", price_per_sqm(F.col("price"), F.col("area")).alias("unit_price"))
    return typed.groupBy("month", *DIMENSIONS).agg(
        F.count("*").alias("listings"), F.hll_sketch_agg("raw", DISTINCT_LG_K).alias("distinct"),
        F.kll_sketch_agg_double("unit_price", QUANTILE_K).alias("prices"))


def merged() -> list:
    return [F.sum("listings").alias("listings"), F.hll_union_agg("distinct").alias("distinct"),
            F.kll_merge_agg_double("prices", QUANTILE_K).alias("prices")]


def market_cube(months: DataFrame) -> DataFrame:
    """Rows per period (month, quarter, year), its first day and every combination of a subset of the dimensions.

    Columns outside the subset are NULL. Each period is merged from the shorter ones in it.
    """
    month = months.withColumn("starts", F.col("month")).cube(*DIMENSIONS, "starts").agg(*merged()).where("starts is not null").checkpoint()
    longer = lambda shorter, period: shorter.groupBy(F.trunc("starts", period).alias("starts"), *DIMENSIONS).agg(*merged())
    quarter = longer(month, "quarter").checkpoint()
    periods = {"month": month, "quarter": quarter, "year": longer(quarter, "year")}
    rows = reduce(DataFrame.unionByName, (df.withColumn("period", F.lit(name)) for name, df in periods.items()))
    median = F.when(F.kll_sketch_get_n_double("prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
    return rows.select("period", "starts", *DIMENSIONS, "listings", F.hll_sketch_estimate("distinct").alias("distinct_listings"),
                       median.alias("median_price_per_sqm"))

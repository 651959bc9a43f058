"""Monthly trend of unit prices per location, and the market price at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.timeparts import utc_date
from estatelake.operators.gold import price_per_sqm
from estatelake.operators.lookups import join_lookups
from estatelake.operators.quantiles import exact_quantiles
from estatelake.operators.silver import classify_rows, to_silver
from estatelake.sources.tables import LISTING_FIELDS


def monthly_unit_prices(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Listings and median unit price per month and location, with the change from the calendar month before.

    ``records`` holds the six raw listing fields and ``month``. Records that agree in all of these count once, so a
    page fetched again within a month changes nothing. Records without a month are left out. ``change_pct`` is NULL
    if either month has no median, or the earlier one is 0.
    """
    distinct = records.where(F.col("month").isNotNull()).select("month", *LISTING_FIELDS).distinct()
    accepted = to_silver(classify_rows(distinct), aliases, keep=["month"])
    # Counts and medians read these rows; stored once, the pages behind them are parsed once.
    prices = accepted.select("month", "location", price_per_sqm(F.col("price"), F.col("area")).alias("unit_price")).checkpoint()
    keys = ["month", "location"]
    medians = exact_quantiles(prices, "unit_price", {"median": 0.5}, keys).select(*keys, "median")
    before = medians.select(F.add_months("month", 1).alias("month"), "location", F.col("median").alias("earlier"))
    counts = prices.groupBy(*keys).agg(F.count("*").alias("listings"))
    return counts.join(medians, keys, "left").join(before, keys, "left").select(
        *keys, "listings", F.col("median").alias("median_price_per_sqm"),
        F.when(F.col("earlier") != 0, 100 * (F.col("median") - F.col("earlier")) / F.col("earlier")).alias("change_pct"))


def price_at_request(requests: DataFrame, trends: DataFrame) -> DataFrame:
    """Add to ``requests`` (location, received_at) the latest ended ``month`` with a median price there, and that median.

    A location has few months, so they come as one sorted list per location; requests are never sorted by time, and those
    for one crowded location may lie in any number of tasks.
    """
    known = trends.where("median_price_per_sqm is not null and location is not null").groupBy("location").agg(
        F.array_sort(F.collect_list(F.struct("month", "median_price_per_sqm"))).alias("months"))
    ended = F.filter("months", lambda m: F.add_months(m["month"], 1) <= utc_date(F.col("received_at")))
    last = F.get(ended, F.size(ended) - 1)
    return join_lookups(requests, [(known, ["location"])]).withColumn("last", last).select(
        *requests.columns, "last.month", "last.median_price_per_sqm")

"""The market as it was known at the end of each month, from bronze rows and the times at which they became known.

A listing counts from the month in which its first copy became known, so each is parsed and summed once, in that month.
What was known at the end of a month is the running total of these sums: the months are added up per location, not the
listings per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from estatelake.operators.api import api_bronze_rows
from estatelake.operators.gold import location_means, location_totals, price_per_sqm
from estatelake.operators.silver import classify_rows, to_silver
from estatelake.sources.tables import LISTING_FIELDS


def month_of(time: Column) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def known_rows(listing_rows: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Bronze rows with the month in which each became known: when it landed or its response was fetched."""
    portal = listing_rows.select(*LISTING_FIELDS, month_of(F.col("landed_at")).alias("month"))
    api = api_bronze_rows(api_responses, ["fetched_at"])
    return portal.unionByName(api.select(*LISTING_FIELDS, month_of(F.col("fetched_at")).alias("month")))


def monthly_summaries(known: DataFrame, aliases: DataFrame) -> DataFrame:
    """The location summary as of the end of every month, up to the last month of ``known``."""
    first = known.groupBy(*LISTING_FIELDS).agg(F.min("month").alias("month"), F.max("month").alias("latest"))
    classified = classify_rows(first).checkpoint()
    last = classified.agg(F.max("latest")).first()[0]
    listings = to_silver(classified, aliases, ["month"]).withColumn("price_per_sqm", price_per_sqm(F.col("price"), F.col("area")))
    totals = location_totals(listings, "month")
    so_far = W.partitionBy("location").orderBy("month")
    sums = ["total_properties", "_sp", "_sa", "_su", "_nu"]
    running = totals.select(
        "location", "month", *(F.sum(c).over(so_far).cast(totals.schema[c].dataType).alias(c) for c in sums),
        F.max("max_price").over(so_far).alias("max_price"), F.min("min_price").over(so_far).alias("min_price"),
        F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.lit(last).cast("date")).alias("until"))
    # A month without new listings repeats the one before.
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    return location_means(running.withColumn("month", months), "month")

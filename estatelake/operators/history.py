"""Price history of listings that repeated crawls of a catalog met, and the supply on the market day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.timeparts import utc_date

PERIOD_COLUMNS = ["catalog_id", "listing_id", "version", "valid_from", "valid_to", "price", "ended"]


def showings(runs: DataFrame, sightings: DataFrame) -> DataFrame:
    """The price at which each run showed each listing; of several sightings the last counts."""
    met = sightings.where(F.col("listing_id").isNotNull()).join(runs.select("run_id", "catalog_id"), "run_id")
    return met.groupBy("catalog_id", "listing_id", "run_id").agg(F.max(F.struct("sighting_id", "price")).alias("last")).select(
        "catalog_id", "listing_id", "run_id", "last.sighting_id", "last.price")


def merge_showings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Both sets of showings as one; equal however often and in whatever order sets are merged."""
    return stored.unionByName(new).groupBy("catalog_id", "listing_id", "run_id").agg(
        F.max(F.struct("sighting_id", "price")).alias("last")).select(
        "catalog_id", "listing_id", "run_id", "last.sighting_id", "last.price")


def ordered_runs(runs: DataFrame) -> DataFrame:
    """Runs with their place in the catalog's order, complete runs so far, and the start of the next complete one."""
    by_start = Window.partitionBy("catalog_id").orderBy("started_at", "run_id")
    so_far, later = by_start.rowsBetween(Window.unboundedPreceding, 0), by_start.rowsBetween(1, Window.unboundedFollowing)
    return runs.select(
        "catalog_id", "run_id", "started_at", "complete", F.row_number().over(by_start).alias("place"),
        F.count_if("complete").over(so_far).alias("completed"),
        F.min(F.when(F.col("complete"), F.col("started_at"))).over(later).alias("next_complete"))


def price_periods(runs: DataFrame, shown: DataFrame) -> DataFrame:
    """One row per catalog, listing and period at one price (see PERIOD_COLUMNS).

    A complete run that does not show a listing marks it as away, which counting complete runs between two showings
    tells: listings are never paired with the runs that missed them. ``ended`` is ``price``, ``away`` or NULL.
    """
    placed = shown.join(ordered_runs(runs), ["catalog_id", "run_id"])
    listing = Window.partitionBy("catalog_id", "listing_id").orderBy("place")
    missed = F.lead(F.col("completed") - F.col("complete").cast("int")).over(listing) > F.col("completed")
    steps = placed.withColumns({
        "away": F.coalesce(missed, F.col("next_complete").isNotNull()),
        "next_start": F.lead("started_at").over(listing),
        "first": F.row_number().over(listing) == 1,
    }).withColumn("begins", F.col("first") | F.lag("away").over(listing) | ~F.lag("price").over(listing).eqNullSafe(F.col("price")))
    versions = steps.withColumn("version", F.count_if("begins").over(listing.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max_by(F.struct("away", "next_complete", "next_start"), "place")
    periods = versions.groupBy("catalog_id", "listing_id", "version").agg(
        F.min("started_at").alias("valid_from"), F.first("price").alias("price"), last.alias("last"))
    return periods.select(
        "catalog_id", "listing_id", F.col("version").cast("int").alias("version"), "valid_from",
        F.when(F.col("last.away"), F.col("last.next_complete")).otherwise(F.col("last.next_start")).alias("valid_to"), "price",
        F.when(F.col("last.away"), "away").when(F.col("last.next_start").isNotNull(), "price").alias("ended"))


def daily_supply(periods: DataFrame, catalogs: DataFrame, runs: DataFrame) -> DataFrame:
    """Listings on the market at the end of every UTC day in every location, their mean price, arrivals and withdrawals.

    Periods become one event on the day they open and one on the day they close; running totals of events give each
    day's supply, so periods are not repeated for the days they last.
    """
    placed = periods.join(catalogs.select("catalog_id", "location"), "catalog_id")
    exact = F.col("price").cast("decimal(38,0)")

    def events(moment: str, sign: int, counted: str, which) -> DataFrame:
        return placed.where(F.col(moment).isNotNull()).select(
            "location", utc_date(F.col(moment)).alias("day"), F.lit(sign).alias("open"), (exact * sign).alias("total"),
            (F.col("price").isNotNull().cast("int") * sign).alias("priced"), which.cast("int").alias(counted))

    changes = events("valid_from", 1, "arrived", F.col("version") == 1).unionByName(
        events("valid_to", -1, "withdrawn", F.col("ended") == "away"), allowMissingColumns=True)
    by_day = changes.groupBy("location", "day").agg(*(F.sum(c).alias(c) for c in ("open", "total", "priced", "arrived", "withdrawn")))
    span = runs.agg(F.min("started_at").alias("first"), F.max("started_at").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence(utc_date(F.col("first")), utc_date(F.col("last")))).alias("day"))
    every = catalogs.select("location").distinct().withColumn("_day", days.agg(F.collect_list("day")).scalar()).select(
        "location", F.explode("_day").alias("day"))
    so_far = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    supply = every.join(by_day, ["location", "day"], "left").select(
        "day", "location", running("open").cast("bigint").alias("listings"), running("total").alias("total"), running("priced").alias("priced"),
        F.coalesce("arrived", F.lit(0)).cast("bigint").alias("arrived"), F.coalesce("withdrawn", F.lit(0)).cast("bigint").alias("withdrawn"))
    avg_price = F.when(F.col("priced") > 0, F.col("total").cast("double") / F.col("priced"))
    return supply.select("day", "location", "listings", avg_price.alias("avg_price"), "arrived", "withdrawn")

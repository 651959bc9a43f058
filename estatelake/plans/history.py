"""Jobs over repeated crawls: the stored price history of listings, and the daily supply that follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import history as ops
from estatelake.operators.replay import known_rows, monthly_summaries
from estatelake.plans.context import JobContext

BUCKETS = 64
RUNS = "run_id bigint, catalog_id bigint, started_at timestamp, complete boolean, bucket int"
SHOWN = "catalog_id bigint, listing_id bigint, run_id bigint, sighting_id bigint, price bigint, bucket int"
PERIODS = ("catalog_id bigint, listing_id bigint, version int, valid_from timestamp, valid_to timestamp, price bigint, "
           "ended string, bucket int")


class ListingHistory:
    """The history kept in one folder: runs, what they showed, and the price periods that follow.

    All three tables are divided by catalog into buckets. A merge rewrites only buckets whose catalogs have new runs or
    sightings. Merging runs late, in any order or more than once gives the same tables, so a merge that was stopped half
    way is mended by repeating it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        for name, schema in (("runs", RUNS), ("shown", SHOWN), ("periods", PERIODS)):
            spark.createDataFrame([], schema).write.mode("append").partitionBy("bucket").parquet(f"{folder}/{name}")

    def _read(self, name: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return (rows if buckets is None else rows.where(F.col("bucket").isin(buckets))).drop("bucket")

    def _replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the buckets that ``rows`` has; rows are stored first, as they may come from the table itself."""
        stored = rows.checkpoint()
        bucket = F.pmod(F.xxhash64("catalog_id"), F.lit(BUCKETS)).cast("int")
        stored.withColumn("bucket", bucket).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket").parquet(f"{self.folder}/{name}")
        return stored

    def merge(self, runs: DataFrame, sightings: DataFrame) -> None:
        """Add uploaded runs, and sightings of these or of earlier runs."""
        new_runs = runs.select("run_id", "catalog_id", "started_at", "complete").checkpoint()
        known = self._read("runs", RUNS).unionByName(new_runs).dropDuplicates(["run_id"])
        shown = ops.showings(known, sightings).checkpoint()
        touched = new_runs.select("catalog_id").union(shown.select("catalog_id")).select(
            F.pmod(F.xxhash64("catalog_id"), F.lit(BUCKETS)).cast("int").alias("bucket")).distinct()
        buckets = [r.bucket for r in touched.collect()]
        all_runs = self._replace("runs", self._read("runs", RUNS, buckets).unionByName(new_runs).dropDuplicates(["run_id"]))
        all_shown = self._replace("shown", ops.merge_showings(self._read("shown", SHOWN, buckets), shown))
        self._replace("periods", ops.price_periods(all_runs, all_shown))

    def periods(self) -> DataFrame:
        return self._read("periods", PERIODS).select(*ops.PERIOD_COLUMNS)


def build_history(ctx: JobContext) -> DataFrame:
    """The history of all stored runs, merged in two uploads as they came in: earlier runs, then later ones."""
    runs, sightings = ctx.table("crawl_runs"), ctx.table("listing_sightings")
    history = ListingHistory(ctx.spark, ctx.run_path("listing_history"))
    cut = runs.agg(F.percentile_approx(F.unix_seconds("started_at"), 0.5)).first()[0]
    early = F.unix_seconds("started_at") <= (cut or 0)
    for upload in (runs.where(early), runs.where(~early)):
        history.merge(upload, sightings.join(upload.select("run_id"), "run_id", "left_semi"))
    return history.periods()


def track_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a listing was offered at one price, and how it ended."""
    return build_history(JobContext(spark, data_dir))


def measure_daily_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on the market per day and location, with their mean price, arrivals and withdrawals."""
    ctx = JobContext(spark, data_dir)
    return ops.daily_supply(build_history(ctx), ctx.table("catalogs"), ctx.table("crawl_runs"))


def replay_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location summary as it stood at the end of every month, from what was known by then."""
    ctx = JobContext(spark, data_dir)
    return monthly_summaries(known_rows(ctx.table("listing_rows"), ctx.table("api_responses")), ctx.aliases())

"""Layer jobs: bronze, silver, gold and the gold report tables, plus the data-quality
views over them (raw repeats, parsed numbers, canonical locations, rejects)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.locations import city_token, is_garbage_location, with_canonical_location
from estatelake.functions.parsing import (
    parse_area_first_number,
    parse_area_stripped,
    parse_bathrooms,
    parse_bedrooms,
    parse_price,
)
from estatelake.operators import api as api_ops
from estatelake.operators import bronze as bronze_ops
from estatelake.operators import gold as gold_ops
from estatelake.operators import silver as silver_ops
from estatelake.plans.context import JobContext
from estatelake.sources.tables import LISTING_FIELDS


# ---------------------------------------------------------------- layer builders

def bronze_frame(ctx: JobContext) -> DataFrame:
    """Bronze rows as a lazy plan (no write)."""
    return bronze_ops.land_bronze(ctx.table("listing_rows"), ctx.table("api_responses"))


def build_bronze(ctx: JobContext) -> DataFrame:
    """Replace the bronze table and record how many API bodies did not parse."""
    ctx.report(api_ops.unparseable_bodies(ctx.table("api_responses")), "bronze_api_bodies")
    return ctx.replace(bronze_frame(ctx), "bronze_listings")


def build_silver(ctx: JobContext, bronze: DataFrame | None = None) -> DataFrame:
    """Replace the silver table (from a fresh bronze) and record rows dropped per rule.

    The distinct combinations are classified once and materialised (reliable
    checkpoint); the silver table and the drop report both read them.
    """
    bronze = bronze if bronze is not None else build_bronze(ctx)
    classified = silver_ops.classify_distinct(bronze).checkpoint(eager=True)
    ctx.report(silver_ops.drop_report_from(classified), "silver_drops")
    return ctx.replace(silver_ops.to_silver(classified, ctx.aliases()), "silver_listings")


def build_gold(ctx: JobContext, silver: DataFrame | None = None) -> DataFrame:
    silver = silver if silver is not None else build_silver(ctx)
    return ctx.replace(gold_ops.gold_listings(silver, ctx.type_terms()), "gold_listings")


def gold_frame(ctx: JobContext) -> DataFrame:
    """Gold rows as one lazy plan from the raw tables (no intermediate writes)."""
    silver = silver_ops.refresh_silver(bronze_frame(ctx), ctx.aliases())
    return gold_ops.gold_listings(silver, ctx.type_terms())


def gold_snapshot(ctx: JobContext) -> DataFrame:
    """Gold rows materialised once (reliable checkpoint in the shared folder) for jobs
    that read gold in several branches, so the raw-to-gold plan is not recomputed per branch."""
    return gold_frame(ctx).checkpoint(eager=True)


# ---------------------------------------------------------------- jobs

def land_bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land portal rows and API records into the bronze table (replaced on every run)."""
    return build_bronze(JobContext(spark, data_dir))


def refresh_silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and silver; returns the silver rows."""
    return build_silver(JobContext(spark, data_dir))


def gold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold listings: silver plus property type and price per square metre."""
    return build_gold(JobContext(spark, data_dir))


def refresh_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five gold tables from one silver snapshot; returns gold listings."""
    ctx = JobContext(spark, data_dir)
    silver = build_silver(ctx)
    gold = build_gold(ctx, silver)
    ctx.replace(gold_ops.location_summary(gold), "gold_location_summary")
    ctx.replace(gold_ops.type_summary(gold), "gold_type_summary")
    ctx.replace(gold_ops.area_segment_summary(silver), "gold_area_segment")
    ctx.replace(gold_ops.top_expensive(silver), "gold_top_expensive")
    return gold


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location market summary, written as its gold table."""
    ctx = JobContext(spark, data_dir)
    return ctx.replace(gold_ops.location_summary(build_gold(ctx)), "gold_location_summary").orderBy(
        F.col("total_properties").desc(), "location")


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return ctx.replace(gold_ops.type_summary(build_gold(ctx)), "gold_type_summary").orderBy(
        F.col("total_properties").desc(), "property_type")


def area_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return ctx.replace(gold_ops.area_segment_summary(build_silver(ctx)), "gold_area_segment").orderBy(
        F.col("avg_price").desc(), "area_segment")


def top_expensive_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return ctx.replace(gold_ops.top_expensive(build_silver(ctx)), "gold_top_expensive").orderBy(
        F.col("price").desc(), F.col("area").desc(), F.col("title").asc_nulls_last(),
        F.col("location").asc_nulls_last())


def raw_to_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed rows and API pages to the per-location summary as one plan."""
    return gold_ops.location_summary(gold_frame(JobContext(spark, data_dir)))


def dedupe_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct six-field combinations of bronze with their number of copies."""
    return bronze_ops.dedupe_with_copies(bronze_frame(JobContext(spark, data_dir)))


def dedupe_first_scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-scraped row per (source, title, price, location); ties to the lowest row_id.

    A ``min`` over a struct led by (scraped_at, row_id) is combined map-side, so
    a listing repeated millions of times never gathers in one task.
    """
    rows = JobContext(spark, data_dir).table("listing_rows")
    keys = ["source", "title", "price", "location"]
    rest = [c for c in rows.columns if c not in ("scraped_at", "row_id")]
    first = rows.groupBy(*keys).agg(F.min(F.struct("scraped_at", "row_id", *rest)).alias("_first"))
    return first.select(*[F.col("_first." + c).alias(c) for c in rows.columns])


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed numbers of every landed row, under both the stripped and first-number area rules."""
    rows = JobContext(spark, data_dir).table("listing_rows")
    return rows.select(
        "row_id",
        parse_price("price").alias("price"),
        parse_area_stripped("area").alias("area"),
        parse_area_first_number("area").alias("area_first_number"),
        parse_bedrooms("bedrooms").alias("bedrooms"),
        parse_bathrooms("bathrooms").alias("bathrooms"),
    )


def canonical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw location with its garbage flag, city token and canonical name."""
    ctx = JobContext(spark, data_dir)
    distinct = ctx.table("listing_rows").select("location").where(F.col("location").isNotNull()).distinct()
    out = with_canonical_location(distinct, "location", ctx.aliases(), out="canonical")
    return out.select(
        "location",
        is_garbage_location(F.col("location")).alias("is_garbage"),
        city_token(F.col("location")).alias("city_token"),
        "canonical",
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze source: rows, distinct rows, rows valid for silver and those with UNKNOWN location."""
    ctx = JobContext(spark, data_dir)
    grouped = bronze_frame(ctx).groupBy("source", *LISTING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    classified = silver_ops.classify_rows(grouped)
    valid = F.col("reason").isNull()
    unknown = valid & F.coalesce(is_garbage_location(F.col("location")), F.lit(False))
    return classified.groupBy("source").agg(
        F.sum("copies").alias("bronze_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(valid, F.col("copies")).otherwise(0)).alias("valid_rows"),
        F.sum(F.when(unknown, F.col("copies")).otherwise(0)).alias("unknown_location_rows"),
    )


def silver_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected bronze rows (with source and reason) and count them per source and reason."""
    ctx = JobContext(spark, data_dir)
    classified = silver_ops.classify_rows(bronze_frame(ctx))
    rejects = classified.where(F.col("reason").isNotNull()).select("source", *LISTING_FIELDS, "reason")
    quarantine = ctx.replace(rejects, "silver_quarantine")
    return quarantine.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def silver_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each silver step (raw repeats, then each rule) and rows accepted."""
    return silver_ops.drop_report(bronze_frame(JobContext(spark, data_dir)))

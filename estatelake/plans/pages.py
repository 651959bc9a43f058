"""Page and API jobs: extraction per layout, the crawl audit, exports and the current API table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import api as api_ops
from estatelake.operators import audit as audit_ops
from estatelake.operators import pages as page_ops
from estatelake.operators import upsert as upsert_ops
from estatelake.plans.context import JobContext
from estatelake.sources.csv_files import read_raw_csv, write_csv

CARD_COLUMNS = ["page_id", "position", "title", "price", "location", "area", "bedrooms", "bathrooms"]
EXPORT_COLUMNS = ["page_id", "position", "source", "title", "price", "location", "area", "bedrooms", "bathrooms",
                  "property_type"]


def _facts(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return page_ops.layout_facts(JobContext(spark, data_dir).table("web_pages"), layout)


def extract_positional_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.positional_rows(_facts(spark, data_dir, "positional")).select(*CARD_COLUMNS)


def extract_labelled_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.labelled_rows(_facts(spark, data_dir, "labelled")).select(*CARD_COLUMNS)


def fill_labelled_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.labelled_rows(_facts(spark, data_dir, "labelled")).select(
        "page_id", "position", "area", "bedrooms", "bathrooms")


def clean_price_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled-card price text without commas, 'EGP' and 'From', read as a number."""
    cards = page_ops.labelled_rows(_facts(spark, data_dir, "labelled"))
    return cards.select("page_id", "position", F.col("price").alias("price_text"),
                        page_ops.strip_price_tokens(F.col("price")).alias("price"))


def extract_card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.card_lines(_facts(spark, data_dir, "textcards")).select("page_id", "position", "element", "lines")


def parse_card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = page_ops.card_lines(_facts(spark, data_dir, "textcards"))
    return page_ops.parse_card_lines(lines).select(
        "page_id", "position", "element", "title", "price", "location", "area", "bedrooms", "bathrooms")


def extract_embedded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.embedded_rows(_facts(spark, data_dir, "embedded")).select(
        "page_id", "position", "title", "price", "location", "area", "bedrooms", "bathrooms", "property_type")


def extract_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of every stored page, landed as one header CSV export per layout,
    with a per-crawl count of pages and cards."""
    ctx = JobContext(spark, data_dir)
    rows = ctx.replace(page_ops.all_listings(ctx.table("web_pages")), "extracted_listings")
    for layout in ("positional", "labelled", "textcards", "embedded"):
        write_csv(rows.where(F.col("source") == layout), ctx.path(f"exports/pages/{layout}"), EXPORT_COLUMNS,
                  with_bom=layout in ("positional", "embedded"))
    ctx.report(_crawl_cards(rows), "crawl_cards")
    return rows


def _crawl_cards(rows: DataFrame) -> DataFrame:
    return rows.groupBy("crawl_id", "source").agg(F.count_distinct("page_id").alias("pages"),
                                                  F.count(F.lit(1)).alias("cards"))


def crawl_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that yielded cards and cards extracted, per crawl."""
    return _crawl_cards(page_ops.all_listings(JobContext(spark, data_dir).table("web_pages")))


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write extracted rows as header CSV (fixed column order) and return them as read back."""
    ctx = JobContext(spark, data_dir)
    rows = page_ops.all_listings(ctx.table("web_pages"))
    path = ctx.path("exports/listings_csv")
    write_csv(rows, path, EXPORT_COLUMNS)
    back = read_raw_csv(spark, path)
    return back.select(F.col("page_id").cast("bigint"), F.col("position").cast("int"),
                       *[F.col(c) for c in EXPORT_COLUMNS[2:]])


def flatten_api_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every API record in the 23-column export layout, also landed as header CSV."""
    ctx = JobContext(spark, data_dir)
    flat = ctx.replace(api_ops.flatten_records(api_ops.api_records(ctx.table("api_responses"))), "api_records")
    write_csv(flat, ctx.path("exports/api_records"), [c for c, _ in api_ops.EXPORT_COLUMNS])
    return flat


def audit_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = JobContext(spark, data_dir)
    return audit_ops.audit(ctx.table("web_pages"), ctx.table("api_responses"))


def upsert_api_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge API crawls into the current table crawl batch by crawl batch (in fetched_at order);
    a rerun of the last merge leaves the table unchanged."""
    ctx = JobContext(spark, data_dir)
    records = api_ops.api_records(ctx.table("api_responses"), keep=["fetched_at", "page_no"])
    flat = api_ops.flatten_records(records, keep=["fetched_at", "page_no"])
    versions = upsert_ops.versions(flat)
    versions = ctx.replace(versions, "api_versions")
    cut = versions.agg(F.percentile_approx(F.col("fetched_at").cast("long"), 0.5)).first()[0]
    early = versions.where(F.col("fetched_at").cast("long") <= cut)
    late = versions.where(F.col("fetched_at").cast("long") > cut)
    current = ctx.replace(upsert_ops.merge(None, early), "api_current_a")
    current = ctx.replace(upsert_ops.merge(current, late), "api_current_b")
    current = ctx.replace(upsert_ops.merge(current, late), "api_current_a")
    return current.select(*upsert_ops.CURRENT_COLUMNS)

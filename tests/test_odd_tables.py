"""Jobs without reference SQL, run over the copy of the tables with nulls, repeats and odd values."""

import os

import pytest
from pyspark.sql import functions as F

from estatelake.plans import  pages


def test_audit_covers_every_page_and_response(spark, odd_dir):
    audit = pages.audit_crawl_pages(spark, odd_dir)
    pages_n = spark.read.parquet(os.path.join(odd_dir, "web_pages.parquet")).count()
    api_n = spark.read.parquet(os.path.join(odd_dir, "api_responses.parquet")).select("response_id").distinct().count()
    got = {r["kind"]: r["count"] for r in audit.groupBy("kind").count().collect()}
    assert got == {"page": pages_n, "api": api_n}
    assert audit.where((F.col("status") != "ok") & (F.col("items") != 0)).count() == 0


def test_export_round_trip_equals_extraction(spark, odd_dir):
    back = sorted(tuple(r) for r in pages.export_listings_csv(spark, odd_dir).collect())
    rows = pages.extract_all_pages(spark, odd_dir).select(
        "page_id", "position", "source", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in (
            "title", "price", "location", "area", "bedrooms", "bathrooms", "property_type")])
    assert back == sorted(tuple(r) for r in rows.collect())

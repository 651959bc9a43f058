"""Stored JSON API responses: parsing, flattening into the export layout, bronze fields.

Every JSON leaf is declared as a string, so a number or boolean keeps its JSON
text (``195``, ``195.5``, ``true``) and absent or null leaves, including those
under a null parent object, read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.json_text import read_object

_NAMED = "struct<id: string, name: string>"
RECORD_SCHEMA = (
    "struct<id: string, title: string, subtitle: string, propertyType: string, finishing: string, "
    "unitArea: string, numberOfBedrooms: string, numberOfBathrooms: string, hasOffer: string, "
    "saleType: string, compound: {n}, area: {n}, developer: {n}, "
    "paymentPlan: struct<minPrice: string, minDownPayment: string, minInstallment: string, "
    "numberOfInstallmentYears: string, isCash: string, downPaymentPercentage: string, frequency: string>, "
    "readyBy: string, hasMortgage: string, selected: string>"
).format(n=_NAMED)
BODY_SCHEMA = f"struct<total: string, page: string, results: array<{RECORD_SCHEMA}>>"

# Export layout: output column -> record path, in export order.
EXPORT_COLUMNS = [
    ("id", "id"), ("title", "title"), ("subtitle", "subtitle"), ("property_type", "propertyType"),
    ("finishing", "finishing"), ("area", "unitArea"), ("beds", "numberOfBedrooms"),
    ("baths", "numberOfBathrooms"), ("has_offer", "hasOffer"), ("sale_type", "saleType"),
    ("compound", "compound.name"), ("location", "area.name"), ("developer", "developer.name"),
    ("price", "paymentPlan.minPrice"), ("down_payment", "paymentPlan.minDownPayment"),
    ("installment", "paymentPlan.minInstallment"), ("payment_years", "paymentPlan.numberOfInstallmentYears"),
    ("is_cash", "paymentPlan.isCash"), ("ready_by", "readyBy"), ("has_mortgage", "hasMortgage"),
    ("selected", "selected"), ("down_payment_pct", "paymentPlan.downPaymentPercentage"),
    ("payment_frequency", "paymentPlan.frequency"),
]


def distinct_responses(api_responses: DataFrame) -> DataFrame:
    """One row per response_id (rows equal in response_id are stored copies)."""
    return api_responses.dropDuplicates(["response_id"])


def with_parsed_body(responses: DataFrame, out: str = "parsed") -> DataFrame:
    """Add the parsed body struct; NULL when the body is not a JSON object."""
    return responses.withColumn(out, read_object(F.col("body"), BODY_SCHEMA))


def body_parses(parsed: Column | None = None) -> Column:
    """True when the body is a JSON object, with or without ``results``."""
    parsed = F.col("parsed") if parsed is None else parsed
    return parsed.isNotNull()


def api_records(api_responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every distinct 200 response whose body parses.

    Output: ``response_id``, ``position`` (1-based), ``record`` plus any ``keep`` columns.
    """
    keep = keep or []
    ok = with_parsed_body(distinct_responses(api_responses.where(F.col("http_status") == 200)))
    # posexplode_outer keeps the body parsed once: the inner form makes the optimizer
    # add non-null / non-empty filters that would parse every body again.
    return ok.select(
        "response_id", *keep, F.posexplode_outer(F.col("parsed.results")).alias("pos0", "record")
    ).where(F.col("pos0").isNotNull()).select(
        "response_id", *keep, (F.col("pos0") + 1).cast("int").alias("position"), "record")


def flatten_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 23 export columns of each record; ``ready_by`` keeps its first 10 characters."""
    cols = []
    for name, path in EXPORT_COLUMNS:
        c = F.col("record." + path)
        if name == "ready_by":
            c = F.substring(c, 1, 10)
        cols.append(c.alias(name))
    return records.select("response_id", "position", *cols, *(keep or []))


def api_bronze_rows(api_responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """API records as bronze rows: the bed and bath fields land in the shared names. ``keep`` columns follow."""
    rec = api_records(api_responses, keep)
    return rec.select(
        F.lit("api").alias("source"),
        F.col("record.title").alias("title"),
        F.col("record.paymentPlan.minPrice").alias("price"),
        F.col("record.area.name").alias("location"),
        F.col("record.unitArea").alias("area"),
        F.col("record.numberOfBedrooms").alias("bedrooms"),
        F.col("record.numberOfBathrooms").alias("bathrooms"),
        *(keep or []),
    )


def unparseable_bodies(api_responses: DataFrame) -> DataFrame:
    """Count of distinct 200 responses whose body does not parse (one row)."""
    ok = with_parsed_body(distinct_responses(api_responses.where(F.col("http_status") == 200)))
    return ok.agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~body_parses()).alias("unparseable_bodies"),
    )

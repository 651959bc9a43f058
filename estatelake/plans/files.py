"""File-reading jobs: landed CSV exports and spreadsheet workbooks, read per layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.sources.csv_files import read_raw_csv
from estatelake.sources.tables import LISTING_FIELDS
from estatelake.sources.workbooks import read_workbooks

CSV_COLUMNS = ["source", *LISTING_FIELDS, "property_type"]


def read_listing_exports(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Read each layout's CSV folder on its own (columns bind by name), then union by name."""
    out = None
    for source, folder in folders.items():
        df = read_raw_csv(spark, folder).withColumn("source", F.lit(source))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out.select(*CSV_COLUMNS)


def read_listing_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every workbook in ``folder`` with the six listing fields."""
    return read_workbooks(spark, folder, LISTING_FIELDS).select(*LISTING_FIELDS)

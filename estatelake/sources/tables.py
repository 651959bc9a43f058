"""Input tables and layer tables.

Input tables are Parquet files named after the table inside one folder. Layer
tables (bronze, silver, gold, reports) are Parquet folders that a job replaces
as a whole, so a rerun over unchanged input leaves them equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_FIELDS = ["title", "price", "location", "area", "bedrooms", "bathrooms"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan input table ``name`` from ``data_dir``; projections and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a layer table written by :func:`write_layer`."""
    return spark.read.format(fmt).load(path)

"""Batch-by-batch append of landed listing files into bronze, safe to rerun and restart.

A batch is all rows landed in the same hour. A run writes the rows of the files that are not yet recorded for their
batch to a folder of its own, then the list of those files, and last one row that says the run is finished. Readers
see finished runs only, so a run that stops at any point leaves nothing visible and the next one takes its files again.
Rows stored earlier are never read or written again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.timeparts import utc_hour
from estatelake.sources.tables import LISTING_FIELDS

BRONZE_BATCH_COLUMNS = ["file_name", "line_no", "source", "landed_at", *LISTING_FIELDS]
BRONZE_BATCH_SCHEMA = ("file_name string, line_no int, source string, landed_at timestamp, "
                       + ", ".join(f"{c} string" for c in LISTING_FIELDS))


def _of_finished_runs(spark: SparkSession, path: str, schema: str, manifest_path: str) -> DataFrame:
    """Rows below ``path`` (one folder per run) that finished runs wrote; none if there is no run yet."""
    try:
        finished = spark.read.schema("run string").parquet(f"{manifest_path}/finished")
        rows = spark.read.schema(f"{schema}, run string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows.join(finished, "run", "left_semi").drop("run")


def _same_file(a: DataFrame, b: DataFrame) -> Column:
    """Rows without a file name or landing time count as a file of their own."""
    return a["file_name"].eqNullSafe(b["file_name"]) & a["batch"].eqNullSafe(b["batch"])


def append_new_files(landed: DataFrame, bronze_path: str, manifest_path: str) -> int:
    """Append the unrecorded files of ``landed`` to bronze; returns the number of new files."""
    spark = landed.sparkSession
    rows = landed.withColumn("batch", utc_hour(F.col("landed_at")))
    recorded = _of_finished_runs(spark, f"{manifest_path}/files", "file_name string, batch timestamp", manifest_path)
    files = rows.select("file_name", "batch").distinct()
    new_files = files.join(recorded, _same_file(files, recorded), "left_anti")
    run = f"run-{uuid.uuid4().hex}"
    new_files.write.parquet(f"{manifest_path}/files/run={run}")
    new_files = spark.read.schema("file_name string, batch timestamp").parquet(f"{manifest_path}/files/run={run}")
    n_new = new_files.select("file_name").distinct().count()
    if n_new:
        new_rows = rows.join(new_files, _same_file(rows, new_files), "left_semi").select(*BRONZE_BATCH_COLUMNS)
        new_rows.write.parquet(f"{bronze_path}/run={run}")
        spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{manifest_path}/finished")
    return n_new


def read_bronze(spark: SparkSession, bronze_path: str, manifest_path: str) -> DataFrame:
    """All rows that finished runs appended."""
    return _of_finished_runs(spark, bronze_path, BRONZE_BATCH_SCHEMA, manifest_path).select(*BRONZE_BATCH_COLUMNS)

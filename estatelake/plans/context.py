"""Shared context of a job: input folder, layer-table folder and vocabulary tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import shared_dir, table_root
from estatelake.sources.tables import read_layer, read_table, write_layer


@dataclass
class JobContext:
    spark: SparkSession
    data_dir: str
    root: str = ""
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:16])
    hashed: dict[str, list[str]] = field(default_factory=dict)  # contents of input tables, read once per run

    def __post_init__(self) -> None:
        shared_dir(self.spark)  # makes sure reliable checkpoints have a shared folder
        if not self.root:
            self.root = table_root(self.spark, self.data_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def run_path(self, name: str) -> str:
        """A location private to this job run (streams, checkpoints, batch manifests)."""
        return f"{self.root}/runs/{self.run_id}/{name}"

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace layer table ``name`` with ``df`` and return a scan of it."""
        write_layer(df, self.path(name), partition_by)
        return read_layer(self.spark, self.path(name))

    def report(self, df: DataFrame, name: str) -> DataFrame:
        """Store a small run report (row counts per rule, per source, ...)."""
        return self.replace(df.coalesce(1), f"reports/{name}")

    def type_terms(self) -> DataFrame:
        return self.table("type_terms").select("priority", "term")

    def compound_names(self) -> DataFrame:
        return self.table("compound_names").select("priority", "name")

    def aliases(self) -> DataFrame:
        return self.table("location_aliases").select("alias", "canonical")

    def arabic_terms(self, kind: str) -> DataFrame:
        return self.table("arabic_terms").where(F.col("kind") == kind)

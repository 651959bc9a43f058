"""Intermediate tables in the shared folder, removed once the result that needed them is stored."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from estatelake.session import shared_dir


class Scratch:
    """A fresh folder of this run. ``keep`` stores a frame there and returns a scan of it; ``clear`` removes the folder."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self.tables = 0

    def keep(self, frame: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.tables}"
        self.tables += 1
        frame.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def clear(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

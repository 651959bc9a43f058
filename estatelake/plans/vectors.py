"""The search index of the market assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.vector_index import VectorIndex
from estatelake.plans.context import JobContext


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all stored vectors, and find the ten nearest neighbours of each with the stored index."""
    ctx = JobContext(spark, data_dir)
    folder = ctx.path("vector_index")
    VectorIndex.build(ctx.table("embeddings"), folder)
    index = VectorIndex(spark, folder)
    return index.search(index.vectors.drop("cell"))

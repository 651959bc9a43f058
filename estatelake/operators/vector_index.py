"""A stored index of vectors for searching the most similar ones.

Vectors are divided into cells around centres, which are fitted on a bounded sample; every vector is indexed. A search visits
the cells whose centres are nearest. How many it must visit is measured when the index is built: a sample of vectors is
searched in all cells, and the cells that hold their true neighbours tell how far a search has to go for the wanted recall.
Vectors that hardly form groups thus cost more time, not recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.session import ship_code

NEIGHBOURS = 10
RECALL = 0.95
SAMPLE_ROWS, TEST_QUERIES = 20_000, 200
CELL_ROWS, LEAST_SAMPLED = 2000, 30
TILE_ROWS = 8192
QUERIES_AT_ONCE = 256
DIGITS = 12                     # beyond these, equal vectors may seem to differ

Centres = dict[int, np.ndarray]


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """vec_id, vector and its length ``dims``, for vectors of finite numbers that are not all zero."""
    x = F.col(vector_column).cast("array<double>")
    fits = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    return vectors.where(F.col(id_column).isNotNull() & fits).select(F.col(id_column).alias("vec_id"), x.alias("vector"), F.size(x).alias("dims"))


def unit_rows(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = array.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)       # squares of very large or small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``cells`` groups of unit vectors, by spherical k-means from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, cells).astype(int)]
    for _ in range(rounds if cells > 1 else 0):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def with_cells(vectors: DataFrame, centres: Centres, probes: int) -> DataFrame:
    """Add the ``probes`` nearest ``cells`` of each vector, nearest first; lengths without centres have the one cell 0."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            cells: list = [[0]] * len(batch)
            for length in np.unique(dims):
                if length in centres:
                    at = np.flatnonzero(dims == length)
                    nearness = unit_rows(batch.column("vector").take(pa.array(at)), length) @ centres[length].T
                    for i, order in zip(at, np.argsort(-nearness, axis=1, kind="stable")[:, :probes]):
                        cells[i] = order
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, dims int, cells array<int>")


def most_similar(held: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The ``k`` most similar ``held`` vectors for each one ``asked``, itself left out; ties go to the lower id."""
    found: tuple[list, list, list] = [], [], []
    if len(held) and len(asked):
        dims = held["dims"][0].as_py()
        order = np.argsort(held["vec_id"].to_numpy())
        ids, rows = held["vec_id"].to_numpy()[order], unit_rows(held["vector"], dims)[order]
        asking, queries = asked["vec_id"].to_numpy(), unit_rows(asked["vector"], dims)
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            near = np.round(queries[at : at + QUERIES_AT_ONCE] @ rows.T, DIGITS)
            for query, similar in zip(asking[at : at + QUERIES_AT_ONCE], near):
                similar[ids == query] = -np.inf
                least = np.partition(similar, -k)[-k] if len(similar) > k else -np.inf
                best = np.flatnonzero((similar >= least) & (similar > -np.inf))
                best = best[np.argsort(-similar[best], kind="stable")][:k]
                for column, values in zip(found, ([query] * len(best), ids[best], similar[best])):
                    column.extend(values)
    return pa.table({"vec_id": pa.array(found[0], pa.int64()), "neighbour": pa.array(found[1], pa.int64()),
                     "similarity": pa.array(found[2], pa.float64())})


def stored_centres(spark: SparkSession, folder: str) -> Centres:
    rows = spark.read.parquet(f"{folder}/centres").orderBy("dims", "cell").collect()
    return {d: np.array([r.centre for r in rows if r.dims == d]) for d in {r.dims for r in rows}}


class VectorIndex:
    """An index stored in ``folder``: the vectors with their cells, the centres, and how many cells a search visits."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ship_code()
        self.vectors = spark.read.parquet(f"{folder}/vectors")
        self.centres = stored_centres(spark, folder)
        settings = spark.read.parquet(f"{folder}/settings").first()
        self.probes, self.recall = settings.probes, settings.recall

    @classmethod
    def build(cls, vectors: DataFrame, folder: str, id_column: str = "vec_id", vector_column: str = "embedding",
              recall: float = RECALL, cell_rows: int = CELL_ROWS, k: int = NEIGHBOURS) -> VectorIndex:
        """Index all usable vectors (see :func:`usable_vectors`) in ``folder`` and return the stored index.

        Centres are fitted on at most SAMPLE_ROWS vectors, the number of cells to visit on TEST_QUERIES.
        """
        ship_code()
        spark = vectors.sparkSession
        rows = usable_vectors(vectors, id_column, vector_column).checkpoint()
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
        share = max(1.0, rows.count() / SAMPLE_ROWS)

        def centres_of(group: pa.Table) -> pa.Table:
            dims = group["dims"][0].as_py()
            cells = max(1, min(int(len(group) * share / cell_rows), len(group) // LEAST_SAMPLED))
            centres = fit_centres(unit_rows(group["vector"], dims), cells)
            return pa.table({"dims": pa.array([dims] * cells, pa.int32()), "cell": pa.array(range(cells), pa.int32()),
                             "centre": pa.array(list(centres), pa.list_(pa.float64()))})

        save = lambda df, name: df.write.mode("overwrite").parquet(f"{folder}/{name}")
        save(sample.groupBy("dims").applyInArrow(centres_of, "dims int, cell int, centre array<double>"), "centres")
        save(spark.createDataFrame([(1, None)], "probes int, recall double"), "settings")
        save(with_cells(rows, stored_centres(spark, folder), 1).select("vec_id", "vector", "dims", F.col("cells")[0].alias("cell")), "vectors")
        index = cls(spark, folder)
        probes, reached = index.needed_probes(recall, k)
        save(spark.createDataFrame([(probes, reached)], "probes int, recall double"), "settings")
        return cls(spark, folder)

    def needed_probes(self, recall: float, k: int) -> tuple[int, float]:
        """How many cells hold the wanted share of the test vectors' true neighbours, and the share that they hold."""
        cells = max((len(c) for c in self.centres.values()), default=1)
        if cells == 1:
            return 1, 1.0
        tests = self.vectors.orderBy(F.xxhash64("vec_id", F.lit("test")), "vec_id").limit(TEST_QUERIES).drop("cell").checkpoint()
        true = self.search(tests, k, probes=cells)
        held = true.join(self.vectors.select(F.col("vec_id").alias("neighbour"), "cell"), "neighbour")
        places = held.join(with_cells(tests, self.centres, cells).select("vec_id", "cells"), "vec_id").select(
            F.array_position("cells", F.col("cell")).alias("place"))
        order = np.sort([r.place for r in places.collect()])
        probes = int(order[min(len(order) - 1, int(np.ceil(recall * len(order))))])
        return probes, float((order <= probes).mean())

    def search(self, queries: DataFrame, k: int = NEIGHBOURS, probes: int | None = None) -> DataFrame:
        """The ``k`` most similar other vectors of each query (vec_id, vector, dims): vec_id, rank, neighbour, similarity.

        A crowded cell is divided into tiles of its vectors and of the queries that visit it, so no task holds a whole one.
        """
        visits = with_cells(queries, self.centres, probes or self.probes).select(
            "vec_id", "vector", "dims", F.explode("cells").alias("cell")).checkpoint()
        tiles = lambda df, name: df.groupBy("dims", "cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias(name))
        grid = tiles(self.vectors, "parts").join(tiles(visits, "blocks"), ["dims", "cell"]).checkpoint()    # a row per cell
        copy = grid.select(*(F.col(c).alias(c) for c in grid.columns))      # so that both sides below have their own columns
        own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        held = self.vectors.join(F.broadcast(grid), ["dims", "cell"]).withColumn("part", own("parts")).withColumn("block", every("blocks"))
        asked = visits.join(F.broadcast(copy), ["dims", "cell"]).withColumn("block", own("blocks")).withColumn("part", every("parts"))
        keys = ["dims", "cell", "part", "block"]
        found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
            lambda rows, questions: most_similar(rows, questions, k), "vec_id long, neighbour long, similarity double")
        order = Window.partitionBy("vec_id").orderBy(F.desc("similarity"), "neighbour")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "vec_id", "rank", "neighbour", "similarity")

"""Hard negatives for contrastive training: rows of another label that come close to an anchor, but not too close.

Anchors search all rows in tiles: one tile holds some thousand rows and some thousand anchors. In a tile, the threshold
algorithm finds an anchor's best rows. Every dimension has its rows in sorted order, and an anchor reads each order from
the end where its own sign makes products largest. Rows met are scored as a whole. A row not met yet scores at most the
sum of the products at the reading positions, so reading stops once that sum lies below the worst score still wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.llm.scratch import Scratch
from estatelake.session import ship_code

POSITIVES, NEGATIVES = 5, 10
LOW_PERCENT, HIGH_PERCENT = 30, 90
SCALE = 256
LARGEST = 1 << 26
TILE_ROWS, TILE_ANCHORS = 8192, 8192
FIRST_READS = 16

FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


@dataclass
class SortedLists:
    """Rows of whole-number vectors with their order in every dimension."""

    ids: np.ndarray
    rows: np.ndarray

    def __post_init__(self) -> None:
        self.order = np.argsort(self.rows.T, axis=1, kind="stable").astype(np.int32)
        bound = int(np.abs(self.rows).max(initial=0)) ** 2 * max(1, self.rows.shape[1])
        # Sums of products stay exact in the narrowest type that holds the largest one.
        self.exact = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        self.values = self.rows.astype(self.exact)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, spans: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each span (least, most) of scores the ids and scores of the first ``k`` rows among ``wanted``.

        Higher scores come first, then smaller ids.
        """
        n, factors = len(self.ids), anchor.astype(self.exact)
        up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        met, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        if not anchor.any():  # every row scores 0
            met[:] = True
        read, step = 0, FIRST_READS
        while read < n and not met.all():
            till = min(n, read + step)
            new = np.zeros(n, bool)
            new[self.order[up, read:till]] = True
            new[self.order[down, n - till : n - read]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            scores[new] = self.values[new] @ factors
            threshold = int(self.rows[self.order[up, till - 1], up] @ anchor[up]
                            + self.rows[self.order[down, n - till], down] @ anchor[down])
            if all(self._settled(scores[met & wanted], span, k, threshold) for span in spans):
                break
            read, step = till, 2 * step
        seen = np.flatnonzero(met & wanted)
        out = []
        for least, most in spans:
            rows = seen[(scores[seen] >= least) & (scores[seen] <= most)]
            if len(rows) > k:
                rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
            rows = rows[np.lexsort((self.ids[rows], -scores[rows]))][:k]
            out.append((self.ids[rows], scores[rows]))
        return out

    @staticmethod
    def _settled(scores: np.ndarray, span: tuple[int, int], k: int, threshold: int) -> bool:
        """Whether no row that scores ``threshold`` or less can still be among the first ``k`` of the span."""
        least, most = span
        if threshold < least:
            return True
        held = scores[(scores >= least) & (scores <= most)]
        return len(held) >= k and threshold < np.partition(held, -k)[-k]


def vectors_of(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(table), -1)


def as_table(found: Iterator[tuple[int, int | None, int | None, np.ndarray, np.ndarray]]) -> pa.Table:
    columns: list[list] = [[], [], [], [], []]
    for anchor, positive, positive_score, ids, scores in found:
        for column, values in zip(columns, ([anchor] * len(ids), [positive] * len(ids), [positive_score] * len(ids), ids, scores)):
            column.extend(values)
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def nearest_alike(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of a tile that score highest among those with the anchor's label, itself left out."""
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), vectors_of(rows)
    wanted, asked = anchors["label"].to_numpy(), vectors_of(anchors)

    def found():
        for label in np.unique(wanted):
            same = labels == label
            lists = SortedLists(ids[same], vectors[same])
            for i in np.flatnonzero(wanted == label):
                anchor = anchors["id"][i].as_py()
                (best,) = lists.best(asked[i], lists.ids != anchor, [(-(1 << 63), (1 << 63) - 1)], k)
                yield anchor, None, None, *best

    return as_table(found())


def nearest_others(rows: pa.Table, anchors: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """For each positive of an anchor the first ``k`` rows of a tile that have another label and a score in its span."""
    labels = rows["label"].to_numpy()
    lists = SortedLists(rows["id"].to_numpy(), vectors_of(rows))
    asked = vectors_of(anchors)

    def found():
        for i, (anchor, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")))):
            # Least and greatest whole score s with low * p <= 100 * s <= high * p.
            spans = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
            for p, best in zip(positives, lists.best(asked[i], labels != label, spans, k)):
                yield anchor, p["id"], p["score"], *best

    return as_table(found())


def usable(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """Rows that can be compared, with whole-number vectors: id, label, vector, dims."""
    x = F.col(vector_column).cast("array<double>")
    fits = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < LARGEST / SCALE))
    kept = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.when(fits, F.transform(x, lambda v: F.floor(v * SCALE).cast("int"))).alias("vector"))
    complete = kept.where("id is not null and label is not null and vector is not null")
    least = complete.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v"))
    return least.select("id", "v.label", "v.vector", F.size("v.vector").alias("dims"))


def first_of_each(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW_PERCENT, high: int = HIGH_PERCENT, tile_rows: int = TILE_ROWS,
                   tile_anchors: int = TILE_ANCHORS) -> DataFrame:
    """Negatives for every anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``is_anchor`` is a condition on ``id``. Components count as floor(256 * x), and a score is the inner product of two
    vectors of equal length. An anchor's positives are the ``positives`` other rows of its label that score highest. For
    each of them the ``negatives`` highest rows of other labels follow whose score is ``low`` to ``high`` percent of the
    positive's. Equal scores are ordered by id. Every row is searched, and the result is exact.

    Left out: rows without id, label or vector, and with a component that is null, not finite or 2**18 or more in size.
    Of rows that share an id, the one with the least label, then vector counts. Anchors without a positive, or with no
    negative in its span (always so for a negative score), have no rows. Other columns are ignored.
    """
    ship_code()
    scratch = Scratch(vectors.sparkSession)
    rows = scratch.keep(usable(vectors, id_column, vector_column, label_column))
    n, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    shards, blocks = max(1, -(-n // tile_rows)), max(1, -(-n_anchors // tile_anchors))
    parts = lambda count: F.sequence(F.lit(0), F.lit(count - 1))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    searched = dealt.withColumn("block", F.explode(parts(blocks)))
    keys = ["dims", "shard", "block"]

    def search(anchors: DataFrame, function) -> DataFrame:
        asking = anchors.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn(
            "shard", F.explode(parts(shards)))
        empty = as_table(iter(()))
        return searched.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(
            lambda held, asked: function(held, asked) if len(held) and len(asked) else empty, FOUND)

    anchors = scratch.keep(rows.where(is_anchor))
    alike = first_of_each(search(anchors, lambda held, asked: nearest_alike(held, asked, positives)), ["anchor_id"], positives)
    chosen = alike.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    others = search(scratch.keep(anchors.join(chosen, "id")), lambda held, asked: nearest_others(held, asked, negatives, low, high))
    out = first_of_each(others, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")).checkpoint()
    scratch.clear()
    return out

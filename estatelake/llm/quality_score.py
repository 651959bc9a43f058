"""Scores how likely a text is a good one, by which labelled texts it compresses like.

Two zstandard dictionaries hold labelled text, one good and one bad. Every text is compressed with each, in short pieces,
so that the dictionary and not the text itself explains a piece. The difference of the two sizes, relative to the size
without a dictionary, tells which side the text is like. That size relative to the text's own, bounded as all ordinary
prose packs alike, shows monotony that neither dictionary holds. A logistic curve fitted on other labelled texts turns
both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.scratch import Scratch
from estatelake.llm.words import text_bytes
from estatelake.session import ship_code
from estatelake.sources.tables import read_table

LABELLED_ROWS = 20_000
DICTIONARY_BYTES = 1 << 20
EXCERPT_CHARS = 3000
PIECE_BYTES = 1000
LEVEL = 6
RATIO_BOUND = 0.6
GOOD_FROM = 0.3


class Sizes:
    """Compressed sizes of texts with either dictionary and without one."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        def packer(content: bytes) -> zstandard.ZstdCompressor:
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False)

        self.packers = packer(good), packer(bad), packer(b"")
        self.frames = [len(p.compress(b"")) - 1 for p in self.packers]

    def measures(self, text: memoryview) -> tuple[float, float]:
        """The normalised difference (above 0: like the good texts) and the bounded compression ratio."""
        pieces = [text[at : at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)] or [b""]
        good, bad, alone = (sum(len(p.compress(piece)) - frame for piece in pieces) for p, frame in zip(self.packers, self.frames))
        return (bad - good) / alone, min(alone / max(1, len(text)), RATIO_BOUND)


def measured(texts: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``texts`` (id, text and a number ``label``) with the measures of each text in its place."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(good, bad)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            view = memoryview(data)
            found = [sizes.measures(view[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = np.array(found, float).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *map(pa.array, columns)],
                                             ["id", "label", "difference", "ratio"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(measure, f"id {id_type}, label int, difference double, ratio double")


def logistic_curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 50) -> np.ndarray:
    """Intercept and slopes of a logistic regression, by Newton's method; zeros without rows."""
    spread = x.std(axis=0) + 1e-9 if len(x) else np.ones(x.shape[1])
    mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    a = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    w = np.zeros(a.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        bend = a.T @ (a * (p * (1 - p))[:, None]) + penalty * np.eye(len(w))
        w += np.clip(np.linalg.solve(bend, a.T @ (y - p) - penalty * w), -2, 2)
    slopes = w[1:] / spread
    return np.concatenate([[w[0] - slopes @ mean], slopes])


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """The probability that each text is good: id and ``score``, one row per row of ``docs``.

    ``labels`` has the id and ``label`` (1 good, 0 bad). At most ``labelled_rows`` labelled texts are used, drawn by a hash
    of their ids: half of them fill the dictionaries with excerpts, half fit the curve. Whole texts are scored.

    Null texts count as empty, and an empty text gets the score of one that no dictionary explains. Other labels, null
    ids and ids without a text are ignored; an id with both labels counts as bad. Without any labels every score is 0.5.
    """
    ship_code()
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = labels.where(F.col("label").isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.min("label").cast("int").alias("label"))
    chosen = known.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(labelled_rows)
    labelled = scratch.keep(texts.join(chosen, "id").withColumn("for_curve", F.xxhash64("id", F.lit("curve")) % 2 == 0))

    starts = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("id", F.lit("start")), starts).cast("int") + 1
    examples = labelled.where("not for_curve and text <> ''").select(
        "id", "label", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt"))

    def dictionary(label: int) -> bytes:
        # Even short texts fill a dictionary with so many rows; the slice bounds it when all are long.
        rows = examples.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id")
        return "\n".join(r.excerpt for r in rows.limit(DICTIONARY_BYTES // 1000).collect()).encode()[:DICTIONARY_BYTES]

    good, bad = dictionary(1), dictionary(0)
    points = measured(labelled.where("for_curve").select("id", "text", "label"), good, bad).toPandas()
    intercept, difference, ratio = logistic_curve(points[["difference", "ratio"]].to_numpy(float), points["label"].to_numpy(float)).tolist()
    scratch.clear()
    found = measured(texts.withColumn("label", F.lit(None).cast("int")), good, bad)
    line = F.lit(intercept) + F.col("difference") * difference + F.col("ratio") * ratio
    return found.select(F.col("id").alias(id_column), (1 / (1 + F.exp(-line))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents. A fifth of the ids is held out: their labels are never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted"))

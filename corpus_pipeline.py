"""The text preparation pipeline: five stages, each working on all that the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read again as the
next stage's documents. All but the last return the columns of the input table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.decontamination import find_leaks
from estatelake.llm.line_rules import clean_lines
from estatelake.llm.ngram_join import keep_one_of_each
from estatelake.llm.scratch import Scratch
from estatelake.llm.source_mixing import TARGETS, label_domains, mix
from estatelake.llm.substring_dedup import remove_repeats
from estatelake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and from the others the lines that fail.

    Null and empty texts fail. Each row is judged by itself, so repeated rows share their fate.
    """
    kept = clean_lines(packed(docs)).where("cleaned.kept")
    return unpacked(kept, docs, F.col("cleaned.text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates; texts without words are nobody's duplicates."""
    return unpacked(keep_one_of_each(packed(docs)), docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that a document of smaller id holds too; drop documents of which nothing stays, and empty ones."""
    return unpacked(remove_repeats(packed(docs)).where("removal.n_removed < removal.n_words"), docs, F.col("text"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none."""
    found = find_leaks(packed(docs), read_table(spark, data_dir, "benchmark"))
    return unpacked(found.where(F.size("leaks") == 0), docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document that is left the rate at which to draw it, also one without text."""
    return mix(docs, label_domains(read_table(spark, data_dir, "labels"), docs), TARGETS)


def packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in one, so that no name of theirs can clash with what a stage adds."""
    others = [F.col(f"`{c}`").alias(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(others or [F.lit(True).alias("none")])).alias("others"))


def unpacked(frame: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again. With a new text, its length replaces the old one where they have it."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if text is not None:
        own |= {"text": text, "n_chars": F.length(text).cast("bigint")}
    return frame.select(*((own[c] if c in own else F.col("others").getField(c)).alias(c) for c in docs.columns))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    scratch = Scratch(spark)
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, data_dir))
    last = STAGES[-1][1](spark, docs, data_dir).checkpoint()
    scratch.clear()
    return last

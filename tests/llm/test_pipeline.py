import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_small_tables(spark, small_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and 0 < left[-1] < left[0]
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert mixed.count() == left[-1] and mixed.where(F.col("rate").isNull() | (F.col("rate") < 0)).isEmpty()


def test_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


@pytest.mark.parametrize("rows", [0, 3])
def test_columns_with_clashing_names(spark, small_dir, tmp_path, rows):
    extra = ["cleaned", "removal", "leaks", "row", "others", "packed", "id", "a.b", "component_id", "n_words"]
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(300).select("*", *(F.lit(n).alias(n) for n in extra))
    docs = docs if rows else docs.limit(0)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
    left = docs.collect()
    assert bool(left) == bool(rows) and all(r[n] == n for r in left for n in extra)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == len(left)


def test_only_id_and_text(spark, small_dir):
    # Texts made up for the test.
    docs = spark.createDataFrame([(1, "One sentence of ten words that stays just as it is."), (2, None), (3, "")], "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text"]
    assert [r.doc_id for r in docs.collect()] == [1]

"""Inputs at the edge of what the rules cover. All rows are made up for the tests."""

from estatelake.functions.html import parse, text_lines
from estatelake.operators.questions import greeting_text
from estatelake.plans.context import JobContext
from estatelake.plans.fingerprint import fingerprint
from pyspark.sql import functions as F


def test_fingerprint_follows_values_not_names(spark, tmp_path):
    path = str(tmp_path / "type_terms.parquet")
    marks = []
    for term in ("villa", "flat", "villa"):
        spark.createDataFrame([(1, term)], "priority int, term string").write.mode("overwrite").parquet(path)
        marks.append(fingerprint(JobContext(spark, str(tmp_path)), ["type_terms"], {}))
    assert marks[0] != marks[1] and marks[0] == marks[2]


def test_deeply_nested_card():
    assert text_lines(parse("<article>" + "<b>" * 5000 + "EGP 5<br>Flat</article>")) == ["EGP 5", "Flat"]


def test_arabic_punctuation_is_removed(spark):
    frame = spark.createDataFrame([("مرحبا؟",), (" Hello! ",)], "query string")
    assert [r[0] for r in frame.select(greeting_text(F.col("query"))).collect()] == ["مرحبا", "hello"]

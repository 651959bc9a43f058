"""Small frames for the tests of text operators."""

import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string"


def words(text):
    return WORDS.findall(text or "")


def docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en") for i, t in enumerate(texts)], DOCS)

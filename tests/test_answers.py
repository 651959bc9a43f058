import os

import pytest
from pyspark.sql import functions as F

from estatelake.operators.answers import answer_questions
from estatelake.operators.questions import triage_rows
from estatelake.plans.context import JobContext
from estatelake.plans.layers import gold_frame
from estatelake.plans.questions import answer_market_questions, triage_questions


def by_hand(questions, triaged, gold, aliases, terms):
    """Match every name with every question, and every listing with what it asks."""
    targets = {}
    for name, location in [(g["location"], g["location"]) for g in gold] + aliases:
        if name is not None and location is not None and name.strip() and name.lower() != "unknown":
            targets.setdefault(name.lower(), set()).add(location)
    out = {}
    for i, (route, *tags) in triaged.items():
        types, patterns = ([t for t in found if t is not None] for found in tags)
        text = (questions[i] or "").lower()
        kinds = {t.lower() for t in types} | {t.lower() for t in terms if t.lower() in text}
        held = [n for n in targets if n in text]
        places = set().union(*(targets[n] for n in held if not any(n != o and n in o for o in held)))
        if route != "data" or not (kinds or places or patterns):
            out[i] = (route, None, None, None, None)
            continue
        prices = [g["price"] for g in gold if (not kinds or g["property_type"].lower() in kinds) and (
            not (places or patterns) or g["location"] in places or any(p.lower() in g["location"].lower() for p in patterns))]
        out[i] = (route, len(prices), sum(prices) / len(prices) if prices else None, min(prices, default=None), max(prices, default=None))
    return out


def answers(df):
    return {r.question_id: (r.route, r.listings, r.avg_price and pytest.approx(r.avg_price), r.min_price, r.max_price) for r in df.collect()}


def test_names_within_names_and_none(spark):
    gold = [("Cairo", "Villa", 10), ("New Cairo", "Villa", 20), ("New Cairo", "Studio", 5), ("new cairo", "Flat", 7),
            ("Giza", "Unknown", 3), ("UNKNOWN", "Villa", 99), ("6th Of October", "Villa", 50)]
    texts = ["villa in new cairo?", "NEW CAIRO or Cairo", "anything in cairo", "how much is a villa", "unknown villa", "what now",
             "hello", "  ", None, "october studio", "فيلا في التجمع", "oct", "studio in giza", "prices in G"]
    terms = spark.createDataFrame([("type", "فيلا", "Villa"), ("location", "التجمع", "new cairo"), ("greeting", "hello", None)],
                                  "kind string, term string, target string")
    types = spark.createDataFrame([(1, "Villa"), (2, "Studio")], "priority int, term string")
    aliases = [("october", "6th Of October"), ("oct", "Nowhere"), ("g", "Giza"), (" ", "Giza")]
    questions = spark.createDataFrame(list(enumerate(texts)), "question_id long, query string")
    triaged = triage_rows(questions, terms)
    got = answers(answer_questions(questions, triaged, spark.createDataFrame(gold, "location string, property_type string, price long"),
                                   terms, types, spark.createDataFrame(aliases, "alias string, canonical string")))
    rows = [dict(zip(("location", "property_type", "price"), g)) for g in gold]
    expected = by_hand(dict(enumerate(texts)), {r.question_id: (r.route, r.types, r.locations) for r in triaged.collect()}, rows, aliases,
                       ["Villa", "Studio"])
    assert got == expected
    assert got[0][1:] == (1, 20, 20, 20)            # "cairo" is part of "new cairo"
    assert got[5] == ("data", None, None, None, None) and got[6][0] == "greeting"
    assert got[11] == ("data", 0, None, None, None)


def test_job_equals_matching_by_hand(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        ctx = JobContext(spark, path)
        gold = [r.asDict() for r in gold_frame(ctx).select("location", "property_type", "price").collect()]
        questions = {r.question_id: r.query for r in ctx.table("questions").collect()}
        triaged = {r.question_id: (r.route, r.types, r.locations) for r in triage_questions(spark, path).collect()}
        got = answers(answer_market_questions(spark, path))
        expected = by_hand(questions, triaged, gold, [tuple(r) for r in ctx.aliases().collect()],
                           [r.term for r in ctx.type_terms().where(F.col("term").isNotNull()).collect()])
        assert got == expected and any(r[1] for r in got.values())

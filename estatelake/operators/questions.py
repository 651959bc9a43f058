"""Market questions: Arabic type and place tags, and routing (empty, greeting, data).

The lexicon (``arabic_terms``) is a vocabulary; terms are matched as plain
substrings of the question text, exactly as written. Scalar subqueries bring
the lexicon to every row as arrays, so tagging is a per-row expression with no
join and no shuffle beyond the de-duplication of replayed deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lexicon(terms: DataFrame, kind: str) -> Column:
    """The distinct terms of one kind with their targets, as one sorted array."""
    return terms.where((F.col("kind") == kind) & F.col("term").isNotNull()).agg(
        F.array_sort(F.collect_set(F.struct("term", "target")))).scalar()


def _held(query: Column, terms: Column) -> Column:
    return F.filter(terms, lambda p: F.coalesce(query.contains(p["term"]), F.lit(False)))


def _targets(hits: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(hits, lambda p: p["target"])))


def type_tags(query: Column, terms: Column) -> Column:
    """Sorted distinct English types whose Arabic term occurs in the text."""
    return _targets(_held(query, terms))


def location_tags(query: Column, terms: Column) -> Column:
    """Sorted distinct location patterns of the place names in the text; a matched
    name contained in a longer matched name is dropped."""
    def longest(hits: Column) -> Column:
        return F.filter(hits, lambda p: ~F.exists(
            hits, lambda o: (F.length(o["term"]) > F.length(p["term"])) & o["term"].contains(p["term"])))

    return F.get(F.transform(F.array(_held(query, terms)), lambda hits: _targets(longest(hits))), F.lit(0))


def greeting_text(query: Column) -> Column:
    """Lower-cased text without punctuation and surrounding white space."""
    no_punct = F.regexp_replace(F.lower(query), r"[\p{P}\p{S}]", "")
    return F.regexp_replace(no_punct, r"(?U)^\s+|\s+$", "")


def route(query: Column, types: Column, locations: Column, greetings: Column) -> Column:
    """'empty' for NULL or blank text, 'greeting' for a bare greeting without tags, else 'data'."""
    blank = query.isNull() | (F.regexp_replace(query, r"(?U)\s", "") == "")
    no_tags = (F.size(types) == 0) & (F.size(locations) == 0)
    is_greeting = F.array_contains(F.transform(greetings, lambda g: F.lower(g["term"])), greeting_text(query))
    return F.when(blank, "empty").when(no_tags & is_greeting, "greeting").otherwise("data")


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per question_id (replayed deliveries are identical rows)."""
    return questions.dropDuplicates(["question_id"])


def triage(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """question_id, route, types, locations for every distinct question."""
    return triage_rows(distinct_questions(questions), terms)


def triage_rows(q: DataFrame, terms: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Like :func:`triage` on rows already free of replays (used by the streaming jobs). ``keep`` columns follow."""
    keep = keep or []
    known = q.select("question_id", "query", *keep, *(lexicon(terms, kind).alias(f"_{kind}")
                                               for kind in ("type", "location", "greeting")))
    tagged = known.select("question_id", "query", "_greeting", *keep, type_tags(F.col("query"), F.col("_type")).alias("types"),
                          location_tags(F.col("query"), F.col("_location")).alias("locations"))
    return tagged.select("question_id", route(F.col("query"), F.col("types"), F.col("locations"), F.col("_greeting"))
                         .alias("route"), "types", "locations", *keep)


def explode_tags(triaged: DataFrame, col: str, name: str) -> DataFrame:
    return triaged.select("question_id", F.explode(col).alias(name))

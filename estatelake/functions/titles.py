"""Rules over listing titles: property type, ready-to-move flag and compound name.

A vocabulary table of any length becomes one sorted array, which a scalar subquery
brings to every row; the first term that a title holds decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_TYPE = "Unknown"
UNKNOWN_COMPOUND = "unknown"
# Phrases that mark a listing as ready to move into (plain substrings of the lower-cased title).
READY_PHRASES = ["ready to move", "ready-to-move", "rtm", "move in", "move-in"]


def vocabulary(terms: DataFrame, priority: str, term: str) -> Column:
    """The terms by priority, as one array. Give it a column of its own before matching texts with it."""
    entry = F.struct(F.col(priority).alias("priority"), F.col(term).alias("term"), F.lower(term).alias("lowered"))
    return terms.where(F.col(term).isNotNull()).agg(F.array_sort(F.collect_set(entry))).scalar()


def _word_pattern(term: Column) -> Column:
    """Case-insensitive whole-word pattern for a literal term (spaces match any white space)."""
    words = F.regexp_replace(F.trim(term), r"\s+", r"\\E\\s+\\Q")
    return F.concat(F.lit(r"(?iU)(?<!\w)\Q"), words, F.lit(r"\E(?!\w)"))


def first_contained(text: Column, terms: Column, default: str, output_lower: bool = False,
                    whole_words: bool = False) -> Column:
    """The first of ``terms`` whose lower-cased form is a substring of the lower-cased
    ``text`` (or, with ``whole_words``, appears as whole words); ``default`` when none
    matches or text is NULL."""
    def held(lowered: Column) -> Column:
        return F.filter(terms, lambda t: F.rlike(lowered, _word_pattern(t["lowered"])) if whole_words
                        else lowered.contains(t["lowered"]))

    # The one-element array makes Spark lower-case a text once, not once per term.
    first = F.get(F.transform(F.array(F.lower(text)), lambda lowered: F.get(held(lowered), F.lit(0))), F.lit(0))
    return F.coalesce(first["lowered" if output_lower else "term"], F.lit(default))


def classify_type(title: Column, type_terms: Column, whole_words: bool = False) -> Column:
    """Property type from the title (``Village flat`` is Villa, ``Twin house`` Unknown);
    ``whole_words`` stops "Village" from meaning Villa."""
    return first_contained(title, type_terms, UNKNOWN_TYPE, whole_words=whole_words)


def extract_compound(title: Column, compound_names: Column, longest_whole_word: bool = False) -> Column:
    """Compound name of the lowest priority contained in the lower-cased title, else ``unknown``.

    With ``longest_whole_word`` the longest name that appears as whole words wins
    (``hacienda bay`` over ``hacienda``; ``ora`` no longer matches "panoramic").
    """
    if not longest_whole_word:
        return first_contained(title, compound_names, UNKNOWN_COMPOUND, output_lower=True)
    by_length = F.array_sort(F.transform(compound_names, lambda t: F.struct(
        (-F.length(t["term"])).alias("priority"), t["term"].alias("term"), t["lowered"].alias("lowered"))))
    return first_contained(title, by_length, UNKNOWN_COMPOUND, output_lower=True, whole_words=True)


def flag_ready(title: Column, phrases: list[str] = READY_PHRASES, whole_words: bool = False) -> Column:
    """1 when the lower-cased title contains a ready phrase, else 0 (NULL title gives 0);
    ``whole_words`` stops "apartment" from counting as "rtm"."""
    lowered = F.lower(title)
    hit = F.lit(False)
    for p in phrases:
        found = F.rlike(title, _word_pattern(F.lit(p))) if whole_words else lowered.contains(p)
        hit = hit | F.coalesce(found, F.lit(False))
    return hit.cast("int")

"""Reading JSON documents with every number kept as it is written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything up to the next number outside string literals, then that number. Possessive, so long texts need no stack.
_NEXT_NUMBER = (r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)")


def quote_numbers(json: Column) -> Column:
    """The document with its numbers as strings: a parser would turn ``12345678.0`` into ``1.2345678E7``."""
    return F.regexp_replace(json, "(?s)" + _NEXT_NUMBER, '$1"$2"')


def read_object(json: Column, schema: str) -> Column:
    """The JSON object that the whole text is, NULL for anything else, such as a cut object or one with text after it.

    ``schema`` declares leaves as strings; numbers, true and false come as written.
    """
    # Read as the only element of a list, so that text after the object makes it invalid.
    listed = F.from_json(F.concat(F.lit("["), quote_numbers(json), F.lit("]")), f"array<{schema}>")
    # A lambda names the list once; naming it twice would parse the text twice.
    only = F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, found[0]))[0]
    return F.when(F.ltrim(json).startswith("{"), only)

"""Parsing of the raw listing text fields into numbers.

All rules are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First number in a text: digits with optional thousands commas and decimals.
FIRST_NUMBER = r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?"
# Bedroom texts that mean a single room.
ONE_ROOM_WORDS = ["studio", "office"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_and_dots(c: Column | str) -> Column:
    """Delete every character but ASCII digits and dots, then read a double (or NULL).

    ``EGP 4,500,000`` is 4500000, ``-5`` is 5, ``1.500.000`` and ``N/A`` are NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("double")


def parse_price(c: Column | str) -> Column:
    """Price text to a number by :func:`digits_and_dots`."""
    return digits_and_dots(c)


def parse_area_stripped(c: Column | str) -> Column:
    """Area by the original rule: digits and dots only (``130 Sq. M.`` is NULL)."""
    return digits_and_dots(c)


def parse_area_first_number(c: Column | str) -> Column:
    """Area as the first number in the text (``1,332 Sq. M.`` is 1332)."""
    token = F.regexp_extract(_col(c), FIRST_NUMBER, 0)
    return F.regexp_replace(token, ",", "").try_cast("double")


def parse_bedrooms(c: Column | str) -> Column:
    """1 for ``studio`` / ``office`` (any case, untrimmed), else the trimmed integer, else NULL."""
    c = _col(c)
    return F.when(F.lower(c).isin(*ONE_ROOM_WORDS), F.lit(1)).otherwise(F.trim(c).try_cast("int"))


def parse_bathrooms(c: Column | str) -> Column:
    """Trimmed integer or NULL (``7+`` and ``3.0`` are NULL)."""
    return F.trim(_col(c)).try_cast("int")

"""Reading numbers and keys out of hand-typed report text.

All functions return Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never raise under ANSI mode: text that does
not read becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with optional sign, optional fraction and surrounding whitespace,
# e.g. "2024", " 2024", "2024.0".  Group 1 is the integer part.
_LENIENT_INT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# A plain decimal number with optional surrounding whitespace, e.g. "7", " 7",
# "7.0".  Thousands marks ("1,009"), dashes and words do not match.
_PLAIN_NUMBER = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Integer value of text like ``' 2024'`` or ``'2024.0'``; NULL when it does not read.

    The fraction is dropped, as a lenient cast to int would; titles, labels and
    NULL give NULL instead of an error.
    """
    digits = F.regexp_extract(_col(c), _LENIENT_INT, 1)
    return F.when(digits != "", digits).try_cast("int")


def lenient_number(c: str | Column) -> Column:
    """Double value of a plain number written as text; NULL for anything else.

    ``' 7'`` and ``'7.0'`` read; ``'-'``, ``'1,009'``, ``'NaN'`` and NULL do not.
    """
    number = F.regexp_extract(_col(c), _PLAIN_NUMBER, 1)
    return F.when(number != "", number).try_cast("double")


def normalized_key(c: str | Column) -> Column:
    """Key with outer U+0020 spaces removed, then upper-cased.

    Spark's ``trim`` removes only the space character, so tabs, no-break
    spaces and inner runs of spaces are kept, as the enrolment keys require.
    """
    return F.upper(F.trim(_col(c)))


def name_key(c: str | Column) -> Column:
    """Upper-case name with tabs, no-break spaces and runs of spaces as one space, and none outside."""
    return F.upper(F.trim(F.regexp_replace(_col(c), "[ \t\u00a0]+", " ")))

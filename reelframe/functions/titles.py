"""Title and date handling for the two catalog layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.functions.parsing import lenient_int

# A release year written as " (YYYY)" or "(YYYY)" that ends the title exactly.
# "\z" rather than "$": Java's "$" would also match before a final line break.
TRAILING_YEAR = r"\(([0-9]{4})\)\z"
# The same, preceded by a space: the shape the year split expects.
SPACED_TRAILING_YEAR = r" \([0-9]{4}\)\z"
YEAR_SUFFIX_LENGTH = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_year(title: Column | str) -> Column:
    """The four digits in parentheses that end the title, as an integer, else null."""
    digits = F.regexp_extract(_col(title), TRAILING_YEAR, 1)
    return F.when(digits != "", digits.cast("int"))


def strip_year(title: Column | str) -> Column:
    """The title without its last seven characters, whatever they are.

    Seven or fewer characters give an empty title; null stays null. Lengths
    count Unicode code points.
    """
    t = _col(title)
    keep = F.greatest(F.char_length(t) - F.lit(YEAR_SUFFIX_LENGTH), F.lit(0))
    return t.substr(F.lit(1), keep)


def release_year(date_text: Column | str) -> Column:
    """The lenient integer of the first four characters of a date text."""
    return lenient_int(F.substring(_col(date_text), 1, 4), "int")


def has_spaced_trailing_year(title: Column | str) -> Column:
    """True when the title ends in a space, '(', four digits and ')'."""
    return _col(title).rlike(SPACED_TRAILING_YEAR)

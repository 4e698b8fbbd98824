"""Lenient readers for text fields of the raw dumps.

Every function here builds a Column from built-in Spark SQL functions, so the
work stays inside whole-stage code generation and behaves the same whether the
session runs with ANSI mode on or off: malformed text becomes null instead of
raising.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. Exponents, "nan", "inf" and thousands separators are refused.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) outside ASCII, with its value.

    Built from the Unicode database rather than written out: there are several
    hundred such characters (full-width, Arabic-Indic, Devanagari, ...).
    """
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.digit(ch)))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def ascii_digits(c: Column | str) -> Column:
    """Replace decimal digits of any script by the ASCII digit of the same value."""
    return F.translate(_col(c), _DIGITS_FROM, _DIGITS_TO)


def lenient_int(c: Column | str, type_name: str = "bigint") -> Column:
    """Read text as a decimal number and truncate it toward zero.

    Surrounding blanks are ignored; ``'12.7'`` gives 12, ``'-3.2'`` gives -3,
    ``'.5'`` gives 0. Empty, non-numeric or date-like text, and values outside
    the target type, give null. Only the integer part is cast, so no rounding
    of long fractions can move the result.
    """
    text = strip_blanks(c)
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(text.rlike(DECIMAL_PATTERN), F.concat(sign, whole).try_cast(type_name))


def lenient_bool(c: Column | str) -> Column:
    """Read a flag with blanks and case ignored; anything unrecognised is null."""
    word = F.lower(strip_blanks(c))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def decimal_number(c: Column | str) -> Column:
    """Read text as a finite or infinite double in plain decimal notation.

    Surrounding blanks are allowed and digits of any script count by their
    value. Words, ``'nan'``, empty text and null give null.
    """
    text = ascii_digits(strip_blanks(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """Read text as a whole 64-bit number; blanks and leading zeros are allowed."""
    text = ascii_digits(strip_blanks(c))
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("bigint"))


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

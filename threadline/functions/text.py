"""Text expressions: Unicode digits, keyword tests and name folding."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value.

    Derived from the Unicode database rather than listed by hand: there are
    several hundred such characters across scripts.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(text: Column) -> Column:
    """Replace every decimal digit of any script with its ASCII digit."""
    src, dst = decimal_digit_table()
    return F.translate(text, src, dst)


def has_decimal_digit(text: Column) -> Column:
    """True when any character is a decimal digit of any script."""
    return text.rlike(r"\p{Nd}")


def digits_as_long(digits: Column) -> Column:
    """Reads a string of ASCII digits as BIGINT; NULL when empty or above 2^63 - 1."""
    stripped = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    fits = (F.length(stripped) < 19) | (
        (F.length(stripped) == 19) & (stripped <= F.lit(str(LONG_MAX)))
    )
    return F.when((F.length(stripped) > 0) & fits, stripped.try_cast("long"))


def all_digits_number(text: Column) -> Column:
    """Every decimal digit of the text, concatenated in order, read as BIGINT."""
    return digits_as_long(F.regexp_replace(ascii_digits(text), r"[^0-9]", ""))


def first_number(text: Column) -> Column:
    """The first maximal run of decimal digits in the text, read as BIGINT."""
    return digits_as_long(F.regexp_extract(ascii_digits(text), r"([0-9]+)", 1))


def contains_word(text: Column, word: str) -> Column:
    """True when ``word`` occurs with no letter or decimal digit on either side."""
    escaped = "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in word)
    return text.rlike(r"(?<![\p{L}\p{Nd}])" + escaped + r"(?![\p{L}\p{Nd}])")


def canonical_decomposition(text: Column) -> Column:
    """Unicode canonical decomposition (NFD), evaluated on the JVM with ICU.

    Spark has no normalisation built-in; ICU ships with Spark for its
    collations, and ``java_method`` calls its static decomposition per row.
    """
    decomposed = F.call_function(
        "java_method",
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        text,
        F.lit(False),
    )
    return F.when(text.isNotNull(), decomposed)


def fold_name(name: Column) -> Column:
    """Case- and accent-insensitive key: canonical decomposition, marks removed, lower case."""
    return F.lower(F.regexp_replace(canonical_decomposition(name), r"\p{M}+", ""))


def normalized(text: Column | str) -> Column:
    """``text`` in lower case without white space around it, non-breaking blanks included."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))

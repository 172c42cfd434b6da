"""Text rules shared by the headline and forum jobs, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cashtag is '$' and 1 to 5 upper-case letters that no letter or digit follows.
CASHTAG_PATTERN = r"\$([A-Z]{1,5})(?![A-Za-z0-9])"
# A headline names a symbol as 1 to 5 upper-case letters in parentheses, e.g. "(ACME)".
PAREN_SYMBOL_PATTERN = r"\(([A-Z]{1,5})\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or all white-space text (Unicode white space included)."""
    t = _col(text)
    return t.isNull() | t.rlike(r"(?U)^\s*$")


def letter_tokens(text: Column | str) -> Column:
    """Maximal runs of letters a-z of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("([a-z]+)"), 1)


def word_tokens(text: Column | str) -> Column:
    """Maximal runs of letters a-z or digits 0-9 of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("([a-z0-9]+)"), 1)


def cashtags(text: Column | str) -> Column:
    """Distinct symbols a text mentions as cashtags."""
    return F.array_distinct(F.regexp_extract_all(_col(text), F.lit(CASHTAG_PATTERN), 1))


def paren_symbols(text: Column | str) -> Column:
    """Distinct symbols a headline names in parentheses."""
    return F.array_distinct(F.regexp_extract_all(_col(text), F.lit(PAREN_SYMBOL_PATTERN), 1))


def normalize_space_case(text: Column | str) -> Column:
    """Lower-case, collapse every run of Unicode white space to one space, trim."""
    collapsed = F.regexp_replace(F.lower(_col(text)), r"(?U)\s+", " ")
    return F.btrim(collapsed, F.lit(" "))

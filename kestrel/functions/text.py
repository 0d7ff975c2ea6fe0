"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits, optional point and fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# The same, with an exponent if there is one.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Four groups of one to three digits joined by dots (no 0-255 bound).
IPV4_LIKE_PATTERN = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\z"
# Integer text as stored in customer id columns.
INTEGER_PATTERN = r"^[+-]?\d+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c) -> Column:
    """Remove every double-quote character."""
    return F.regexp_replace(_col(c), '"', "")


def rounded_amount(c) -> Column:
    """Amount text as a whole number: trimmed plain decimal rounded half away
    from zero; null when the text is not a plain decimal."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN),
                  F.round(t.try_cast("decimal(38,9)"), 0))


def after_last_comma_number(c) -> Column:
    """Number written after the last comma of a text (all of it if there is
    none), outer blanks removed; null if it is not a number in digits.  Used
    for sales fields that spilled part of a neighbouring field."""
    text = F.trim(F.substring_index(_col(c), ",", -1))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def null_as_empty_concat(*parts) -> Column:
    """Concatenate texts treating null parts as empty."""
    return F.concat(*[F.coalesce(_col(p), F.lit("")) for p in parts])


def as_integer(c) -> Column:
    """Integer value of integer text, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))

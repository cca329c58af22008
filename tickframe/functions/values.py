"""Value-cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with optional surrounding spaces.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL, so that null tests and aggregates see it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column) -> Column:
    """True for null and for NaN."""
    return c.isNull() | F.isnan(c)


def parse_decimal_text(text: Column) -> Column:
    """Scraped number text to double: thousands commas removed; other text gives null."""
    plain = F.regexp_replace(text, ",", "")
    return F.when(plain.rlike(DECIMAL_TEXT), F.trim(plain).cast("double"))


def dashes_to_zero(text: Column) -> Column:
    """A dividend shown as ``-`` means none and becomes the text ``'0'``."""
    return F.when(text == "-", F.lit("0")).otherwise(text)

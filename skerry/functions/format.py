"""Rendering of report metrics as text. The exact value of the double is rounded, so
2.675, which is stored as slightly less, gives 2.67; true halves go to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def _or_null(text: Column, value: Column) -> Column:
    return F.when(value.isNull(), F.lit(NULL_TEXT)).otherwise(text)


def _rounded(value: Column, places: int) -> Column:
    pattern = "0." + "0" * places if places else "0"
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))


def integer_text(value: Column) -> Column:
    """An integer count as plain digits."""
    return _or_null(value.cast("bigint").cast("string"), value)


def rounded_integer_text(value: Column) -> Column:
    """Rounded to a whole number and written without decimals."""
    return _or_null(_rounded(value, 0), value)


def fixed_decimal_text(value: Column, places: int) -> Column:
    """Rounded and written with exactly ``places`` decimals (3.5 -> 3.5000)."""
    return _or_null(_rounded(value, places), value)


def short_decimal_text(value: Column, places: int) -> Column:
    """Rounded to ``places`` decimals and written in the shortest form that
    reads back as that value, keeping one decimal for whole values (3.0)."""
    fixed = _rounded(value, places)
    trimmed = F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1")
    return _or_null(F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed), value)


def metric_line(name: str, text: Column) -> Column:
    return F.concat(F.lit(f"{name}:"), text)

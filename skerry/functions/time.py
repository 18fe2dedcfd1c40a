"""Time expressions: hour buckets, literals without a zone, and the parser
for ISO-8601 event times carried in messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def ntz(value: str | dt.datetime | Column) -> Column:
    """A TIMESTAMP_NTZ value. Strings and datetimes become constant literals,
    so comparisons with them are pushed down to the Parquet scan."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def hour_start(col: str | Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to its hour as wall time. Built from the
    calendar fields, so no session time zone takes part."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hour_end(start: str | Column) -> Column:
    """One hour after an hour start."""
    c = F.col(start) if isinstance(start, str) else start
    return c + F.expr("INTERVAL 1 HOUR")


def in_range(col: str | Column, start, end) -> Column:
    """Half-open range ``start <= col < end``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(start)) & (c < ntz(end))


# Shape of an accepted event time: a date,
# then optionally one separator character and HH, HH:MM, HH:MM:SS,
# HH:MM:SS.fff or HH:MM:SS.ffffff, then optionally a +HH:MM / -HH:MM offset,
# then optionally a 'Z'.
ISO_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[\s\S](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{6}|\d{3}))?)?)?)?"
    r"(?:([+-])(\d{2}):(\d{2}))?Z?\z"
)


# The form that nearly all event times have. A cast reads it several times faster.
USUAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z\z"


def usual_iso_time(text: Column) -> Column:
    """The TIMESTAMP_NTZ of a text such as ``2025-02-01T00:00:02.059761Z``; null for other
    forms, which ``iso_time_parts`` reads, and for dates and times that do not exist."""
    return F.when(text.rlike(USUAL_TIME_PATTERN), F.substring(text, 1, 26).try_cast("timestamp_ntz"))


# The usual form with fewer digits of a second, or without the Z.
SHORTER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{3}(?:\d{3})?)?Z?\z"


def in_usual_form(text: Column) -> Column:
    """A text such as ``2025-02-01T00:00:02`` or ``2025-02-01T00:00:02.059Z`` in the form
    that ``usual_iso_time`` reads; null for texts that lack other parts or have more."""
    fraction = F.rpad(F.rtrim(F.substring(text, 21, 7), F.lit("Z")), 6, "0")
    return F.when(text.rlike(SHORTER_TIME_PATTERN), F.concat(F.substring(text, 1, 19), F.lit("."), fraction, F.lit("Z")))


def iso_time_parts(text: str | Column) -> Column:
    """The ten fields of an accepted time text as an array of strings (empty
    for absent parts): year, month, day, hour, minute, second, fraction,
    offset sign, offset hours, offset minutes. Null when the text does not
    have the accepted shape. One regular-expression rewrite finds them all."""
    t = F.col(text) if isinstance(text, str) else text
    canon = F.regexp_replace(t, ISO_TIME_PATTERN, "$1|$2|$3|$4|$5|$6|$7|$8|$9|$10")
    return F.when(t.rlike(ISO_TIME_PATTERN), F.split(canon, r"\|"))


def iso_time_from_parts(parts: str | Column) -> Column:
    """A UTC TIMESTAMP_NTZ from ``iso_time_parts``, or null when the parts name
    no real date and time. A time with an offset is converted to UTC; one
    without is taken as UTC."""
    p = F.col(parts) if isinstance(parts, str) else parts

    def txt(i: int) -> Column:
        return F.element_at(p, i)

    def num(i: int) -> Column:
        return F.when(txt(i) == "", F.lit(0)).otherwise(txt(i).cast("int"))

    seconds = F.concat(F.lpad(num(6).cast("string"), 2, "0"), F.lit("."), F.rpad(txt(7), 6, "0"))
    local = F.try_make_timestamp_ntz(txt(1).cast("int"), txt(2).cast("int"), txt(3).cast("int"),
                                     num(4), num(5), seconds.cast("decimal(8,6)"))
    offset = F.make_dt_interval(F.lit(0), num(9), num(10), F.lit(0))
    utc = (F.when(txt(8) == "+", local - offset)
           .when(txt(8) == "-", local + offset)
           .otherwise(local))
    fields_ok = (num(4) < 24) & (num(5) < 60) & (num(6) < 60) & (num(9) < 24) & (num(10) < 60)
    # Years start at 1, also after the offset is applied.
    return F.when(p.isNotNull() & fields_ok & (num(1) >= 1) & (F.year(utc) >= 1), utc)


def parse_iso_time(text: str | Column) -> Column:
    """Parse ISO-8601 text into a UTC TIMESTAMP_NTZ, or null when the text
    does not have the accepted shape or names no real date and time."""
    return iso_time_from_parts(iso_time_parts(text))

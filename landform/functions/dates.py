"""Date and timestamp repair expressions (UTC wall clock, no host time zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = r"^(\d{1,2})/(\d{2})/(\d{4})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})([ T].*)?$"
MIN_YEAR, MAX_YEAR = 1900, 2100


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, month, day)
    parsed = F.try_to_date(text, "yyyy-M-d")
    in_range = year.cast("int").between(MIN_YEAR, MAX_YEAR)
    return F.when(in_range, parsed)


def repair_date(c: Column) -> Column:
    """Day-first ``D/MM/YYYY[ time]`` or ISO ``YYYY-MM-DD[ time]`` text to a DATE (else null)."""
    t = F.trim(c)
    dmy = _ymd(F.regexp_extract(t, DAY_FIRST, 3), F.regexp_extract(t, DAY_FIRST, 2), F.regexp_extract(t, DAY_FIRST, 1))
    iso = _ymd(F.regexp_extract(t, ISO_DATE, 1), F.regexp_extract(t, ISO_DATE, 2), F.regexp_extract(t, ISO_DATE, 3))
    return F.when(t.rlike(DAY_FIRST), dmy).when(t.rlike(ISO_DATE), iso)


def date_rejected(c: Column) -> Column:
    """True when non-null text did not repair to a date."""
    return c.isNotNull() & repair_date(c).isNull()


OFFSET_SUFFIX = r"(\s+[+-]\d{2}:?\d{2}|\s*Z|\s+UTC|\s+GMT)$"
SLASH_TS = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$"
SLASH_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_TS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def strip_offset(c: Column) -> Column:
    """Remove a trailing space-separated numeric offset, 'Z', 'UTC' or 'GMT' without shifting the clock."""
    return F.regexp_replace(F.trim(c), OFFSET_SUFFIX, "")


def repair_timestamp(c: Column) -> Column:
    """Timestamp text to a UTC wall-clock TIMESTAMP: day-first, then month-first, ISO, dates, epoch ms."""
    s = strip_offset(c)
    iso = F.regexp_replace(s, "T", " ")
    return (
        F.when(s.rlike(SLASH_TS), F.coalesce(F.try_to_timestamp(s, F.lit("d/M/yyyy H:m:s")),
                                             F.try_to_timestamp(s, F.lit("M/d/yyyy H:m:s"))))
        .when(s.rlike(SLASH_DATE), F.coalesce(F.try_to_timestamp(s, F.lit("d/M/yyyy")),
                                              F.try_to_timestamp(s, F.lit("M/d/yyyy"))))
        .when(s.rlike(ISO_TS), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(s.rlike(ISO_DAY), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
        .when(s.rlike(r"^\d{13}$"), F.timestamp_millis(s.cast("bigint")))
    )


def epoch_to_timestamp(c: Column) -> Column:
    """Epoch digits to a UTC TIMESTAMP: 13 or more digits are milliseconds, fewer are seconds; 0 is null."""
    t = F.trim(c)
    n = F.when(t.rlike(r"^\d{1,18}$"), t).try_cast("bigint")
    ok = n.isNotNull() & (n != 0)
    return (F.when(ok & (F.length(t) >= 13), F.timestamp_millis(n))
            .when(ok, F.timestamp_seconds(n)))


def parse_long_date(c: Column) -> Column:
    """'Weekday, Month Dth YYYY[, time]' to a DATE; no comma or null-like text gives null."""
    t = F.trim(c)
    bad = c.isNull() | (t == "") | F.lower(t).isin("nan", "null") | ~t.contains(",")
    day_part = F.trim(F.split(t, ",").getItem(1))
    no_ordinal = F.regexp_replace(day_part, r"(\d+)(st|nd|rd|th)\b", "$1")
    return F.when(~bad, F.try_to_date(F.regexp_replace(no_ordinal, r"\s+", " "), "MMMM d yyyy"))


def format_ymd_no_pad(d: Column) -> Column:
    """DATE to 'YYYY-M-D' without leading zeros."""
    return F.date_format(d, "yyyy-M-d")

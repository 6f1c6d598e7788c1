"""Days, clock times and moments written as text: one list of formats, by which columns are classified and cast alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Formats of a day, by how it is written; with slashes the day comes first unless only the month can.
ISO, SLASHES, WORDS = ("yyyy-M-d",), ("d/M/yyyy", "M/d/yyyy"), ("MMMM d yyyy", "MMM d yyyy")
#: Formats of the time that may follow, and of a time alone.
CLOCKS = ("H:mm[:ss][.SSSSSS]", "h:mm[:ss] a")
TIME = "H:mm:ss[.SSSSSS]"
FIRST_YEAR, LAST_YEAR = 1900, 2100


def _plain(text: Column) -> Column:
    """Without weekday, ordinal endings, commas and zone: 'Monday, March 3rd 2025, 2:30 pm BRT' gives 'March 3 2025 2:30 pm'.

    A zone or offset is dropped, not applied: the clock stays as written.
    """
    for pattern, by in ((r"^\p{L}+,? (?=\p{L}+ \d)", ""), (r"(?<=\d)(st|nd|rd|th)\b", ""), (",", ""), (r"(?<=\d)T(?=\d)", " "),
                        (r"(?i)(:\d\d(\.\d+)?( ?[ap]m)?+) *([a-z]{1,5}|[+-]\d\d:?\d\d)$", "$1")):
        text = F.regexp_replace(text, pattern, by)
    return text


def _first(c: Column, endings: tuple[str, ...]) -> Column:
    """The moment by the first format that fits, null outside the years that count."""
    text = _plain(F.trim(c))

    def read(days):
        return F.coalesce(*(F.try_to_timestamp(text, F.lit(day + ending)) for ending in endings for day in days))

    found = F.when(text.contains("/"), read(SLASHES)).when(text.rlike(r"^\d"), read(ISO)).otherwise(read(WORDS))
    return F.when(F.year(found).between(FIRST_YEAR, LAST_YEAR), found)


def _may_be(c: Column, with_time: bool) -> Column:
    """A quick look that spares most texts the formats: a year and nothing longer than a date can be."""
    return (c.contains(":") == with_time) & (F.length(c) < 60) & c.rlike(r"^\s*(\d{1,2}/|\d{4}-|\p{L}+,? .*\d{4}\b)")


def read_day(text: Column) -> Column:
    """Text that names a day and no time, as a DATE; else null."""
    return F.when(_may_be(text, False), _first(text, ("",))).cast("date")


def read_moment(text: Column) -> Column:
    """Text that names a day and a time, as a TIMESTAMP; else null."""
    return F.when(_may_be(text, True), _first(text, tuple(f" {clock}" for clock in CLOCKS)))


def is_time(text: Column) -> Column:
    """Whether text is a time of day with seconds."""
    return F.when(text.rlike(r"^\d\d?:") & ~text.contains(" "), F.try_to_timestamp(text, F.lit(TIME))).isNotNull()

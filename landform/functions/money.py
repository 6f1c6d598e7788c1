"""Money text (Brazilian '1.234,56' or plain '1234.56') to DECIMAL(38,9)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,9)"


def _count(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def parse_money(c: Column) -> Column:
    """Parse money text.

    Blank is null; junk with no digits is 0. With both separators the dots group and the
    comma is decimal. A lone comma is decimal before at most 2 digits, else grouping. A lone
    dot is decimal before at most 2 digits; repeated dots or a dot before 3+ digits group.
    A leading '-' keeps the sign. Anything still unparseable is 0.
    """
    text = F.trim(c)
    kept = F.regexp_replace(text, "[^0-9.,-]", "")
    negative = kept.startswith("-")
    body = F.regexp_replace(kept, "-", "")
    commas = _count(body, ",")
    dots = _count(body, ".")
    after_last = F.substring_index(body, ",", -1)
    after_dot = F.substring_index(body, ".", -1)
    no_dots = F.replace(body, F.lit("."), F.lit(""))
    no_commas = F.replace(body, F.lit(","), F.lit(""))
    canonical = (
        F.when((commas > 0) & (dots > 0), F.replace(no_dots, F.lit(","), F.lit(".")))
        .when((commas == 1) & (dots == 0),
              F.when(F.length(after_last) <= 2, F.replace(body, F.lit(","), F.lit("."))).otherwise(no_commas))
        .when((dots == 1) & (commas == 0), F.when(F.length(after_dot) <= 2, body).otherwise(no_dots))
        .when(dots > 1, no_dots)
        .otherwise(body)
    )
    value = F.coalesce(canonical.try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))
    signed = F.when(negative, -value).otherwise(value)
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast(MONEY_TYPE))
            .when(~body.rlike("[0-9]"), F.lit(0).cast(MONEY_TYPE))
            .otherwise(signed))


def parse_metric(c: Column, to: str = "double") -> Column:
    """Metric text to a number; blank, null or junk give 0."""
    return F.coalesce(F.trim(c).try_cast(to), F.lit(0).cast(to))

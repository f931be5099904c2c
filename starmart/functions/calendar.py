"""Calendar attributes of a date: parts, English labels and period starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(date: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(date)


def day_name(date: Column) -> Column:
    """Full English weekday name (``Friday``)."""
    return F.date_format(date, "EEEE")


def month_name(date: Column) -> Column:
    """Full English month name (``July``)."""
    return F.date_format(date, "MMMM")


def date_label(date: Column) -> Column:
    """``Jul 05, 2025``."""
    return F.date_format(date, "MMM dd, yyyy")


def week_start(date: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")

"""Calendar fields of an instant, in the session zone (UTC for every job)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def year_month(ts: Column | str) -> Column:
    """``2024-01``: sorts chronologically."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_label(ts: Column | str) -> Column:
    """``Jan-24``: display label for month charts."""
    return F.date_format(_c(ts), "MMM-yy")


def short_weekday(ts: Column | str) -> Column:
    """``Mon`` .. ``Sun``."""
    return F.date_format(_c(ts), "E")


def day_name(ts: Column | str) -> Column:
    """``Monday`` .. ``Sunday``."""
    return F.date_format(_c(ts), "EEEE")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_c(ts)).cast("int")


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss.SSSSSS`` with six fraction digits, so it sorts as text."""
    return F.date_format(_c(ts), "HH:mm:ss.SSSSSS")

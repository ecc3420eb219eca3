"""Day keys and dates.

Sales and traffic carry days as integer ``yyyyMMdd`` keys.  Integer keys of
valid days sort like the days themselves, so range filters on the raw key
reach the Parquet scan as pushed filters before any typing happens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY_FORMAT = "yyyyMMdd"


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def day_key_to_date(c: Column | str) -> Column:
    """``yyyyMMdd`` integer key to a date; null when it is no valid day."""
    key = F.col(c) if isinstance(c, str) else c
    eight_digits = (key >= 10000101) & (key <= 99991231)
    return F.when(eight_digits, F.try_to_date(key.cast("string"), DAY_KEY_FORMAT))


def valid_day_key(c: Column | str) -> Column:
    return day_key_to_date(c).isNotNull()


def date_to_day_key(c: Column | str) -> Column:
    """Date to its integer ``yyyyMMdd`` key."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, DAY_KEY_FORMAT).cast("int")


def day_key_literal(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def promo_text_to_date(c: Column | str) -> Column:
    """Promotion day text to a date.

    Every ``-`` is removed; the first eight characters are then the day
    ``yyyyMMdd`` and whatever follows (a time of day) is ignored, so
    ``2017-12-05 23:59:59``, ``2017-12-05`` and ``20171205`` give the same day.
    """
    undashed = F.translate(_text(c), "-", "")
    head = F.substring(undashed, 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, DAY_KEY_FORMAT))


def valid_promo_text(c: Column | str) -> Column:
    return promo_text_to_date(c).isNotNull()


def epoch_day(c: Column | str) -> Column:
    """Days since 1970-01-01 of a date column."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)

"""The forecast's calendar: anchors, label weeks, statistics buckets and months.

An *anchor* is the exclusive end of a feature window.  Output week ``k``
(1 to 5) trains at ``first_train + 7(k-1)``, is verified at
``first_verify + 7(k-1)`` and predicted at ``first_predict + 7(k-1)``.  The
label of an anchor is the SKU's units in the seven days that end, exclusive,
``lead_days`` after it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default schedule of the forecast.
FIRST_TRAIN_ANCHOR = dt.date(2018, 1, 1)
FIRST_VERIFY_ANCHOR = dt.date(2018, 2, 23)
FIRST_PREDICT_ANCHOR = dt.date(2018, 2, 16)
STEP_DAYS = 7
LEAD_DAYS = 45
LABEL_DAYS = 7
N_WEEKS = 5

# Weekly statistics buckets: 55 seven-day periods from Wednesday 2017-03-01.
BUCKET_ORIGIN = dt.date(2017, 3, 1)
N_BUCKETS = 55
BUCKET_DAYS = 7

# Monthly profile: March 2017 to March 2018.
FIRST_MONTH = dt.date(2017, 3, 1)
N_MONTHS = 13

# Same-weeks-last-year baseline: five weeks from 2017-05-01.
NAIVE_FIRST_WEEK = dt.date(2017, 5, 1)


def days(n: int) -> dt.timedelta:
    return dt.timedelta(days=n)


@dataclass(frozen=True)
class ForecastCalendar:
    first_train: dt.date = FIRST_TRAIN_ANCHOR
    first_verify: dt.date = FIRST_VERIFY_ANCHOR
    first_predict: dt.date = FIRST_PREDICT_ANCHOR
    step_days: int = STEP_DAYS
    lead_days: int = LEAD_DAYS
    n_weeks: int = N_WEEKS

    @property
    def week_numbers(self) -> list[int]:
        return list(range(1, self.n_weeks + 1))

    def _nth(self, first: dt.date, week_no: int) -> dt.date:
        return first + days(self.step_days * (week_no - 1))

    def train_anchor(self, week_no: int) -> dt.date:
        return self._nth(self.first_train, week_no)

    def verify_anchor(self, week_no: int) -> dt.date:
        return self._nth(self.first_verify, week_no)

    def predict_anchor(self, week_no: int) -> dt.date:
        return self._nth(self.first_predict, week_no)

    def label_end(self, anchor: dt.date) -> dt.date:
        return anchor + days(self.lead_days)

    def train_anchors(self) -> dict[int, dt.date]:
        return {k: self.train_anchor(k) for k in self.week_numbers}

    def verify_anchors(self) -> dict[int, dt.date]:
        return {k: self.verify_anchor(k) for k in self.week_numbers}

    def predict_anchors(self) -> dict[int, dt.date]:
        return {k: self.predict_anchor(k) for k in self.week_numbers}

    def all_anchors(self) -> list[dt.date]:
        found = set(self.train_anchors().values())
        found |= set(self.verify_anchors().values())
        found |= set(self.predict_anchors().values())
        return sorted(found)

    def target_weeks(self) -> dict[int, tuple[dt.date, dt.date]]:
        """Label week ``[start, end)`` of each prediction anchor: the weeks being forecast."""
        return {k: label_week(self.label_end(a)) for k, a in self.predict_anchors().items()}

    def train_label_weeks(self) -> dict[int, tuple[dt.date, dt.date]]:
        return {k: label_week(self.label_end(a)) for k, a in self.train_anchors().items()}


def label_week(end: dt.date) -> tuple[dt.date, dt.date]:
    return end - days(LABEL_DAYS), end


def naive_weeks(first: dt.date = NAIVE_FIRST_WEEK, n_weeks: int = N_WEEKS) -> dict[int, tuple[dt.date, dt.date]]:
    return {k: (first + days(7 * (k - 1)), first + days(7 * k)) for k in range(1, n_weeks + 1)}


def bucket_bounds(origin: dt.date = BUCKET_ORIGIN, n_buckets: int = N_BUCKETS) -> tuple[dt.date, dt.date]:
    return origin, origin + days(BUCKET_DAYS * n_buckets)


def bucket_starts(origin: dt.date = BUCKET_ORIGIN, n_buckets: int = N_BUCKETS) -> list[dt.date]:
    return [origin + days(BUCKET_DAYS * b) for b in range(n_buckets)]


def bucket_calendar(spark: SparkSession, origin: dt.date = BUCKET_ORIGIN,
                    n_buckets: int = N_BUCKETS) -> DataFrame:
    """``bucket_no, bucket_start, bucket_end`` for every statistics bucket."""
    start = F.date_add(F.lit(origin), (F.col("id") * BUCKET_DAYS).cast("int"))
    return spark.range(n_buckets).select(
        F.col("id").cast("int").alias("bucket_no"), start.alias("bucket_start"),
        F.date_add(start, BUCKET_DAYS).alias("bucket_end"))


def bucket_no(date_col, origin: dt.date = BUCKET_ORIGIN):
    """Index of the seven-day bucket holding a date, counted from ``origin`` (floor, any sign)."""
    return F.floor(F.datediff(date_col, F.lit(origin)) / BUCKET_DAYS).cast("int")


def month_calendar(spark: SparkSession, first: dt.date = FIRST_MONTH, n_months: int = N_MONTHS) -> DataFrame:
    return spark.range(n_months).select(
        F.add_months(F.lit(first), F.col("id").cast("int")).alias("month_start"))


def month_bounds(first: dt.date = FIRST_MONTH, n_months: int = N_MONTHS) -> tuple[dt.date, dt.date]:
    y, m = divmod(first.month - 1 + n_months, 12)
    return first, dt.date(first.year + y, m + 1, 1)

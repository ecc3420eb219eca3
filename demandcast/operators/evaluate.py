"""Scoring and capping forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_COLUMNS = [f"week{k}" for k in range(1, 6)]
# A forecast week above mean + CAP_SIGMAS deviations of the SKU's weekly envelope is capped.
CAP_SIGMAS = 2.0


def capped(value: Column, sigmas: float = CAP_SIGMAS) -> Column:
    """``value`` lowered to ``sku_week_mean + sigmas * sku_week_std`` where it is above.

    Reads the envelope columns of the row; without them the value is unchanged.
    """
    cap = F.col("sku_week_mean") + sigmas * F.col("sku_week_std")
    return F.when(cap.isNotNull() & (value > cap), cap).otherwise(value).cast("double")


def cap_wide_forecast(forecast: DataFrame, envelope: DataFrame, sigmas: float = CAP_SIGMAS) -> DataFrame:
    """Cap every ``weekK`` at ``sku_week_mean + sigmas * sku_week_std``.

    A SKU without an envelope row is unchanged and a null forecast stays null.
    """
    joined = forecast.join(envelope.select("sku_id", "sku_week_mean", "sku_week_std"), "sku_id", "left")
    return joined.select("sku_id", *[capped(F.col(w), sigmas).alias(w) for w in WEEK_COLUMNS])


def to_long(wide: DataFrame, value: str = "forecast") -> DataFrame:
    """``sku_id, week1..week5`` to ``sku_id, week_no, <value>``."""
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("week_no"), F.col(w).alias(value))
                                  for k, w in enumerate(WEEK_COLUMNS, start=1)]))
    return wide.select("sku_id", stacked.alias("_s")).select("sku_id", "_s.week_no", f"_s.{value}")


def to_wide(long: DataFrame, value: str = "forecast") -> DataFrame:
    """``sku_id, week_no, <value>`` to one row per SKU with ``week1..week5``."""
    return long.groupBy("sku_id").agg(*[F.max(F.when(F.col("week_no") == k, F.col(value))).cast("double").alias(w)
                                        for k, w in enumerate(WEEK_COLUMNS, start=1)])


def errors_by_week(rows: DataFrame, actual: str, forecasts: list[str]) -> DataFrame:
    """Per ``week_no``, the mean of ``(actual - forecast)^2`` for each of ``forecasts``; all columns are arrays by week.

    Rows are split into weeks only here, so what is joined before has a row per SKU.
    """
    weeks = rows.select(F.posexplode(F.arrays_zip(actual, *forecasts)).alias("week_no", "_w"))
    return weeks.groupBy((F.col("week_no") + 1).alias("week_no")).agg(
        *[F.avg(F.pow(F.col("_w")[actual] - F.col("_w")[f], 2)).alias(f) for f in forecasts])


def squared_error_by_week(pairs: DataFrame, actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """Mean over rows of ``(actual - forecast)^2`` per ``week_no``."""
    err = F.pow(F.col(actual).cast("double") - F.col(forecast).cast("double"), 2)
    return pairs.groupBy("week_no").agg(F.avg(err).alias("mse"))

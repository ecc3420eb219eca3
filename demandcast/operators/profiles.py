"""Sales profiles over the weekly statistics buckets and calendar months.

Means and deviations are over sale *records*, not over days.  Buckets are
seven-day periods from a Wednesday origin, so ``date_trunc('week')`` (which
starts on Monday) is not used; a record's bucket is the floor of its day
offset over seven.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.calendar import (
    BUCKET_ORIGIN, N_BUCKETS, bucket_bounds, bucket_calendar, bucket_no, month_bounds, month_calendar,
    FIRST_MONTH, N_MONTHS,
)
from demandcast.operators.sales import sale_sums, sales_between
from demandcast.operators.windows import on_days


def bucketed_sales(raw_sales: DataFrame, origin: dt.date = BUCKET_ORIGIN, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Typed sale records inside the buckets, with their ``bucket_no``."""
    start, end = bucket_bounds(origin, n_buckets)
    sales = sales_between(raw_sales, start, end)
    return sales.withColumn("bucket_no", bucket_no(F.col("data_date"), origin))


def week_bucket_rows(raw_sales: DataFrame, origin: dt.date = BUCKET_ORIGIN, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Every bucket with its bounds and number of sale records, 0 when empty."""
    counts = (bucketed_sales(raw_sales, origin, n_buckets).groupBy("bucket_no")
              .agg(F.count(F.lit(1)).alias("sale_rows")))
    cal = bucket_calendar(raw_sales.sparkSession, origin, n_buckets)
    return (cal.join(F.broadcast(counts), "bucket_no", "left")
            .select("bucket_no", "bucket_start", "bucket_end",
                    F.coalesce("sale_rows", F.lit(0).cast("bigint")).alias("sale_rows")))


def weekly_sales_mean(raw_sales: DataFrame, origin: dt.date = BUCKET_ORIGIN, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Mean units per sale record in every bucket, over all SKUs; null for an empty bucket."""
    means = (bucketed_sales(raw_sales, origin, n_buckets).groupBy("bucket_no")
             .agg(F.avg("goods_num").alias("goods_num_mean")))
    cal = bucket_calendar(raw_sales.sparkSession, origin, n_buckets)
    return cal.join(F.broadcast(means), "bucket_no", "left").select("bucket_start", "goods_num_mean")


def mean_of_weekly_means(weekly_means: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Unweighted mean of the bucket means; null if any bucket is empty."""
    m = F.col("goods_num_mean")
    return weekly_means.agg(F.when(F.count(m) == n_buckets, F.avg(m)).alias("week_mean"))


def monthly_sales_mean_var(raw_sales: DataFrame, first: dt.date = FIRST_MONTH, n_months: int = N_MONTHS) -> DataFrame:
    """Per calendar month: mean and population variance of units per sale record."""
    start, end = month_bounds(first, n_months)
    sales = sales_between(raw_sales, start, end)
    stats = sales.groupBy(F.trunc("data_date", "month").alias("month_start")).agg(
        F.avg("goods_num").alias("goods_num_mean"), F.var_pop("goods_num").alias("goods_num_var"))
    cal = month_calendar(raw_sales.sparkSession, first, n_months)
    return cal.join(F.broadcast(stats), "month_start", "left").select(
        "month_start", "goods_num_mean", "goods_num_var")


def monthly_units_quantiles(raw_sales: DataFrame, accuracy: int = 10_000,
                            first: dt.date = FIRST_MONTH, n_months: int = N_MONTHS) -> DataFrame:
    """Approximate median and 90th percentile of units per sale record per month.

    ``percentile_approx`` merges fixed-size summaries per task, so a month
    holding a sale-day spike costs no more than any other.  Its rank error is
    at most ``1 / accuracy`` of the month's rows.
    """
    start, end = month_bounds(first, n_months)
    sales = sales_between(raw_sales, start, end)
    q = F.percentile_approx("goods_num", [0.5, 0.9], accuracy)
    stats = (sales.groupBy(F.trunc("data_date", "month").alias("month_start")).agg(q.alias("_q")))
    cal = month_calendar(raw_sales.sparkSession, first, n_months)
    return cal.join(F.broadcast(stats), "month_start", "left").select(
        "month_start", F.col("_q")[0].cast("bigint").alias("goods_num_p50"),
        F.col("_q")[1].cast("bigint").alias("goods_num_p90"))


def weekly_selling_skus(raw_sales: DataFrame, rsd: float = 0.01, origin: dt.date = BUCKET_ORIGIN,
                        n_buckets: int = N_BUCKETS) -> DataFrame:
    """Approximate number of distinct SKUs with a sale in every bucket (HyperLogLog++)."""
    est = (bucketed_sales(raw_sales, origin, n_buckets).groupBy("bucket_no")
           .agg(F.approx_count_distinct("sku_id", rsd).alias("_n")))
    cal = bucket_calendar(raw_sales.sparkSession, origin, n_buckets)
    return cal.join(F.broadcast(est), "bucket_no", "left").select(
        "bucket_start", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("selling_skus"))


def _sku_bucket_stats(raw_sales: DataFrame, spine: DataFrame, origin: dt.date, n_buckets: int) -> DataFrame:
    # Joined after the aggregation, and not as a semi-join, which Spark would move below it: a best
    # seller's records are so folded where they are read.
    sums = sale_sums(on_days(raw_sales, *bucket_bounds(origin, n_buckets))).withColumn(
        "bucket_no", bucket_no(F.col("data_date"), origin))
    n, s = F.col("records"), F.col("goods_num").cast("double")
    variance = F.try_divide(F.greatest(F.col("squares") - s * s / n, F.lit(0.0)), n - 1)
    # Means and deviations follow from whole numbers, which take less space on the way to the join.
    return sums.groupBy("sku_id", "bucket_no").agg(
        F.sum("units").alias("goods_num"), F.sum("records").alias("records"), F.sum("squares").alias("squares")).join(
        spine.select("sku_id").distinct(), "sku_id").select(
        "sku_id", "bucket_no", (s / n).alias("sku_mean"), F.coalesce(F.sqrt(variance), F.lit(0.0)).alias("sku_std"),
        "goods_num", "records")


def _spine_buckets(spine: DataFrame, origin: dt.date, n_buckets: int) -> DataFrame:
    return spine.select("sku_id", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("bucket_no"))


def sku_weekly_stats(raw_sales: DataFrame, spine: DataFrame, origin: dt.date = BUCKET_ORIGIN,
                     n_buckets: int = N_BUCKETS) -> DataFrame:
    """Per spine SKU and bucket: mean and sample deviation of units per record, zero-filled."""
    stats = _sku_bucket_stats(raw_sales, spine, origin, n_buckets)
    grid = _spine_buckets(spine, origin, n_buckets)
    out = grid.join(stats, ["sku_id", "bucket_no"], "left")
    return out.select(
        "sku_id", F.date_add(F.lit(origin), F.col("bucket_no") * 7).alias("bucket_start"),
        F.coalesce("sku_mean", F.lit(0.0)).alias("sku_mean"),
        F.coalesce("sku_std", F.lit(0.0)).alias("sku_std"))


def weekly_sku_sales_matrix(raw_sales: DataFrame, spine: DataFrame, origin: dt.date = BUCKET_ORIGIN,
                            n_buckets: int = N_BUCKETS) -> DataFrame:
    """Per spine SKU and bucket: units and number of records, zero-filled."""
    stats = _sku_bucket_stats(raw_sales, spine, origin, n_buckets)
    grid = _spine_buckets(spine, origin, n_buckets)
    out = grid.join(stats, ["sku_id", "bucket_no"], "left")
    return out.select(
        "sku_id", F.date_add(F.lit(origin), F.col("bucket_no") * 7).alias("bucket_start"),
        F.coalesce("goods_num", F.lit(0).cast("bigint")).alias("goods_num"),
        F.coalesce("records", F.lit(0).cast("bigint")).alias("records"))


def sku_weekly_stats_wide(raw_sales: DataFrame, spine: DataFrame, origin: dt.date = BUCKET_ORIGIN,
                          n_buckets: int = N_BUCKETS) -> DataFrame:
    """Per spine SKU: arrays of the bucket means and deviations, in bucket order, zero-filled.

    Only non-empty buckets are gathered (at most ``n_buckets`` per SKU) and
    placed by index, so the group size is bounded by the calendar.
    """
    stats = _sku_bucket_stats(raw_sales, spine, origin, n_buckets)
    per_sku = stats.groupBy("sku_id").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket_no", F.struct("sku_mean", "sku_std")))).alias("_m"))
    idx = F.sequence(F.lit(0), F.lit(n_buckets - 1))
    mean = F.transform(idx, lambda b: F.coalesce(F.element_at(F.col("_m"), b).getField("sku_mean"), F.lit(0.0)))
    std = F.transform(idx, lambda b: F.coalesce(F.element_at(F.col("_m"), b).getField("sku_std"), F.lit(0.0)))
    zeros = F.array_repeat(F.lit(0.0), n_buckets)
    out = spine.join(per_sku.select("sku_id", mean.alias("_mean"), std.alias("_std")), "sku_id", "left")
    return out.select("sku_id", F.coalesce("_mean", zeros).alias("sku_mean"),
                      F.coalesce("_std", zeros).alias("sku_std"))


def sku_weekly_envelope(raw_sales: DataFrame, spine: DataFrame, origin: dt.date = BUCKET_ORIGIN,
                        n_buckets: int = N_BUCKETS) -> DataFrame:
    """Per spine SKU: mean and sample deviation pooled over its bucket means and deviations.

    The pool holds ``2 * n_buckets`` values (every bucket's mean and its
    deviation, empty buckets as zeros).  With ``S`` their sum and ``Q`` their
    sum of squares, the mean is ``S / N`` and the deviation
    ``sqrt((Q - S^2 / N) / (N - 1))``; zeros add nothing to ``S`` or ``Q``, so
    only non-empty buckets are read.
    """
    n = 2 * n_buckets
    stats = _sku_bucket_stats(raw_sales, spine, origin, n_buckets)
    pooled = stats.groupBy("sku_id").agg(
        F.sum(F.col("sku_mean") + F.col("sku_std")).alias("_s"),
        F.sum(F.col("sku_mean") * F.col("sku_mean") + F.col("sku_std") * F.col("sku_std")).alias("_q"))
    out = spine.join(pooled, "sku_id", "left")
    s = F.coalesce("_s", F.lit(0.0))
    q = F.coalesce("_q", F.lit(0.0))
    var = F.greatest(F.lit(0.0), (q - s * s / n) / (n - 1))
    return out.select("sku_id", (s / n).alias("sku_week_mean"), F.sqrt(var).alias("sku_week_std"))

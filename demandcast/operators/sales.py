"""Unit totals of spine SKUs over days, weeks and ranges."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from demandcast.functions import fail_when
from demandcast.operators.calendar import LABEL_DAYS, days
from demandcast.operators.cleaning import type_sales, typed_day
from demandcast.operators.windows import DayWindows, expand_blocks, on_days, tag_blocks, within_span


def spine_of(submit_example: DataFrame) -> DataFrame:
    """The set of SKUs to forecast: distinct ``sku_id`` of the spine table."""
    return submit_example.select("sku_id").where(F.col("sku_id").isNotNull()).distinct()


def strict_spine(submit_example: DataFrame) -> DataFrame:
    """The spine, failing the query when a SKU is listed twice."""
    counted = submit_example.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_n"))
    msg = F.concat(F.lit("submit_example.sku_id: repeated sku '"),
                   F.coalesce(F.col("sku_id"), F.lit("null")), F.lit("'"))
    return counted.select(fail_when(F.col("_n") > 1, msg, F.col("sku_id")).alias("sku_id"))


def sales_between(raw_sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Typed sale records with ``start <= data_date < end``; the bound is pushed to the scan."""
    return type_sales(on_days(raw_sales, start, end))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """``rows`` dealt out by ``keys`` over as many tasks as the session has shuffle partitions.

    Adding up where rows are read takes a hash table for a whole file split, and
    adaptive execution merges partitions until there are only as many as cores.  Here
    the memory of a task stays a small share of the data.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


SALE_KEYS = ("data_date", "goods_id", "sku_id")
SALE_SUMS = ("records", "units", "squares", "price_cents", "list_cents")


def _cents(price: str) -> Column:
    """A two-decimal price as whole cents: long sums are exact and much cheaper than decimal ones."""
    return (F.col(price) * 100).cast("bigint")


def sale_sums(sales: DataFrame) -> DataFrame:
    """Sale records as columns to add up: records, units, their squares, and both prices in cents.

    Daily sums of records, as :func:`daily_sale_sums` gives them, are returned as they
    are, so whatever adds these columns up takes either.
    """
    if "records" in sales.columns:
        return sales
    units = F.col("goods_num")
    return type_sales(sales).select(
        *SALE_KEYS, F.lit(1).cast("bigint").alias("records"), units.alias("units"), (units * units).alias("squares"),
        _cents("goods_price").alias("price_cents"), _cents("orginal_shop_price").alias("list_cents"))


def daily_sale_sums(sales: DataFrame) -> DataFrame:
    """Sale records folded to one row per day, goods and SKU.

    Every total, mean and deviation over sale records follows from these rows,
    so prices are parsed and records read once for all of them.
    """
    return sale_sums(sales).groupBy(*SALE_KEYS).agg(*[F.sum(c).alias(c) for c in SALE_SUMS])


def sku_daily_sales(raw_sales: DataFrame) -> DataFrame:
    """One row per SKU and day present: units and number of sale records."""
    sales = type_sales(raw_sales)
    return sales.groupBy("sku_id", "data_date").agg(
        F.sum("goods_num").alias("goods_num"), F.count(F.lit(1)).alias("records"))


def units_in_range(raw_sales: DataFrame, spine: DataFrame, start: dt.date, end: dt.date,
                   fill_zero: bool) -> DataFrame:
    """Units per spine SKU in ``[start, end)``; missing SKUs get 0 or stay null."""
    units = (sales_between(raw_sales, start, end).groupBy("sku_id")
             .agg(F.sum("goods_num").alias("goods_num")))
    out = spine.join(units, "sku_id", "left")
    if fill_zero:
        out = out.withColumn("goods_num", F.coalesce("goods_num", F.lit(0).cast("bigint")))
    return out.select("sku_id", "goods_num")


def sku_sales_mean_std(raw_sales: DataFrame) -> DataFrame:
    """All-time mean and sample deviation of units per sale record, per SKU that sold."""
    sales = type_sales(raw_sales).select("sku_id", "goods_num")
    return sales.groupBy("sku_id").agg(
        F.avg("goods_num").alias("sku_mean"),
        F.coalesce(F.stddev_samp("goods_num"), F.lit(0.0)).alias("sku_std"))


def goods_daily_traffic(raw_traffic: DataFrame) -> DataFrame:
    """Traffic rows added up per goods and day, nulls counting as 0, with the row count."""
    typed = raw_traffic.select("goods_id", typed_day(raw_traffic, "goodsdaily"), *TRAFFIC_COUNTS)
    return typed.groupBy("goods_id", "data_date").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in TRAFFIC_COUNTS],
        F.count(F.lit(1)).alias("row_count"))


TRAFFIC_COUNTS = ("goods_click", "cart_click", "favorites_click", "sales_uv")


def label_windows(anchors: list[dt.date], lead_days: int) -> DayWindows:
    """The label week of each anchor: the seven days ending ``lead_days`` after it."""
    rows = []
    for a in sorted(set(anchors)):
        end = a + days(lead_days)
        rows.append(((a, end), end - days(LABEL_DAYS), end))
    return DayWindows((StructField("anchor", DateType(), False),
                       StructField("label_end", DateType(), False)), tuple(rows))


def _label_units(raw_sales: DataFrame, windows: DayWindows) -> DataFrame:
    """Units per SKU and label week in which it sold."""
    sales = sale_sums(within_span(raw_sales, "data_date", windows)).select(
        "sku_id", "data_date", F.col("units").alias("goods_num"))
    partial = (tag_blocks(sales, "data_date", windows)
               .groupBy("sku_id", "_phase", "_block").agg(F.sum("goods_num").alias("goods_num")))
    return (expand_blocks(partial, windows)
            .groupBy("anchor", "label_end", "sku_id").agg(F.sum("goods_num").alias("goods_num")))


def with_labels(spine: DataFrame, raw_sales: DataFrame, anchors: list[dt.date], lead_days: int) -> DataFrame:
    """The spine with ``labels``: a SKU's units by anchor, null or missing without sales in its label week.

    A sum per anchor is taken where records are read, so a SKU moves once and not with every week.
    """
    windows = label_windows(anchors, lead_days)
    sales = sale_sums(within_span(raw_sales, "data_date", windows)).select("sku_id", "data_date", "units")
    day = F.col("data_date")
    weeks = [(f"_{k}", anchor, (day >= F.lit(start)) & (day < F.lit(end))) for k, ((anchor, _), start, end) in enumerate(windows.windows)]
    # Days between label weeks have nothing to add.
    sold = sales.where(reduce(Column.__or__, [within for _, _, within in weeks]))
    units = sold.groupBy("sku_id").agg(*[F.sum(F.when(within, F.col("units"))).alias(name) for name, _, within in weeks])
    labels = F.create_map(*[c for name, anchor, _ in weeks for c in (F.lit(anchor), F.col(name))])
    return spine.join(units, "sku_id", "left").select(*spine.columns, labels.alias("labels"))


def labels_for_anchors(raw_sales: DataFrame, spine: DataFrame, anchors: list[dt.date],
                       lead_days: int) -> DataFrame:
    """Per anchor and spine SKU: units in the anchor's label week, 0 when none.

    All anchors are served by one scan: each record is tagged with its block,
    units are summed per SKU and block, and blocks are joined to label weeks.
    Takes sale records or daily sums of them.
    """
    windows = label_windows(anchors, lead_days)
    grid = spine.select("sku_id", F.explode(windows.key_literals()).alias("_w")).select(
        "sku_id", "_w.anchor", "_w.label_end")
    out = grid.join(_label_units(raw_sales, windows), ["anchor", "label_end", "sku_id"], "left")
    return out.select("anchor", "sku_id", "label_end",
                      F.coalesce("goods_num", F.lit(0).cast("bigint")).alias("goods_num"))

"""Units sold in the days of promotions, of which there may be thousands per goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.cleaning import type_promotions
from demandcast.operators.sales import sale_sums, spread


def range_totals(values: DataFrame, ranges: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Add ``total`` to ``ranges``: the sum of ``value`` over the days from ``start`` on and before ``end``.

    Ranges may overlap in any number.  Rather than joining days to ranges,
    ``values`` are added up per ``key`` and day and turned into running totals,
    which a range reads at its two edges; so neither side is multiplied, and a
    task holds a row per day of a key at most.  ``ranges`` are distinct rows with
    ``key``, ``start`` and ``end``; a range without values, or without a key, has 0.
    """
    edge = F.explode(F.array(F.struct(F.col("start").alias(day), F.lit(-1).alias("_sign")),
                             F.struct(F.col("end").alias(day), F.lit(1).alias("_sign"))))
    edges = ranges.select(*ranges.columns, edge.alias("_edge")).select(*ranges.columns, f"_edge.{day}", "_edge._sign")
    days = spread(values.where(F.col(key).isNotNull()).select(key, day, value), key, day).groupBy(key, day).agg(F.sum(value).alias("_value"))
    points = days.unionByName(edges.select(key, day, F.lit(0).cast("bigint").alias("_value")))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    running = (spread(spread(points, key, day).groupBy(key, day).agg(F.sum("_value").alias("_value")), key)
               .select(key, day, F.coalesce(F.sum("_value").over(before), F.lit(0)).alias("_before")))
    return (spread(edges.join(running, [key, day], "left"), key, "start", "end").groupBy(*ranges.columns)
            .agg(F.coalesce(F.sum(F.col("_sign") * F.col("_before")), F.lit(0)).cast("bigint").alias("total")))


def promotion_uplift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per goods and promotion days: units sold on them and in as many days just before.

    Both the first and the last day belong to a promotion.  Promotions with the same
    goods and days share a row; those that end before they start have none.
    ``uplift`` is the ratio of the two sums, null where nothing was sold before.
    """
    start, end = F.col("promote_start_time"), F.col("promote_end_time")
    promos = type_promotions(promotions).where(end >= start).select(
        "goods_id", start.alias("start_date"), end.alias("end_date"), (F.datediff(end, start) + 1).alias("day_count")).distinct()
    days = F.col("day_count")
    parts = F.explode(F.array(
        F.struct(F.lit(True).alias("during"), F.col("start_date").alias("start"), F.date_add("end_date", 1).alias("end")),
        F.struct(F.lit(False).alias("during"), F.date_sub("start_date", days).alias("start"), F.col("start_date").alias("end"))))
    ranges = promos.select("*", parts.alias("_part")).select(*promos.columns, "_part.*")
    totals = range_totals(sale_sums(sales), ranges, "goods_id", "data_date", "units")
    units = spread(totals, "goods_id", "start_date", "end_date").groupBy(*promos.columns).agg(F.sum(F.when(F.col("during"), F.col("total"))).alias("promo_units"),
                                                F.sum(F.when(~F.col("during"), F.col("total"))).alias("before_units"))
    return units.withColumn("uplift", F.try_divide(F.col("promo_units").cast("double"), F.col("before_units").cast("double")))

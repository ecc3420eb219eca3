"""Counting precondition violations in the inputs, without failing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions import price_from_text, promo_text_to_date
from demandcast.operators.cleaning import PRICE_COLUMNS, PROMO_DATE_COLUMNS, SEASONS

CHECKS = (
    "spine_repeated_sku", "info_repeated_goods", "map_sku_many_goods", "season_out_of_domain",
    "sale_sku_many_goods", "bad_sale_price", "bad_promote_date",
)


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("violations")))


def _many_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys with more than one distinct non-null value: distinct pairs first, then a count per key."""
    pairs = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.lit(1).alias("_one"))
    return (pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("violations")))


def _count_rows(df: DataFrame, condition) -> DataFrame:
    return df.agg(F.count(F.when(condition, 1)).alias("violations"))


def validate_inputs(submit_example: DataFrame, goods_sku_relation: DataFrame, goodsale: DataFrame,
                    goodsinfo: DataFrame, goods_promote: DataFrame) -> DataFrame:
    """One row per check with its number of violations; every check always reported."""
    season = F.col("goods_season")
    bad_price = price_from_text(F.col(PRICE_COLUMNS[0])).isNull()
    for c in PRICE_COLUMNS[1:]:
        bad_price = bad_price | price_from_text(F.col(c)).isNull()
    bad_date = promo_text_to_date(F.col(PROMO_DATE_COLUMNS[0])).isNull()
    for c in PROMO_DATE_COLUMNS[1:]:
        bad_date = bad_date | promo_text_to_date(F.col(c)).isNull()
    parts = {
        "spine_repeated_sku": _repeated_keys(submit_example, "sku_id"),
        "info_repeated_goods": _repeated_keys(goodsinfo, "goods_id"),
        "map_sku_many_goods": _many_values(goods_sku_relation, "sku_id", "goods_id"),
        "season_out_of_domain": _count_rows(goodsinfo, season.isNull() | ~season.isin(*SEASONS)),
        "sale_sku_many_goods": _many_values(goodsale, "sku_id", "goods_id"),
        "bad_sale_price": _count_rows(goodsale, bad_price),
        "bad_promote_date": _count_rows(goods_promote, bad_date),
    }
    rows = [parts[name].select(F.lit(name).alias("check_name"),
                               F.col("violations").cast("bigint").alias("violations"))
            for name in CHECKS]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out

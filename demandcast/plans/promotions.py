"""Which promotions moved demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import promotions
from demandcast.plans.sql import TYPED_PROMOTIONS_CTE, TYPED_SALES_CTE, with_ctes
from demandcast.sources import read_table


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per promotion: the goods' units during it, in the equally long period just before, and their ratio."""
    return promotions.promotion_uplift(read_table(spark, data_dir, "goodsale"), read_table(spark, data_dir, "goods_promote"))


PROMOTION_UPLIFT_SQL = with_ctes(TYPED_SALES_CTE, TYPED_PROMOTIONS_CTE) + """,
runs AS (SELECT DISTINCT goods_id, promote_start_time AS start_date, promote_end_time AS end_date,
                CAST(promote_end_time - promote_start_time + 1 AS INTEGER) AS day_count
         FROM promos WHERE promote_end_time >= promote_start_time),
days AS (SELECT goods_id, data_date, SUM(goods_num) AS units FROM sales GROUP BY ALL),
sums AS (SELECT r.goods_id, start_date, end_date, day_count,
                COALESCE(SUM(units) FILTER (WHERE data_date >= start_date), 0)::BIGINT AS promo_units,
                COALESCE(SUM(units) FILTER (WHERE data_date < start_date), 0)::BIGINT AS before_units
         FROM runs r LEFT JOIN days d ON d.goods_id = r.goods_id AND data_date BETWEEN start_date - day_count AND end_date
         GROUP BY ALL)
SELECT *, promo_units::DOUBLE / NULLIF(before_units, 0) AS uplift FROM sums"""

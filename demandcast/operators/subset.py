"""Cutting every input down to the spine's SKUs and their goods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUBSET_TABLES = ("goods_sku_relation", "goodsale", "goodsdaily", "goodsinfo", "goods_promote")


def subset_to_spine(submit_example: DataFrame, goods_sku_relation: DataFrame, goodsale: DataFrame,
                    goodsdaily: DataFrame, goodsinfo: DataFrame, goods_promote: DataFrame) -> dict[str, DataFrame]:
    """The five subsets, keyed by table name, each with its input's columns unchanged.

    The SKU map and sales are cut by spine SKU; traffic, goods info and
    promotions by the goods of the cut SKU map.  Semi joins never multiply
    rows, repeated input rows are kept, and null ids never match.
    """
    spine = submit_example.select("sku_id").where(F.col("sku_id").isNotNull())
    relation = goods_sku_relation.join(spine, "sku_id", "left_semi")
    spine_goods = relation.select("goods_id").where(F.col("goods_id").isNotNull())
    return {
        "goods_sku_relation": relation.select(goods_sku_relation.columns),
        "goodsale": goodsale.join(spine, "sku_id", "left_semi").select(goodsale.columns),
        "goodsdaily": goodsdaily.join(spine_goods, "goods_id", "left_semi").select(goodsdaily.columns),
        "goodsinfo": goodsinfo.join(spine_goods, "goods_id", "left_semi").select(goodsinfo.columns),
        "goods_promote": goods_promote.join(spine_goods, "goods_id", "left_semi").select(goods_promote.columns),
    }

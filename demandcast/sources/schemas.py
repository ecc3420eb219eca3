"""Schemas of the raw inputs as delivered, and of the typed tables.

Raw sale prices are text (they may hold thousands commas and padding) and
days are integer ``yyyyMMdd`` keys; promotion dates are text in several
forms.  Reading always binds these declared schemas instead of inferring.
"""

from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType,
)

PRICE_TYPE = DecimalType(18, 2)

GOODSALE_RAW = StructType([
    StructField("data_date", IntegerType()),
    StructField("goods_id", StringType()),
    StructField("sku_id", StringType()),
    StructField("goods_num", LongType()),
    StructField("goods_price", StringType()),
    StructField("orginal_shop_price", StringType()),
])

GOODSDAILY_RAW = StructType([
    StructField("data_date", IntegerType()),
    StructField("goods_id", StringType()),
    StructField("goods_click", LongType()),
    StructField("cart_click", LongType()),
    StructField("favorites_click", LongType()),
    StructField("sales_uv", LongType()),
])

GOODS_PROMOTE_RAW = StructType([
    StructField("goods_id", StringType()),
    StructField("shop_price", DoubleType()),
    StructField("promote_price", DoubleType()),
    StructField("promote_start_time", StringType()),
    StructField("promote_end_time", StringType()),
])

GOODSINFO_RAW = StructType([
    StructField("goods_id", StringType()),
    StructField("goods_name", StringType()),
    StructField("goods_season", IntegerType()),
])

GOODS_SKU_RELATION_RAW = StructType([
    StructField("sku_id", StringType()),
    StructField("goods_id", StringType()),
])

SUBMIT_EXAMPLE_RAW = StructType(
    [StructField("sku_id", StringType())]
    + [StructField(f"week{k}", IntegerType()) for k in range(1, 6)]
)

RAW_SCHEMAS = {
    "goodsale": GOODSALE_RAW,
    "goodsdaily": GOODSDAILY_RAW,
    "goods_promote": GOODS_PROMOTE_RAW,
    "goodsinfo": GOODSINFO_RAW,
    "goods_sku_relation": GOODS_SKU_RELATION_RAW,
    "submit_example": SUBMIT_EXAMPLE_RAW,
}

TYPED_SALES_SCHEMA = StructType([
    StructField("data_date", DateType()),
    StructField("goods_id", StringType()),
    StructField("sku_id", StringType()),
    StructField("goods_num", LongType()),
    StructField("goods_price", PRICE_TYPE),
    StructField("orginal_shop_price", PRICE_TYPE),
])

TYPED_PROMOTE_SCHEMA = StructType([
    StructField("goods_id", StringType()),
    StructField("shop_price", DoubleType()),
    StructField("promote_price", DoubleType()),
    StructField("promote_start_time", DateType()),
    StructField("promote_end_time", DateType()),
])

FORECAST_SCHEMA = StructType(
    [StructField("sku_id", StringType())]
    + [StructField(f"week{k}", DoubleType()) for k in range(1, 6)]
)

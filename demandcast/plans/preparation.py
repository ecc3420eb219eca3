"""Preparing the inputs: typing sale records and promotions, subsetting to the spine.

``prepare_inputs`` is the entry point: it validates prices, day keys and
promotion dates first, then writes the typed subset tables.  All jobs also run
from the folder that it writes.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import cleaning, subset, validation
from demandcast.plans.sql import TYPED_PROMOTIONS_CTE, TYPED_SALES_CTE, with_ctes
from demandcast.session import output_dir
from demandcast.sources import load_inputs, read_table, write_table, write_tables


def correct_goodsale(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Type raw sale records and write the corrected sales table.

    Records are checked as they are written: a bad price text or day key fails
    the job naming its column, and an earlier table stays.  Returns the
    written table read back.
    """
    typed = cleaning.type_sales(read_table(spark, data_dir, "goodsale"))
    path = os.path.join(output_dir(spark, "correct_goodsale", output, data_dir), "goodsale")
    write_table(typed, path)
    return spark.read.parquet(path)


CORRECT_GOODSALE_SQL = with_ctes(TYPED_SALES_CTE) + "SELECT * FROM sales"


def normalize_promote_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion start and end texts as dates; fails on a text that yields no valid day."""
    return cleaning.normalize_promotions(read_table(spark, data_dir, "goods_promote"))


NORMALIZE_PROMOTE_DATES_SQL = with_ctes(TYPED_PROMOTIONS_CTE) + "SELECT * FROM promos"


def _write_counts(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    write_tables({os.path.join(folder, name): df for name, df in tables.items()})
    counts = [spark.read.parquet(os.path.join(folder, name)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in subset.SUBSET_TABLES]
    return reduce(DataFrame.unionByName, counts)


def subset_to_spine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the five spine subsets with unchanged columns; one row per table with its row count."""
    inp = load_inputs(spark, data_dir)
    parts = subset.subset_to_spine(inp.submit_example, inp.goods_sku_relation, inp.goodsale,
                                   inp.goodsdaily, inp.goodsinfo, inp.goods_promote)
    return _write_counts(spark, parts, output_dir(spark, "subset_to_spine", output, data_dir))


_SUBSET_COUNTS = """
map_sub AS (SELECT * FROM goods_sku_relation WHERE sku_id IN (SELECT sku_id FROM submit_example)),
goods_sub AS (SELECT DISTINCT goods_id FROM map_sub WHERE goods_id IS NOT NULL)
SELECT 'goods_sku_relation' AS table_name, COUNT(*)::BIGINT AS row_count FROM map_sub
UNION ALL SELECT 'goodsale', COUNT(*) FROM goodsale WHERE sku_id IN (SELECT sku_id FROM submit_example)
UNION ALL SELECT 'goodsdaily', COUNT(*) FROM goodsdaily WHERE goods_id IN (SELECT goods_id FROM goods_sub)
UNION ALL SELECT 'goodsinfo', COUNT(*) FROM goodsinfo WHERE goods_id IN (SELECT goods_id FROM goods_sub)
UNION ALL SELECT 'goods_promote', COUNT(*) FROM goods_promote WHERE goods_id IN (SELECT goods_id FROM goods_sub)
"""

SUBSET_TO_SPINE_SQL = "WITH" + _SUBSET_COUNTS


def prepare_inputs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Correct sale prices, type promotion dates and write every input cut to the spine.

    Both cleaning rules are checked before any table is written, so a bad
    value leaves no partly written output.  Output is replaced on a rerun.  The
    spine is written too, so that every job can read the folder in place of the
    raw inputs; the counts returned are those of the five tables that were cut.
    """
    inp = load_inputs(spark, data_dir)
    sales = cleaning.correct_sales(inp.goodsale)
    promos = cleaning.normalize_promotions(inp.goods_promote)
    parts = subset.subset_to_spine(inp.submit_example, inp.goods_sku_relation, sales,
                                   inp.goodsdaily, inp.goodsinfo, promos)
    parts["submit_example"] = inp.submit_example
    return _write_counts(spark, parts, output_dir(spark, "prepare_inputs", output, data_dir))


PREPARE_INPUTS_SQL = SUBSET_TO_SPINE_SQL


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the forecast's preconditions, one row per check; never fails."""
    inp = load_inputs(spark, data_dir)
    return validation.validate_inputs(inp.submit_example, inp.goods_sku_relation, inp.goodsale,
                                      inp.goodsinfo, inp.goods_promote)


_PRICE_OK = "TRY_CAST(trim(replace({c}, ',', '')) AS DECIMAL(18,2)) IS NOT NULL"
_DATE_OK = "TRY_STRPTIME(substr(replace({c}, '-', ''), 1, 8), '%Y%m%d') IS NOT NULL"

VALIDATE_INPUTS_SQL = f"""
SELECT 'spine_repeated_sku' AS check_name,
       (SELECT COUNT(*) FROM (SELECT sku_id FROM submit_example GROUP BY sku_id HAVING COUNT(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'info_repeated_goods',
       (SELECT COUNT(*) FROM (SELECT goods_id FROM goodsinfo GROUP BY goods_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'map_sku_many_goods',
       (SELECT COUNT(*) FROM (SELECT sku_id FROM goods_sku_relation WHERE goods_id IS NOT NULL
                              GROUP BY sku_id HAVING COUNT(DISTINCT goods_id) > 1))
UNION ALL SELECT 'season_out_of_domain',
       (SELECT COUNT(*) FROM goodsinfo WHERE goods_season IS NULL OR goods_season NOT IN (0, 1, 2, 3, 4))
UNION ALL SELECT 'sale_sku_many_goods',
       (SELECT COUNT(*) FROM (SELECT sku_id FROM goodsale WHERE goods_id IS NOT NULL
                              GROUP BY sku_id HAVING COUNT(DISTINCT goods_id) > 1))
UNION ALL SELECT 'bad_sale_price',
       (SELECT COUNT(*) FROM goodsale WHERE NOT ({_PRICE_OK.format(c='goods_price')})
                                         OR NOT ({_PRICE_OK.format(c='orginal_shop_price')}))
UNION ALL SELECT 'bad_promote_date',
       (SELECT COUNT(*) FROM goods_promote WHERE NOT ({_DATE_OK.format(c='promote_start_time')})
                                             OR NOT ({_DATE_OK.format(c='promote_end_time')}))
"""


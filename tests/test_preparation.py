"""Typing, validation and subsetting of the raw inputs."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, scale_dir
from demandcast.functions import price_from_text, promo_text_to_date, day_key_to_date
from demandcast.operators.cleaning import BadInputError, correct_sales, season_one_hot
from demandcast.plans import preparation


def test_price_text_forms(spark):
    texts = ["1,299.00", "1299", " 1299.0 ", "12.5", "0.00", "2.675", "abc", "", "  ", None, "1,2,3.4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["p"] for r in df.select(price_from_text(F.col("t")).alias("p")).collect()]
    as_float = [None if g is None else float(g) for g in got]
    assert as_float[:3] == [1299.0, 1299.0, 1299.0]
    assert as_float[3:5] == [12.5, 0.0]
    assert as_float[5] in (2.67, 2.68)
    assert as_float[6:10] == [None, None, None, None]
    assert as_float[10] == 123.4


def test_day_texts(spark):
    df = spark.createDataFrame([("2017-12-05 23:59:59",), ("2017-12-05",), ("20171205",), ("2017-12-05 10:00:00",),
                                ("2017-13-05",), ("bad",)], "t string")
    got = [r["d"] for r in df.select(promo_text_to_date(F.col("t")).alias("d")).collect()]
    assert len({str(g) for g in got[:4]}) == 1 and str(got[0]) == "2017-12-05"
    assert got[4:] == [None, None]
    keys = spark.createDataFrame([(20170228,), (20170229,), (2017011,)], "k int")
    got = [r["d"] for r in keys.select(day_key_to_date(F.col("k")).alias("d")).collect()]
    assert str(got[0]) == "2017-02-28" and got[1:] == [None, None]


def test_correct_goodsale_matches_sql(spark, out_dir):
    d = scale_dir("odd")
    assert_same_rows(preparation.correct_goodsale(spark, d, output=out_dir), preparation.CORRECT_GOODSALE_SQL, d)


def test_bad_price_fails_naming_column(spark):
    # A made-up record with an unreadable list price.
    raw = spark.createDataFrame([(20170101, "G", "S", 1, "1.00", "abc")],
                                "data_date int, goods_id string, sku_id string, goods_num bigint, "
                                "goods_price string, orginal_shop_price string")
    with pytest.raises(BadInputError, match="orginal_shop_price"):
        correct_sales(raw)


def test_season_domain_and_repeats_fail(spark):
    bad = spark.createDataFrame([("G1", None, 5)], "goods_id string, goods_name string, goods_season int")
    with pytest.raises(Exception, match="goods_season"):
        season_one_hot(bad).collect()
    twice = spark.createDataFrame([("G1", None, 1), ("G1", None, 1)], "goods_id string, goods_name string, goods_season int")
    with pytest.raises(Exception, match="repeated goods"):
        season_one_hot(twice).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_normalize_promote_dates_matches_sql(spark, scale):
    d = scale_dir(scale)
    assert_same_rows(preparation.normalize_promote_dates(spark, d), preparation.NORMALIZE_PROMOTE_DATES_SQL, d)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_validate_inputs_matches_sql(spark, scale):
    d = scale_dir(scale)
    assert_same_rows(preparation.validate_inputs(spark, d), preparation.VALIDATE_INPUTS_SQL, d)


@pytest.mark.parametrize("job", [preparation.subset_to_spine, preparation.prepare_inputs])
def test_subsets_match_sql_and_rerun_replaces(spark, out_dir, job):
    d = scale_dir("odd")
    assert_same_rows(job(spark, d, output=out_dir), preparation.SUBSET_TO_SPINE_SQL, d)
    again = {r["table_name"]: r["row_count"] for r in job(spark, d, output=out_dir).collect()}
    for name, count in again.items():
        assert spark.read.parquet(os.path.join(out_dir, name)).count() == count


def test_prepare_inputs_types_columns(spark, out_dir):
    d = scale_dir("sf0.001")
    preparation.prepare_inputs(spark, d, output=out_dir)
    sale = spark.read.parquet(os.path.join(out_dir, "goodsale"))
    assert dict(sale.dtypes)["goods_price"] == "decimal(18,2)" and dict(sale.dtypes)["data_date"] == "date"
    promo = spark.read.parquet(os.path.join(out_dir, "goods_promote"))
    assert dict(promo.dtypes)["promote_start_time"] == "date"

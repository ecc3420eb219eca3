"""Files that jobs read and write: exact ids, changed inputs, tables stored as folders."""

import os
import shutil

import numpy as np
import pytest

from conftest import scale_dir
from demandcast.functions.prices import price_from_text
from demandcast.plans.features import store_path
from demandcast.plans.forecast import ForecastRun
from demandcast.sources import (read_table
                                )
from demandcast.streaming import ingest


def test_price_is_rounded_once(spark):
    rows = spark.createDataFrame([("1.00499999999999",), ("1.005",), ("1,299.00",), ("x",)], "p string")
    assert [str(r[0]) for r in rows.select(price_from_text("p")).collect()] == ["1.00", "1.01", "1299.00", "None"]


@pytest.fixture
def shop(spark, out_dir):
    folder = os.path.join(out_dir, "shop")
    os.makedirs(folder)
    for name in os.listdir(scale_dir("sf0.001")):
        if name.startswith(("goods", "submit")):
            shutil.copyfile(os.path.join(scale_dir("sf0.001"), name), os.path.join(folder, name))
    return folder


def test_changed_inputs_get_a_feature_store_of_their_own(spark, shop):
    before = store_path(spark, shop, "/store")
    assert store_path(spark, shop, "/store") == before
    spark.read.parquet(os.path.join(shop, "goodsale.parquet")).limit(5).toPandas().to_parquet(os.path.join(shop, "goodsale.parquet"))
    assert store_path(spark, shop, "/store") != before


def test_bad_season_fails_before_anything_is_written(spark, shop, out_dir):
    path = os.path.join(shop, "goodsinfo.parquet")
    goods = spark.read.parquet(path).toPandas()
    goods["goods_season"] = 9
    goods["goods_season"] = goods["goods_season"].astype("int32")
    goods.to_parquet(path)
    with pytest.raises(Exception):
        ForecastRun(spark, shop, work=os.path.join(out_dir, "run")).check_preconditions()
    assert not os.path.exists(os.path.join(out_dir, "run"))


def test_stream_reads_a_table_stored_as_a_folder(spark, out_dir):
    source = os.path.join(scale_dir("sf0.001"), "goodsale.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(os.path.join(out_dir, "goodsale.parquet"))
    got = ingest.stream_sku_week_sales(spark, out_dir, output=os.path.join(out_dir, "a"))
    want = ingest.stream_sku_week_sales(spark, scale_dir("sf0.001"), output=os.path.join(out_dir, "b"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

"""A small shop worked out by hand: raw CSV exports are prepared, and jobs run on the prepared tables.

All records are made up for this test.  S9 is no SKU to forecast, so its units don't count.
"""

import datetime as dt
import os

import pytest

from demandcast.operators.features import FEATURES
from demandcast.plans import features, preparation, profiles

EXPORTS = {
    "goodsale": """data_date,goods_id,sku_id,goods_num,goods_price,orginal_shop_price
20170501,G1,S2,7,9.00,10.00
20170508,G1,S2,9,9.00,10.00
20171126,G1,S1,100,8.00,10.00
20171127,G1,S1,2,8.00,10.00
20171215,G1,S9,4,8.00,10.00
20171228,G1,S1,4,6.00,10.00
20171229,G1,S1,6,7.00,10.00
20171230,G1,S2,4,"1,200.00","1,500.00"
20171231,G2,S4,5,0.00,0.00
20180101,G1,S1,50,8.00,10.00
20180210,G1,S1,3,8.00,10.00
""",
    "goodsdaily": """data_date,goods_id,goods_click,cart_click,favorites_click,sales_uv
20171201,G1,60,10,5,3
20171220,G1,20,5,0,1
20171220,G2,10,0,0,0
20171220,G3,9,1,0,1
""",
    "goods_promote": """goods_id,shop_price,promote_price,promote_start_time,promote_end_time
G1,10.00,7.00,2017-12-01 00:00:00,2017-12-05 23:59:59
G1,10.00,5.00,2017-12-25,2018-01-01
G1,10.00,4.00,2017-11-20,2017-12-02
""",
    "goodsinfo": "goods_id,goods_name,goods_season\nG1,,1\nG2,,4\nG3,,2\n",
    "goods_sku_relation": "sku_id,goods_id\nS1,G1\nS2,G1\nS9,G1\nS4,G2\nS3,G3\n",
    "submit_example": "sku_id,week1,week2,week3,week4,week5\n" + "".join(f"S{i},0,0,0,0,0\n" for i in (1, 2, 3, 4)),
}

#: The features of the five weeks before 2018, in order.  S3 sold nothing, S4's goods had no buyers.
BLOCK = {
    "S1": [4, 7, 10, 7 / 10.001, 12, 16, .75, 7, 7 / 10.001, 80, 15, 5, 4, 100, .8, .15, .05, 20, 3.75, 1.25, 4, 0, 1, 0, 0, 0],
    "S2": [4, 1200, 1500, 1200 / 1500.001, 4, 16, .25, 7, 7 / 10.001, 80, 15, 5, 4, 100, .8, .15, .05, 20, 3.75, 1.25, 4, 0, 1, 0, 0, 0],
    "S3": [0] * 26,
    "S4": [5, 0, 0, 0, 5, 5, 1, 0, 0, 10, 0, 0, 0, 10, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1],
}


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    for name, text in EXPORTS.items():
        (folder / f"{name}.csv").write_text(text)
    counts = preparation.prepare_inputs(spark, str(folder), os.path.join(folder, "prepared")).collect()
    assert {r["table_name"]: r["row_count"] for r in counts} == {
        "goods_sku_relation": 4, "goodsale": 10, "goodsdaily": 4, "goodsinfo": 3, "goods_promote": 3}
    return os.path.join(folder, "prepared")


def by_sku(frame):
    return {r["sku_id"]: tuple(r)[1:] for r in frame.collect()}


def test_features(spark, prepared):
    got = {r["sku_id"]: [r[c] for c in FEATURES] for r in features.sku_feature_block(spark, prepared).collect()}
    assert set(got) == set(BLOCK)
    for sku, values in BLOCK.items():
        assert got[sku] == pytest.approx(values), sku


def test_unit_totals_and_statistics(spark, prepared):
    assert by_sku(profiles.sku_week_sales(spark, prepared, dt.date(2018, 1, 1))) == {"S1": (10,), "S2": (4,), "S3": (0,), "S4": (5,)}
    assert by_sku(profiles.sku_week_sales(spark, prepared)) == {"S1": (3,), "S2": (0,), "S3": (0,), "S4": (0,)}
    spread = by_sku(profiles.sku_sales_mean_std(spark, prepared))
    assert set(spread) == {"S1", "S2", "S4"}
    assert [*spread["S1"], *spread["S2"], *spread["S4"]] == pytest.approx([27.5, 40.068691, 6.666667, 2.516611, 5, 0], abs=1e-6)
    envelope = by_sku(profiles.sku_weekly_envelope(spark, prepared))
    assert [v for s in ("S1", "S2", "S3", "S4") for v in envelope[s]] == pytest.approx(
        [1.539059, 8.687987, 0.181818, 1.142842, 0, 0, 0.045455, 0.476731], abs=1e-6)
    assert profiles.mean_of_weekly_means(spark, prepared).first()[0] is None

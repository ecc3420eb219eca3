"""Units during and before promotions."""

import datetime as dt

import pytest

from conftest import assert_same_rows, scale_dir
from demandcast.operators.promotions import promotion_uplift
from demandcast.operators.sales import spine_of
from demandcast.plans import promotions
from demandcast.sources import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_uplift_matches_sql(spark, scale):
    d = scale_dir(scale)
    assert_same_rows(promotions.promotion_uplift(spark, d), promotions.PROMOTION_UPLIFT_SQL, d)


def test_many_overlapping_promotions_of_one_goods(spark):
    """Made-up sales of a unit a day; every promotion sees its own days and as many before."""
    first = dt.date(2017, 6, 1)
    sales = spark.createDataFrame([(int((first + dt.timedelta(d)).strftime("%Y%m%d")), "G", "S", 1, "1.00", "1.00")
                                   for d in range(60)], "data_date int, goods_id string, sku_id string, goods_num long, "
                                                        "goods_price string, orginal_shop_price string")
    promos = [(a, b) for a in range(60) for b in range(a - 1, 60)]
    table = spark.createDataFrame([("G", 2.0, 1.0, str(first + dt.timedelta(a)), str(first + dt.timedelta(b))) for a, b in promos],
                                  "goods_id string, shop_price double, promote_price double, promote_start_time string, promote_end_time string")
    got = {((r["start_date"] - first).days, (r["end_date"] - first).days): r for r in promotion_uplift(sales, table).collect()}
    assert set(got) == {(a, b) for a, b in promos if b >= a}
    for (a, b), r in got.items():
        assert (r["day_count"], r["promo_units"], r["before_units"]) == (b - a + 1, b - a + 1, min(a, b - a + 1))
        assert r["uplift"] == (r["promo_units"] / r["before_units"] if a else None)

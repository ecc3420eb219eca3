"""Profile and unit-total jobs against their reference SQL."""

import pytest

from conftest import assert_same_rows, scale_dir
from demandcast.plans import profiles

CASES = [
    (profiles.sku_daily_sales, profiles.SKU_DAILY_SALES_SQL),
    (profiles.goods_daily_traffic, profiles.GOODS_DAILY_TRAFFIC_SQL),
    (profiles.sku_week_sales, profiles.SKU_WEEK_SALES_SQL),
    (profiles.sku_range_sales, profiles.SKU_RANGE_SALES_SQL),
    (profiles.sku_sales_mean_std, profiles.SKU_SALES_MEAN_STD_SQL),
    (profiles.label_table_all_anchors, profiles.LABEL_TABLE_ALL_ANCHORS_SQL),
    (profiles.week_bucket_calendar, profiles.WEEK_BUCKET_CALENDAR_SQL),
    (profiles.weekly_sales_mean, profiles.WEEKLY_SALES_MEAN_SQL),
    (profiles.mean_of_weekly_means, profiles.MEAN_OF_WEEKLY_MEANS_SQL),
    (profiles.monthly_sales_mean_var, profiles.MONTHLY_SALES_MEAN_VAR_SQL),
    (profiles.sku_weekly_stats, profiles.SKU_WEEKLY_STATS_SQL),
    (profiles.weekly_sku_sales_matrix, profiles.WEEKLY_SKU_SALES_MATRIX_SQL),
    (profiles.sku_weekly_envelope, profiles.SKU_WEEKLY_ENVELOPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


def test_wide_stats_match_sql(spark):
    d = scale_dir("sf0.001")
    assert_same_rows(profiles.sku_weekly_stats_wide(spark, d), profiles.SKU_WEEKLY_STATS_WIDE_SQL, d)

"""Sales and traffic profiles: daily compaction, unit totals, weekly and monthly statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import profiles, sales
from demandcast.operators.calendar import ForecastCalendar
from demandcast.plans.sql import BUCKETS_CTE, MONTHS_CTE, SPINE_CTE, TYPED_SALES_CTE, with_ctes
from demandcast.sources import read_table


def _sales(spark, data_dir):
    return read_table(spark, data_dir, "goodsale")


def _spine(spark, data_dir):
    return sales.spine_of(read_table(spark, data_dir, "submit_example"))


def sku_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per SKU and day with units and number of sale records."""
    return sales.sku_daily_sales(_sales(spark, data_dir))


SKU_DAILY_SALES_SQL = with_ctes(TYPED_SALES_CTE) + """
SELECT sku_id, data_date, SUM(goods_num)::BIGINT AS goods_num, COUNT(*)::BIGINT AS records
FROM sales GROUP BY sku_id, data_date"""


def goods_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows added up per goods and day."""
    return sales.goods_daily_traffic(read_table(spark, data_dir, "goodsdaily"))


GOODS_DAILY_TRAFFIC_SQL = """
SELECT goods_id, strptime(CAST(data_date AS VARCHAR), '%Y%m%d')::DATE AS data_date,
       SUM(COALESCE(goods_click, 0))::BIGINT AS goods_click, SUM(COALESCE(cart_click, 0))::BIGINT AS cart_click,
       SUM(COALESCE(favorites_click, 0))::BIGINT AS favorites_click, SUM(COALESCE(sales_uv, 0))::BIGINT AS sales_uv,
       COUNT(*)::BIGINT AS row_count
FROM goodsdaily GROUP BY 1, 2"""


def sku_week_sales(spark: SparkSession, data_dir: str, week_end: dt.date = dt.date(2018, 2, 15)) -> DataFrame:
    """Units per spine SKU in the seven days before ``week_end``; 0 when none."""
    return sales.units_in_range(_sales(spark, data_dir), _spine(spark, data_dir),
                                week_end - dt.timedelta(days=7), week_end, fill_zero=True)


SKU_WEEK_SALES_SQL = with_ctes(TYPED_SALES_CTE, SPINE_CTE) + """
SELECT s.sku_id, COALESCE(SUM(t.goods_num), 0)::BIGINT AS goods_num
FROM spine s LEFT JOIN sales t ON t.sku_id = s.sku_id
  AND t.data_date >= DATE '2018-02-08' AND t.data_date < DATE '2018-02-15'
GROUP BY s.sku_id"""


def sku_range_sales(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2017, 5, 1),
                    end: dt.date = dt.date(2017, 5, 8)) -> DataFrame:
    """Units per spine SKU in ``[start, end)``; null where the SKU has no sale in it."""
    return sales.units_in_range(_sales(spark, data_dir), _spine(spark, data_dir), start, end, fill_zero=False)


SKU_RANGE_SALES_SQL = with_ctes(TYPED_SALES_CTE, SPINE_CTE) + """
SELECT s.sku_id, SUM(t.goods_num)::BIGINT AS goods_num
FROM spine s LEFT JOIN sales t ON t.sku_id = s.sku_id
  AND t.data_date >= DATE '2017-05-01' AND t.data_date < DATE '2017-05-08'
GROUP BY s.sku_id"""


def sku_sales_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean and sample deviation of units per sale record, per SKU that sold."""
    return sales.sku_sales_mean_std(_sales(spark, data_dir))


SKU_SALES_MEAN_STD_SQL = with_ctes(TYPED_SALES_CTE) + """
SELECT sku_id, AVG(goods_num) AS sku_mean, COALESCE(STDDEV_SAMP(goods_num), 0) AS sku_std
FROM sales GROUP BY sku_id"""


def label_table_all_anchors(spark: SparkSession, data_dir: str, lead_days: int = 45,
                            calendar: ForecastCalendar | None = None) -> DataFrame:
    """Per calendar anchor and spine SKU: units in the week ending ``lead_days`` after the anchor."""
    cal = calendar or ForecastCalendar()
    return sales.labels_for_anchors(_sales(spark, data_dir), _spine(spark, data_dir),
                                    cal.all_anchors(), lead_days)


LABEL_TABLE_ALL_ANCHORS_SQL = with_ctes(TYPED_SALES_CTE, SPINE_CTE) + """,
anchors AS (
  SELECT a AS anchor, CAST(a + 45 AS DATE) AS label_end FROM (VALUES
    (DATE '2018-01-01'), (DATE '2018-01-08'), (DATE '2018-01-15'), (DATE '2018-01-22'), (DATE '2018-01-29'),
    (DATE '2018-02-16'), (DATE '2018-02-23'), (DATE '2018-03-02'), (DATE '2018-03-09'), (DATE '2018-03-16'),
    (DATE '2018-03-23')) t(a)
)
SELECT a.anchor, s.sku_id, a.label_end, COALESCE(SUM(t.goods_num), 0)::BIGINT AS goods_num
FROM anchors a CROSS JOIN spine s
LEFT JOIN sales t ON t.sku_id = s.sku_id AND t.data_date >= a.label_end - 7 AND t.data_date < a.label_end
GROUP BY a.anchor, s.sku_id, a.label_end"""


def week_bucket_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 55 statistics buckets with their bounds and number of sale records."""
    return profiles.week_bucket_rows(_sales(spark, data_dir))


WEEK_BUCKET_CALENDAR_SQL = with_ctes(TYPED_SALES_CTE, BUCKETS_CTE) + """
SELECT b.bucket_no, b.bucket_start, b.bucket_end, COUNT(s.data_date)::BIGINT AS sale_rows
FROM buckets b LEFT JOIN sales s ON s.data_date >= b.bucket_start AND s.data_date < b.bucket_end
GROUP BY 1, 2, 3"""


def weekly_sales_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per sale record in each weekly bucket, across all SKUs."""
    return profiles.weekly_sales_mean(_sales(spark, data_dir))


WEEKLY_SALES_MEAN_SQL = with_ctes(TYPED_SALES_CTE, BUCKETS_CTE) + """
SELECT b.bucket_start, AVG(s.goods_num) AS goods_num_mean
FROM buckets b LEFT JOIN sales s ON s.data_date >= b.bucket_start AND s.data_date < b.bucket_end
GROUP BY 1"""


def mean_of_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unweighted mean of the 55 weekly bucket means; null if a bucket is empty."""
    return profiles.mean_of_weekly_means(profiles.weekly_sales_mean(_sales(spark, data_dir)))


MEAN_OF_WEEKLY_MEANS_SQL = "WITH w AS (" + WEEKLY_SALES_MEAN_SQL + """)
SELECT CASE WHEN COUNT(goods_num_mean) = 55 THEN AVG(goods_num_mean) END AS week_mean FROM w"""


def monthly_sales_mean_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population variance of units per sale record for March 2017 to March 2018."""
    return profiles.monthly_sales_mean_var(_sales(spark, data_dir))


MONTHLY_SALES_MEAN_VAR_SQL = with_ctes(TYPED_SALES_CTE, MONTHS_CTE) + """
SELECT m.month_start, AVG(s.goods_num) AS goods_num_mean, VAR_POP(s.goods_num) AS goods_num_var
FROM months m LEFT JOIN sales s ON s.data_date >= m.month_start AND s.data_date < m.month_end
GROUP BY 1"""


def approx_monthly_units_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of units per sale record per month."""
    return profiles.monthly_units_quantiles(_sales(spark, data_dir))


def approx_weekly_selling_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct SKUs selling in each weekly bucket."""
    return profiles.weekly_selling_skus(_sales(spark, data_dir))


def sku_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine SKU and weekly bucket: mean and sample deviation of units per record, zero-filled."""
    return profiles.sku_weekly_stats(_sales(spark, data_dir), _spine(spark, data_dir))


STATS_CTE = """
stats AS (
  SELECT s.sku_id, b.bucket_start, AVG(t.goods_num) AS m, STDDEV_SAMP(t.goods_num) AS sd,
         SUM(t.goods_num) AS units, COUNT(*) AS records
  FROM sales t JOIN spine s ON s.sku_id = t.sku_id
  JOIN buckets b ON t.data_date >= b.bucket_start AND t.data_date < b.bucket_end
  GROUP BY 1, 2
)"""

GRID_CTE = """
grid AS (SELECT s.sku_id, b.bucket_start FROM spine s CROSS JOIN buckets b)"""

# The pooled weekly envelope: mean and sample deviation of every bucket's mean and deviation.
ENVELOPE_CTE = """
envelope AS (
  WITH long AS (
    SELECT g.sku_id, COALESCE(st.m, 0) AS sku_mean, COALESCE(st.sd, 0) AS sku_std
    FROM grid g LEFT JOIN stats st USING (sku_id, bucket_start)
  ),
  vals AS (SELECT sku_id, sku_mean AS v FROM long UNION ALL SELECT sku_id, sku_std FROM long)
  SELECT sku_id, AVG(v) AS sku_week_mean, STDDEV_SAMP(v) AS sku_week_std FROM vals GROUP BY sku_id
)"""

ENVELOPE_CTES = (TYPED_SALES_CTE, SPINE_CTE, BUCKETS_CTE, STATS_CTE, GRID_CTE, ENVELOPE_CTE)

SKU_WEEKLY_STATS_SQL = with_ctes(TYPED_SALES_CTE, SPINE_CTE, BUCKETS_CTE, STATS_CTE, GRID_CTE) + """
SELECT g.sku_id, g.bucket_start, COALESCE(st.m, 0) AS sku_mean, COALESCE(st.sd, 0) AS sku_std
FROM grid g LEFT JOIN stats st USING (sku_id, bucket_start)"""


def weekly_sku_sales_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine SKU and weekly bucket: units and number of records, zero-filled."""
    return profiles.weekly_sku_sales_matrix(_sales(spark, data_dir), _spine(spark, data_dir))


WEEKLY_SKU_SALES_MATRIX_SQL = with_ctes(TYPED_SALES_CTE, SPINE_CTE, BUCKETS_CTE, STATS_CTE, GRID_CTE) + """
SELECT g.sku_id, g.bucket_start, COALESCE(st.units, 0)::BIGINT AS goods_num,
       COALESCE(st.records, 0)::BIGINT AS records
FROM grid g LEFT JOIN stats st USING (sku_id, bucket_start)"""


def sku_weekly_stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine SKU: the 55 bucket means and 55 deviations as arrays in bucket order."""
    return profiles.sku_weekly_stats_wide(_sales(spark, data_dir), _spine(spark, data_dir))


def sku_weekly_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine SKU: mean and deviation pooled over its 110 weekly bucket values; sets the cap."""
    return profiles.sku_weekly_envelope(_sales(spark, data_dir), _spine(spark, data_dir))


SKU_WEEKLY_ENVELOPE_SQL = with_ctes(*ENVELOPE_CTES) + "SELECT * FROM envelope"

SKU_WEEKLY_STATS_WIDE_SQL = "WITH w AS (" + SKU_WEEKLY_STATS_SQL + """)
SELECT sku_id, list(sku_mean ORDER BY bucket_start) AS sku_mean, list(sku_std ORDER BY bucket_start) AS sku_std
FROM w GROUP BY sku_id"""

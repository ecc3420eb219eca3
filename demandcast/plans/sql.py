"""Shared pieces of the DuckDB reference SQL kept beside the jobs.

The reference SQL reads the raw tables as views named after them and states
each job's result independently of the Spark code; the tests compare the two.
"""

# Sale records typed as the sales cleaning does: day key to date, price text to DECIMAL(18,2).
TYPED_SALES_CTE = """
sales AS (
  SELECT strptime(CAST(data_date AS VARCHAR), '%Y%m%d')::DATE AS data_date,
         goods_id, sku_id, goods_num,
         CAST(trim(replace(goods_price, ',', '')) AS DECIMAL(18,2)) AS goods_price,
         CAST(trim(replace(orginal_shop_price, ',', '')) AS DECIMAL(18,2)) AS orginal_shop_price
  FROM goodsale
)"""

# Promotions with their date texts typed: dashes removed, first eight characters a yyyyMMdd day.
TYPED_PROMOTIONS_CTE = """
promos AS (
  SELECT goods_id, shop_price, promote_price,
         strptime(substr(replace(promote_start_time, '-', ''), 1, 8), '%Y%m%d')::DATE AS promote_start_time,
         strptime(substr(replace(promote_end_time, '-', ''), 1, 8), '%Y%m%d')::DATE AS promote_end_time
  FROM goods_promote
)"""

SPINE_CTE = """
spine AS (SELECT DISTINCT sku_id FROM submit_example)"""

# The 55 weekly statistics buckets from Wednesday 2017-03-01.
BUCKETS_CTE = """
buckets AS (
  SELECT CAST(b AS INTEGER) AS bucket_no,
         (DATE '2017-03-01' + CAST(7 * b AS INTEGER)) AS bucket_start,
         (DATE '2017-03-01' + CAST(7 * b + 7 AS INTEGER)) AS bucket_end
  FROM range(55) t(b)
)"""

MONTHS_CTE = """
months AS (
  SELECT CAST(DATE '2017-03-01' + INTERVAL (m) MONTH AS DATE) AS month_start,
         CAST(DATE '2017-03-01' + INTERVAL (m + 1) MONTH AS DATE) AS month_end
  FROM range(13) t(m)
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"

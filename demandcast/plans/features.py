"""Feature jobs: the parts of a window's features, the 26-feature block, and the feature store.

Window parameters default to anchor 2018-01-01 and five weeks, so the window
is ``[2017-11-27, 2018-01-01)``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions import safe_ratio
from demandcast.operators import features as feat
from demandcast.operators.calendar import ForecastCalendar, days
from demandcast.operators.cleaning import season_one_hot as one_hot, type_promotions
from demandcast.operators.sales import sales_between, spine_of
from demandcast.plans.sql import SPINE_CTE, TYPED_PROMOTIONS_CTE, TYPED_SALES_CTE, with_ctes
from demandcast.session import output_dir
from demandcast.sources.stores import write_per_anchor
from demandcast.sources.tables import inputs_mark
from demandcast.sources import load_inputs, read_table

DEFAULT_ANCHOR = dt.date(2018, 1, 1)
DEFAULT_WEEKS = 5


def _window(anchor: dt.date, weeks: int) -> feat.DayWindows:
    return feat.feature_windows([anchor], (weeks,))


def _drop_keys(df: DataFrame) -> DataFrame:
    return df.drop(*feat.WINDOW_KEYS)


def promotions_within_window(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR,
                             weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Typed promotions wholly contained in ``[anchor - 7 weeks, anchor)``, repeated rows kept."""
    promos = type_promotions(read_table(spark, data_dir, "goods_promote"))
    start = anchor - days(7 * weeks)
    return promos.where((F.col("promote_start_time") >= F.lit(start)) & (F.col("promote_end_time") < F.lit(anchor)))


def _window_sql(anchor: dt.date, weeks: int) -> tuple[str, str]:
    return f"DATE '{anchor - days(7 * weeks)}'", f"DATE '{anchor}'"


def promotions_within_window_sql(anchor: dt.date = DEFAULT_ANCHOR, weeks: int = DEFAULT_WEEKS) -> str:
    s, e = _window_sql(anchor, weeks)
    return with_ctes(TYPED_PROMOTIONS_CTE) + (
        f"SELECT * FROM promos WHERE promote_start_time >= {s} AND promote_end_time < {e}")


PROMOTIONS_WITHIN_WINDOW_SQL = promotions_within_window_sql()


def sku_sale_means(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR,
                   weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Per SKU selling in the window: mean units, paid price and list price per record, and their ratio."""
    per_sku = feat.sku_window_sales(read_table(spark, data_dir, "goodsale"), _window(anchor, weeks))
    return per_sku.select("sku_id", *feat.sale_means(F.col("n_rows"), F.col("units"),
                                                      F.col("price_sum"), F.col("list_sum")))


def sku_goods_units(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR,
                    weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Per goods and SKU in the window: the SKU's units, its whole goods' units and its share."""
    start = anchor - days(7 * weeks)
    sales = sales_between(read_table(spark, data_dir, "goodsale"), start, anchor).where(F.col("goods_id").isNotNull())
    pairs = sales.groupBy("goods_id", "sku_id").agg(F.sum("goods_num").alias("sku_num"))
    pairs = pairs.withColumn("goods_units", F.col("sku_num"))
    with_total = feat.with_goods_totals(pairs, [])
    return with_total.select("goods_id", "sku_id", "sku_num", F.col("goods_total").alias("goods_num"),
                             safe_ratio(F.col("sku_num"), F.col("goods_total")).alias("sku_sale_percent_in_goods"))


def goods_promo_features(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR,
                         weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Per goods: mean promotion price and mean discount over its promotions contained in the window."""
    return _drop_keys(feat.goods_window_promotions(read_table(spark, data_dir, "goods_promote"),
                                                   _window(anchor, weeks)))


def goods_traffic_features(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR,
                           weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Per goods with traffic in the window: click and buyer totals, click mix and clicks per buyer."""
    return _drop_keys(feat.goods_window_traffic(read_table(spark, data_dir, "goodsdaily"), _window(anchor, weeks)))


def goods_units_per_buyer(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR,
                          weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Per goods and SKU in the window: the goods' units per buyer, 0 without buyers."""
    units = sku_goods_units(spark, data_dir, anchor, weeks)
    traffic = goods_traffic_features(spark, data_dir, anchor, weeks).select("goods_id", "sales_uv")
    out = units.join(traffic, "goods_id", "left")
    return out.select("goods_id", "sku_id", safe_ratio(F.col("goods_num"), F.col("sales_uv")).alias("goods_num_per_uv"))


def season_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each goods' season as five fixed indicators; fails on a bad season or repeated goods."""
    return one_hot(read_table(spark, data_dir, "goodsinfo"))


SEASON_ONE_HOT_SQL = "SELECT goods_id, " + ", ".join(
    f"CASE WHEN goods_season = {k} THEN 1.0 ELSE 0.0 END::DOUBLE AS season_{k}" for k in range(5)) + " FROM goodsinfo"


def _inputs(spark: SparkSession, data_dir: str, windows: feat.DayWindows) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return feat.window_inputs(inp.goodsale, inp.goodsdaily, inp.goods_promote, inp.goodsinfo,
                              spine_of(inp.submit_example), windows)


def _blocks(spark: SparkSession, data_dir: str, windows: feat.DayWindows) -> DataFrame:
    return feat.feature_blocks(_inputs(spark, data_dir, windows))


def sku_feature_block(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR,
                      weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """The 26 features of every spine SKU for one window."""
    return _drop_keys(_blocks(spark, data_dir, _window(anchor, weeks)))


def multi_window_features(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """The 26 features of every spine SKU over the 5, 6, 7 and 8 week windows before ``anchor``."""
    blocks = _blocks(spark, data_dir, feat.feature_windows([anchor]))
    return blocks.select("sku_id", "window_size", *feat.FEATURES)


def multi_window_features_wide(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR) -> DataFrame:
    """One array of 104 features per spine SKU: window sizes in order, features in block order."""
    return feat.wide_features(_inputs(spark, data_dir, feat.feature_windows([anchor]))).drop("anchor")


def store_path(spark: SparkSession, data_dir: str, base: str) -> str:
    """The feature store in ``base`` for the inputs as they are now; changed inputs get one of their own."""
    return os.path.join(base, f"inputs-{inputs_mark(spark, data_dir)}")


def stored_anchors(spark: SparkSession, path: str) -> set[dt.date]:
    """Anchors already present in a feature store; empty when there is no store yet."""
    try:
        rows = spark.read.parquet(path).select("anchor").distinct().collect()
    except AnalysisException:
        return set()
    return {r["anchor"] if isinstance(r["anchor"], dt.date) else dt.date.fromisoformat(str(r["anchor"]))
            for r in rows}


def build_feature_store(spark: SparkSession, data_dir: str, path: str, anchors: list[dt.date]) -> list[dt.date]:
    """Write the feature blocks of the anchors missing from the store at ``path``.

    The store is partitioned by anchor.  Anchors already stored are kept, and
    Spark adds the others once all of them are written, so a stopped run
    completes on restart without duplicates.  All missing anchors are built in
    one job.  Returns the anchors written.
    """
    present = stored_anchors(spark, path)
    todo = sorted(a for a in set(anchors) if a not in present)
    if todo:
        write_per_anchor(_blocks(spark, data_dir, feat.feature_windows(todo)), path, len(todo), mode="append")
    return todo


def read_feature_store(spark: SparkSession, path: str, anchors: list[dt.date] | None = None) -> DataFrame:
    store = spark.read.parquet(path)
    store = store.select(F.col("anchor").cast("date").alias("anchor"), F.col("window_size").cast("int"),
                         "sku_id", *feat.FEATURES)
    if anchors is not None:
        store = store.where(F.col("anchor").isin(*sorted(set(anchors))))
    return store


def feature_store_all_anchors(spark: SparkSession, data_dir: str, output: str | None = None,
                              calendar: ForecastCalendar | None = None) -> DataFrame:
    """Build and store the feature blocks of every calendar anchor; returns the stored rows."""
    cal = calendar or ForecastCalendar()
    path = store_path(spark, data_dir, output_dir(spark, "feature_store", output, data_dir))
    build_feature_store(spark, data_dir, path, cal.all_anchors())
    return read_feature_store(spark, path, cal.all_anchors())


def feature_drift_by_anchor(spark: SparkSession, data_dir: str, output: str | None = None,
                            calendar: ForecastCalendar | None = None) -> DataFrame:
    """Per anchor, window size and feature: row count, mean and share of zeros over the spine.

    A monitoring view of the feature store: an anchor whose inputs are
    missing or shifted shows as a jump in a feature's mean or zero share
    against its neighbours.  All 26 features are aggregated in one grouped
    pass with map-side partial sums (only ``anchors x window sizes`` groups),
    and only that small result is turned into one row per feature.
    """
    store = feature_store_all_anchors(spark, data_dir, output, calendar)
    keys = ["anchor", "window_size"]
    sums = store.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.avg(c).alias(f"mean__{c}") for c in feat.FEATURES],
        *[F.avg(F.when(F.col(c) == 0, 1.0).otherwise(0.0)).alias(f"zero__{c}") for c in feat.FEATURES])
    per_feature = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                 F.col(f"mean__{c}").alias("mean"), F.col(f"zero__{c}").alias("zero_share"))
        for i, c in enumerate(feat.FEATURES, start=1)]))
    long = sums.select(*keys, "row_count", per_feature.alias("_f"))
    return long.select("anchor", "window_size", F.col("_f.feature").alias("feature"),
                       F.col("_f.position").alias("position"), "row_count",
                       F.col("_f.mean").alias("mean"), F.col("_f.zero_share").alias("zero_share"))


def spine_coverage(spark: SparkSession, data_dir: str, anchor: dt.date = DEFAULT_ANCHOR,
                   weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Counts of spine SKUs with sales, and of those with promotions, traffic and buyers, in one window."""
    inp = load_inputs(spark, data_dir)
    spine = spine_of(inp.submit_example)
    start = anchor - days(7 * weeks)
    pairs = sales_between(inp.goodsale, start, anchor).select("sku_id", "goods_id").distinct().join(spine, "sku_id")
    windows = _window(anchor, weeks)
    promo_goods = _drop_keys(feat.goods_window_promotions(inp.goods_promote, windows)).select(
        "goods_id", F.lit(True).alias("_promo"))
    traffic = _drop_keys(feat.goods_window_traffic(inp.goodsdaily, windows)).select(
        "goods_id", F.lit(True).alias("_traffic"), (F.col("sales_uv") == 0).alias("_no_buyers"))
    flags = (pairs.join(promo_goods, "goods_id", "left").join(traffic, "goods_id", "left")
             .groupBy("sku_id").agg(F.max(F.coalesce("_promo", F.lit(False))).alias("promo"),
                                    F.max(F.coalesce("_traffic", F.lit(False))).alias("traffic"),
                                    F.max(F.coalesce(F.col("_traffic") & F.col("_no_buyers"), F.lit(False)))
                                    .alias("no_buyers")))
    counted = flags.agg(F.count(F.lit(1)).alias("with_sale"),
                        F.count(F.when(F.col("promo"), 1)).alias("with_sale_and_promo"),
                        F.count(F.when(F.col("traffic"), 1)).alias("with_sale_and_traffic"),
                        F.count(F.when(F.col("no_buyers"), 1)).alias("with_sale_traffic_no_buyers"))
    size = spine.agg(F.count(F.lit(1)).alias("spine_skus"))
    return size.crossJoin(counted).select(
        *[F.col(c).cast("bigint").alias(c) for c in
          ("spine_skus", "with_sale", "with_sale_and_promo", "with_sale_and_traffic", "with_sale_traffic_no_buyers")])


# ---------------------------------------------------------------- reference SQL

def _traffic_cte(s: str, e: str) -> str:
    return f"""
traffic AS (
  SELECT goods_id, SUM(COALESCE(goods_click, 0))::BIGINT AS gc, SUM(COALESCE(cart_click, 0))::BIGINT AS cc,
         SUM(COALESCE(favorites_click, 0))::BIGINT AS fc, SUM(COALESCE(sales_uv, 0))::BIGINT AS uv
  FROM goodsdaily
  WHERE strptime(CAST(data_date AS VARCHAR), '%Y%m%d')::DATE >= {s}
    AND strptime(CAST(data_date AS VARCHAR), '%Y%m%d')::DATE < {e}
  GROUP BY goods_id
)"""


def _promo_cte(s: str, e: str) -> str:
    return f"""
promo AS (
  SELECT goods_id, AVG(promote_price) AS ppm, AVG(shop_price) AS spm FROM promos
  WHERE promote_start_time >= {s} AND promote_end_time < {e} GROUP BY goods_id
)"""


def _ratio(a: str, b: str) -> str:
    return f"COALESCE(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0), 0)"


def goods_traffic_features_sql(anchor: dt.date = DEFAULT_ANCHOR, weeks: int = DEFAULT_WEEKS) -> str:
    s, e = _window_sql(anchor, weeks)
    return with_ctes(_traffic_cte(s, e)) + f"""
SELECT goods_id, gc AS goods_click, cc AS cart_click, fc AS favorites_click, uv AS sales_uv,
       (gc + cc + fc)::BIGINT AS total_click,
       {_ratio('gc', 'gc + cc + fc')} AS goods_click_percent, {_ratio('cc', 'gc + cc + fc')} AS goods_cart_click_percent,
       {_ratio('fc', 'gc + cc + fc')} AS goods_fav_click_percent,
       {_ratio('gc', 'uv')} AS goods_click_per_uv, {_ratio('cc', 'uv')} AS goods_cart_click_per_uv,
       {_ratio('fc', 'uv')} AS goods_fav_click_per_uv
FROM traffic"""


GOODS_TRAFFIC_FEATURES_SQL = goods_traffic_features_sql()


def goods_promo_features_sql(anchor: dt.date = DEFAULT_ANCHOR, weeks: int = DEFAULT_WEEKS) -> str:
    s, e = _window_sql(anchor, weeks)
    return with_ctes(TYPED_PROMOTIONS_CTE, _promo_cte(s, e)) + """
SELECT goods_id, ppm AS promote_price_mean, ppm / (spm + 0.001) AS promote_discount_mean FROM promo"""


GOODS_PROMO_FEATURES_SQL = goods_promo_features_sql()


def _win_sales_cte(s: str, e: str) -> str:
    return f"""
win AS (SELECT * FROM sales WHERE data_date >= {s} AND data_date < {e})"""


def sku_sale_means_sql(anchor: dt.date = DEFAULT_ANCHOR, weeks: int = DEFAULT_WEEKS) -> str:
    s, e = _window_sql(anchor, weeks)
    return with_ctes(TYPED_SALES_CTE, _win_sales_cte(s, e)) + """
SELECT sku_id, AVG(goods_num) AS goods_num_mean, AVG(goods_price::DOUBLE) AS goods_price_mean,
       AVG(orginal_shop_price::DOUBLE) AS orginal_shop_price_mean,
       AVG(goods_price::DOUBLE) / (AVG(orginal_shop_price::DOUBLE) + 0.001) AS sku_discount
FROM win GROUP BY sku_id"""


SKU_SALE_MEANS_SQL = sku_sale_means_sql()


def sku_goods_units_sql(anchor: dt.date = DEFAULT_ANCHOR, weeks: int = DEFAULT_WEEKS) -> str:
    s, e = _window_sql(anchor, weeks)
    return with_ctes(TYPED_SALES_CTE, _win_sales_cte(s, e)) + f""",
pairs AS (SELECT goods_id, sku_id, SUM(goods_num)::BIGINT AS sku_num FROM win WHERE goods_id IS NOT NULL
          GROUP BY goods_id, sku_id),
tot AS (SELECT goods_id, SUM(sku_num)::BIGINT AS goods_num FROM pairs GROUP BY goods_id)
SELECT p.goods_id, p.sku_id, p.sku_num, t.goods_num, {_ratio('p.sku_num', 't.goods_num')} AS sku_sale_percent_in_goods
FROM pairs p JOIN tot t USING (goods_id)"""


SKU_GOODS_UNITS_SQL = sku_goods_units_sql()


def goods_units_per_buyer_sql(anchor: dt.date = DEFAULT_ANCHOR, weeks: int = DEFAULT_WEEKS) -> str:
    s, e = _window_sql(anchor, weeks)
    return with_ctes(TYPED_SALES_CTE, _win_sales_cte(s, e), _traffic_cte(s, e)) + f""",
pairs AS (SELECT goods_id, sku_id FROM win WHERE goods_id IS NOT NULL GROUP BY goods_id, sku_id),
tot AS (SELECT goods_id, SUM(goods_num) AS goods_num FROM win WHERE goods_id IS NOT NULL GROUP BY goods_id)
SELECT p.goods_id, p.sku_id, {_ratio('t.goods_num', 'tr.uv')} AS goods_num_per_uv
FROM pairs p JOIN tot t USING (goods_id) LEFT JOIN traffic tr USING (goods_id)"""


GOODS_UNITS_PER_BUYER_SQL = goods_units_per_buyer_sql()


def _feature_select(window_size_col: str = "") -> str:
    has = "k.goods_id IS NOT NULL"

    def g(expr: str) -> str:
        return f"CASE WHEN {has} THEN COALESCE(CAST({expr} AS DOUBLE), 0) ELSE 0 END"

    total = "(t.gc + t.cc + t.fc)"
    cols = [
        "COALESCE(k.gm, 0)::DOUBLE AS goods_num_mean", "COALESCE(k.pm, 0)::DOUBLE AS goods_price_mean",
        "COALESCE(k.lm, 0)::DOUBLE AS orginal_shop_price_mean",
        "COALESCE(k.pm / (k.lm + 0.001), 0)::DOUBLE AS sku_discount",
        f"{g('COALESCE(k.su, 0)')} AS sku_num", f"{g('gt.gt')} AS goods_num",
        f"{g(_ratio('COALESCE(k.su, 0)', 'gt.gt'))} AS sku_sale_percent_in_goods",
        f"{g('p.ppm')} AS promote_price_mean", f"{g('p.ppm / (p.spm + 0.001)')} AS promote_discount_mean",
        f"{g('t.gc')} AS goods_click", f"{g('t.cc')} AS cart_click", f"{g('t.fc')} AS favorites_click",
        f"{g('t.uv')} AS sales_uv", f"{g(total)} AS total_click",
        f"{g(_ratio('t.gc', total))} AS goods_click_percent", f"{g(_ratio('t.cc', total))} AS goods_cart_click_percent",
        f"{g(_ratio('t.fc', total))} AS goods_fav_click_percent",
        f"{g(_ratio('t.gc', 't.uv'))} AS goods_click_per_uv", f"{g(_ratio('t.cc', 't.uv'))} AS goods_cart_click_per_uv",
        f"{g(_ratio('t.fc', 't.uv'))} AS goods_fav_click_per_uv",
        f"{g(_ratio('gt.gt', 't.uv'))} AS goods_num_per_uv",
    ] + [f"{g(f'CASE WHEN se.goods_season = {k} THEN 1.0 ELSE 0.0 END')} AS season_{k}" for k in range(5)]
    prefix = f"{window_size_col} AS window_size, " if window_size_col else ""
    return "SELECT s.sku_id, " + prefix + ",\n  ".join(cols)


def sku_feature_block_sql(anchor: dt.date = DEFAULT_ANCHOR, weeks: int = DEFAULT_WEEKS,
                          with_window_size: bool = False) -> str:
    s, e = _window_sql(anchor, weeks)
    sel = _feature_select(str(weeks) if with_window_size else "")
    return with_ctes(TYPED_SALES_CTE, TYPED_PROMOTIONS_CTE, SPINE_CTE, _win_sales_cte(s, e),
                     _promo_cte(s, e), _traffic_cte(s, e)) + f""",
k AS (SELECT sku_id, AVG(goods_num) AS gm, AVG(goods_price::DOUBLE) AS pm, AVG(orginal_shop_price::DOUBLE) AS lm,
             SUM(CASE WHEN goods_id IS NOT NULL THEN goods_num END) AS su, MIN(goods_id) AS goods_id
      FROM win GROUP BY sku_id),
gt AS (SELECT goods_id, SUM(goods_num) AS gt FROM win WHERE goods_id IS NOT NULL GROUP BY goods_id)
{sel}
FROM spine s LEFT JOIN k USING (sku_id)
LEFT JOIN gt ON gt.goods_id = k.goods_id LEFT JOIN promo p ON p.goods_id = k.goods_id
LEFT JOIN traffic t ON t.goods_id = k.goods_id LEFT JOIN goodsinfo se ON se.goods_id = k.goods_id"""


SKU_FEATURE_BLOCK_SQL = sku_feature_block_sql()


def multi_window_features_sql(anchor: dt.date = DEFAULT_ANCHOR) -> str:
    parts = [f"SELECT * FROM ({sku_feature_block_sql(anchor, w, with_window_size=True)})" for w in feat.WINDOW_WEEKS]
    return "\nUNION ALL\n".join(parts)


MULTI_WINDOW_FEATURES_SQL = multi_window_features_sql()


def spine_coverage_sql(anchor: dt.date = DEFAULT_ANCHOR, weeks: int = DEFAULT_WEEKS) -> str:
    s, e = _window_sql(anchor, weeks)
    return with_ctes(TYPED_SALES_CTE, TYPED_PROMOTIONS_CTE, SPINE_CTE, _win_sales_cte(s, e),
                     _promo_cte(s, e), _traffic_cte(s, e)) + """,
pairs AS (SELECT DISTINCT w.sku_id, w.goods_id FROM win w JOIN spine s USING (sku_id)),
flags AS (
  SELECT p.sku_id, bool_or(pr.goods_id IS NOT NULL) AS promo, bool_or(t.goods_id IS NOT NULL) AS traffic,
         bool_or(t.goods_id IS NOT NULL AND t.uv = 0) AS no_buyers
  FROM pairs p LEFT JOIN promo pr ON pr.goods_id = p.goods_id LEFT JOIN traffic t ON t.goods_id = p.goods_id
  GROUP BY p.sku_id
)
SELECT (SELECT COUNT(*) FROM spine)::BIGINT AS spine_skus, COUNT(*)::BIGINT AS with_sale,
       COUNT(*) FILTER (WHERE promo)::BIGINT AS with_sale_and_promo,
       COUNT(*) FILTER (WHERE traffic)::BIGINT AS with_sale_and_traffic,
       COUNT(*) FILTER (WHERE no_buyers)::BIGINT AS with_sale_traffic_no_buyers
FROM flags"""


SPINE_COVERAGE_SQL = spine_coverage_sql()


def multi_window_features_wide_sql(anchor: dt.date = DEFAULT_ANCHOR) -> str:
    cols = ", ".join(feat.FEATURES)
    return (f"SELECT sku_id, flatten(list([{cols}] ORDER BY window_size)) AS features\n"
            f"FROM ({multi_window_features_sql(anchor)}) mw GROUP BY sku_id")


MULTI_WINDOW_FEATURES_WIDE_SQL = multi_window_features_wide_sql()

"""Feature jobs against their reference SQL, plus the laws the feature layout promises."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from conftest import assert_same_rows, scale_dir
from demandcast.operators.features import FEATURES, feature_blocks, feature_windows, window_inputs
from demandcast.operators.sales import spine_of
from demandcast.operators.windows import DayWindows, expand_blocks, fold_day, tag_blocks
from demandcast.plans import features
from demandcast.sources import load_inputs
from demandcast.sources.schemas import GOODSALE_RAW
from demandcast.sources.stores import write_per_anchor

CASES = [
    (features.promotions_within_window, features.PROMOTIONS_WITHIN_WINDOW_SQL),
    (features.sku_sale_means, features.SKU_SALE_MEANS_SQL),
    (features.sku_goods_units, features.SKU_GOODS_UNITS_SQL),
    (features.goods_promo_features, features.GOODS_PROMO_FEATURES_SQL),
    (features.goods_traffic_features, features.GOODS_TRAFFIC_FEATURES_SQL),
    (features.goods_units_per_buyer, features.GOODS_UNITS_PER_BUYER_SQL),
    (features.season_one_hot, features.SEASON_ONE_HOT_SQL),
    (features.sku_feature_block, features.SKU_FEATURE_BLOCK_SQL),
    (features.multi_window_features, features.MULTI_WINDOW_FEATURES_SQL),
    (features.spine_coverage, features.SPINE_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = scale_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


def test_other_anchor_matches_sql(spark):
    d = scale_dir("sf0.001")
    anchor = dt.date(2018, 3, 9)
    assert_same_rows(features.sku_feature_block(spark, d, anchor=anchor, weeks=7),
                     features.sku_feature_block_sql(anchor, 7), d)


def test_wide_layout_flattens_long_blocks(spark):
    d = scale_dir("sf0.001")
    long = {(r["sku_id"], r["window_size"]): [r[c] for c in FEATURES]
            for r in features.multi_window_features(spark, d).collect()}
    wide = features.multi_window_features_wide(spark, d).collect()
    assert len(wide) == len({k[0] for k in long})
    for r in wide:
        expect = [v for w in (5, 6, 7, 8) for v in long[(r["sku_id"], w)]]
        assert list(r["features"]) == expect


def test_feature_store_restart_keeps_written_anchors(spark, out_dir):
    d = scale_dir("sf0.001")
    anchors = [dt.date(2018, 1, 1), dt.date(2018, 2, 16)]
    assert features.build_feature_store(spark, d, out_dir, anchors[:1]) == anchors[:1]
    assert features.build_feature_store(spark, d, out_dir, anchors) == anchors[1:]
    assert features.build_feature_store(spark, d, out_dir, anchors) == []
    store = features.read_feature_store(spark, out_dir)
    counts = store.groupBy("anchor", "window_size", "sku_id").count()
    assert counts.where(F.col("count") > 1).count() == 0
    spine = spark.read.parquet(f"{d}/submit_example.parquet").select("sku_id").distinct().count()
    assert store.count() == spine * 4 * len(anchors)
    fresh = features.multi_window_features(spark, d, anchor=anchors[1])
    stored = store.where(F.col("anchor") == anchors[1]).drop("anchor")
    assert fresh.exceptAll(stored.select(fresh.columns)).count() == 0


def test_features_are_not_moved_once_computed(spark, out_dir):
    inp = load_inputs(spark, scale_dir("sf0.001"))
    anchors = [dt.date(2018, 1, 1), dt.date(2018, 2, 16)]
    rows = feature_blocks(window_inputs(inp.goodsale, inp.goodsdaily, inp.goods_promote, inp.goodsinfo,
                                        spine_of(inp.submit_example), feature_windows(anchors)))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if " Exchange hashpartitioning" in line]
    # Rows per window exist only between the moves: none is dealt out by anchor or window size.
    assert moved and not [line for line in moved if "anchor#" in line or "window_size#" in line]


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_no_hash_table_or_sort_holds_rows_per_window(spark):
    inp = load_inputs(spark, scale_dir("sf0.001"))
    rows = window_inputs(inp.goodsale, inp.goodsdaily, inp.goods_promote, inp.goodsinfo,
                         spine_of(inp.submit_example), feature_windows([dt.date(2018, 1, 1), dt.date(2018, 2, 16)]))
    held = [line for line in _plan(rows).splitlines() if "Aggregate(" in line or " Sort [" in line]
    assert held and not [line for line in held if "anchor#" in line or "window_size#" in line]


def test_rows_are_gathered_over_a_set_number_of_tasks(spark):
    inp = load_inputs(spark, scale_dir("sf0.001"))
    plan = _plan(window_inputs(inp.goodsale, inp.goodsdaily, inp.goods_promote, inp.goodsinfo,
                               spine_of(inp.submit_example), feature_windows([dt.date(2018, 1, 1), dt.date(2018, 2, 16)])))
    # Sales by SKU and by goods, promotions and traffic; partitions are not merged by their packed size.
    assert plan.count("REPARTITION_BY_NUM") == 4 and "REPARTITION_BY_COL" not in plan


def test_anchors_are_written_without_sorting_rows(spark, out_dir):
    rows = spark.range(40).selectExpr("id", "date_add(date'2018-01-01', int(id % 4)) AS anchor")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_per_anchor(rows, f"{out_dir}/store", 4)
    written = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in written and "Sort" not in written
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    assert spark.read.parquet(f"{out_dir}/store").groupBy("anchor").count().toPandas()["count"].tolist() == [10] * 4


def test_sku_that_changes_its_goods_has_those_of_each_anchor(spark):
    sales = spark.createDataFrame([(20171220, "a", "s", 2, "1.00", "1.00"), (20180501, "b", "s", 3, "1.00", "1.00"),
                                   (20180501, "b", "t", 4, "1.00", "1.00"), (20171221, None, "u", 5, "1.00", "1.00")],
                                  GOODSALE_RAW)
    inp = load_inputs(spark, scale_dir("sf0.001"))
    info = spark.createDataFrame([("a", "", 1), ("b", "", 2)], inp.goodsinfo.schema)
    spine = spark.createDataFrame([("s",), ("u",), ("v",)], "sku_id string")
    anchors = [dt.date(2018, 1, 1), dt.date(2018, 3, 1), dt.date(2018, 5, 7)]
    rows = feature_blocks(window_inputs(sales, inp.goodsdaily, inp.goods_promote, info, spine, feature_windows(anchors)))
    got = {(r["sku_id"], r["anchor"]): (r["goods_num_mean"], r["sku_num"], r["goods_num"], r["season_1"], r["season_2"])
           for r in rows.where("window_size = 5").collect()}
    none = (0, 0, 0, 0, 0)
    assert got == {("s", anchors[0]): (2, 2, 2, 1, 0), ("s", anchors[1]): none, ("s", anchors[2]): (3, 3, 7, 0, 1),
                   ("u", anchors[0]): (5, 0, 0, 0, 0), ("u", anchors[1]): none, ("u", anchors[2]): none,
                   **{("v", a): none for a in anchors}}
    assert rows.count() == 3 * 3 * 4


def test_wide_matches_sql(spark):
    d = scale_dir("sf0.001")
    assert_same_rows(features.multi_window_features_wide(spark, d), features.MULTI_WINDOW_FEATURES_WIDE_SQL, d)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feature_drift_matches_store_rows(spark, out_dir, scale):
    d = scale_dir(scale)
    drift = features.feature_drift_by_anchor(spark, d, output=out_dir).toPandas()
    store = features.read_feature_store(spark, out_dir).toPandas()
    spine = spark.read.parquet(f"{d}/submit_example.parquet").select("sku_id").distinct().count()
    assert len(drift) == 11 * 4 * len(FEATURES)
    assert (drift["row_count"] == spine).all()
    for (anchor, window_size), part in store.groupby(["anchor", "window_size"]):
        got = drift[(drift["anchor"] == anchor) & (drift["window_size"] == window_size)].set_index("feature")
        for position, name in enumerate(FEATURES, start=1):
            assert got.loc[name, "position"] == position
            assert got.loc[name, "mean"] == pytest.approx(part[name].mean(), rel=1e-9, abs=1e-12)
            assert got.loc[name, "zero_share"] == pytest.approx((part[name] == 0).mean(), rel=1e-9, abs=1e-12)


def test_default_folders_are_kept_apart_per_input(spark, out_dir):
    from demandcast.session import OUTPUT_DIR_CONF, output_dir
    spark.conf.set(OUTPUT_DIR_CONF, out_dir)
    try:
        small, odd = scale_dir("sf0.001"), scale_dir("odd")
        assert output_dir(spark, "feature_store", None, small) == output_dir(spark, "feature_store", None, small + "/")
        assert output_dir(spark, "feature_store", None, small) != output_dir(spark, "feature_store", None, odd)
        assert output_dir(spark, "feature_store", "/explicit", small) == "/explicit"
        for d in (small, odd):
            spine = spark.read.parquet(f"{d}/submit_example.parquet").select("sku_id").distinct().count()
            assert features.feature_store_all_anchors(spark, d).count() == spine * 11 * 4
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)


def test_folded_days_keep_the_sums_of_every_block(spark):
    # Two windows that start on different weekdays part the weeks twice.
    days = [dt.date(2018, 1, 1) + dt.timedelta(days=k) for k in range(28)]
    windows = DayWindows((StructField("name", StringType()),), ((("a",), days[0], days[14]), (("b",), days[4], days[25])))
    rows = spark.createDataFrame([(d, 1 << k) for k, d in enumerate(days)], "day date, n long")
    folded = rows.groupBy(fold_day("day", windows).alias("day")).agg(F.sum("n").alias("n"))

    def sums(frame):
        return {tuple(r) for r in expand_blocks(tag_blocks(frame, "day", windows), windows).groupBy("name").agg(F.sum("n")).collect()}

    assert folded.count() == 8
    assert sums(folded) == sums(rows) == {("a", sum(1 << k for k in range(14))), ("b", sum(1 << k for k in range(4, 25)))}

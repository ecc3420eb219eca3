"""The weekly models against a NumPy least-squares fit, and the forecast jobs' laws."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, scale_dir
from demandcast.operators import model
from demandcast.operators.calendar import ForecastCalendar
from demandcast.operators.sales import labels_for_anchors, with_labels
from demandcast.plans import forecast, profiles
from demandcast.sources import load_inputs


def test_fit_finds_smallest_norm_slopes_of_singular_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4)) * [1, 1e-5, 1, 1]
    x = np.column_stack([x, x[:, 0] + x[:, 2]])
    y = x @ [1, 3e4, -2, 0.5, 1] + 7 + rng.normal(size=60)
    rows = spark.createDataFrame([(1, float(b), a.tolist()) for a, b in zip(x, y)],
                                 "week_no int, label double, features array<double>").repartition(7)
    fit, = model.fit_weekly_models(rows, 5)
    want = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
    assert np.allclose(fit.coefficients, want, rtol=1e-6)
    assert (fit.rank, fit.row_count) == (4, 60)
    assert math.isclose(fit.intercept, y.mean() - x.mean(axis=0) @ want, rel_tol=1e-9)


def test_l2_normalize_rows(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), ([-2.0, 0.0],)], "f array<double>")
    got = [r["n"] for r in model.with_l2_normalized(df, "f", "n").collect()]
    assert got == [[0.6, 0.8], [0.0, 0.0], [-1.0, 0.0]]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def run_sf001(spark, request):
    import tempfile
    return forecast.ForecastRun(spark, scale_dir(request.param), work=tempfile.mkdtemp(prefix="demandcast-run-"))


def _numpy_models(run):
    train = run.examples("train").select("week_no", "label", "normalized").toPandas()
    out = {}
    for k, part in train.groupby("week_no"):
        x = np.vstack(part["normalized"].to_numpy())
        y = part["label"].to_numpy(dtype=float)
        mu, ymu = x.mean(axis=0), y.mean()
        b = np.linalg.lstsq(x - mu, y - ymu, rcond=None)[0]
        out[int(k)] = (ymu - mu @ b, b, float(np.mean((y - (ymu + (x - mu) @ b)) ** 2)))
    return out


def test_fit_matches_numpy(spark, run_sf001):
    want = _numpy_models(run_sf001)
    report = {r["week_no"]: r for r in forecast.fit_weekly_models(spark, run_sf001.data_dir,
                                                                   output=run_sf001.work).collect()}
    for k, (_, _, mse) in want.items():
        assert math.isclose(report[k]["train_mse"], mse, rel_tol=1e-6)
        assert report[k]["row_count"] == run_sf001.spine.count()
    pred = run_sf001.examples("predict").select("week_no", "sku_id", "normalized").toPandas()
    got = {(r["week_no"], r["sku_id"]): r["forecast"] for r in run_sf001.predictions().collect()}
    worst = 0.0
    for rec in pred.itertuples(index=False):
        a, b, _ = want[int(rec.week_no)]
        expect = max(0.0, a + np.asarray(rec.normalized) @ b)
        worst = max(worst, abs(got[(rec.week_no, rec.sku_id)] - expect) / max(1.0, abs(expect)))
    assert worst < 1e-3


def test_normalized_rows_have_unit_or_zero_norm(spark):
    rows = forecast.l2_normalized_features(spark, scale_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        n = math.sqrt(sum(v * v for v in r["features"]))
        assert n == 0 or abs(n - 1) < 1e-9
        assert len(r["features"]) == 104


def test_forecast_calendar_matches_sql(spark):
    d = scale_dir("sf0.001")
    assert_same_rows(forecast.forecast_calendar(spark, d), forecast.FORECAST_CALENDAR_SQL, d)


def test_backtest_laws(spark, run_sf001):
    by_week = forecast.backtest_by_week(spark, run_sf001.data_dir, output=run_sf001.work).collect()
    total = forecast.backtest_error(spark, run_sf001.data_dir, output=run_sf001.work).collect()[0]["verify_mse"]
    assert sorted(r["week_no"] for r in by_week) == [1, 2, 3, 4, 5]
    assert math.isclose(sum(r["mse"] for r in by_week), total, rel_tol=1e-9)
    assert all(r["forecast_mean"] >= 0 for r in by_week)


def test_backtest_errors_by_sku_agree_with_backtest_and_cap(spark, run_sf001):
    d, work = run_sf001.data_dir, run_sf001.work
    rows = forecast.backtest_errors_by_sku(spark, d, output=work).toPandas()
    spine = run_sf001.spine.count()
    assert len(rows) == 5 * spine
    assert not rows.duplicated(["sku_id", "week_no"]).any()
    by_week = {r["week_no"]: r["mse"] for r in forecast.backtest_by_week(spark, d, output=work).collect()}
    for k, part in rows.groupby("week_no"):
        mse = float(np.mean((part["actual"] - part["forecast"]) ** 2))
        assert math.isclose(mse, by_week[int(k)], rel_tol=1e-9, abs_tol=1e-12)
    envelope = profiles.sku_weekly_envelope(spark, d).toPandas().set_index("sku_id")
    joined = rows.join(envelope, on="sku_id")
    cap = joined["sku_week_mean"] + 2.0 * joined["sku_week_std"]
    want = np.where(cap.notna() & (joined["forecast"] > cap), cap, joined["forecast"])
    assert np.allclose(joined["capped"].to_numpy(), want, rtol=1e-12, atol=1e-12)
    assert (rows["capped"] <= rows["forecast"] + 1e-12).all()


def test_sku_cap_hits_counts_lowered_forecasts(spark, run_sf001):
    d, work = run_sf001.data_dir, run_sf001.work
    got = {r["week_no"]: r for r in forecast.sku_cap_hits(spark, d, output=work).collect()}
    pred = run_sf001.predictions().toPandas()
    envelope = profiles.sku_weekly_envelope(spark, d).toPandas().set_index("sku_id")
    joined = pred.join(envelope, on="sku_id")
    cap = joined["sku_week_mean"] + 2.0 * joined["sku_week_std"]
    joined["cut"] = np.where(cap.notna() & (joined["forecast"] > cap), joined["forecast"] - cap, 0.0)
    assert sorted(got) == [1, 2, 3, 4, 5]
    for k, part in joined.groupby("week_no"):
        row = got[int(k)]
        assert row["sku_count"] == len(part) == run_sf001.spine.count()
        assert row["capped_skus"] == int((part["cut"] > 0).sum())
        assert row["units_removed"] == pytest.approx(part["cut"].sum(), rel=1e-9, abs=1e-9)
        assert row["forecast_units"] == pytest.approx(part["forecast"].sum(), rel=1e-9)


def test_forecast_by_goods_adds_up(spark, run_sf001):
    d, work = run_sf001.data_dir, run_sf001.work
    got = forecast.forecast_by_goods(spark, d, output=work).toPandas()
    relation = spark.read.parquet(f"{d}/goods_sku_relation.parquet").toPandas().drop_duplicates("sku_id")
    whole = run_sf001.forecast_wide().toPandas().merge(relation[["sku_id", "goods_id"]], how="left", on="sku_id")
    want = whole.groupby("goods_id", dropna=False).agg(sku_count=("sku_id", "size"), week3=("week3", "sum"))
    assert len(got) == len(want) and got["sku_count"].sum() == len(whole)
    both = got.dropna(subset="goods_id").set_index("goods_id").join(want, rsuffix="_want")
    assert (both["sku_count"] == both["sku_count_want"]).all()
    assert both["week3"].to_numpy() == pytest.approx(both["week3_want"].to_numpy())


def test_weekly_forecast_writes_outputs(spark, out_dir):
    d = scale_dir("sf0.001")
    fc = forecast.weekly_forecast(spark, d, output=out_dir)
    assert fc.columns == ["sku_id", "week1", "week2", "week3", "week4", "week5"]
    spine = spark.read.parquet(f"{d}/submit_example.parquet").select("sku_id").distinct().count()
    assert fc.count() == spine
    for name in ("forecast", "capped_forecast", "report"):
        assert os.path.isdir(os.path.join(out_dir, name))
    report = spark.read.json(os.path.join(out_dir, "report")).collect()[0]
    assert report["capped_mse_sum"] >= 0 and report["raw_mse_sum"] >= 0
    capped = spark.read.option("header", True).csv(os.path.join(out_dir, "capped_forecast"))
    assert capped.count() == spine
    again = forecast.weekly_forecast(spark, d, output=out_dir)
    assert again.count() == spine


def test_normalized_matches_sql(spark):
    d = scale_dir("sf0.001")
    assert_same_rows(forecast.l2_normalized_features(spark, d), forecast.L2_NORMALIZED_FEATURES_SQL, d)


def test_rolling_origin_matches_sql(spark, out_dir):
    d = scale_dir("sf0.001")
    assert_same_rows(forecast.rolling_origin_dataset(spark, d, output=out_dir), forecast.ROLLING_ORIGIN_DATASET_SQL, d)


def test_runs_sharing_a_folder_do_not_break_each_other(spark, out_dir):
    d = scale_dir("sf0.001")
    first = forecast.ForecastRun(spark, d, work=out_dir)
    before = first.predictions().count()
    second = forecast.ForecastRun(spark, d, work=out_dir)
    second.models()
    assert first.predictions().count() == before == second.spine.count() * 5


def test_backtest_without_inputs_starts_from_the_backtest(spark, run_sf001):
    d, work = run_sf001.data_dir, run_sf001.work
    got = {(r["left_out"], r["week_no"]): r["mse"] for r in forecast.backtest_without_inputs(spark, d, output=work).collect()}
    assert len(got) == 45
    for r in forecast.backtest_by_week(spark, d, output=work).collect():
        assert got["nothing", r["week_no"]] == pytest.approx(r["mse"], rel=1e-3)
    # Week 1 without traffic, fitted plainly.
    gone = [i for i in range(104) if 9 <= i % 26 < 21]
    x, y = {}, {}
    for role in ("train", "verify"):
        rows = run_sf001.examples(role).where("week_no = 1").toPandas()
        x[role], y[role] = np.vstack(rows["features"]), rows["label"].to_numpy(float)
        x[role][:, gone] = 0
        x[role] /= np.maximum(np.linalg.norm(x[role], axis=1, keepdims=True), 1e-300)
    slopes = np.linalg.lstsq(x["train"] - x["train"].mean(axis=0), y["train"] - y["train"].mean(), rcond=None)[0]
    fitted = np.maximum(y["train"].mean() + (x["verify"] - x["train"].mean(axis=0)) @ slopes, 0)
    assert got["traffic", 1] == pytest.approx(np.mean((y["verify"] - fitted) ** 2), rel=1e-3)


def test_forecast_range_holds_most_actual_units(spark, run_sf001):
    d, work = run_sf001.data_dir, run_sf001.work
    rows = forecast.forecast_range(spark, d, output=work).toPandas()
    assert len(rows) == 5 * run_sf001.spine.count()
    assert ((rows["low"] <= rows["forecast"]) & (rows["forecast"] <= rows["high"]) & (rows["low"] >= 0)).all()
    actual = run_sf001.examples("predict").select("sku_id", "week_no", "label").toPandas()
    both = rows.merge(actual, on=["sku_id", "week_no"])
    assert ((both["low"] <= both["label"]) & (both["label"] <= both["high"])).mean() > 0.8


def test_stored_examples_are_read_without_moving_rows(spark, out_dir):
    run = forecast.ForecastRun(spark, scale_dir("sf0.001"), work=out_dir)
    plans = [run.examples(role)._jdf.queryExecution().executedPlan().toString() for role in ("train", "verify")]
    assert not [plan for plan in plans if "Exchange hashpartitioning" in plan]
    # Sales and traffic are read where they are; no copy of them is kept.
    assert os.listdir(out_dir) == ["features"]


def test_models_store_the_features_of_training_anchors_only(spark, out_dir):
    assert forecast.weekly_model_coefficients(spark, scale_dir("sf0.001"), output=out_dir).count() == 5
    stored = spark.read.parquet(os.path.join(out_dir, "features")).select("anchor").distinct().collect()
    assert {str(r["anchor"]) for r in stored} == {str(a) for a in ForecastCalendar().train_anchors().values()}


def test_labels_move_once_per_sku(spark):
    sales = load_inputs(spark, scale_dir("sf0.001")).goodsale
    spine = sales.select("sku_id").distinct()
    anchors = ForecastCalendar().all_anchors()
    labelled = with_labels(spine, sales, anchors, 45)
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(sku_id" in plan and "hashpartitioning(anchor" not in plan and "_block" not in plan
    got = {(r["anchor"], r["sku_id"]): r["units"] or 0 for r in labelled.select("sku_id", F.explode("labels").alias("anchor", "units")).collect()}
    want = {(r["anchor"], r["sku_id"]): r["goods_num"] for r in labels_for_anchors(sales, spine, anchors, 45).collect()}
    assert got == want

"""Streaming ingestion: same result as the batch jobs, restarts without loss or duplicates."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest

from conftest import scale_dir
from demandcast.operators import cleaning, sales
from demandcast.plans.forecast import weekly_forecast
from demandcast.sources import read_table
from demandcast.sources.stores import BatchSums
from demandcast.streaming import ingest
from demandcast.streaming.forecast import stream_weekly_forecast


def _land(folder: str, table: pa.Table, name: str) -> None:
    pq.write_table(table, os.path.join(folder, name))


def _chunks(table: pa.Table, n: int) -> list[pa.Table]:
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def folders():
    base = tempfile.mkdtemp(prefix="demandcast-stream-")
    paths = {k: os.path.join(base, k) for k in ("landing", "table", "checkpoint")}
    os.makedirs(paths["landing"])
    return paths


def test_corrected_sales_stream_restarts_without_duplicates(spark, folders):
    d = scale_dir("sf0.001")
    raw = pq.read_table(os.path.join(d, "goodsale.parquet"))
    parts = _chunks(raw, 4)
    for i, part in enumerate(parts[:2]):
        _land(folders["landing"], part, f"part-{i}.parquet")
    first = ingest.ingest_corrected_sales(spark, folders["landing"], folders["table"], folders["checkpoint"])
    assert first.count() == parts[0].num_rows + parts[1].num_rows
    for i, part in enumerate(parts[2:], start=2):
        _land(folders["landing"], part, f"part-{i}.parquet")
    final = ingest.ingest_corrected_sales(spark, folders["landing"], folders["table"], folders["checkpoint"])
    batch = cleaning.correct_sales(read_table(spark, d, "goodsale"))
    assert _same_multiset(final, batch.select(final.columns))


def test_bad_price_stops_before_commit(spark, folders):
    d = scale_dir("sf0.001")
    raw = pq.read_table(os.path.join(d, "goodsale.parquet"))
    good = raw.slice(0, 50)
    _land(folders["landing"], good, "part-0.parquet")
    ingest.ingest_corrected_sales(spark, folders["landing"], folders["table"], folders["checkpoint"])
    # A made-up record whose price text is not a number.
    bad = pa.table({"data_date": pa.array([20170105], pa.int32()), "goods_id": ["GDTEST"], "sku_id": ["SKTEST"],
                    "goods_num": pa.array([1], pa.int64()), "goods_price": ["abc"], "orginal_shop_price": ["1.00"]})
    _land(folders["landing"], bad, "part-1.parquet")
    with pytest.raises(Exception, match="goods_price"):
        ingest.ingest_corrected_sales(spark, folders["landing"], folders["table"], folders["checkpoint"])
    assert spark.read.parquet(folders["table"]).count() == 50


def test_traffic_totals_absorb_late_rows(spark, folders):
    d = scale_dir("sf0.001")
    raw = pq.read_table(os.path.join(d, "goodsdaily.parquet")).sort_by([("data_date", "descending")])
    for i, part in enumerate(_chunks(raw, 3)):
        _land(folders["landing"], part, f"part-{i}.parquet")
        totals = ingest.ingest_goods_daily_traffic(spark, folders["landing"], folders["table"], folders["checkpoint"])
    batch = sales.goods_daily_traffic(read_table(spark, d, "goodsdaily"))
    assert _same_multiset(totals, batch.select(totals.columns))


def test_weekly_sales_stream_matches_batch(spark, folders):
    d = scale_dir("sf0.001")
    raw = pq.read_table(os.path.join(d, "goodsale.parquet"))
    for i, part in enumerate(_chunks(raw, 3)):
        _land(folders["landing"], part, f"part-{i}.parquet")
    totals = ingest.ingest_sku_week_sales(spark, folders["landing"], folders["table"], folders["checkpoint"])
    again = ingest.ingest_sku_week_sales(spark, folders["landing"], folders["table"], folders["checkpoint"])
    batch = ingest.sku_week_partials(read_table(spark, d, "goodsale"))
    assert _same_multiset(totals, batch.select(totals.columns))
    assert _same_multiset(again, totals)


def test_registered_weekly_stream_matches_sql(spark, folders):
    from conftest import assert_same_rows
    d = scale_dir("sf0.001")
    assert_same_rows(ingest.stream_sku_week_sales(spark, d, output=folders["table"]), ingest.STREAM_SKU_WEEK_SALES_SQL, d)


@pytest.mark.parametrize("job", [ingest.stream_correct_goodsale, ingest.stream_sku_week_sales, ingest.stream_goods_daily_traffic])
def test_streams_leave_other_tables_alone(spark, out_dir, job):
    shop = os.path.join(out_dir, "shop")
    os.makedirs(shop)
    for name in ("goodsale", "goodsdaily"):
        table = pq.read_table(os.path.join(scale_dir("sf0.001"), f"{name}.parquet"))
        for copy in (name, f"{name}_corrected"):
            _land(shop, table, f"{copy}.parquet")
    got = job(spark, shop, output=os.path.join(out_dir, "a"))
    assert _same_multiset(got, job(spark, scale_dir("sf0.001"), output=os.path.join(out_dir, "b")))


def test_parts_are_folded_and_a_replay_counts_once(spark, out_dir):
    store = BatchSums(spark, out_dir, ["k"], ["n"], fold=3)
    want = {}
    for batch_id in range(20):
        rows = spark.createDataFrame([(batch_id % 4, batch_id), (9, 1)], "k int, n long").coalesce(1)
        # Every third batch is written twice, as after a failure before its commit.
        for _ in range(2 if batch_id % 3 == 2 else 1):
            store.add(rows, batch_id)
        want[batch_id % 4] = want.get(batch_id % 4, 0) + batch_id
    assert {r["k"]: r["n"] for r in store.totals().collect()} == {**want, 9: 20}
    assert len(store.parts()) == 4  # 0-8, 9-17, 18, 19


def test_half_written_parts_do_not_count(spark, out_dir):
    store = BatchSums(spark, out_dir, ["k"], ["n"])
    store.add(spark.createDataFrame([(1, 5)], "k int, n long"), 0)
    os.remove(os.path.join(store.parts()[0], "_SUCCESS"))
    assert store.parts() == []


def test_streamed_forecast_follows_late_rows(spark, out_dir):
    """Deliveries of shuffled rows end in the forecast of the whole tables, and reuse anchors they leave alone."""
    source, shop = scale_dir("sf0.001"), os.path.join(out_dir, "shop")
    os.makedirs(shop)
    for name in ("goods_promote", "goodsinfo", "goods_sku_relation", "submit_example"):
        _land(shop, pq.read_table(os.path.join(source, f"{name}.parquet")), f"{name}.parquet")
    tables = {name: pq.read_table(os.path.join(source, f"{name}.parquet")) for name in ("goodsale", "goodsdaily")}
    late = {name: t.filter(pa.compute.greater_equal(t["data_date"], 20180310)) for name, t in tables.items()}
    early = {name: t.filter(pa.compute.less(t["data_date"], 20180310)) for name, t in tables.items()}
    for part, delivery in enumerate((early, late)):
        for name, table in delivery.items():
            os.makedirs(os.path.join(shop, f"{name}.parquet"), exist_ok=True)
            _land(os.path.join(shop, f"{name}.parquet"), table, f"{part}.parquet")
        got = stream_weekly_forecast(spark, shop, output=os.path.join(out_dir, "run")).toPandas()
    want = weekly_forecast(spark, source, output=os.path.join(out_dir, "whole")).toPandas()
    got, want = (t.set_index("sku_id").sort_index() for t in (got, want))
    assert (got.index == want.index).all() and np.allclose(got, want, rtol=1e-3, atol=1e-2)
    features = os.path.join(out_dir, "run", "run", "features")
    built = [sorted(a[7:] for _, names, _ in os.walk(os.path.join(features, r)) for a in names if a.startswith("anchor="))
             for r in sorted(os.listdir(features), key=lambda r: os.path.getmtime(os.path.join(features, r)))]
    assert len(built[0]) == 11 and built[1] == ["2018-03-16", "2018-03-23"]
    stream_weekly_forecast(spark, shop, output=os.path.join(out_dir, "run"))
    assert len(os.listdir(features)) == 2

"""Streaming ingestion: corrected sales, and running traffic and weekly sales totals.

Sources are folders of Parquet files read as file streams with declared
schemas, oldest file first.  Each job keeps a checkpoint, so a stopped job
resumes where its last committed batch ended.

* Corrected sales go through the streaming file sink, whose commit log makes
  the table exactly-once: a batch holding a bad price or day key fails before
  it is committed, and rows committed earlier stay.
* Running totals must absorb rows arriving late, after rows of later days, so
  no watermark may drop them.  Instead of an ever-growing state store, every
  batch stores its own partial sums under its batch id, and parts are folded as
  they pile up (:class:`demandcast.sources.stores.BatchSums`); the totals are the
  sum of a few parts, and a replayed batch counts once.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.operators.calendar import BUCKET_ORIGIN, bucket_no
from demandcast.operators.cleaning import type_sales
from demandcast.operators.sales import goods_daily_traffic
from demandcast.session import output_dir
from demandcast.sources.schemas import GOODSALE_RAW, GOODSDAILY_RAW
from demandcast.sources.stores import BatchSums


def file_stream(spark: SparkSession, source: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``source``, oldest first; ``source`` may have wildcards."""
    reader = spark.readStream.format("parquet").schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(source)


def _run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_corrected_sales(spark: SparkSession, source: str, table: str, checkpoint: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Type streamed sale records and append them to the corrected sales table.

    Processes what is available, then returns the table (committed rows only).
    """
    typed = type_sales(file_stream(spark, source, GOODSALE_RAW, file_glob, max_files_per_trigger))
    _run_available(typed.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.parquet(table)


def stream_totals(spark: SparkSession, source: str, schema: StructType, aggregate: Callable[[DataFrame], DataFrame],
                  keys: list[str], sums: list[str], table: str, checkpoint: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Add up what has arrived in ``source`` since the last call; returns the totals of all rows so far.

    ``aggregate`` gives a batch's ``sums`` per ``keys``.
    """
    store = BatchSums(spark, table, keys, sums)
    stream = file_stream(spark, source, schema, file_glob, max_files_per_trigger)
    _run_available(stream.writeStream.foreachBatch(lambda batch, batch_id: store.add(aggregate(batch), batch_id)), checkpoint)
    if not store.parts():
        return aggregate(spark.createDataFrame([], schema)).select(*keys, *sums)
    return store.totals()


TRAFFIC_KEYS = ["goods_id", "data_date"]
TRAFFIC_SUMS = ["goods_click", "cart_click", "favorites_click", "sales_uv", "row_count"]


def ingest_goods_daily_traffic(spark: SparkSession, source: str, table: str, checkpoint: str,
                               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-goods daily traffic totals while traffic rows stream in; returns the totals."""
    return stream_totals(spark, source, GOODSDAILY_RAW, goods_daily_traffic, TRAFFIC_KEYS, TRAFFIC_SUMS,
                         table, checkpoint, file_glob, max_files_per_trigger)


WEEK_KEYS = ["sku_id", "week_start"]
WEEK_SUMS = ["goods_num", "records"]


def sku_week_partials(batch: DataFrame, origin: dt.date = BUCKET_ORIGIN) -> DataFrame:
    """Units and records per SKU and seven-day week aligned to ``origin`` (extended both ways)."""
    sales = type_sales(batch).select("sku_id", "data_date", "goods_num")
    week = F.date_add(F.lit(origin), bucket_no(F.col("data_date"), origin) * 7)
    return sales.groupBy("sku_id", week.alias("week_start")).agg(
        F.sum("goods_num").alias("goods_num"), F.count(F.lit(1)).alias("records"))


def ingest_sku_week_sales(spark: SparkSession, source: str, table: str, checkpoint: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep weekly units per SKU while sale records stream in; returns the totals."""
    return stream_totals(spark, source, GOODSALE_RAW, sku_week_partials, WEEK_KEYS, WEEK_SUMS,
                         table, checkpoint, file_glob, max_files_per_trigger)


def stream_source(data_dir: str, name: str) -> str:
    """The table ``name`` of ``data_dir`` as a stream's source, be it a file or a folder.

    A stream takes a single file only by a pattern; this one matches no other table.
    """
    return os.path.join(data_dir, f"{name}[.]parquet")


def _folders(spark: SparkSession, job: str, output: str | None, data_dir: str) -> tuple[str, str]:
    base = output_dir(spark, job, output, data_dir)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_correct_goodsale(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the sale records of ``data_dir`` into the corrected sales table."""
    table, checkpoint = _folders(spark, "stream_correct_goodsale", output, data_dir)
    return ingest_corrected_sales(spark, stream_source(data_dir, "goodsale"), table, checkpoint)


def stream_goods_daily_traffic(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the traffic rows of ``data_dir`` into per-goods daily totals."""
    table, checkpoint = _folders(spark, "stream_goods_daily_traffic", output, data_dir)
    return ingest_goods_daily_traffic(spark, stream_source(data_dir, "goodsdaily"), table, checkpoint)


def stream_sku_week_sales(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the sale records of ``data_dir`` into weekly units per SKU."""
    table, checkpoint = _folders(spark, "stream_sku_week_sales", output, data_dir)
    return ingest_sku_week_sales(spark, stream_source(data_dir, "goodsale"), table, checkpoint)


# Reference SQL of the weekly totals after the whole input has streamed in.
STREAM_SKU_WEEK_SALES_SQL = """
WITH sales AS (SELECT strptime(CAST(data_date AS VARCHAR), '%Y%m%d')::DATE AS d, sku_id, goods_num FROM goodsale)
SELECT sku_id, CAST(DATE '2017-03-01' + 7 * CAST(floor((d - DATE '2017-03-01') / 7) AS INTEGER) AS DATE) AS week_start,
       SUM(goods_num)::BIGINT AS goods_num, COUNT(*)::BIGINT AS records
FROM sales GROUP BY 1, 2"""

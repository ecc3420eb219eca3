"""The weekly forecast, kept up to date while sales and traffic arrive."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators.calendar import ForecastCalendar
from demandcast.operators.sales import SALE_KEYS, SALE_SUMS, daily_sale_sums, goods_daily_traffic
from demandcast.plans.forecast import ForecastRun
from demandcast.session import output_dir
from demandcast.sources import load_inputs, read_forecast_csv, write_forecast_csv
from demandcast.sources.schemas import GOODSALE_RAW, GOODSDAILY_RAW
from demandcast.streaming.ingest import TRAFFIC_KEYS, TRAFFIC_SUMS, stream_source, stream_totals


def stream_weekly_forecast(spark: SparkSession, data_dir: str, output: str | None = None,
                           calendar: ForecastCalendar | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the sales and traffic that are new in ``data_dir`` and renew the weekly forecast.

    Earlier deliveries are kept as daily sums and not read again.  A row that
    arrives late changes the sums of its day; the features of the anchors whose
    windows hold that day are then built anew and all others are reused.  The
    models are fitted again and the written forecast is replaced once the new one is
    complete.  Call it with the same ``output`` after each delivery; a stopped call is
    made good by the next one, with no row lost or counted twice.
    """
    folder = output_dir(spark, "stream_weekly_forecast", output, data_dir)

    def totals(name, schema, aggregate, keys, sums):
        return stream_totals(spark, stream_source(data_dir, name), schema, aggregate, keys, sums, os.path.join(folder, name),
                             os.path.join(folder, f"{name}_checkpoint"), max_files_per_trigger=max_files_per_trigger)

    inputs = dataclasses.replace(
        load_inputs(spark, data_dir),
        goodsale=totals("goodsale", GOODSALE_RAW, daily_sale_sums, list(SALE_KEYS), list(SALE_SUMS)),
        goodsdaily=totals("goodsdaily", GOODSDAILY_RAW, goods_daily_traffic, TRAFFIC_KEYS, TRAFFIC_SUMS))
    run = ForecastRun(spark, data_dir, calendar or ForecastCalendar(), work=os.path.join(folder, "run"), inputs=inputs)
    path = os.path.join(folder, "forecast")
    write_forecast_csv(run.forecast_wide(), path)
    return read_forecast_csv(spark, path)

"""Training, backtesting and forecasting with one linear model per output week.

A run builds the features and labels of every calendar anchor in one job;
training, backtest and prediction all read what is stored.
Model ``k`` is the least-squares fit, with intercept and no regularisation,
of each spine SKU's label on its L2-normalised 104 features at train anchor
``k``.  It scores the features at verify anchor ``k`` (backtest) and at
predict anchor ``k`` (forecast of output week ``k``); negative forecasts
become 0.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from demandcast.operators import evaluate, model, profiles
from demandcast.operators.baseline import weekly_units_wide
from demandcast.operators.calendar import ForecastCalendar, LABEL_DAYS, days, label_week, naive_weeks
from demandcast.operators.cleaning import season_one_hot, typed_day
from demandcast.operators.features import FEATURES, WINDOW_WEEKS, wide_features, wide_column_names
from demandcast.operators.features import feature_windows, window_inputs
from demandcast.operators.sales import labels_for_anchors, sale_sums, spine_of, strict_spine, with_labels
from demandcast.operators.windows import DayWindows, expand_blocks, tag_blocks, within_span
from demandcast.plans.features import multi_window_features_wide_sql
from demandcast.plans.preparation import prepare_inputs
from demandcast.session import output_dir
from demandcast.sources import Inputs, load_inputs, read_forecast_csv, write_forecast_csv, write_table
from demandcast.sources.stores import AnchorStore, fresh_name
from demandcast.operators.cleaning import type_sales

N_FEATURES = len(FEATURES) * len(WINDOW_WEEKS)


def calendar_frame(spark: SparkSession, cal: ForecastCalendar) -> DataFrame:
    """One row per output week with its train, verify and predict anchors and label ends."""
    schema = StructType([StructField("week_no", IntegerType(), False)] + [
        StructField(c, DateType(), False) for c in
        ("train_anchor", "train_label_end", "verify_anchor", "verify_label_end", "predict_anchor", "target_end")])
    rows = []
    for k in cal.week_numbers:
        t, v, p = cal.train_anchor(k), cal.verify_anchor(k), cal.predict_anchor(k)
        rows.append((k, t, cal.label_end(t), v, cal.label_end(v), p, cal.label_end(p)))
    return spark.createDataFrame(rows, schema)


def forecast_calendar(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None) -> DataFrame:
    """The schedule of the five output weeks with the sale rows in each train and verify label week."""
    cal = calendar or ForecastCalendar()
    windows = []
    for k in cal.week_numbers:
        for kind, anchor in (("train", cal.train_anchor(k)), ("verify", cal.verify_anchor(k))):
            end = cal.label_end(anchor)
            windows.append(((kind, k), end - days(LABEL_DAYS), end))
    from pyspark.sql.types import StringType
    wins = DayWindows((StructField("kind", StringType(), False), StructField("week_no", IntegerType(), False)),
                      tuple(windows))
    raw = load_inputs(spark, data_dir).goodsale
    dates = type_sales(within_span(raw, "data_date", wins)).select("data_date")
    per_block = tag_blocks(dates, "data_date", wins).groupBy("_phase", "_block").agg(F.count(F.lit(1)).alias("n"))
    counts = expand_blocks(per_block, wins).groupBy("week_no").agg(
        F.sum(F.when(F.col("kind") == "train", F.col("n"))).alias("train_label_rows"),
        F.sum(F.when(F.col("kind") == "verify", F.col("n"))).alias("verify_label_rows"))
    out = calendar_frame(spark, cal).join(F.broadcast(counts), "week_no", "left")
    return out.select("week_no", "train_anchor", "train_label_end", "verify_anchor", "verify_label_end",
                      "predict_anchor", "target_end",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("train_label_rows", "verify_label_rows")])


FORECAST_CALENDAR_SQL = """
WITH cal AS (
  SELECT k AS week_no, CAST(DATE '2018-01-01' + 7 * (k - 1) AS DATE) AS train_anchor,
         CAST(DATE '2018-02-23' + 7 * (k - 1) AS DATE) AS verify_anchor,
         CAST(DATE '2018-02-16' + 7 * (k - 1) AS DATE) AS predict_anchor
  FROM (SELECT CAST(range AS INTEGER) AS k FROM range(1, 6))
),
d AS (SELECT strptime(CAST(data_date AS VARCHAR), '%Y%m%d')::DATE AS day FROM goodsale)
SELECT week_no, train_anchor, CAST(train_anchor + 45 AS DATE) AS train_label_end,
       verify_anchor, CAST(verify_anchor + 45 AS DATE) AS verify_label_end,
       predict_anchor, CAST(predict_anchor + 45 AS DATE) AS target_end,
       (SELECT COUNT(*) FROM d WHERE day >= train_anchor + 38 AND day < train_anchor + 45)::BIGINT AS train_label_rows,
       (SELECT COUNT(*) FROM d WHERE day >= verify_anchor + 38 AND day < verify_anchor + 45)::BIGINT AS verify_label_rows
FROM cal"""


@dataclass
class ForecastRun:
    """Shared state of one forecast run: inputs, the stored features and the fitted models.

    ``inputs`` defaults to the tables of ``data_dir``.  Sales and traffic records are
    added up where they are needed: daily sums of them take nearly as many rows, so
    a copy would cost more disk than it saves.  ``work`` is the run's folder: features and
    models are written there and read back, which cuts lineage and survives lost
    executors.  Features of an anchor are stored under the state of the
    days and tables that they depend on, so a later run builds only the
    anchors whose inputs have changed.  ``roles`` names the anchors that the run
    needs (``train``, ``verify``, ``predict``); they are built together, and no others.
    """

    spark: SparkSession
    data_dir: str
    calendar: ForecastCalendar = field(default_factory=ForecastCalendar)
    work: str | None = None
    strict: bool = False
    inputs: Inputs | None = None
    roles: tuple[str, ...] = ("train", "verify", "predict")

    def __post_init__(self):
        self.work = output_dir(self.spark, "forecast_run", self.work, self.data_dir)
        self.inputs = self.inputs or load_inputs(self.spark, self.data_dir)
        self.spine = (strict_spine if self.strict else spine_of)(self.inputs.submit_example)
        self._models: dict[int, str] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.work, name)

    def own_table(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` to a folder of this run and read them back."""
        path = self.path(f"{name}/{fresh_name()}")
        rows.write.parquet(path, compression="zstd")
        return self.spark.read.schema(rows.schema).parquet(path)

    def check_preconditions(self) -> None:
        """Fail on a repeated spine SKU, a repeated goods or a season outside 0 to 4."""
        for guarded in (self.spine, season_one_hot(self.inputs.goodsinfo)):
            # Every column is used, or Spark would leave the guards out.
            guarded.agg(F.max(F.xxhash64(*guarded.columns))).collect()

    @cached_property
    def sales(self) -> DataFrame:
        """The sale records, or their daily sums where the inputs are those; sums are written once, not added up at each use."""
        rows = self.inputs.goodsale
        return self.own_table(rows.sortWithinPartitions("data_date"), "daily_sales") if "records" in rows.columns else rows

    @cached_property
    def traffic(self) -> DataFrame:
        """The traffic rows, or their daily sums; like :attr:`sales`."""
        rows = self.inputs.goodsdaily
        return self.own_table(rows.sortWithinPartitions("data_date"), "daily_traffic") if "row_count" in rows.columns else rows

    @cached_property
    def _day_states(self) -> dict[dt.date, str]:
        """A digest of the sales and traffic of every day; there is a row per day of the calendar, not of the data.

        It takes every column of every row, so an unreadable price or date fails the run.
        """
        traffic = self.traffic.withColumn("data_date", typed_day(self.traffic, "goodsdaily"))
        # A sum, as rows may be repeated.
        both = [rows.groupBy("data_date").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("mark"))
                for rows in (sale_sums(self.sales), traffic)]
        digests = both[0].join(both[1], "data_date", "full")
        return {day: f"{marks}" for day, *marks in digests.collect()}

    @cached_property
    def _table_state(self) -> str:
        """A digest of the small tables that every anchor depends on."""
        marks = []
        for rows in (self.spine, self.inputs.goodsinfo.select("goods_id", "goods_season"), self.inputs.goods_promote):
            # A sum, as rows may be repeated.
            marks += rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
        return f"{marks}"

    def state(self, anchor: dt.date, lead_days: int | None = None) -> str:
        """A name for the inputs of an anchor's features and, with ``lead_days``, of its labels."""
        held = [(anchor - days(7 * max(WINDOW_WEEKS)), anchor)]
        if lead_days is not None:
            held.append(label_week(anchor + days(lead_days)))
        seen = [(d, self._day_states[d]) for a, b in held for d in sorted(self._day_states) if a <= d < b]
        return hashlib.sha1(f"{self._table_state}{seen}{lead_days}".encode()).hexdigest()

    def build_inputs(self, anchors: list[dt.date], spine: DataFrame | None = None) -> DataFrame:
        """What the features of the anchors are made of, computed and not stored."""
        return window_inputs(self.sales, self.traffic, self.inputs.goods_promote, self.inputs.goodsinfo,
                             spine or self.spine, feature_windows(anchors))

    def build_labelled(self, anchors: list[dt.date], lead_days: int) -> DataFrame:
        """:meth:`build_inputs` with each row's ``label``; labels are joined before rows are repeated per anchor."""
        rows = self.build_inputs(anchors, with_labels(self.spine, self.sales, anchors, lead_days))
        return rows.withColumn("label", F.coalesce(F.try_element_at("labels", F.col("anchor")), F.lit(0).cast("bigint"))).drop("labels")

    def build_examples(self, anchors: list[dt.date], lead_days: int) -> DataFrame:
        """``anchor, sku_id, label, normalized``, computed and not stored."""
        return self.featured(self.build_labelled(anchors, lead_days)).select("anchor", "sku_id", "label", "normalized")

    @staticmethod
    def featured(inputs: DataFrame) -> DataFrame:
        """Turn the stored columns into ``features`` and ``normalized``; do it after joins, as they take far more space."""
        return model.with_l2_normalized(wide_features(inputs), "features", "normalized")

    def build_rows(self, anchors: list[dt.date]) -> DataFrame:
        """``anchor, sku_id, features, normalized``, computed and not stored."""
        return self.featured(self.build_inputs(anchors))

    def stored_inputs(self, anchors: list[dt.date] | None = None, lead_days: int | None = None) -> DataFrame:
        """What the features of the anchors are made of, and the ``label`` as it was when they were built.

        ``labels_of`` is the state that the label comes from.  Anchors of the run's roles are built together.
        """
        usual = sorted({a for role in self.roles for a in getattr(self.calendar, f"{role}_anchors")().values()})
        wanted = usual if anchors is None else sorted(set(anchors))
        together = usual if {*wanted} <= {*usual} else wanted
        lead = self.calendar.lead_days if lead_days is None else lead_days

        def build(missing: list[dt.date]) -> DataFrame:
            states = F.create_map(*[F.lit(x) for a in missing for x in (a, self.state(a, lead))])
            return self.build_labelled(missing, lead).withColumn("labels_of", states[F.col("anchor")])

        rows = AnchorStore(self.spark, self.path("features")).read({a: self.state(a) for a in together}, build)
        return rows.where(F.col("anchor").isin(*wanted)).select("anchor", "sku_id", "season", "windows", "label", "labels_of")

    def labelled_inputs(self, anchors: list[dt.date], lead_days: int) -> DataFrame:
        """:meth:`stored_inputs` with the labels of ``lead_days``.

        Sales of a label week can arrive after the features were stored; only then are the rows moved to meet new labels.
        """
        rows = self.stored_inputs(anchors, lead_days)
        held = {tuple(r) for r in rows.select("anchor", "labels_of").distinct().collect()}
        if held <= {(a, self.state(a, lead_days)) for a in anchors}:
            return rows
        return rows.drop("label").join(self.labels(anchors, lead_days), ["anchor", "sku_id"], "left")

    def wide(self, anchors: list[dt.date] | None = None) -> DataFrame:
        """``anchor, sku_id, features, normalized`` for the anchors."""
        return self.featured(self.stored_inputs(anchors)).select("anchor", "sku_id", "features", "normalized")

    def labels(self, anchors: list[dt.date], lead_days: int) -> DataFrame:
        return labels_for_anchors(self.sales, self.spine, anchors, lead_days).select(
            "anchor", "sku_id", F.col("goods_num").alias("label"))

    def _week_map(self, column: str) -> DataFrame:
        return F.broadcast(calendar_frame(self.spark, self.calendar).select(
            "week_no", F.col(column).alias("anchor")))

    def rows(self, role: str) -> DataFrame:
        """``week_no, sku_id, anchor, features, normalized`` at the role's anchors.

        ``role`` is ``train``, ``verify`` or ``predict``.
        """
        anchors = list(getattr(self.calendar, f"{role}_anchors")().values())
        return self.wide(anchors).join(self._week_map(f"{role}_anchor"), "anchor", "inner").select(
            "week_no", "sku_id", "anchor", "features", "normalized")

    def examples(self, role: str, lead_days: int | None = None) -> DataFrame:
        """The role's rows with their ``label``."""
        lead = self.calendar.lead_days if lead_days is None else lead_days
        anchors = list(getattr(self.calendar, f"{role}_anchors")().values())
        return self.featured(self.labelled_inputs(anchors, lead).join(self._week_map(f"{role}_anchor"), "anchor")).select(
            "week_no", "sku_id", "anchor", F.coalesce("label", F.lit(0).cast("bigint")).alias("label"),
            "features", "normalized")

    def models(self, lead_days: int | None = None) -> DataFrame:
        """The fitted coefficient table, one row per output week, written once per run and label lead."""
        lead = self.calendar.lead_days if lead_days is None else lead_days
        if lead not in self._models:
            train = self.examples("train", lead).select(
                "week_no", "label", F.col("normalized").alias("features"))
            path = self.path(f"models/lead{lead}-{fresh_name()}")
            model.models_frame(self.spark, model.fit_weekly_models(train, N_FEATURES)).write.parquet(path)
            self._models[lead] = path
        return self.spark.read.parquet(self._models[lead])

    def scored(self, role: str, lead_days: int | None = None, model_week: int | None = None) -> DataFrame:
        """Clipped forecasts and labels at the role's anchors.

        With ``model_week`` every row is scored by that one model.
        """
        return self._score(self.examples(role, lead_days), lead_days, model_week)

    def _score(self, rows: DataFrame, lead_days: int | None = None, model_week: int | None = None) -> DataFrame:
        coefficients = self.models(lead_days)
        if model_week is not None:
            coefficients = coefficients.where(F.col("week_no") == model_week).drop("week_no")
            rows = rows.withColumnRenamed("week_no", "_week").crossJoin(F.broadcast(coefficients))
            rows = rows.withColumn("week_no", F.col("_week")).drop("_week")
            value = F.col("intercept") + model.dot(F.col("normalized"), F.col("coefficients"))
            return rows.withColumn("forecast", F.when(value < 0, 0.0).otherwise(value)).drop(
                "intercept", "coefficients", "row_count", "label_mean", "rank")
        return model.predict(rows.withColumnRenamed("features", "raw_features")
                             .withColumnRenamed("normalized", "features"), coefficients)

    def predictions(self) -> DataFrame:
        return self._score(self.rows("predict")).select("week_no", "sku_id", "forecast")

    def forecast_wide(self) -> DataFrame:
        return evaluate.to_wide(self.predictions(), "forecast")


TRAINING, BACKTEST, FORECAST = ("train",), ("train", "verify"), ("train", "predict")


def _run(spark, data_dir, calendar=None, output=None, strict=False, roles=(*BACKTEST, "predict")) -> ForecastRun:
    return ForecastRun(spark, data_dir, calendar or ForecastCalendar(), work=output, strict=strict, roles=roles)


def rolling_origin_dataset(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                           output: str | None = None) -> DataFrame:
    """Training examples: each spine SKU's 104 raw features at each train anchor with its label."""
    run = _run(spark, data_dir, calendar, output, roles=TRAINING)
    return run.examples("train").select("week_no", "sku_id", "anchor", "label", "features")


def l2_normalized_features(spark: SparkSession, data_dir: str, anchor: dt.date = dt.date(2018, 1, 1),
                           output: str | None = None) -> DataFrame:
    """Each spine SKU's 104 features at ``anchor`` scaled to unit Euclidean length."""
    from demandcast.plans.features import multi_window_features_wide
    wide = multi_window_features_wide(spark, data_dir, anchor).withColumn("anchor", F.lit(anchor))
    normalized = model.with_l2_normalized(wide, "features", "normalized")
    return normalized.select("sku_id", "anchor", F.col("normalized").alias("features"))


def fit_weekly_models(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                      output: str | None = None) -> DataFrame:
    """Fit the five weekly models; per week: training rows, mean label and training MSE."""
    run = _run(spark, data_dir, calendar, output, roles=TRAINING)
    fitted = model.predict(run.examples("train").drop("features").withColumnRenamed("normalized", "features"),
                           run.models(), clip_negative=False)
    err = F.pow(F.col("label") - F.col("forecast"), 2)
    return fitted.groupBy("week_no").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(F.col("label").cast("double")).alias("label_mean"),
        F.avg(err).alias("train_mse")).select(F.col("week_no").cast("int"), "row_count", "label_mean", "train_mse")


def weekly_model_coefficients(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                              output: str | None = None) -> DataFrame:
    """Per weekly model: intercept, the 104 slopes (named ``<feature>_window_size_<w>``) and the fit's rank."""
    run = _run(spark, data_dir, calendar, output, roles=TRAINING)
    names = F.array(*[F.lit(n) for n in wide_column_names()])
    coefficients = run.models()
    return coefficients.select("week_no", "intercept", "coefficients", names.alias("feature_names"),
                               "row_count", "rank")


def predict_sales(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                  output: str | None = None) -> DataFrame:
    """Per output week and spine SKU: model ``k`` at predict anchor ``k``, negatives set to 0."""
    return _run(spark, data_dir, calendar, output, roles=FORECAST).predictions()


def _backtest_weeks(run: ForecastRun, lead_days: int | None = None, model_week: int | None = None) -> DataFrame:
    scored = run.scored("verify", lead_days, model_week)
    err = F.pow(F.col("label").cast("double") - F.col("forecast"), 2)
    return scored.groupBy("week_no").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(err).alias("mse"),
        F.avg(F.col("label").cast("double")).alias("actual_mean"), F.avg("forecast").alias("forecast_mean"))


def backtest_by_week(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                     output: str | None = None) -> DataFrame:
    """Per output week: spine size, backtest MSE, mean actual and mean forecast at the verify anchor."""
    weeks = _backtest_weeks(_run(spark, data_dir, calendar, output, roles=BACKTEST))
    return weeks.select(F.col("week_no").cast("int"), "row_count", "mse", "actual_mean", "forecast_mean")


def backtest_error(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                   output: str | None = None) -> DataFrame:
    """The backtest's sum over the five output weeks of the mean squared error."""
    return _backtest_weeks(_run(spark, data_dir, calendar, output, roles=BACKTEST)).agg(F.sum("mse").alias("verify_mse"))


def backtest_reference_mode(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                            output: str | None = None) -> DataFrame:
    """The original backtest: labels at the anchor itself, the last model scoring every week."""
    run = _run(spark, data_dir, calendar, output, roles=BACKTEST)
    weeks = _backtest_weeks(run, lead_days=0, model_week=run.calendar.n_weeks)
    return weeks.agg(F.sum("mse").alias("verify_mse"))


#: Positions within the 26 features of a window, by the table that they come from.
SOURCES = {"sales": range(0, 7), "promotions": range(7, 9), "traffic": range(9, 21), "season": range(21, 26)}


def _input_masks() -> dict[str, list[float]]:
    """For each thing to leave out, 0.0 at its positions of the wide features and 1.0 elsewhere."""
    size = len(FEATURES)
    gone = {"nothing": set()} | {name: {i + size * w for i in own for w in range(len(WINDOW_WEEKS))} for name, own in SOURCES.items()}
    gone |= {f"window {weeks}": set(range(size * w, size * (w + 1))) for w, weeks in enumerate(WINDOW_WEEKS)}
    return {name: [0.0 if i in own else 1.0 for i in range(N_FEATURES)] for name, own in gone.items()}


def backtest_without_inputs(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                            output: str | None = None) -> DataFrame:
    """The backtest's error per output week with one source or window size left out, to see which earn their place.

    What is left out counts as 0 in training and verification rows alike, before
    they are scaled.  All 45 models are fitted in one pass over the training rows.
    """
    run = _run(spark, data_dir, calendar, output, roles=BACKTEST)
    masks = _input_masks()
    table = F.broadcast(spark.createDataFrame([(i, name, mask) for i, (name, mask) in enumerate(masks.items())],
                                              "variant int, left_out string, mask array<double>"))

    def masked(role: str) -> DataFrame:
        rows = run.examples(role).select("week_no", "label", "features").crossJoin(table)
        rows = rows.withColumn("features", F.zip_with("features", "mask", lambda x, m: x * m)).drop("mask")
        scaled = model.with_l2_normalized(rows, "features", "features")
        return scaled.withColumn("week_no", (F.col("week_no") * len(masks) + F.col("variant")).cast("int"))

    models = run.own_table(model.solve(model.factors(masked("train"))), "models_without_inputs")
    error = F.pow(F.col("label") - F.col("forecast"), 2)
    return model.predict(masked("verify"), models).groupBy("left_out", "week_no").agg(F.avg(error).alias("mse")).select(
        "left_out", F.floor(F.col("week_no") / len(masks)).cast("int").alias("week_no"), "mse")


def backtest_errors_by_sku(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                           output: str | None = None) -> DataFrame:
    """Per spine SKU and output week of the backtest: actual units, the model forecast and its capped value.

    Rows are scored at the verification anchors with the model of their
    week, as in ``backtest_by_week``, so averaging the squared errors of a
    week gives its backtest MSE; the capped column shows what the envelope
    cap of the final forecast would have done to each backtest forecast.
    """
    run = _run(spark, data_dir, calendar, output, roles=BACKTEST)
    scored = run.scored("verify").select("sku_id", "week_no", "anchor", "label", "forecast")
    envelope = _envelope(run).select("sku_id", "sku_week_mean", "sku_week_std")
    out = scored.join(envelope, "sku_id", "left")
    return out.select("sku_id", F.col("week_no").cast("int").alias("week_no"), "anchor",
                      F.col("label").cast("bigint").alias("actual"), "forecast",
                      evaluate.capped(F.col("forecast")).alias("capped"))


def _target_actuals(run: ForecastRun) -> DataFrame:
    return weekly_units_wide(run.sales, run.spine, run.calendar.target_weeks())


def _envelope(run: ForecastRun) -> DataFrame:
    return profiles.sku_weekly_envelope(run.sales, run.spine)


def _by_week(wide: DataFrame, name: str) -> DataFrame:
    return wide.select("sku_id", F.array(*evaluate.WEEK_COLUMNS).alias(name))


def _mse_sum(forecast: DataFrame, actual: DataFrame, name: str) -> DataFrame:
    pairs = _by_week(forecast, name).join(_by_week(actual, "actual"), "sku_id")
    return evaluate.errors_by_week(pairs, "actual", [name]).agg(F.sum(name).alias(name))


def weekly_forecast(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                    output: str | None = None) -> DataFrame:
    """Entry point of forecasting.

    Checks the preconditions, trains the five weekly models, backtests them,
    forecasts five weeks per spine SKU, writes the forecast and the capped
    forecast as ``sku_id, week1..week5`` CSV and a one-row report with the
    backtest error and the raw and capped errors against the target weeks.
    Returns the written forecast, read back.  A rerun into the same folder
    replaces its outputs.
    """
    run = _run(spark, data_dir, calendar, output, strict=True)
    run.check_preconditions()
    forecast_path = run.path("forecast")
    write_forecast_csv(run.forecast_wide(), forecast_path)
    forecast = read_forecast_csv(spark, forecast_path)
    capped_path = run.path("capped_forecast")
    write_forecast_csv(evaluate.cap_wide_forecast(forecast, _envelope(run)), capped_path)
    capped = read_forecast_csv(spark, capped_path)
    actual = _target_actuals(run)
    report = (_backtest_weeks(run).agg(F.sum("mse").alias("verify_mse"))
              .crossJoin(_mse_sum(forecast, actual, "raw_mse_sum"))
              .crossJoin(_mse_sum(capped, actual, "capped_mse_sum")))
    write_table(report, run.path("report"), fmt="json")
    return forecast


def forecast_from_exports(spark: SparkSession, data_dir: str, output: str | None = None,
                          calendar: ForecastCalendar | None = None) -> DataFrame:
    """From the shop's raw exports to the weekly forecast in one job.

    Prepares the tables of ``data_dir`` (``<name>.csv`` files or folders, or
    Parquet), writes them and runs :func:`weekly_forecast` on the prepared
    tables alone, so a goods' units count its spine SKUs only.  An unreadable
    price or date fails the job and leaves earlier outputs as they were.
    """
    folder = output_dir(spark, "forecast_from_exports", output, data_dir)
    prepared = os.path.join(folder, "prepared")
    prepare_inputs(spark, data_dir, prepared)
    return weekly_forecast(spark, prepared, calendar, os.path.join(folder, "run"))


def weekly_forecast_report(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                           output: str | None = None) -> DataFrame:
    """Run the weekly forecast and return its one-row report.

    ``verify_mse`` is the backtest error; ``raw_mse_sum`` and
    ``capped_mse_sum`` score the forecast and the capped forecast against the
    target weeks, each week against its own.
    """
    run = _run(spark, data_dir, calendar, output, strict=True)
    weekly_forecast(spark, data_dir, run.calendar, run.work)
    return spark.read.json(run.path("report")).select("verify_mse", "raw_mse_sum", "capped_mse_sum")


def capped_weekly_forecast(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                           output: str | None = None) -> DataFrame:
    """The weekly forecast with each week capped at the SKU's envelope mean plus two deviations."""
    run = _run(spark, data_dir, calendar, output, roles=FORECAST)
    return evaluate.cap_wide_forecast(run.forecast_wide(), _envelope(run))


def forecast_range(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                   output: str | None = None, coverage: float = 0.9) -> DataFrame:
    """The weekly forecast with a low and a high value between which actual units fall in ``coverage`` of cases.

    The backtest shows how far actual units lie from forecasts of about the same
    size (those that agree in the whole part of ``log2(1 + forecast)``), relative to ``1 + forecast``.  The
    outer quantiles of these distances are laid around each forecast.  Sizes that the
    backtest lacks take the quantiles of all.  ``low`` is never below 0.
    """
    run = _run(spark, data_dir, calendar, output)
    size, scale = F.floor(F.log2(1 + F.col("forecast"))).cast("int"), 1 + F.col("forecast")
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    distance = F.percentile_approx((F.col("label") - F.col("forecast")) / scale, tails, 10_000)
    backtest = run.own_table(run.scored("verify").select("label", "forecast", size.alias("size")), "range_backtest")
    by_size = backtest.groupBy("size").agg(distance.alias("own"))
    rows = run.predictions().withColumn("size", size).join(F.broadcast(by_size), "size", "left").crossJoin(
        F.broadcast(backtest.agg(distance.alias("all"))))
    tail = F.coalesce("own", "all")
    return rows.select("sku_id", F.col("week_no").cast("int").alias("week_no"), "forecast",
                       F.greatest(F.least(F.col("forecast"), F.col("forecast") + tail[0] * scale), F.lit(0.0)).alias("low"),
                       F.greatest(F.col("forecast"), F.col("forecast") + tail[1] * scale).alias("high"))


def forecast_by_goods(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                      output: str | None = None) -> DataFrame:
    """The weekly forecast summed per goods, with its number of spine SKUs, for buying per goods.

    The catalogue's map gives each SKU its goods; spine SKUs that it lacks
    share one row without a goods id.
    """
    run = _run(spark, data_dir, calendar, output, roles=FORECAST)
    goods = run.inputs.goods_sku_relation.groupBy("sku_id").agg(F.min("goods_id").alias("goods_id"))
    return run.forecast_wide().join(goods, "sku_id", "left").groupBy("goods_id").agg(
        F.count(F.lit(1)).alias("sku_count"), *[F.sum(w).alias(w) for w in evaluate.WEEK_COLUMNS])


def sku_cap_hits(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                 output: str | None = None) -> DataFrame:
    """Per output week: spine SKUs forecast, how many the envelope cap lowers and the units it removes.

    Shows how hard the cap of the final forecast cuts: a week where the cap
    lowers many SKUs or removes many units points at a model that
    overshoots the SKUs' sales history.
    """
    run = _run(spark, data_dir, calendar, output, roles=FORECAST)
    envelope = _envelope(run).select("sku_id", "sku_week_mean", "sku_week_std")
    rows = run.predictions().join(envelope, "sku_id", "left").withColumn(
        "capped", evaluate.capped(F.col("forecast")))
    cut = F.col("forecast") - F.col("capped")
    return rows.groupBy("week_no").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.count(F.when(cut > 0, 1)).alias("capped_skus"),
        F.sum(cut).alias("units_removed"),
        F.sum("forecast").alias("forecast_units")).select(
        F.col("week_no").cast("int").alias("week_no"), "sku_count", "capped_skus", "units_removed", "forecast_units")


def compare_forecast_to_naive(spark: SparkSession, data_dir: str, calendar: ForecastCalendar | None = None,
                              output: str | None = None) -> DataFrame:
    """Per output week: MSE of the model, capped and same-weeks-last-year forecasts against actual units."""
    run = _run(spark, data_dir, calendar, output, roles=FORECAST)
    both = run.forecast_wide().join(_envelope(run), "sku_id", "left").select(
        "sku_id", F.array(*evaluate.WEEK_COLUMNS).alias("mse_model"),
        F.array(*[evaluate.capped(F.col(w)) for w in evaluate.WEEK_COLUMNS]).alias("mse_capped"))
    rows = both.join(_by_week(weekly_units_wide(run.sales, run.spine, naive_weeks()), "mse_naive"), "sku_id").join(
        _by_week(_target_actuals(run), "actual"), "sku_id")
    return evaluate.errors_by_week(rows, "actual", ["mse_model", "mse_capped", "mse_naive"])


def l2_normalized_features_sql(anchor: dt.date = dt.date(2018, 1, 1)) -> str:
    return f"""
SELECT sku_id, DATE '{anchor}' AS anchor,
       CASE WHEN n > 0 THEN list_transform(features, lambda x: x / n) ELSE features END AS features
FROM (SELECT sku_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS n
      FROM ({multi_window_features_wide_sql(anchor)}) w)"""


L2_NORMALIZED_FEATURES_SQL = l2_normalized_features_sql()


def rolling_origin_dataset_sql(calendar: ForecastCalendar | None = None) -> str:
    from demandcast.plans.sql import TYPED_SALES_CTE, with_ctes
    cal = calendar or ForecastCalendar()
    parts = []
    for k, anchor in cal.train_anchors().items():
        end = cal.label_end(anchor)
        parts.append(with_ctes(TYPED_SALES_CTE) + f"""
SELECT {k} AS week_no, w.sku_id, DATE '{anchor}' AS anchor,
       (SELECT COALESCE(SUM(goods_num), 0) FROM sales t WHERE t.sku_id = w.sku_id
          AND t.data_date >= DATE '{end - days(LABEL_DAYS)}' AND t.data_date < DATE '{end}')::BIGINT AS label,
       w.features
FROM ({multi_window_features_wide_sql(anchor)}) w""")
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


ROLLING_ORIGIN_DATASET_SQL = rolling_origin_dataset_sql()

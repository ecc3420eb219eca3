"""Row normalisation, one least-squares model per output week, and prediction.

The fit is distributed and reads the training rows once.  Each task folds
its rows into one triangular QR factor per output week, factors are combined in
two steps, and the last factor, whose size depends on the number of features and
not on the data, gives the minimum-norm slopes.  The features are linearly
dependent (``total_click`` is the sum of three others); unlike cross-product
sums, the factors keep the small directions that tell which ones are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType


def with_l2_normalized(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the double array ``source`` scaled to unit Euclidean length.

    An all-zero array stays zero.  MLlib's ``Normalizer`` does the scaling on
    the JVM in one pass per row; it measured several times faster than
    either higher-order lambdas or arithmetic unrolled over the positions.
    """
    vector_col, scaled_col = f"_{target}_in", f"_{target}_out"
    vectors = df.withColumn(vector_col, array_to_vector(F.col(source)))
    scaled = Normalizer(inputCol=vector_col, outputCol=scaled_col, p=2.0).transform(vectors)
    return scaled.withColumn(target, vector_to_array(F.col(scaled_col))).drop(vector_col, scaled_col)


def dot(features: Column, coefficients: Column) -> Column:
    """Inner product of two double arrays of equal length."""
    products = F.zip_with(features, coefficients, lambda x, b: x * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


@dataclass(frozen=True)
class WeeklyModel:
    week_no: int
    intercept: float
    coefficients: tuple[float, ...]
    row_count: int
    label_mean: float
    rank: int


COEFFICIENT_SCHEMA = StructType([
    StructField("week_no", IntegerType(), False),
    StructField("intercept", DoubleType(), False),
    StructField("coefficients", ArrayType(DoubleType(), False), False),
    StructField("row_count", LongType(), False),
    StructField("label_mean", DoubleType(), False),
    StructField("rank", IntegerType(), False),
])


# Factors of one week that are combined at a time.
COMBINED = 64


def _factor(rows: np.ndarray) -> list[float]:
    """The triangular factor of ``rows``, padded to a square and flattened."""
    factor = np.linalg.qr(rows, mode="r")
    square = np.zeros((rows.shape[1], rows.shape[1]))
    square[:len(factor)] = factor
    return square.ravel().tolist()


def _stack(factors: pd.Series) -> np.ndarray:
    width = math.isqrt(len(factors.iloc[0]))
    return np.vstack([np.reshape(f, (width, width)) for f in factors])


def factors(train: DataFrame, key: str = "week_no") -> DataFrame:
    """The triangular QR factor of the training rows of each ``key`` (int): ``key, factor ARRAY<DOUBLE>``.

    ``train`` holds ``key, label (numeric), features ARRAY<DOUBLE>``.  Tasks fold
    their rows ``[1, features, label]``, then factors are combined in two
    steps.  A factor stands for all rows behind it: factors of several keys are
    combined in the same way, so rows need never be read again.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for value, part in batch.groupby(key):
                x = np.vstack(part["features"].to_numpy())
                rows = np.column_stack([np.ones(len(x)), x, part["label"].to_numpy(dtype=float)])
                if value in held:
                    rows = np.vstack([held[value], rows])
                held[value] = np.reshape(_factor(rows), (rows.shape[1],) * 2)
        if held:
            yield pd.DataFrame({key: list(held), "part": TaskContext.get().partitionId(),
                                "factor": [f.ravel().tolist() for f in held.values()]})

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: group[key][:1], "factor": [_factor(_stack(group["factor"]))]})

    rows = train.select(F.col(key).cast("int").alias(key), F.col("label").cast("double").alias("label"), "features")
    folded = rows.mapInPandas(fold, f"{key} int, part int, factor array<double>")
    some = folded.groupBy(key, F.floor(F.col("part") / COMBINED).alias("part"))
    return (some.applyInPandas(combine, f"{key} int, factor array<double>")
            .groupBy(key).applyInPandas(combine, f"{key} int, factor array<double>"))


def _solve(group: pd.DataFrame) -> pd.DataFrame:
    """The smallest-norm slopes of a model.

    Below the row of the constant, the factor is that of the centred features
    and label, so their least-squares problem is the one of the small triangle.
    """
    factor = np.reshape(_factor(_stack(group["factor"])), (math.isqrt(len(group["factor"].iloc[0])),) * 2)
    count = int(round(factor[0, 0] ** 2))
    means = factor[0, 1:] / factor[0, 0]
    precision = np.finfo(float).eps * max(count, len(means) - 1)
    slopes, _, rank, _ = np.linalg.lstsq(factor[1:-1, 1:-1], factor[1:-1, -1], rcond=precision)
    return pd.DataFrame({"week_no": group["week_no"][:1], "intercept": float(means[-1] - means[:-1] @ slopes),
                         "coefficients": [slopes.tolist()], "row_count": count, "label_mean": float(means[-1]),
                         "rank": int(rank)})


def solve(parts: DataFrame) -> DataFrame:
    """One model per ``week_no``, fitted to the rows behind all of its ``factor`` rows in ``parts``.

    A group holds a factor per key that was combined, however many rows are behind it.
    """
    return parts.select("week_no", "factor").groupBy("week_no").applyInPandas(_solve, COEFFICIENT_SCHEMA)


def fit_weekly_models(train: DataFrame, n_features: int) -> list[WeeklyModel]:
    """Least-squares fit with intercept of ``label`` on ``features``, one model per ``week_no``.

    ``train`` holds ``week_no INT, label (numeric), features ARRAY<DOUBLE>`` of
    ``n_features`` numbers.  The slopes are the smallest-norm solution on centred
    features and the intercept is ``mean(label) - mean(features) . slopes``.
    """
    return [WeeklyModel(r["week_no"], r["intercept"], tuple(r["coefficients"]), r["row_count"], r["label_mean"], r["rank"])
            for r in solve(factors(train)).orderBy("week_no").collect()]


def models_frame(spark: SparkSession, models: list[WeeklyModel]) -> DataFrame:
    rows = [(m.week_no, m.intercept, list(m.coefficients), m.row_count, m.label_mean, m.rank) for m in models]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def predict(features: DataFrame, coefficients: DataFrame, clip_negative: bool = True) -> DataFrame:
    """Score rows with the model of their ``week_no``; negatives become 0 when clipping.

    The coefficient table holds one row per output week, so it is broadcast.
    """
    scored = features.join(F.broadcast(coefficients.select("week_no", "intercept", "coefficients")),
                           "week_no", "inner")
    raw = F.col("intercept") + dot(F.col("features"), F.col("coefficients"))
    value = F.when(raw < 0, F.lit(0.0)).otherwise(raw) if clip_negative else raw
    return scored.withColumn("forecast", value).drop("intercept", "coefficients")

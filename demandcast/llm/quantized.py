"""Vectors as whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantized(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the components as ``floor(scale * component)``, long; other columns are left out.

    Vectors that are null, empty or hold a null or non-finite component are left out, and
    so are those of another length than most (the smaller one, if two are as frequent).
    """
    whole = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * scale))
    finite = F.forall(F.col(vector_col), lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(F.col(id_col).alias("id"), whole.alias("x"))
    length = rows.agg(F.mode(F.size("x"), True)).first()[0]
    return rows.where(F.size("x") == F.lit(length))

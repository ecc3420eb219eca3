"""Typing the raw inputs: sale records, promotion dates and season codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from demandcast.functions import (
    day_key_to_date, fail_when, price_from_text, promo_text_to_date,
)

SEASONS = (0, 1, 2, 3, 4)
PRICE_COLUMNS = ("goods_price", "orginal_shop_price")
PROMO_DATE_COLUMNS = ("promote_start_time", "promote_end_time")


class BadInputError(ValueError):
    """Raised when a raw value cannot be typed; the message names the column."""


def _shown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _guarded(table: str, name: str, raw: Column, typed: Column) -> Column:
    """``typed``, failing the query with the column named where it is null.

    ``coalesce`` evaluates the typed value once and reaches the error only
    when it is null.
    """
    message = F.concat(F.lit(f"{table}.{name}: cannot read value '"), _shown(raw), F.lit("'"))
    return F.coalesce(typed, F.raise_error(message)).alias(name)


def _dated(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, DateType)


def typed_day(rows: DataFrame, table: str) -> Column:
    """The ``data_date`` of ``rows`` as a date; a day key that is no day fails the query."""
    day = rows["data_date"]
    return day if _dated(rows, "data_date") else _guarded(table, "data_date", day, day_key_to_date(day))


def type_sales(raw: DataFrame) -> DataFrame:
    """Raw sale records to typed ones: day key to date, price text to ``DECIMAL(18,2)``.

    Ids and units are copied unchanged, and so are records that are typed already.
    The projection is lazy; a row that cannot be typed fails the query that reads
    it, with the column named.
    """
    if _dated(raw, "data_date"):
        return raw
    return raw.select(
        typed_day(raw, "goodsale"),
        raw["goods_id"], raw["sku_id"], raw["goods_num"],
        *[_guarded("goodsale", c, raw[c], price_from_text(raw[c])) for c in PRICE_COLUMNS],
    )


def first_bad_sale(raw: DataFrame) -> str | None:
    """Describe the first raw sale record that cannot be typed, or None when all can."""
    checks = [("data_date", day_key_to_date(raw["data_date"]).isNull())]
    checks += [(c, price_from_text(raw[c]).isNull()) for c in PRICE_COLUMNS]
    return _first_failure(raw, "goodsale", checks)


def _first_failure(raw: DataFrame, table: str, checks: list[tuple[str, Column]]) -> str | None:
    any_bad = checks[0][1]
    for _, cond in checks[1:]:
        any_bad = any_bad | cond
    flagged = raw.where(any_bad).select(
        *[cond.alias(f"_bad_{name}") for name, cond in checks],
        *[raw[name].cast("string").alias(name) for name, _ in checks],
    ).limit(1).collect()
    if not flagged:
        return None
    row = flagged[0]
    for name, _ in checks:
        if row[f"_bad_{name}"]:
            return f"{table}.{name}: cannot read value {row[name]!r}"
    return f"{table}: unreadable row"


def correct_sales(raw: DataFrame) -> DataFrame:
    """Validate every price and day key, failing on the first bad one, then type the records."""
    if _dated(raw, "data_date"):
        return raw
    problem = first_bad_sale(raw)
    if problem:
        raise BadInputError(problem)
    return type_sales(raw)


def type_promotions(raw: DataFrame) -> DataFrame:
    """Promotion start and end texts to dates; prices and ids, and what is typed already, copied unchanged."""
    if _dated(raw, "promote_start_time"):
        return raw
    return raw.select(
        raw["goods_id"], raw["shop_price"], raw["promote_price"],
        *[_guarded("goods_promote", c, raw[c], promo_text_to_date(raw[c])) for c in PROMO_DATE_COLUMNS],
    )


def first_bad_promotion(raw: DataFrame) -> str | None:
    checks = [(c, promo_text_to_date(raw[c]).isNull()) for c in PROMO_DATE_COLUMNS]
    return _first_failure(raw, "goods_promote", checks)


def normalize_promotions(raw: DataFrame) -> DataFrame:
    """Validate both promotion date texts, failing on a bad one, then type them."""
    problem = first_bad_promotion(raw)
    if problem:
        raise BadInputError(problem)
    return type_promotions(raw)


def season_one_hot(goodsinfo: DataFrame) -> DataFrame:
    """One row per goods with five fixed indicator columns ``season_0..season_4``.

    Every level is kept.  A season that is null or outside 0 to 4, or a goods
    listed twice, fails the query.
    """
    per_goods = goodsinfo.groupBy("goods_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("goods_season").alias("_season"))
    season = fail_when(
        F.col("_rows") > 1,
        F.concat(F.lit("goodsinfo.goods_id: repeated goods '"), _shown(F.col("goods_id")), F.lit("'")),
        fail_when(
            F.col("_season").isNull() | ~F.col("_season").isin(*SEASONS),
            F.concat(F.lit("goodsinfo.goods_season: out of domain for goods '"),
                     _shown(F.col("goods_id")), F.lit("'")),
            F.col("_season"),
        ),
    )
    typed = per_goods.select("goods_id", season.alias("_season"))
    return typed.select(
        "goods_id", *[(F.col("_season") == k).cast("double").alias(f"season_{k}") for k in SEASONS])

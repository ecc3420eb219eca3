"""The 26 per-SKU features of a window, for many anchors and window sizes at once.

A feature window of ``w`` weeks before anchor ``A`` is ``[A - 7w, A)``.  The
features of a SKU combine its own sales with totals of its goods
(all SKUs of the goods together), the goods' promotions wholly contained in
the window, its traffic and its season.  A SKU without a sale in the window
gets 26 zeros; a SKU whose window sales carry no goods id gets zeros for
features 5 to 26.  Missing values and ratios with a zero divisor are 0.

Sales and traffic are assigned to all ``(anchor, window_size)`` pairs with
the block join of :mod:`demandcast.operators.windows`: each table is scanned
once, pre-aggregated per key and week block, and only then expanded to
windows, so the cost of adding anchors grows with the number of pre-aggregated
rows, not with the raw rows.  Expanded rows are never moved: sales are gathered by SKU and
goods tables by goods first, and features are computed after the one join of both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField

from demandcast.functions import fail_when, safe_ratio
from demandcast.operators.calendar import days
from demandcast.operators.cleaning import season_one_hot, type_promotions, typed_day
from demandcast.operators.sales import TRAFFIC_COUNTS, sale_sums, spread
from demandcast.operators.windows import BLOCK, PHASE, DayWindows, expand_blocks, fold_day, tag_blocks, within_span

WINDOW_WEEKS = (5, 6, 7, 8)

SALE_FEATURES = ["goods_num_mean", "goods_price_mean", "orginal_shop_price_mean", "sku_discount"]
GOODS_UNIT_FEATURES = ["sku_num", "goods_num", "sku_sale_percent_in_goods"]
PROMO_FEATURES = ["promote_price_mean", "promote_discount_mean"]
TRAFFIC_FEATURES = [
    "goods_click", "cart_click", "favorites_click", "sales_uv", "total_click",
    "goods_click_percent", "goods_cart_click_percent", "goods_fav_click_percent",
    "goods_click_per_uv", "goods_cart_click_per_uv", "goods_fav_click_per_uv",
]
SEASON_FEATURES = [f"season_{k}" for k in range(5)]
# The 26 features in block order.
FEATURES = (SALE_FEATURES + GOODS_UNIT_FEATURES + PROMO_FEATURES + TRAFFIC_FEATURES
            + ["goods_num_per_uv"] + SEASON_FEATURES)

WINDOW_KEYS = ["anchor", "window_size"]
# Guards against a zero list price in the discount ratios.
PRICE_EPSILON = 0.001


def feature_windows(anchors: list[dt.date], weeks: tuple[int, ...] = WINDOW_WEEKS) -> DayWindows:
    rows = tuple(((a, w), a - days(7 * w), a) for a in sorted(set(anchors)) for w in weeks)
    return DayWindows((StructField("anchor", DateType(), False),
                       StructField("window_size", IntegerType(), False)), rows)


# ---------------------------------------------------------------- sales

def _two_goods() -> Column:
    return F.concat(F.lit("goodsale: sku '"), F.col("sku_id"), F.lit("' sold under two goods ids in one window"))


def sku_window_sales(raw_sales: DataFrame, windows: DayWindows) -> DataFrame:
    """Per window and SKU: record count, unit and price sums, and the SKU's goods.

    ``goods_units`` counts only records with a goods id.  A SKU sold under two
    goods ids in one window fails the query.  Records are folded to days and
    gathered by SKU before they are assigned to windows, so nothing moves
    once per window.
    """
    sales = sale_sums(within_span(raw_sales, "data_date", windows))
    sums = ["n_rows", "units", "price_sum", "list_sum"]
    parts = ("records", "units", "price_cents", "list_cents")
    daily = sales.groupBy("sku_id", "goods_id", "data_date").agg(*[F.sum(c).alias(c) for c in parts]).repartition("sku_id")
    partial = tag_blocks(daily, "data_date", windows).groupBy("sku_id", "goods_id", "_phase", "_block").agg(
        *[F.sum(c).alias(name) for c, name in zip(parts, sums)])
    keys = windows.key_names
    per_goods = expand_blocks(partial, windows).groupBy(*keys, "sku_id", "goods_id").agg(
        *[F.sum(c).alias(c) for c in sums])
    # One row per SKU and goods remains, so the string min and max below run on
    # compacted rows only; a SKU with two goods ids shows as min != max.
    with_goods = F.col("goods_id").isNotNull()
    per_sku = per_goods.groupBy(*keys, "sku_id").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.sum(F.when(with_goods, F.col("units"))).alias("goods_units"),
        F.min("goods_id").alias("_goods_lo"), F.max("goods_id").alias("_goods_hi"))
    goods = fail_when(F.col("_goods_lo") != F.col("_goods_hi"), _two_goods(), F.col("_goods_lo"))
    return per_sku.withColumn("goods_id", goods).drop("_goods_lo", "_goods_hi")


def sale_means(n_rows: Column, units: Column, price_sum: Column, list_sum: Column) -> list[Column]:
    """Means per sale record; ``price_sum`` and ``list_sum`` are in cents."""
    price_mean = price_sum.cast("double") / 100.0 / n_rows
    list_mean = list_sum.cast("double") / 100.0 / n_rows
    return [
        (units.cast("double") / n_rows).alias("goods_num_mean"),
        price_mean.alias("goods_price_mean"),
        list_mean.alias("orginal_shop_price_mean"),
        safe_ratio(price_mean, list_mean + PRICE_EPSILON).alias("sku_discount"),
    ]


def with_goods_totals(sku_sales: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``goods_total``: units of the SKU's whole goods in the same window (null without goods).

    A window sum keeps one lineage; a self-join would rebuild the input twice.
    SKUs without goods are spread by their own id, so that no task holds them all.
    """
    by_goods = Window.partitionBy(*keys, "goods_id", F.when(F.col("goods_id").isNull(), F.col("sku_id")))
    total = F.when(F.col("goods_id").isNotNull(), F.sum("goods_units").over(by_goods))
    return sku_sales.withColumn("goods_total", total)


# ---------------------------------------------------------------- promotions

def promotion_sums(raw_promote: DataFrame, windows: DayWindows) -> DataFrame:
    """Promotions within the windows' overall span, added up per goods, first and last day."""
    start, end = windows.span
    promos = type_promotions(raw_promote)
    promos = promos.where((F.col("promote_start_time") >= F.lit(start)) & (F.col("promote_end_time") < F.lit(end)))
    return promos.groupBy("goods_id", "promote_start_time", "promote_end_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum("promote_price").alias("pp_sum"),
        F.count("promote_price").alias("pp_n"), F.sum("shop_price").alias("sp_sum"))


def promotion_means(pp_sum: Column, pp_n: Column, sp_sum: Column, n: Column) -> list[Column]:
    price_mean = F.try_divide(pp_sum, pp_n)
    return [price_mean.alias("promote_price_mean"),
            F.try_divide(price_mean, sp_sum / n + PRICE_EPSILON).alias("promote_discount_mean")]


def goods_window_promotions(raw_promote: DataFrame, windows: DayWindows) -> DataFrame:
    """Per window and goods: mean promotion price and mean discount of the contained promotions.

    A promotion is in a window when it starts on or after the window start and
    ends before the window end.  Promotions are first compacted per goods and
    date pair, then matched against the small literal list of windows.
    """
    compact = promotion_sums(raw_promote, windows).repartition("goods_id")
    matched = compact.select("*", F.explode(windows.literal_windows()).alias("_w")).where(
        (F.col("promote_start_time") >= F.col("_w._start")) & (F.col("promote_end_time") < F.col("_w._end")))
    keyed = matched.select(*[F.col(f"_w.{k}").alias(k) for k in windows.key_names],
                           "goods_id", "n", "pp_sum", "pp_n", "sp_sum")
    agg = keyed.groupBy(*windows.key_names, "goods_id").agg(
        F.sum("n").alias("n"), F.sum("pp_sum").alias("pp_sum"),
        F.sum("pp_n").alias("pp_n"), F.sum("sp_sum").alias("sp_sum"))
    return agg.select(*windows.key_names, "goods_id", *promotion_means(*[F.col(c) for c in ("pp_sum", "pp_n", "sp_sum", "n")]))


# ---------------------------------------------------------------- traffic

def traffic_ratios(clicks: Column, carts: Column, favs: Column, buyers: Column) -> list[Column]:
    total = clicks + carts + favs
    return [
        clicks.alias("goods_click"), carts.alias("cart_click"), favs.alias("favorites_click"),
        buyers.alias("sales_uv"), total.alias("total_click"),
        safe_ratio(clicks, total).alias("goods_click_percent"),
        safe_ratio(carts, total).alias("goods_cart_click_percent"),
        safe_ratio(favs, total).alias("goods_fav_click_percent"),
        safe_ratio(clicks, buyers).alias("goods_click_per_uv"),
        safe_ratio(carts, buyers).alias("goods_cart_click_per_uv"),
        safe_ratio(favs, buyers).alias("goods_fav_click_per_uv"),
    ]


def goods_window_traffic(raw_traffic: DataFrame, windows: DayWindows) -> DataFrame:
    """Per window and goods: click and buyer sums (nulls as 0), click mix and clicks per buyer."""
    kept = within_span(raw_traffic, "data_date", windows)
    typed = kept.select("goods_id", typed_day(kept, "goodsdaily"),
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in TRAFFIC_COUNTS])
    daily = typed.groupBy("goods_id", "data_date").agg(*[F.sum(c).alias(c) for c in TRAFFIC_COUNTS]).repartition("goods_id")
    partial = tag_blocks(daily, "data_date", windows).groupBy("goods_id", "_phase", "_block").agg(
        *[F.sum(c).alias(c) for c in TRAFFIC_COUNTS])
    agg = expand_blocks(partial, windows).groupBy(*windows.key_names, "goods_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in TRAFFIC_COUNTS])
    return agg.select(*windows.key_names, "goods_id",
                      *traffic_ratios(*[F.col(c) for c in TRAFFIC_COUNTS]))


# ---------------------------------------------------------------- assembly

SKU_SUMS = ["n_rows", "units", "price_sum", "list_sum"]
# Sums over the sales with a goods id only, and what they add up.
GOODS_SUMS = {"goods_rows": "n_rows", "goods_units": "units"}
PROMO_SUMS = {"n": "bigint", "pp_sum": "double", "pp_n": "bigint", "sp_sum": "double"}


def _held(rows: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """One row per ``key`` with its rows as the array ``name``."""
    return rows.groupBy(key).agg(F.collect_list(F.struct(*columns)).alias(name))


def _held_blocks(rows: DataFrame, keys: list[str], sums: list[str], windows: DayWindows, name: str, daily: bool = False) -> DataFrame:
    """One row per first key with its sums per block of days; there are as many as the calendar has blocks at most.

    Rows are folded to the days that no block parts before they are gathered, unless they are about one a day (``daily``) as they are.
    They are dealt out over a set number of tasks: packed rows take a small part of the space that
    they need in memory, so partitions merged by their packed size would not fit there.
    """
    days = rows if daily else rows.groupBy(*keys, fold_day("data_date", windows).alias("data_date")).agg(*[F.sum(c).alias(c) for c in sums])
    blocks = tag_blocks(spread(days, keys[0]), "data_date", windows).groupBy(*keys, PHASE, BLOCK).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
    return _held(blocks, keys[0], [*keys[1:], PHASE, BLOCK, *sums], name)


def _in_blocks(entry: Column, window: Column) -> Column:
    return (entry[PHASE] == window[PHASE]) & (entry[BLOCK] >= window["_first"]) & (entry[BLOCK] < window["_last"])


def _sums_within(held: str, sums: dict[str, str], within: Callable[[Column], Column],
                 value: Callable[[Column, str], Column] = lambda entry, name: entry[name]) -> Column:
    """Sums over the elements of ``held`` that are ``within``; like ``sum``, without values null."""
    start = F.struct(*[F.lit(None).cast(kind).alias(c) for c, kind in sums.items()])

    def add(total: Column, entry: Column) -> Column:
        both = [F.coalesce(total[c] + value(entry, c), total[c], value(entry, c)).alias(c) for c in sums]
        return F.when(within(entry), F.struct(*both)).otherwise(total)

    return F.aggregate(held, start, add)


def _held_sales(raw_sales: DataFrame, windows: DayWindows) -> DataFrame:
    """``sku_id, goods, _sales``: the goods ids that a SKU was sold under and its sums per block and goods.

    A SKU sold under two goods ids in one window fails the query.
    """
    sales = sale_sums(within_span(raw_sales, "data_date", windows)).select(
        "sku_id", "goods_id", "data_date", F.col("records").alias("n_rows"), "units",
        F.col("price_cents").alias("price_sum"), F.col("list_cents").alias("list_sum"))
    held = _held_blocks(sales, ["sku_id", "goods_id"], SKU_SUMS, windows, "_sales", "records" in raw_sales.columns)
    goods = F.array_compact(F.array_distinct(F.transform("_sales", lambda e: e["goods_id"])))
    held = held.select("sku_id", "_sales", goods.alias("goods"))

    def sold(window: Column) -> Column:
        own = F.filter("_sales", lambda e: _in_blocks(e, window))
        return F.size(F.array_compact(F.array_distinct(F.transform(own, lambda e: e["goods_id"]))))

    mixed = (F.size("goods") > 1) & F.exists(windows.literal_blocks(), lambda w: sold(w) > 1)
    return held.select("sku_id", "_sales", fail_when(mixed, _two_goods(), F.col("goods")).alias("goods"))


def window_inputs(raw_sales: DataFrame, raw_traffic: DataFrame, raw_promote: DataFrame,
                  goodsinfo: DataFrame, spine: DataFrame, windows: DayWindows) -> DataFrame:
    """One row per anchor and spine SKU: the sums and means that its features are made of, in half their space.

    Returns ``anchor, sku_id, season, windows`` and any further columns of ``spine``; ``windows`` has
    an element per window size, in order.  The windows of an anchor end on the same day, so they
    hold the same goods of a SKU or none.  Sums per block of days are gathered by SKU and by goods and joined.
    Only then is a row repeated for each anchor and its windows added up, so that no
    move, sort or hash table ever holds a row per window.  :func:`feature_blocks` and
    :func:`wide_features` turn the rows into features where they are.
    """
    # A SKU that changed its goods has a row for each; every anchor then takes the row of its own.
    sku = spine.join(_held_sales(raw_sales, windows), "sku_id", "left").select("*", F.explode_outer("goods").alias("goods_id"))
    # SKUs without goods find no match; their own ids spread them over all tasks.
    match = F.coalesce("goods_id", "sku_id")

    seasons = season_one_hot(goodsinfo).select(
        "goods_id", sum(k * F.col(c) for k, c in enumerate(SEASON_FEATURES)).cast("int").alias("season"))
    sold = within_span(raw_sales, "data_date", windows).where(F.col("goods_id").isNotNull())
    sold = sold.select("goods_id", typed_day(sold, "goodsale"),
                       F.col("units" if "records" in raw_sales.columns else "goods_num").alias("goods_total"))
    seen = within_span(raw_traffic, "data_date", windows)
    seen = seen.select("goods_id", typed_day(seen, "goodsdaily"), *[F.coalesce(c, F.lit(0)).alias(c) for c in TRAFFIC_COUNTS])
    promotions = _held(spread(promotion_sums(raw_promote, windows), "goods_id"), "goods_id",
                       ["promote_start_time", "promote_end_time", *PROMO_SUMS], "_promotions")
    goods = (_held_blocks(sold, ["goods_id"], ["goods_total"], windows, "_units")
             .join(promotions, "goods_id", "left")
             .join(_held_blocks(seen, ["goods_id"], list(TRAFFIC_COUNTS), windows, "_traffic", daily=True), "goods_id", "left")
             .join(seasons, "goods_id", "left")
             .select(F.col("goods_id").alias("_of_goods"), "_units", "_promotions", "_traffic", "season"))

    def sale_value(entry: Column, name: str) -> Column:
        return F.when(entry["goods_id"].isNotNull(), entry[GOODS_SUMS[name]]) if name in GOODS_SUMS else entry[name]

    def element(window: Column) -> Column:
        own = _sums_within("_sales", dict.fromkeys([*SKU_SUMS, *GOODS_SUMS], "bigint"), lambda e: _in_blocks(e, window), sale_value)
        offers = _sums_within("_promotions", PROMO_SUMS, lambda e: (
            (e["promote_start_time"] >= window["_start"]) & (e["promote_end_time"] < window["_end"])))
        return F.struct(
            window["window_size"].alias("window_size"), own.alias("own"),
            _sums_within("_units", {"goods_total": "bigint"}, lambda e: _in_blocks(e, window)).alias("units"),
            offers.alias("promotions"),
            _sums_within("_traffic", dict.fromkeys(TRAFFIC_COUNTS, "bigint"), lambda e: _in_blocks(e, window)).alias("traffic"))

    def is_own(entry: Column) -> Column:
        return entry["goods_id"].isNotNull() & F.exists("_anchor.sizes", lambda w: _in_blocks(entry, w))

    anchors = sorted({key[0] for key, _, _ in windows.windows})
    each = F.array(*[F.struct(F.lit(a).alias("anchor"), windows.literal_blocks(lambda key, a=a: key[0] == a).alias("sizes")) for a in anchors])
    # Goods stay where they were gathered; only the rows of SKUs move to them.
    same = (F.col("_match") == F.col("_of_goods")) & F.col("goods_id").isNotNull()
    rows = sku.withColumn("_match", match).join(goods, same, "left").select("*", F.explode(each).alias("_anchor"))
    own_goods = F.coalesce(F.get(F.filter("_sales", is_own), F.lit(0))["goods_id"], F.col("goods")[0])
    rows = rows.where(F.when(F.size("goods") > 1, own_goods == F.col("goods_id")).otherwise(True))
    return rows.select("_anchor.anchor", *spine.columns, "season", F.transform("_anchor.sizes", element).alias("windows"))


def window_features(window: Column, season: Column) -> list[Column]:
    """The 26 features of one element of ``windows``, never null."""
    own, promotions, traffic = window["own"], window["promotions"], window["traffic"]
    promotion_values = promotion_means(*[promotions[c] for c in ("pp_sum", "pp_n", "sp_sum", "n")])

    def goods_level(c: Column) -> Column:
        return F.when(own["goods_rows"].isNotNull(), F.coalesce(c.cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))

    sku_num, total = F.coalesce(own["goods_units"], F.lit(0)), window["units"]["goods_total"]
    values = sale_means(*[own[c] for c in SKU_SUMS])
    values += [goods_level(sku_num), goods_level(total), goods_level(safe_ratio(sku_num, total))]
    values += [goods_level(c) for c in promotion_values]
    values += [goods_level(c) for c in traffic_ratios(*[traffic[c] for c in TRAFFIC_COUNTS])]
    values.append(goods_level(safe_ratio(total, traffic["sales_uv"])))
    values += [goods_level(season == k) for k in range(len(SEASON_FEATURES))]
    return [F.coalesce(value, F.lit(0.0)).alias(name) for value, name in zip(values, FEATURES)]


def feature_blocks(inputs: DataFrame) -> DataFrame:
    """One row per anchor, window size and spine SKU with the 26 features, from :func:`window_inputs`."""
    each = inputs.select("anchor", "sku_id", "season", F.explode("windows").alias("_w"))
    return each.select("anchor", "_w.window_size", "sku_id", *window_features(F.col("_w"), F.col("season")))


def wide_features(inputs: DataFrame) -> DataFrame:
    """Add ``features`` to :func:`window_inputs`: the 104-element array, window sizes in order, then features in order."""
    blocks = F.transform("windows", lambda w: F.array(*window_features(w, F.col("season"))))
    return inputs.withColumn("features", F.flatten(blocks)).drop("season", "windows")


def wide_column_names(weeks: tuple[int, ...] = WINDOW_WEEKS) -> list[str]:
    """Names of the 104 positions: ``<feature>_window_size_<w>``."""
    return [f"{c}_window_size_{w}" for w in weeks for c in FEATURES]

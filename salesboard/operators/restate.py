"""Corrections of totals: sales counted twice, and sales counted before their city had a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import PENDING_CITY
from ..functions.decimals import AMOUNT_TYPE, exact_sum, round_half_away
from .aggregate import with_window
from .changelog import latest_state

#: What makes two landed rows the same sale; a null city equals a null city.
SAME_SALE = ["sale_id", "seller_id", "city_id", "sale_amount"]


def mark_copies(sales: DataFrame) -> DataFrame:
    """Valid sales with ``is_copy``: an earlier row is the same sale. Rows without a sale_id are no copies.

    The first row of each sale is a grouped minimum, so a sale delivered a
    million times is never sorted in one task; only sales that were delivered
    more than once are joined back.
    """
    first = F.min(F.struct("arrival_ts", "arrival_seq"))
    repeated = sales.where(F.col("sale_id").isNotNull()).groupBy(*SAME_SALE).agg(first.alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    repeated = repeated.select(*(F.col(name).alias(f"_{name}") for name in SAME_SALE), "_first")
    same = (sales["sale_id"] == repeated["_sale_id"]) & (sales["seller_id"] == repeated["_seller_id"])
    same &= sales["city_id"].eqNullSafe(repeated["_city_id"]) & (sales["sale_amount"] == repeated["_sale_amount"])
    later = F.coalesce(F.struct("arrival_ts", "arrival_seq") > F.col("_first"), F.lit(False))
    return sales.join(repeated, same, "left").withColumn("is_copy", later).drop("_first", *(f"_{name}" for name in SAME_SALE))


def _total(rounded: str) -> Column:
    return F.coalesce(F.sum(rounded), F.lit(0)).try_cast(AMOUNT_TYPE)


def totals_without_copies(marked: DataFrame, key: str, seconds: int) -> DataFrame:
    """Per key: the total of all sales, the total without copies, and how many copies there are."""
    windows = with_window(marked, seconds).groupBy("window_start", key).agg(
        round_half_away(exact_sum("sale_amount"), AMOUNT_TYPE).alias("counted"),
        round_half_away(exact_sum(F.when(~F.col("is_copy"), F.col("sale_amount"))), AMOUNT_TYPE).alias("once"),
        F.count_if("is_copy").alias("copies"),
    )
    return windows.groupBy(key).agg(_total("counted").alias("counted_total"), _total("once").alias("total_amount"), F.sum("copies").alias("n_copies"))


def name_pending_sales(sales: DataFrame, location_changes: DataFrame) -> DataFrame:
    """Sales with ``restated_name``: for those without a city name on arrival the one that their city has by now, if any."""
    latest = latest_state(location_changes, "city_id", ["city_name"], keep=()).select(F.col("city_id").alias("_city"), F.col("city_name").alias("_name"))
    named = sales.join(latest, sales["city_id"] == latest["_city"], "left")
    restated = F.when(F.col("city_name") == PENDING_CITY, F.coalesce("_name", "city_name")).otherwise(F.col("city_name"))
    return named.withColumn("restated_name", restated).drop("_city", "_name")


def restated_totals(named: DataFrame, seconds: int) -> DataFrame:
    """Per city name: its total before and after the sales moved, and how many moved to it.

    A moved sale counts in the window in which it arrived, under its old name
    before and under its new one after, so no sale is lost.
    """
    moved = F.col("city_name") != F.col("restated_name")
    stays = F.struct(F.col("city_name").alias("name"), F.lit(True).alias("before"), (~moved).alias("after"), F.lit(False).alias("moved"))
    comes = F.when(moved, F.struct(F.col("restated_name").alias("name"), F.lit(False).alias("before"), F.lit(True).alias("after"), F.lit(True).alias("moved")))
    placed = with_window(named, seconds).select("window_start", "sale_amount", F.explode(F.array_compact(F.array(stays, comes))).alias("at"))
    amount = lambda when: round_half_away(exact_sum(F.when(F.col(f"at.{when}"), F.col("sale_amount"))), AMOUNT_TYPE).alias(when)
    windows = placed.groupBy("window_start", F.col("at.name").alias("city_name")).agg(amount("before"), amount("after"), F.count_if("at.moved").alias("moved"))
    return windows.groupBy("city_name").agg(_total("before").alias("total_before"), _total("after").alias("total_after"), F.sum("moved").alias("n_moved"))

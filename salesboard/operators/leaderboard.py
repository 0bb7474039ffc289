"""Leaderboards: full ordering of the totals tables and the response records.

A leaderboard has no limit; ties in the total are broken by key ascending
(code point order) and null totals come first. Boards are numbered in parts,
so no single task has to hold a whole one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Parts in which a board is numbered, and the sampled rows that each part stands for.
PARTS = 64
SAMPLE_PER_PART = 32


def board_order(total: str, key: str) -> list[Column]:
    return [F.col(total).desc_nulls_first(), F.col(key).asc()]


def ranked_board(totals: DataFrame, key: str, total: str = "total_amount") -> DataFrame:
    """Every row of a totals table with its 1-based position, highest total first.

    The board is cut into parts at rows of a sample, by each row's own total
    and key. Rows are numbered within their part and shifted by the number of
    rows in the parts before it, of which there are PARTS at most. The totals
    are computed once and kept in the shared checkpoint folder.
    """
    checkpoint_root(totals.sparkSession)
    totals = totals.checkpoint()
    # Compares like the board's order: null totals first, then the highest, then by key.
    place = F.struct(F.col(total).isNotNull().alias("has_total"), (-F.col(total)).alias("total"), F.col(key).alias("key"))
    sample = totals.select(place.alias("place")).orderBy(F.xxhash64("place.key", "place.total")).limit(PARTS * SAMPLE_PER_PART)
    cuts = sample.orderBy("place").collect()[SAMPLE_PER_PART::SAMPLE_PER_PART]
    kind = sample.schema["place"].dataType
    bounds = F.array(*(F.struct(*(F.lit(x).cast(field.dataType).alias(field.name) for x, field in zip(cut.place, kind))) for cut in cuts))
    part = F.size(F.filter(bounds, lambda bound: bound <= place)) if cuts else F.lit(0)
    parted = totals.withColumn("_part", part)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*board_order(total, key)))
    numbered = parted.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return numbered.withColumn("position", (F.col("_local") + F.col("_offset")).cast("int")).drop("_part", "_local", "_offset")


def as_double_or_zero(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def city_response(city_totals: DataFrame) -> DataFrame:
    """City totals as response records: cityName and totalAmount (null as 0.0)."""
    return city_totals.select(
        F.col("city_name").alias("cityName"), as_double_or_zero("total_amount").alias("totalAmount")
    )


def seller_response(seller_totals: DataFrame) -> DataFrame:
    """Seller totals as response records: sellerId, totalAmount, avgPerformance (nulls as 0.0)."""
    return seller_totals.select(
        F.col("seller_id").alias("sellerId"),
        as_double_or_zero("total_amount").alias("totalAmount"),
        as_double_or_zero("avg_performance").alias("avgPerformance"),
    )


def city_service(city_totals: DataFrame) -> DataFrame:
    """The city leaderboard as served: position, cityName, totalAmount."""
    ranked = ranked_board(city_totals.select("city_name", "total_amount"), "city_name")
    return ranked.select(
        "position",
        F.col("city_name").alias("cityName"),
        as_double_or_zero("total_amount").alias("totalAmount"),
    )


def seller_service(seller_totals: DataFrame) -> DataFrame:
    """The seller leaderboard as served: position, sellerId, totalAmount, avgPerformance."""
    ranked = ranked_board(
        seller_totals.select("seller_id", "total_amount", "avg_performance"), "seller_id"
    )
    return ranked.select(
        "position",
        F.col("seller_id").alias("sellerId"),
        as_double_or_zero("total_amount").alias("totalAmount"),
        as_double_or_zero("avg_performance").alias("avgPerformance"),
    )


def json_lines(board: DataFrame, board_name: str, fields: Sequence[str]) -> DataFrame:
    """One JSON object per row, with the given response fields, tagged with the board name."""
    return board.select(
        F.lit(board_name).alias("board"),
        "position",
        F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"}).alias("line"),
    )


def changed_places(old: DataFrame, new: DataFrame, key: str, total: str = "total_amount") -> DataFrame:
    """Keys whose position or total differs between two versions of a totals table, or that one of them lacks."""

    def placed(version: DataFrame, name: str) -> DataFrame:
        ranked = ranked_board(version.select(key, total), key, total)
        return ranked.select(F.col(key).alias("board_key"), F.col("position").alias(f"{name}_position"), F.col(total).alias(f"{name}_total"))

    both = placed(old, "old").join(placed(new, "new"), "board_key", "full")
    same = F.col("old_position").eqNullSafe(F.col("new_position")) & F.col("old_total").eqNullSafe(F.col("new_total"))
    return both.where(~same)

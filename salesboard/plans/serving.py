"""Serving queries over the stored totals tables: scans, response records, leaderboards, JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import leaderboard
from ..sources.tables import read_table


def totals_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored seller totals without the audit column, exactly as stored."""
    return read_table(spark, data_dir, "seller_totals").select("seller_id", "total_amount", "avg_performance")


def response_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored seller totals as response records (camelCase, doubles, null as 0.0)."""
    return leaderboard.seller_response(totals_scan(spark, data_dir))


def city_leaderboard_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored city totals, highest first, as response records with positions."""
    return leaderboard.city_service(read_table(spark, data_dir, "city_totals"))


def seller_leaderboard_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored seller totals, highest first, as response records with positions."""
    return leaderboard.seller_service(read_table(spark, data_dir, "seller_totals"))


def leaderboard_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored leaderboards as JSON lines: board, position and the response object."""
    city = leaderboard.json_lines(
        city_leaderboard_service(spark, data_dir), "city", ["cityName", "totalAmount"]
    )
    seller = leaderboard.json_lines(
        seller_leaderboard_service(spark, data_dir), "seller", ["sellerId", "totalAmount", "avgPerformance"]
    )
    return city.unionByName(seller)


def write_leaderboards(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write each board as JSON lines in position order, one folder per board.

    The board is range-partitioned by position, so its part files, taken in
    name order, are the board in order; no single task writes a whole board.
    """
    lines = leaderboard_json_export(spark, data_dir).cache()
    try:
        for board in ("city", "seller"):
            (
                lines.where(lines.board == board)
                .orderBy("position")
                .select("line")
                .write.mode("overwrite")
                .text(f"{out_dir}/{board}")
            )
    finally:
        lines.unpersist()

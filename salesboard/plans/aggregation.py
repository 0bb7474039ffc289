"""Window reductions, running totals and leaderboards computed from landed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_WINDOW_SECONDS
from ..functions.decimals import to_percent
from ..functions.windows import DAY_SECONDS
from ..operators import aggregate, leaderboard
from ..operators.enrich import SALE_COLUMNS, valid_sales
from ..sources.tables import read_table
from .enrichment import crowded_windows, sales_with_city, sales_with_performance


def city_window_sum(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per arrival window and city name known on arrival: the exact rounded sum."""
    return aggregate.window_sums(sales_with_city(spark, data_dir), "city_name", seconds).select(
        "window_start", "city_name", "window_total"
    )


def seller_window_sum(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per arrival window and seller: the exact rounded sum."""
    sales = valid_sales(read_table(spark, data_dir, "sale_arrivals").select(*SALE_COLUMNS))
    return aggregate.window_sums(sales, "seller_id", seconds).select("window_start", "seller_id", "window_total")


def seller_performance_fold(
    spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Per arrival window and seller: the halving fold of sale performances in arrival order."""
    folds = aggregate.seller_window_folds(sales_with_performance(spark, data_dir), seconds, with_sums=False, crowded=crowded_windows(spark, data_dir, seconds))
    return folds.select("window_start", "seller_id", "fold")


def seller_fold_truncated(
    spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS, tail: int = aggregate.FOLD_TAIL
) -> DataFrame:
    """The seller window fold over each window's newest `tail` sales; the sum covers all sales."""
    folds = aggregate.truncated_seller_folds(sales_with_performance(spark, data_dir), seconds, tail)
    return folds.select("window_start", "seller_id", "fold", "window_total")


def window_rollup_record(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """The reduced record of every city and seller window group."""
    return aggregate.rollup_records(sales_with_city(spark, data_dir), seconds)


def city_running_totals(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """All-time total per city name: its rounded window sums added up."""
    return aggregate.city_running_totals(city_window_sum(spark, data_dir, seconds))


def seller_running_totals(
    spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """All-time total per seller with the rounded fold of its latest window."""
    sales = sales_with_performance(spark, data_dir)
    windows = aggregate.window_sums(sales, "seller_id", seconds)
    return aggregate.seller_running_totals(windows, aggregate.latest_window_folds(sales, seconds, crowded=crowded_windows(spark, data_dir, seconds)))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city name by all-time total, highest first (nulls first, ties by name)."""
    ranked = leaderboard.ranked_board(city_running_totals(spark, data_dir), "city_name")
    return ranked.select("position", "city_name", "total_amount")


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seller by all-time total with latest-window performance, highest first."""
    ranked = leaderboard.ranked_board(seller_running_totals(spark, data_dir), "seller_id")
    return ranked.select("position", "seller_id", "total_amount", "avg_performance")


def daily_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-name revenue and sale count per UTC day."""
    return aggregate.window_sums(
        sales_with_city(spark, data_dir), "city_name", DAY_SECONDS, total_col="day_total", count_col="n_sales"
    ).select("window_start", "city_name", "day_total", "n_sales")


def daily_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and UTC day: revenue, sale count and the halving fold of performances.

    A seller's day grows with the data, so its fold is computed exactly from
    bounded tails (see aggregate.certified_folds) rather than collected whole.
    """
    folds = aggregate.seller_window_folds(sales_with_performance(spark, data_dir), DAY_SECONDS, certified=True)
    return folds.select(
        "window_start", "seller_id", F.col("window_total").alias("day_total"), "n_sales", "fold"
    )


def performance_overflow_windows(
    spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Seller windows whose fold would not fit the stored two-decimal percentage."""
    folds = aggregate.seller_window_folds(sales_with_performance(spark, data_dir), seconds, with_sums=False, crowded=crowded_windows(spark, data_dir, seconds))
    overflow = to_percent("fold").isNull()
    return folds.where(overflow).select("window_start", "seller_id", "fold", "n_sales")

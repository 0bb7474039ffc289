"""Enrichment queries: defaults, snapshot lookups, as-of lookups, performance, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_WINDOW_SECONDS
from ..functions.windows import window_end, window_start
from ..operators import aggregate, enrich
from ..sources.tables import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_arrivals")


def crowded_windows(spark: SparkSession, data_dir: str, seconds: int) -> DataFrame | None:
    """The landed sales' windows that hold more sales than a task should collect, if any."""
    return aggregate.crowded_windows(enrich.valid_sales(_sales(spark, data_dir).select("arrival_ts", "seller_id", "sale_amount")), seconds)


def enrichment_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sale widened with the pending city name, target 0.0 and performance 0.0."""
    sales = _sales(spark, data_dir).select(
        "arrival_seq", "sale_id", "seller_id", "city_id", "sale_amount"
    )
    return enrich.with_enrichment_defaults(sales)


def city_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sale with the city name from the current city table, or the pending name."""
    sales = _sales(spark, data_dir).select("arrival_seq", "city_id")
    locations = read_table(spark, data_dir, "locations")
    return enrich.city_from_snapshot(sales, locations).select("arrival_seq", "city_id", "city_name")


def target_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sale with its seller's latest target value, as is, and whether one exists."""
    sales = enrich.valid_sales(_sales(spark, data_dir)).select("arrival_seq", "seller_id")
    targets = read_table(spark, data_dir, "target_changes")
    return enrich.target_from_latest(sales, targets).select(
        "arrival_seq", "seller_id", "monthly_target", "has_target"
    )


def sale_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sale against its seller's current target: target_amount and performance."""
    sales = enrich.valid_sales(_sales(spark, data_dir)).select("arrival_seq", "seller_id", "sale_amount")
    targets = read_table(spark, data_dir, "target_changes")
    with_target = enrich.target_from_latest(sales, targets)
    return enrich.with_performance(with_target).select(
        "arrival_seq", "seller_id", "target_amount", "performance"
    )


def city_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sale with the city name known when it arrived."""
    sales = _sales(spark, data_dir).select("arrival_seq", "arrival_ts", "city_id")
    changes = read_table(spark, data_dir, "location_changes")
    return enrich.city_asof(sales, changes).select("arrival_seq", "city_name")


def target_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sale with the target known when it arrived and its performance."""
    sales = enrich.valid_sales(_sales(spark, data_dir)).select(
        "arrival_seq", "arrival_ts", "seller_id", "sale_amount"
    )
    changes = read_table(spark, data_dir, "target_changes")
    return enrich.with_performance(enrich.target_asof(sales, changes)).select(
        "arrival_seq", "seller_id", "target_amount", "performance"
    )


def arrival_tumbling_window(
    spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Every landed sale's epoch-aligned tumbling arrival window."""
    sales = _sales(spark, data_dir)
    return sales.select(
        "arrival_seq",
        window_start("arrival_ts", seconds).alias("window_start"),
        window_end("arrival_ts", seconds).alias("window_end"),
    )


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales enriched on arrival with city name, target and performance."""
    return enrich.enrich_on_arrival(
        _sales(spark, data_dir),
        read_table(spark, data_dir, "location_changes"),
        read_table(spark, data_dir, "target_changes"),
    )


def sales_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales with the city name known on arrival (no target lookup)."""
    valid = enrich.valid_sales(_sales(spark, data_dir).select(*enrich.SALE_COLUMNS))
    return enrich.city_asof(valid, read_table(spark, data_dir, "location_changes"))


def sales_with_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales with the target known on arrival and their performance (no city lookup)."""
    valid = enrich.valid_sales(_sales(spark, data_dir).select(*enrich.SALE_COLUMNS))
    return enrich.with_performance(enrich.target_asof(valid, read_table(spark, data_dir, "target_changes")))


__all__ = [
    "enrichment_defaults",
    "city_lookup_join",
    "target_lookup_join",
    "sale_performance",
    "city_asof_join",
    "target_asof_join",
    "arrival_tumbling_window",
    "enriched_sales",
    "sales_with_city",
    "sales_with_performance",
]

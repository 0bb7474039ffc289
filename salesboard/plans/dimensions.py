"""Queries over the city and target changelogs and the city table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.validity import is_usable_target
from ..operators import changelog
from ..sources.tables import read_table


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_changes")


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_changes")


def location_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last city name received per city id, a null name included."""
    return changelog.latest_state(_locations(spark, data_dir), "city_id", ["city_name"]).select(
        "city_id", "city_name", "arrival_ts"
    )


def target_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last monthly target received per seller, whatever its value."""
    return changelog.latest_state(_targets(spark, data_dir), "seller_id", ["monthly_target"]).select(
        "seller_id", "monthly_target", "arrival_ts"
    )


def location_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of every city changelog row."""
    rows = _locations(spark, data_dir).select("arrival_seq", "arrival_ts", "city_id", "city_name")
    return changelog.history_intervals(rows, "city_id").select(
        "city_id", "arrival_seq", "city_name", "valid_from", "valid_to"
    )


def target_changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target changelog rows that change the seller's value; repeats dropped."""
    rows = _targets(spark, data_dir).select("arrival_seq", "arrival_ts", "seller_id", "monthly_target")
    return changelog.compact_changelog(rows, "seller_id", "monthly_target")


def target_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each seller's compacted target changelog."""
    kept = target_changelog_compaction(spark, data_dir)
    return changelog.history_intervals(kept, "seller_id").select(
        "seller_id",
        "arrival_seq",
        "monthly_target",
        "valid_from",
        "valid_to",
        is_usable_target("monthly_target").alias("usable"),
    )


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that two or more city ids carry in the latest state."""
    latest = location_latest_state(spark, data_dir).where(F.col("city_name").isNotNull())
    return (
        latest.groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("city_id")).alias("city_ids"))
        .where(F.col("n_ids") >= 2)
    )


def city_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """City ids whose non-null name changed over the changelog."""
    named = _locations(spark, data_dir).where(F.col("city_name").isNotNull())
    with_prev = changelog.with_previous(named, "city_id", ["city_name"], prefix="prev_")
    changed = F.col("has_prev") & (F.col("city_name") != F.col("prev_city_name"))
    order = F.struct("arrival_ts", "arrival_seq")
    return (
        with_prev.groupBy("city_id")
        .agg(
            F.count_distinct("city_name").alias("n_names"),
            F.count(F.when(changed, F.lit(1))).alias("n_changes"),
            F.min_by("city_name", order).alias("first_name"),
            F.max_by("city_name", order).alias("last_name"),
        )
        .where(F.col("n_names") >= 2)
    )


def location_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city table against the latest changelog state, per id."""
    erp = read_table(spark, data_dir, "locations").select(
        F.col("city_id").cast("string").alias("city_id"), F.col("city_name").alias("erp_name"), F.lit(True).alias("_in_erp")
    )
    stream = location_latest_state(spark, data_dir).select(
        "city_id", F.col("city_name").alias("stream_name"), F.lit(True).alias("_in_stream")
    )
    both = erp.join(stream, "city_id", "full")
    status = (
        F.when(F.col("_in_stream").isNull(), F.lit("only_in_erp"))
        .when(F.col("_in_erp").isNull(), F.lit("only_in_stream"))
        .when(F.col("erp_name").eqNullSafe(F.col("stream_name")), F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return both.select("city_id", "erp_name", "stream_name", status.alias("status"))

"""Sale enrichment: city name and seller target, by snapshot or as known on arrival.

Every sale is kept: a miss gives the pending city name, target 0.0 and
performance 0.0. Keys compare exactly as text ('01' is not '1'); integer ids
of source tables are turned into decimal text, never the reverse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import PENDING_CITY
from ..functions.validity import is_valid_sale, performance, usable_target_or_zero
from ..functions.windows import DAY_SECONDS
from .asof import asof_join
from .changelog import compact_changelog, latest_state

SALE_COLUMNS = ["arrival_seq", "arrival_ts", "sale_id", "seller_id", "city_id", "sale_amount"]


def valid_sales(sales: DataFrame) -> DataFrame:
    """Sales that count: non-null seller and finite amount; redeliveries kept."""
    return sales.where(is_valid_sale("seller_id", "sale_amount"))


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Sales that cannot count, with the reason, for the reject table."""
    reason = F.when(F.col("seller_id").isNull(), F.lit("missing_seller")).otherwise(F.lit("bad_amount"))
    return sales.where(~is_valid_sale("seller_id", "sale_amount")).withColumn("reason", reason)


def with_enrichment_defaults(sales: DataFrame) -> DataFrame:
    """Widen sales with the defaults every enrichment starts from."""
    return sales.withColumns(
        {
            "city_name": F.lit(PENDING_CITY),
            "target_amount": F.lit(0.0),
            "performance": F.lit(0.0),
        }
    )


def city_from_snapshot(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """City name from the current city table; a miss or a null id gives the pending name."""
    names = locations.select(
        F.col("city_id").cast("string").alias("_city_key"), F.col("city_name").alias("_snap_name")
    )
    joined = sales.join(names, sales["city_id"] == names["_city_key"], "left")
    return joined.withColumn("city_name", F.coalesce(F.col("_snap_name"), F.lit(PENDING_CITY))).drop(
        "_city_key", "_snap_name"
    )


def target_from_latest(sales: DataFrame, target_changes: DataFrame) -> DataFrame:
    """The seller's latest target value from the changelog, as is; has_target tells a match."""
    latest = latest_state(target_changes, "seller_id", ["monthly_target"], keep=()).select(
        F.col("seller_id").alias("_t_seller"), "monthly_target", F.lit(True).alias("_t_hit")
    )
    joined = sales.join(latest, sales["seller_id"] == latest["_t_seller"], "left")
    return joined.withColumn("has_target", F.coalesce(F.col("_t_hit"), F.lit(False))).drop(
        "_t_seller", "_t_hit"
    )


def city_asof(
    sales: DataFrame, location_changes: DataFrame, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """City name known when the sale arrived; pending when none applies or the name is null."""
    joined = asof_join(
        sales,
        location_changes.select("arrival_ts", "arrival_seq", "city_id", "city_name"),
        fact_key="city_id",
        version_key="city_id",
        value_cols=["city_name"],
        bucket_seconds=bucket_seconds,
    )
    return joined.withColumn("city_name", F.coalesce(F.col("city_name"), F.lit(PENDING_CITY)))


def target_asof(
    sales: DataFrame,
    target_changes: DataFrame,
    compact: bool = False,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Target known when the sale arrived, taken whatever it is; adds monthly_target and has_target.

    With compact=True, repeated values are dropped from the changelog first,
    which shrinks the interval table without changing any result.
    """
    versions = target_changes.select("arrival_ts", "arrival_seq", "seller_id", "monthly_target")
    if compact:
        versions = compact_changelog(versions, "seller_id", "monthly_target")
    return asof_join(
        sales,
        versions,
        fact_key="seller_id",
        version_key="seller_id",
        value_cols=["monthly_target"],
        matched_col="has_target",
        bucket_seconds=bucket_seconds,
    )


def with_performance(sales_with_target: DataFrame) -> DataFrame:
    """target_amount and performance from monthly_target; unusable targets give 0.0 and 0.0."""
    return sales_with_target.withColumns(
        {
            "target_amount": usable_target_or_zero("monthly_target"),
            "performance": performance("sale_amount", "monthly_target"),
        }
    )


def enrich_on_arrival(
    sales: DataFrame,
    location_changes: DataFrame,
    target_changes: DataFrame,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Valid sales with the city name and target known on arrival, and their performance."""
    valid = valid_sales(sales.select(*SALE_COLUMNS))
    with_city = city_asof(valid, location_changes, bucket_seconds)
    with_target = target_asof(with_city, target_changes, bucket_seconds=bucket_seconds)
    return with_performance(with_target)

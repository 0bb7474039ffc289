"""From the three raw sources to both boards in one run: dropped sales files, the ERP city table, SOAP target responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_WINDOW_SECONDS
from ..functions.windows import utc_wall_time
from ..operators import totals
from ..operators.enrich import city_from_snapshot, rejected_sales, target_asof, valid_sales, with_performance
from ..sinks.snapshots import SnapshotTable, append_once, read_committed_union
from ..sources import csv_drops, polls, soap, topic
from ..sources.tables import read_table


def dropped_sales(drops: DataFrame) -> DataFrame:
    """The sales of accepted files, which arrive when their file is dropped, in order of files and lines."""
    when = drops.select("drop_id", F.col("dropped_ts").alias("arrival_ts"))
    order = F.shiftleft("drop_id", 32) + F.col("line_no")
    return csv_drops.accepted_sales(drops).join(when, "drop_id").select(
        order.alias("arrival_seq"), "arrival_ts", "sale_id", "seller_id", "city_id", "sale_amount"
    )


def polled_changes(responses: DataFrame) -> DataFrame:
    """The targets of usable responses as a changelog, in order of polls and of targets within a response."""
    order = F.shiftleft("poll_id", 20) + F.col("target_pos")
    return soap.poll_targets(responses).select(order.alias("arrival_seq"), F.col("polled_ts").alias("arrival_ts"), "seller_id", "monthly_target")


def _states(spark: SparkSession, sales: DataFrame, locations: DataFrame, changes: DataFrame, seconds: int) -> tuple[DataFrame, DataFrame]:
    """City and seller totals of the sales, from nothing."""
    enriched = with_performance(target_asof(city_from_snapshot(valid_sales(sales), locations), changes))
    now = utc_wall_time(F.current_timestamp())
    city = spark.createDataFrame([], "city_name string, total_amount decimal(15,2), last_updated timestamp_ntz")
    seller = spark.createDataFrame([], "seller_id string, total_amount decimal(15,2), avg_performance decimal(5,2), last_updated timestamp_ntz")
    return (
        totals.upsert_city(totals.city_state_from_table(city), enriched, seconds, now),
        totals.upsert_seller(totals.seller_state_from_table(seller), enriched, seconds, now),
    )


def sources_to_leaderboards_job(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Both boards' totals from the raw sources alone."""
    sales = dropped_sales(read_table(spark, data_dir, "csv_drops"))
    changes = polled_changes(read_table(spark, data_dir, "target_responses"))
    return totals.board_rows(*_states(spark, sales, read_table(spark, data_dir, "locations"), changes, seconds))


def run_sources_to_leaderboards(spark: SparkSession, data_dir: str, out_dir: str, run_id: int, seconds: int = DEFAULT_WINDOW_SECONDS) -> None:
    """The same run with all that it leaves below ``out_dir``; each table takes a run id in once, so a stopped run can be repeated.

    Publishes the three feeds as JSON messages, lands sales and targets,
    keeps rejected files with their path, rejected sales with their reason and
    skipped responses with their label, and writes both totals tables.
    """
    drops, locations, responses = (read_table(spark, data_dir, name) for name in ("csv_drops", "locations", "target_responses"))
    sales = dropped_sales(drops)
    append_once(csv_drops.rejected_drops(drops), f"{out_dir}/quarantine", run_id)
    append_once(soap.skipped_responses(responses), f"{out_dir}/skipped_responses", run_id)
    append_once(rejected_sales(sales), f"{out_dir}/rejected_sales", run_id)
    append_once(sales, f"{out_dir}/sales", run_id)
    landed = read_committed_union(spark, f"{out_dir}/sales")
    topic.publish(landed.select("arrival_seq", "arrival_ts", topic.sale_message("sale_id", "seller_id", "city_id", "sale_amount")), f"{out_dir}/topics/sales", run_id)
    topic.publish(polls.location_messages(locations), f"{out_dir}/topics/locations", run_id)
    topic.publish(soap.target_messages(polled_changes(responses)).select("arrival_seq", "arrival_ts", "value"), f"{out_dir}/topics/targets", run_id)
    soap.land_target_changes(read_committed_union(spark, f"{out_dir}/topics/targets"), f"{out_dir}/target_changes", run_id)
    city, seller = _states(spark, landed, locations, read_committed_union(spark, f"{out_dir}/target_changes"), seconds)
    SnapshotTable(f"{out_dir}/city_totals").commit(city.drop("stamped"), run_id)
    SnapshotTable(f"{out_dir}/seller_totals").commit(seller.drop("stamped"), run_id)

"""Totals jobs: upserts into the stored city and seller totals, and the whole batch run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_WINDOW_SECONDS
from ..functions.decimals import AMOUNT_TYPE, PERCENT_TYPE, to_percent
from ..functions.windows import utc_wall_time
from ..operators import aggregate, totals
from ..operators.enrich import SALE_COLUMNS, enrich_on_arrival, rejected_sales
from ..sinks.snapshots import SnapshotTable, append_once
from ..sources.tables import read_table
from .enrichment import crowded_windows, sales_with_city, sales_with_performance


def default_run_ts(sales: DataFrame) -> Column:
    """Deterministic run stamp when none is given: the latest arrival among the run's sales."""
    latest = sales.agg(F.max(F.unix_micros("arrival_ts")).alias("m")).first()["m"]
    if latest is None:
        return utc_wall_time(F.current_timestamp())
    return utc_wall_time(F.timestamp_micros(F.lit(latest)))


def _run_ts(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None, reported: bool = False) -> Column:
    """The stamp for inserted and changed rows: the given run_ts, else the current time.

    When the stamp is part of a reported result (reported=True) and no run_ts
    is given, the deterministic default_run_ts is used instead of the clock.
    """
    if run_ts is not None:
        return F.lit(run_ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if reported:
        return default_run_ts(read_table(spark, data_dir, "sale_arrivals"))
    return utc_wall_time(F.current_timestamp())


def city_upsert_state(
    spark: SparkSession,
    data_dir: str,
    run_ts: dt.datetime | None = None,
    seconds: int = DEFAULT_WINDOW_SECONDS,
    reported_stamp: bool = False,
) -> DataFrame:
    """Stored city totals after adding every window's city sums (full state)."""
    state = totals.city_state_from_table(read_table(spark, data_dir, "city_totals"))
    stamp = _run_ts(spark, data_dir, run_ts, reported_stamp)
    return totals.upsert_city(state, sales_with_city(spark, data_dir), seconds, stamp)


def seller_upsert_state(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None, seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Stored seller totals after adding every window's sums and latest fold (full state)."""
    state = totals.seller_state_from_table(read_table(spark, data_dir, "seller_totals"))
    return totals.upsert_seller(
        state, sales_with_performance(spark, data_dir), seconds, _run_ts(spark, data_dir, run_ts), crowded_windows(spark, data_dir, seconds)
    )


def city_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city totals table after the upsert: stored totals plus window sums, new names inserted."""
    return city_upsert_state(spark, data_dir).select("city_name", "total_amount")


def seller_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seller totals table after the upsert: totals added, performance from the latest window."""
    return seller_upsert_state(spark, data_dir).select("seller_id", "total_amount", "avg_performance")


def last_updated_stamp(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Audit stamp per city after the upsert: run_ts where a delta arrived, else the stored stamp."""
    return city_upsert_state(spark, data_dir, run_ts, reported_stamp=True).select(
        "city_name", "stamped", "last_updated"
    )


def sales_aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run's result: both boards' totals after adding all landed sales."""
    run_ts = utc_wall_time(F.current_timestamp())
    city = totals.upsert_city(
        totals.city_state_from_table(read_table(spark, data_dir, "city_totals")),
        sales_with_city(spark, data_dir),
        DEFAULT_WINDOW_SECONDS,
        run_ts,
    )
    seller = totals.upsert_seller(
        totals.seller_state_from_table(read_table(spark, data_dir, "seller_totals")),
        sales_with_performance(spark, data_dir),
        DEFAULT_WINDOW_SECONDS,
        run_ts,
        crowded_windows(spark, data_dir, DEFAULT_WINDOW_SECONDS),
    )
    return totals.board_rows(city, seller)


def run_sales_aggregation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    batch_id: int,
    run_ts: dt.datetime | None = None,
    seconds: int = DEFAULT_WINDOW_SECONDS,
) -> dict[str, bool]:
    """Run the batch job and write its tables under out_dir, exactly once per batch id.

    Writes versioned city and seller totals (stamped on inserted and changed
    rows only) and appends rejected sales to the reject table. The enriched
    sales are persisted once and feed both reductions. Returns which tables
    this call wrote (False when the batch id was committed before).
    """
    sales = read_table(spark, data_dir, "sale_arrivals")
    stamp = _run_ts(spark, data_dir, run_ts)
    city_table = SnapshotTable(f"{out_dir}/city_totals")
    seller_table = SnapshotTable(f"{out_dir}/seller_totals")
    enriched = enrich_on_arrival(
        sales, read_table(spark, data_dir, "location_changes"), read_table(spark, data_dir, "target_changes")
    ).persist()
    try:
        city_prev = city_table.read_before(spark, batch_id)
        if city_prev is None:
            city_prev = totals.city_state_from_table(read_table(spark, data_dir, "city_totals"))
        seller_prev = seller_table.read_before(spark, batch_id)
        if seller_prev is None:
            seller_prev = totals.seller_state_from_table(read_table(spark, data_dir, "seller_totals"))
        wrote_city = city_table.commit(
            totals.upsert_city(city_prev, enriched, seconds, stamp).drop("stamped"), batch_id
        )
        wrote_seller = seller_table.commit(
            totals.upsert_seller(seller_prev, enriched, seconds, stamp, crowded_windows(spark, data_dir, seconds)).drop("stamped"), batch_id
        )
        wrote_rejects = append_once(rejected_sales(sales.select(*SALE_COLUMNS)), f"{out_dir}/rejected_sales", batch_id)
    finally:
        enriched.unpersist()
    return {"city_totals": wrote_city, "seller_totals": wrote_seller, "rejected_sales": wrote_rejects}


def jdbc_batch_sink(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """The seller window rows the relational sink holds after writing the whole input."""
    windows = aggregate.seller_window_folds(sales_with_performance(spark, data_dir), seconds, crowded=crowded_windows(spark, data_dir, seconds))
    return windows.select(
        "seller_id",
        "window_start",
        F.col("window_total").cast(AMOUNT_TYPE).alias("window_total"),
        to_percent("fold").cast(PERCENT_TYPE).alias("performance"),
    )

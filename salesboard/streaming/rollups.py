"""City window records as they grow from one trigger interval to the next.

A window that a trigger cuts is emitted several times, each time with its sum
so far. Each micro-batch of sales is kept as exact partial sums per interval,
window and city name, once per batch id. The records are made from these, so
they do not depend on how the stream was cut into batches: a batch may hold
many intervals, and an interval may lie in two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import DEFAULT_WINDOW_SECONDS
from ..functions.decimals import AMOUNT_TYPE, DIFFERENCE_TYPE, WIDE_DECIMAL, exact_sum, round_half_away
from ..functions.windows import window_start
from ..operators.enrich import SALE_COLUMNS, city_asof, valid_sales
from ..sinks.snapshots import append_once, read_committed_union
from .sales_job import CHECKPOINT_INTERVAL

KEYS = ["batch_start", "window_start", "city_name"]


def interval_sums(sales: DataFrame, location_changes: DataFrame, trigger_seconds: int, seconds: int) -> DataFrame:
    """Valid sales per interval, window and city name known on arrival: their number and exact sum."""
    named = city_asof(valid_sales(sales.select(*SALE_COLUMNS)), location_changes)
    starts = {"batch_start": window_start("arrival_ts", trigger_seconds), "window_start": window_start("arrival_ts", seconds)}
    return named.withColumns(starts).groupBy(*KEYS).agg(F.count("*").alias("n_sales"), exact_sum("sale_amount").alias("part"))


def window_records(parts: DataFrame) -> DataFrame:
    """A record for each interval in which a window changed: its sales, the window's rounded total so far, and the change of it.

    A window has one row for each of its intervals here, whatever the number of sales.
    """
    intervals = parts.groupBy(*KEYS).agg(F.sum("n_sales").alias("n_sales"), F.sum("part").alias("part"))
    so_far = Window.partitionBy("window_start", "city_name").orderBy("batch_start")
    total = round_half_away(F.sum("part").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).cast(WIDE_DECIMAL), AMOUNT_TYPE)
    summed = intervals.withColumn("window_total", total)
    change = F.col("window_total") - F.coalesce(F.lag("window_total").over(so_far), F.lit(0).cast(AMOUNT_TYPE))
    return summed.select(*KEYS, "n_sales", "window_total", change.cast(DIFFERENCE_TYPE).alias("change"))


def start_rollup_stream(
    sales_stream: DataFrame, location_changes, out_dir: str, checkpoint_dir: str, trigger_seconds: int = 5, seconds: int = DEFAULT_WINDOW_SECONDS, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps the partial sums of a stream of sales; ``location_changes`` reads the landed changelog, given a session."""

    def land(batch: DataFrame, batch_id: int) -> None:
        append_once(interval_sums(batch, location_changes(batch.sparkSession), trigger_seconds, seconds), out_dir, batch_id)

    writer = sales_stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL})).start()


def emitted_records(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The records of all sales that the stream has kept so far."""
    parts = read_committed_union(spark, out_dir)
    return None if parts is None else window_records(parts)

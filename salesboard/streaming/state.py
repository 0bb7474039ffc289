"""Latest dimension state maintained from a changelog stream.

The stream is reduced with Spark's stateful aggregation: per key, max_by of
the row's values by (arrival_ts, arrival_seq), kept in the checkpointed state
store with no expiry. Each micro-batch emits only the keys it changed
(update mode); those rows replace their keys in a versioned snapshot table,
once per batch id. A null value wins when it is last, and a null key is a
key of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sinks.snapshots import SnapshotTable


def latest_updates(changes: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Streaming aggregation: the last values and arrival_ts per key by (arrival_ts, arrival_seq)."""
    packed = F.struct(*[F.col(c) for c in value_cols], F.col("arrival_ts"), F.col("arrival_seq"))
    return changes.groupBy(key).agg(
        F.max_by(packed, F.struct(F.col("arrival_ts"), F.col("arrival_seq"))).alias("_last")
    )


def merge_updates(table: SnapshotTable, updates: DataFrame, key: str, value_cols: Sequence[str], batch_id: int) -> bool:
    """Replace the updated keys in the snapshot as version batch_id; a committed version is kept."""
    spark = updates.sparkSession
    if table.is_committed(spark, batch_id):
        return False
    rows = updates.select(
        key,
        *[F.col("_last").getField(c).alias(c) for c in value_cols],
        F.col("_last.arrival_ts").alias("arrival_ts"),
        F.col("_last.arrival_seq").alias("arrival_seq"),
    )
    prev = table.read_before(spark, batch_id)
    if prev is None:
        merged = rows
    else:
        kept = prev.join(rows.select(F.col(key).alias("_k")), prev[key].eqNullSafe(F.col("_k")), "left_anti")
        both = kept.unionByName(rows)
        newest = F.max_by(F.struct(*[F.col(c) for c in both.columns]), F.struct("arrival_ts", "arrival_seq"))
        merged = both.groupBy(key).agg(newest.alias("_n")).select(
            *[F.col("_n").getField(c).alias(c) for c in both.columns]
        )
    return table.commit(merged, batch_id)


def start_state_stream(
    changes_stream: DataFrame,
    key: str,
    value_cols: Sequence[str],
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the latest-state stream into a snapshot table under out_dir."""
    table = SnapshotTable(out_dir)
    updates = latest_updates(changes_stream, key, value_cols)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: merge_updates(table, df, key, value_cols, bid))
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def current_state(spark: SparkSession, out_dir: str, key: str, value_cols: Sequence[str]) -> DataFrame | None:
    """The newest committed state: key, values, arrival_ts."""
    snap = SnapshotTable(out_dir).read(spark)
    if snap is None:
        return None
    return snap.select(key, *value_cols, "arrival_ts")

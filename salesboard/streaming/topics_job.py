"""The whole job on its three raw topics: sales, city names and seller targets.

Each topic is a stream of its own and lands as it comes: sales and changelog
records as tables, unusable messages with a reason in a reject table. A landed
sale waits until both changelogs have been read past its arrival. Only then are
the city name and the target known on arrival final, so the totals are the same
whichever topic lands first and however the streams are cut into batches.

Sales are released in numbered steps. What a step releases is written down
before its totals are: all sales landed and arrived up to two stated borders,
less those within the borders of the step before. A step that was interrupted is
repeated with the same sales, and each totals table takes it in once. A sale
that lands after its time was released belongs to the next step.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import codecs
from ..operators.enrich import SALE_COLUMNS
from ..sinks.snapshots import SnapshotTable, append_once, committed_children, read_committed_union
from ..sources import soap
from .landing import land_batch
from .sales_job import CHECKPOINT_INTERVAL, SalesStreamConfig, process_batch

CHANGES = {
    "locations": "arrival_ts timestamp, arrival_seq bigint, city_id string, city_name string",
    "targets": "arrival_ts timestamp, arrival_seq bigint, seller_id string, monthly_target double",
}


@dataclass
class TopicsJob:
    """Where the job keeps its tables, and the totals that it starts from.

    A topic without new messages holds sales back. With ``quiet_seconds`` it
    counts as read up to that long before the latest arrival on any topic.
    """

    spark: SparkSession
    totals: SalesStreamConfig
    quiet_seconds: int | None = None
    _releasing: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str, quiet_seconds: int | None = None, **totals) -> TopicsJob:
        """The job with all its tables below one folder; ``totals`` are further settings of SalesStreamConfig."""

        def changes(topic: str):
            return lambda s: read_committed_union(s, f"{out_dir}/{topic}") or s.createDataFrame([], CHANGES[topic])

        return cls(spark, SalesStreamConfig(out_dir, changes("locations"), changes("targets"), **totals), quiet_seconds)

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(f"{self.totals.out_dir}/{name}")

    def _note(self, topic: str, batch: DataFrame, batch_id: int) -> None:
        """Writes down how far a topic has been read."""
        table = self._table(f"progress/{topic}")
        before = table.read_before(self.spark, batch_id)
        latest = batch.select("arrival_ts") if before is None else batch.select("arrival_ts").union(before.select("arrival_ts"))
        table.commit(latest.agg(F.max("arrival_ts").alias("arrival_ts")), batch_id)

    def land_sales(self, messages: DataFrame, batch_id: int) -> None:
        """Lands messages (arrival_ts, arrival_seq, topic_partition, topic_offset, payload), then releases what it can."""
        land_batch(messages, f"{self.totals.out_dir}/sales", batch_id)
        self._note("sales", messages, batch_id)
        self.release()

    def land_changes(self, topic: str, messages: DataFrame, batch_id: int) -> None:
        """Lands messages (arrival_ts, arrival_seq, value) of ``locations`` or ``targets``, then releases what it can."""
        if topic == "locations":
            record = codecs.parse_json_object("value", ("city_id", "city_name"))
            decoded = messages.select("arrival_ts", "arrival_seq", "value", record.alias("r")).select("arrival_ts", "arrival_seq", "r.city_id", "r.city_name", "value")
        else:
            decoded = soap.decode_target_messages(messages, keep=("arrival_ts", "value")).select("arrival_ts", "arrival_seq", "seller_id", "monthly_target", "value")
        key = decoded.columns[2]
        append_once(decoded.where(F.col(key).isNotNull()).drop("value"), f"{self.totals.out_dir}/{topic}", batch_id)
        unusable = decoded.where(F.col(key).isNull()).select("arrival_seq", F.col("value").alias("payload"), F.lit(f"no_{key}").alias("reason"))
        append_once(unusable, f"{self.totals.out_dir}/rejected_{topic}", batch_id)
        self._note(topic, messages, batch_id)
        self.release()

    def _border(self, everything: bool) -> int | None:
        """The arrival time, in microseconds, up to which all topics have been read."""
        tables = [self._table(f"progress/{topic}").read(self.spark) for topic in ("sales", *CHANGES)]
        read = [None if table is None else table.select(F.unix_micros("arrival_ts")).first()[0] for table in tables]
        latest = max((x for x in read if x is not None), default=None)
        if everything or latest is None:
            return latest
        if self.quiet_seconds is not None:
            read = [max(x or 0, latest - self.quiet_seconds * 1_000_000) for x in read]
        return None if None in read else min(read)

    def release(self, everything: bool = False) -> None:
        """Adds the sales whose time has come to the totals; with ``everything``, all sales: the topics have been read to their ends."""
        with self._releasing:
            steps = self._table("releases")
            last = steps.latest_version(self.spark)
            if last is not None:
                self._add(last)  # changes nothing unless the step was interrupted
            border = self._border(everything)
            landed = committed_children(self.spark, f"{self.totals.out_dir}/sales/landed", "batch")
            if border is None or not landed:
                return
            now = (border, landed[-1][0])
            if last is None or now != self._borders(last):
                step = 0 if last is None else last + 1
                steps.commit(self.spark.createDataFrame([now], "arrived bigint, batch bigint"), step)
                self._add(step)

    def _borders(self, step: int) -> tuple[int, int]:
        return tuple(self._table("releases").read(self.spark, step).first())

    def _add(self, step: int) -> None:
        if all(table.is_committed(self.spark, step) for table in (self.totals.city_table(), self.totals.seller_table())):
            return
        base = f"{self.totals.out_dir}/sales/landed"
        paths = [path for _, path in committed_children(self.spark, base, "batch")]
        sales = self.spark.read.option("basePath", base).parquet(*paths)
        within = lambda borders: (F.unix_micros("arrival_ts") <= borders[0]) & (F.col("batch") <= borders[1])
        due = within(self._borders(step))
        if step:
            due &= ~within(self._borders(step - 1))
        process_batch(self.totals, sales.where(due).select(*SALE_COLUMNS), step)

    def start(self, streams: dict[str, DataFrame], checkpoint_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
        """Starts a query for each of the streams ``sales``, ``locations`` and ``targets``."""
        land = {"sales": self.land_sales} | {topic: lambda df, n, topic=topic: self.land_changes(topic, df, n) for topic in CHANGES}
        return [
            stream.writeStream.foreachBatch(land[topic]).option("checkpointLocation", f"{checkpoint_dir}/{topic}")
            .trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL})).start()
            for topic, stream in streams.items()
        ]

"""Incremental polls of a relational table by an incrementing id.

The poll reads only rows whose id exceeds the stored offset, so updates and
deletes of older rows are never seen (the behaviour of an incrementing-id
connector). The filter is pushed into the scan: Parquet row-group statistics
or, over JDBC, a WHERE clause split into id ranges across tasks.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codecs


def incremental_scan(table: DataFrame, id_col: str, offset: int = 0) -> DataFrame:
    """Rows with id_col > offset, plus next_offset = the largest id returned (on every row).

    The next offset is a single value the caller stores, so it is computed
    eagerly; an empty result keeps the offset.
    """
    rows = table.where(F.col(id_col) > F.lit(int(offset)))
    top = rows.agg(F.max(id_col).alias("m")).first()["m"]
    next_offset = int(offset) if top is None else int(top)
    return rows.withColumn("next_offset", F.lit(next_offset).cast("bigint"))


def read_jdbc_incremental(
    spark: SparkSession,
    url: str,
    table: str,
    id_col: str,
    offset: int,
    upper_bound: int,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Partitioned JDBC read of rows with id_col > offset (ranges split across tasks)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = (
        reader.option("partitionColumn", id_col)
        .option("lowerBound", str(int(offset) + 1))
        .option("upperBound", str(max(int(upper_bound), int(offset) + 2)))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().where(F.col(id_col) > F.lit(int(offset)))


def poll_locations(locations: DataFrame, last_id: int = 0) -> DataFrame:
    """City rows with city_id > last_id as changelog records: city_id as decimal text, name unchanged."""
    return locations.where(F.col("city_id") > F.lit(int(last_id))).select(
        F.col("city_id").cast("string").alias("city_id"), "city_name"
    )


def location_messages(locations: DataFrame) -> DataFrame:
    """City rows as the poll publishes them: {"city_id": number, "city_name": string}."""
    return locations.select(codecs.encode_json(F.col("city_id"), F.col("city_name")).alias("value"))


def decode_location_messages(messages: DataFrame) -> DataFrame:
    """Location messages to string-keyed records; a numeric id becomes its decimal text."""
    parsed = codecs.parse_json_object("value", ("city_id", "city_name"))
    return messages.select(parsed.getField("city_id").alias("city_id"), parsed.getField("city_name").alias("city_name"))


class OffsetStore:
    """The last id seen by a poll, kept as a small JSON file in a shared folder."""

    def __init__(self, path: str):
        self.path = path

    def read(self, default: int = 0) -> int:
        if not os.path.exists(self.path):
            return default
        with open(self.path) as fh:
            return int(json.load(fh)["last_id"])

    def write(self, last_id: int) -> None:
        os.makedirs(os.path.dirname(self.path) or ".", exist_ok=True)
        tmp = self.path + ".tmp"
        with open(tmp, "w") as fh:
            json.dump({"last_id": int(last_id)}, fh)
        os.replace(tmp, self.path)


def run_location_poll(locations: DataFrame, store: OffsetStore, topic_dir: str, run_id: int) -> int:
    """One poll: publish new city rows as JSON messages, then store the new last id.

    The messages carry arrival_ts (the poll's time) and arrival_seq (run id
    and row position); the offset is stored only after the publish.
    Returns the number of rows published.
    """
    from .topic import publish

    last_id = store.read()
    new_rows = locations.where(F.col("city_id") > F.lit(last_id))
    top = new_rows.agg(F.max("city_id").alias("m"), F.count(F.lit(1)).alias("n")).first()
    if not top["n"]:
        return 0
    stamped = new_rows.select(
        codecs.encode_json(F.col("city_id"), F.col("city_name")).alias("value"),
        F.current_timestamp().alias("arrival_ts"),
        (F.lit(int(run_id)) * F.lit(1_000_000_000) + F.col("city_id")).alias("arrival_seq"),
    )
    publish(stamped, topic_dir, run_id)
    store.write(int(top["m"]))
    return int(top["n"])

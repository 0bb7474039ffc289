"""The raw sales topic: scan, decode, land, publish.

A topic is a log of JSON strings addressed by (partition, offset). Landed
here it is a table with arrival_ts / arrival_seq stamped once at landing;
a redelivered message repeats partition, offset and payload with a later
arrival. `read_kafka` reads the same shape from a Kafka cluster when the
Kafka connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codecs

LANDED_COLUMNS = [
    "arrival_seq",
    "arrival_ts",
    "topic_partition",
    "topic_offset",
    "sale_id",
    "seller_id",
    "city_id",
    "sale_amount",
]


class RejectedMessageError(ValueError):
    """Raised in strict mode when a message cannot become a sale."""


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with the decoded sale fields and status columns added."""
    decoded = messages.withColumn("_sale", codecs.decode_sale_payload("payload"))
    return decoded.select(
        *messages.columns, *[F.col("_sale").getField(f).alias(f) for f in codecs.SALE_FIELDS], F.col("_sale.status")
    )


def split_accepted(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted sales, rejected messages with payload and reason)."""
    accepted = decoded.where(F.col("status") == F.lit("ok"))
    rejected = decoded.where(F.col("status") != F.lit("ok")).select(
        "arrival_seq", "payload", F.col("status").alias("reason")
    )
    return accepted, rejected


def land(
    messages: DataFrame,
    landed_path: str,
    reject_path: str,
    strict: bool = False,
    mode: str = "append",
) -> DataFrame:
    """Decode messages, write accepted sales to the landed table and rejects to the reject table.

    In strict mode the first rejected message raises instead (nothing is written).
    """
    decoded = decode_messages(messages)
    accepted, rejected = split_accepted(decoded)
    if strict:
        first = rejected.orderBy("arrival_seq").limit(1).collect()
        if first:
            row = first[0]
            raise RejectedMessageError(f"message {row['arrival_seq']} rejected: {row['reason']}")
    accepted.select(*LANDED_COLUMNS).write.mode(mode).parquet(landed_path)
    rejected.write.mode(mode).parquet(reject_path)
    return accepted.select(*LANDED_COLUMNS)


def redeliveries(messages: DataFrame) -> DataFrame:
    """(partition, offset) pairs landed two or more times, with span and payload agreement."""
    grouped = messages.groupBy("topic_partition", "topic_offset").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
        F.count_distinct("payload").alias("_n_values"),
        F.count(F.when(F.col("payload").isNull(), F.lit(1))).alias("_n_nulls"),
    )
    same = ((F.col("_n_values") == 0) | ((F.col("_n_values") == 1) & (F.col("_n_nulls") == 0)))
    return grouped.where(F.col("n_copies") >= 2).select(
        "topic_partition", "topic_offset", "n_copies", "first_arrival_ts", "last_arrival_ts", same.alias("same_payload")
    )


#: Offsets that are looked at in one piece when gaps are searched.
GAP_BLOCK = 1 << 16


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Per partition, the runs of offsets between its least and greatest one that no landed message has.

    Offsets are compared with the one before within blocks of offsets; a
    block's first one with the last one of the block before. So no task needs
    a whole partition.
    """
    block = F.floor(F.col("topic_offset") / GAP_BLOCK)
    landed = messages.select("topic_partition", "topic_offset", block.alias("block")).dropna().distinct()
    within = F.lag("topic_offset").over(Window.partitionBy("topic_partition", "block").orderBy("topic_offset"))
    ends = landed.groupBy("topic_partition", "block").agg(F.min("topic_offset").alias("topic_offset"), F.max("topic_offset").alias("last"))
    between = F.lag("last").over(Window.partitionBy("topic_partition").orderBy("block"))
    steps = landed.withColumn("before", within).select("topic_partition", "topic_offset", "before")
    steps = steps.unionByName(ends.withColumn("before", between).select("topic_partition", "topic_offset", "before"))
    gaps = steps.where("topic_offset - before > 1")
    return gaps.select(
        "topic_partition",
        (F.col("before") + 1).alias("first_missing"),
        (F.col("topic_offset") - 1).alias("last_missing"),
        (F.col("topic_offset") - F.col("before") - 1).alias("n_missing"),
    )


def scan(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): its value as landed first, and that landing's arrival_ts."""
    first = F.min_by(F.struct("payload", "arrival_ts"), F.struct("arrival_ts", "arrival_seq"))
    return messages.groupBy("topic_partition", "topic_offset").agg(first.alias("_first")).select(
        "topic_partition",
        "topic_offset",
        F.col("_first.payload").alias("value"),
        F.col("_first.arrival_ts").alias("arrival_ts"),
    )


def sale_message(sale_id: str, seller_id: str, city_id: str, sale_amount: str) -> Column:
    """value: a JSON object with the sale's four fields; NaN and infinities as strings."""
    return codecs.encode_json(F.col(sale_id), F.col(seller_id), F.col(city_id), F.col(sale_amount)).alias("value")


def publish(values: DataFrame, topic_dir: str, batch_id: int) -> bool:
    """Append a batch of messages to a folder-backed topic once per batch id.

    The batch is written to its own folder named after the batch id and is
    considered committed when Spark's _SUCCESS marker exists; republishing a
    committed batch adds nothing. Returns True when the batch was written.
    """
    from ..sinks.snapshots import append_once

    return append_once(values, topic_dir, batch_id)


def read_kafka(spark: SparkSession, bootstrap: str, topic_name: str, streaming: bool = True) -> DataFrame:
    """Read a Kafka topic from its earliest offset as (topic_partition, topic_offset, value, arrival_ts)."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic_name)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )

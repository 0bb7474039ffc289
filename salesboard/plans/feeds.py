"""Feed queries: the sales topic, SOAP target responses, CSV drops, table polls and encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codecs
from ..sources import csv_drops, polls, soap, topic
from ..sources.tables import read_table

# ------------------------------------------------------------ sales topic


def sales_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw topic message decoded into typed sale fields and a usability status."""
    return topic.decode_messages(read_table(spark, data_dir, "sale_messages")).select(
        "arrival_seq", "sale_id", "seller_id", "city_id", "sale_amount", "status"
    )


def sales_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted sales of the raw topic, redeliveries kept, with their topic coordinates."""
    accepted, _ = topic.split_accepted(topic.decode_messages(read_table(spark, data_dir, "sale_messages")))
    return accepted.select(*topic.LANDED_COLUMNS)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per decode status, with the number of distinct topic offsets."""
    decoded = topic.decode_messages(read_table(spark, data_dir, "sale_messages"))
    return decoded.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("topic_partition", "topic_offset").alias("n_distinct_offsets"),
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages landed more than once, how often and over what span."""
    return topic.redeliveries(read_table(spark, data_dir, "sale_messages"))


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic from the earliest offset: one value per partition offset."""
    return topic.scan(read_table(spark, data_dir, "sale_messages"))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sale as one unkeyed JSON message carrying its four fields."""
    sales = read_table(spark, data_dir, "sale_arrivals")
    return sales.select("arrival_seq", topic.sale_message("sale_id", "seller_id", "city_id", "sale_amount"))


def feed_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seller export row as a schemaless JSON message, nulls written out."""
    roster = read_table(spark, data_dir, "seller_roster")
    return roster.select(
        codecs.encode_json(F.col("seller_id"), F.col("seller_name"), F.col("city_id")).alias("value")
    )


def locations_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """City table rows published as changelog messages, then decoded into string-keyed records."""
    messages = polls.location_messages(read_table(spark, data_dir, "locations"))
    return polls.decode_location_messages(messages)


def targets_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target changelog rows published as PascalCase messages with quoted numbers, then decoded."""
    messages = soap.target_change_messages(read_table(spark, data_dir, "target_changes"))
    return soap.decode_target_messages(messages)


# ------------------------------------------------------------ SOAP responses


def targets_xml_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Target element of every well-formed stored SOAP response."""
    return soap.extract_targets(read_table(spark, data_dir, "target_responses"))


def target_response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored SOAP response labelled usable or by the kind of failure."""
    return soap.label_responses(read_table(spark, data_dir, "target_responses")).select(
        "poll_id", "label", "n_targets", "usable"
    )


def soap_targets_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller target records from the usable SOAP responses, one per Target."""
    return soap.poll_targets(read_table(spark, data_dir, "target_responses")).select(
        "poll_id", "target_pos", "seller_id", "monthly_target"
    )


def poll_target_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest target per seller straight from the usable SOAP responses, in poll order."""
    return soap.latest_polled_targets(read_table(spark, data_dir, "target_responses"))


# ------------------------------------------------------------ CSV drops


def csv_sales_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every '.csv' drop, fields bound by header name, all as text."""
    return csv_drops.scan(read_table(spark, data_dir, "csv_drops"))


def csv_error_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drop classified as accepted, rejected (malformed line) or ignored (name)."""
    return csv_drops.classify(read_table(spark, data_dir, "csv_drops"))


def csv_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales from the accepted drops, one row per data line."""
    return csv_drops.accepted_sales(read_table(spark, data_dir, "csv_drops"))


# ------------------------------------------------------------ table polls


def jdbc_incremental_scan(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """City table rows above the stored id offset, with the next offset on every row."""
    return polls.incremental_scan(read_table(spark, data_dir, "locations"), "city_id", offset)


def erp_locations_poll(spark: SparkSession, data_dir: str, last_id: int = 0) -> DataFrame:
    """City table rows whose id exceeds the last id seen, as changelog records with text ids."""
    return polls.poll_locations(read_table(spark, data_dir, "locations"), last_id)


def topic_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets of the sales topic that never landed."""
    return topic.missing_offsets(read_table(spark, data_dir, "sale_messages"))

"""CSV sales files dropped for pickup.

Each drop is one file: its path, drop time and whole text. Only names ending
in '.csv' (case-sensitive) are read. The header names the columns in any
order; sale_id, seller_id, city_id and sale_amount bind by name and extra
columns are ignored. A file with any malformed line (field count differs
from the header's, or a non-numeric amount) is rejected whole.

Parsing runs inside each row with array functions, so the accept/reject
decision needs no shuffle; only accepted files are exploded into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codecs
from ..sinks.snapshots import append_once, read_committed_union


def _matching(drops: DataFrame) -> DataFrame:
    return drops.where(F.col("file_path").endswith(".csv"))


def _parsed(drops: DataFrame) -> DataFrame:
    """Adds _header, _data and _bad_lines; the file text is parsed once per row."""
    parsed = drops.withColumn("_drop", codecs.parse_drop("content"))
    return parsed.select(
        *drops.columns,
        F.col("_drop.header").alias("_header"),
        F.col("_drop.data").alias("_data"),
        F.col("_drop.bad_lines").alias("_bad_lines"),
    )


def _lines(parsed: DataFrame) -> DataFrame:
    exploded = parsed.select("drop_id", "_header", F.posexplode(F.col("_data")).alias("_pos", "_line"))
    bound = codecs.bind_fields(F.col("_header"), F.col("_line"), codecs.CSV_SALE_FIELDS)
    return exploded.select(
        "drop_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        *[bound.getField(name).alias(name) for name in codecs.CSV_SALE_FIELDS],
    )


def scan(drops: DataFrame) -> DataFrame:
    """Every data line of every matching drop, fields as text; nothing validated."""
    return _lines(_parsed(_matching(drops)))


def classify(drops: DataFrame) -> DataFrame:
    """status ('accepted', 'rejected', 'ignored'), bad_lines and data_lines per drop."""
    parsed = _parsed(drops)
    matching = F.col("file_path").endswith(".csv")
    bad = F.col("_bad_lines")
    status = (
        F.when(~matching, F.lit("ignored")).when(bad > 0, F.lit("rejected")).otherwise(F.lit("accepted"))
    )
    return parsed.select(
        "drop_id",
        "file_path",
        status.alias("status"),
        F.when(matching, bad).otherwise(F.lit(0)).cast("int").alias("bad_lines"),
        F.size(F.col("_data")).cast("int").alias("data_lines"),
    )


def _typed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sale_amount", F.col("sale_amount").try_cast("double"))


def accepted_sales(drops: DataFrame) -> DataFrame:
    """Typed sales of accepted drops: drop_id, line_no, ids as text, sale_amount as double."""
    parsed = _parsed(_matching(drops)).where(F.col("_bad_lines") == 0)
    return _typed(_lines(parsed))


def rejected_drops(drops: DataFrame) -> DataFrame:
    """Drops rejected whole, with their path and number of bad lines, for the quarantine table."""
    return classify(drops).where(F.col("status") == F.lit("rejected")).select(
        "drop_id", "file_path", "bad_lines", "data_lines"
    )


def ingest(drops: DataFrame, out_dir: str, run_id: int) -> dict[str, int]:
    """Land new drops once: accepted sales, quarantined drops and the processed-drop ledger.

    Drops already in the ledger are skipped, so a rerun adds nothing. Landed
    rows are stamped once with arrival_ts (the run's time) and a unique
    arrival_seq derived from (drop_id, line_no). Each run writes its own
    folder under out_dir, committed by Spark's _SUCCESS marker, so a repeated
    run id leaves everything unchanged.
    """
    spark = drops.sparkSession
    processed = read_committed_union(spark, f"{out_dir}/processed")
    fresh = drops
    if processed is not None:
        fresh = drops.join(processed.select("drop_id"), "drop_id", "left_anti")
    fresh = fresh.cache()
    try:
        landed = accepted_sales(fresh).select(
            (F.col("drop_id") * F.lit(1_000_000) + F.col("line_no")).alias("arrival_seq"),
            F.current_timestamp().alias("arrival_ts"),
            "drop_id",
            "line_no",
            "sale_id",
            "seller_id",
            "city_id",
            "sale_amount",
        )
        quarantined = rejected_drops(fresh)
        status = classify(fresh).select("drop_id", "file_path", "status")
        wrote = append_once(landed, f"{out_dir}/landed", run_id)
        append_once(quarantined, f"{out_dir}/quarantine", run_id)
        append_once(status, f"{out_dir}/processed", run_id)
        counts = status.groupBy("status").count().collect()
    finally:
        fresh.unpersist()
    result = {row["status"]: int(row["count"]) for row in counts}
    result["written"] = int(wrote)
    return result

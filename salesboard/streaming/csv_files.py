"""CSV drops picked up from a folder as they appear.

Files are read whole (one row per file) by Spark's binary-file stream source, which
records processed files in its checkpoint. Each micro-batch is parsed like
the batch ingest (matching names, header binding, whole-file rejection);
accepted sales and quarantined drops are appended once per batch id. The
batch's files are then moved beside the input folder: accepted files to
finished/, rejected files to error/. The file list of one batch is bounded
by maxFilesPerTrigger, so the moves are driver-side metadata operations only.

A drop's id comes from its name, `<drop_id>__<original name>`. A drop is a file,
or a folder of that name that holds the file, as Spark writes it when a table
is cut into files (`stage_drops`). A batch replayed after its files were moved finds them missing, reads nothing, and
its landing is already committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sinks.snapshots import append_once, read_committed_union
from ..sources import csv_drops

#: The path of a drop with its id and original name; a partition folder's name starts with its column.
DROP_PATH = r"^(.*/(?:[^/=]+=)?(\d+)__([^/]*))(?:/[^/]+)?$"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def drop_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream of dropped '.csv' files: drop_id, file_path (original name), source path, content."""
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("ignoreMissingFiles", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(input_dir)
    )
    part = lambda k: F.regexp_extract("path", DROP_PATH, k)
    drops = raw.select(part(2).cast("long").alias("drop_id"), part(3).alias("file_path"), part(1).alias("source_path"), F.col("content").cast("string").alias("content"))
    return drops.where(F.col("file_path").endswith(".csv"))


def stage_drops(drops: DataFrame, input_dir: str) -> None:
    """Writes a table of drops (drop_id, file_path, content) into the input folder, one drop a folder; Spark's tasks write them."""
    name = F.concat_ws("__", F.col("drop_id").cast("string"), F.regexp_extract("file_path", r"([^/]*)$", 1))
    drops.select(name.alias("drop"), F.col("content").alias("value")).repartition("drop").write.partitionBy("drop").text(input_dir)


def _move(spark: SparkSession, source: str, target_dir: str) -> None:
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dst_dir = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs.mkdirs(dst_dir)
    if fs.exists(src):
        fs.rename(src, jvm.org.apache.hadoop.fs.Path(dst_dir, src.getName()))


def process_drops(batch: DataFrame, out_dir: str, finished_dir: str, error_dir: str, batch_id: int) -> bool:
    drops = batch.persist()
    try:
        wrote = append_once(csv_drops.accepted_sales(drops), f"{out_dir}/landed", batch_id)
        append_once(csv_drops.rejected_drops(drops), f"{out_dir}/quarantine", batch_id)
        moves = (
            csv_drops.classify(drops)
            .join(drops.select("drop_id", "source_path"), "drop_id")
            .select("source_path", "status")
            .collect()
        )
    finally:
        drops.unpersist()
    spark = batch.sparkSession
    for row in moves:
        _move(spark, row["source_path"], error_dir if row["status"] == "rejected" else finished_dir)
    return wrote


def start_csv_stream(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the pickup; finished/ and error/ are created beside input_dir."""
    parent = os.path.dirname(input_dir.rstrip("/"))
    finished, error = f"{parent}/finished", f"{parent}/error"
    stream = drop_stream(spark, input_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: process_drops(df, out_dir, finished, error, bid)
    ).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def landed_drops(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_committed_union(spark, f"{out_dir}/landed")

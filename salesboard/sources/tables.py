"""Landed tables, read from a folder of Parquet files named after the table.

Reads are lazy: Catalyst prunes columns and pushes filters into the Parquet
scan, so a job reads only what it uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sale_arrivals",
    "sale_messages",
    "csv_drops",
    "locations",
    "location_changes",
    "target_changes",
    "target_responses",
    "seller_roster",
    "city_totals",
    "seller_totals",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from data_dir."""
    return spark.read.parquet(table_path(data_dir, name))

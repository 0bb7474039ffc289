"""Declared-rule checks for the seller export and the city table.

Parquet enforces no key, not-null, length or foreign-key rule, so the rules
of the relational source tables are checked as a table job: a grouped count
for keys, predicates for nulls and lengths, and an anti-join against the
(small, size-bounded) city table for foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_NAME = 100


def _too_long(c: str) -> F.Column:
    return F.char_length(F.col(c)) > F.lit(MAX_NAME)


def seller_row_violations(roster: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per offending roster row and rule, with the row's fields as stored."""
    cols = ["seller_id", "seller_name", "city_id"]
    counts = roster.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n"))
    dup_keys = counts.where(F.col("_n") >= 2).select(F.col("seller_id").alias("_dup_id"))
    duplicates = roster.join(dup_keys, roster["seller_id"] == dup_keys["_dup_id"], "left_semi").select(
        F.lit("duplicate_key").alias("rule"), *cols
    )
    null_name = roster.where(F.col("seller_name").isNull()).select(F.lit("null_name").alias("rule"), *cols)
    too_long = roster.where(_too_long("seller_name")).select(F.lit("name_too_long").alias("rule"), *cols)
    city_ids = locations.select(F.col("city_id").alias("_city"))
    unknown = (
        roster.where(F.col("city_id").isNotNull())
        .join(city_ids, F.col("city_id") == F.col("_city"), "left_anti")
        .select(F.lit("unknown_city").alias("rule"), *cols)
    )
    return duplicates.unionByName(null_name).unionByName(too_long).unionByName(unknown)


def constraint_report(roster: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per table, rule and key: n = offending rows (a duplicate key counts all its rows)."""
    rows = seller_row_violations(roster, locations)
    seller = rows.groupBy("rule", "seller_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("seller_roster").alias("table_name"),
        "rule",
        F.col("seller_id").cast("string").alias("key_value"),
        "n",
    )
    loc_counts = locations.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    loc_dup = loc_counts.where(F.col("n") >= 2).select(F.lit("duplicate_key").alias("rule"), "city_id", "n")
    loc_null = locations.where(F.col("city_name").isNull()).groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    loc_long = locations.where(_too_long("city_name")).groupBy("city_id").agg(F.count(F.lit(1)).alias("n"))
    loc = (
        loc_dup.unionByName(loc_null.select(F.lit("null_name").alias("rule"), "city_id", "n"))
        .unionByName(loc_long.select(F.lit("name_too_long").alias("rule"), "city_id", "n"))
        .select(
            F.lit("locations").alias("table_name"),
            "rule",
            F.col("city_id").cast("string").alias("key_value"),
            "n",
        )
    )
    return seller.unionByName(loc)

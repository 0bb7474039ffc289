"""Batch jobs that write tables: once per batch id, stamped, and the leaderboard export."""

import json
import os

from salesboard.plans import serving, totals
from salesboard.sinks.jdbc import JdbcTarget, merge_statement

from .conftest import data_root


def test_leaderboard_json_lines(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.01")
    serving.write_leaderboards(spark, data_dir, scratch_dir)
    lines = spark.read.text(f"{scratch_dir}/city").collect()
    parsed = [json.loads(r["value"]) for r in lines]
    assert parsed and all(set(p) == {"cityName", "totalAmount"} for p in parsed)
    assert len(parsed) == spark.read.parquet(os.path.join(data_dir, "city_totals.parquet")).count()


def test_merge_statement():
    target = JdbcTarget("jdbc:x", "seller_windows", ["seller_id", "window_start"], {})
    sql = merge_statement(target, ["seller_id", "window_start", "window_total", "performance"])
    assert sql.startswith("MERGE INTO seller_windows t USING seller_windows_staging s ON t.seller_id = s.seller_id")
    assert "UPDATE SET window_total = s.window_total, performance = s.performance" in sql

"""Physical plans: small dimension sides broadcast, scans pruned, no Python evaluation in batch plans."""

import os

import pytest

from salesboard.plans import aggregation, dimensions, enrichment, feeds, serving, totals

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def test_asof_join_broadcasts_the_interval_side(spark, sf):
    text = plan_text(enrichment.city_asof_join(spark, sf))
    assert "BroadcastHashJoin" in text


def test_window_sum_scan_reads_only_needed_columns(spark, sf):
    text = plan_text(aggregation.city_window_sum(spark, sf))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "sale_arrivals" in line]
    assert scans
    for line in scans:
        assert "sale_id" not in line.split("ReadSchema:")[-1]


@pytest.mark.parametrize(
    "fn",
    [
        aggregation.top_cities,
        aggregation.top_sellers,
        aggregation.seller_fold_truncated,
        totals.sales_aggregation_job,
        feeds.sales_feed_decode,
        feeds.targets_xml_extract,
        feeds.csv_drop_ingest,
        dimensions.target_history_intervals,
        serving.leaderboard_json_export,
    ],
)
def test_no_python_evaluation(spark, sf, fn):
    text = plan_text(fn(spark, sf))
    assert not any(node in text for node in PYTHON_NODES)


def test_truncated_fold_limits_groups_before_the_shuffle(spark, sf):
    text = plan_text(aggregation.seller_fold_truncated(spark, sf))
    assert "WindowGroupLimit" in text

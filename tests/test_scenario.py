"""A hand-checkable scenario: eight sales, a renamed city, a cancelled target, two windows.

Times are seconds after the epoch; arrival_seq follows the listed order.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesboard.operators import aggregate, leaderboard
from salesboard.operators.enrich import city_asof, enrich_on_arrival, target_asof, with_performance

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


SALES = [  # sale_id, t, seller_id, city_id, sale_amount
    ("1", 1, "1", "1", 100.0),
    ("2", 5, "1", "2", 200.0),
    ("3", 12, "1", "2", 600.0),
    ("4", 20, "2", "3", 50.0),
    ("5", 29, "4", "9", 80.0),
    ("6", 30, "3", "1", 25.0),
    ("7", 45, "1", "1", 150.0),
    ("8", 50, "4", "2", -20.0),
]
LOCATIONS = [(0, "1", "Alpha"), (0, "3", "Alpha"), (12, "2", "Beta"), (40, "1", "Gamma")]
TARGETS = [(0, "1", 1000.0), (0, "2", 0.0), (0, "4", 200.0), (32, "4", None), (35, "1", 500.0)]


@pytest.fixture(scope="module")
def frames(spark):
    sales = spark.createDataFrame(
        [(i + 1, ts(t), sid, seller, city, amt) for i, (sid, t, seller, city, amt) in enumerate(SALES)],
        "arrival_seq long, arrival_ts timestamp, sale_id string, seller_id string, city_id string, sale_amount double",
    )
    locations = spark.createDataFrame(
        [(100 + i, ts(t), cid, name) for i, (t, cid, name) in enumerate(LOCATIONS)],
        "arrival_seq long, arrival_ts timestamp, city_id string, city_name string",
    )
    targets = spark.createDataFrame(
        [(200 + i, ts(t), sid, v) for i, (t, sid, v) in enumerate(TARGETS)],
        "arrival_seq long, arrival_ts timestamp, seller_id string, monthly_target double",
    )
    return sales, locations, targets


@pytest.mark.parametrize("bucket", [10, 30, 86_400])
def test_enrichment_on_arrival(frames, bucket):
    sales, locations, targets = frames
    enriched = enrich_on_arrival(sales, locations, targets, bucket_seconds=bucket)
    got = {r["sale_id"]: (r["city_name"], r["target_amount"], r["performance"]) for r in enriched.collect()}
    assert got == {
        "1": ("Alpha", 1000.0, 10.0),
        "2": ("Pending...", 1000.0, 20.0),
        "3": ("Beta", 1000.0, 60.0),
        "4": ("Alpha", 0.0, 0.0),
        "5": ("Pending...", 200.0, 40.0),
        "6": ("Alpha", 0.0, 0.0),
        "7": ("Gamma", 500.0, 30.0),
        "8": ("Beta", 0.0, 0.0),
    }


def test_window_sums_and_folds(frames):
    sales, locations, targets = frames
    enriched = enrich_on_arrival(sales, locations, targets)
    sums = aggregate.window_sums(enriched, "city_name", 30).withColumn("w", F.unix_seconds("window_start"))
    city = {(r["w"], r["city_name"]): r["window_total"] for r in sums.collect()}
    assert city == {
        (0, "Alpha"): Decimal("150.00"),
        (0, "Beta"): Decimal("600.00"),
        (0, "Pending..."): Decimal("280.00"),
        (30, "Alpha"): Decimal("25.00"),
        (30, "Beta"): Decimal("-20.00"),
        (30, "Gamma"): Decimal("150.00"),
    }
    folds = aggregate.seller_window_folds(enriched, 30).withColumn("w", F.unix_seconds("window_start"))
    got = {(r["w"], r["seller_id"]): (r["window_total"], r["fold"]) for r in folds.collect()}
    assert got == {
        (0, "1"): (Decimal("900.00"), 37.5),
        (0, "2"): (Decimal("50.00"), 0.0),
        (0, "4"): (Decimal("80.00"), 40.0),
        (30, "1"): (Decimal("150.00"), 30.0),
        (30, "3"): (Decimal("25.00"), 0.0),
        (30, "4"): (Decimal("-20.00"), 0.0),
    }


def test_boards_in_order(frames):
    sales, locations, targets = frames
    enriched = enrich_on_arrival(sales, locations, targets)
    cities = aggregate.city_running_totals(aggregate.window_sums(enriched, "city_name", 30))
    board = leaderboard.ranked_board(cities, "city_name").orderBy("position").collect()
    assert [(r["position"], r["city_name"], r["total_amount"]) for r in board] == [
        (1, "Beta", Decimal("580.00")),
        (2, "Pending...", Decimal("280.00")),
        (3, "Alpha", Decimal("175.00")),
        (4, "Gamma", Decimal("150.00")),
    ]
    sellers = aggregate.seller_running_totals(aggregate.seller_window_folds(enriched, 30))
    board = leaderboard.ranked_board(sellers, "seller_id").orderBy("position").collect()
    assert [(r["seller_id"], r["total_amount"], r["avg_performance"]) for r in board] == [
        ("1", Decimal("1050.00"), Decimal("30.00")),
        ("4", Decimal("60.00"), Decimal("0.00")),
        ("2", Decimal("50.00"), Decimal("0.00")),
        ("3", Decimal("25.00"), Decimal("0.00")),
    ]


def test_target_cancelled_by_null(frames):
    sales, locations, targets = frames
    joined = with_performance(target_asof(sales, targets)).where("sale_id = '8'").collect()[0]
    assert joined["has_target"] is True
    assert joined["monthly_target"] is None
    assert joined["performance"] == 0.0

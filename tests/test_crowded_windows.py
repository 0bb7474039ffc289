import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from salesboard.operators import aggregate
from salesboard.plans import aggregation, totals

START = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def test_large_windows_fold_exactly_from_their_newest_values(spark, monkeypatch):
    draw = random.Random(1)
    rows = [(k, START + dt.timedelta(milliseconds=3 * k), "hot", draw.random() * 100) for k in range(9_000)]
    rows += [(k, START + dt.timedelta(seconds=k), "calm", draw.random()) for k in range(10_000, 10_020)]
    sales = spark.createDataFrame(rows, "arrival_seq long, arrival_ts timestamp, seller_id string, performance double").withColumn("sale_amount", F.lit(1.0))
    assert aggregate.crowded_windows(sales, 30) is None
    monkeypatch.setattr(aggregate, "MANY_SALES", 1_000)
    crowded = aggregate.crowded_windows(sales, 30)
    assert [r.seller_id for r in crowded.collect()] == ["hot"]
    expected = {}
    for _, _, seller, p in rows[:9_000]:
        expected[seller] = (expected[seller] + p) / 2 if seller in expected else p
    folds = aggregate.seller_window_folds(sales, 30, crowded=crowded)
    assert {r.seller_id: r.fold for r in folds.collect()}["hot"] == expected["hot"]
    latest = {r.seller_id: r.fold for r in aggregate.latest_window_folds(sales, 30, crowded=crowded).collect()}
    assert latest["hot"] == expected["hot"] and len(latest) == 2


@pytest.mark.parametrize("query", [aggregation.seller_performance_fold, aggregation.seller_running_totals, totals.seller_totals_upsert])
def test_queries_do_not_depend_on_what_is_collected(spark, odd_dir, monkeypatch, query):
    expected = sorted(map(str, query(spark, odd_dir).collect()))
    monkeypatch.setattr(aggregate, "MANY_SALES", 1)
    assert sorted(map(str, query(spark, odd_dir).collect())) == expected

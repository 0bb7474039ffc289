"""Properties checked against brute force on generated rows: the as-of join and sum conservation."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesboard.operators import aggregate
from salesboard.operators.asof import asof_join
from salesboard.operators.changelog import compact_changelog
from salesboard.operators.enrich import enrich_on_arrival

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
KEYS = ["1", "01", " 1", "2", "3", None]


def ts(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def brute_asof(facts, versions):
    out = {}
    for seq, t, key in facts:
        best = None
        for vseq, vt, vkey, value in versions:
            if key is not None and vkey == key and vt <= t and (best is None or (vt, vseq) > (best[0], best[1])):
                best = (vt, vseq, value)
        out[seq] = (best is not None, None if best is None else best[2])
    return out


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("bucket", [7, 60])
def test_asof_join_matches_brute_force(spark, seed, bucket):
    rng = random.Random(seed)
    versions = [
        (1000 + i, rng.randint(0, 120), rng.choice(KEYS[:-1]), rng.choice(["a", "b", None, "c"]))
        for i in range(rng.randint(0, 25))
    ]
    facts = [(i, rng.randint(0, 150), rng.choice(KEYS)) for i in range(60)]
    facts += [(100 + i, v[1], v[2]) for i, v in enumerate(versions[:5])]  # ties with version instants
    vdf = spark.createDataFrame(
        [(s, ts(t), k, v) for s, t, k, v in versions],
        "arrival_seq long, arrival_ts timestamp, key string, value string",
    )
    fdf = spark.createDataFrame([(s, ts(t), k) for s, t, k in facts], "arrival_seq long, arrival_ts timestamp, key string")
    joined = asof_join(fdf, vdf, "key", "key", ["value"], matched_col="hit", bucket_seconds=bucket)
    got = {r["arrival_seq"]: (r["hit"], r["value"]) for r in joined.collect()}
    assert len(got) == len(facts) == joined.count()
    assert got == brute_asof(facts, versions)


@pytest.mark.parametrize("seed", range(3))
def test_compaction_keeps_asof_values(spark, seed):
    rng = random.Random(seed)
    versions = [
        (1000 + i, rng.randint(0, 100), rng.choice(["1", "2"]), rng.choice([1.0, 1.0, 2.0, None, float("nan"), -0.0, 0.0]))
        for i in range(40)
    ]
    vdf = spark.createDataFrame(
        [(s, ts(t), k, v) for s, t, k, v in versions], "arrival_seq long, arrival_ts timestamp, key string, value double"
    )
    compacted = compact_changelog(vdf, "key", "value", bucket_seconds=13)
    facts = spark.createDataFrame([(i, ts(i), k) for i in range(0, 110) for k in ("1", "2")], "arrival_seq long, arrival_ts timestamp, key string")

    def values(v):
        rows = asof_join(facts, v, "key", "key", ["value"]).select("arrival_seq", "key", "value").collect()
        # 0.0 and -0.0 are one value in the changelog; compare them alike.
        return sorted((r[0], r[1], repr(None if r[2] is None else r[2] + 0.0)) for r in rows)

    assert values(compacted) == values(vdf)
    assert compacted.count() < vdf.count()


def test_boards_conserve_accepted_amounts(spark):
    rng = random.Random(11)
    sales = spark.createDataFrame(
        [
            (i, ts(rng.randint(0, 3000)), str(i), rng.choice(["1", "2", "07", None]), rng.choice(["1", "2", "9", None]),
             rng.choice([round(rng.uniform(-50, 500), 2), float("nan"), None, 1e3]))
            for i in range(400)
        ],
        "arrival_seq long, arrival_ts timestamp, sale_id string, seller_id string, city_id string, sale_amount double",
    )
    locations = spark.createDataFrame(
        [(1, ts(0), "1", "A"), (2, ts(900), "2", "B"), (3, ts(1800), "1", None)],
        "arrival_seq long, arrival_ts timestamp, city_id string, city_name string",
    )
    targets = spark.createDataFrame([(1, ts(0), "1", 100.0)], "arrival_seq long, arrival_ts timestamp, seller_id string, monthly_target double")
    enriched = enrich_on_arrival(sales.repartition(3), locations, targets)
    city = aggregate.city_running_totals(aggregate.window_sums(enriched, "city_name", 30))
    seller = aggregate.seller_running_totals(aggregate.window_sums(enriched, "seller_id", 30), aggregate.latest_window_folds(enriched, 30))
    accepted = [r["sale_amount"] for r in sales.collect() if r["seller_id"] is not None and r["sale_amount"] is not None and r["sale_amount"] == r["sale_amount"]]
    expected = sum(Decimal(f"{a:.2f}") for a in accepted)
    assert city.agg(F.sum("total_amount")).first()[0] == expected
    assert seller.agg(F.sum("total_amount")).first()[0] == expected
    assert enriched.count() == len(accepted)


def test_certified_folds_equal_sequential_folds(spark):
    rng = random.Random(5)
    groups = {
        "small": [rng.uniform(-10, 300) for _ in range(50)],
        "mid": [rng.uniform(-10, 300) for _ in range(300)],
        "large": [rng.uniform(0, 5000) for _ in range(3000)],
        "zero_tail": [rng.uniform(1, 900) for _ in range(400)] + [0.0] * 500,
        "long_zero_tail": [rng.uniform(1, 900) for _ in range(100)] + [0.0] * 2500,
        "constant": [7.25] * 1000,
    }
    rows = [(g, i, v) for g, values in groups.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seller_id string, arrival_seq long, performance double").withColumns(
        {"arrival_ts": F.timestamp_seconds(F.lit(0)), "window_start": F.timestamp_seconds(F.lit(0))}
    )
    keys = ["window_start", "seller_id"]
    for tails in (aggregate.CERTIFY_TAILS, (3,), (3, 40)):
        # Short tails leave most brackets open, so the whole-group path is checked too.
        got = {r["seller_id"]: r["fold"] for r in aggregate.certified_folds(df, keys, tails=tails).collect()}
        for g, values in groups.items():
            acc = values[0]
            for v in values[1:]:
                acc = (acc + v) / 2
            assert got[g] == acc, (g, tails)

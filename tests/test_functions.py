"""Column functions and sources on small rows built here, odd rows included."""

import json
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesboard.functions import codecs
from salesboard.functions.decimals import rounded_sum, to_amount, to_percent
from salesboard.functions.fold import fold_array
from salesboard.operators import aggregate
from salesboard.sources import csv_drops, topic


def test_decimal_rounding_examples(spark):
    rows = [(1.005,), (0.14499999999999997,), (999.995,), (-2.675,), (float("nan"),), (float("inf"),), (None,), (1e20,)]
    df = spark.createDataFrame(rows, "x double").select(to_amount("x").alias("a"), to_percent("x").alias("p"))
    got = [(r["a"], r["p"]) for r in df.collect()]
    assert got == [
        (Decimal("1.01"), Decimal("1.01")),
        (Decimal("0.15"), Decimal("0.15")),
        (Decimal("1000.00"), None),
        (Decimal("-2.68"), Decimal("-2.68")),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_exact_sum_does_not_depend_on_order(spark):
    values = [0.1] * 10 + [95.21499999999999, 1 / 3, 25_000_000.0, -0.005, 1.005]
    expected = sum(Decimal(f"{v:.15g}") for v in values).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    for seed in range(3):
        random.Random(seed).shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
        assert df.agg(rounded_sum("x")).first()[0] == expected


@pytest.mark.parametrize(
    "values,expected", [([5.0], 5.0), ([10.0, 20.0, 60.0], 37.5), ([60.0, 20.0, 10.0], 25.0), ([], None)]
)
def test_halving_fold(spark, values, expected):
    df = spark.createDataFrame([(values,)], "v array<double>")
    assert df.select(fold_array(F.col("v"))).first()[0] == expected


def test_truncated_fold_within_bound(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = [3, 128, 129, 300, 1000, 2][g]
        for i in range(n):
            rows.append((g, i, rng.uniform(-50, 400)))
    df = spark.createDataFrame(rows, "g int, i long, p double").select(
        F.timestamp_seconds(F.lit(0)).alias("arrival_ts"),
        F.col("i").alias("arrival_seq"),
        F.col("g").cast("string").alias("seller_id"),
        F.col("p").alias("performance"),
        F.lit(1.0).alias("sale_amount"),
    )
    got = {r["seller_id"]: r["fold"] for r in aggregate.truncated_seller_folds(df, 30).collect()}
    for g in range(6):
        ps = [p for (gg, _, p) in rows if gg == g]
        acc = ps[0]
        for p in ps[1:]:
            acc = (acc + p) / 2
        bound = 2.0**-127 * (max(ps) - min(ps)) + 1e-12 * abs(acc)
        assert abs(got[str(g)] - acc) <= bound
        if len(ps) <= 128:
            assert got[str(g)] == acc


# Made-up topic payloads for the test, malformed ones on purpose.
PAYLOADS = [
    ('{"sale_id":"1","seller_id":"2","city_id":"3","sale_amount":"42.38"}', "ok", "42.38"),
    ('{"sale_amount":42.38,"city_id":3,"seller_id":2,"sale_id":1,"channel":"web","note":"\\u00e9\\"x"}', "ok", "42.38"),
    ('{\n  "sale_id": "9",\n  "seller_id": "7",\n  "sale_amount": "1e2"\n}', "ok", "100"),
    ('{"sale_id":"1","city_id":"3","sale_amount":"5"}', "missing_seller", None),
    ('{"sale_id":"1","seller_id":null,"sale_amount":"5"}', "missing_seller", None),
    ('{"seller_id":"2","sale_amount":"12,50"}', "bad_amount", None),
    ('{"seller_id":"2","sale_amount":"n/a"}', "bad_amount", None),
    ('{"seller_id":"2","sale_amount":"NaN"}', "bad_amount", None),
    ('{"seller_id":"2","sale_amount":""}', "bad_amount", None),
    ('{"seller_id":"2"}', "bad_amount", None),
    ('{"sale_id":"1","seller_id":"2"', "bad_json", None),
    ("", "bad_json", None),
    ("null", "bad_json", None),
    ("[1,2]", "bad_json", None),
    (None, "bad_json", None),
]


def test_sale_payload_decoding(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "payload string")
    got = df.select(codecs.decode_sale_payload("payload").alias("s")).select("s.*").collect()
    for (payload, status, amount), row in zip(PAYLOADS, got):
        assert row["status"] == status, payload
        if amount is not None:
            assert row["sale_amount"] == float(amount)
        if status == "bad_json":
            assert row["seller_id"] is None and row["sale_amount"] is None


def test_topic_publish_round_trip(spark):
    rows = [("1", "2", None, 42.38), (None, "é x ", "07", float("nan")), ("3", "1", "1", float("-inf")), ("4", "1", "1", None)]
    df = spark.createDataFrame(rows, "sale_id string, seller_id string, city_id string, sale_amount double")
    values = [r["value"] for r in df.select(topic.sale_message("sale_id", "seller_id", "city_id", "sale_amount")).collect()]
    for original, value in zip(rows, values):
        parsed = json.loads(value)
        assert set(parsed) == {"sale_id", "seller_id", "city_id", "sale_amount"}
        amount = parsed["sale_amount"]
        if isinstance(amount, str):
            amount = float(amount)
        assert (parsed["sale_id"], parsed["seller_id"], parsed["city_id"]) == original[:3]
        if original[3] is None:
            assert amount is None
        elif math.isnan(original[3]):
            assert math.isnan(amount)
        else:
            assert amount == original[3]


SOAP = '<soapenv:Envelope xmlns:soapenv="urn:e" xmlns:ser="urn:t"><soapenv:Body><ser:GetSalesTargetsResponse>{}</ser:GetSalesTargetsResponse></soapenv:Body></soapenv:Envelope>'
T = "<ser:Target><ser:SellerId>{}</ser:SellerId>{}</ser:Target>"


# Made-up CSV drops for the test: reordered, quoted, CRLF, malformed and misnamed files.
DROPS = [
    (1, "/in/a.csv", "sale_id,seller_id,city_id,sale_amount\n1,2,3,4.50\n2,5,,6\n"),
    (2, "/in/b.csv", "city_id,sale_amount,seller_id,sale_id,channel\r\n\"7\",\"1.25\",\"9\",\"1\",\"web\"\r\n"),
    (3, "/in/c.csv", "sale_id,seller_id,city_id,sale_amount\n"),
    (4, "/in/d.csv", "sale_id,seller_id,city_id,sale_amount\n1,2,3,4\n2,2,3\n"),
    (5, "/in/e.csv", "sale_id,seller_id,city_id,sale_amount\n1,2,3,ten\n"),
    (6, "/in/f.txt", "sale_id,seller_id,city_id,sale_amount\n1,2,3,4\n"),
    (7, "/in/g.CSV", "sale_id,seller_id,city_id,sale_amount\n1,2,3,4\n"),
    (8, "/in/h.csv.tmp", "sale_id,seller_id,city_id,sale_amount\n1,2,3,4\n"),
]


@pytest.fixture()
def drops(spark):
    return spark.createDataFrame(DROPS, "drop_id long, file_path string, content string")


def test_csv_classification(drops):
    got = {r["drop_id"]: (r["status"], r["bad_lines"], r["data_lines"]) for r in csv_drops.classify(drops).collect()}
    assert got == {
        1: ("accepted", 0, 2), 2: ("accepted", 0, 1), 3: ("accepted", 0, 0), 4: ("rejected", 1, 2),
        5: ("rejected", 1, 1), 6: ("ignored", 0, 1), 7: ("ignored", 0, 1), 8: ("ignored", 0, 1),
    }


def test_csv_accepted_sales(drops):
    got = sorted(tuple(r) for r in csv_drops.accepted_sales(drops).collect())
    assert got == [(1, 1, "1", "2", "3", 4.5), (1, 2, "2", "5", None, 6.0), (2, 1, "1", "9", "7", 1.25)]

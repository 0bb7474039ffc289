"""Boards, sums and messages far from the usual size or form."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesboard.functions import codecs
from salesboard.functions.decimals import rounded_sum, to_amount
from salesboard.operators import asof
from salesboard.operators.enrich import target_asof, with_performance
from salesboard.operators.leaderboard import seller_service


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_large_board_has_every_seller_once(spark, coalesce):
    sellers = spark.range(120_000).select(
        F.col("id").cast("string").alias("seller_id"),
        F.when(F.col("id") % 1000 != 0, (F.xxhash64("id") % 5000).cast("decimal(15,2)")).alias("total_amount"),
        F.lit(1.5).cast("decimal(5,2)").alias("avg_performance"),
    )
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        served = {r.sellerId: r.position for r in seller_service(sellers).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    rows = [(r.total_amount is not None, -(r.total_amount or 0), r.seller_id) for r in sellers.collect()]
    assert served == {key: k for k, (_, _, key) in enumerate(sorted(rows), 1)}


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([1e21, 5.0], None), ([9e19, 9e19], None), ([1e13], None), ([1.005, 2.0, None, float("nan")], "3.01"), ([None], None), ([0.1234567, 1.0], "1.12")],
)
def test_sums_never_skip_an_amount(spark, amounts, total):
    rows = spark.createDataFrame([(x,) for x in amounts], "x double")
    assert rows.agg(rounded_sum("x")).first()[0] == (total and Decimal(total))


def test_long_comments_and_character_data(spark):
    # Made-up responses.
    target = "<s:Target><s:SellerId><![CDATA[a<b:c]]></s:SellerId><s:MonthlyTarget>5</s:MonthlyTarget></s:Target>"
    inner = f"<s:Envelope><s:Body><s:GetSalesTargetsResponse>{target}</s:GetSalesTargetsResponse></s:Body></s:Envelope>"
    bodies = [f"<?xml version='1.0'?><!--{'x' * 100_000}-->{'<!-- - -->' * 3000}{inner}", inner]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(codecs.parse_envelope("body").alias("e")).collect()
    assert [(r.e.root, r.e.targets[0].SellerId) for r in rows] == [("Envelope", "a<b:c")] * 2


@pytest.mark.parametrize("payload", ['{"seller_id":"1","sale_amount":2} x', '{"seller_id":"1"}{"seller_id":"2"}', '{"seller_id":"1"},{"seller_id":"2"}', "{'seller_id':'1'}", "", "null", "[]", None])
def test_payloads_that_are_not_one_object(spark, payload):
    row = spark.createDataFrame([(payload,)], "payload string").select(codecs.decode_sale_payload("payload").alias("s")).first()
    assert row.s.status == "bad_json"


@pytest.mark.parametrize(
    ("amount", "cents"),
    [(1.005, "1.01"), (0.14499999999999997, "0.15"), (-2.675, "-2.68"), (999.995, "1000.00"), (12345.67891, "12345.68"), (0.0049999, "0.00"), (1e-9, "0.00"), (9999999999999.99, "9999999999999.99")],
)
def test_amounts_in_cents(spark, amount, cents):
    assert spark.createDataFrame([(amount,)], "x double").select(to_amount("x")).first()[0] == Decimal(cents)


def test_long_changelogs_are_not_sent_to_every_task(spark):
    versions = spark.range(1_100_000).select(F.col("id").alias("key"), F.timestamp_seconds("id").alias("arrival_ts"), F.col("id").alias("arrival_seq"), F.col("id").alias("value"))
    facts = versions.limit(10).select("key", "arrival_ts")
    joined = asof.asof_join(facts, versions, "key", "key", ["value"])
    assert "strategy=broadcast" not in joined._jdf.queryExecution().analyzed().toString()

"""Odd messages, responses, files and amounts, all made up."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from salesboard.functions import codecs, decimals


def test_envelopes(spark):
    good = "<a:Body><a:GetSalesTargetsResponse><a:Target><a:SellerId>1</a:SellerId></a:Target></a:GetSalesTargetsResponse></a:Body>"
    cases = {
        f"<a:Envelope>{good}</a:Envelope>": True,
        f"<?xml version='1.0'?>\n<!-- one --><a:Envelope>{good}</a:Envelope>\n<!-- </b> -->\n": True,
        f"<a:Envelope>{good}</b:Envelope>": False,
        f"<a:Envelope>{good.replace('</a:Body>', '</b:Body>')}</a:Envelope>": False,
        f"<a:Envelope>{good}</a:Envelope>tail": False,
        f"<a:Envelope>{good}</a:Envelope><other/>": False,
        f"<a:Envelope>{good}</a:Envelope><a:Envelope>{good}</a:Envelope>": False,
        f"<a:Envelope>{good}<a:Envelope></a:Envelope></a:Envelope>": True,
        f"<a:Envelope>{good}": False,
        "<Envelope/>": True,
        "text": False,
        "": False,
    }
    rows = spark.createDataFrame([(x,) for x in cases], "body string")
    got = {r.body: r.ok for r in rows.select("body", codecs.parse_envelope("body").getField("well_formed").alias("ok")).collect()}
    assert got == cases


def test_messages(spark):
    cases = {
        '{"seller_id": NaN, "sale_amount": 1}': (None, "bad_json"),
        '{"seller_id": 1.10, "sale_amount": 1}': ("1.10", "ok"),
        '{"sale_amount": 1, "note": "\\"seller_id\\": 2.5", "seller_id" : 1e5}': ("1e5", "ok"),
        '{"seller_id": "1.10", "sale_amount": "1e2"}': ("1.10", "ok"),
        '{"seller_id": 7, "sale_amount": 1} {}': (None, "bad_json"),
    }
    rows = spark.createDataFrame([(x,) for x in cases], "payload string").withColumn("s", codecs.decode_sale_payload("payload"))
    got = {r.payload: (r.s.seller_id, r.s.status) for r in rows.collect()}
    assert got == cases


def test_a_line_with_very_many_quotes(spark):
    line = 'a,"' + '""' * 60_000 + ',b",c'
    row = spark.createDataFrame([(line,)], "line string").select(codecs.csv_fields(F.col("line")).alias("f")).first()
    assert len(row.f) == 3 and row.f[2] == "c"


def test_half_cents_by_the_exact_value(spark):
    draw = random.Random(2)
    values = [176.1249999999995, -176.1249999999995, 1.005, 0.14499999999999997, 999.995, -2.675, 0.1249999999999995, 0.1250000000000005, 12.345]
    for _ in range(3_000):
        digits = draw.randint(0, 2)
        half = draw.randrange(10**digits) + draw.randrange(100) / 100 + 0.005
        values += [half + draw.choice([-1, 1]) * draw.choice([5, 15, 4, 6]) * 10.0 ** -(15 - max(1, digits)) / 10]
    expected = [Context(prec=15, rounding=ROUND_HALF_UP).create_decimal(Decimal(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in values]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(values)], "k int, x double").select("k", decimals.to_amount("x").alias("y")).orderBy("k").collect()
    wrong = [(values[r.k], r.y, expected[r.k]) for r in rows if r.y != expected[r.k]]
    assert not wrong, (len(wrong), wrong[:5])

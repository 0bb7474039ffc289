import random
from itertools import groupby

from pyspark.sql import functions as F

from salesboard.operators.running import in_ranges, running


def test_running_values_of_a_large_key(spark):
    random.seed(3)
    rows = [(random.choice([None, "a", "b", *["hot"] * 9]), k, random.choice([None, *range(100)])) for k in range(2_000)]
    order = [F.desc("at")]
    ranged = in_ranges(spark.createDataFrame(rows, "key string, at int, value long"), ["key"], order)
    assert ranged.where("key = 'hot'").select("_range").distinct().count() > 4
    got = running(ranged, ["key"], order, n=("sum", F.lit(1)), total=("sum", F.col("value")), mixed=("xor", F.col("value")), top=("max", F.col("value")))
    expected = set()
    for key, own in groupby(sorted(rows, key=lambda r: (str(r[0]), -r[1])), key=lambda r: r[0]):
        n, total, mixed, top = 0, None, None, None
        for _, at, value in own:
            n += 1
            if value is not None:
                total, mixed, top = (total or 0) + value, (mixed or 0) ^ value, max(top or 0, value)
            expected.add((key, at, value, n, total, mixed, top))
    assert {tuple(r) for r in got.drop("_range").collect()} == expected


def test_no_rows(spark):
    ranged = in_ranges(spark.createDataFrame([], "key string, at int"), ["key"], [F.col("at")])
    assert running(ranged, ["key"], [F.col("at")], n=("sum", F.lit(1))).count() == 0

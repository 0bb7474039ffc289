"""Running sums and the like over ordered rows of a key, for keys of any size.

Rows are dealt into ranges of (key, order), so the rows of a large key lie in
several tasks. Each range is summed up on its own, then shifted by what came
before it. Only the first and the last key of a range reach into another one,
so what is carried over has two rows for each range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: How rows are summed up, and how the results of two ranges are put together.
WAYS = {
    "sum": (F.sum, lambda before, own: before + own),
    "xor": (F.bit_xor, lambda before, own: before.bitwiseXOR(own)),
    "max": (F.max, F.greatest),
}

RANGE = "_range"


def in_ranges(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The rows with the number of their range in ``_range``, kept in the shared checkpoint folder."""
    spark = df.sparkSession
    checkpoint_root(spark)
    dealt = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys, *order)
    return dealt.withColumn(RANGE, F.spark_partition_id()).checkpoint()


def running(ranged: DataFrame, keys: list[str], order: list[Column], **columns: tuple[str, Column]) -> DataFrame:
    """Adds a column for each ``name=(way, value)``: the values of a key's rows up to each row, put together.

    ``ranged`` comes from ``in_ranges`` with the same keys and order. Null
    values are passed over; null keys are a key of their own. Rows that are
    equal in keys and order follow each other in any order.
    """
    key = F.struct(*keys)
    ends = ranged.groupBy(RANGE).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    at_ends = ranged.join(F.broadcast(ends), RANGE).where((key == F.col("_first")) | (key == F.col("_last")))
    parts = at_ends.groupBy(*keys, RANGE).agg(*(WAYS[way][0](value).alias(name) for name, (way, value) in columns.items()))
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # Keys are renamed, because they are compared with nulls as equals.
    before = parts.select(
        F.col(RANGE).alias("_at"), *(F.col(k).alias(f"_key_{k}") for k in keys), *(WAYS[way][0](name).over(earlier).alias(f"_before_{name}") for name, (way, _) in columns.items())
    )
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys), F.col(RANGE) == F.col("_at"))
    upto = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({name: WAYS[way][0](value).over(upto) for name, (way, value) in columns.items()})
    joined = local.join(F.broadcast(before), same, "left")
    whole = {name: F.coalesce(WAYS[way][1](F.col(f"_before_{name}"), F.col(name)), F.col(name), F.col(f"_before_{name}")) for name, (way, _) in columns.items()}
    return joined.withColumns(whole).select(*ranged.columns, *columns)

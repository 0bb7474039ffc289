"""Tables that several operators share: row keys, lineage cuts, joins with small tables, connected components."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.session import checkpoint_root

#: A table is broadcast up to this size in memory.
BROADCAST_BYTES = 64 << 20

#: Spark's setting for deleting shuffle files when their query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Bits of the bitmaps that screen keys before a shuffle, 32 MB in all, and bits of each of them.
FILTER_BITS = 1 << 28
PAGE_BITS = 1 << 15


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells documents apart: id and text. Rows equal in both are one document that was delivered twice."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))


def cut(df: DataFrame) -> DataFrame:
    """The table, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes tables as Parquet to the shared checkpoint folder, so that each use reads its own columns only.

    The tables are deleted when the block ends: whatever outlives it must have been cut inside.
    Shuffle files of the block are deleted as soon as the query that wrote them has ended.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
    numbers = itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield keep
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def small(df: DataFrame, row_bytes: int) -> DataFrame:
    """The table, marked for broadcast if its rows of ``row_bytes`` each fit; else joined by a shuffle."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def with_known_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose ``key``, a hash, is among ``keys``, a cut table of distinct ones.

    Where the keys are too many to broadcast, bitmaps of a fixed size drop most other rows before the shuffle.
    """
    if keys.count() * 40 <= BROADCAST_BYTES:
        return df.join(F.broadcast(keys), "key")
    slot = F.pmod("key", F.lit(FILTER_BITS))
    page, bit = F.floor(slot / PAGE_BITS), slot % PAGE_BITS
    pages = keys.groupBy(page.alias("_page")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = df.withColumn("_page", page).join(F.broadcast(pages), "_page").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return likely.drop("_page", "_bits").join(keys, "key")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected table of links (a, b); the component is its lowest node.

    Alternates two steps until nothing changes: every node's higher neighbours,
    then its lower ones, are linked to the lowest node it knows. The links
    become stars in a number of rounds that grows with the logarithm of the
    longest path. Null nodes have no links.
    """

    def linked(pairs: DataFrame, higher: bool) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        met = pairs.join(lowest, "a")
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if higher else met.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        return moved.where("a != b").distinct()

    stars, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), None
    while True:
        stars = cut(linked(linked(stars.union(stars.select("b", "a")), higher=True), higher=False))
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())

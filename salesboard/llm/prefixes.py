"""The trie of conversation prefixes: which conversations begin alike, and what is saved by handling shared turns once.

A prefix is known by a digest of its turns. A count-min sketch first counts the
digests of all prefixes. Where it estimates one, the prefix belongs to one
conversation for certain, since a sketch never counts too little, and so do all
longer ones: that tail of the conversation becomes nodes on the spot. Only the
other prefixes are shuffled and grouped exactly. A sketch too small for the data
costs shuffling, never a wrong node.

A conversation's turns, the members of a node and the conversations that end
in it may each be a large part of all rows: turns are numbered in ranges,
nodes are counted before the shuffle, and the ids that end in a node are joined
in blocks and digested as a stream.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.tables import cut
from salesboard.operators.running import in_ranges, running

#: Counters in each row of the sketch, its rows, and the counters that are put together at a time.
WIDTH_BITS = 23
ROWS = 3
SLICE = 1 << 16

#: Ids that a block of a node's endings spans.
BLOCK = 1 << 16

NODE = ["depth", "x", "y"]
EMPTY = hashlib.sha256().hexdigest()


def digests(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv, turn, x, y, words) of every turn: a digest of its role and text, and its words. Null roles and texts count as empty."""
    said = F.struct(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    words = F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+"), lambda word: word != ""))
    return turns.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.xxhash64(said).alias("x"), F.xxhash64(F.lit(1), said).alias("y"), words.cast("long").alias("words"))


def numbered(turns: DataFrame) -> DataFrame:
    """``digests`` with each turn's ``depth`` in its conversation, from 1; null turns come first, equal ones in order of their digests."""
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    return running(in_ranges(turns.where("conv IS NOT NULL"), ["conv"], order), ["conv"], order, depth=("sum", F.lit(1)))


def cells(depth: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A counter in each row of the sketch for each prefix."""
    mixed = (x.astype(np.uint64) + depth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[None] + np.arange(ROWS, dtype=np.uint64)[:, None] * (y.astype(np.uint64) | np.uint64(1))
    mixed ^= mixed >> np.uint64(31)
    return ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - WIDTH_BITS)).astype(np.int64)


def sketch(prefixes: DataFrame) -> np.ndarray:
    """How many prefixes each counter has seen, at most 2. Each task sends one sketch, and parts of them are added up in parallel."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((ROWS, 1 << WIDTH_BITS), np.uint8)
        for batch in batches:
            for row, found in zip(seen, cells(*(batch[name].to_numpy() for name in NODE)), strict=True):
                places, times = np.unique(found, return_counts=True)
                row[places] = np.minimum(row[places] + np.minimum(times, 2), 2)
        for at, part in enumerate(seen.reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"at": pa.array([at], pa.int32()), "part": [zlib.compress(part.tobytes(), 1)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLICE, np.uint8)
        for part in parts["part"]:
            total = np.minimum(total + np.frombuffer(zlib.decompress(part), np.uint8), 2)
        return pd.DataFrame({"at": parts["at"][:1], "part": [zlib.compress(total.tobytes(), 1)]})

    whole = np.zeros((ROWS * (1 << WIDTH_BITS) // SLICE, SLICE), np.uint8)
    for row in prefixes.select(*NODE).mapInArrow(count, "at int, part binary").groupBy("at").applyInPandas(add, "at int, part binary").collect():
        whole[row.at] = np.frombuffer(zlib.decompress(row.part), np.uint8)
    return whole.reshape(ROWS, -1)


def screened(prefixes: DataFrame) -> DataFrame:
    """Adds ``alone`` to prefixes that belong to one conversation for certain."""
    counts = prefixes.sparkSession.sparkContext.broadcast(sketch(prefixes))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells(*(batch[name].to_numpy() for name in NODE))
            least = np.min([row[at] for row, at in zip(counts.value, found, strict=True)], axis=0)
            yield batch.append_column("alone", pa.array(least < 2))

    kinds = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return prefixes.mapInArrow(estimate, f"{kinds}, alone boolean")


def endings(last: DataFrame) -> DataFrame:
    """(node, ends_sha256) of nodes in which conversations end: the digest of their ids, in order and joined by commas."""
    blocks = last.groupBy(*NODE, F.floor(F.col("conv") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list("conv")).alias("ids"))
    joined = blocks.select(*NODE, "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch[name].to_pylist() for name in [*NODE, "ids"]), strict=True):
                if node == own:
                    sha.update(b",")
                else:
                    done += [(*own, sha.hexdigest())] if own else []
                    own, sha = node, hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row, strict=True)) for row in done], kind)
        if own:
            yield pa.RecordBatch.from_pylist([dict(zip(kind.names, (*own, sha.hexdigest()), strict=True))], kind)

    kind = pa.schema([*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string())])
    ordered = joined.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth bigint, x bigint, y bigint, ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of all conversations' prefixes.

    ``turns`` comes from ``digests``; ``conversations`` (conv) names further
    ones, which have no turn. Rows with a null id are left out. Repeated turns
    count as turns. No conversation at all gives no node, not even the root.

    conv_id is the smallest member of a node, parent_conv_id that of its
    parent; n_convs, n_children and n_leaves count members, children and
    childless nodes of its subtree; saved_tokens adds up over the subtree the
    words of each node's last turn for all members but one; ends_sha256 digests
    the ids of the conversations that end in it.
    """
    order = [F.col("depth")]
    placed = numbered(turns)
    signed = placed.select("conv", "_range", "depth", "words", *(F.xxhash64("depth", name).alias(f"turn_{name}") for name in ("x", "y")))
    paths = running(signed, ["conv"], order, x=("xor", F.col("turn_x")), y=("xor", F.col("turn_y")))
    # The digest of the prefix before is what remains without the last turn.
    up = {f"up_{name}": F.col(name).bitwiseXOR(F.col(f"turn_{name}")) for name in ("x", "y")}
    lengths = placed.groupBy("conv").agg(F.max("depth").alias("length"))
    ended = paths.withColumns(up).join(lengths, "conv").withColumn("last", F.col("depth") == F.col("length"))
    prefixes = cut(ended.select("conv", *NODE, "up_x", "up_y", "words", "last"))
    found = cut(screened(prefixes))

    everyone = lengths.select("conv", "length")
    if conversations is not None:
        more = conversations.select("conv").where("conv IS NOT NULL").distinct().withColumn("length", F.lit(0).cast("long"))
        everyone = everyone.union(more).groupBy("conv").agg(F.max("length").alias("length"))
    zero = F.lit(0).cast("long")
    roots = everyone.select("conv", *(zero.alias(name) for name in [*NODE, "up_x", "up_y", "words"]), (F.col("length") == 0).alias("last"))
    least = roots.agg(F.min("conv")).first()[0]
    shared = found.where("NOT alone").drop("alone").union(roots)

    # The first node of each tail is a leaf's way up; the tail's other nodes concern nobody else.
    starts = found.where("alone").groupBy("conv").agg(F.min_by(F.struct("depth", "up_x", "up_y"), "depth").alias("top")).select("conv", "top.*")
    # A node's own saving, and its leaf if it is one, are noted at its smallest member and summed up along that one's way to the root.
    nodes = shared.groupBy(*NODE).agg(F.count("*").alias("n"), F.min("conv").alias("conv"), F.max("words").alias("words"), F.count_if("last").alias("ends"))
    notes = nodes.select("conv", "depth", ((F.col("n") - 1) * F.col("words")).alias("saved"), (F.col("ends") == F.col("n")).cast("long").alias("leaf"))
    way = shared.select("conv", *NODE, "up_x", "up_y").join(notes, ["conv", "depth"], "left")
    tails = starts.select("conv", "depth", *(F.lit(None).cast("long").alias(name) for name in ("x", "y", "up_x", "up_y")), zero.alias("saved"), F.lit(1).cast("long").alias("leaf"))
    upward = [F.desc("depth")]
    summed = running(in_ranges(way.union(tails), ["conv"], upward), ["conv"], upward, saved_below=("sum", F.coalesce("saved", zero)), leaves=("sum", F.coalesce("leaf", zero)))
    whole = cut(
        summed.where("x IS NOT NULL").groupBy(*NODE).agg(
            F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("up_x").alias("up_x"), F.min("up_y").alias("up_y"),
            F.sum("leaves").alias("n_leaves"), F.sum("saved_below").alias("saved_tokens"),
        )
    )
    above = [(F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")]
    children = whole.where("depth > 0").select(*above).union(starts.select(*above)).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    known = whole.join(children, NODE, "left").join(endings(shared.where("last").select(*NODE, "conv")), NODE, "left")

    tail = found.where("alone").select("conv", "depth", "up_x", "up_y", "last").join(starts.select("conv", F.col("depth").alias("top")), "conv")
    lone = tail.select(
        F.col("conv").alias("conv_id"), "depth", "up_x", "up_y", F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).alias("ends_sha256"), F.when(F.col("depth") > F.col("top"), F.col("conv")).alias("parent"),
    )
    both = known.withColumn("parent", F.lit(None).cast("long")).select(*lone.columns).union(lone)
    # Depth 1 is below the root, whose smallest member is the smallest of all.
    both = both.withColumn("parent", F.when(F.col("depth") == 1, F.lit(least)).otherwise(F.col("parent")))
    open_ones = both.where("parent IS NULL AND depth > 0").withColumn("up", F.col("depth") - 1).drop("parent")
    parents = whole.where("depth > 0").select(F.col("depth").alias("up"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent"))
    named = both.where("parent IS NOT NULL OR depth = 0").unionByName(open_ones.join(parents, ["up", "up_x", "up_y"]).drop("up"))
    return named.select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"),
    )

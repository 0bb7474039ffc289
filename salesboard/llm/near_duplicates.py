"""Join of documents whose sets of word n-grams have a high Jaccard similarity.

Minimum hashes of each set are cut into bands; documents that share a band
are candidates, and every candidate pair is verified on the full sets. Texts
with one set are handled once. Candidates of a band are compared in blocks, and
a block returns counts and a spanning tree for each document, never its pairs.

Words are runs of letters, digits and underscores in lower case. A text of
fewer words than an n-gram has all its words as the only one. A text without
words, or null, links with equal texts only; null counts as empty.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from salesboard.llm.tables import components, cut, row_key

#: Words in an n-gram, and the similarity from which documents link.
WORDS = 5
SIMILARITY = 0.8

#: Share of the pairs at exactly that similarity that the bands must find; more similar pairs are found more often.
RECALL = 0.995

#: Hash functions at most.
HASHES = 100

#: Documents in a block; two blocks are compared at a time.
BLOCK = 256

#: N-grams at one time; bounds the memory that very long texts take.
PART = 8192

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """The most selective bands that reach the recall: as many rows each as the number of hash functions allows."""
    fits = [(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity)))]
    for rows in range(2, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > hashes:
            break
        fits.append((rows, bands))
    return fits[-1][1], fits[-1][0]


def ngrams(text: str | None) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 64-bit hashes."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, re.findall(r"\w+", (text or "").lower())), np.uint64)
    length = min(WORDS, len(words))
    if not length:
        return words
    hashes = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        hashes = (hashes ^ words[k : k + len(hashes)]) * _MIX
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


def signature(grams: np.ndarray, bands: int, rows: int) -> list[int]:
    """One number for each band of minimum hashes."""
    draw = np.random.default_rng(7)
    factors, shifts = draw.integers(1, 1 << 63, (2, bands * rows), dtype=np.uint64)
    minima = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), PART):
        minima = np.minimum(minima, (grams[at : at + PART, None] * (factors | np.uint64(1)) + shifts).min(0))
    return [xxhash.xxh3_64_intdigest(band.tobytes()) >> 1 for band in minima.reshape(bands, rows)] if len(grams) else []


def shared(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many numbers each of some sets shares with each of some others."""
    values, places = np.unique(np.concatenate([*ones, *others]), return_inverse=True)
    owners = np.repeat(np.arange(len(ones) + len(others)), [*map(len, ones), *map(len, others)])
    order = np.argsort(places, kind="stable")
    places, owners = places[order], owners[order]
    counts = np.zeros((len(ones), len(others)), np.float32)
    for at in range(0, len(values), PART):
        low, high = np.searchsorted(places, [at, at + PART])
        held = np.zeros((len(ones) + len(others), min(PART, len(values) - at)), np.float32)
        held[owners[low:high], places[low:high] - at] = 1
        counts += held[: len(ones)] @ held[len(ones) :].T
    return counts


def trees(linked: np.ndarray) -> np.ndarray:
    """For each node of a matrix of links, the lowest node it is connected with."""
    lowest = np.arange(len(linked))
    while True:
        new = np.minimum(lowest, np.where(linked, lowest[None, :], len(linked)).min(1))
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links within a block, or between two: the linked documents and texts of each text, and one it is connected with."""
    group, low, high = (x.as_py() for x in key)
    rows = {row["node"]: row for row in table.to_pylist()}  # a document delivered twice comes twice
    rows = [rows[node] for node in sorted(rows)]
    grams = [ngrams(row["text"]) for row in rows]
    sizes = np.array(list(map(len, grams)))
    common = shared(grams, grams)
    linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    # Of the groups that hold both texts of a pair, the lowest counts it.
    lower = [np.array([x for x in row["groups"] if x < group], np.int64) for row in rows]
    linked &= shared(lower, lower) == 0
    blocks = np.array([row["block"] for row in rows])
    linked &= (blocks[:, None] != blocks[None, :]) | (low == high)
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(1))
    copies = np.array([row["copies"] for row in rows])
    lowest = trees(linked)
    return pa.table(
        {
            "node": pa.array([rows[k]["node"] for k in some], pa.binary()),
            "other": pa.array([rows[lowest[k]]["node"] for k in some], pa.binary()),
            "documents": pa.array((linked @ copies)[some], pa.int64()),
            "texts": pa.array(linked.sum(1)[some], pa.int64()),
        }
    )


def classes(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its ``key``, ``class`` (a hash), ``class_id``, ``n_links`` and ``n_linked_texts``.

    class_id is the lowest id in the class, n_links the number of other
    documents at or above the similarity, and n_linked_texts the number of
    different sets of n-grams among them.
    """
    bands, rows = bands_and_rows()

    @arrow_udf("struct<node:binary,bands:array<bigint>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for value in batch:
                grams = ngrams(value.as_py())
                content = grams.tobytes() if len(grams) else b"text" + (value.as_py() or "").encode()
                found.append({"node": blake2b(content, digest_size=16).digest(), "bands": signature(grams, bands, rows)})
            yield pa.array(found, pa.struct({"node": pa.binary(), "bands": pa.list_(pa.int64())}))

    sketches = cut(df.select(row_key(doc_id, text).alias("key"), sketch(F.col(text)).alias("s")).select("key", "s.node", "s.bands"))
    nodes = sketches.groupBy("node").agg(F.count("*").alias("copies"), F.min("key").alias("key"), F.any_value("bands").alias("bands"))
    members = nodes.select("node", "copies", "key", F.posexplode("bands").alias("band", "value"))
    # Bands that hold the same texts become one group.
    mark = F.xxhash64("node")
    groups = members.groupBy("band", "value").agg(F.count("*").alias("size"), F.bit_xor(mark).alias("x"), F.min(mark).alias("low"), F.max(mark).alias("high"))
    groups = groups.where("size > 1").select("band", "value", "size", F.xxhash64("size", "x", "low", "high").alias("group"))
    held = members.join(groups, ["band", "value"]).groupBy("node", "copies", "key").agg(F.collect_set(F.struct("group", "size")).alias("in"))  # one for each band at most
    texts = df.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text")).join(held, "key")
    dealt = texts.select("node", "copies", "text", F.col("in.group").alias("groups"), F.explode("in").alias("g"))
    blocks = F.ceil(F.col("g.size") / BLOCK)
    dealt = dealt.select("node", "copies", "text", "groups", F.col("g.group").alias("group"), F.pmod(F.xxhash64("node"), blocks).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("with"))
    dealt = dealt.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with")
    found = dealt.groupBy("group", "low", "high").applyInArrow(compare, "node binary, other binary, documents long, texts long")
    found = cut(found)
    links = found.groupBy("node").agg(F.sum("documents").alias("documents"), F.sum("texts").alias("texts"))
    joined = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = nodes.select("node", "copies", "key").join(links, "node", "left").join(joined, "node", "left")
    placed = placed.withColumn("class", F.coalesce("component", "node"))
    lowest = placed.groupBy("class").agg(F.min("key.id").alias("class_id"), F.min("key").alias("first"))
    placed = placed.drop("key").join(lowest, "class")
    return sketches.select("key", "node").join(placed, "node").select(
        "key",
        "class",
        "class_id",
        "first",
        (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_linked_texts"),
    )


def keep_one(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows without near duplicates: of each class, the document with the lowest id stays, once."""
    first = classes(df, doc_id, text).where("key = first").select("key").distinct()
    return df.withColumn("_key", row_key(doc_id, text)).join(first.withColumnRenamed("key", "_key"), "_key").dropDuplicates(["_key"]).drop("_key")

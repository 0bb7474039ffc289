"""Toxicity of texts by a linear classifier over character n-grams.

Each n-gram of four to six characters counts once for a text. What it adds
to the score is its naive Bayes log-count ratio, the logarithm of how much more
often toxic texts hold it than clean ones, times a weight that logistic
regression learns. So n-grams that one kind of text holds more often matter
from the first step on, and those that mislead together are weighted down.

A null text counts as empty. If all labelled texts are toxic, every score is
1; if none is, or there are none, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from salesboard.llm.tables import cut

#: Lengths of the n-grams, and the buckets that their hashes fall into.
LENGTHS = (4, 5, 6)
BUCKET_BITS = 20

#: Texts of each kind that a model learns from at most.
SAMPLE = 4_000

#: Buckets that a model weighs at most, and the evidence (as chi-squared) that each needs:
#: of all the buckets, fewer than one has it by chance.
FEATURES = 1 << 15
EVIDENCE = 24.0

#: Code points at one time; bounds the memory that a very long text takes.
PART = 1 << 16


class Model(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def buckets(text: str, known: np.ndarray) -> np.ndarray:
    """The buckets of a text's n-grams in lower case, in order and once each, of those that are ``known``."""
    text = f" {text.lower()} "
    found = [np.empty(0, np.uint32)]
    for start in range(0, len(text), PART):
        points = np.frombuffer(text[start : start + PART + max(LENGTHS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        hashes = points * np.uint32(0x01000193)
        for length in range(2, max(LENGTHS) + 1):
            hashes = (hashes[:-1] ^ points[length - 1 :]) * np.uint32(0x9E3779B1)
            if length in LENGTHS:
                places = hashes >> np.uint32(32 - BUCKET_BITS)
                found.append(np.unique(places[known[places]]))
    return np.unique(np.concatenate(found))


def labelled_sample(texts: DataFrame, labels: DataFrame, on: str, text: str, label: str, sample: int) -> tuple[DataFrame, dict[int, int]]:
    """(toxic, text) of at most ``sample`` texts of each label, chosen by the hash of their keys, and the number of labels by kind."""
    known = labels.select(F.col(on).alias("_key"), F.col(label).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("_key")).limit(sample) for kind in sorted(counts)]
    if not chosen:
        return texts.limit(0).select(F.lit(0).alias("toxic"), F.col(text).alias("text")), counts
    few = F.broadcast(reduce(DataFrame.union, chosen))  # 2 * sample keys at most
    rows = texts.select(F.col(on).alias("_key"), F.coalesce(text, F.lit("")).alias("text")).join(few, "_key")
    # Keys can repeat, so the texts are bounded as well.
    return cut(reduce(DataFrame.union, [rows.where(F.col("toxic") == kind).select("toxic", "text").limit(sample) for kind in sorted(counts)])), counts


def regress(rows: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, rounds: int = 500, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """What each feature adds to the score, and the intercept: a logistic regression on the ratios of the features that each row has."""
    lengths = np.array([len(row) for row in rows])
    features, owners = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    pace = 4 / max(1.0, lengths.mean() ** 0.5)
    # Frequent features with large ratios change the loss most, so they move in shorter steps.
    steps = pace / (np.bincount(features, minlength=len(ratios)) * ratios**2 / len(rows) + 0.05)
    weights, intercept = np.full(len(ratios), pace), 0.0
    for _ in range(rounds):
        scores = np.bincount(owners, (weights * ratios)[features], len(rows)) + intercept
        errors = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - toxic
        weights -= steps * (np.bincount(features, errors[owners], len(ratios)) * ratios / len(rows) + penalty * weights)
        intercept -= pace * errors.mean()
    return weights * ratios, float(intercept)


def learn(texts: DataFrame, labels: DataFrame, on: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Model:
    """A model from the texts whose key has a label of 0 or 1; other labels teach nothing."""
    rows, counts = labelled_sample(texts, labels, on, text, label, sample)
    found = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = found.get(0, 0), found.get(1, 0)
    if not clean or not toxic:
        return Model(np.empty(0, np.int64), np.empty(0), 50.0 if toxic else -50.0)
    odds = float(np.log(counts[1] / counts[0]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, found = np.ones(1 << BUCKET_BITS, bool), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for kind, value in zip(batch["toxic"].to_pylist(), batch["text"], strict=True):
                found[kind, buckets(value.as_py(), every)] += 1
        used = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_pydict({"bucket": used, "clean": found[0, used], "toxic": found[1, used]})

    found = rows.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    expected = (F.col("clean") + F.col("toxic")) * toxic / (toxic + clean)
    evidence = (F.col("toxic") - expected) ** 2 / expected + (F.col("toxic") - expected) ** 2 / (F.col("clean") + F.col("toxic") - expected)
    best = found.withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "bucket").limit(FEATURES).toPandas()
    if best.empty:
        return Model(np.empty(0, np.int64), np.empty(0), odds)
    best = best.sort_values("bucket")
    chosen = best["bucket"].to_numpy()
    ratios = np.log((best["toxic"] + 1) / (toxic + 2) / ((best["clean"] + 1) / (clean + 2))).to_numpy()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.isin(np.arange(1 << BUCKET_BITS), chosen)
        for batch in batches:
            held = [np.searchsorted(chosen, buckets(value.as_py(), known)) for value in batch["text"]]
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "features": pa.array(held, pa.list_(pa.int32()))})

    held = rows.mapInArrow(features, "toxic int, features array<int>").toArrow()
    weights, intercept = regress([np.asarray(x.values, int) for x in held["features"]], held["toxic"].to_numpy(), ratios)
    # The sample holds another share of toxic texts than the table.
    return Model(chosen, weights, intercept + odds - float(np.log(toxic / clean)))


def toxicity(text: Column, model: Model) -> Column:
    """From 0 to 1, how likely a text is toxic."""

    @arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.isin(np.arange(1 << BUCKET_BITS), model.buckets)
        added = np.zeros(1 << BUCKET_BITS)
        added[model.buckets] = model.weights
        for batch in batches:
            sums = np.array([added[buckets(value.as_py() or "", known)].sum() for value in batch]) + model.intercept
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -700, 700))))

    return scores(text)

"""Language identification as a mixture of languages.

A model holds, for each language, the likelihood of every bucket of hashed
character trigrams. Expectation-maximisation estimates the share of each
language in a text. The set of languages starts with all of them and shrinks
while the likelihood, less a penalty for each language, gets better.

A text that is null or has no letter is of language 'und' with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BUCKETS = 1 << 15

#: Labelled texts that a model learns from, for each language.
SAMPLE = 1_000

#: Code points at one time; bounds the memory that a very long text takes.
PART = 1 << 16

UNDETERMINED = "und"


class Model(NamedTuple):
    languages: tuple[str, ...]
    #: Likelihood by bucket and language.
    likelihoods: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """How often each bucket of trigrams occurs in a text in lower case."""
    counts = np.zeros(BUCKETS, np.int64)
    text = f" {text.lower()} "
    for start in range(0, len(text) - 2, PART):
        points = np.frombuffer(text[start : start + PART + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = (points[:-2] * np.uint32(0x9E3779B1)) ^ (points[1:-1] * np.uint32(0x85EBCA77)) ^ (points[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17), minlength=BUCKETS)
    return counts


def learn(df: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """A model from the labelled texts of a table: for each language at most ``sample``, chosen by the hash of the text.

    Rows with a null text or label teach nothing.
    """
    rows = df.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    bounds = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    # Twice the wanted share passes a hash threshold; only those are ordered.
    chance = F.least(F.lit(1.0), F.lit(2.0 * sample) / F.col("rows"))
    near = rows.join(F.broadcast(bounds), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < chance * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["lang"], batch["text"], strict=True):
                totals[name.as_py()] = totals.get(name.as_py(), 0) + trigrams(value.as_py())
        for name, counts in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [counts]})

    parts = near.select("lang", "text").mapInArrow(count, "lang string, counts array<bigint>")
    # A row for each language and bucket at most.
    sums = parts.select("lang", F.posexplode("counts").alias("bucket", "n")).where("n > 0").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    counts = np.full((BUCKETS, max(1, len(languages))), 0.1)
    counts[table["bucket"].astype(int), pd.Categorical(table["lang"], languages).codes] += table["n"].astype(float)
    return Model(languages, counts / counts.sum(0))


def shares(counts: np.ndarray, likelihoods: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """The share of each language in a text, and the text's log likelihood under them."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(rounds):
        new = weights * ((counts / (likelihoods @ weights)) @ likelihoods) / counts.sum()
        done = np.abs(new - weights).max() < 1e-3
        weights = new
        if done:
            break
    return weights, float(counts @ np.log(likelihoods @ weights))


def mixture(text: str | None, model: Model) -> dict[str, float]:
    """The languages of a text with their shares, the largest first; equal shares in order of name."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return {}
    counts = trigrams(text)
    used = np.flatnonzero(counts)
    counts, likelihoods = counts[used].astype(float), model.likelihoods[used]
    penalty = np.log(counts.sum() + 1)
    chosen = np.arange(len(model.languages))
    weights, best = shares(counts, likelihoods)
    while len(chosen) > 1:
        fewer = np.delete(chosen, weights.argmin())
        new, likelihood = shares(counts, likelihoods[:, fewer])
        if likelihood + penalty < best:
            break
        chosen, weights, best = fewer, new, likelihood
    return {model.languages[chosen[k]]: float(weights[k]) for k in np.argsort(-weights, kind="stable")}


def identify(text: Column, model: Model) -> Column:
    """A struct of the main language ``lang``, its share ``score`` and the shares of all ``languages``."""
    kind = pa.struct({"lang": pa.string(), "score": pa.float64(), "languages": pa.map_(pa.string(), pa.float64())})

    @arrow_udf("struct<lang:string,score:double,languages:map<string,double>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                parts = mixture(value.as_py(), model)
                lang, score = next(iter(parts.items()), (UNDETERMINED, 0.0))
                rows.append({"lang": lang, "score": min(1.0, score), "languages": list(parts.items())})
            yield pa.array(rows, kind)

    return found(text)

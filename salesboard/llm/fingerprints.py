"""Lempel-Ziv fingerprints of texts.

A text is parsed from left to right into phrases, each the shortest piece
that the phrases before it don't hold. Texts that compress well together share
many phrases. A fingerprint is the minimum of each of 128 hash functions over
a text's phrases, 8 bits of each, in hexadecimal; the share of equal minima,
corrected for chance, estimates the Jaccard similarity of two phrase sets.

A null text has a null fingerprint. An empty text has no phrase and a
fingerprint that is like itself only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

HASHES = 128

#: Phrases at one time; few enough for a processor's cache.
PART = 256

_random = np.random.default_rng(20_240_501)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64)


def phrases(text: str) -> set[str]:
    """The phrases of a text; a rest that is a phrase already adds nothing."""
    seen: set[str] = set()
    piece = ""
    for letter in text:
        piece += letter
        if piece not in seen:
            seen.add(piece)
            piece = ""
    return seen


def fingerprint_of(text: str) -> str:
    pieces = phrases(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))
    minima = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), PART):
        minima = np.minimum(minima, (hashes[at : at + PART, None] * _FACTORS + _SHIFTS).min(0))
    if not pieces:
        return "00" * HASHES
    minima ^= minima >> np.uint64(32)
    return ((minima * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(56)).astype(np.uint8).tobytes().hex()


def fingerprint(text: Column) -> Column:
    @arrow_udf("string")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((None if x is None else fingerprint_of(x) for x in (y.as_py() for y in batch)), pa.string())

    return fingerprints(text)


def likeness_of(one: str, other: str) -> float:
    if one == other:
        return 1.0
    equal = np.frombuffer(bytes.fromhex(one), np.uint8) == np.frombuffer(bytes.fromhex(other), np.uint8)
    return max(0.0, float((equal.mean() - 1 / 256) / (1 - 1 / 256)))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1, how like two fingerprints are; null if either is."""

    @arrow_udf("double")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist(), strict=True)
        return pa.array([None if a is None or b is None else likeness_of(a, b) for a, b in pairs], pa.float64())

    return compared(one, other)

"""SentencePiece encoding and decoding with a table of distinct words.

A text becomes '▁word▁word' before it is segmented. In a vocabulary whose
pieces never run from a word into the next '▁', the segmentation of a text is
the concatenation of its marked words' segmentations. So every task keeps a
table of the distinct marked words it has met, has the library segment each of
them once, and joins the ids back by position.

A null text has null ids. An empty text has no ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

MARK = "▁"

#: Words a task remembers before it starts a new table; bounds the table's memory, not the result.
WORDS_KEPT = 300_000

#: Rows that are Python objects at one time.
ROWS = 256


def crossing_pieces(model: SentencePieceProcessor) -> list[str]:
    """The pieces that run from a word into the next mark; the word table needs a vocabulary without any."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [piece for piece in pieces if re.search(f"[^{MARK}]{MARK}", piece)]


class WordTable:
    """The ids of marked words, as the bytes of 32-bit numbers; words are written without their first mark."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of some texts; every word that the table lacks is segmented once for all of them."""
        if len(self.ids) > WORDS_KEPT:
            self.ids.clear()
        texts = [marked_words(text) for text in texts]
        new = list(set(chain.from_iterable(texts)) - self.ids.keys())
        self.ids.update(zip(new, (array("i", ids).tobytes() for ids in self.model.encode(new, num_threads=1)), strict=True))
        # The library puts one mark before what it encodes, except before an empty text.
        self.ids[""] = array("i", [self.model.piece_to_id(MARK)]).tobytes()
        return [b"".join(map(self.ids.__getitem__, words)) for words in texts]


def marked_words(text: str | None) -> list[str]:
    if not text:
        return []
    words = text.split(" ")
    if "" in words or MARK in text:
        # Several marks in a row belong to the word after them.
        words = [word[1:] for word in re.findall(" +[^ ]*", " " + text.replace(MARK, " "))]
    return words


def in_slices(batch: pa.Array, convert: Callable[[list], pa.Array]) -> pa.Array:
    return pa.concat_arrays([convert(batch.slice(at, ROWS).to_pylist()) for at in range(0, len(batch), ROWS)] or [convert([])])


def encode(text: Column, model_path: str) -> Column:
    """The ids of a text, equal to the library's encode() without begin or end ids."""

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_file=model_path)
        if crossing := crossing_pieces(model):
            raise ValueError(f"pieces cross word marks, e.g. {crossing[0]!r}")
        table = WordTable(model)

        def convert(texts: list[str | None]) -> pa.Array:
            encoded = table.encode(texts)
            ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
            nulls = pa.array([text is None for text in texts], pa.bool_())
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)), mask=nulls)

        for batch in batches:
            yield in_slices(batch, convert)

    return ids(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text of an array of ids, by the library's decode()."""

    @arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_file=model_path)
        for batch in batches:
            yield in_slices(batch, lambda rows: pa.array([None if x is None else model.decode(x) for x in rows], pa.string()))

    return text(ids)

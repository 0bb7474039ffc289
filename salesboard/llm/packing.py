"""Best-fit packing of texts into sequences, with conflicts.

No sequence gets two texts of one source or of one cluster of duplicates.
Texts longer than a sequence are cut; no text is dropped. Texts are dealt
by their hash into groups of bounded size, and each group is packed by itself:
from the longest piece on, a piece goes to the fullest sequence that has room
and no conflict, and to a new one if there is none.

A null text counts as an empty one, which takes the room of one character. A
null source or cluster conflicts with nothing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Characters in a sequence: about 2,048 tokens of four characters.
CAPACITY = 8192

#: Pieces that are packed together, on average.
GROUP = 4096


def bits(values: list) -> list[int]:
    """A bitmap with one bit for each value, the same for equal values; none for null."""
    numbers = {value: k for k, value in enumerate(dict.fromkeys(value for value in values if value is not None))}
    return [0 if value is None else 1 << numbers[value] for value in values]


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int]]:
    """For each piece its bin, its place in the bin and the room taken before it."""
    often = Counter(clusters)
    source_bits, cluster_bits = bits(sources), bits([x if often[x] > 1 else None for x in clusters])
    room: list[tuple[int, int]] = []  # free room and number of each bin, in order
    held: list[tuple[int, int]] = []  # sources and clusters of each bin
    filled: list[int] = []  # pieces in each bin
    placed: list[tuple[int, int, int]] = [(0, 0, 0)] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size, source, cluster = sizes[piece], source_bits[piece], cluster_bits[piece]
        for at in range(bisect_left(room, (size, -1)), len(room)):
            free, number = room[at]
            if not (held[number][0] & source or held[number][1] & cluster):
                del room[at]
                break
        else:
            free, number = capacity, len(held)
            held.append((0, 0))
            filled.append(0)
        placed[piece] = number, filled[number], capacity - free
        held[number] = held[number][0] | source, held[number][1] | cluster
        filled[number] += 1
        insort(room, (free - size, number))
    return placed


def pack(df: DataFrame, text: str = "text", source: str = "source", cluster: str = "cluster", capacity: int = CAPACITY) -> DataFrame:
    """A row for each piece of each text: the row's columns, with the piece in place of the text, and where it is packed.

    piece numbers a text's pieces from 0; bin is the sequence, place the
    piece's place in it and start the characters before it. Columns of these
    names are replaced.
    """
    added = StructType([StructField("piece", IntegerType()), StructField("bin", LongType()), StructField("place", IntegerType()), StructField("start", IntegerType())])
    rows = df.drop(*({*added.names} & {*df.columns}))
    whole = F.coalesce(text, F.lit(""))
    pieces = F.when(whole == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{capacity}}}"), F.lit(0)))
    cut = rows.select("*", F.posexplode(pieces).alias("piece", "_text")).withColumn(text, F.col("_text")).drop("_text")
    count = rows.agg(F.sum(F.greatest(F.lit(1), F.ceil(F.length(whole) / capacity)))).first()[0] or 0
    group = F.pmod(F.xxhash64(*rows.columns, "piece"), F.lit(count // GROUP + 1))
    schema = StructType([*(field for field in cut.schema if field.name != "piece"), *added])

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        sizes = [max(1, len(value.as_py())) for value in table[text]]
        placed = best_fit(sizes, table[source].to_pylist(), table[cluster].to_pylist(), capacity)
        bins, places, starts = zip(*placed, strict=True)
        columns = {name: table[name] for name in schema.names[: -len(added)]}
        own = {"piece": table["piece"], "bin": pa.array(((key[0].as_py() << 32) + x for x in bins), pa.int64()), "place": pa.array(places, pa.int32()), "start": pa.array(starts, pa.int32())}
        return pa.table(columns | own)

    return cut.withColumn("_group", group).groupBy("_group").applyInArrow(pack_group, schema)

"""Resharding that moves the fewest bytes.

Rows of an old shard are dealt into blocks by their hash. A minimum-cost flow
from the old shards' sizes to the new shards' capacities says how many bytes
go where; staying costs nothing. Whole blocks then follow the flow, large ones
first, so that small ones even out the rest. Only shards that gain or lose
rows need to be written again.

The driver sees one row for each block, whose number is a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of each old shard.
BLOCKS = 1024


def cheapest_flow(supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray) -> np.ndarray:
    """Bytes from each old to each new shard, at the lowest sum of bytes times cost.

    Sends along the cheapest path that has room until all supplies are placed;
    a path may take back what earlier ones sent.
    """
    n, m = costs.shape
    flow = np.zeros((n, m), np.int64)
    left, room = np.array(supplies, np.int64), np.array(capacities, np.int64)
    if left.sum() > room.sum():
        raise ValueError("the capacities hold less than the supplies")
    while left.any():
        old, new = np.where(left > 0, 0.0, np.inf), np.full(m, np.inf)
        new_from, old_from = np.full(m, -1), np.full(n, -1)
        while True:
            there = old[:, None] + costs
            better = there.min(0) < new - 1e-9
            new_from[better], new[better] = there.argmin(0)[better], there.min(0)[better]
            back = np.where(flow > 0, new[None, :] - costs, np.inf)
            closer = back.min(1) < old - 1e-9
            old_from[closer], old[closer] = back.argmin(1)[closer], back.min(1)[closer]
            if not closer.any():
                break
        j = int(np.where(room > 0, new, np.inf).argmin())
        path, end = [], j
        while True:
            i = int(new_from[j])
            path.append((i, j))
            if old_from[i] < 0:
                break
            j = int(old_from[i])
            path.append((i, j))
        amount = min(left[i], room[end], *(flow[step] for step in path[1::2]))
        for k, step in enumerate(path):
            flow[step] += -amount if k % 2 else amount
        left[i] -= amount
        room[end] -= amount
    return flow


def place_blocks(old: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """The new shard of each block, given its old shard and its bytes; new shards get equal capacities."""
    total = int(sizes.sum())
    capacities = [total // shards + (k < total % shards) for k in range(shards)]
    olds = max(int(old.max()) + 1, 1)
    supplies = np.bincount(old, weights=sizes, minlength=olds).astype(np.int64)
    flow = cheapest_flow(supplies, capacities, 1.0 - np.eye(olds, shards))
    needs, placed = np.array(capacities, np.int64), np.empty(len(old), np.int64)
    for block in np.argsort(-sizes, kind="stable"):
        i = old[block]
        shard = placed[block] = np.minimum(flow[i], needs).argmax()
        flow[i, shard] -= sizes[block]
        needs[shard] -= sizes[block]
    return placed


def reshard(df: DataFrame, old_shard: Column, size: Column, shards: int, order: Sequence[str]) -> DataFrame:
    """The rows with ``old_shard``, their new ``shard`` and their ``slot`` in it, which runs from 0 without gaps.

    ``order`` names the columns that tell rows apart; rows equal in them share
    a block and take its slots in any order. A null old shard counts as 0.
    """
    names = [name for name in df.columns if name not in ("old_shard", "shard", "slot")]
    block = F.pmod(F.xxhash64(*order), F.lit(BLOCKS)).cast("int")
    dealt = df.select(F.struct(*names).alias("row"), F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"), block.alias("block"), size.alias("size"))
    blocks = dealt.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    blocks = blocks.sort_values(["old_shard", "block"])
    if len(blocks):
        blocks["shard"] = place_blocks(blocks["old_shard"].to_numpy(np.int64), blocks["bytes"].to_numpy(np.int64), shards)
        blocks["first"] = blocks.groupby("shard")["rows"].cumsum() - blocks["rows"]
    plan = [tuple(map(int, row)) for row in blocks.reindex(columns=["old_shard", "block", "shard", "first"]).itertuples(index=False)]
    places = df.sparkSession.createDataFrame(plan, "old_shard int, block int, shard int, first long")
    # One shuffle puts the rows of each new shard together, block after block, as its files will hold them.
    placed = dealt.join(F.broadcast(places), ["old_shard", "block"]).repartitionByRange("shard", "first")
    nth = F.row_number().over(Window.partitionBy("shard", "first").orderBy(*(F.col("row")[name] for name in order)))
    return placed.select("row.*", "old_shard", "shard", (F.col("first") + nth - 1).alias("slot"))


def rewrite(resharded: DataFrame, folder: str) -> list[int]:
    """Write the shards that gained or lost rows to a new folder, each file a run of slots; returns their numbers.

    Every other shard's old files still hold just its rows.
    """
    moves = resharded.where("old_shard != shard").select("old_shard", "shard").distinct().collect()  # a row for two shards at most
    affected = sorted({shard for move in moves for shard in move})
    rows = resharded.where(F.col("shard").isin(affected)).drop("old_shard")
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return affected

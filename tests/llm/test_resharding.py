import itertools
import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from salesboard.llm import queries, resharding


def test_flow_is_cheapest():
    draw = np.random.default_rng(3)
    for _ in range(30):
        supplies = draw.integers(0, 4, 3)
        capacities = draw.multinomial(supplies.sum(), [1 / 3] * 3)
        costs = draw.integers(0, 5, (3, 3)).astype(float)
        flow = resharding.cheapest_flow(supplies, capacities, costs)
        assert (flow.sum(1) == supplies).all() and (flow.sum(0) == capacities).all() and (flow >= 0).all()
        units = np.repeat(range(3), supplies)
        slots = np.repeat(range(3), capacities)
        least = min(sum(costs[i, j] for i, j in zip(units, order, strict=True)) for order in set(itertools.permutations(slots)))
        assert (flow * costs).sum() == least


def test_shards_are_even_and_gapless(spark, sf001):
    rows = queries.even_shards(spark, sf001).toPandas()
    assert len(rows) == rows.doc_id.nunique() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(group) == list(range(len(group))) for _, group in rows.groupby("shard")["slot"])
    old = rows.groupby("old_shard")["size"].sum()
    surplus = (old - sizes.mean()).clip(lower=0).sum()
    assert rows[rows["shard"] != rows["old_shard"]]["size"].sum() < surplus + 0.02 * old.sum()


def test_rewrite_leaves_untouched_shards_alone(spark, tmp_path):
    rows = spark.range(4000).select("id", F.lit("x").alias("slot"), F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 2 + 1).alias("at"))
    placed = resharding.reshard(rows, F.col("at"), F.lit(10), 3, ["id"])
    affected = resharding.rewrite(placed, str(tmp_path / "new"))
    written = spark.read.parquet(str(tmp_path / "new"))
    assert affected == [0, 1, 2] and written.count() == 4000
    same = resharding.reshard(rows.where("id >= 2000"), F.col("at") - 1, F.lit(10), 2, ["id"])
    assert same.where("old_shard != shard").count() == 0
    assert resharding.rewrite(same, str(tmp_path / "none")) == [] and os.path.isdir(tmp_path / "none")


def test_nulls_repeats_and_no_rows(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, 2), (1, 2)], "id int, at int")
    placed = resharding.reshard(rows, F.col("at"), F.lit(1), 2, ["id"]).collect()
    assert len({(r.shard, r.slot) for r in placed}) == 4
    assert resharding.reshard(rows.limit(0), F.col("at"), F.lit(1), 2, ["id"]).count() == 0


def test_shards_are_read_back_from_their_files(spark, sf001):
    rows = queries.even_shards(spark, sf001)
    assert any("/shards-" in file for file in rows.inputFiles())
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in rows.collect())

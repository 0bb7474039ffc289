import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from salesboard.llm import tables


def test_known_keys_are_found_with_and_without_a_broadcast(spark, monkeypatch):
    rows = spark.range(20_000).select("id", F.xxhash64(F.col("id") % 5_000).alias("key"))
    keys = tables.cut(spark.range(0, 10_000, 7).select(F.xxhash64("id").alias("key")))
    wanted = {k for k in range(20_000) if k % 5_000 % 7 == 0}
    assert {r.id for r in tables.with_known_key(rows, keys).collect()} == wanted
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    screened = tables.with_known_key(rows, keys)
    assert screened.columns == ["key", "id"] and sorted(r.id for r in screened.collect()) == sorted(wanted)


def test_scratch_tables_end_with_their_block(spark):
    with tables.scratch(spark) as keep:
        kept = keep(spark.range(10))
        files, total = kept.inputFiles(), tables.cut(kept.agg(F.sum("id").alias("total")))
        assert files and all(os.path.exists(urlparse(file).path) for file in files)
    assert total.first().total == 45 and not any(os.path.exists(urlparse(file).path) for file in files)

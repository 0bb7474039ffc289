import random
from collections import defaultdict

from salesboard.llm import packing, queries


def plain_best_fit(sizes, sources, clusters, capacity):
    bins = []
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        fits = [
            b for b in bins
            if b["free"] >= sizes[k]
            and (sources[k] is None or sources[k] not in b["sources"])
            and (clusters[k] is None or clusters[k] not in b["clusters"])
        ]
        best = min(fits, key=lambda b: b["free"], default=None)
        if best is None:
            best = {"free": capacity, "sources": [], "clusters": []}
            bins.append(best)
        best["free"] -= sizes[k]
        best["sources"].append(sources[k])
        best["clusters"].append(clusters[k])
    return sorted(b["free"] for b in bins)


def test_bins_equal_a_plain_best_fit():
    draw = random.Random(1)
    for _ in range(50):
        n = draw.randrange(1, 120)
        sizes = [draw.randrange(1, 101) for _ in range(n)]
        sources, clusters = [draw.choice([None, "a", "a", "b", "c", "d"]) for _ in range(n)], [draw.choice([None, *range(60)]) for _ in range(n)]
        free = defaultdict(lambda: 100)
        for size, (number, _, _) in zip(sizes, packing.best_fit(sizes, sources, clusters, 100), strict=True):
            free[number] -= size
        assert sorted(free.values()) == plain_best_fit(sizes, sources, clusters, 100)
        assert min(free.values()) >= 0


def test_documents_are_whole_and_without_conflicts(spark, sf001):
    rows = queries.packed_documents(spark, sf001).toPandas()
    lengths = {r.doc_id: len(r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert rows.groupby("doc_id")["n_chars"].sum().to_dict() == lengths
    for _, packed in rows.sort_values("place").groupby("bin"):
        assert packed["source"].is_unique and packed["cluster"].is_unique
        assert list(packed["place"]) == list(range(len(packed)))
        assert packed["n_chars"].clip(lower=1).sum() <= packing.CAPACITY
        assert list(packed["start"]) == [0, *packed["n_chars"].clip(lower=1).cumsum()[:-1]]


def test_nulls_long_texts_and_clashing_names(spark):
    big = 2**53 + 1
    rows = [(big, None, None, None, "a"), (None, "é🎉" * 30, "s", 1, "b"), (None, "é🎉" * 30, "s", 1, "b"), (4, "", "s", 1, "c")]
    table = spark.createDataFrame(rows, "piece long, text string, source string, cluster long, bin string").withColumnRenamed("piece", "id")
    packed = packing.pack(table, capacity=50).orderBy("id", "piece").collect()
    assert sorted((r.id or 0, r.piece, len(r.text)) for r in packed) == [(0, 0, 50)] * 2 + [(0, 1, 10)] * 2 + [(4, 0, 0), (big, 0, 0)]
    assert packing.pack(table.limit(0)).count() == 0

import re

import pytest
from pyspark.sql import functions as F

from salesboard.llm import quality, queries

# Made-up texts: repeats that touch, overlap and nest, all kinds of white space, and characters outside the BMP.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40, "a b " * 9 + "c",
    "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9 1 2 3", "l one\nl one\n\n \nl one \nl two", "🎉🎉 é\x0b#$\x0c|<>*&% \xa0x \x1fy", "ABC DEF ghi",
    " ".join(map(str, range(3000))) + " " + " ".join(map(str, range(900, 940))),
]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_measurements_equal_a_plain_count(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "ledger_id int, text string")
    for row in quality.ledger(rows).collect():
        want = expected(row.text)
        assert {name: row.ledger[name] for name in want} == want, repr(row.text)[:60]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents_are_measured_whole(spark, sf001, odd_dir, name):
    folder = sf001 if name == "sf0.01" else odd_dir
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.quality_verdicts(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = expected(texts[row.doc_id])
        assert {key: row[key] for key in want} == want
        assert row.base_failed == (want["n_words"] < 20 or 100 * want["n_repeat_words"] > 30 * want["n_words"])
        assert not (row.base_failed and row.kept)


def test_policies_and_ablation_read_only_the_bits(spark):
    bits = [0, 0, 1, 2, 3, 4]
    rows = spark.createDataFrame([(b,) for b in bits], "failures int").select(F.struct("failures").alias("ledger"))
    assert rows.where(quality.passes("length-and-repetition-1")).count() == 3
    got = {r.rule: (r.n_failed, r.n_failed_alone, r.n_kept_without) for r in quality.ablation(rows, "length-and-repetition-1").collect()}
    assert got == {"few_words": (2, 1, 4), "repeated_passages": (2, 1, 4)}
    assert [r.n_failed for r in quality.ablation(rows.limit(0), "prose-1").collect()] == [0] * len(quality.RULES)


def test_policy_agrees_with_labels(spark, sf001):
    kept = queries.quality_verdicts(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("n_words >= 20")
    share = {r.quality: r.kept for r in kept.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.1

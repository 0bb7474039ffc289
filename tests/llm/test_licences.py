import re

import pytest

from salesboard.llm import queries

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Made-up licence lines: names across line breaks, overlapping, cut short, and in letters that only look alike.
TEXTS = [
    None, "", "MIT License", "mit\n--license MIT-License", "the mit licenses", "General Public\tLicense apache license", "mit mit license license",
    "Licensed under CC BY-NC 4.0.", "Under the Apache License, Version 2.0", "éapache license", "apache\u00a0license", "mİt license", "MIT license\u0130",
    "license mit", "word " * 3000 + "mit license", "Permission is hereby granted, free of charge, to any person",
]


def expected(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = []
    for label, phrase in PHRASES.items():
        phrase = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id]), repr(texts[r.doc_id])[:80]
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_names_equal_a_plain_search(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.licence_mentions(spark, str(tmp_path)).collect()
    check(rows, TEXTS)
    labels = {r.doc_id: r.labels for r in rows}
    assert labels[7] == "cc-by-nc-4.0" and labels[8] == "apache,apache-2.0" and labels[15] == "mit"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents(spark, sf001, odd_dir, name):
    folder = sf001 if name == "sf0.01" else odd_dir
    check(queries.licence_mentions(spark, folder).collect(), {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()})

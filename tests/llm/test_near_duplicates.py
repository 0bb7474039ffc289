import random
import re
from collections import Counter, defaultdict

import pytest

from salesboard.llm import near_duplicates as near
from salesboard.llm.tables import components


def grams(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {("text", text or "")}


def plain_links(texts):
    sets = [grams(text) for text in texts]
    return [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]


def plain_classes(n, links):
    lowest = list(range(n))
    for _ in range(n):
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    return lowest


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: families of edited copies, exact copies, texts of few words, and texts without any."""
    draw = random.Random(11)
    words = ["".join(draw.choices("aeinrst", k=6)) for _ in range(500)]
    found = [None, "", "", "?!", "one", "One.", "one two", "a b c d e", "A b, c d e!"]
    for family in range(12):
        base = draw.choices(words, k=60 * (family + 1))
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(0, family + 2)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            found.append(" ".join(copy))
        found.append(found[-1])
    return found


@pytest.mark.parametrize("block", [256, 3])
def test_classes_and_counts_equal_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    links = plain_links(texts)
    counts, lowest = Counter(i for link in links for i in link), plain_classes(len(texts), links)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.key.id: r for r in near.classes(rows).collect()}
    assert len(got) == len(texts)
    found = sum(r.n_links for r in got.values())
    assert 0.98 * 2 * len(links) <= found <= 2 * len(links)
    assert all(got[i].n_links <= counts[i] for i in got)
    assert {i: r.class_id for i, r in got.items()} == dict(enumerate(lowest))


def test_one_document_of_each_class_stays(spark, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, *rows[:30], (None, "one", "y"), (None, "alone", "z")], "doc_id long, text string, key string")
    kept = near.keep_one(table)
    assert kept.columns == table.columns
    lowest = set(plain_classes(len(texts), plain_links(texts)))
    # A null id comes first.
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted([*map(str, lowest - {4}), "None", "None"])
    assert near.keep_one(table.limit(0)).count() == 0


def test_components(spark):
    draw = random.Random(2)
    links = [(k, k + 1) for k in range(100, 140)] + [(draw.randrange(90), draw.randrange(90)) for _ in range(60)] + [(200, k) for k in range(201, 260)]
    want = defaultdict(set)
    for node, lowest in enumerate(plain_classes(260, links)):
        want[lowest].add(node)
    got = defaultdict(set)
    for row in components(spark.createDataFrame(links, "a long, b long")).collect():
        got[row.component].add(row.node)
    assert got == {k: v for k, v in want.items() if len(v) > 1}


def test_bands_reach_the_recall():
    bands, rows = near.bands_and_rows()
    assert 1 - (1 - near.SIMILARITY**rows) ** bands >= near.RECALL and bands * rows <= near.HASHES

import random

from pyspark.sql import functions as F

from salesboard.llm import fingerprints


def plain_phrases(text):
    seen, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.add(text[start:end])
            start = end
    return seen


def test_phrases_equal_a_plain_parse():
    draw = random.Random(5)
    texts = ["", "a", "aaaaaaaaaa", "abababababab", "é🎉é🎉é🎉"] + ["".join(draw.choices("abc ", k=draw.randrange(300))) for _ in range(200)]
    for text in texts:
        assert fingerprints.phrases(text) == plain_phrases(text)


def test_likeness_estimates_the_shared_phrases():
    draw = random.Random(6)
    words = ["".join(draw.choices("etaoinshr", k=draw.randrange(2, 9))) for _ in range(400)]
    text = " ".join(draw.choices(words, k=1500))
    for cut in (0, 1000, 4000, len(text)):
        other = text[cut:] + " ".join(draw.choices(words, k=200))
        one, two = fingerprints.phrases(text), fingerprints.phrases(other)
        found = fingerprints.likeness_of(fingerprints.fingerprint_of(text), fingerprints.fingerprint_of(other))
        assert abs(found - len(one & two) / len(one | two)) < 0.15


def test_columns(spark):
    texts = [None, "", "a", "same text", "same text", "x" * 200_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("print", fingerprints.fingerprint(F.col("text")))
    other = F.lit(fingerprints.fingerprint_of("same text"))
    got = {r.id: (r.print, r.like) for r in rows.withColumn("like", fingerprints.likeness(F.col("print"), other)).collect()}
    assert got[0] == (None, None)
    assert got[3] == got[4] and got[3][1] == 1
    assert len({got[i][0] for i in (1, 2, 3, 5)}) == 4 and got[1][1] < 0.1 and got[5][1] < 0.2

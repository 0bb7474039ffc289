import hashlib

from salesboard.llm import prefixes


def sha(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def nodes(spark, rows, more=()):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    others = spark.createDataFrame([(x,) for x in more], "conv long")
    return sorted((tuple(r) for r in prefixes.trie(prefixes.digests(turns), others).collect()), key=str)


def test_a_small_trie(spark):
    # Made-up chats: 10 and 11 are equal, 12 ends early, 13 says something else, 14 is silent.
    rows = [(c, t, None, text, "") for c, said in {10: ["hi", "a b", None], 11: ["hi", "a b", ""], 12: ["hi"], 13: ["hi", "c"]}.items() for t, text in enumerate(said)]
    rows += [(None, 0, "user", "nobody's", "")]
    assert nodes(spark, rows, [14, 10, None]) == sorted(
        [
            (10, 0, None, 5, 1, 2, 3 + 2, sha(14)),
            (10, 1, 10, 4, 2, 2, 3 + 2, sha(12)),
            (10, 2, 10, 2, 1, 1, 2, sha()),
            (10, 3, 10, 2, 0, 1, 0, sha(10, 11)),
            (13, 2, 10, 1, 0, 1, 0, sha(13)),
        ],
        key=str,
    )


def test_no_conversations(spark):
    assert nodes(spark, []) == []
    assert nodes(spark, [], [7]) == [(7, 0, None, 1, 0, 1, 0, sha(7))]


def test_one_long_conversation_and_many_equal_ones(spark):
    long = [(1, t, "user", f"w{t}", "") for t in range(500)]
    equal = [(c, t, "user", "same words here", "") for c in range(200_000, 200_000 + 300_000, 1_000) for t in range(2)]
    got = nodes(spark, long + equal)
    ids = range(200_000, 500_000, 1_000)
    assert (200_000, 2, 200_000, 300, 0, 1, 299 * 3, sha(*ids)) in got
    assert (1, 0, None, 301, 2, 2, 299 * 6, sha()) in got
    assert len(got) == 1 + 2 + 500


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    rows = [(c, t, "user", f"{c % 7 * t}", "") for c in range(60) for t in range(4)]
    expected = nodes(spark, rows)
    monkeypatch.setattr(prefixes, "sketch", lambda _: prefixes.np.full((prefixes.ROWS, 1 << prefixes.WIDTH_BITS), 2, prefixes.np.uint8))
    assert nodes(spark, rows) == expected

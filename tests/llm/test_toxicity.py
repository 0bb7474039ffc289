from pyspark.sql import functions as F

from salesboard.llm import queries, toxicity


def test_held_out_documents(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet").dropna()
    scored = queries.toxicity_scores(spark, large_dir)
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert scored.count() == spark.read.parquet(f"{large_dir}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    toxic, clean = ([r.predicted for r in rows if r.toxic == kind] for kind in (1, 0))
    assert sum(toxic) > 0.85 * len(toxic) > 0
    assert sum(clean) < 0.02 * len(clean)


def learned(spark, rows):
    """A model from (label, text) rows."""
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id int, toxic int, text string")
    return toxicity.learn(table.drop("toxic"), table.drop("text"))


def test_odd_texts_and_labels(spark):
    # Made-up texts: "blarg" stands for an insult.
    clean = [(0, f"a quiet line about {topic} and nothing else") for topic in ("rivers", "stones", "bread", "wool") for _ in range(20)]
    toxic = [(1, f"you blarg, what do you know about {topic}") for topic in ("rivers", "stones", "bread", "wool") for _ in range(20)]
    model = learned(spark, [*clean, *toxic, (None, "blarg"), (7, "blarg"), (0, None), (0, "")])
    texts = [None, "", "such a BLARG, you", "word " * 100_000 + "you blarg, what", "bread and stones", "\U0001f600"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = [r.score for r in rows.select("id", toxicity.toxicity(F.col("text"), model).alias("score")).orderBy("id").collect()]
    assert found[0] == found[1] and [score >= 0.5 for score in found] == [False, False, True, True, False, False]


def test_the_sample_is_bounded(spark):
    # Half of the keys are the same one.
    rows = spark.range(3_000).select(F.greatest("id", F.lit(1_500)).alias("doc_id"), (F.col("id") % 2).alias("toxic"), F.lit("the same text").alias("text"))
    sample, counts = toxicity.labelled_sample(rows, rows.drop("text"), "doc_id", "text", "toxic", 50)
    assert sample.count() == 100 and counts == {0: 1_500, 1: 1_500}


def test_nothing_to_learn_from(spark):
    for labelled, score in (([], 0.0), ([(0, "text")], 0.0), ([(1, "text")], 1.0)):
        rows = spark.createDataFrame([("any",)], "text string").select(toxicity.toxicity(F.col("text"), learned(spark, labelled)).alias("score"))
        assert abs(rows.first().score - score) < 1e-6

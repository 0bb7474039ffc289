from pyspark.sql import functions as F

from salesboard.llm import languages, queries


def test_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).join(documents, "doc_id").collect()
    assert len(rows) == documents.count()
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == r.lang for r in held_out) > 0.97 * len(held_out) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixtures_and_odd_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.learn(documents)
    long = {r.lang: r.text for r in documents.where("n_chars > 2000").groupBy("lang").agg(F.max("text").alias("text")).collect()}
    texts = [None, "", "12 + 3 = 15!", long["en"][:1000] + "\n" + long["de"][:1000], long["fr"] * 40, "é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "languages int, text string")
    got = [r.found for r in rows.select("languages", languages.identify(F.col("text"), model).alias("found")).orderBy("languages").collect()]
    assert [(r.lang, r.score, r.languages) for r in got[:3]] == [("und", 0.0, {})] * 3
    assert set(got[3].languages) == {"en", "de"} and 0.3 < got[3].score < 0.7
    assert got[4].lang == "fr" and got[4].score > 0.99
    assert got[5].lang in model.languages


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([("text", None), (None, "en")], "text string, lang string")
    model = languages.learn(rows)
    assert model.languages == () and languages.mixture("text", model) == {}

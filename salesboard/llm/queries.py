"""The operators applied to the whole corpus tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.llm import centroids, languages, licences, near_duplicates, packing, quality, resharding, sentencepieces, toxicity, url_rules
from salesboard.session import checkpoint_root
from salesboard.sources.tables import read_table


def sentencepiece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document encoded to piece ids and decoded again, as counts and digests; a null text counts as empty."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", sentencepieces.encode(F.coalesce("text", F.lit("")), model_path).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(sentencepieces.decode(F.col("ids"), model_path), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, its failed rules, and whether the prose policy keeps it."""
    judged = quality.ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id",
        *(F.col("ledger")[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~quality.passes("length-and-repetition-1")).alias("base_failed"),
        quality.passes("prose-1").alias("kept"),
        F.col("ledger")["failures"].cast("long").alias("failures"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked, with the rule for its place on the web or the unwanted name of its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_rules.judge(pages, [*url_rules.PLACES, *url_rules.UNWANTED_HOSTS])
    by_place = F.col("rule").isin([rule.name for rule in url_rules.PLACES])
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(by_place, F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(~by_place, F.col("rule")).alias("unwanted_host"),
    )


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence names and grants: where names stand, and the labels of both."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    templates = [*licences.NAMES, *licences.GRANTS]
    counts = licences.document_counts(documents, templates)
    found = licences.scan(documents, templates, counts).select("doc_id", "licences.n_words", "licences.found")
    labels = F.array(*(F.lit(template.label) for template in templates))
    joined = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda x: F.get(labels, x["template"])))), ",")
    names = F.filter("found", lambda x: x["template"] < len(licences.NAMES))
    starts = F.transform(names, lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(names).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's main language and its share, learned from the three quarters of the ids that aren't held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.learn(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), languages.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def even_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document moved from its source's shard to one of equal shards by bytes, moving the fewest bytes.

    The affected shards are written to the shared checkpoint folder, and their rows are read from there.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + 8
    old_shard = F.coalesce(F.crc32(F.col("source").cast("binary")) % shards, F.lit(0)).cast("int")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    placed = resharding.reshard(documents, old_shard, size, shards, ["doc_id", "text"])
    folder = f"{checkpoint_root(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    affected = resharding.rewrite(placed, folder)
    rows = spark.read.schema(placed.drop("old_shard").schema).parquet(folder)
    if len(affected) < shards:
        rows = rows.unionByName(placed.where(~F.col("shard").isin(affected)).drop("old_shard"))
    return rows.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        old_shard.alias("old_shard"),
    )


def wording(text: Column) -> Column:
    """A hash of a text's letters and digits; texts that differ in case, punctuation or spacing share it."""
    return F.xxhash64(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences that mix sources and never repeat a wording."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text", wording(F.col("text")).alias("cluster"))
    packed = packing.pack(documents)
    return packed.select("doc_id", "piece", "source", "cluster", F.length("text").alias("n_chars"), "bin", "place", "start")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates, named by its lowest id, and its number of near duplicates."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.classes(documents).select(F.col("key.id").alias("doc_id"), "class_id", "n_links", "n_linked_texts")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones of the four fifths of the ids that aren't held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster, its squared distance to the centroid, and how tight the cluster and the whole table are."""
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    placed, middles = centroids.clusters(read_table(spark, data_dir, "embeddings"), start)
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest() for middle in middles.tolist()]
    about = [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(digests)]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.withColumnRenamed("id", "vec_id").join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

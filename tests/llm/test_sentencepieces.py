import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesboard.llm import queries, sentencepieces

TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "  a   b  ", "▁", "▁x ▁", "x▁y", "a\tb\nc\r\n d",
    "\x00a", "Å ﬁ ½　x y", "漢字 かな 🎉🎉", "<s> </s> <unk> <0x0A>", "word " * 5000, "x" * 3000, "\n \n", "<0x41> [INST]",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_text_equal_the_library(spark, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None, "a"])], "i int, text string")
    ids = rows.withColumn("ids", sentencepieces.encode(F.col("text"), model_path))
    for row in ids.withColumn("back", sentencepieces.decode(F.col("ids"), model_path)).collect():
        if row.text is None:
            assert row.ids is None and row.back is None
        else:
            assert row.ids == model.encode(row.text), repr(row.text[:40])
            assert row.back == model.decode(model.encode(row.text))


def test_table_starts_anew_when_full(model_path, monkeypatch):
    monkeypatch.setattr(sentencepieces, "WORDS_KEPT", 2)
    model = SentencePieceProcessor(model_file=model_path)
    table = sentencepieces.WordTable(model)
    for text in ("one two three four", "five six one", "one"):
        assert np.frombuffer(table.encode([text])[0], np.int32).tolist() == model.encode(text)


def test_documents_round_trip(spark, sf001, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.sentencepiece_round_trip(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()

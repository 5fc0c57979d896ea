import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import bpe, jobs
from tessera.llm.token_counts import count_tokens, read_cache, shared_cache


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("table_words", [0, 5, 1 << 19])
def test_ids_and_texts_are_those_of_the_tokenizer(odd_docs, tokenizer, tokenizer_path, table_words):
    coded = bpe.decode(bpe.encode(odd_docs, tokenizer_path, table_words=table_words), tokenizer_path)
    rows = coded.collect()
    assert Counter((r.doc_id, r.text, r.size) for r in rows) == Counter((r.doc_id, r.text, r.size) for r in odd_docs.collect())
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == expected_ids(tokenizer, r.text), repr(r.text)[:80]
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False) == (r.text or "")


def test_encode_and_decode_nothing(no_docs, tokenizer_path):
    assert bpe.decode(bpe.encode(no_docs, tokenizer_path), tokenizer_path).collect() == []


def test_bytes_that_are_no_text_decode_to_replacement_characters(spark, tokenizer, tokenizer_path):
    ids = [tokenizer.token_to_id("Ġ"), tokenizer.token_to_id("â"), tokenizer.token_to_id("a")]
    rows = spark.createDataFrame([(bytearray(np.array(ids, "<u4").tobytes()),), (None,)], "ids binary")
    assert [r.decoded for r in bpe.decode(rows, tokenizer_path).collect()] == [" �a", None]


def test_counts_and_cache(spark, odd_docs, tokenizer, tokenizer_path, tmp_path):
    cache = str(tmp_path / "counts")
    some = odd_docs.where("doc_id % 2 = 0")
    assert read_cache(spark, cache) is None
    count_tokens(some, tokenizer_path, cache).collect()
    before = read_cache(spark, cache).count()
    assert before == len({r.text or "" for r in some.collect()})
    for _ in range(2):
        for r in count_tokens(odd_docs, tokenizer_path, cache).collect():
            assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(expected_ids(tokenizer, r.text)))
        assert read_cache(spark, cache).count() == len({r.text or "" for r in odd_docs.collect()})


def test_cache_that_cannot_be_read_is_no_empty_cache(odd_docs, tokenizer_path, tmp_path):
    (tmp_path / "part-0.parquet").write_bytes(b"not a table")  # made up for the test
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        count_tokens(odd_docs, tokenizer_path, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_counts_of_other_tokenizers(odd_docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    else:
        count = lambda t, own=Tokenizer.from_file(path): len(own.encode(t, add_special_tokens=False).ids)
    short = odd_docs.where("char_length(text) < 10000")
    for r in count_tokens(short, path).collect():
        assert r.n_tokens == count(r.text)


def test_jobs_over_tables(spark, folders, tokenizer):
    for folder in folders:
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        counts = Counter((r.doc_id, len((r.text or "").encode()), len(expected_ids(tokenizer, r.text))) for r in docs)
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in jobs.token_counts(spark, folder).collect()) == counts
        import hashlib

        sha = lambda data: hashlib.sha256(data).hexdigest()
        want = Counter((r.doc_id, sha(np.array(expected_ids(tokenizer, r.text), "<u4").tobytes()), sha((r.text or "").encode())) for r in docs)
        assert Counter((r.doc_id, r.ids_sha256, r.decoded_sha256) for r in jobs.token_round_trip(spark, folder).collect()) == want


def test_very_long_runs_of_white_space(spark, tokenizer_path):
    texts = [" " * 2_000_000, "a" + "\n" * 1_100_000 + "b", " \t" * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer_path).collect()}
    library = Tokenizer.from_file(tokenizer_path)
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_later_runs_take_counts_from_the_shared_cache(spark, folders):
    first = sorted(jobs.token_counts(spark, folders[0]).collect())
    known = read_cache(spark, shared_cache(spark)).count()
    assert sorted(jobs.token_counts(spark, folders[0]).collect()) == first
    assert read_cache(spark, shared_cache(spark)).count() == known > 0


def test_pipeline_passes_short_batches_to_python(spark, tmp_path, monkeypatch):
    def with_batch(spark, docs, folder):
        return docs.withColumn("rows", F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts)), "long")("text"))

    spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text")).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("batches", with_batch)])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.max("rows"), F.count("*")).first() == (500, 3000)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before

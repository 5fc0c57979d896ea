"""Byte-level BPE over a corpus through a table of its distinct words, and back."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import stored
from tessera.llm.tokenizers import WORD_PATTERN, byte_level, pieces, published, special_strings

#: Words in the broadcast part of the table: some 20 MB with their ids, whatever the corpus.
TABLE_WORDS = 1 << 19


def words(text: Column, special: list[str]) -> Column:
    """The words of a text as byte-level BPE splits it, in order; together they are the text.

    Special strings are words of their own, and what stands between them is split by itself.
    """
    split = lambda part: F.regexp_extract_all(part, F.lit("(?U)" + WORD_PATTERN), F.lit(0))
    text = F.coalesce(text, F.lit(""))
    if not special:
        return split(text)
    any_of = "|".join(r"\Q" + s + r"\E" for s in special)
    between = F.split(text, f"(?={any_of})|(?<={any_of})")
    parts = F.flatten(F.transform(between, lambda p: F.when(p.isin(special), F.array(p)).otherwise(split(p))))
    return F.when(text.rlike(any_of), parts).otherwise(split(text))


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", table_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with ``ids``: the token ids of each whole text as little-endian 32-bit integers.

    Spark splits the texts into words and counts the distinct ones.  The table of distinct
    words is encoded once, and each text takes the ids of its words from it by position.
    Only ``table_words`` words can be in the table, the commonest ones, so that it fits every
    task; words beyond that are rare, and are encoded where they occur, once per batch.

    A null text counts as empty and has no ids.  A column of ``docs`` named ids is replaced.
    """
    data, _ = published(docs.sparkSession, tokenizer_path)
    special = special_strings(data.value)
    distinct = docs.select(F.explode(words(F.col(text), special)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    distinct = stored(distinct, "words")
    common = distinct.where(F.col("n") >= least_count(distinct, table_words))
    encoder = F.arrow_udf(lambda batch: encoded(batch, data.value), "array<int>")
    table = common.select("word", encoder("word").alias("ids")).toArrow().combine_chunks()
    table = docs.sparkSession.sparkContext.broadcast(arrow_bytes(table))

    def join_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_table(table.value)
        for batch in batches:
            yield joined(batch, known, data.value)
            # Python workers outlive their tasks: memory they keep is missing in the stages that follow.
            del batch
            pa.default_memory_pool().release_unused()

    return docs.withColumn("ids", F.arrow_udf(join_ids, "binary")(words(F.col(text), special)))


def decode(encoded_docs: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """``encoded_docs`` with ``decoded``: the text of ``ids``, null where ids are null.

    Each id is joined with its piece of bytes, and the pieces of a document are put together
    in order.  The table of pieces is as large as the vocabulary, whatever the corpus.
    Bytes that are no UTF-8 become U+FFFD.
    """
    data, _ = published(encoded_docs.sparkSession, tokenizer_path)

    def join_pieces(batch: pa.Array) -> pa.Array:
        table, out = piece_table(data.value), []
        for packed in batch:
            if not packed.is_valid:
                out.append(None)
                continue
            found = table.take(pa.array(np.frombuffer(packed.as_buffer(), "<u4")))
            out.append(pc.binary_join(pa.ListArray.from_arrays([0, len(found)], found), b"")[0].as_py().decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return encoded_docs.withColumn("decoded", F.arrow_udf(join_pieces, "string")(F.col(ids)))


def least_count(distinct: DataFrame, most: int) -> int:
    """The smallest count such that at most ``most`` words occur so often."""
    rows = distinct.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    above, least = 0, 1 << 62
    for n, found in rows.toLocalIterator():
        above += found
        if above > most:
            return least
        least = n
    return least


def encoded(batch: pa.Array, data: bytes) -> pa.Array:
    """The ids of each word of an array, each word encoded by itself."""
    kind = pa.list_(pa.int32())
    if not len(batch):
        return pa.array([], kind)  # the tokenizer is large, so it is loaded only for words
    tokenizer = byte_level(data)
    parts = [pa.array([], kind)]
    for at in range(0, len(batch), 1 << 12):
        found = tokenizer.encode_batch_fast(batch.slice(at, 1 << 12).to_pylist(), add_special_tokens=False)
        parts.append(pa.array([e.ids for e in found], kind))
    return pa.concat_arrays(parts)


def arrow_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


@lru_cache(maxsize=1)
def word_table(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words, where the ids of each begin and end, and the ids."""
    table = pa.ipc.open_stream(data).read_all().combine_chunks()
    if not len(table):
        return pa.array([], pa.string()), np.zeros(1, np.int64), np.zeros(0, np.uint32)
    ids = table["ids"].chunk(0)
    return table["word"].chunk(0), ids.offsets.to_numpy().astype(np.int64), ids.values.to_numpy().astype(np.uint32)


@lru_cache(maxsize=1)
def piece_table(data: bytes) -> pa.Array:
    return pa.array(pieces(data), pa.binary())


def joined(batch: pa.ListArray, table: tuple[pa.Array, np.ndarray, np.ndarray], data: bytes) -> pa.Array:
    """The packed ids of each list of words, which are looked up in ``table`` or else encoded."""
    known, starts, ids = table
    out, first, rows = [pa.array([], pa.binary())], 0, batch.offsets.to_numpy()
    while first < len(batch):
        # Some 260,000 words at a time, at least one document.
        last = max(first + 1, int(np.searchsorted(rows, rows[first] + (1 << 18), "right")) - 1)
        found = batch.values.slice(rows[first], rows[last] - rows[first])
        distinct = found.dictionary_encode()
        at = pc.index_in(distinct.dictionary, value_set=known)
        new = encoded(distinct.dictionary.filter(pc.is_null(at)), data)
        all_ids = np.concatenate([ids, new.values.to_numpy().astype(np.uint32)])
        begin = np.concatenate([starts, starts[-1] + new.offsets.to_numpy()[1:]])
        at = at.to_numpy(zero_copy_only=False)
        row = np.where(missing := np.isnan(at), 0, at).astype(np.int64)
        row[missing] = len(known) + np.arange(missing.sum())
        row = row[distinct.indices.to_numpy()]
        length = begin[row + 1] - begin[row]
        ends = np.cumsum(length)
        flat = all_ids[np.repeat(begin[row] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)].astype("<u4")
        bounds = np.concatenate([[0], ends])[rows[first:last + 1] - rows[first]]
        buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(flat)]
        out.append(pa.Array.from_buffers(pa.binary(), last - first, buffers))
        first = last
    return pa.concat_arrays(out)

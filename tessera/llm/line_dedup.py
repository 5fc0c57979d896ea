"""Drop lines that many documents share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bloom import build_filters, filter_size, maybe_in
from tessera.llm.frames import LOWER, SPACES, UPPER, WORD, stored


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1, keep_first: bool = False,
                        text: str = "text", key: str = "doc_id", long_words: int | None = None) -> DataFrame:
    """``docs`` without the lines found in ``min_docs`` documents or more, and with two counts.

    ``n_lines`` counts the lines before and ``n_dropped`` those that went.  Lines are what
    newlines separate; a null or empty text is one empty line.  Lines whose key has under
    ``min_length`` characters always stay.  With ``keep_first``, a repeated line stays where
    it occurs first, in the document with the smallest key.  Lines of more than ``long_words`` words, if
    given, go from the second document on: such passages are copied, where short lines may recur by chance.

    Two Bloom filters over the lines' hashes tell which lines occur at all and which may occur
    twice.  Only the latter are shuffled, as digests, to count their documents exactly.  Of the
    texts, only those that lose a line are shuffled, and a few that a third filter takes for such.

    Rows that share a key count as one document, and so do rows without a key.  A repeated
    row loses the same lines as its copy.  Columns of ``docs`` named n_lines or n_dropped are
    replaced.  An empty table gives an empty table.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    # The text itself ends here: rows of lines carry its hash.
    found = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("body"), F.transform(lines, line_key).alias("lines"))
    found = found.select("doc", "body", F.posexplode("lines").alias("at", "line")).where(F.char_length("line") >= max(1, min_length))

    total = docs.agg(F.sum(F.size(lines))).first()[0] or 0
    once, twice = build_filters(found.select(F.xxhash64("line").alias("hash")), filter_size(total))
    seen = docs.sparkSession.sparkContext.broadcast(twice if min_docs > 1 else once)
    enough = F.lit(min_docs)
    if long_words is not None:
        enough = F.when(F.regexp_count("line", F.lit(WORD)) > long_words, min(2, min_docs)).otherwise(min_docs)
    suspected = F.arrow_udf(lambda h: pa.array(maybe_in(h.to_numpy(), seen.value)), "boolean")
    suspects = found.where(suspected(F.xxhash64("line"))).select(
        "doc", "body", "at", F.unhex(F.sha2("line", 256)).alias("line"), enough.alias("enough"))
    suspects = stored(suspects, "suspected-lines")

    repeated = suspects.groupBy("line").agg(
        F.count_distinct(F.struct("doc")).alias("docs"), F.min(F.struct("doc", "body", "at")).alias("first"),
        F.first("enough").alias("enough"))
    dropped = suspects.drop("enough").join(repeated.where(F.col("docs") >= F.col("enough")), "line")
    if keep_first:
        dropped = dropped.where(~F.struct("doc", "body", "at").eqNullSafe(F.col("first")))
    dropped = dropped.groupBy(F.col("doc").alias("__doc"), F.col("body").alias("__body")).agg(F.collect_set("at").alias("__dropped"))
    dropped = stored(dropped, "dropped-lines")

    # Only texts that may lose a line are shuffled; a filter over those that do tells which.
    losing, _ = build_filters(dropped.select(F.xxhash64("__doc", "__body").alias("hash")), filter_size(dropped.count()))
    losing = docs.sparkSession.sparkContext.broadcast(losing)
    loses = F.arrow_udf(lambda h: pa.array(maybe_in(h.to_numpy(), losing.value)), "boolean")(F.xxhash64(F.col(key), F.xxhash64(text)))
    whole = docs.where(~loses).withColumns({
        "n_lines": F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(1)).cast("long"), "n_dropped": F.lit(0).cast("long")})

    # These texts travel to the join as lines, so that they are split once.
    split = docs.where(loses).withColumns({"__text": F.xxhash64(text), text: F.split(text, "\n", -1)})
    joined = split.join(dropped, F.col(key).eqNullSafe(F.col("__doc")) & (F.col("__text") == F.col("__body")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size(text) - 1), F.col("__dropped"))
    kept = F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(F.transform(places, lambda i: F.get(text, i)))
    cut = joined.withColumns({
        "n_lines": F.coalesce(F.size(text), F.lit(1)).cast("long"),
        "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
        text: F.array_join(kept, "\n"),
    })
    return whole.unionByName(cut.drop("__doc", "__body", "__text", "__dropped"))

"""Documents whose sets of word n-grams are alike by Jaccard similarity, joined exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bloom import build_filters, filter_size, maybe_in
from tessera.llm.frames import components, stored
from tessera.llm.shingles import shingled

#: N-grams are counted in 2 ** COUNTERS counters by their first bits.
COUNTERS = 20
#: Classes of n-grams whose counts are compared before two sets are; counts stop at MOST to fit a byte.
#: Counts that stop there differ by less than the sets do, so no pair of alike sets is lost.
CLASSES, MOST = 64, 127


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct runs of ``width`` words, or all words as one run if it
    has fewer; A-Z count as lower case.  Two documents link when their sets share at least
    ``percent`` hundredths of their union.  ``component_id`` is the smallest key that links lead
    to.  No link between different sets is lost.

    How it works: documents with the same set become one.  N-grams are ordered rarest first, by
    counts kept in a fixed number of counters.  Sets that are alike share one of the first few
    n-grams of that order, so candidates come from a join on these, under the length and the
    positional filter; the suffix filter compares counts of n-grams by class; and the sets of
    each pair that is left are intersected once.

    To keep groups of thousands of near copies from becoming all their pairs, each n-gram first
    names one of its documents, the one where it stands foremost, and each document is compared with
    the one that most of its n-grams name.  A second join looks for all links between the components
    found so far.

    Null, empty and blank texts have no n-grams and link with nothing.  Repeated rows are linked.
    Rows without a key are linked but never give a component its id; if no row of a component
    has a key, its id is null.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    order = spark.sparkContext.broadcast(shingle_counts(texts, width))
    schema = "doc long, n long, members long, prefix array<long>, classes array<tinyint>"
    found = stored(texts.mapInArrow(lambda b: profiles(b, width, percent, order.value), schema), "shingle-profiles")

    sets = stored(found.where("n > 0").dropDuplicates(["members"]).select("members", "n", "classes", "prefix"), "distinct-sets")
    rows = sets.select("members", "n", F.posexplode("prefix").alias("at", "shingle"))
    foremost = rows.groupBy("shingle").agg(F.count("*").alias("sets"), F.min(F.struct("at", "n", "members")).alias("hub"))
    shared = stored(rows.join(foremost.where("sets > 1").drop("sets"), "shingle"), "shared-shingles")

    near = alike("n", "at", "hub.n", "hub.at", percent) & (F.col("members") != F.col("hub.members"))
    hubs = shared.where(near).groupBy(F.col("members").alias("a"), F.col("hub.members").alias("b")).count()
    pairs = hubs.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = verified(pairs, sets, texts, width, percent)
    groups = components(links)
    more = verified(between(shared.drop("hub"), groups, percent), sets, texts, width, percent)
    groups = stored(components(links.unionByName(more)), "components")

    found = found.select("doc", "n", "members").join(groups.withColumnRenamed("id", "members"), "members", "left")
    found = found.withColumn("component", F.coalesce("component", "members"))
    smallest = found.where("n > 0").groupBy("component").agg(F.min("doc").alias("least"))
    return found.join(smallest, "component", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc")).alias("component_id"))


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often n-grams occur, summed over those that share their first bits."""
    block = 1 << 12

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS, np.uint32)
        for batch in batches:
            for _, found, _ in shingled(batch["text"], width):
                total += np.bincount(found >> np.uint64(64 - COUNTERS), minlength=1 << COUNTERS).astype(np.uint32)
        parts = [part.tobytes() for part in total.reshape(-1, block)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array(parts, pa.binary())], ["block", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = np.zeros(block, np.uint64)
        for counts in part["counts"]:
            total += np.frombuffer(counts.as_py(), np.uint32)
        total = np.minimum(total, (1 << 32) - 1).astype(np.uint32)
        return pa.table({"block": part["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block long, counts binary"
    sums = texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).toArrow()
    out = np.zeros(1 << COUNTERS, np.uint32).reshape(-1, block)
    for at, counts in zip(sums["block"].to_pylist(), sums["counts"].to_pylist(), strict=True):
        out[at] = np.frombuffer(counts, np.uint32)
    return out.reshape(-1)


def set_key(members: np.ndarray) -> int:
    """One number for a sorted set of n-grams."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(members.tobytes())).astype(np.int64))


def profiles(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each text: the size and key of its set, its rarest n-grams in order, and its counts by class."""
    for batch in batches:
        for first, found, bounds in shingled(batch["text"], width):
            n, key, prefix, classes = [], [], [], []
            for a, b in zip(bounds, bounds[1:], strict=False):
                own = np.unique(found[a:b])
                size = len(own)
                need = -(-percent * size // 100)  # an alike set shares so many at least
                rare = own[np.argsort(counts[own >> np.uint64(64 - COUNTERS)], kind="stable")[:size - need + 1]]
                n.append(size)
                key.append(set_key(own) if size else None)
                prefix.append(rare.view(np.int64) if size else [])
                classes.append(np.minimum(np.bincount(own & np.uint64(CLASSES - 1), minlength=CLASSES), MOST))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].slice(first, len(n)), pa.array(n, pa.int64()), pa.array(key, pa.int64()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(classes, pa.list_(pa.int8()))],
                ["doc", "n", "members", "prefix", "classes"])


def alike(n: str, at: str, m: str, there: str, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` n-grams can be alike if their first common one stands at these places.

    What stands from there on bounds what they share.
    """
    rest = F.least(F.col(n) - F.col(at), F.col(m) - F.col(there))
    return (100 + percent) * rest >= percent * (F.col(n) + F.col(m))


def between(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of sets whose components differ.

    The larger set of a pair looks for smaller ones by shingle and class of size: its place
    bounds their sizes from above, and the smaller one's place is bounded by its own size.
    Shingles and classes where all belong to one component are left out before the join.
    """
    rows = shared.join(groups.withColumnRenamed("id", "members"), "members", "left")
    rows = rows.withColumn("component", F.coalesce("component", "members"))
    # A class is as wide as the sizes of alike sets can differ, so that a set looks in two or three.
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(max(1.03, 100 / percent))))
    t, u = F.lit(percent / 100), F.lit(1 + percent / 100)
    highest = F.least(F.col("n"), F.ceil((u * (F.col("n") - F.col("at")) - t * F.col("n")) / t))
    lowest = F.floor(t * F.col("n"))
    large = rows.where(highest >= F.greatest(lowest, F.lit(1))).withColumn(
        "size", F.explode(F.sequence(size_class(F.greatest(lowest, F.lit(1))), size_class(highest))))
    small = rows.where(alike("n", "at", "n", "at", percent)).withColumn("size", size_class(F.col("n")))
    mixed = large.unionByName(small).groupBy("shingle", "size").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle", "size")
    large, small = (x.join(mixed, ["shingle", "size"], "left_semi") for x in (large, small))
    small = small.select("shingle", "size", *(F.col(c).alias(f"{c}_b") for c in ("members", "n", "at", "component")))
    pairs = large.join(small, ["shingle", "size"]).where(
        (F.col("component") != F.col("component_b")) & (F.col("n") >= F.col("n_b")) & alike("n", "at", "n_b", "at_b", percent))
    return pairs.select(F.col("members").alias("a"), F.col("members_b").alias("b"))


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of set keys whose sets are alike, each compared once."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    classes = sets.select("members", "n", "classes")
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("members").alias(side), F.col("n").alias(f"n_{side}"), F.col("classes").alias(f"classes_{side}")), side)
    apart = F.aggregate(F.zip_with("classes_a", "classes_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    both = F.col("n_a") + F.col("n_b")
    pairs = stored(pairs.where((100 + percent) * (both - apart) >= 2 * percent * both).select("a", "b", both.alias("both")), "candidates")

    sides = pairs.select(F.explode(F.array("a", "b")).alias("members")).distinct()
    needed, _ = build_filters(sides, filter_size(sides.count()))
    needed = texts.sparkSession.sparkContext.broadcast(needed)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, bounds in shingled(batch["text"], width):
                own = [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:], strict=False) if b > a]
                keys = np.array([set_key(s) for s in own], np.int64)
                held = np.flatnonzero(maybe_in(keys, needed.value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[held]), pa.array([own[i].view(np.int64) for i in held], pa.list_(pa.int64()))], ["members", "shingles"])

    members = texts.select("text").mapInArrow(whole, "members long, shingles array<long>").join(sides, "members", "left_semi")
    # Both joins take the sets from one shuffle, dealt by set.
    members = members.groupBy("members").agg(F.first("shingles").alias("shingles"))
    for side in "ab":
        pairs = pairs.join(members.select(F.col("members").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return stored(pairs.where((100 + percent) * common >= percent * F.col("both")).select("a", "b"), "similar")

"""The vectors with the highest inner products, found exactly with a KD-tree for each shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stored
from tessera.llm.vectors import matrix, usable

SHARD, BLOCK, LEAF = 8192, 2048, 256
#: The largest double that a long can hold.
LONG = float(2 ** 63 - 1024)


def search(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, the key and ``score`` of the ``k`` best vectors of every query.

    Queries are the rows where ``queries`` holds; all rows but those with the query's own key are
    candidates.  Components x count as floor(scale * x), and the score is the inner product of
    these whole numbers.  Ties go to the smaller key.

    Rows are dealt by a hash of their keys into shards of about 8,192, and queries into blocks
    of about 2,048; each pair of a shard and a block is a task of bounded size.  First every query searches one
    shard.  The score of its kth best there goes with it to all other shards, where it rules out
    subtrees from the beginning.

    Null, empty and non-finite vectors and rows without a key take no part.  Shorter vectors count as
    filled up with zeros.  Repeated rows are candidates each, but ask once; where their vectors differ, the
    smallest asks.  Components and scores beyond the range of a long count as its ends.  An empty table gives an empty table.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // SHARD) or 1, -(-asking // BLOCK) or 1
    hashed = F.xxhash64("id")
    rows = rows.withColumns({"shard": F.pmod(hashed, F.lit(shards)), "block": F.pmod(F.shiftright(hashed, 20), F.lit(blocks))})
    held = rows.select("id", "vector", "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    asks = rows.where("asks").groupBy("id", "shard", "block").agg(F.min("vector").alias("vector")).select(
        "id", "vector", "shard", "block", F.lit(None).cast("long").alias("floor"))

    def best(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        return search_shard(mine, theirs, k, scale)

    def run(some: DataFrame) -> DataFrame:
        some = some.toDF(*some.columns)  # columns of its own, though both sides come from one table
        return held.groupBy("shard", "block").cogroup(some.groupBy("shard", "block")).applyInArrow(
            best, "query_id long, id long, score long")

    home = stored(run(asks), "first-shard")
    floors = home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor"))
    floors = floors.select(F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("floor")).alias("floor"))
    others = asks.drop("floor").join(floors, "id", "left").withColumn("home", F.col("shard")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).where("shard <> home").drop("home")
    found = home.unionByName(run(others)) if shards > 1 else home
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Rows of ``points`` in the leaves of a KD-tree, split at the median of the widest axis."""
    open_, out = [np.arange(len(points))], []
    while open_:
        rows = open_.pop()
        spread = np.ptp(points[rows], axis=0) if len(rows) > size else np.zeros(1)
        if spread.max() == 0:
            out += [rows[i:i + size] for i in range(0, len(rows), size)]
            continue
        axis, half = int(spread.argmax()), len(rows) // 2
        order = np.argpartition(points[rows, axis], half)
        open_ += [rows[order[:half]], rows[order[half:]]]
    return out


def products(asked: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as longs, exact wherever a long can hold them."""
    near = np.clip(asked @ points.T, -LONG, LONG)
    if np.abs(asked).max(initial=0) * np.abs(points).max(initial=0) * asked.shape[1] < 2 ** 53:
        return near.astype(np.int64)
    # Doubles may have rounded.  Longs wrap around, which leaves every sum right that fits a long.
    return np.where(np.abs(near) < LONG, asked.astype(np.int64) @ points.astype(np.int64).T, near.astype(np.int64))


def highest(score: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of every row, ties to the smaller place."""
    at = np.argpartition(score, score.shape[1] - k, axis=1)[:, -k:]
    least = np.take_along_axis(score, at, axis=1).min(axis=1)
    tied = np.flatnonzero((score >= least[:, None]).sum(axis=1) > k)
    at[tied] = np.lexsort((place[tied], ~score[tied]), axis=1)[:, :k]
    return at


def search_shard(mine: pa.Table, theirs: pa.Table, k: int, scale: int) -> pa.Table:
    """The best ``k`` vectors of a shard for each query of a block that reach its floor.

    Every query takes the leaves in the order of the highest score that their bounding boxes
    allow, and stops at the first that is under its kth best so far.  Queries that are at the same leaf
    share one matrix product.
    """
    if not len(mine) or not len(theirs):
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
    mine = mine.sort_by("id")
    points = np.clip(np.floor(scale * matrix(mine["vector"])), -LONG, LONG)
    asked = np.clip(np.floor(scale * matrix(theirs["vector"], points.shape[1])), -LONG, LONG)
    points = np.pad(points, ((0, 0), (0, asked.shape[1] - points.shape[1])))
    ids, own = mine["id"].to_numpy(), theirs["id"].to_numpy()
    tree = leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in tree]) for f in (np.min, np.max))
    bound = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    bound += 1e-12 * (np.abs(asked) @ np.maximum(np.abs(low), np.abs(high)).T)  # what rounding may take away
    order = np.argsort(-bound, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    floor = theirs["floor"].fill_null(none + 1).to_numpy()
    best, place = np.full((len(asked), k), none), np.full((len(asked), k), -1)
    for turn in range(len(tree)):
        leaf = order[:, turn]
        reach = np.clip(bound[np.arange(len(asked)), leaf], -LONG, LONG)
        active = np.flatnonzero(reach >= np.maximum(floor, best.min(axis=1)))
        if not len(active):
            break
        for at in np.unique(leaf[active]):
            who, rows = active[leaf[active] == at], tree[at]
            score = products(asked[who], points[rows])
            score[(ids[rows] == own[who, None]) | (score < floor[who, None])] = none
            scores = np.concatenate([best[who], score], axis=1)
            places = np.concatenate([place[who], np.broadcast_to(rows, score.shape)], axis=1)
            top = highest(scores, places, k)
            best[who], place[who] = np.take_along_axis(scores, top, axis=1), np.take_along_axis(places, top, axis=1)
    query, at = np.nonzero(best > none)
    return pa.table({"query_id": own[query], "id": ids[place[query, at]], "score": best[query, at]})

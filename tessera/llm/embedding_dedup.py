"""Near-duplicate embeddings through inverted lists and product quantisation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import components, stored
from tessera.llm.vectors import matrix, usable

PARTS, CODES, BLOCK = 8, 256, 4096


@dataclass
class Codebook:
    """Centres of the coarse lists, and of each part of what is left of a vector in its list."""

    lists: np.ndarray  # lists x width
    codes: np.ndarray  # PARTS x CODES x width / PARTS


def centres(points: np.ndarray, n: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres of ``n`` clusters of some points, by k-means; fewer if there are fewer points."""
    found = points[rng.permutation(len(points))[:n]].copy()
    for _ in range(rounds):
        near = nearest(points, found)
        count = np.bincount(near, minlength=len(found))
        total = np.zeros_like(found)
        np.add.at(total, near, points)
        found[count > 0] = total[count > 0] / count[count > 0, None]
    return found


def nearest(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.argmax(points @ found.T - (found * found).sum(axis=1) / 2, axis=1)


def train(sample: np.ndarray, lists: int, seed: int = 5) -> Codebook:
    rng = np.random.default_rng(seed)
    width = -(-sample.shape[1] // PARTS) * PARTS
    sample = np.pad(sample, ((0, 0), (0, width - sample.shape[1])))
    coarse = centres(sample, lists, rng)
    left = (sample - coarse[nearest(sample, coarse)]).reshape(len(sample), PARTS, -1)
    codes = np.zeros((PARTS, CODES, width // PARTS))
    for part in range(PARTS):
        own = centres(left[:, part], CODES, rng)
        codes[part, :len(own)] = own
    return Codebook(coarse, codes)


def link_vectors(vectors: DataFrame, least: float = 0.9, probes: int = 8, sample: int = 8192,
                 key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link when their cosine is ``least`` or more, in double precision.  ``n_links`` counts
    the others that a vector links with, ``component_id`` is the smallest key that links lead to,
    and ``kept`` holds for one vector of each component.

    Vectors are filed in inverted lists around coarse centres.  What is left of each after its
    centre is stored as one code for each eighth of its components, with the length of what the codes miss.
    A vector looks for others in the lists of the ``probes`` centres nearest to it: sums of looked-up
    products estimate the cosines, which are higher by that length at most.  Where they can reach
    ``least``, the exact cosine decides, so that no link within these lists is lost.  The centres
    are fitted to ``sample`` vectors at most, drawn by a hash of their keys; all vectors are filed and compared.

    Lists are cut into blocks of 4,096, and tasks compare one block with another.  They return counts
    and one link for each vector to the smallest one of its group there, never all pairs.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing.  Rows without a
    key link with nothing either.  Repeated rows are vectors of their own; rows that share a key come
    back with that key's summed links.  An empty table gives an empty table.
    """
    fine = F.coalesce(usable(F.col(vector)) & F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col(key).isNotNull()
    rows = vectors.where(fine).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    drawn = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"])
    if not len(drawn):
        return vectors.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    n = rows.count()
    lists = int(min(len(drawn) / 4 + 1, 2 * n ** 0.5))
    book = vectors.sparkSession.sparkContext.broadcast(train(unit(drawn), lists))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = padded(unit(matrix(batch["vector"])), book.value)
            near = np.argsort(-(points @ book.value.lists.T - (book.value.lists ** 2).sum(axis=1) / 2), axis=1)[:, :probes]
            left = (points - book.value.lists[near[:, 0]]).reshape(len(points), PARTS, -1)
            codes = np.stack([nearest(left[:, p], book.value.codes[p]) for p in range(PARTS)], axis=1).astype(np.uint8)
            missed = sum(((left[:, p] - book.value.codes[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(PARTS))
            missed += np.maximum(0, 1 - (points ** 2).sum(axis=1))  # components beyond the width of the centres
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(np.sqrt(missed)),
                 pa.array(list(near), pa.list_(pa.int64()))],
                ["id", "vector", "code", "missed", "near"])

    filed = stored(rows.mapInArrow(file, f"id long, vector {rows.schema['vector'].dataType.simpleString()}, code binary, missed double, near array<long>"), "filed-vectors")
    filed = filed.withColumn("list", F.col("near")[0])
    sizes = filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col("blocks"))
    held = filed.join(sizes, "list").withColumn("block", block(1)).select("id", "vector", "code", "missed", "near", "list", "block")
    # Who looks into a list is cut into blocks as well, each of which meets all blocks of the list.
    asking = filed.select("id", "vector", F.col("list").alias("home"), F.explode("near").alias("list"))
    wide = asking.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    asking = asking.join(wide, "list").withColumn("side", block(2)).drop("blocks").join(sizes, "list")
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    held = held.join(wide, "list").withColumn("side", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")

    def compare(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        return compare_blocks(mine, theirs, book.value, least)

    by = ["list", "block", "side"]
    asking = asking.toDF(*asking.columns)  # columns of its own, though both sides come from one table
    found = stored(held.groupBy(*by).cogroup(asking.groupBy(*by)).applyInArrow(compare, "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    out = vectors.select(F.col(key).alias("id")).join(links, "id", "left").join(groups, "id", "left")
    out = out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return out.withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))


def unit(points: np.ndarray) -> np.ndarray:
    """Vectors of length 1; the largest component goes first so that squares neither overflow nor vanish."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def padded(points: np.ndarray, book: Codebook) -> np.ndarray:
    return np.pad(points, ((0, 0), (0, max(0, book.lists.shape[1] - points.shape[1]))))[:, :book.lists.shape[1]]


def compare_blocks(mine: pa.Table, theirs: pa.Table, book: Codebook, least: float) -> pa.Table:
    """For each vector with links between two blocks: how many, and the smallest key linked to it here.

    Two vectors that look into each other's lists meet twice; they link where the one with the smaller key asks.
    """
    none = pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "root")})
    if not len(mine) or not len(theirs):
        return none
    ids, own = mine["id"].to_numpy(), theirs["id"].to_numpy()
    width = max(len(mine["vector"][0]), len(theirs["vector"][0]))
    points, asked = unit(matrix(mine["vector"], width)), unit(matrix(theirs["vector"], width))
    points, asked = (np.pad(p, ((0, 0), (0, max(points.shape[1], asked.shape[1]) - p.shape[1]))) for p in (points, asked))
    near_lists, home = mine["near"].combine_chunks().flatten().to_numpy().reshape(len(mine), -1), theirs["home"].to_numpy()
    reach = least - mine["missed"].to_numpy() - 1e-9
    codes = np.frombuffer(b"".join(mine["code"].to_pylist()), np.uint8).reshape(-1, PARTS)
    parts = padded(asked, book).reshape(len(asked), PARTS, -1)
    centre = padded(asked, book) @ book.lists[mine["list"][0].as_py()]
    a, b = [], []
    for first in range(0, len(asked), 256):
        some = slice(first, first + 256)
        tables = np.einsum("qpw,pcw->pqc", parts[some], book.codes, optimize=True)
        estimate = np.repeat(centre[some, None], len(points), axis=1)
        for part in range(PARTS):
            estimate += tables[part][:, codes[:, part]]
        q, p = np.nonzero(estimate >= reach)
        for k in range(0, len(q), 1 << 16):
            x, y = q[k:k + (1 << 16)] + first, p[k:k + (1 << 16)]
            near = (np.einsum("ij,ij->i", asked[x], points[y]) >= least) & (own[x] != ids[y])
            x, y = x[near], y[near]
            once = (own[x] < ids[y]) | (near_lists[y] != home[x, None]).all(axis=1)
            a.append(x[once])
            b.append(y[once])
    a, b = np.concatenate([*a, np.zeros(0, int)]), np.concatenate([*b, np.zeros(0, int)])
    if not len(a):
        return none
    count, there_count = np.bincount(a, minlength=len(own)), np.bincount(b, minlength=len(ids))
    # Smallest key of each group in this pair of blocks: keys travel along links until nothing changes.
    root, there = own.copy(), ids.copy()
    while True:
        before = root.copy(), there.copy()
        np.minimum.at(there, b, root[a])
        np.minimum.at(root, a, there[b])
        if (before[0] == root).all() and (before[1] == there).all():
            break
    linked = there_count > 0
    return pa.table({"id": np.concatenate([own[count > 0], ids[linked]]),
                     "links": np.concatenate([count[count > 0], there_count[linked]]),
                     "root": np.concatenate([root[count > 0], there[linked]])})

"""Mix sources of documents to target weights by systematic sampling."""

from __future__ import annotations

from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import WORD

ROWS_A_RANGE = 50_000


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
            most: float = 2.0) -> dict[str | None, float]:
    """The size that each source gets in the mix.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``share`` times the size of all.  No source gets over ``most`` times its own size;
    what it leaves goes to the others by weight, until nobody is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    A document's size is its number of words.  Within a source, documents stand in order
    of size and each adds target / source size, the copies expected of it, to a running
    sum.  A document is taken once for each whole number that the sum, begun at one random
    offset per source, crosses there.  Because neighbours in that order are alike in size,
    the words taken come near the target for small sources as well.

    The running sum is made of ranges: sources are cut by size class and hash into ranges
    of about 50,000 rows, their counts are summed first, and each range numbers its own
    rows, so that a source with most of the rows is spread over many tasks.  One row per
    source reaches the driver.

    Null and blank texts have size 0 and follow the same rule; a null source is a source.
    Repeated rows are documents of their own; rows that agree in size, key and source are
    interchangeable.  Columns of ``docs`` named like those added are replaced.  An empty
    table gives an empty table.  Reruns with the same ``seed`` agree.
    """
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    sized = docs.drop("size", "source_size", "target", "copies", "__range", "__rate", "__before").withColumn("size", size)
    ranges = max(1, docs.count() // ROWS_A_RANGE)
    # Classes of sizes within an eighth of a power of two, then slices by hash.
    sized = sized.withColumn(
        "__range",
        F.floor(8 * F.log2(F.col("size") + 1)) * ranges + F.pmod(F.xxhash64(F.col(key)), F.lit(ranges)),
    )
    counts = sized.groupBy(F.col(source).alias("__source"), "__range").agg(
        F.count("*").alias("__rows"), F.sum("size").alias("__words"))
    totals = {r["__source"]: r["n"] for r in counts.groupBy("__source").agg(F.sum("__words").alias("n")).collect()}
    if not totals:
        return sized.select("*", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                            F.lit(0).cast("long").alias("copies")).drop("__range")
    goal = targets(totals, weights, share, most)
    # An Arrow table becomes a frame without starting Python workers, which would stay and take memory.
    rates = docs.sparkSession.createDataFrame(pa.table({
        "__of": pa.array(totals, pa.string()), "source_size": pa.array(totals.values(), pa.int64()),
        "target": pa.array([goal[s] for s in totals], pa.float64()),
        "__rate": pa.array([goal[s] / n if n else 0.0 for s, n in totals.items()], pa.float64())}))
    before = Window.partitionBy("__source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__source", F.col("__range").alias("__at"),
                           F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    starts = starts.join(rates, F.col("__source").eqNullSafe(F.col("__of"))).drop("__of")
    row = F.row_number().over(Window.partitionBy(source, "__range").orderBy("size", key))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("__before") + F.col("__row")
    joined = sized.withColumn("__row", row).join(
        starts, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__range") == F.col("__at")))
    copies = F.floor(offset + F.col("__rate") * place) - F.floor(offset + F.col("__rate") * (place - 1))
    return joined.withColumn("copies", copies).drop("__source", "__at", "__range", "__rate", "__before", "__row")


def draw_mixture(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns and rows of ``docs``, each row as often as it is taken."""
    taken = mix_sources(docs, **options)
    return taken.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)

"""A document catalogue stored in parts that are replaced one by one.

Documents whose ids begin alike form a part.  A change batch reads and writes only the parts
that its ids belong to: it stores them under a new version and then lists them in a log.  Readers take
each part's newest listed version, so a run that ends before the log is written changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.changes import apply_changes
from tessera.schema import FILE_DOC_DDL, INFO_SCALARS
from tessera.sinks import write_table

LOG = "part string, version int"


def part_of(key: Column, n: int) -> Column:
    """The first ``n`` characters of an id."""
    return F.substring(key, 1, n)


def _write(docs: DataFrame, root: str, version: int, n: int) -> None:
    keyed = docs.withColumn("part", part_of(F.col("id"), n))
    write_table(keyed.hint("rebalance", "part"), f"{root}/documents/version={version}", partition_by=["part"])


def _list(parts: DataFrame, root: str, version: int) -> None:
    parts.select("part", F.lit(version).alias("version")).write.mode("append").parquet(f"{root}/log")


def create_store(docs: DataFrame, root: str, n: int = 2) -> str:
    """Store documents (id, info) in the new folder ``root``, in parts by the first ``n`` characters of their ids."""
    _write(docs, root, 0, n)
    _list(docs.select(part_of(F.col("id"), n).alias("part")).distinct(), root, 0)
    return root


def read_store(spark: SparkSession, root: str, parts: list[str] | None = None) -> DataFrame:
    """The stored documents (id, info), or those of some parts; files of other parts are not read."""
    newest = spark.read.schema(LOG).parquet(f"{root}/log").groupBy("part").agg(F.max("version").alias("version"))
    if parts is not None:
        newest = newest.where(F.col("part").isin(parts))
    by_version: dict[int, list[str]] = {}
    for row in newest.collect():  # one row a part
        by_version.setdefault(row["version"], []).append(row["part"])
    chosen = F.lit(False)
    for version, names in by_version.items():
        chosen = chosen | ((F.col("version") == version) & F.coalesce("part", F.lit("")).isin(names))
    stored = spark.read.schema(f"{FILE_DOC_DDL}, version int, part string").parquet(f"{root}/documents")
    return stored.where(chosen).select("id", "info")


def differs(a: Column, b: Column) -> Column:
    """Whether two documents differ in any value; a NULL struct equals one that holds only NULLs."""
    pairs = [(a[c], b[c]) for c in INFO_SCALARS] + [(a["temporal"][c], b["temporal"][c]) for c in ("start_time", "end_time")]
    names = ("names", "units", "standard_name", "var_id", "agg_string")
    pairs.append(tuple(F.transform(d["phenomena"], lambda p: F.struct(*[p[c].alias(c) for c in names])) for d in (a, b)))
    found = F.lit(False)
    for x, y in pairs:
        found = found | ~x.eqNullSafe(y)
    return found


def part_changes(before: DataFrame, after: DataFrame, changes: DataFrame, n: int) -> DataFrame:
    """Per part that an id of ``changes`` belongs to: documents before and after, and how many differ."""
    ids = changes.select("id").distinct()
    old = before.join(ids, "id", "left_semi").select("id", F.struct("info").alias("old"))
    new = after.join(ids, "id", "left_semi").select("id", F.struct("info").alias("new"))
    both = ids.join(old, "id", "left").join(new, "id", "left").groupBy(part_of(F.col("id"), n).alias("part")).agg(
        F.count_if(F.col("old").isNull() & F.col("new").isNotNull()).alias("n_inserted"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNull()).alias("n_deleted"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & differs(F.col("old.info"), F.col("new.info"))).alias("n_changed"))
    held = before.groupBy(part_of(F.col("id"), n).alias("part")).agg(F.count(F.lit(1)).alias("__n"))
    n_before = F.coalesce("__n", F.lit(0))
    return both.join(held, "part", "left").select(
        "part", n_before.alias("n_before"), (n_before + F.col("n_inserted") - F.col("n_deleted")).alias("n_after"),
        "n_inserted", "n_deleted", "n_changed", (F.col("n_inserted") + F.col("n_deleted") + F.col("n_changed") > 0).alias("replaced"))


def update_store(spark: SparkSession, root: str, changes: DataFrame, n: int = 2) -> DataFrame:
    """Apply a change batch to a store of parts of ``n`` characters; returns ``part_changes``.

    Only parts with changed documents are replaced.
    """
    touched = [r["part"] for r in changes.select(part_of(F.col("id"), n).alias("part")).distinct().collect()]
    before = read_store(spark, root, touched)
    version = spark.read.schema(LOG).parquet(f"{root}/log").agg(F.max("version")).first()[0] + 1
    report = f"{root}/reports/version={version}"
    write_table(part_changes(before, apply_changes(before, changes), changes, n), report)
    result = spark.read.parquet(report)
    replaced = [r["part"] for r in result.where("replaced").select("part").collect()]
    if replaced:
        kept = part_of(F.col("id"), n).isin(replaced)
        _write(apply_changes(before.where(kept), changes.where(kept)), root, version, n)
        _list(result.where("replaced"), root, version)
    return result

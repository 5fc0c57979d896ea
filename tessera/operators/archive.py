"""What the archive's sources say about each file: listings, checksum manifests, tape inventory and catalogue.

Every job here turns the rows of all sources into rows of one shape and aggregates them once by
path.  So each source is shuffled once, rows of one path are combined before the shuffle, and no
join has to keep paths that only one source knows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.paths import base_name, doc_path, file_format, parent_text, path_id
from tessera.operators.hierarchy import assign_spot
from tessera.session import bounded_broadcast

TAPE_STAGES = ["T", "D", "R"]


def union_all(parts: list[DataFrame]) -> DataFrame:
    """The rows of all frames; a column that a frame lacks is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def reconcile(listing: DataFrame, manifest: DataFrame, tape: DataFrame, files: DataFrame) -> DataFrame:
    """(path, listed, in_manifest, in_inventory, catalogued, n_sizes) for every path that any source holds.

    The catalogue holds a path if a document has its id, SHA-1 of the path, even without contents;
    a document adds a path of its own only if its id is that of its directory and name.  Tape rows
    count if their stage is T, D or R.  ``n_sizes`` is how many different sizes are stated.
    """
    yes, size = F.lit(True), F.col("size")
    known = tape.where(F.col("path").isNotNull() & F.col("stage").isin(TAPE_STAGES))
    own_path = F.when(path_id(doc_path()) == F.col("id"), doc_path())
    rows = union_all([
        listing.select(path_id("path").alias("id"), "path", yes.alias("listed")),
        manifest.select(path_id("path").alias("id"), "path", yes.alias("in_manifest"), size),
        known.select(path_id("path").alias("id"), "path", yes.alias("in_inventory"), size),
        files.select("id", own_path.alias("path"), yes.alias("catalogued"), F.col("info.size").alias("size")),
    ])
    found = ["listed", "in_manifest", "in_inventory", "catalogued"]
    merged = rows.groupBy("id").agg(
        F.max("path").alias("path"), *[F.count(c).alias(c) for c in found], F.size(F.collect_set("size")).cast("bigint").alias("n_sizes"))
    return merged.where(F.col("path").isNotNull()).select("path", *[(F.col(c) > 0).alias(c) for c in found], "n_sizes")


def file_catalogue(listing: DataFrame, manifest: DataFrame, tape: DataFrame, spot_map: DataFrame) -> DataFrame:
    """A document (id, name, directory, size, md5, ...) for every listed path that has a directory.

    Checksum and size come from the manifest entry of the spot that owns the path; without one, the
    checksum is '' and the size the largest in the tape inventory.  Files are on tape only if the
    inventory has them there and not on disk.
    """
    stage = F.col("stage")
    rows = union_all([
        listing.where(F.col("path").contains("/")).select("path", F.lit(True).alias("listed")),
        manifest.select("path", F.struct("spot", "md5", "size").alias("entry")),
        tape.where(F.col("path").isNotNull()).select(
            "path", F.col("size").alias("tape_size"), (stage == "T").alias("taped"), stage.isin("D", "R").alias("kept")),
    ])
    merged = rows.groupBy("path").agg(
        F.count("listed").alias("listed"), F.collect_set("entry").alias("entries"), F.max("tape_size").alias("tape_size"),
        F.coalesce(F.max("taped") & ~F.coalesce(F.max("kept"), F.lit(False)), F.lit(False)).alias("only_taped"))
    owned = assign_spot(merged.where("listed > 0"), spot_map)
    entry = F.get(F.filter("entries", lambda e: e["spot"] == F.col("spot")), 0)
    name = base_name("path")
    return owned.select(
        path_id("path").alias("id"), name.alias("name"), name.alias("name_auto"), parent_text("path").alias("directory"),
        F.coalesce(entry["size"], F.col("tape_size")).alias("size"), F.coalesce(entry["md5"], F.lit("")).alias("md5"),
        F.when(F.col("only_taped"), "on_tape").otherwise("on_disk").alias("location"), F.lit("file").alias("type"),
        file_format("path").alias("format"), F.col("spot").alias("spot_name"))


def catalogue_changes(target: DataFrame, files: DataFrame, tape: DataFrame) -> DataFrame:
    """The smallest batch of changes (id, op, fields) that brings the file catalogue in line with ``target``.

    ``target`` has the columns of ``file_catalogue``.  A new id is indexed whole.  A known one is updated in
    the fields that differ, where NULL and '' in the target mean unknown.  A document that neither the
    target nor the tape inventory knows is deleted.  All three meet in one aggregation by id.
    """
    fields = [c for c in target.columns if c != "id"]
    wanted = target.select("id", F.struct(*fields).alias("wanted"))
    stored = files.select("id", F.struct(*[F.col(f"info.{c}").alias(c) for c in fields]).alias("stored"))
    taped = tape.where(F.col("path").isNotNull()).select(path_id("path").alias("id"), F.lit(True).alias("taped"))
    merged = union_all([wanted, stored, taped]).groupBy("id").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("wanted", "stored", "taped")])

    def differing(field: str) -> Column:
        new, old = F.col(f"wanted.{field}"), F.col(f"stored.{field}")
        return F.when(new.isNotNull() & (new.cast("string") != "") & ~new.eqNullSafe(old), new)

    new = F.col("wanted").isNotNull() & F.col("stored").isNull()
    changed = F.coalesce(*[differing(c).cast("string") for c in fields]).isNotNull()
    op = F.when(new, "index").when(F.col("wanted").isNotNull() & changed, "update").when(
        F.col("wanted").isNull() & F.col("stored").isNotNull() & F.col("taped").isNull(), "delete")
    values = [F.when(F.col("op") == "index", F.col(f"wanted.{c}")).when(F.col("op") == "update", differing(c)).alias(c) for c in fields]
    return merged.withColumn("op", op).where(F.col("op").isNotNull()).select("id", "op", *values)


def fixity_changes(entries: DataFrame, logs: DataFrame) -> DataFrame:
    """(spot, path, status, old_md5, new_md5) of files that differ between two manifests of a spot.

    ``entries`` are those of the two logs, ``logs`` names them as (spot, old, new).  A file is
    'added' or 'removed' if one log lacks it, 'rewritten' if its checksum changed with a later
    modification time, and 'suspect' if it changed without one.  Checksums are compared in any
    case; a changed algorithm says nothing about the file.
    """
    is_new = F.col("log_name") == F.col("new")
    entry = F.struct("algorithm", "md5", "mtime")
    both = entries.join(bounded_broadcast(logs), "spot").groupBy("spot", "path").agg(
        F.max(F.when(is_new, entry)).alias("new"), F.max(F.when(~is_new, entry)).alias("old"))
    later = F.coalesce(F.col("new.mtime") > F.col("old.mtime"), F.lit(False))
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(later, "rewritten").otherwise("suspect")
    changed = (F.lower("old.md5") != F.lower("new.md5")) & (F.lower("old.algorithm") == F.lower("new.algorithm"))
    rows = both.where(F.col("old").isNull() | F.col("new").isNull() | changed)
    return rows.select("spot", "path", status.alias("status"), F.col("old.md5").alias("old_md5"), F.col("new.md5").alias("new_md5"))

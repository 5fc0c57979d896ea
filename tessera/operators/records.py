"""Dataset and collection records on the directory catalogue.

A record (title, URL, type) belongs to a directory and, by nearest ancestor, to
everything below it.  Lookups explode the ancestors of the distinct directories
and equi-join them to the record table (see ``hierarchy.deepest_owner``); tagging
a subtree is an anchored prefix test per row, so no job here needs a non-equi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.paths import is_under, path_id, strip_trailing_slashes
from tessera.operators.changes import merge_by_id
from tessera.operators.hierarchy import deepest_owner
from tessera.session import bounded_broadcast

RECORD_OUTPUT = ["id", "path", "archive_path", "title", "url", "record_type"]


def normalise_records(records: DataFrame) -> DataFrame:
    """Record paths without trailing slashes; of rows sharing a path, the greatest title wins."""
    rows = records.select(strip_trailing_slashes("path").alias("path"), "title", "url", "record_type")
    return rows.groupBy("path").agg(F.max(F.struct("title", "url", "record_type")).alias("r")).select(
        "path", "r.title", "r.url", "r.record_type"
    )


def nearest_records(paths: DataFrame, records: DataFrame, path_col: str = "path") -> DataFrame:
    """(path, title, url, record_type) from each distinct path's nearest recorded ancestor-or-self.

    Paths whose nearest record has a NULL or empty title give no row; the type is
    lower-cased.
    """
    owners = normalise_records(records).withColumnRenamed("path", "__rpath")
    found = deepest_owner(paths.select(F.col(path_col).alias("path")), "path", owners, "__rpath", include_self=True)
    valid = found.where(F.col("title").isNotNull() & (F.col("title") != ""))
    return valid.select("path", "title", "url", F.lower("record_type").alias("record_type"))


def lookup_records(dirs: DataFrame, records: DataFrame) -> DataFrame:
    return nearest_records(dirs.select("path").distinct(), records)


def upsert_record_fields(dirs: DataFrame, tags: DataFrame, key_col: str = "path") -> DataFrame:
    """Set title, url, record_type on the rows with id SHA-1(key); insert absent ids.

    ``tags`` holds (key, title, url, record_type), one row per key.  Inserted rows
    carry id, path (the key) and the three fields; other columns are NULL.  A
    small tag set is broadcast, so the catalogue is not shuffled for it.
    """
    keyed = tags.select(
        path_id(key_col).alias("id"), F.col(key_col).alias("__path"),
        F.col("title").alias("__t"), F.col("url").alias("__u"), F.col("record_type").alias("__r"),
        F.lit(True).alias("__hit"),
    )
    joined = merge_by_id(dirs, keyed)
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    cols = []
    for c in dirs.columns:
        if c == "id":
            cols.append(F.col("id"))
        elif c == "path":
            cols.append(F.coalesce(F.col("path"), F.col("__path")).alias("path"))
        elif c in ("title", "url", "record_type"):
            src = {"title": "__t", "url": "__u", "record_type": "__r"}[c]
            cols.append(F.when(hit, F.col(src)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def retitle_record(dirs: DataFrame, url: str, title: str) -> DataFrame:
    """Every row carrying ``url`` gets ``title``."""
    return dirs.withColumn("title", F.when(F.col("url") == F.lit(url), F.lit(title)).otherwise(F.col("title")))


def clear_record(dirs: DataFrame, url: str) -> DataFrame:
    """Rows carrying ``url`` lose title, url and record_type; rows stay."""
    hit = F.coalesce(F.col("url") == F.lit(url), F.lit(False))
    out = dirs
    for c in ("title", "record_type", "url"):
        out = out.withColumn(c, F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c)))
    return out


def delete_by_record(dirs: DataFrame, url: str) -> DataFrame:
    """Rows without ``url``; rows with NULL url stay."""
    return dirs.where(~F.coalesce(F.col("url") == F.lit(url), F.lit(False)))


def dirs_by_record(dirs: DataFrame, url: str) -> DataFrame:
    return dirs.where(F.col("url") == F.lit(url)).select("id", "archive_path")


def dirs_in_subtree(dirs: DataFrame, root: str, field: str = "archive_path") -> DataFrame:
    """Rows whose ``field`` (archive_path or path) is at or under ``root``."""
    if field not in ("archive_path", "path"):
        raise ValueError("field must be 'archive_path' or 'path'")
    r = root.rstrip("/")
    return dirs.where(F.coalesce(is_under(F.col(field), F.lit(r)), F.lit(False))).select("id", "path", "archive_path")


def vacated_dirs(dirs: DataFrame, url: str, new_path: str) -> DataFrame:
    """Distinct archive paths carrying ``url`` minus those at or under the new path."""
    p = new_path.rstrip("/")
    tagged = dirs.where(F.col("url") == F.lit(url)).select("archive_path").where(F.col("archive_path").isNotNull())
    inside = dirs.where(is_under(F.col("archive_path"), F.lit(p))).select("archive_path")
    return tagged.subtract(inside)


def tag_collection(dirs: DataFrame, records: DataFrame, paths: DataFrame, path_col: str = "path") -> DataFrame:
    """Look up and store record fields for the given directory paths only."""
    wanted = paths.select(strip_trailing_slashes(path_col).alias("path")).distinct()
    tags = nearest_records(wanted, records)
    return upsert_record_fields(dirs, tags)


def proper_ancestors(path: str) -> list[str]:
    """Proper ancestors of a path, without '/'."""
    parts = path.rstrip("/").split("/")
    return [a for a in ("/".join(parts[:i]) for i in range(1, len(parts))) if a not in ("", "/")]


def backfill_ancestors(dirs: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Store record fields on every proper ancestor of ``path`` (except '/')."""
    spark = dirs.sparkSession
    targets = spark.createDataFrame([(a,) for a in proper_ancestors(path)], "path string")
    return tag_collection(dirs, records, targets)


def _tag_subtree(dirs: DataFrame, field: str, root: str, url: str, title: str, record_type: str) -> DataFrame:
    inside = F.coalesce(is_under(F.col(field), F.lit(root)), F.lit(False))
    out = dirs
    for c, v in (("url", url), ("title", title), ("record_type", record_type)):
        out = out.withColumn(c, F.when(inside, F.lit(v)).otherwise(F.col(c)))
    return out


def tag_dataset(dirs: DataFrame, records: DataFrame, url: str, path: str, title: str,
                record_type: str = "dataset") -> DataFrame:
    """Tag the subtree matched on ``path`` with a record, then backfill its ancestors."""
    p = path.rstrip("/")
    tagged = _tag_subtree(dirs, "path", p, url, title, record_type)
    return backfill_ancestors(tagged, records, p)


def move_record(dirs: DataFrame, records: DataFrame, url: str, new_path: str, title: str,
                record_type: str = "dataset") -> DataFrame:
    """Move a record to ``new_path`` in one plan.

    Rows carrying the URL are cleared; rows whose archive_path is at or under the
    new path get the record; vacated rows are re-tagged under their own ids from
    their nearest record (looked up by archive_path); ancestors of the new path are
    backfilled.  ``records`` must already reflect the move.
    """
    p = new_path.rstrip("/")
    carries = F.coalesce(F.col("url") == F.lit(url), F.lit(False))
    inside = F.coalesce(is_under(F.col("archive_path"), F.lit(p)), F.lit(False))
    marked = dirs.withColumn("__vacated", carries & ~inside)
    cleared = clear_record(marked, url)
    tagged = _tag_subtree(cleared, "archive_path", p, url, title, record_type)
    vacated = tagged.where("__vacated").select("id", "archive_path")
    found = nearest_records(vacated.select(F.col("archive_path").alias("path")), records)
    retag = vacated.join(found.withColumnRenamed("path", "archive_path"), "archive_path").select(
        "id", F.col("title").alias("__t"), F.col("url").alias("__u"), F.col("record_type").alias("__r")
    )
    joined = tagged.join(bounded_broadcast(retag), "id", "left")
    hit = F.col("__t").isNotNull()
    retagged = joined.select(
        *[
            F.when(hit, F.col({"title": "__t", "url": "__u", "record_type": "__r"}[c])).otherwise(F.col(c)).alias(c)
            if c in ("title", "url", "record_type") else F.col(c)
            for c in dirs.columns
        ]
    )
    return backfill_ancestors(retagged, records, p)


def readme_contents(events: DataFrame) -> DataFrame:
    """(path, content) per deposited 00README: the message of its latest event by (log_name, line_no)."""
    readmes = events.where(
        (F.col("action") == "DEPOSIT") & (F.substring_index("path", "/", -1) == "00README")
    )
    return readmes.groupBy("path").agg(
        F.max_by(F.col("message"), F.struct("log_name", "line_no")).alias("content")
    )


def attach_readmes(dirs: DataFrame, contents: DataFrame) -> DataFrame:
    """Store README text on the directory that holds each README; insert absent directories."""
    per_dir = contents.select(
        path_id(F.regexp_extract("path", r"^(?s)(.*)/", 1)).alias("id"), F.col("content").alias("__readme"),
        F.struct("path").alias("__src"),
    ).groupBy("id").agg(F.max_by("__readme", "__src").alias("__readme"))
    joined = merge_by_id(dirs, per_dir)
    cols = [
        F.coalesce(F.col("__readme"), F.col("readme")).alias("readme") if c == "readme" else F.col(c)
        for c in dirs.columns
    ]
    return joined.select(*cols)


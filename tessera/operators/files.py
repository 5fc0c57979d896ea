"""Work on live files: content checksums and a breadth-first walk of directory trees.

Both run in Python inside tasks (``mapInPandas``), because reading bytes and
listing directories are not expressible as Spark expressions.  Spark spreads
the paths over tasks; the walk goes one directory level per job so a wide tree
is listed by many tasks at once rather than by one task per root.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_SCHEMA = "path string, md5 string, error string"
ENTRY_SCHEMA = "root string, path string, is_dir boolean, size bigint, real string, error string"

# Bytes read per call while hashing, so large files never sit in memory whole.
CHUNK = 1 << 20


def _hasher(chunk: int):
    """The per-batch hashing function; self-contained so tasks need no package import."""

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        import pandas as pd

        def md5_of_file(path):
            if path is None:
                return "", "no path"
            digest = hashlib.md5()
            try:
                with open(path, "rb") as fh:
                    while True:
                        block = fh.read(chunk)
                        if not block:
                            break
                        digest.update(block)
            except FileNotFoundError:
                return "", "absent"
            except OSError as exc:
                return "", type(exc).__name__
            return digest.hexdigest(), None

        for batch in batches:
            results = [md5_of_file(p) for p in batch["path"]]
            yield pd.DataFrame({
                "path": batch["path"],
                "md5": [r[0] for r in results],
                "error": [r[1] for r in results],
            })

    return hash_batches


# Files hashed per task.  Hashing cost follows bytes on disk, not the size of
# the path strings that adaptive execution would size partitions by, so the
# worklist is spread round-robin into tasks of this many files.
FILES_PER_TASK = 2000


def compute_checksums(paths: DataFrame, path_col: str = "path", files_per_task: int = FILES_PER_TASK) -> DataFrame:
    """(path, md5, error) for each distinct path; md5 '' when the file is absent or unreadable."""
    distinct = paths.select(F.col(path_col).alias("path")).distinct()
    tasks = max(1, -(-distinct.count() // files_per_task))
    return distinct.repartition(tasks).mapInPandas(_hasher(CHUNK), HASH_SCHEMA)


def _lister(most_rows: int):
    """The per-batch directory listing function; self-contained so tasks need no package import."""

    def list_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os

        import pandas as pd

        def entries(root, directory, real):
            try:
                real = real or os.path.realpath(directory)
                with os.scandir(directory) as it:
                    for entry in it:
                        try:
                            is_dir = entry.is_dir(follow_symlinks=True)
                            size = None if is_dir else entry.stat(follow_symlinks=True).st_size
                            # Only a link leads away from its directory; resolving a path looks at each of its parts.
                            target = (os.path.realpath(entry.path) if entry.is_symlink() else os.path.join(real, entry.name)) if is_dir else None
                        except OSError as failure:
                            yield root, entry.path, False, None, None, failure.strerror
                            continue
                        yield root, entry.path, is_dir, size, target, None
            except OSError as failure:
                yield root, directory, False, None, None, failure.strerror

        def frame(rows):
            return pd.DataFrame(rows, columns=["root", "path", "is_dir", "size", "real", "error"])

        for batch in batches:
            rows = []
            for directory in zip(batch["root"], batch["path"], batch["real"]):
                for row in entries(*directory):
                    rows.append(row)
                    if len(rows) == most_rows:
                        yield frame(rows)
                        rows = []
            yield frame(rows)

    return list_batches


# Directories listed per task in one level of the walk, while that gives at most so many tasks a core:
# starting a task takes as long as listing a thousand directories.
DIRS_PER_TASK = 200
TASKS_PER_CORE = 4
# Entries that a task holds at once, however large its directories are.
ENTRIES_AT_ONCE = 10_000


def scan_file_tree(roots: DataFrame, root_col: str = "root", dirs_per_task: int = DIRS_PER_TASK) -> DataFrame:
    """(root, path, size, error) of every file below each root, at any depth, following links.

    A directory or entry that can't be read comes back with the reason in ``error``
    and no size; on files that were read, ``error`` is NULL.

    One job per directory level: the frontier of directories is spread
    round-robin into tasks of ``dirs_per_task`` directories, or more if there
    would be many tasks for each core, and listed in parallel, and the
    subdirectories found become the next frontier.  A
    directory whose real path was already listed for the same root is not
    entered again, so link cycles end; one reached by several paths at once is
    entered by the smallest.  Each level is checkpointed to keep plans short,
    and the visited set is the union of those checkpoints, never rewritten.
    """
    frontier = roots.select(F.col(root_col).alias("root")).distinct().select(
        "root", F.col("root").alias("path"), F.col("root").alias("real")
    )
    seen = frontier.select("root", "real").checkpoint(eager=True)
    # The tasks resolve the roots; below them, the real path is known from the listing.
    frontier = frontier.select("root", "path", F.lit("").alias("real")).checkpoint(eager=True)
    most_tasks = TASKS_PER_CORE * roots.sparkSession.sparkContext.defaultParallelism
    found = None
    while n_dirs := frontier.count():
        tasks = min(-(-n_dirs // dirs_per_task), most_tasks)
        listed = frontier.repartition(tasks).mapInPandas(_lister(ENTRIES_AT_ONCE), ENTRY_SCHEMA).checkpoint(eager=True)
        files = listed.where(~F.col("is_dir")).select("root", "path", "size", "error")
        found = files if found is None else found.unionByName(files)
        dirs = listed.where(F.col("is_dir")).select("root", "path", "real")
        # One path per real directory: the smallest, so reruns list the same paths.
        fresh = dirs.join(seen, ["root", "real"], "left_anti").groupBy("root", "real").agg(F.min("path").alias("path"))
        fresh = fresh.checkpoint(eager=True)
        # Each level's directories are already checkpointed; the union only reads them.
        seen = seen.unionByName(fresh.select("root", "real"))
        frontier = fresh.select("root", "path", "real")
    if found is None:
        return roots.sparkSession.createDataFrame([], "root string, path string, size bigint, error string")
    return found

"""Parsers for the archive's text side inputs.

Every reader takes a DataFrame of raw lines (as ``spark.read.text`` plus file name
and line number give them, or a table holding such lines) and returns the parsed
rows.  Lines that do not parse go to a separate rejects frame so that nothing is
dropped silently.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.paths import clean_line
from tessera.functions.times import instant
from tessera.session import bounded_broadcast

# The spot map's test spot, never a real storage unit.
EXCLUDED_SPOTS = ["spot-2502-backup-test"]

# A deposit log line: date and time, path, action, size, message.  The path is
# the shortest text that lets the rest match, so paths and messages keep colons.
DEPOSIT_LINE = r"^(?s)(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}):(.+?):([A-Z_]+):(\d+):(.*)$"
# The same line up to its size.
DEPOSIT_FIELDS = r"^(?s)(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:.+?:[A-Z_]+:\d+):"

DEPOSIT_ACTIONS = ["DEPOSIT", "REMOVE", "MKDIR", "RMDIR", "SYMLINK"]


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def read_text_lines(spark: SparkSession, path: str | list[str], *more: Column) -> DataFrame:
    """Raw lines of text files as (log_name, line_no, line) and ``more`` columns of the file's metadata.

    ``line_no`` increases with the line order of each file (it is not dense):
    the byte offset where the line's split starts plus the row's position in
    its task, taken directly after the scan.  A split of ``n`` bytes holds at
    most ``n`` lines, so no line number reaches the next split's offset; a
    full-size split always starts its own task, and only a file's last split
    can share a task with other files' lines, which only raises its numbers.
    """
    raw = spark.read.text(path)
    row_in_task = F.monotonically_increasing_id() - F.spark_partition_id().cast("bigint") * F.lit(1 << 33)
    return raw.select(
        F.col("_metadata.file_name").alias("log_name"),
        (F.col("_metadata.file_block_start") + row_in_task).alias("line_no"),
        F.col("value").alias("line"), *more,
    )


def read_spot_map(lines: DataFrame, separator: str = r"\s+") -> Parsed:
    """Spot map lines (line_no, line) -> one (spot, root, line_no) per spot.

    Lines are trimmed; blank lines are skipped; the rest must split at white space into
    exactly spot and root, or at the first ``=`` if that is the ``separator``.  The excluded
    test spot is dropped and the latest line of a repeated spot wins.
    """
    trimmed = lines.select(
        F.col("line_no").cast("int").alias("line_no"),
        F.col("line"),
        F.regexp_replace(F.col("line"), r"^\s+|\s+$", "").alias("text"),
    ).where(F.col("text") != "")
    fields = trimmed.withColumn("fields", F.split("text", separator, 2 if separator == "=" else -1))
    good = F.size("fields") == 2
    parsed = (
        fields.where(good)
        .select("line_no", F.get("fields", 0).alias("spot"), F.get("fields", 1).alias("root"))
        .where(~F.col("spot").isin(EXCLUDED_SPOTS))
    )
    latest = parsed.groupBy("spot").agg(
        F.max_by(F.struct("root", "line_no"), "line_no").alias("w")
    ).select("spot", "w.root", "w.line_no")
    rejects = fields.where(~good).select("line_no", "line", F.lit("expected spot and root").alias("reason"))
    return Parsed(latest, rejects)


PUSHED_NAMES = 1000


def read_manifest_files(spark: SparkSession, folder: str, newest: int = 1) -> DataFrame:
    """Manifest lines (spot, log_name, line_no, line) from ``<folder>/<spot>/checkm.<date>``.

    Files are listed first, and only the ``newest`` by name of each spot are opened.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "checkm.*").load(f"{folder}/*").select("path")
    spot, name = F.element_at(F.split("path", "/"), -2), F.element_at(F.split("path", "/"), -1)
    chosen = newest_logs(listed.select(spot.alias("spot"), name.alias("log_name")), newest)
    paths = [f"{folder}/{r['spot']}/{r['log_name']}" for r in chosen.collect()]
    lines = read_text_lines(spark, paths, F.element_at(F.split("_metadata.file_path", "/"), -2).alias("spot"))
    return lines.select("spot", "log_name", "line_no", "line")


def newest_logs(lines: DataFrame, n: int = 1) -> DataFrame:
    """(spot, log_name): per spot, the ``n`` logs whose names are greatest in binary order."""
    names = lines.select("spot", "log_name").groupBy("spot").agg(F.sort_array(F.collect_set("log_name"), asc=False).alias("names"))
    return names.select("spot", F.explode(F.slice("names", 1, n)).alias("log_name"))


def lines_of_logs(lines: DataFrame, logs: DataFrame) -> DataFrame:
    """The lines of some logs (spot, log_name)."""
    # A few logs a spot: broadcast behind a bounded count, so a spot
    # holding most of the lines is never gathered into one join task.
    # Names are dates that spots share: a short list of them is pushed to the scan.
    names = [r["log_name"] for r in logs.select("log_name").distinct().limit(PUSHED_NAMES + 1).collect()]
    if len(names) <= PUSHED_NAMES:
        lines = lines.where(F.col("log_name").isin(names))
    return lines.join(bounded_broadcast(logs), ["spot", "log_name"], "left_semi")


def parse_manifests(lines: DataFrame, spot_map: DataFrame) -> Parsed:
    """Checksum manifest lines (spot, log_name, line_no, line) -> one entry per log and path.

    '#' lines are comments; other lines are trimmed and must hold five '|'-separated fields
    relpath, algorithm, md5, size, mtime.  The path is the spot's root plus relpath; spots
    missing from the map give no rows.  Within a log the latest line of a repeated path wins.
    """
    body = lines.where(~F.col("line").startswith("#"))
    trimmed = F.regexp_replace("line", r"^\s+|\s+$", "")
    fields = body.withColumn("fields", F.split(trimmed, r"\|"))
    good = F.col("line").contains("|") & (F.size("fields") == 5)
    rejects = fields.where(~good).select(
        "spot", "log_name", "line_no", "line",
        F.when(F.col("line").contains("|"), F.lit("expected five fields"))
        .otherwise(F.lit("no field separator")).alias("reason"),
    )
    size_text = F.get("fields", 3)
    entries = fields.where(good).select(
        "spot", "log_name", "line_no",
        F.get("fields", 0).alias("relpath"),
        F.get("fields", 1).alias("algorithm"),
        F.get("fields", 2).alias("md5"),
        F.when(size_text.rlike(r"^[+-]?[0-9]+$"), size_text.try_cast("bigint")).alias("size"),
        instant(F.get("fields", 4)).alias("mtime"),
    )
    roots = spot_map.select("spot", "root")
    located = entries.join(bounded_broadcast(roots), "spot").withColumn(
        "path", F.concat(F.col("root"), F.lit("/"), F.col("relpath"))
    )
    latest = located.groupBy("spot", "log_name", "path").agg(
        F.max_by(F.struct("algorithm", "md5", "size", "mtime"), "line_no").alias("w")
    ).select("spot", "log_name", "path", "w.algorithm", "w.md5", "w.size", "w.mtime")
    return Parsed(latest, rejects)


def read_manifests(lines: DataFrame, spot_map: DataFrame) -> Parsed:
    """Each spot's newest checksum manifest, parsed as ``parse_manifests`` does."""
    return parse_manifests(lines_of_logs(lines, newest_logs(lines)), spot_map)


def read_deposit_logs(lines: DataFrame) -> Parsed:
    """Deposit log lines (log_name, line_no, line) -> events.

    An event line is ``YYYY-MM-DD HH:MM:SS:path:ACTION:size:message`` after trailing
    white space is removed.  Invalid dates and every other line are rejects.
    Repeated lines stay repeated and no action is filtered out.
    """
    # One match finds where the fields end; they are then cut out, as a match costs far more than a cut.
    text = F.regexp_replace("line", r"\s+$", "")
    staged = lines.select("log_name", "line_no", "line", F.regexp_extract("line", DEPOSIT_FIELDS, 1).alias("fields"))
    action_size = F.substring_index("fields", ":", -2)
    path_length = F.length("fields") - F.length(action_size) - 21
    matched = staged.select(
        "log_name", "line_no", "line",
        (F.col("fields") != "").alias("ok"),
        F.try_to_timestamp(F.substring("line", 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        F.substring("fields", F.lit(21), path_length).alias("path"),
        F.substring_index(action_size, ":", 1).alias("action"),
        F.substring_index("fields", ":", -1).try_cast("bigint").alias("size"),
        F.regexp_extract(text, DEPOSIT_LINE, 5).alias("message"),
    )
    # Without a match there is no size either.
    good = F.col("ts").isNotNull() & F.col("size").isNotNull()
    events = matched.where(good).select("log_name", "line_no", "ts", "path", "action", "size", "message")
    rejects = matched.where(~good).select(
        "log_name", "line_no", "line",
        F.when(F.col("ok"), F.lit("invalid date or size")).otherwise(F.lit("not an event line")).alias("reason"),
    )
    return Parsed(events, rejects)


def read_path_lists(lines: DataFrame) -> DataFrame:
    """Per-spot listing lines (spot, line_no, line) -> (spot, line_no, path).

    Trailing spaces, tabs, CR and LF are removed and empty lines skipped; nothing
    else is normalised and duplicates stay.
    """
    return lines.select("spot", "line_no", clean_line("line").alias("path")).where(F.col("path") != "")


def read_path_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Listing files ``<spot>.txt`` -> (spot, line_no, path); spot is the file name before '.txt'."""
    raw = read_text_lines(spark, path).select(
        F.regexp_replace("log_name", r"\.txt$", "").alias("spot"), "line_no", "line"
    )
    return read_path_lists(raw)

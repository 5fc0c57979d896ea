"""Session helpers: building a session, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Dimension tables (spot maps, rules, links) stay far below this many rows; a
# broadcast is only planned when a cheap bounded count proves it.
BROADCAST_ROW_LIMIT = 200_000
# Rows can be wide: documents and README texts count by their length as well.
BROADCAST_BYTE_LIMIT = 64 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A session with the settings the library relies on (UTC, adaptive execution)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is only read.  When it is
    unset, a local session (as in tests) gets a fresh local folder, and any other
    raises: its executors would not find each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def short_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Pass at most ``rows`` rows at once to Python while this lasts, then as many as before.

    Tasks hold a batch several times over, in the JVM and in Python; 10,000 whole texts, Spark's default, take a
    good part of an executor's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if 0 < int(before) <= rows:
        yield
        return
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for job outputs."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tessera-out/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on executors can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def read_or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: str) -> DataFrame:
    """What ``read`` returns, or no rows when its path does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes: the lengths of its texts and nested values, and 8 for any other column."""
    size = F.lit(0).cast("long")
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(value), F.lit(0))
        else:
            size += 8
    return size


def provably_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, most_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` holds at most ``limit`` rows and ``most_bytes`` bytes, reading at most ``limit + 1`` rows.

    The count runs every time: a table read from a path can grow between two
    jobs of one session (a stream appending batches), so an earlier answer is
    never reused.
    """
    rows, size = df.select(row_bytes(df).alias("size")).limit(limit + 1).agg(F.count("*"), F.sum("size")).first()
    return rows <= limit and (size or 0) <= most_bytes


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it provably holds few enough rows and bytes.

    Beyond the bounds the frame is returned unchanged, so the join falls back to
    a shuffle join and adaptive execution decides at run time.
    """
    return F.broadcast(df) if provably_small(df, limit) else df


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))

"""Judge URLs by rules on hosts and paths, looked up in a sorted array of digests."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import LOWER, UPPER


class Rule(NamedTuple):
    """What to do with pages of a host and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str


class RuleFiles(NamedTuple):
    """Names of the published files, and the lengths that paths of rules have."""

    keys: str
    bounds: str
    text: str
    path_lengths: tuple[int, ...]


def publish_rules(spark: SparkSession, rules: Iterable[Rule]) -> RuleFiles:
    """Write rules as files that tasks map into memory, and hand them to all executors.

    The files hold the sorted 64-bit xxhash keys of host and path, and in the same order the
    whole strings.  A list of rules takes some 60 bytes each on the machine that plans the job
    and on every executor, where all its tasks share one copy.  Of rules for the same host and
    path, the last holds.
    """
    last = {(r.host.lower(), r.path): r.verdict for r in rules}
    digests = np.array([xxhash.xxh64_intdigest(f"{host}{path}") for host, path in last], np.uint64)
    order = np.argsort(digests, kind="stable")
    texts = [f"{host}\n{path}\n{verdict}".encode() for (host, path), verdict in last.items()]
    texts = [texts[i] for i in order]
    names = [f"url-rules-{uuid.uuid4().hex}-{part}.npy" for part in ("keys", "bounds", "text")]
    folder = tempfile.mkdtemp(prefix="url-rules-")
    parts = digests[order], np.cumsum([0, *map(len, texts)]), np.frombuffer(b"".join(texts) or b"\n", np.uint8)
    for name, part in zip(names, parts, strict=True):
        np.save(os.path.join(folder, name), part)
        spark.sparkContext.addFile(os.path.join(folder, name))
    return RuleFiles(*names, tuple(sorted({len(path) for _, path in last})))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    The host follows the first ``://`` up to a slash, question mark, number sign or the end, in
    lower case; the path is what follows up to a question mark, number sign or the end.  A null
    URL or one without ``://`` has neither.  The longest rule wins that fits; where none does,
    ``rule`` is null and the verdict is ``otherwise``.

    Columns of ``pages`` with the added names are replaced.  An empty table gives an empty table.
    """
    files = publish_rules(pages.sparkSession, rules)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    judged = pages.withColumn("__host", F.translate(F.regexp_extract(address, parts, 1), UPPER, LOWER))
    judged = judged.withColumn("__path", F.regexp_extract(address, parts, 2))
    found = F.arrow_udf(lambda host, path: matches(host, path, files), "struct<rule string, verdict string>")
    judged = judged.withColumn("__found", found("__host", "__path")).drop("host", "path", "rule", "verdict")
    return judged.select(
        *(c for c in judged.columns if not c.startswith("__")), F.col("__host").alias("host"), F.col("__path").alias("path"),
        F.col("__found.rule").alias("rule"), F.coalesce("__found.verdict", F.lit(otherwise)).alias("verdict"))


def matches(hosts: pa.Array, paths: pa.Array, files: RuleFiles) -> pa.Array:
    """The longest rule for each host and path, or nulls.

    Every suffix of a host at a dot goes with every beginning of the path that is as long as
    some rule's.  All are looked up at once, and the strings of those found are compared.
    """
    keys, bounds, text = (np.load(SparkFiles.get(name), mmap_mode="r") for name in files[:3])
    row, tried = [], []
    for i, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), strict=True)):
        suffix = host
        while suffix:
            for length in files.path_lengths:
                if length <= len(path):
                    row.append(i)
                    tried.append((suffix, path[:length]))
            suffix = suffix.partition(".")[2]
    digests = np.array([xxhash.xxh64_intdigest(h + p) for h, p in tried], np.uint64)
    first, last = np.searchsorted(keys, digests, "left"), np.searchsorted(keys, digests, "right")
    best: list[dict | None] = [None] * len(hosts)
    for k in np.flatnonzero(first < last):
        for at in range(first[k], last[k]):
            host, path, verdict = text[bounds[at]:bounds[at + 1]].tobytes().decode().split("\n")
            held = best[row[k]]
            if (host, path) == tried[k] and (held is None or len(host + path) > len(held["rule"])):
                best[row[k]] = {"rule": host + path, "verdict": verdict}
    best = [b or {"rule": None, "verdict": None} for b in best]
    return pa.array(best, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

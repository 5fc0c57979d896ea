"""The catalogue stored in parts: reports, replaced files, and the same result as applying the batch to the whole."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.changes import apply_changes
from tessera.plans import changes as jobs
from tessera.sinks import parts

from compare import norm
from table_folders import data_dir


def documents(df):
    return {r["id"]: norm(r["info"]) for r in df.collect()}


def empty(value):
    """A struct of NULLs counts as NULL."""
    if isinstance(value, tuple):
        value = tuple(empty(v) for v in value)
        return None if all(v is None for v in value) else value
    return value


@pytest.mark.parametrize(("folder", "n"), [("sf0.01", 2), ("odd", 1)])
def test_batch_applied_part_by_part(spark, folder, n, tmp_path):
    path, root = data_dir(folder), str(tmp_path / "store")
    files, changes = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("file_docs", "doc_changes"))
    got = {tuple(r) for r in jobs.update_stored_catalogue(spark, path, n, root).collect()}
    before, after = documents(files), documents(apply_changes(files, changes))
    assert documents(parts.read_store(spark, root)) == after

    want = set()
    for part in {r["id"][:n] for r in changes.collect()}:
        old, new = ({k for k in docs if k[:n] == part} for docs in (before, after))
        changed = sum(empty(before[k]) != empty(after[k]) for k in old & new)
        counts = (len(new - old), len(old - new), changed)
        want.add((part, len(old), len(new), *counts, any(counts)))
    assert got == want


def test_only_touched_parts_are_read_and_replaced(spark, tmp_path):
    path, root = data_dir("sf0.01"), str(tmp_path / "store")
    files = spark.read.parquet(f"{path}/file_docs.parquet")
    parts.create_store(files, root)
    keys = sorted(r["id"] for r in files.where("info is not null").select("id").collect())
    schema = spark.read.parquet(f"{path}/doc_changes.parquet").schema
    # Made-up changes: one document deleted, and one unknown id deleted, which changes nothing.
    batch = spark.createDataFrame([(1, keys[0], "delete", None), (2, "zz-unknown", "delete", None)], "seq long, id string, op string, doc string")
    batch = batch.withColumn("doc", F.lit(None).cast(schema["doc"].dataType))
    report = {r["part"]: r["replaced"] for r in parts.update_store(spark, root, batch).collect()}
    assert report == {keys[0][:2]: True, "zz": False}
    written = [d for d in os.listdir(f"{root}/documents/version=1") if d.startswith("part=")]
    assert written == [f"part={keys[0][:2]}"]
    read = parts.read_store(spark, root, [keys[0][:2]]).select(F.input_file_name().alias("file")).distinct().collect()
    assert all(f"version=1/part={keys[0][:2]}" in r["file"] for r in read)
    assert parts.read_store(spark, root).count() == files.count() - 1

    # A version that was never listed, as after a run that ended too early, is not read.
    files.limit(5).withColumn("part", F.lit("00")).write.partitionBy("part").parquet(f"{root}/documents/version=9")
    assert parts.read_store(spark, root).count() == files.count() - 1

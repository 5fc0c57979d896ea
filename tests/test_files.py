"""Hashing and walking live files, against hashlib and os.walk on a tree the test builds."""

import hashlib
import os
import tempfile

import pandas as pd

from tessera.operators import files as live
from tessera.operators import repair
from tessera.schema import FILE_DOC_DDL


def build_tree():
    root = tempfile.mkdtemp(prefix="tessera-tree-")
    os.makedirs(os.path.join(root, "a", "b", "c"))
    os.makedirs(os.path.join(root, "d"))
    contents = {
        "a/one.nc": b"x" * 10,
        "a/b/empty.dat": b"",
        "a/b/c/big.bin": bytes(range(256)) * 9000,
        "d/name with space,: and colon": "non-ascii é".encode("utf-8"),
    }
    for rel, data in contents.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    # A link to a sibling directory (followed) and a link back up (a cycle).
    os.symlink(os.path.join(root, "a", "b"), os.path.join(root, "d", "to_b"))
    os.symlink(root, os.path.join(root, "a", "b", "c", "loop"))
    return root, contents


def test_compute_checksums_match_hashlib(spark):
    root, contents = build_tree()
    paths = [os.path.join(root, rel) for rel in contents] + [os.path.join(root, "absent.nc")]
    df = spark.createDataFrame([(p,) for p in paths + paths[:1]], "path string")
    got = {r["path"]: (r["md5"], r["error"]) for r in live.compute_checksums(df).collect()}
    want = {os.path.join(root, rel): (hashlib.md5(data).hexdigest(), None) for rel, data in contents.items()}
    want[os.path.join(root, "absent.nc")] = ("", "absent")
    assert got == want


def test_scan_file_tree_follows_links_once(spark):
    root, contents = build_tree()
    roots = spark.createDataFrame([(root,)], "root string")
    got = sorted((r["path"], r["size"]) for r in live.scan_file_tree(roots).collect())
    want = []
    seen = set()
    for d, dirs, names in os.walk(root, followlinks=True):
        real = os.path.realpath(d)
        if real in seen:
            dirs[:] = []
            continue
        seen.add(real)
        for n in names:
            full = os.path.join(d, n)
            want.append((full, os.path.getsize(full)))
    assert got == sorted(want)
    assert sorted(p for p, _ in got) == sorted(os.path.join(root, rel) for rel in contents)


def test_walk_starts_few_tasks_and_resolves_only_links(spark, tmp_path):
    for n in range(60):
        (tmp_path / "tree" / f"d{n}" / "low").mkdir(parents=True)
        (tmp_path / "tree" / f"d{n}" / "low" / "file").write_text("12")
    (tmp_path / "tree" / "again").symlink_to(tmp_path / "tree" / "d7")
    (tmp_path / "root").symlink_to(tmp_path / "tree")
    found = live.scan_file_tree(spark.createDataFrame([(str(tmp_path / "root"),)], "root string"), dirs_per_task=1)
    # "again" comes before "d7", so its files are listed below that name, once.
    names = {f"d{n}" for n in range(60)} - {"d7"} | {"again"}
    assert sorted(r["path"] for r in found.collect()) == sorted(str(tmp_path / "root" / name / "low" / "file") for name in names)
    assert found.rdd.getNumPartitions() <= 4 * live.TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def test_large_directories_are_listed_in_parts(tmp_path):
    for n in range(25):
        (tmp_path / str(n)).write_text("")
    batch = pd.DataFrame({"root": [str(tmp_path)], "path": [str(tmp_path)], "real": [""]})
    parts = list(live._lister(10)(iter([batch])))
    assert [len(part) for part in parts] == [10, 10, 5]
    assert {os.path.basename(path) for part in parts for path in part["path"]} == {str(n) for n in range(25)}


def test_store_checksums_keeps_failed(spark):
    # Made-up catalogue rows and hash results, one of them failed.
    files = spark.createDataFrame(
        [("a", {"name": "x", "md5": ""}), ("b", {"name": "y", "md5": ""}), ("c", {"name": "z", "md5": "old"})],
        FILE_DOC_DDL,
    )
    hashes = spark.createDataFrame(
        [("a", "/p/x", "abc", None), ("b", "/p/y", "", "absent")], "id string, path string, md5 string, error string"
    )
    got = {r["id"]: r["info"]["md5"] for r in repair.store_checksums(files, hashes).collect()}
    assert got == {"a": "abc", "b": "", "c": "old"}


def test_hashing_is_spread_over_tasks(spark):
    root, contents = build_tree()
    paths = [os.path.join(root, rel) for rel in contents] + [os.path.join(root, f"absent{i}") for i in range(20)]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    hashed = live.compute_checksums(df, files_per_task=3)
    assert hashed.rdd.getNumPartitions() == 8
    assert hashed.count() == len(paths)

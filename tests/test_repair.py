"""Repair jobs against brute-force Python over the collected tables."""

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions.paths import file_format
from tessera.plans import inputs
from tessera.plans import repair as jobs
from tessera.session import table

from compare import norm
from table_folders import data_dir


def owning_spot(path, spots):
    best = None
    for spot, root in spots.items():
        if root != "/" and (path == root or path.startswith(root + "/")):
            if best is None or len(root) > len(spots[best]):
                best = spot
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_tape_inventory_matches_brute_force(spark, folder):
    base = data_dir(folder)
    got = {r[0]: r for r in jobs.sync_tape_inventory(spark, base, out_dir=tempfile.mkdtemp() + "/out").collect()}
    docs = {r["id"]: (r["info"].asDict(recursive=True) if r["info"] else None)
            for r in table(spark, base, "file_docs").collect()}
    per = {}
    for r in table(spark, base, "tape_files").collect():
        if r["path"] is None or r["stage"] not in ("T", "D", "R"):
            continue
        d = per.setdefault(r["path"], {"disk": False, "size": None})
        d["disk"] |= r["stage"] in ("D", "R")
        if r["stage"] == "T" and r["size"] is not None:
            d["size"] = r["size"] if d["size"] is None else max(d["size"], r["size"])
    spots = {r["spot"]: r["root"] for r in inputs.spot_map(spark, base).collect()}
    for path, d in per.items():
        key = hashlib.sha1(path.encode("utf-8")).hexdigest()
        loc = "on_disk" if d["disk"] else "on_tape"
        if key in docs:
            docs[key] = {**(docs[key] or {}), "location": loc}
        elif loc == "on_tape":
            name = path.rsplit("/", 1)[-1]
            docs[key] = {"name": name, "name_auto": name, "directory": path.rsplit("/", 1)[0] if "/" in path else "",
                         "size": d["size"], "md5": "", "location": "on_tape", "type": "file",
                         "spot_name": owning_spot(path, spots)}
    assert set(got) == set(docs)
    fields = ["name", "name_auto", "directory", "size", "md5", "location", "type", "format", "spot_name"]
    for key, info in docs.items():
        if info is None:
            continue
        row = got[key]
        for f in fields:
            if f == "format" and f not in info:
                continue
            assert norm(row[f]) == norm(info.get(f)), (key, f)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_scene_location_matches_brute_force(spark, folder):
    base = data_dir(folder)
    out = tempfile.mkdtemp() + "/out"
    status = {r["path"]: r for r in jobs.sync_scene_location(spark, base, out_dir=out).collect()}
    per = {}
    for r in table(spark, base, "tape_files").collect():
        if r["path"] is not None and r["stage"] in ("T", "D", "R"):
            per[r["path"]] = per.get(r["path"], False) or r["stage"] in ("D", "R")
    scenes = table(spark, base, "scene_docs").collect()
    carried = {}
    for r in scenes:
        if r["file"] is not None and r["file"]["path"] is not None:
            carried[r["file"]["path"]] = carried.get(r["file"]["path"], 0) + 1
    assert set(status) == set(per)
    for path, disk in per.items():
        row = status[path]
        assert row["n_scenes"] == carried.get(path, 0)
        assert row["status"] == ("updated" if path in carried else "unknown")
        assert row["new_location"] == ("on_disk" if disk else "on_tape")
    written = {r["id"]: r for r in spark.read.parquet(f"{out}/catalog").collect()}
    assert len(written) == len(scenes)
    for r in scenes:
        path = r["file"]["path"] if r["file"] is not None else None
        want = r["file"]["location"] if r["file"] is not None else None
        if path in per:
            want = "on_disk" if per[path] else "on_tape"
        got = written[r["id"]]["file"]
        assert (got["location"] if got is not None else None) == want
    unknown = {r["value"] for r in spark.read.text(f"{out}/unknown").collect()}
    assert unknown == {p for p in per if p not in carried}


def test_level1_formats_follow_rules(spark, sf001):
    docs = jobs.build_level1_documents(spark, sf001)
    checked = docs.select("format", file_format(F.concat("directory", F.lit("/"), "name")).alias("expected"))
    assert all(r["format"] == r["expected"] for r in checked.collect())


def test_sync_checksums_resumes_and_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="tessera-md5-")
    first = jobs.sync_checksums_resumable(spark, sf001, out, waves=3)
    done = {r[0] for r in spark.read.text(os.path.join(out, "done", "*")).collect()}
    assert done == {r["spot"] for r in inputs.spot_map(spark, sf001).collect()}
    patches_before = len(os.listdir(os.path.join(out, "patches")))
    again = jobs.sync_checksums_resumable(spark, sf001, out, waves=3)
    assert len(os.listdir(os.path.join(out, "patches"))) == patches_before
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    mismatches = jobs.checksum_mismatches(spark, sf001).count()
    assert mismatches > 0
    fixed = jobs.repair.checksum_mismatches(
        first.withColumn("path", F.concat("info.directory", F.lit("/"), "info.name")), jobs.manifest_entries(spark, sf001)
    )
    assert fixed.count() == 0

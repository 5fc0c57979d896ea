"""Comparisons of the archive's sources, against plain Python over the same tables."""

import pytest
from pyspark.sql import functions as F

from tessera import sinks
from tessera.operators import changes
from tessera.operators.hierarchy import assign_spot
from tessera.plans import archive
from tessera.schema import info_struct
from tessera.sources import text

from archive_rules import listed_paths, manifests, path_id, rows, spot_map, spot_of
from table_folders import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_archive(spark, folder, tmp_path):
    path = data_dir(folder)
    listed, entries = listed_paths(path), manifests(path, 1)
    in_manifest, inventory, sizes, catalogue = set(), set(), {}, {}
    for found in entries.values():
        for p, entry in found.items():
            in_manifest.add(p)
            sizes.setdefault(path_id(p), set()).add(entry[2])
    for r in rows(path, "tape_files"):
        if r["path"] is not None and r["stage"] in ("T", "D", "R"):
            inventory.add(r["path"])
            sizes.setdefault(path_id(r["path"]), set()).add(r["size"])
    for r in rows(path, "file_docs"):
        info = r["info"] or {}
        own = f"{info.get('directory')}/{info.get('name')}"
        catalogue[r["id"]] = own if None not in (info.get("directory"), info.get("name")) and path_id(own) == r["id"] else None
        sizes.setdefault(r["id"], set()).add(info.get("size"))
    paths = listed | in_manifest | inventory | {p for p in catalogue.values() if p}
    want = {(p, p in listed, p in in_manifest, p in inventory, path_id(p) in catalogue, len(sizes.get(path_id(p), set()) - {None})) for p in paths}
    got = [tuple(r) for r in archive.reconcile_archive(spark, path, str(tmp_path / "out")).collect()]
    assert len(got) == len(want) and set(got) == want
    lists = {n: {r[0] for r in sinks.read_lines(spark, str(tmp_path / "out" / n)).collect()} for n in ("uncatalogued", "unlisted")}
    assert lists == {"uncatalogued": {r[0] for r in want if r[1] and not r[4]}, "unlisted": {r[0] for r in want if r[4] and not r[1]}}


@pytest.mark.parametrize("folder", FOLDERS)
def test_fixity_audit(spark, folder):
    path, want = data_dir(folder), set()
    by_spot = {}
    for (spot, log), found in manifests(path, 2).items():
        by_spot.setdefault(spot, {})[log] = found
    for spot, logs in by_spot.items():
        if len(logs) < 2:
            continue
        old, new = (logs[name] for name in sorted(logs, key=str.encode))
        for p in {*old, *new}:
            a, b = old.get(p), new.get(p)
            if a is None or b is None:
                want.add((spot, p, "added" if a is None else "removed", a and a[1], b and b[1]))
            elif a[0].lower() == b[0].lower() and a[1].lower() != b[1].lower():
                later = a[3] is not None and b[3] is not None and b[3] > a[3]
                want.add((spot, p, "rewritten" if later else "suspect", a[1], b[1]))
    got = [tuple(r) for r in archive.fixity_audit(spark, path).collect()]
    assert len(got) == len(want) and set(got) == want and want


MANIFEST = "spot string, log_name string, line_no long, line string"


def test_every_fixity_status(spark):
    day = "2025-01-0{}T00:00:00Z"
    # Made-up manifest entries: (path, old entry, new entry).
    cases = [("kept", "md5|AB|1|" + day.format(1), "md5|ab|2|" + day.format(2)), ("gone", "md5|1|1|x", None), ("come", None, "md5|2|1|x"),
             ("written", "md5|1|1|" + day.format(1), "MD5|2|1|" + day.format(2)), ("rotten", "md5|1|1|" + day.format(1), "md5|2|1|" + day.format(1)),
             ("undated", "md5|1|1|12:30:00", "md5|2|1|" + day.format(2)), ("other", "md5|1|1|x", "sha1|2|1|" + day.format(2))]
    lines = [("s", log, n, f"\t{name}|{entry} \t") for n, (name, *both) in enumerate(cases) for log, entry in zip("ab", both, strict=True) if entry]
    spots = spark.createDataFrame([("s", "/r")], "spot string, root string")
    parsed = text.parse_manifests(spark.createDataFrame(lines, MANIFEST), spots).rows
    logs = spark.createDataFrame([("s", "a", "b")], "spot string, old string, new string")
    got = {r["path"]: r["status"] for r in archive.archive.fixity_changes(parsed, logs).collect()}
    assert got == {"/r/gone": "removed", "/r/come": "added", "/r/written": "rewritten", "/r/rotten": "suspect", "/r/undated": "suspect"}


def test_spot_owners_are_unique(spark):
    spots = spark.createDataFrame([("top", "/"), ("b", "/a"), ("a", "/a"), ("deep", "/a/b")], "spot string, root string")
    files = spark.createDataFrame([("//x.nc",), ("/a/x.nc",), ("/a/b/x.nc",), ("/ab/x.nc",), ("/a",)], "path string")
    got = sorted((r["path"], r["spot"]) for r in assign_spot(files, spots).collect())
    assert got == [("//x.nc", None), ("/a", "a"), ("/a/b/x.nc", "deep"), ("/a/x.nc", "a"), ("/ab/x.nc", None)]


def expected_catalogue(path):
    """{id: document} as the archive's sources state it, without the format."""
    spots, entries, out, tape = spot_map(path), {}, {}, {}
    for (spot, _), found in manifests(path, 1).items():
        entries |= {(spot, p): e for p, e in found.items()}
    for r in rows(path, "tape_files"):
        tape.setdefault(r["path"], []).append(r)
    for p in listed_paths(path):
        if "/" in p:
            directory, name = p.rsplit("/", 1)
            spot, taped = spot_of(p, spots), tape.get(p, [])
            _, md5, size, _ = entries.get((spot, p), (None, "", None, None))
            size = max((r["size"] for r in taped if r["size"] is not None), default=None) if size is None else size
            stages = {r["stage"] for r in taped}
            location = "on_tape" if "T" in stages and not stages & {"D", "R"} else "on_disk"
            out[path_id(p)] = (name, name, directory, size, md5, location, "file", spot)
    return out


FIELDS = ["name", "name_auto", "directory", "size", "md5", "location", "type", "spot_name"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_planned_changes(spark, folder):
    path = data_dir(folder)
    planned = archive.plan_catalogue_changes(spark, path)
    got = {r["id"]: r for r in planned.collect()}
    target, stored = expected_catalogue(path), {r["id"]: r["info"] or {} for r in rows(path, "file_docs")}
    taped = {path_id(r["path"]) for r in rows(path, "tape_files")}
    for key, doc in target.items():
        if key not in stored:
            assert got[key]["op"] == "index" and tuple(got[key][f] for f in FIELDS) == doc
            continue
        changed = {f: v for f, v in zip(FIELDS, doc, strict=True) if v not in (None, "") and v != stored[key].get(f)}
        if changed:
            assert got[key]["op"] == "update" and {f: got[key][f] for f in FIELDS if got[key][f] is not None} == changed
        else:
            assert key not in got or (got[key]["op"] == "update" and got[key]["format"] is not None)
    assert {k for k, r in got.items() if r["op"] == "delete"} == {k for k in stored if k not in target and k not in taped}

    # Applied to the catalogue, the changes leave nothing to change.
    doc = F.when(F.col("op") != "delete", info_struct(**{c: F.col(c) for c in [*FIELDS, "format"]}))
    batch = planned.select(F.lit(0).cast("long").alias("seq"), "id", "op", doc.alias("doc"))
    after = changes.apply_changes(spark.read.parquet(f"{path}/file_docs.parquet"), batch)
    wanted = archive.archive.file_catalogue(
        archive.inputs.listed_paths(spark, path), archive.inputs.manifests(spark, path).rows, archive.inputs.tape_files(spark, path),
        archive.inputs.spot_map(spark, path))
    assert archive.archive.catalogue_changes(wanted, after, archive.inputs.tape_files(spark, path)).collect() == []


def test_file_catalogue_from_text_files(spark, tmp_path):
    # Made-up archive files; the older manifest is unreadable text that must not be opened.
    files = {"spots": "s=/r\nbroken\nt=/r/sub=1\n", "m/s/checkm.20240101": "old|md5|00|9|x", "m/t/checkm.1": "c.grb|md5|cc|3|x\n",
             "m/s/checkm.20250101": "# comment\na.nc|md5|AA|1|x\nbad line\na.nc|md5|AB|2|x\nsub=1/c.grb|md5|no|7|x\n",
             "l/s.txt": "/r/a.nc  \r\n/r/b\n\n/r/a.nc\nplain\n", "l/t.txt": "/r/sub=1/c.grb\n"}
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body)
    tape = spark.createDataFrame([("/r/b", 5, "T"), ("/r/b", 6, None), ("/r/a.nc", 8, "T"), ("/r/a.nc", 8, "D"), (None, 1, "T")],
                                 "path string, size long, stage string")
    out = str(tmp_path / "out")
    got = archive.build_file_catalogue(spark, *(str(tmp_path / n) for n in ("spots", "m", "l")), tape, out)
    columns = ["directory", "name", "size", "md5", "location", "format", "spot_name"]
    assert sorted(tuple(r) for r in got.select(*columns).collect()) == [
        ("/r", "a.nc", 2, "AB", "on_disk", "NetCDF", "s"), ("/r", "b", 6, "", "on_tape", None, "s"), ("/r/sub=1", "c.grb", 3, "cc", "on_disk", "GRIB", "t")]
    assert sorted(r["line"] for r in sinks.read_table(spark, f"{out}/rejects").collect()) == ["bad line", "broken"]

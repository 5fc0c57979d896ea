"""Symbolic links and the directory catalogue, followed link by link in plain Python."""

import random

import pytest

from tessera.operators.hierarchy import close_links, resolve_links
from tessera.plans import archive

from archive_rules import listed_paths, path_id, rows, spot_map
from table_folders import data_dir


def follow(path, links):
    """(storage path, hops, unresolved), one link at a time."""
    for hops in range(41):
        parts = path.split("/")
        hit = next((a for i in range(1, len(parts) + 1) if (a := "/".join(parts[:i])) in links), None)
        if hit is None:
            return path, hops, False
        path = links[hit] + path[len(hit):]
    return None, 41, True


def resolved(spark, paths, links):
    frames = [spark.createDataFrame([(p,) for p in paths], "path string"), spark.createDataFrame(sorted(links.items()), "link_path string, target string")]
    return {r["path"]: tuple(r)[1:] for r in resolve_links(*frames).collect()}


def test_links_of_every_kind(spark):
    links = {f"/c{i}": f"/c{i + 1}" for i in range(39)}  # a chain of 39 links
    links |= {f"/d{i}": f"/d{i + 1}" for i in range(45)}  # one that is too long
    links |= {"/x": "/y", "/y": "/z/in", "/z": "/x", "/self": "/self", "/a": "/b", "/b/k": "/e", "/e/k": "/b", "/up": "/up/more", "/gone": "/nowhere"}
    paths = ["/c0/f", "/c38", "/d0", "/d4/g", "/d5", "/x/f", "/y", "/z/q", "/self/s", "/a/k/k/k/k/f", "/a/f", "/a/k", "/up", "/gone/f", "/c", "rel/c0", "/"]
    assert resolved(spark, paths, links) == {p: follow(p, links) for p in paths}


@pytest.mark.parametrize("seed", range(3))
def test_random_links(spark, seed):
    rng = random.Random(seed)

    def path(depth):
        return "".join("/" + rng.choice("abc") for _ in range(rng.randint(1, depth)))

    links = {path(3): path(3) for _ in range(12)}
    paths = {path(6) for _ in range(150)}
    assert resolved(spark, sorted(paths), links) == {p: follow(p, links) for p in paths}


def test_closing_a_long_cycle_takes_few_rounds(spark):
    links = spark.createDataFrame([(f"/n{i}", f"/n{(i + 1) % 300}") for i in range(300)], "link_path string, target string")
    assert {r["hops"] for r in close_links(links).collect()} == {41}


def record_of(path, records):
    parts = path.split("/")
    hit = next((a for i in range(len(parts), 0, -1) if (a := "/".join(parts[:i])) in records), None)
    title, url, kind = records.get(hit, (None, None, None))
    return (title, url, kind and kind.lower()) if title else (None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_catalogue(spark, folder):
    path = data_dir(folder)
    links = {r["link_path"]: r["target"] for r in rows(path, "link_map")}
    spots, records = spot_map(path), {}
    for r in rows(path, "record_map"):
        key, new = r["path"].rstrip("/"), (r["title"], r["url"], r["record_type"])
        order = [tuple((v is not None, v or "") for v in x) for x in (new, records.get(key, (None,) * 3))]
        records[key] = new if order[0] >= order[1] else records[key]

    def archive_path(p):
        storage, _, lost = follow(p, links)
        if lost or "/archive/" not in storage:
            return None
        spot, _, suffix = storage.split("/archive/", 1)[1].partition("/")
        return None if spot not in spots else spots[spot] + ("/" + suffix if suffix else "")

    usable = {p for p in links if archive_path(p) is not None}
    dirs = usable | {"/".join(parts[:i]) for p in usable | listed_paths(path) for parts in [p.split("/")] for i in range(1, len(parts))}
    want = set()
    for p in dirs - {"", "/"}:
        own = archive_path(p) or p
        want.add((path_id(p), p, own, p.split("/")[-1], p.count("/"), own != p, "dir", *record_of(own, records)))
    got = [tuple(r) for r in archive.build_directory_catalogue(spark, path).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[5] and r[8] for r in got)

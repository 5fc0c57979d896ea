"""Link resolution, envelope search, completions and path terms against brute-force Python."""

import pytest
import regex

from pyspark.sql import functions as F

from tessera.operators import hierarchy, search
from tessera.session import table

from table_folders import data_dir


def resolve(path, links, limit=40):
    hops = 0
    current = path
    while True:
        parts = current.split("/")
        hit = None
        for i in range(1, len(parts) + 1):
            prefix = "/".join(parts[:i])
            if prefix not in ("", "/") and prefix in links:
                hit = prefix
                break
        if hit is None:
            return current, hops, False
        if hops == limit:
            return None, hops, True
        current = links[hit] + current[len(hit):]
        hops += 1


def test_resolve_links_matches_walk(spark, sf001):
    dirs = table(spark, sf001, "dir_docs")
    link_rows = table(spark, sf001, "link_map").collect()
    links = {r["link_path"]: r["target"] for r in link_rows}
    got = {r["path"]: (r["storage_path"], r["hops"], r["unresolved"])
           for r in hierarchy.resolve_links(dirs, table(spark, sf001, "link_map")).collect()}
    paths = {r["path"] for r in dirs.select("path").distinct().collect()}
    assert set(got) == paths
    for p in paths:
        want = resolve(p, links)
        assert got[p][2] == want[2], p
        if not want[2]:
            assert got[p][:2] == want[:2], p


def test_resolve_links_odd_cases(spark):
    # Made-up links: a chain, a cycle, a dangling target and a look-alike prefix.
    links = spark.createDataFrame(
        [("/a", "/b"), ("/b", "/c/x"), ("/loop1", "/loop2"), ("/loop2", "/loop1"), ("/gone", "/nowhere/y")],
        "link_path string, target string",
    )
    paths = spark.createDataFrame([("/a/k",), ("/ab",), ("/loop1/z",), ("/gone",), ("/c",)], "path string")
    got = {r["path"]: (r["storage_path"], r["hops"], r["unresolved"]) for r in hierarchy.resolve_links(paths, links).collect()}
    assert got["/a/k"] == ("/c/x/k", 2, False)
    assert got["/ab"] == ("/ab", 0, False)
    assert got["/gone"] == ("/nowhere/y", 1, False)
    assert got["/c"] == ("/c", 0, False)
    assert got["/loop1/z"][0] is None and got["/loop1/z"][2] is True


def seg_inter(p1, p2, q1, q2):
    def orient(a, b, c):
        v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return (v > 0) - (v < 0)

    def on_seg(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])

    o1, o2, o3, o4 = orient(p1, p2, q1), orient(p1, p2, q2), orient(q1, q2, p1), orient(q1, q2, p2)
    if o1 != o2 and o3 != o4:
        return True
    return ((o1 == 0 and on_seg(p1, p2, q1)) or (o2 == 0 and on_seg(p1, p2, q2))
            or (o3 == 0 and on_seg(q1, q2, p1)) or (o4 == 0 and on_seg(q1, q2, p2)))


def inside(poly, pt):
    x, y = pt
    c = False
    n = len(poly)
    for i in range(n):
        (x1, y1), (x2, y2) = poly[i], poly[(i + 1) % n]
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            c = not c
    return c


def intersects(ring, west, north, east, south):
    if not ring:
        return False
    corners = [(west, south), (east, south), (east, north), (west, north)]
    if any(west <= x <= east and south <= y <= north for x, y in ring):
        return True
    if any(inside(ring, c) for c in corners):
        return True
    edges = [(ring[i], ring[(i + 1) % len(ring)]) for i in range(len(ring))]
    box = [(corners[i], corners[(i + 1) % 4]) for i in range(4)]
    return any(seg_inter(a, b, c, d) for a, b in edges for c, d in box)


def test_envelope_matches_brute_force(spark, sf001):
    scenes = table(spark, sf001, "scene_docs")
    for env in [search.DEFAULT_ENVELOPE, (0.0, 10.0, 10.0, 0.0), (170.0, 5.0, 190.0, -5.0), (-180.0, 90.0, 180.0, -90.0)]:
        got = {r["id"] for r in search.scenes_in_envelope(scenes, env).collect()}
        want = set()
        for r in scenes.select("id", "spatial").collect():
            sp = r["spatial"]
            if sp is None or sp["geometries"] is None or sp["geometries"]["display"] is None:
                continue
            if sp["geometries"]["display"]["type"] is None:
                continue
            srch = sp["geometries"]["search"]
            coords = srch["coordinates"] if srch is not None else None
            ring = [tuple(p) for p in coords[0]] if coords else []
            if intersects(ring, *env):
                want.add(r["id"])
        assert got == want, env


def test_envelope_touching_and_containing(spark):
    # Made-up footprints: touching an edge, touching a corner, containing the box, disjoint.
    rows = [
        ("edge", [[[10.0, 0.0], [12.0, 0.0], [12.0, 5.0], [10.0, 5.0], [10.0, 0.0]]]),
        ("corner", [[[10.0, 10.0], [11.0, 10.0], [11.0, 11.0], [10.0, 10.0]]]),
        ("around", [[[-50.0, -50.0], [50.0, -50.0], [50.0, 50.0], [-50.0, 50.0], [-50.0, -50.0]]]),
        ("apart", [[[20.0, 20.0], [21.0, 20.0], [21.0, 21.0], [20.0, 20.0]]]),
    ]
    df = spark.createDataFrame(rows, "id string, ring array<array<array<double>>>").select(
        "id",
        F.struct(F.struct(
            F.struct(F.lit("Polygon").alias("type"), F.col("ring").alias("coordinates")).alias("search"),
            F.struct(F.lit("Polygon").alias("type"), F.col("ring").alias("coordinates")).alias("display"),
        ).alias("geometries")).alias("spatial"),
        F.struct(F.col("id").alias("path")).alias("file"),
    )
    got = {r["id"] for r in search.scenes_in_envelope(df, (0.0, 10.0, 10.0, 0.0)).collect()}
    assert got == {"edge", "corner", "around"}


def test_suggest_by_prefix_matches_brute_force(spark, sf001):
    files = table(spark, sf001, "file_docs")
    names = [r[0] for r in files.select("info.name_auto").collect() if r[0] is not None]
    freq = {}
    for n in names:
        freq[n] = freq.get(n, 0) + 1
    prefixes = ["", "a", "Ke", "zz", "t1a_", "ÄÖ"]
    typed = spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    got = {}
    for r in search.suggest_by_prefix(files, typed, k=5).collect():
        got.setdefault(r["prefix"], []).append((r["rank"], r["suggestion"], r["freq"]))
    for p in prefixes:
        cands = sorted(((-c, s) for s, c in freq.items() if s.lower().startswith(p.lower())))[:5]
        want = [(i + 1, s, -c) for i, (c, s) in enumerate(cands)]
        assert sorted(got.get(p, [])) == want, p


def test_path_terms_match_regex(spark, sf001):
    files = table(spark, sf001, "file_docs")
    got = {(r["id"], r["term"]) for r in search.path_terms(files).collect()}
    want = set()
    for r in files.select("id", "info.directory", "info.name").collect():
        if r["directory"] is None or r["name"] is None:
            continue
        for piece in regex.split(r"[^\p{L}\p{Nd}]", r["directory"] + "/" + r["name"]):
            for word in regex.sub(r"(\p{Ll})(?=\p{Lu})", r"\1 ", piece).split(" "):
                if word:
                    want.add((r["id"], word))
    assert got == want


def test_bool_filter_matches_brute_force(spark):
    # Made-up rows with NULLs in every condition column.
    rows = [(1, "a", 5), (2, None, 7), (3, "b", None), (4, "a", None), (5, None, None), (6, "c", 1)]
    df = spark.createDataFrame(rows, "k int, s string, n int")
    s_is_a = F.col("s") == "a"
    n_big = F.col("n") > 4
    s_is_c = F.col("s") == "c"

    def keys(out):
        return sorted(r["k"] for r in out.collect())

    def is_a(r):
        return r[1] == "a"

    def big(r):
        return r[2] is not None and r[2] > 4

    def is_c(r):
        return r[1] == "c"

    assert keys(search.bool_filter(df, must=[s_is_a])) == [r[0] for r in rows if is_a(r)]
    assert keys(search.bool_filter(df, should=[s_is_a, n_big])) == [r[0] for r in rows if is_a(r) or big(r)]
    assert keys(search.bool_filter(df, should=[s_is_a, n_big], minimum_should_match=2)) == [
        r[0] for r in rows if is_a(r) and big(r)]
    # With a must present, should conditions do not filter unless asked to.
    assert keys(search.bool_filter(df, must=[n_big], should=[s_is_c])) == [r[0] for r in rows if big(r)]
    assert keys(search.bool_filter(df, must_not=[s_is_a, s_is_c])) == [
        r[0] for r in rows if not is_a(r) and not is_c(r)]
    assert keys(search.bool_filter(df)) == [r[0] for r in rows]


def test_select_scenes_with_conditions(spark, sf001):
    scenes = table(spark, sf001, "scene_docs")
    sat = F.col("misc.platform.Satellite")
    got = {r["id"] for r in search.select_scenes(scenes, must_not=[sat == "Tern-1A"]).collect()}
    want = {
        r["id"] for r in scenes.select("id", "spatial", "misc").collect()
        if r["spatial"] and r["spatial"]["geometries"] and r["spatial"]["geometries"]["display"]
        and r["spatial"]["geometries"]["display"]["type"] is not None
        and not (r["misc"] and r["misc"]["platform"] and r["misc"]["platform"]["Satellite"] == "Tern-1A")
    }
    assert got == want and got


def test_missing_array_field_counts_empty(spark):
    # Made-up scenes: parameters absent, empty, only NULL, and present.
    rows = [
        {"id": "a", "parameters": None},
        {"id": "b", "parameters": []},
        {"id": "c", "parameters": [None]},
        {"id": "d", "parameters": [{"name": "band", "value": "red"}]},
    ]
    from tessera.schema import SCENE_DOC_DDL

    scenes = spark.createDataFrame(rows, SCENE_DOC_DDL)
    assert sorted(r["id"] for r in search.missing_field(scenes, "parameters").collect()) == ["a", "b", "c"]
    assert sorted(r["id"] for r in search.missing_field(scenes).collect()) == ["a", "b", "c", "d"]


def brute_search_page(rows, env):
    def sat(r):
        m = r["misc"]
        return m["platform"]["Satellite"] if m and m["platform"] else None

    def hit(r):
        sp = r["spatial"]
        if not sp or not sp["geometries"] or not sp["geometries"]["display"]:
            return False
        if sp["geometries"]["display"]["type"] is None:
            return False
        srch = sp["geometries"]["search"]
        coords = srch["coordinates"] if srch is not None else None
        return intersects([tuple(p) for p in coords[0]] if coords else [], *env)

    def start(r):
        return r["temporal"]["start_time"] if r["temporal"] else None

    hits = [r for r in rows if hit(r)]
    dated = sorted((r for r in hits if start(r) is not None), key=lambda r: r["id"])
    dated.sort(key=start, reverse=True)
    ordered = dated + sorted((r for r in hits if start(r) is None), key=lambda r: r["id"])
    out = [("hit", i + 1, r["id"], None, None) for i, r in enumerate(ordered[:200])]

    def top(group, k, kind):
        counts = {}
        for r in group:
            if sat(r) is not None:
                counts[sat(r)] = counts.get(sat(r), 0) + 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        return [(kind, i + 1, None, s, n) for i, (s, n) in enumerate(best)]

    return sorted(out + top(hits, 10, "facet") + top(rows, 30, "all"), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scene_search_page_matches_brute_force(spark, folder):
    scenes = table(spark, data_dir(folder), "scene_docs")
    rows = scenes.select("id", "misc", "spatial", "temporal").collect()
    for env in [search.DEFAULT_ENVELOPE, (-180.0, 90.0, 180.0, -90.0)]:
        got = sorted((tuple(r) for r in search.scene_search_page(scenes, env).collect()), key=str)
        assert got == brute_search_page(rows, env), env


def archive_path_of(storage, spots):
    if storage is None or "/archive/" not in storage:
        return None
    rest = storage.split("/archive/", 1)[1]
    spot, _, suffix = rest.partition("/")
    root = spots.get(spot)
    if root is None:
        return None
    return f"{root}/{suffix}" if suffix else root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flag_canonical_paths_matches_walk(spark, folder):
    from tessera.plans import audit as audit_jobs
    from tessera.plans import inputs

    base = data_dir(folder)
    links = {r["link_path"]: r["target"] for r in table(spark, base, "link_map").collect()}
    spots = {r["spot"]: r["root"] for r in inputs.spot_map(spark, base).collect()}
    got = {r["path"]: (r["archive_path"], r["canonical"]) for r in audit_jobs.flag_canonical_paths(spark, base).collect()}
    paths = {r["path"] for r in table(spark, base, "dir_docs").select("path").collect() if r["path"] is not None}
    assert set(got) == paths
    flags = set()
    for p in paths:
        storage, _, unresolved = resolve(p, links)
        archive = None if unresolved else archive_path_of(storage, spots)
        assert got[p] == (archive, archive == p), p
        flags.add(archive == p)
    assert flags == {True, False}

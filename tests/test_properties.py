"""Known values, laws that must hold for any input, and plan shapes."""

import hashlib
import posixpath

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.paths import NO_EXTENSION, base_name, dir_name, extension, path_id
from tessera.operators import audit, hierarchy
from tessera.plans import audit as audit_jobs
from tessera.sources.text import read_spot_map

# Storage paths and spot roots from a known mapping of two spots (the volume prefix is made up).
VOLUME = "/datacentre/archvol5/qb1234"
SPOT_LINES = ["cmip5 /badc/cmip5", "spot-2207-esacci_ghg /neodc/esacci/ghg"]
GOLDEN_ARCHIVE_PATHS = [
    (f"{VOLUME}/archive/cmip5", "cmip5", None, "/badc/cmip5"),
    (f"{VOLUME}/archive/spot-2207-esacci_ghg", "spot-2207-esacci_ghg", None, "/neodc/esacci/ghg"),
    (f"{VOLUME}/archive/spot-2207-esacci_ghg/data/crdp_4/GOSAT/CH4_GOS_OCFP/v2.1", "spot-2207-esacci_ghg",
     "data/crdp_4/GOSAT/CH4_GOS_OCFP/v2.1", "/neodc/esacci/ghg/data/crdp_4/GOSAT/CH4_GOS_OCFP/v2.1"),
]

# A directory path and its known catalogue id.
KNOWN_DIR = "/badc/specs/data/SPECS/output/MPI-M/MPI-ESM-LR/decadal/S19320101/mon/atmos/Amon/ta/r3i2p1/v20161102"
KNOWN_DIR_ID = "55cf1709c1b70ae1432e8a4c4fcbc1de21a575af"


def test_archive_paths_from_storage_paths(spark):
    spots = read_spot_map(spark.createDataFrame(list(enumerate(SPOT_LINES, 1)), "line_no int, line string")).rows
    storage = spark.createDataFrame([(p,) for p, *_ in GOLDEN_ARCHIVE_PATHS], "storage_path string")
    got = sorted(tuple(r) for r in hierarchy.to_archive_path(storage, spots).collect())
    assert got == sorted(GOLDEN_ARCHIVE_PATHS)


def test_known_directory_id(spark):
    row = spark.createDataFrame([(KNOWN_DIR,)], "path string").select(path_id("path").alias("id")).first()
    assert row["id"] == KNOWN_DIR_ID


def posix_extension(name):
    ext = posixpath.splitext(name)[1]
    return ext if ext else NO_EXTENSION


path_text = st.lists(st.sampled_from(["/", "/", ".", "a", "b", "é", " ", ":", ",", "x.tar.gz"]), max_size=12).map(
    "".join
)


@settings(max_examples=15, deadline=None)
@given(st.lists(path_text, min_size=1, max_size=40))
def test_path_parts_agree_with_posixpath(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select(
        "path", dir_name("path").alias("d"), base_name("path").alias("n"), extension(base_name("path")).alias("e")
    ).collect()
    for r in got:
        p = r["path"]
        assert (r["d"], r["n"], r["e"]) == (posixpath.dirname(p), posixpath.basename(p),
                                            posix_extension(posixpath.basename(p))), p


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.sampled_from(["/a/x", "/a/y", "/b/z", "/b/w"])),
                max_size=30),
       st.lists(st.sampled_from(["/a/x", "/a/y", "/b/z", "/c/v"]), max_size=6))
def test_indexed_and_missing_split_total(spark, listed, catalogued):
    paths = spark.createDataFrame([(s, i, p) for i, (s, p) in enumerate(listed)], "spot string, line_no bigint, path string")
    files = spark.createDataFrame(
        [(hashlib.sha1(p.encode()).hexdigest(),) for p in catalogued], "id string"
    )
    spot_map = spark.createDataFrame([("s1", "/a"), ("s2", "/b"), ("s4", "/d")], "spot string, root string")
    rows = {r["spot"]: r for r in audit.spot_coverage(paths, spot_map, files).collect()}
    assert set(rows) == {"s1", "s2", "s4"}
    for spot, r in rows.items():
        distinct = {p for s, p in listed if s == spot}
        assert r["total"] == len(distinct)
        assert r["indexed"] == sum(1 for p in distinct if p in catalogued)
        assert r["indexed"] + r["missing"] == r["total"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ancestor_joins_are_hash_joins(spark, sf001):
    from tessera.plans import records as record_jobs

    for df in (audit_jobs.assign_spot(spark, sf001), record_jobs.lookup_records(spark, sf001),
               audit_jobs.collection_coverage(spark, sf001), audit_jobs.flag_canonical_paths(spark, sf001)):
        plan = plan_text(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_only_file_reading_runs_python(spark, sf001):
    from tessera.plans import repair

    hashed = plan_text(repair.compute_checksums(spark, sf001))
    assert "MapInPandas" in hashed or "PythonMapInArrow" in hashed or "MapInArrow" in hashed
    audit_plan = plan_text(audit_jobs.coverage_summary(spark, sf001).select(F.col("spot")))
    assert "Python" not in audit_plan and "Pandas" not in audit_plan


def test_percentages_round_half_up(spark):
    from tessera.functions.paths import pct

    cases = [(1, 32, 3.13), (0, 0, None), (1, 3, 33.33), (2, 3, 66.67), (5, 8, 62.5), (0, 7, 0.0), (7, 7, 100.0)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n bigint, d bigint")
    got = [r["p"] for r in df.select(pct("n", "d", 0.0).alias("p")).collect()]
    assert got == [want if want is not None else 0.0 for _, _, want in cases]
    empty = df.where("d = 0").select(pct("n", "d", 100.0).alias("p")).first()["p"]
    assert empty == 100.0


def test_format_rules_first_match_and_case(spark):
    from tessera.functions.paths import file_format

    # Made-up file paths covering every rule, case, and a name matching two rules.
    cases = {
        "/a/x.nc": "NetCDF", "/a/x.NC": None, "/a/x.na": "NASA Ames", "/a/x.pp": "PP", "/a/x.grb": "GRIB",
        "/a/x.GRIB": "GRIB", "/a/x.Grib": None, "/a/x.manifest": "Manifest",
        "/a/metadata_tags.json.bak": "Metadata tags json", "/a/x.kml": "KMZ", "/a/x.kmz": "KMZ",
        "/a/x.hdf": "hdf2", "/a/metadata_tags.json.nc": "NetCDF", "/a/x.nc.gz": None, "/a/noext": None,
    }
    df = spark.createDataFrame([(p,) for p in cases], "path string")
    got = {r["path"]: r["f"] for r in df.select("path", file_format("path").alias("f")).collect()}
    assert got == cases


def test_nth_log_per_stream_rules(spark):
    from tessera.operators import logs

    # Made-up log names of two streams whose names share a prefix, in two directories.
    names = [("d1", f"x1.2025-01-0{i}") for i in range(1, 4)] + [("d1", "x10.2025-01-01"), ("d2", "x1.2025-02-01")]
    df = spark.createDataFrame(names, "dir string, log_name string")

    def pick(rank):
        return sorted(tuple(r) for r in logs.nth_log_per_stream(df, rank).collect())

    assert pick(1) == [("d1", "x1", "x1.2025-01-01"), ("d1", "x10", "x10.2025-01-01"), ("d2", "x1", "x1.2025-02-01")]
    assert pick(-2) == [("d1", "x1", "x1.2025-01-02"), ("d1", "x10", "x10.2025-01-01"), ("d2", "x1", "x1.2025-02-01")]
    assert pick(9) == [("d1", "x1", "x1.2025-01-03"), ("d1", "x10", "x10.2025-01-01"), ("d2", "x1", "x1.2025-02-01")]
    with pytest.raises(ValueError):
        logs.nth_log_per_stream(df, 0)


def test_large_change_batch_reads_the_catalogue_once(spark, sf001):
    from tessera.operators import changes as ch
    from tessera.session import table

    files = table(spark, sf001, "file_docs")
    applied = ch.apply_changes(files, table(spark, sf001, "doc_changes"), broadcast_limit=0)
    plan = plan_text(applied)
    assert "FullOuter" in plan
    assert plan.count("file_docs.parquet") == 1


def test_small_change_batch_never_shuffles_the_catalogue(spark, sf001):
    from tessera.operators import changes as ch
    from tessera.session import table

    plan = plan_text(ch.apply_changes(table(spark, sf001, "file_docs"), table(spark, sf001, "doc_changes")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan

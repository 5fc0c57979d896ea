"""Deep trees, long paths, failed reads, restarts and arguments that are empty or unknown."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from table_folders import data_dir

from tessera.operators import audit, hierarchy, search
from tessera.operators.files import scan_file_tree
from tessera.plans import inputs, records, repair
from tessera.sources.tape import read_tape_documents
from tessera.sources.text import read_manifest_files, read_manifests, read_spot_map


def test_files_at_any_depth_are_found_and_failures_reported(spark, tmp_path):
    deep = tmp_path.joinpath(*["d"] * 70)
    deep.mkdir(parents=True)
    (deep / "low").write_text("12345")
    (tmp_path / "high").write_text("1")
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    roots = spark.createDataFrame([(str(tmp_path),), (str(tmp_path / "absent"),)], "root string")
    got = {r["path"]: (r["size"], r["error"]) for r in scan_file_tree(roots).collect()}
    assert got.pop(str(deep / "low")) == (5, None) and got.pop(str(tmp_path / "high")) == (1, None)
    assert set(got) == {str(tmp_path / "dangling"), str(tmp_path / "absent")}
    assert all(size is None and error for size, error in got.values())


def test_long_and_repeated_paths_of_tape_documents(spark, tmp_path):
    # Made-up inventory document.
    path = "/badc/" + "x\\y\"z/" * 1000
    (tmp_path / "tape.json").write_text("{" + f'{json.dumps(path)}: 1, "/a": 2, "/a": 3, {json.dumps(path)}: null' + "}")
    got = {r["path"]: r["size"] for r in read_tape_documents(spark, str(tmp_path)).collect()}
    assert got == {path: None, "/a": 3}


@pytest.mark.parametrize("job", [records.clear_record, records.delete_by_record])
def test_empty_url_is_a_url(spark, sf001, job):
    dirs = inputs.dir_docs(spark, sf001)
    before = dirs.select(*records.DIR_OUTPUT)
    changed = dirs.where("url = ''").count()
    assert before.exceptAll(job(spark, sf001, url="")).count() == changed


def test_records_without_a_mapped_path(spark, sf001):
    for job in (records.tag_dataset, records.move_record, records.vacated_dirs, records.retitle_record):
        for url in ("", "http://unknown.example/"):
            with pytest.raises(ValueError, match="no mapped path"):
                job(spark, sf001, url=url)


def test_title_and_path_come_from_the_given_url(spark, sf001):
    busiest = records.chosen_record(spark, sf001).url
    other = inputs.record_map(spark, sf001).where((F.col("url") != busiest) & (F.col("title") != "")).orderBy("url").first()
    record = records.chosen_record(spark, sf001, other["url"])
    tagged = records.tag_dataset(spark, sf001, url=other["url"]).where(F.col("url") == other["url"])
    assert record.url == other["url"] and tagged.where(F.col("path") == record.path).count() <= 1
    assert tagged.where(F.col("title") == record.title).count() > 0


def test_checksum_repair_writes_rejects_and_survives_a_crash(spark, sf001, tmp_path):
    out = str(tmp_path / "repair")
    first = repair.sync_checksums_resumable(spark, sf001, out)
    rejects = [d for d in os.listdir(out) if d.startswith("rejects-")]
    assert spark.read.parquet(f"{out}/{rejects[0]}").count() == inputs.manifests(spark, sf001).rejects.count() > 0
    # As after a crash between the two writes: patches are there, their spots aren't done.
    shutil.move(f"{out}/done", str(tmp_path / "lost"))
    again = repair.sync_checksums_resumable(spark, sf001, out)
    assert first.select("id", "info.md5").exceptAll(again.select("id", "info.md5")).count() == 0
    assert again.count() == first.count()


def test_only_the_newest_manifest_file_is_opened(spark, tmp_path):
    (tmp_path / "spot-1").mkdir()
    (tmp_path / "spot-1" / "checkm.20250102").write_text("# made up for the test\na/b.nc|md5|0f|12|2025-01-01 00:00:00\n")
    (tmp_path / "spot-1" / "checkm.20250101").symlink_to(tmp_path / "spot-1" / "checkm.20250102")
    lines = read_manifest_files(spark, str(tmp_path))
    assert {r["log_name"] for r in lines.collect()} == {"checkm.20250102"}
    spots = read_spot_map(spark.createDataFrame([(1, " spot-1=/badc/x "), (2, "spot-2 /y")], "line_no int, line string"), "=")
    assert [(r["spot"], r["root"]) for r in spots.rows.collect()] == [("spot-1", "/badc/x")] and spots.rejects.count() == 1
    assert [(r["path"], r["md5"], r["size"]) for r in read_manifests(lines, spots.rows).rows.collect()] == [("/badc/x/a/b.nc", "0f", 12)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_files_stay_in_place_for_terms_and_spots(spark):
    base = data_dir("sf0.01")
    files = inputs.files_with_path(spark, base)
    for df in (search.name_terms(files), search.path_terms(files)):
        assert "Exchange" not in plan(df)
    spots = plan(hierarchy.assign_spot(files.select("id", "path"), inputs.spot_map(spark, base)))
    assert spots.count("Exchange hashpartitioning(path") == 0 and "SortMergeJoin" not in spots and spots.count("file_docs") == 1
    listed = plan(audit.spot_counts(audit.mark_listed(inputs.listed_paths(spark, base), files)))
    assert "hashpartitioning(path" not in listed

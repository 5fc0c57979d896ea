"""Existence checks on directory plus name, for file and scene catalogues, against brute force."""

from tessera.operators import audit
from tessera.schema import SCENE_DOC_DDL


def brute(paths, keys):
    out = {}
    for p in set(paths):
        if "/" not in p:
            continue
        d, n = p.rsplit("/", 1)
        hits = sum(1 for k in keys if k == (d, n))
        out[p] = (d, n, hits, "missing" if hits == 0 else "present" if hits == 1 else "ambiguous")
    return out


def test_scene_data_file_existence(spark):
    # Made-up scenes: one data file held twice, one once, one scene without a file part.
    def scene(i, directory, data_file):
        part = None if directory is None else {"path": f"{directory}/{i}.manifest", "directory": directory,
                                               "data_file": data_file}
        return {"id": str(i), "file": part}

    rows = [scene(1, "/e/a", "x.zip"), scene(2, "/e/a", "x.zip"), scene(3, "/e/b", "y.zip"), scene(4, None, None),
            scene(5, "/e/b", None)]
    scenes = spark.createDataFrame(rows, SCENE_DOC_DDL)
    listed = ["/e/a/x.zip", "/e/b/y.zip", "/e/b/y.zip", "/e/c/z.zip", "no-slash", "/e/b/", "/e/a/x.ZIP"]
    paths = spark.createDataFrame([(p,) for p in listed], "path string")
    got = {r["path"]: (r["directory"], r["name"], r["n_hits"], r["status"])
           for r in audit.exists_by_dir_name(paths, scenes, "file.directory", "file.data_file").collect()}
    keys = [(r["file"]["directory"], r["file"]["data_file"]) for r in rows if r["file"]]
    assert got == brute(listed, keys)
    assert {v[3] for v in got.values()} == {"missing", "present", "ambiguous"}

"""Column expressions over archive paths.  All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extension-to-format rules of level-1 file documents, first match wins.
# Each entry: (regular expression on the whole path, format name).
FORMAT_RULES = [
    (r"\.nc$", "NetCDF"),
    (r"\.na$", "NASA Ames"),
    (r"\.pp$", "PP"),
    (r"(\.grb|\.grib|\.GRB|\.GRIB)$", "GRIB"),
    (r"\.manifest$", "Manifest"),
    (r"metadata_tags\.json", "Metadata tags json"),
    (r"(\.kmz|\.kml)$", "KMZ"),
    (r"\.hdf$", "hdf2"),
]

NO_EXTENSION = "File without extension."


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line) -> Column:
    """A listing line without trailing spaces, tabs, CR and LF."""
    return F.regexp_replace(col_of(line), r"[ \t\r\n]+$", "")


def path_id(path) -> Column:
    """Catalogue id of a path: lower-case hex SHA-1 of its UTF-8 bytes, unnormalised."""
    return F.sha1(col_of(path).cast("binary"))


def doc_path(info: str = "info") -> Column:
    """Full path of a file document, NULL when info, directory or name is NULL."""
    return F.concat(F.col(f"{info}.directory"), F.lit("/"), F.col(f"{info}.name"))


def strip_trailing_slashes(path) -> Column:
    return F.regexp_replace(col_of(path), r"/+$", "")


def is_under(path, root) -> Column:
    """Whether ``path`` equals ``root`` or lies below it on whole segments."""
    p, r = col_of(path), col_of(root)
    return (p == r) | p.startswith(F.concat(r, F.lit("/")))


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def parent_text(path) -> Column:
    """Text before the last '/', NULL when there is none."""
    p = col_of(path)
    return F.when(p.contains("/"), F.regexp_extract(p, r"^(?s)(.*)/", 1))


def dir_name(path) -> Column:
    """POSIX dirname: text before the last '/', trailing slashes dropped unless all slashes."""
    head = F.regexp_extract(col_of(path), r"^(?s)(.*/)", 1)
    stripped = F.regexp_replace(head, r"/+$", "")
    return F.when(head == "", F.lit("")).when(stripped == "", head).otherwise(stripped)


def extension(name) -> Column:
    """Last '.' and what follows in a name, after its leading dots; else the no-extension marker."""
    ext = F.regexp_extract(col_of(name), r"^(?s)\.*[^.].*?(\.[^.]*)$", 1)
    return F.when(ext == "", F.lit(NO_EXTENSION)).otherwise(ext)


def file_format(path) -> Column:
    """Format of a path by the first matching rule of ``FORMAT_RULES``; NULL when none."""
    p = col_of(path)
    expr = None
    for pattern, name in FORMAT_RULES:
        cond = p.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def storage_spot(path) -> Column:
    """Spot segment right after the first '/archive/' of a storage path; NULL without it."""
    p = col_of(path)
    return F.when(p.contains("/archive/"), F.regexp_extract(p, r"^(?s).*?/archive/([^/]*)", 1))


def storage_suffix(path) -> Column:
    """Everything after the spot segment's closing '/', NULL when empty or absent."""
    p = col_of(path)
    suffix = F.regexp_extract(p, r"^(?s).*?/archive/[^/]*/(.*)$", 1)
    return F.when(p.contains("/archive/") & (suffix != ""), suffix)


def ancestors(path, include_self: bool = True) -> Column:
    """Array of (level, ancestor) structs of a path, shallowest first.

    Ancestors are the prefixes made of whole '/'-separated segments; '/' itself and
    the empty prefix are never ancestors.  Repeated slashes give empty segments that
    count as levels.  For an absolute path the level of '/a' is 1.
    """
    parts = F.split(col_of(path), "/")
    n = F.size(parts)
    top = n if include_self else n - 1
    seq = F.when(top >= 1, F.sequence(F.lit(1), top)).otherwise(F.array().cast("array<int>"))
    prefixes = F.transform(
        seq,
        lambda i: F.struct(
            (i - F.when(F.get(parts, 0) == "", 1).otherwise(0)).cast("int").alias("level"),
            F.array_join(F.slice(parts, 1, i), "/").alias("ancestor"),
        ),
    )
    return F.filter(prefixes, lambda s: (s["ancestor"] != "") & (s["ancestor"] != "/"))


def pct(numerator, denominator, empty_value: float) -> Column:
    """100 * n / d rounded half up to two decimals; ``empty_value`` when d is 0."""
    n = col_of(numerator).cast("decimal(38,0)")
    d = col_of(denominator).cast("decimal(38,0)")
    value = F.floor((F.lit(20000) * n + d) / (F.lit(2) * d)) / F.lit(100)
    return F.when(col_of(denominator) == 0, F.lit(float(empty_value))).otherwise(value.cast("double"))

"""Declared schemas of the catalogues and the flat output shape of file documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHENOMENA_TYPE = (
    "array<struct<names:array<string>,units:string,standard_name:string,var_id:string,agg_string:string>>"
)

INFO_TYPE = (
    "struct<name:string,name_auto:string,directory:string,size:bigint,md5:string,location:string,"
    f"type:string,format:string,spot_name:string,phenomena:{PHENOMENA_TYPE},"
    "temporal:struct<start_time:timestamp,end_time:timestamp>>"
)

FILE_DOC_DDL = f"id string, info {INFO_TYPE}"

GEOMETRY_TYPE = "struct<type:string,coordinates:array<array<array<double>>>>"

SCENE_FILE_TYPE = (
    "struct<filename:string,path:string,directory:string,size:bigint,data_file:string,"
    "quicklook_file:string,location:string>"
)

SCENE_DOC_DDL = (
    "id string, data_format struct<format:string>, index_entry_creation struct<indexer:string>, "
    f"file {SCENE_FILE_TYPE}, misc struct<platform:struct<Satellite:string,Mission:string>>, "
    "parameters array<struct<name:string,value:string>>, "
    f"spatial struct<geometries:struct<search:{GEOMETRY_TYPE},full_search:{GEOMETRY_TYPE},display:{GEOMETRY_TYPE}>>, "
    "temporal struct<start_time:timestamp,end_time:timestamp>"
)

INFO_SCALARS = ["name", "name_auto", "directory", "size", "md5", "location", "type", "format", "spot_name"]

FLAT_FILE_COLUMNS = ["id", *INFO_SCALARS, "phenomena", "start_time", "end_time"]

DIR_COLUMNS = ["id", "path", "archive_path", "dir", "depth", "link", "type", "title", "url", "record_type", "readme"]

RECORD_FIELDS = ["title", "url", "record_type"]


def flatten_info(df: DataFrame, info: str = "info", extra: list[str] | None = None) -> DataFrame:
    """id plus the fields of a file document, temporal split in two; NULL info gives NULLs."""
    cols = [F.col("id")]
    cols += [F.col(f"{info}.{c}").alias(c) for c in INFO_SCALARS]
    cols += [
        F.col(f"{info}.phenomena").alias("phenomena"),
        F.col(f"{info}.temporal.start_time").alias("start_time"),
        F.col(f"{info}.temporal.end_time").alias("end_time"),
    ]
    return df.select(*(extra or []), *cols)


def info_struct(**fields) -> F.Column:
    """A full ``info`` struct with the given fields set and every other field NULL."""
    typed = {
        "name": "string", "name_auto": "string", "directory": "string", "size": "bigint", "md5": "string",
        "location": "string", "type": "string", "format": "string", "spot_name": "string",
    }
    parts = []
    for name, kind in typed.items():
        value = fields.get(name)
        col = value if isinstance(value, F.Column) else F.lit(value)
        parts.append(col.cast(kind).alias(name))
    phen = fields.get("phenomena")
    parts.append((phen if isinstance(phen, F.Column) else F.lit(None)).cast(PHENOMENA_TYPE).alias("phenomena"))
    temporal = fields.get("temporal")
    parts.append(
        (temporal if isinstance(temporal, F.Column) else F.lit(None))
        .cast("struct<start_time:timestamp,end_time:timestamp>").alias("temporal")
    )
    return F.struct(*parts)

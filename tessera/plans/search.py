"""Search jobs over the scene and file catalogues of a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import search
from tessera.plans import inputs


def facet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ten most common satellites among scenes with a display geometry."""
    return search.facet(search.has_display(inputs.scene_docs(spark, base)), k=10)


def global_facet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Thirty most common satellites over all scenes."""
    return search.facet(inputs.scene_docs(spark, base), k=30)


def latest_scenes(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    return search.latest_scenes(inputs.scene_docs(spark, base), k)


def select_scenes(spark: SparkSession, base: str) -> DataFrame:
    return search.select_scenes(inputs.scene_docs(spark, base))


def missing_field(spark: SparkSession, base: str) -> DataFrame:
    return search.missing_field(inputs.scene_docs(spark, base))


def scenes_in_envelope(spark: SparkSession, base: str,
                       envelope: Sequence[float] = search.DEFAULT_ENVELOPE) -> DataFrame:
    return search.scenes_in_envelope(inputs.scene_docs(spark, base), envelope)


def scene_search_page(spark: SparkSession, base: str,
                      envelope: Sequence[float] = search.DEFAULT_ENVELOPE) -> DataFrame:
    return search.scene_search_page(inputs.scene_docs(spark, base), envelope)


def name_terms(spark: SparkSession, base: str) -> DataFrame:
    return search.name_terms(inputs.file_docs(spark, base))


def path_terms(spark: SparkSession, base: str) -> DataFrame:
    return search.path_terms(inputs.file_docs(spark, base))


def parameter_terms(spark: SparkSession, base: str) -> DataFrame:
    return search.parameter_terms(inputs.scene_docs(spark, base))


def typed_prefixes(files: DataFrame, length: int = 3) -> DataFrame:
    """Every distinct lower-cased ``length``-character stem of the catalogue's names, plus ''.

    The default workload of the completion job: what a user typing the first
    letters of any catalogued name would ask for.
    """
    stems = files.where(F.length("info.name_auto") >= length).select(
        F.lower(F.substring("info.name_auto", 1, length)).alias("prefix")
    )
    empty = files.sparkSession.createDataFrame([("",)], "prefix string")
    return stems.unionByName(empty).distinct()


def suggest_by_prefix(spark: SparkSession, base: str, prefixes: DataFrame | None = None, k: int = 5) -> DataFrame:
    """Top-k name completions per typed prefix (default: every 3-letter stem and the empty prefix)."""
    files = inputs.file_docs(spark, base)
    typed = prefixes if prefixes is not None else typed_prefixes(files)
    return search.suggest_by_prefix(files, typed, k)

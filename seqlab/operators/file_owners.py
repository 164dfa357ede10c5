"""Whose data stored files hold: tracing samples to their files, and files a transfer would hand to the wrong recipient."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlab.operators.lineage import group_analyses, library_sample_pairs
from seqlab.operators.storage import file_stems, library_name_stems, sequenced_folders
from seqlab.operators.transfer import copy_steps, match_files
from seqlab.sources.catalog import Catalog


def sample_data_trace(cat: Catalog, suffix: str = ".gz") -> DataFrame:
    """Every sample with every file that holds its data, and the manifests that fetch the file.

    A file holds the data of all samples pooled into the libraries it belongs to,
    not only of the sample it is named after.  ``shared`` files hold another
    sample's data too.
    """
    files = cat.rawdata_file.select("directory", "name", "size")
    owners = sequenced_folders(cat).select("library_idx", "directory").distinct().join(library_name_stems(cat), "library_idx")
    held = file_stems(files, cat.sample).join(owners, ["directory", "stem"]).select("directory", "name", "size", "library_idx").distinct() \
        .join(library_sample_pairs(cat), "library_idx").select("sample_idx", "directory", "name", "size").distinct()
    sent = match_files(copy_steps(cat.manifest_record), files, suffix).groupBy("directory", "name").agg(
        F.sort_array(F.collect_set("manifest")).alias("manifests"))
    names = cat.sample.select(F.col("idx").alias("sample_idx"), "delivery_name")
    return held.withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("directory", "name")) > 1) \
        .join(sent, ["directory", "name"], "left").join(names, "sample_idx").select(
            "sample_idx", "directory", "name", "delivery_name", "size", "shared",
            F.coalesce("manifests", F.array().cast("array<string>")).alias("manifests"))


def withdrawn_files(trace: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Files holding data of the ``withdrawn`` samples (``sample_idx``), one row each.

    ``staying`` counts the other samples in the file: where it is 0 the file can be
    deleted, even if it is shared by several withdrawn samples.
    """
    wanted = withdrawn.select("sample_idx").distinct().withColumn("_withdrawn", F.lit(1))
    return trace.join(wanted, "sample_idx", "left").groupBy("directory", "name", "size", "manifests").agg(
        F.count("_withdrawn").alias("withdrawn"), F.count(F.when(F.col("_withdrawn").isNull(), 1)).alias("staying")) \
        .filter("withdrawn > 0")


def _sample_names(cat: Catalog) -> DataFrame:
    """(sample_idx, sample_name): delivery names without surrounding blanks; samples without one are left out."""
    return cat.sample.select(F.col("idx").alias("sample_idx"), F.trim("delivery_name").alias("sample_name")).filter("sample_name <> ''")


def sample_projects(cat: Catalog) -> DataFrame:
    """Distinct (sample_idx, project_idx): projects whose groups analyse the sample, alone or through a library made from it."""
    projects = cat.service.select(F.col("idx").alias("service_idx"), F.col("fk_project_idx").alias("project_idx"))
    listed = group_analyses(cat).select("service_idx", "analysis_idx").distinct().join(projects, "service_idx") \
        .select("analysis_idx", "project_idx").distinct() \
        .join(cat.analysis.withColumnRenamed("idx", "analysis_idx"), "analysis_idx")
    alone = listed.filter("is_pure = 1").select(F.col("fk_sample_idx").alias("sample_idx"), "project_idx")
    pooled = listed.filter("is_pure = 0").select(F.col("fk_library_idx").alias("library_idx"), "project_idx").distinct() \
        .join(library_sample_pairs(cat), "library_idx").select("sample_idx", "project_idx")
    return alone.unionByName(pooled).distinct()


def misdirected_transfer_files(cat: Catalog, suffix: str = ".gz") -> DataFrame:
    """Files a transfer fetches for a sample id although their name says that they are another sample's, or nobody's.

    Transfers match by prefix, so id ``S1`` also fetches the files of ``S10``.  A
    file's owner is the longest of the requested id and all delivery names that
    is followed by ``_`` at the start of its name.  ``other_project`` tells
    whether the two names' samples have no project in common.
    """
    sent = match_files(copy_steps(cat.manifest_record), cat.rawdata_file.select("directory", "name", "size"), suffix) \
        .select("manifest", "sample_id", "directory", "name").distinct()
    names = _sample_names(cat)
    named = file_stems(sent.select("name").distinct(), cat.sample).join(names.select(F.col("sample_name").alias("stem")), "stem", "left_semi") \
        .groupBy("name").agg(F.max_by("stem", F.length("stem")).alias("named"))
    fits = (F.col("sample_id") != "") & F.startswith("name", F.concat("sample_id", F.lit("_")))
    asked_wins = fits & (F.col("named").isNull() | (F.length("sample_id") >= F.length("named")))
    wrong = sent.join(named, "name", "left").filter(~asked_wins).withColumnRenamed("named", "owner")

    projects = names.join(sample_projects(cat), "sample_idx").select("sample_name", "project_idx").distinct()
    related = wrong.filter("owner is not null").select("sample_id", "owner").distinct() \
        .join(projects.withColumnRenamed("sample_name", "owner"), "owner") \
        .join(projects.withColumnRenamed("sample_name", "sample_id"), ["sample_id", "project_idx"], "left_semi") \
        .select("sample_id", "owner").distinct().withColumn("_related", F.lit(True))
    return wrong.join(related, ["sample_id", "owner"], "left").select(
        "manifest", "sample_id", "directory", "name", "owner",
        F.when(F.col("owner").isNotNull(), F.col("_related").isNull()).alias("other_project"))

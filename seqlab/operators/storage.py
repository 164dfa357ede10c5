"""Storage listing reports: where raw data sits and how much room it takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlab.functions.text import storage_volume
from seqlab.operators.lineage import library_sample_pairs
from seqlab.operators.sequencing import run_index_kits
from seqlab.sources.catalog import Catalog


def distinct_files(listing: DataFrame) -> DataFrame:
    """One row per stored file; repeated listing rows are copies."""
    return listing.select("directory", "name", "size").distinct()


def directory_usage(listing: DataFrame) -> DataFrame:
    """Per directory: files, bytes and empty files."""
    return distinct_files(listing).groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        F.count(F.when(F.col("size") == 0, 1)).alias("empty_files"))


def storage_usage_by_volume(listing: DataFrame) -> DataFrame:
    """Per storage volume: directories, files, bytes and empty files.

    Directories are summed first, so a volume holding most of the files is
    combined map-side and its final group holds one row per directory."""
    per_dir = directory_usage(listing).withColumn("volume", storage_volume(F.col("directory")))
    return per_dir.groupBy("volume").agg(
        F.count(F.lit(1)).cast("bigint").alias("directories"),
        F.sum("files").cast("bigint").alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum("empty_files").cast("bigint").alias("empty_files"))


def top_storage_directories(listing: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` directories holding the most bytes, ranked from 1 (ties
    by directory text).  Each task keeps only its own top rows before the
    final merge."""
    top = directory_usage(listing).orderBy(F.col("bytes").desc_nulls_last(),
                                           F.col("directory").asc()).limit(limit)
    w = Window.orderBy(F.col("bytes").desc_nulls_last(), F.col("directory").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "directory",
                      F.col("files").cast("bigint").alias("files"), "bytes")


def sequenced_folders(cat: Catalog) -> DataFrame:
    """Distinct (run_idx, library_idx, directory): where any raw data of a run that sequenced the library lies."""
    links = cat.rawdata.select(F.col("fk_run_idx").alias("run_idx"), F.rtrim("rawdata_path.path").alias("directory")).distinct()
    return run_index_kits(cat).select("run_idx", "library_idx").join(links, "run_idx")


def library_name_stems(cat: Catalog) -> DataFrame:
    """Distinct (library_idx, stem): the trimmed delivery names with which a library's files begin."""
    names = cat.sample.select(F.col("idx").alias("sample_idx"), F.trim("delivery_name").alias("stem")).filter(F.col("stem") != "")
    return library_sample_pairs(cat).join(names, "sample_idx").select("library_idx", "stem").distinct()


def file_stems(files: DataFrame, samples: DataFrame) -> DataFrame:
    """Every file once for each part of its name that ends before a ``_`` and may be a delivery name, as ``stem``.

    A file begins with a name followed by ``_`` exactly when the name is one of
    its stems, so finding owners is an equi-join on (directory, stem): a folder
    that holds most files is many join keys.  Stems with more or fewer ``_`` than
    any delivery name of ``samples`` are left out.
    """
    sizes = samples.agg(F.sort_array(F.collect_set(F.array_size(F.split("delivery_name", "_")))).alias("sizes")).scalar()
    pieces = F.split("name", "_")
    stems = F.transform(F.filter("_sizes", lambda n: n < F.size(pieces)), lambda n: F.array_join(F.slice(pieces, F.lit(1), n), "_"))
    return files.withColumn("_sizes", sizes).withColumn("stem", F.explode(stems)).drop("_sizes")


def storage_by_service(cat: Catalog) -> DataFrame:
    """Per service, the files and bytes of its raw data, and the bytes shared with other services.

    A file belongs to a service if it lies where a run's raw data is linked, begins
    with the delivery name of a sample of the library sequenced there, and one of
    the service's groups has an analysis of this library and run.  Files of no
    service form the row with a NULL service.
    """
    analyses = cat.analysis.select(F.col("idx").alias("analysis_idx"), F.col("fk_library_idx").alias("library_idx"),
                                   F.explode(F.array_distinct("run_idxs")).alias("run_idx"))
    groups = cat.analysis_group.select(F.col("fk_service_idx").alias("service_idx"),
                                       F.explode(F.array_distinct("analysis_idxs")).alias("analysis_idx"))
    ordered = groups.join(analyses, "analysis_idx").select("service_idx", "library_idx", "run_idx").distinct()
    owners = sequenced_folders(cat).join(ordered, ["run_idx", "library_idx"]).select("service_idx", "library_idx", "directory") \
        .distinct().join(library_name_stems(cat), "library_idx").select("service_idx", "directory", "stem").distinct()
    listed = cat.rawdata_file.select("directory", "name", "size")
    owned = file_stems(listed, cat.sample).join(owners, ["directory", "stem"]).select("directory", "name", "size", "service_idx")
    # The listing itself adds the files of no service; grouping makes repeated rows one file.
    counted = listed.withColumn("service_idx", F.lit(None).cast("bigint")).unionByName(owned) \
        .groupBy("directory", "name", "size").agg(F.collect_set("service_idx").alias("services")) \
        .select("size", F.size("services").alias("_services"), F.explode_outer("services").alias("service_idx"))
    return counted.groupBy("service_idx").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        F.sum(F.when(F.col("_services") > 1, F.col("size")).otherwise(0)).alias("shared_bytes"))

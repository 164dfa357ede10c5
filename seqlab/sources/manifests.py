"""Reading delivery manifests from CSV files.

A manifest is a UTF-8 CSV with a header, one sub-header record and then data
records whose location cell may span several lines.  Every file whose name
starts with the prefix is read (not only the first), all columns as text, so
an id such as ``007`` or ``NA`` stays as written.  Records are numbered per
file in file order, the first record after the header getting number 0, and
the result has the shape of the ``manifest_record`` table the transfer jobs
take.

A multi-line CSV file is never split across tasks, which is what makes
numbering by position safe; parallelism comes from reading many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Header names of the sample-id and locations columns: "target information"
# and "data".
ID_HEADER = "대상정보"
LOCATIONS_HEADER = "데이터"


def _decoded(path: Column) -> Column:
    """A path as written, from the form in which the scan gives it (blanks as ``%20``)."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_manifests(spark: SparkSession, folder: str, prefix: str, columns: list[str],
                   id_column: str = ID_HEADER, locations_column: str = LOCATIONS_HEADER,
                   encoding: str = "UTF-8") -> DataFrame:
    """Read every ``<prefix>*`` CSV under ``folder`` as manifest records:
    (manifest, record_no, target_info, data_cell, remark).

    ``columns`` is the header every manifest must carry, in order; a file
    whose header differs fails the read instead of having its columns
    silently swapped.  ``remark`` is NULL.  No match at all is an error.
    """
    discover_manifests(spark, folder, prefix)
    schema = StructType([StructField(c, StringType()) for c in columns])
    raw = (
        spark.read.schema(schema)
        .option("header", True).option("multiLine", True).option("escape", '"')
        .option("enforceSchema", False).option("encoding", encoding)
        .option("pathGlobFilter", f"{prefix}*")
        .csv(folder)
    )
    # Files of different folders may have the same name, so they keep their folder's.
    several = any(c in folder for c in "*?[{")
    # Tag rows right after the scan, before anything can reorder them: the
    # id grows with the row's position inside its (unsplit) file.
    tagged = raw.select(
        _decoded(F.substring_index("_metadata.file_path", "/", -2 if several else -1)).alias("manifest"),
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col(id_column).alias("target_info"), F.col(locations_column).alias("data_cell"))
    in_file = Window.partitionBy("_path").orderBy("_pos")
    return tagged.select(
        "manifest", (F.row_number().over(in_file) - 1).cast("int").alias("record_no"),
        "target_info", "data_cell", F.lit(None).cast("string").alias("remark"))


def discover_manifests(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Manifest files under ``folder`` whose names start with ``prefix``, with
    their sizes.  None at all is an error."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", f"{prefix}*") \
        .load(folder)
    if listing.select("path").isEmpty():
        raise FileNotFoundError(f"no manifest {prefix}* in {folder}")
    return listing.select(F.element_at(F.split("path", "/"), -1).alias("manifest"),
                          "path", "length")


def list_storage_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """A storage listing in the shape the transfer jobs take: (directory,
    name, size, modified_at) for every file under ``root`` whose name matches
    ``pattern``.  File contents are never read.  Spark's file listing skips
    empty files, so a listing that must count them should come from the
    storage system's own inventory instead."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .option("pathGlobFilter", pattern).load(root)
    path = F.regexp_replace("path", "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return files.select(
        F.regexp_replace(path, "/[^/]*$", "").alias("directory"),
        F.regexp_extract(path, "([^/]*)$", 1).alias("name"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))

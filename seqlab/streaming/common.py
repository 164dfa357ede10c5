"""Shared pieces of the streaming jobs.

Inside ``foreachBatch`` a streaming job stores what a micro-batch adds (file
matches, partial sums, manifest records) in folders named for the batch, with
an overwrite of exactly those folders, so a batch replayed after a restart
replaces its own rows instead of adding them twice.  Results are put together
from the stored parts with the same operators as the one-shot jobs.

The streaming query's own checkpoint records which input files were
processed, so a restart neither skips nor repeats input.  State and output
live under folders the caller names, which on a cluster must be shared
storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from seqlab.session import checkpoint_dir

BATCH_COLUMN = "batch_id"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table with its declared schema.  ``path`` is a folder
    of files arriving over time (looked up recursively, folder names carrying
    no columns) or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.option("recursiveFileLookup", True).parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the session's shared
    checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Store one micro-batch's rows; a replay of the same batch overwrites."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")


def stored_rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows stored so far, with their batch id; none if no batch has run."""
    return read_partitioned(spark, folder, StructType(schema.fields + [StructField(BATCH_COLUMN, LongType())]))


def replace_partitions(df: DataFrame, folder: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols).parquet(folder)


def read_partitioned(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a partitioned output with declared types for every column,
    partition columns included, or an empty frame if nothing was written."""
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)

"""Storage files matched against the transfer plans while the storage
listing arrives as a stream.

Each micro-batch matches only the files that arrive and stores the matches
under the batch's id.  A new file can collide on a target name with one
matched earlier, so collisions are worked out when the selection is read,
from the matches alone; the listing itself is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seqlab.operators.transfer import copy_steps, match_files, name_targets
from seqlab.sources.catalog import Catalog
from seqlab.sources.schemas import RAWDATA_FILE
from seqlab.streaming.common import read_stream, scratch_folder, store_batch, stored_rows

MATCH_SCHEMA = StructType([
    StructField("manifest", StringType()), StructField("sample_id", StringType()),
    StructField("directory", StringType()), StructField("name", StringType()),
    StructField("size", LongType()),
])


def start(records: DataFrame, listing_stream: DataFrame, out_dir: str, suffix: str = ".gz",
          trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the matches of listed files under ``<out_dir>/matches``."""
    # The manifests are static: materialise their copy steps once.
    steps = copy_steps(records).checkpoint(eager=True)

    def update(batch: DataFrame, batch_id: int) -> None:
        matched = match_files(steps, batch.select("directory", "name", "size"), suffix)
        store_batch(matched.distinct(), f"{out_dir}/matches", batch_id)

    writer = listing_stream.writeStream.foreachBatch(update) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_selection(spark: SparkSession, out_dir: str) -> DataFrame:
    """The files to fetch so far, with their target names and collisions."""
    return name_targets(stored_rows(spark, f"{out_dir}/matches", MATCH_SCHEMA).drop("batch_id"))


def run_from_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stream the catalog's storage listing through to the end against its
    manifests and return the selection."""
    base = catalog_dir.rstrip("/")
    cat = Catalog(spark, base)
    out_dir = scratch_folder(spark, "rawdata_file_arrivals_stream")
    query = start(cat.manifest_record, read_stream(spark, f"{base}/rawdata_file.parquet",
                                                   RAWDATA_FILE), out_dir)
    query.awaitTermination()
    return current_selection(spark, out_dir)

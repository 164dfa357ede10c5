"""Transfer plans kept current while manifest records arrive as a stream.

A later record whose id was seen before adds its locations to the earlier
directory steps of that id, so a manifest's line numbers are final only once
all its records are in.  Each micro-batch therefore rebuilds the plans of the
manifests it touches from all their records so far and stores them under its
id; a manifest's current plan is that of its latest batch.  Rejects go to a
side table the same way.  Records are stored in buckets of manifests, so a
batch reads only the buckets it touches and writes few files however many
manifests arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from seqlab.operators.transfer import STEP_COLUMNS, manifest_rejects, transfer_plan
from seqlab.sources.schemas import MANIFEST_RECORD
from seqlab.sources.sinks import write_scripts
from seqlab.streaming.common import (
    BATCH_COLUMN,
    read_partitioned,
    read_stream,
    replace_partitions,
    scratch_folder,
    store_batch,
    stored_rows,
)

#: Fixed for good: a manifest's records must be found in the bucket they were written to.
BUCKETS = 256

RECORD_SCHEMA = StructType([*MANIFEST_RECORD.fields, StructField("bucket", IntegerType()), StructField(BATCH_COLUMN, LongType())])
PLAN_SCHEMA = StructType([
    StructField("line_no", LongType()), StructField("kind", StringType()),
    StructField("sample_id", StringType()), StructField("source", StringType()),
    StructField("target", StringType()), StructField("command", StringType()),
    StructField("manifest", StringType()),
])
REJECT_SCHEMA = StructType([
    StructField("record_no", IntegerType()), StructField("position", IntegerType()),
    StructField("reason", StringType()), StructField("value", StringType()),
    StructField("manifest", StringType()),
])


def start(records: DataFrame, out_dir: str, user: str, host: str, suffix: str = ".gz",
          trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining ``<out_dir>/plan`` (by batch, with the shell command
    of each step; see :func:`current_plan`), the shell scripts under
    ``<out_dir>/scripts`` and ``<out_dir>/rejects`` from a stream of manifest
    records; a batch rewrites only the manifests it touches."""
    spark = records.sparkSession
    state = f"{out_dir}/records"

    def update(batch: DataFrame, batch_id: int) -> None:
        # A replay of the same batch overwrites its own part of each bucket.
        placed = batch.withColumn("bucket", F.pmod(F.hash("manifest"), F.lit(BUCKETS)))
        replace_partitions(placed.withColumn(BATCH_COLUMN, F.lit(batch_id)).repartition("bucket"), state, ["bucket", BATCH_COLUMN])
        # A record without a number is in no plan.  Being a filter, this also lets Spark
        # skip the folders of other buckets.
        touched = placed.filter(F.col("record_no") >= 0).select("bucket", "manifest").distinct()
        known = read_partitioned(spark, state, RECORD_SCHEMA).join(touched, ["bucket", "manifest"], "left_semi") \
            .select(*MANIFEST_RECORD.names)
        plan = transfer_plan(known, user, host, suffix, with_commands=True) \
            .checkpoint(eager=True)
        store_batch(plan.select(*PLAN_SCHEMA.names), f"{out_dir}/plan", batch_id)
        write_scripts(plan, f"{out_dir}/scripts")
        store_batch(manifest_rejects(known).select(*REJECT_SCHEMA.names), f"{out_dir}/rejects", batch_id)

    writer = records.writeStream.foreachBatch(update) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _latest(rows: DataFrame) -> DataFrame:
    """Each manifest's rows of its latest batch.  Records are only ever added, so a manifest with rows never loses them all."""
    latest = rows.groupBy("manifest").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return rows.join(latest, ["manifest", BATCH_COLUMN], "left_semi")


def current_plan(spark: SparkSession, out_dir: str) -> DataFrame:
    """The plan table as maintained so far."""
    return _latest(stored_rows(spark, f"{out_dir}/plan", PLAN_SCHEMA)).select(*STEP_COLUMNS)


def current_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(stored_rows(spark, f"{out_dir}/rejects", REJECT_SCHEMA)).select(*REJECT_SCHEMA.names)


def run_from_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stream the catalog's manifest records through to the end and return
    the resulting plan."""
    out_dir = scratch_folder(spark, "transfer_plan_stream")
    records = read_stream(spark, f"{catalog_dir.rstrip('/')}/manifest_record.parquet",
                          MANIFEST_RECORD)
    query = start(records, out_dir, "deliver", "xfer.example", ".gz")
    query.awaitTermination()
    return current_plan(spark, out_dir)


"""Per-group library yield kept current while seqs and raw-data links
arrive as streams.

A raw-data link and its seq may arrive in either order and days apart, so no
row is ever dropped as too late: links and seqs are de-duplicated and joined
as streams without a watermark, whose state Spark keeps between batches.  The
outputs that a batch completes are summed per group and library and merged into
a table with one row for each (see ``keyed_table``).

The state grows with the links and seqs seen.  For long-running jobs choose
the RocksDB state store, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from seqlab.operators.lineage import (
    SEQ_MEASURES,
    G,
    eligible_run_groups,
    final_rawdata,
    group_library_runs,
    library_attributes,
)
from seqlab.operators.summary import yield_columns
from seqlab.sources.catalog import Catalog
from seqlab.sources.schemas import RAWDATA, SEQ
from seqlab.streaming.common import read_stream, scratch_folder
from seqlab.streaming.keyed_table import KeyedTable

KEY = [G, "library_idx"]
SUMS = ["totalbases", "totalreads", "planned_output"]
TOTALS_SCHEMA = StructType([
    StructField(G, LongType()), StructField("library_idx", LongType()),
    StructField("totalbases", LongType()), StructField("totalreads", LongType()),
    StructField("planned_output", DecimalType(38, 4)),
])


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(*[F.sum(c).cast(TOTALS_SCHEMA[c].dataType).alias(c) for c in SUMS])


def totals_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Sums per (group, library), not yet multiplied by its number of starters."""
    return KeyedTable(spark, f"{out_dir}/totals", TOTALS_SCHEMA, KEY, _add_up)


def start(cat: Catalog, seq_stream: DataFrame, rawdata_stream: DataFrame, out_dir: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the totals under ``<out_dir>/totals`` from streams of seq
    and rawdata rows; the other catalog tables are read as they are at the start."""
    # Which runs count for which (group, library) depends on static tables
    # only: materialise it once instead of in every micro-batch.
    runs = group_library_runs(cat).join(
        eligible_run_groups(cat).select("run_idx", "run_group_idx", "planned_output"), "run_idx") \
        .select(*KEY, "run_idx", "planned_output").checkpoint(eager=True)
    links = final_rawdata(cat.with_tables(rawdata=rawdata_stream)).dropDuplicates()
    # A seq loaded again with other counters is another output, as in the batch jobs.
    seqs = seq_stream.select("idx", "created_at", *SEQ_MEASURES).dropDuplicates() \
        .select(F.col("idx").alias("seq_idx"), "totalbases", "totalreads")
    outputs = links.select("run_idx", "seq_idx").join(seqs, "seq_idx").drop("seq_idx")
    totals = totals_table(cat.spark, out_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        totals.merge(batch.join(runs, "run_idx"), batch_id)

    writer = outputs.writeStream.foreachBatch(update) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_yield(cat: Catalog, out_dir: str) -> DataFrame:
    """The yield of every (group, library) so far: its totals, multiplied by
    the number of people who started the library."""
    sums = totals_table(cat.spark, out_dir).rows()
    weights = library_attributes(cat).select("library_idx", "weight")
    weighted = sums.join(weights, "library_idx").select(
        *KEY, *[(F.col(c) * F.col("weight")).cast(TOTALS_SCHEMA[c].dataType).alias(c) for c in SUMS])
    return yield_columns(weighted)


def run_from_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stream the catalog's seq and rawdata tables through to the end and
    return the yield kept."""
    base = catalog_dir.rstrip("/")
    cat = Catalog(spark, base)
    out_dir = scratch_folder(spark, "library_yield_stream")
    query = start(cat, read_stream(spark, f"{base}/seq.parquet", SEQ),
                  read_stream(spark, f"{base}/rawdata.parquet", RAWDATA), out_dir)
    query.awaitTermination()
    return current_yield(cat, out_dir)

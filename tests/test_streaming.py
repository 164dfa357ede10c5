"""Streaming jobs: arrival in several batches, and a restart, give the batch
result exactly once."""

from __future__ import annotations

import pathlib
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqlab.operators import transfer
from seqlab.sources.catalog import load_catalog
from seqlab.sources.schemas import MANIFEST_RECORD, RAWDATA, RAWDATA_FILE, SEQ
from seqlab.streaming import library_yield_stream, rawdata_file_arrivals_stream
from seqlab.streaming import transfer_plan_stream
from seqlab.streaming.common import read_stream
from seqlab.streaming.keyed_table import KeyedTable
from seqlab.plans import reporting, transfers
from tests.compare import spark_rows


def _split(df, folder, parts, order):
    """Write a small table as ``parts`` files that arrive one after another."""
    n = df.count()
    ranked = df.withColumn("_i", F.row_number().over(Window.orderBy(*order)) - 1)
    for p in range(parts):
        lo, hi = n * p // parts, n * (p + 1) // parts
        chunk = ranked.filter((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk{p:03d}")
    return folder


def _forget_last_batch(out):
    """Make the next start run the last batch again, as after a crash between its output and its commit."""
    commits = pathlib.Path(out, "_checkpoint", "commits")
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for path in (commits / str(last), commits / f".{last}.crc"):
        path.unlink(missing_ok=True)


def test_transfer_plan_stream_in_batches_and_restart(spark, small_dir):
    cat = load_catalog(spark, small_dir)
    staged = _split(cat.manifest_record, tempfile.mkdtemp(prefix="run-stage-"), 4,
                    ["manifest", "record_no"])
    src = tempfile.mkdtemp(prefix="run-src-")
    out = tempfile.mkdtemp(prefix="run-out-")
    # The first half arrives, the job stops; the rest arrives and the job is
    # restarted from its checkpoint: no line may be lost or repeated.
    for part in range(4):
        spark.read.parquet(f"{staged}/chunk{part:03d}").write.parquet(f"{src}/chunk{part:03d}")
        if part in (1, 3):
            stream = read_stream(spark, src, MANIFEST_RECORD, max_files_per_trigger=1)
            transfer_plan_stream.start(stream, out, "deliver", "xfer.example").awaitTermination()
    got = spark_rows(transfer_plan_stream.current_plan(spark, out))
    want = spark_rows(transfers.transfer_plan(spark, small_dir))
    assert got == want


def test_transfer_plan_stream_stores_fewer_files_than_manifests(spark):
    manifests = 600
    src, out = tempfile.mkdtemp(prefix="run-src-"), tempfile.mkdtemp(prefix="run-out-")
    records = spark.range(manifests).selectExpr("concat('m', id) AS manifest", "1 AS record_no", "'S1' AS target_info", "'h:/v\nbad' AS data_cell", "'' AS remark")
    records.write.parquet(f"{src}/records")
    transfer_plan_stream.start(read_stream(spark, src, MANIFEST_RECORD), out, "deliver", "xfer.example").awaitTermination()
    assert transfer_plan_stream.current_plan(spark, out).count() == 2 * manifests
    assert transfer_plan_stream.current_rejects(spark, out).count() == manifests
    assert len([f for part in ("records", "plan", "rejects") for f in pathlib.Path(out, part).rglob("*.parquet")]) < manifests


def test_library_yield_stream_late_rows(spark, small_dir):
    cat = load_catalog(spark, small_dir)
    seq_src = _split(cat.seq, tempfile.mkdtemp(prefix="run-seq-"), 3, ["created_at", "idx"])
    # Raw-data links arrive in reverse order, so many come before their seq.
    rd_src = _split(cat.rawdata, tempfile.mkdtemp(prefix="run-rd-"), 3,
                    ["created_at", "fk_seq_idx"])
    src = tempfile.mkdtemp(prefix="run-src-")
    out = tempfile.mkdtemp(prefix="run-out-")
    # The job stops after two of three parts and starts again, running its last batch twice.
    for seq_part, rd_part in ((0, 2), (1, 1), (2, 0)):
        spark.read.parquet(f"{seq_src}/chunk{seq_part:03d}").write.parquet(f"{src}/seq/chunk{seq_part:03d}")
        spark.read.parquet(f"{rd_src}/chunk{rd_part:03d}").write.parquet(f"{src}/rd/chunk{rd_part:03d}")
        if seq_part:
            library_yield_stream.start(
                cat, read_stream(spark, f"{src}/seq", SEQ, max_files_per_trigger=1),
                read_stream(spark, f"{src}/rd", RAWDATA, max_files_per_trigger=1), out).awaitTermination()
        if seq_part == 1:
            _forget_last_batch(out)
    got = spark_rows(library_yield_stream.current_yield(cat, out))
    want = spark_rows(reporting.library_yield(spark, small_dir))
    assert got == want
    totals = library_yield_stream.totals_table(spark, out).rows()
    assert totals.select("analysis_group_idx", "library_idx").distinct().count() == totals.count() == sum(want.values())


def test_keyed_table_merges_replays_and_drops_old_versions(spark, tmp_path):
    schema = StructType.fromDDL("k long, v long")
    add_up = lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v"))
    table = lambda: KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], add_up)
    batches = [[(1, 5), (1, 1), (2, 7)], [], [(1, 10), (None, 3)], [(1, 100)], [(3, 4), (None, 1)]]
    first, expected = table(), {}
    assert first.rows().count() == 0
    for number, batch in enumerate(batches):
        if number == 4:
            first = table()  # a restart runs the batch before it again
            first.merge(spark.createDataFrame(batches[3], schema), 3)
        first.merge(spark.createDataFrame(batch, schema), number)
        for k, v in batch:
            expected[k] = expected.get(k, 0) + v
        assert {r.k: r.v for r in first.rows().collect()} == expected
    versions = {p.parent.name: 0 for p in tmp_path.glob("t/bucket=*/batch_id=*")}
    for p in tmp_path.glob("t/bucket=*/batch_id=*"):
        versions[p.parent.name] += 1
    assert max(versions.values()) == 2


def test_file_arrivals_stream(spark, small_dir):
    cat = load_catalog(spark, small_dir)
    src = _split(cat.rawdata_file, tempfile.mkdtemp(prefix="run-files-"), 3,
                 ["modified_at", "directory", "name"])
    out = tempfile.mkdtemp(prefix="run-out-")
    for _ in range(2):  # the second start runs the last batch again
        rawdata_file_arrivals_stream.start(
            cat.manifest_record, read_stream(spark, src, RAWDATA_FILE, max_files_per_trigger=1), out).awaitTermination()
        _forget_last_batch(out)
    got = spark_rows(rawdata_file_arrivals_stream.current_selection(spark, out))
    want = spark_rows(transfer.transfer_file_selection(cat.manifest_record, cat.rawdata_file))
    assert got == want


def test_library_yield_stream_repeated_links_add_once(spark, small_dir):
    cat = load_catalog(spark, small_dir)
    seq_src = _split(cat.seq, tempfile.mkdtemp(prefix="run-seq-"), 2, ["created_at", "idx"])
    rd_src = _split(cat.rawdata, tempfile.mkdtemp(prefix="run-rd-"), 2,
                    ["created_at", "fk_seq_idx"])
    # The first chunk of links arrives a second time, as a file of its own.
    spark.read.parquet(f"{rd_src}/chunk000").write.parquet(f"{rd_src}/chunk002")
    out = tempfile.mkdtemp(prefix="run-out-")
    q = library_yield_stream.start(
        cat, read_stream(spark, seq_src, SEQ, max_files_per_trigger=1),
        read_stream(spark, rd_src, RAWDATA, max_files_per_trigger=1), out)
    q.awaitTermination()
    got = spark_rows(library_yield_stream.current_yield(cat, out))
    want = spark_rows(reporting.library_yield(spark, small_dir))
    assert got == want

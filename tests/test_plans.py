"""Plan properties: no Python UDFs, no Cartesian products, filters reaching
the scans; and a report on some groups equals those groups' rows of the
report on all."""

from __future__ import annotations

import pytest

from seqlab.operators import report
from seqlab.plans import quality, reporting, transfers
from seqlab.sources.catalog import load_catalog
from tests.compare import spark_rows

BATCH_JOBS = [
    *[getattr(reporting, n) for n in ("delivery_report", "merged_delivery_reports",
                                      "library_qc_summary", "run_facts", "library_yield")],
    *[getattr(transfers, n) for n in ("transfer_plan", "transfer_file_selection",
                                      "missing_rawdata_files", "storage_usage_by_volume")],
    *[getattr(quality, n) for n in ("flow_cell_qc", "index_collisions", "catalog_snapshot_load",
                                    "dangling_references", "pending_libraries",
                                    "approx_q30_quantiles_by_kit", "planned_output_calibration")],
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _under(plan: str, step: str) -> list[str]:
    """Each step of the plan whose line holds ``step``, with all that feeds it."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    ends = {at: next((i for i in range(at + 1, len(lines)) if depth[i] <= depth[at]), len(lines))
            for at, line in enumerate(lines) if step in line}
    return ["".join(lines[at:end]) for at, end in ends.items()]


@pytest.fixture
def plans(spark, monkeypatch):
    """The plans of everything checkpointed during a test: a plan after a
    checkpoint no longer shows what came before it."""
    seen = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint

    def recorded(df, *args, **kwargs):
        seen.append(_plan(df))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    return seen


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_udf_no_cartesian(spark, small_dir, plans, job):
    plans.append(_plan(job(spark, small_dir)))
    assert any("FileScan parquet" in plan for plan in plans)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "PythonUDF"):
        assert not any(bad in plan for plan in plans), bad


def test_filters_reach_the_scans(spark, small_dir):
    plan = _plan(reporting.run_facts(spark, small_dir))
    assert "EqualTo(is_use,1)" in plan
    assert "EqualTo(is_pure,0)" in plan
    assert "EqualTo(rawdata_group.is_final,1)" in plan
    # The facts need only seq ids: no counter column is read.
    assert "totalbases" not in plan


def test_report_on_some_groups_equals_their_rows(spark, small_dir):
    cat = load_catalog(spark, small_dir)
    full = report.delivery_report(cat)
    ids = [r.analysis_group_idx for r in
           full.select("analysis_group_idx").distinct().orderBy("analysis_group_idx").limit(3)
           .collect()]
    alone = report.delivery_report(report.select_groups(cat, ids))
    assert spark_rows(alone) == spark_rows(full.filter(full.analysis_group_idx.isin(ids)))


def test_partition_count_changes_nothing(spark, small_dir):
    before = spark_rows(reporting.library_qc_summary(spark, small_dir))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(reporting.library_qc_summary(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_plan_ignores_input_order(spark, small_dir):
    from pyspark.sql import functions as F

    from seqlab.operators import transfer

    records = load_catalog(spark, small_dir).manifest_record
    shuffled = records.orderBy(F.rand(5)).repartition(5)
    a = transfer.transfer_plan(records, "u", "h", ".gz")
    b = transfer.transfer_plan(shuffled, "u", "h", ".gz")
    assert spark_rows(a) == spark_rows(b)


#: Jobs that match manifests' copy steps with stored files.
FILE_MATCHES = [
    transfers.misdirected_transfer_files,
    transfers.missing_rawdata_files,
    transfers.sample_data_trace,
    transfers.transfer_file_selection,
    transfers.transfer_volume_per_manifest,
]


@pytest.mark.parametrize("job", FILE_MATCHES, ids=[j.__name__ for j in FILE_MATCHES])
def test_copy_steps_are_never_broadcast(spark, small_dir, job):
    """Steps take far more room than the manifests by whose stored size Spark would choose to broadcast them."""
    for below in _under(_plan(job(spark, small_dir)), "BroadcastExchange"):
        assert "posexplode" not in below


def test_stored_copy_steps_are_never_broadcast(spark, small_dir):
    """The stream of listed files keeps its steps in the checkpoint folder."""
    from seqlab.operators.transfer import copy_steps, match_files

    cat = load_catalog(spark, small_dir)
    assert "BroadcastExchange" not in _plan(match_files(copy_steps(cat.manifest_record).checkpoint(), cat.rawdata_file))


def test_report_metrics_are_not_shuffled_by_run_or_library(spark, small_dir):
    """Once a seq's counters are joined they are only aggregated; the narrow tables come to them."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as on large tables
    try:
        plan = _plan(report.report_rows(load_catalog(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    for key in ("run_idx", "library_idx"):
        shuffled = _under(plan, f"Exchange hashpartitioning({key}#")
        assert shuffled and not any("totalbases" in below for below in shuffled)

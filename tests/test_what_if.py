"""Flow cell failures and order progress, worked out by hand on small labs made up for the tests."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seqlab.operators.flow_cells import flow_cell_failure_impact
from seqlab.operators.lineage import library_attributes, rollup_facts
from seqlab.operators.order_progress import ordered_output_reached
from seqlab.operators.summary import library_sums, quality_columns
from seqlab.plans.reporting import requested_delivery_reports
from tests.builders import T0, catalog


def _lab(spark, outputs, library_output=None, starters=("a",)):
    """One library; ``outputs`` are (flow cells, layout, bases, good R1 bases, good R2 bases, hours after T0) of one run and seq each."""
    runs, seqs, links = [], [], []
    for i, (cells, read, bases, r1, r2, hours) in enumerate(outputs):
        runs.append(dict(idx=i, lane=1, is_use=1, run_groups=[dict(idx=c, read=read, flow_cell_id=str(c), status="완료") for c in cells]))
        seqs.append(dict(idx=i, readlength_1=100, readlength_2=100, totalbases=bases, totalreads=1, n_count=0, q30_more_bases_R1=r1,
                         q30_more_bases_R2=r2, q20_more_bases_R1=r1, q20_more_bases_R2=r2, created_at=T0 + timedelta(hours=hours)))
        links.append(dict(fk_run_idx=i, fk_seq_idx=i, rawdata_group=dict(idx=1, is_final=1), rawdata_path=dict(idx=1, path="/p", server_ip="h"),
                          created_at=T0))
    return catalog(
        spark, analysis_group=[dict(idx=1, fk_service_idx=1, analysis_idxs=[1])], service=[dict(idx=1, fk_project_idx=1, descriptors=[])],
        analysis=[dict(idx=1, fk_library_idx=1, is_pure=0, run_idxs=list(range(len(runs))))],
        library=[dict(idx=1, fk_sample_idx=1, is_pure=1, library_groups=[dict(idx=1, started_by=s) for s in starters], sample_qc_idxs=[],
                      library_output=library_output)],
        sample=[dict(idx=1, sample_qc_idxs=[])], run=runs, seq=seqs, rawdata=links)


def test_each_flow_cell_taken_out(spark):
    # Cell 1 sets the layout to single-end, so bad R2 bases count against R1 only; without it cell 2's paired layout fails them.
    lab = _lab(spark, [([1], "SE100", 2000, 1000, 1000, 0), ([2], "PE100", 2000, 990, 100, 0), ([2, 3], "PE100", 200, 100, 100, 0),
                       ([4], "PE100", None, None, None, 0)], starters=("a", None))
    found = sorted(tuple(r) for r in flow_cell_failure_impact(lab).collect())
    # Of all: R1 (1000 + 990 + 2 * 100) / 2200, R2 over R1 bases (1000 + 100 + 2 * 100) / 2200; only R1 decides when single-end.
    assert found == [(1, 1, 1, 4000, 4800, "합격", "불합격", True), (2, 1, 1, 4400, 4400, "합격", "합격", False),
                     (3, 1, 1, 400, 8400, "합격", "합격", False), (4, 1, 1, None, 8800, "합격", "합격", False)]


def test_only_flow_cell(spark):
    assert [tuple(r) for r in flow_cell_failure_impact(_lab(spark, [([7], "PE100", 200, 100, 100, 0)])).collect()] == [
        (7, 1, 1, 200, None, "합격", None, True)]


def test_equals_a_rollup_with_the_flow_cell_marked_failed(spark):
    outputs = [([1 + i % 3], ("PE100", "SE100")[i % 2], 1000 + i, 380 + 13 * i, 470 + i, i) for i in range(9)]
    lab = _lab(spark, outputs)
    found = {r.run_group_idx: (r.left_bases, r.qc_result_without) for r in flow_cell_failure_impact(lab).collect()}
    for cell in (1, 2, 3):
        failed = F.transform("run_groups", lambda e: e.withField("status", F.when(e["idx"] == cell, "실패").otherwise(e["status"])))
        without = lab.with_tables(run=lab.run.withColumn("run_groups", failed))
        row = quality_columns(library_sums(rollup_facts(without), library_attributes(without))).first()
        assert found[cell] == (row.totalbases, row.qc_result)


@pytest.mark.parametrize("rows_per_part", [3, 2000])
def test_order_reached_among_many_arrivals(spark, rows_per_part):
    # 0.1 Gb an hour from hour 0, and two outputs at hour 14 of 0.2 Gb together: 1.6 Gb are there then, not after one of them.
    hours = [*range(14), 14, 14, *range(15, 30)]
    lab = _lab(spark, [([1], "PE100", 100_000_000, 1, 1, h) for h in reversed(hours)], Decimal("1.5000"))
    row = ordered_output_reached(lab, rows_per_part).first()
    assert tuple(row) == (1, 1, Decimal("1.5000"), T0, T0 + timedelta(hours=14), 16, 1_500_000_000)


@pytest.mark.parametrize("ordered,reached", [(None, None), ("9.0000", None), ("0.4000", 1), ("0.4001", None)])
def test_order_not_reached(spark, ordered, reached):
    lab = _lab(spark, [([1], "PE100", 200_000_000, 1, 1, 0), ([1], "PE100", None, 1, 1, 1)], ordered and Decimal(ordered), ("a", "b"))
    row = ordered_output_reached(lab).first()
    assert (row.first_output_at, row.reached_at, row.seqs_needed, row.later_bases) == (
        T0, *((T0, 1, 0) if reached else (None, None, None)))


def test_reports_on_request(spark, small_dir):
    from seqlab.plans.reporting import expand_merged_groups

    merged = expand_merged_groups(spark, small_dir).where("status = 'child'").select("requested_idx").distinct().limit(2).collect()
    ids = [r.requested_idx for r in merged]
    wanted = {(r.requested_idx, r.analysis_group_idx) for r in expand_merged_groups(spark, small_dir).where("status = 'child'").collect()
              if r.requested_idx in ids}
    found = {(r.requested_idx, r.analysis_group_idx) for r in requested_delivery_reports(spark, small_dir, [*ids, ids[0]]).collect()}
    assert found and found <= wanted

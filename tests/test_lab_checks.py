"""Sequencing, catalog and merge-list checks against values worked out by hand
on a small lab made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from seqlab.operators import audit, graph, sequencing
from tests.builders import T0, catalog


def _run(idx, lane, use, i7, i5, cells, index_i7=None):
    index = dict(idx=idx, i7_sequence=index_i7) if index_i7 else None
    return dict(idx=idx, lane=lane, is_use=use, used_i7_sequence=i7, used_i5_sequence=i5, library_index=index,
                run_groups=[dict(idx=c, read="PE150", flow_cell_id=f"FC{c}", status="완료") for c in cells])


def _seq(idx, bases, r1, r2):
    return dict(idx=idx, readlength_1=150, readlength_2=150, totalbases=bases, totalreads=bases // 100,
                q30_more_bases_R1=r1, q30_more_bases_R2=r2, created_at=T0)


def _link(run, seq, final, path):
    return dict(fk_run_idx=run, fk_seq_idx=seq, rawdata_group=dict(idx=final, is_final=final),
                rawdata_path=dict(idx=path, path=f"/{path}", server_ip="h"), created_at=T0)


@pytest.fixture(scope="module")
def lab(spark):
    """Seq 100 of run 1 lies at two paths, run 3 is on two flow cells, run 4 was discarded."""
    return catalog(
        spark,
        analysis_group=[dict(idx=1, fk_service_idx=1, fk_auto_delivery_group_idx=5, analysis_idxs=[1])],
        service=[dict(idx=1, fk_project_idx=1, descriptors=[])],
        analysis=[dict(idx=1, fk_library_idx=1, is_pure=0, run_idxs=[1, 2, 3, 9])],
        library=[dict(idx=1, fk_sample_idx=1, is_pure=1, library_groups=[dict(idx=1, started_by=None)], sample_qc_idxs=[])],
        sample=[dict(idx=1, delivery_name="s", sample_qc_idxs=[])],
        run=[_run(1, 1, 1, "ACGT", None, [1], "acgt "), _run(2, 1, 1, " acgt", None, [1], "TTTT"),
             _run(3, 2, 1, "GGGG", "AA", [1, 2]), _run(4, 2, 0, "GGGG", "AA", [1])],
        seq=[_seq(100, 1000, 400, 400), _seq(101, 3000, 1200, 1500), _seq(102, 500, 1, 1)],
        rawdata=[_link(1, 100, 1, 1), _link(1, 100, 1, 2), _link(1, 102, 0, 1), _link(2, 102, 0, 1),
                 _link(3, 101, 1, 1), _link(4, 101, 1, 1)],
        auto_delivery_group_detail=[dict(fk_auto_delivery_group_idx=5, fk_library_idx=i) for i in (1, 77, 77)])


# (job, rows without regard to order)
EXPECTED = [
    (sequencing.flow_cell_qc, [(1, "FC1", "PE150", "완료", 2, 2, 4000, 40, Decimal("87.5")),
                               (2, "FC2", "PE150", "완료", 1, 1, 3000, 30, Decimal("90.0"))]),
    (sequencing.lane_yield, [(1, 1, 1, 1000, 10, 0.25), (1, 2, 1, 3000, 30, 0.75), (2, 2, 1, 3000, 30, 1.0)]),
    (sequencing.index_collisions, [(1, 1, "ACGT", None, 2, [1, 2])]),
    (sequencing.barcode_mismatches, [(2, " acgt", "TTTT", None, None, False, True)]),
    (sequencing.missing_final_rawdata, [(2, 1, "not final")]),
    (sequencing.superseded_rawdata, [(1, 1, 1, 500)]),
    (sequencing.daily_sequencing_output, [(T0.date(), 3, 4500, 45, 0)]),
    (audit.double_counted_seq, [(1, 1, 100, 2, 2, 1, 1, 1000), (1, 1, 101, 2, 1, 2, 1, 3000)]),
    (audit.approx_distinct_libraries_per_flow_cell, [(1, 1), (2, 1)]),
    (audit.orphan_delivery_lines, [(1, 77, 2, False)]),
]


@pytest.mark.parametrize("job,rows", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_lab_checks(lab, job, rows):
    assert sorted(map(tuple, job(lab).collect()), key=str) == sorted(rows, key=str)


def test_dangling_references(lab):
    found = {r.reference: (r.missing, r.distinct_missing) for r in audit.dangling_references(lab).collect()}
    broken = {name: counts for name, counts in found.items() if counts != (0, 0)}
    assert broken == {"analysis.run_idxs": (1, 1), "auto_delivery_group_detail.fk_library_idx": (2, 1)}


@pytest.mark.parametrize("table", ["sample", "person_project"])
def test_table_profile_counts_keys_and_rows(spark, table):
    key, text = ("idx", "delivery_name") if table == "sample" else ("fk_project_idx", "customer_class")
    rows = [{key: i, text: t} for i, t in [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "c"), (None, "c")]]
    cat = catalog(spark, **{table: rows})
    assert tuple(audit.table_profile(table, cat.table(table)).first()) == (table, 6, 2, 3, 2)
    assert tuple(audit.table_profile(table, cat.table(table).limit(0)).first()) == (table, 0, 0, 0, 0)


def test_merge_lists_are_followed_to_their_leaves(spark):
    lists = {10: "20, 30", 20: "40,x42", 30: "", 40: "20", 50: "30\n", 60: "10,999"}
    cat = catalog(spark, analysis_group=[dict(idx=i, merge_analysis_group_indexes=t) for i, t in lists.items()])
    # 20 and 40 name each other and so have no leaf; "30\n" is no number and 999 no group.
    assert sorted(map(tuple, graph.merge_group_closure(cat).collect())) == [(10, 30, 1), (60, 30, 2)]

"""The catalog folded from normalised tables, on a small lab made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from seqlab.functions.text import PASS
from seqlab.operators import report, summary
from seqlab.sources.catalog import published_catalog, write_snapshot
from seqlab.sources.relational import RELATIONAL_TABLES, fold_tables

SEQ_COLUMNS = ("idx bigint, readlength string, readlength_1 int, readlength_2 int, totalbases bigint, totalreads bigint, n_count bigint, "
               "q30_more_bases_R1 bigint, q30_more_bases_R2 bigint, q20_more_bases_R1 bigint, q20_more_bases_R2 bigint, "
               "q30_more_reads_R1 bigint, q30_more_reads_R2 bigint, q20_more_reads_R1 bigint, q20_more_reads_R2 bigint")


def _lab(spark):
    """Library 1 came from samples 1 and 2 through QC record 5, library 2 straight from sample 3;
    run 20's flow cell failed, and service 9 has no project."""
    rows = {
        "project": ("idx bigint", [(1,)]),
        "person_project": ("fk_project_idx bigint, relation_customer string, customer_class string", [(1, "고객", "B"), (1, "담당", "S")]),
        "service": ("idx bigint, fk_project_idx bigint", [(1, 1), (9, 7)]),
        "service_descriptor": ("fk_service_idx bigint, fk_service_descriptor_template_idx bigint, value string", [(1, 1, "Mouse"), (1, 2, "10 Gb"), (1, 99, "?")]),
        "service_descriptor_template": ("idx bigint, domain string", [(1, "Species"), (2, "Service_output")]),
        "analysis_group": ("idx bigint, fk_service_idx bigint, fk_auto_delivery_group_idx bigint, merge_analysis_group_indexes string", [(1, 1, 1, None), (2, 9, 2, None)]),
        "analysis_analysis_group": ("fk_analysis_group_idx bigint, fk_analysis_idx bigint", [(1, 1), (1, 1), (1, 2), (2, 1)]),
        "analysis": ("idx bigint, fk_library_idx bigint, fk_sample_idx bigint, is_pure int", [(1, 1, None, 0), (2, 2, None, 0)]),
        "auto_delivery_group": ("idx bigint", [(1,)]),
        "auto_delivery_group_detail": ("fk_auto_delivery_group_idx bigint, fk_library_idx bigint, request_trimming string, request_read string, status string",
                                       [(1, 1, "no", "PE150", "완료"), (1, 2, "no", "PE150", "대기"), (2, 1, "no", "PE150", "대기")]),
        "library": ("idx bigint, fk_sample_idx bigint, name string, kit string, alias_kit string, is_pure int, library_output decimal(18,4), "
                    "request_library_size int, library_size int, expected_completion_at timestamp_ntz",
                    [(1, None, "A", None, "alias", 0, Decimal(5), 300, 310, None), (2, 3, "B", "own", None, 1, Decimal(5), 300, 320, None)]),
        "library_library_group": ("fk_library_idx bigint, fk_library_group_idx bigint", [(1, 1), (2, 1), (2, 2)]),
        "library_group": ("idx bigint, started_by string", [(1, "kim"), (2, "lee")]),
        "library_index": ("idx bigint, kit string, i7_name string, i5_name string, i7_sequence string, i5_sequence string", [(1, "indexed", "a", "b", "AC", "GT")]),
        "sample": ("idx bigint, delivery_name string", [(1, "s1"), (2, "s2"), (3, "s3")]),
        "sample_qc": ("idx bigint", [(5,)]),
        "sample_qc_library": ("fk_sample_qc_idx bigint, fk_library_idx bigint", [(5, 1), (6, 1)]),
        "sample_sample_qc": ("fk_sample_idx bigint, fk_sample_qc_idx bigint", [(2, 5), (1, 5), (3, 6)]),
        "run": ("idx bigint, fk_library_index_idx bigint, name string, lane int, is_use int, used_i7_sequence string, used_i5_sequence string, "
                "planned_output decimal(18,4), add_output decimal(18,4), r1_report_path string, r2_report_path string",
                [(10, 1, "r", 1, 1, None, None, Decimal(1), None, "r1", "r2"), (11, None, "r", 2, 1, None, None, Decimal(1), None, "r1", "r2"),
                 (20, None, "r", 3, 1, None, None, Decimal(1), None, "r1", "r2")]),
        "run_analysis": ("fk_run_idx bigint, fk_analysis_idx bigint", [(10, 1), (11, 2), (20, 1)]),
        "run_run_group": ("fk_run_idx bigint, fk_run_group_idx bigint", [(10, 1), (11, 1), (20, 2)]),
        "run_group": ("idx bigint, read string, flow_cell_id string, status string", [(1, "PE150", "FC1", "완료"), (2, "PE150", "FC2", "실패")]),
        "rawdata": ("fk_run_idx bigint, fk_rawdata_group_idx bigint, fk_seq_idx bigint, fk_rawdata_path_idx bigint",
                    [(10, 1, 100, 1), (11, 1, 101, 1), (20, 1, 102, 1), (10, 2, 102, 1), (10, 1, 102, 77)]),
        "rawdata_group": ("idx bigint, is_final int", [(1, 1), (2, 0)]),
        "rawdata_path": ("idx bigint, path string, server_ip string", [(1, "/v", "h")]),
        "seq": (SEQ_COLUMNS, [(i, "150", 150, 150, 2_000_000_000, 10, 0, 900_000_000, 850_000_000, 950_000_000, 950_000_000, 1, 1, 1, 1) for i in (100, 101, 102)]),
    }
    assert set(rows) == set(RELATIONAL_TABLES)
    return {name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()}


def test_delivery_report_from_normalised_tables(spark):
    cat = fold_tables(_lab(spark))
    rows = {r.library_name: r for r in report.delivery_report(cat).collect()}
    assert set(rows) == {"A", "B"}
    a, b = rows["A"], rows["B"]
    assert (a.delivery_name_array, a.kit_array, a.real_output, a.qc_result) == ("s1,s2", "indexed", "2.00", PASS)
    # Two people started library B, so its one output counts twice.
    assert (b.delivery_name_array, b.kit_array, b.real_output) == ("s3", "own", "4.00")
    assert {(r.species, r.service_output) for r in rows.values()} == {("Mouse", "10 Gb")}
    assert [(r.classes, r.top_class) for r in summary.project_customer_classes(cat).collect()] == [("B", "B")]


def test_snapshot_of_folded_tables(spark, tmp_path):
    cat = fold_tables(_lab(spark))
    write_snapshot(cat, str(tmp_path), tables=cat.given())
    assert published_catalog(spark, str(tmp_path)).run.count() == 3


def test_repeated_attribute_stays_a_conflict(spark):
    lab = _lab(spark)
    lab["service_descriptor"] = lab["service_descriptor"].unionByName(lab["service_descriptor"])
    assert [r.conflict for r in summary.service_attributes(fold_tables(lab)).collect()] == [True]


def test_missing_tables_and_columns_fail(spark):
    lab = _lab(spark)
    with pytest.raises(ValueError, match="kit"):
        fold_tables({**lab, "library": lab["library"].drop("kit")})
    del lab["seq"]
    with pytest.raises(ValueError, match="seq"):
        fold_tables(lab)

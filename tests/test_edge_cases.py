"""Hand-computed cases for rates, verdicts, lists, labels and merge lists."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seqlab.functions.numeric import format_fixed, ratio
from seqlab.functions.text import lane_label, top_customer_class
from seqlab.operators import lineage, report, summary
from tests.builders import T0, catalog, one_library

D = Decimal

# (read, totalbases, lengths, Q30 bases, Q20 bases, Q30 rates, Q20 rates, verdict)
RATE_CASES = [
    ("PE150", 2000, (150, 150), (800, 800), (900, 900), ("80.0", "80.0"), ("90.0", "90.0"), "합격"),
    ("PE150", 20000000, (150, 150), (8000000, 7999999), (9000000, 9000000),
     ("80.0", "79.9"), ("90.0", "90.0"), "불합격"),
    ("PE150", 2000, (150, 150), (850, 850), (899, 950), ("85.0", "85.0"), ("89.9", "95.0"), "불합격"),
    ("PE", 1200, (30, 90), (270, 720), (285, 810), ("90.0", "80.0"), ("95.0", "90.0"), "합격"),
    ("SE50", 1000, (50, 0), (850, 0), (950, 0), ("85.0", "0.0"), ("95.0", "0.0"), "합격"),
    (None, 2000, (150, 150), (850, 100), (950, 100), ("85.0", "10.0"), ("95.0", "10.0"), "합격"),
    ("PE150", 1000, (150, 0), (850, 0), (950, 0), ("85.0", None), ("95.0", None), "불합격"),
    ("SE50", 1000, (50, None), (850, None), (950, None), (None, None), (None, None), "불합격"),
    ("PE150", 0, (150, 150), (0, 0), (0, 0), (None, None), (None, None), "불합격"),
    ("PE150", None, (150, 150), (None, None), (None, None), (None, None), (None, None), None),
]


def _dec(v):
    return None if v is None else D(v)


@pytest.mark.parametrize("case", RATE_CASES, ids=[f"case{i}" for i in range(len(RATE_CASES))])
def test_rates_and_verdict(spark, case):
    read, tb, rl, q30, q20, q30_rates, q20_rates, verdict = case
    cat = one_library(spark, read=read, totalbases=tb, rl=rl, q30=q30, q20=q20)
    sums = summary.library_sums(lineage.rollup_facts(cat), lineage.library_attributes(cat))
    row = summary.quality_columns(sums).collect()[0]
    assert (row.q30_more_bases_rate_r1, row.q30_more_bases_rate_r2) == tuple(map(_dec, q30_rates))
    assert (row.q20_more_bases_rate_r1, row.q20_more_bases_rate_r2) == tuple(map(_dec, q20_rates))
    assert row.qc_result == verdict


def test_lowest_run_group_decides_layout(spark):
    # Run group 100 is single-end, run group 200 paired: the single-end rule applies.
    cat = one_library(spark, read="SE50", extra_runs=[(11, 200, "PE150")])
    row = summary.library_sums(lineage.rollup_facts(cat), lineage.library_attributes(cat)) \
        .collect()[0]
    assert row.paired is False


def test_fixed_formatting_rounds_halves_up(spark):
    df = spark.createDataFrame([(D("1234.505"),), (D("0.125"),), (D("0"),)], "v decimal(18,4)")
    assert [r[0] for r in df.select(format_fixed(F.col("v"))).collect()] == \
        ["1,234.51", "0.13", "0.00"]


def test_exact_ratio_near_threshold(spark):
    # 7999999/10000000 is just under 0.8: truncation must not round it up.
    df = spark.createDataFrame([(7999999, 10000000)], "a long, b long")
    r = df.select(ratio(F.col("a"), F.col("b"), 2, "truncate").alias("r")).collect()[0].r
    assert r == D("0.79")


def test_lane_label_keeps_space_without_r2(spark):
    df = spark.createDataFrame([("FC1", 3, " "), ("FC1", 4, "x"), (None, 1, "x")],
                               "fc string, lane int, r2 string")
    got = [r[0] for r in df.select(lane_label(F.col("fc"), F.col("lane"), F.col("r2"))).collect()]
    assert got == ["FC1 Lane3: R1 ", "FC1 Lane4: R1 R2", None]


def test_top_customer_class(spark):
    df = spark.createDataFrame([("A,B",), ("AS",), ("없음",), ("X",), (None,), ("a",)], "c string")
    got = [r[0] for r in df.select(top_customer_class(F.col("c"))).collect()]
    assert got == ["A", "S", "없음", "unknown", "unknown", "A"]


def test_ordered_distinct_list(spark):
    # Values ordered by another key, each at its smallest key, NULL key first;
    # a run without an index kit takes the library's kit ("a" here, at key 0).
    facts = spark.createDataFrame(
        [(1, 1, k, v) for k, v in [(1, "b"), (2, "a"), (3, "b"), (None, "n"), (0, None)]],
        "analysis_group_idx long, library_idx long, library_index_idx long, index_kit string")
    libraries = spark.createDataFrame([(1, 1, "a")], "library_idx long, weight int, library_kit string")
    facts = facts.select("*", F.lit(None).cast("string").alias("readlength"),
                         F.lit(1).cast("long").alias("seq_idx"),
                         F.lit(None).cast("string").alias("flow_cell_id"),
                         F.lit(None).cast("int").alias("lane"),
                         F.lit(None).cast("string").alias("r2_report_path"),
                         F.lit(1).cast("long").alias("run_group_idx"),
                         F.lit(None).cast("string").alias("server_ip"),
                         F.lit(None).cast("string").alias("path"),
                         F.lit(1).cast("long").alias("rawdata_path_idx"))
    row = summary.library_lists(facts, libraries).collect()[0]
    assert row.kit_array == "n,a,b"
    assert row.readlength_array is None


def test_merge_list_expansion(spark):
    groups = [dict(idx=i, fk_service_idx=1, analysis_idxs=[], created_at=T0,
                   merge_analysis_group_indexes=m)
              for i, m in [(1, None), (2, ""), (3, "11, 12,11"), (4, "11,x"), (11, None),
                           (12, "99")]]
    cat = catalog(spark, analysis_group=groups)
    rows = {(r.requested_idx, r.position): (r.token, r.analysis_group_idx, r.status)
            for r in report.expand_merged_groups(cat).collect()}
    assert rows[(1, 0)] == (None, 1, "self")
    assert rows[(2, 0)] == (None, 2, "self")
    assert rows[(3, 1)] == ("11", 11, "child")
    assert rows[(3, 2)] == ("12", 12, "child")
    assert rows[(3, 3)] == ("11", 11, "repeat")
    assert rows[(4, 2)] == ("x", None, "bad")
    assert rows[(12, 1)] == ("99", None, "unknown")


def test_connected_components_long_chain(spark):
    from seqlab.operators.graph import connected_components

    # A chain 0-1-2-...-199 plus a separate pair: two components.
    edges = [(i, i + 1) for i in range(199)] + [(1000, 1001)]
    df = spark.createDataFrame(edges, "u long, v long")
    labels = {r.node: r.label for r in connected_components(df).collect()}
    assert {labels[i] for i in range(200)} == {0}
    assert labels[1000] == labels[1001] == 1000


def test_merged_reports_and_skipped_requests(spark):
    # Group 1 lists itself, a group without lines, an unknown id and junk.
    groups = [dict(idx=1, fk_service_idx=1, fk_auto_delivery_group_idx=5, analysis_idxs=[],
                   created_at=T0, merge_analysis_group_indexes="1, 2,77,x9"),
              dict(idx=2, fk_service_idx=1, fk_auto_delivery_group_idx=None, analysis_idxs=[],
                   created_at=T0)]
    cat = catalog(spark, analysis_group=groups,
                  service=[dict(idx=1, fk_project_idx=1, descriptors=[])],
                  auto_delivery_group_detail=[dict(fk_auto_delivery_group_idx=5, fk_library_idx=9,
                                                   status="대기")])
    reports, skipped = report.merged_delivery_reports(cat)
    assert [(r.requested_idx, r.analysis_group_idx, r.row_no, r.status)
            for r in reports.collect()] == [(1, 1, 1, "대기")]
    got = sorted((r.requested_idx, r.token, r.status) for r in skipped.collect())
    assert got == [(1, "2", "empty"), (1, "77", "unknown"), (1, "x9", "bad"),
                   (2, None, "empty")]


def test_storage_volume_and_location_path(spark):
    from seqlab.functions.text import location_path, storage_volume

    dirs = spark.createDataFrame([("/vol1/a/b",), ("/vol2",), ("relative/x",), ("/",)], "d string")
    assert [r[0] for r in dirs.select(storage_volume(F.col("d"))).collect()] == \
        ["vol1", "vol2", "relative/x", ""]
    locs = spark.createDataFrame([("h:/a:b",), ("nocolon",), ("h:",), ("h:/p\r",)], "l string")
    assert [r[0] for r in locs.select(location_path(F.col("l"))).collect()] == \
        ["/a", None, "", "/p\r"]

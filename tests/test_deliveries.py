"""Releasing, reissuing and withdrawing deliveries, on small labs made up for the tests."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from seqlab.operators.file_owners import misdirected_transfer_files, sample_data_trace, withdrawn_files
from seqlab.operators.release import delivery_release
from seqlab.operators.report import REPORT_COLUMNS
from seqlab.operators.report_changes import delivery_report_changes
from seqlab.operators.storage import file_stems
from seqlab.plans import outputs
from tests.builders import T0, catalog, one_library


def _file(name, directory="/v/p", size=5):
    return dict(directory=directory, name=name, size=size, modified_at=T0)


def test_files_of_longer_names_are_misdirected(spark):
    lab = catalog(
        spark, sample=[dict(idx=i, delivery_name=n, sample_qc_idxs=[]) for i, n in enumerate(["S1", " S10 ", "S1_2", None, " "])],
        analysis=[dict(idx=i, fk_sample_idx=i, is_pure=1, run_idxs=[]) for i in range(3)],
        analysis_group=[dict(idx=1, fk_service_idx=1, analysis_idxs=[0, 1], created_at=T0), dict(idx=2, fk_service_idx=2, analysis_idxs=[2], created_at=T0)],
        service=[dict(idx=i, fk_project_idx=i, descriptors=[]) for i in (1, 2)],
        manifest_record=[dict(manifest="m", record_no=n, target_info=i, data_cell="h:/v/p") for n, i in enumerate(["S9", "S1", "S1", "S10_"])],
        rawdata_file=[_file(n) for n in ("S1_a.gz", "S10_a.gz", "S10_a.gz", "S1_2_a.gz", "S1x.gz", "S10__b.gz", "_S1_.gz")])
    found = Counter(tuple(r)[1:] for r in misdirected_transfer_files(lab).drop("directory").collect())
    assert found == Counter([("S1", "S10_a.gz", "S10", False), ("S1", "S10__b.gz", "S10", False), ("S1", "S1_2_a.gz", "S1_2", True),
                             ("S1", "S1x.gz", None, None), ("S10_", "S10_a.gz", "S10", True)])


def _pool(spark):
    """Samples 1 and 2 share library 1, sample 3 has library 2; all lie in one folder."""
    run = lambda i: dict(idx=i, is_use=1, run_groups=[])
    link = lambda i: dict(fk_run_idx=i, fk_seq_idx=i, rawdata_group=dict(idx=1, is_final=0), rawdata_path=dict(idx=1, path="/v/p ", server_ip="h"), created_at=T0)
    return catalog(
        spark, sample=[dict(idx=1, delivery_name="A", sample_qc_idxs=[7]), dict(idx=2, delivery_name="B", sample_qc_idxs=[7]), dict(idx=3, delivery_name="A", sample_qc_idxs=[])],
        library=[dict(idx=1, is_pure=0, sample_qc_idxs=[7, 7], library_groups=[]), dict(idx=2, is_pure=1, fk_sample_idx=3, sample_qc_idxs=[], library_groups=[])],
        analysis=[dict(idx=i, fk_library_idx=i, is_pure=0, run_idxs=[i]) for i in (1, 2)], run=[run(1), run(2)], rawdata=[link(1), link(1), link(2)],
        manifest_record=[dict(manifest=m, record_no=1, target_info=i, data_cell="h:/v/p") for m, i in (("n", "A"), ("m", "A_"), ("o", "B"))],
        rawdata_file=[_file("A_1.gz"), _file("B_1.gz"), _file("B_1.gz"), _file("A_2.txt", "/elsewhere"), _file("C_1.gz")])


def test_pooled_samples_are_in_each_others_files(spark):
    found = sorted(tuple(r) for r in sample_data_trace(_pool(spark)).select("sample_idx", "name", "shared", "manifests").collect())
    assert found == [(1, "A_1.gz", True, ["m", "n"]), (1, "B_1.gz", True, ["o"]), (2, "A_1.gz", True, ["m", "n"]), (2, "B_1.gz", True, ["o"]),
                     (3, "A_1.gz", True, ["m", "n"])]


@pytest.mark.parametrize("samples,staying", [([1], {"A_1.gz": 2, "B_1.gz": 1}), ([1, 2, 2], {"A_1.gz": 1, "B_1.gz": 0}), ([3], {"A_1.gz": 2}), ([9], {})])
def test_only_files_without_staying_samples_can_go(spark, samples, staying):
    files = withdrawn_files(sample_data_trace(_pool(spark)), spark.createDataFrame([(i,) for i in samples], "sample_idx bigint"))
    assert {r.name: r.staying for r in files.collect()} == staying


def _waiting(spark, lab, *libraries):
    return lab.with_tables(auto_delivery_group_detail=catalog(spark, auto_delivery_group_detail=[
        dict(fk_auto_delivery_group_idx=5, fk_library_idx=i, status="대기") for i in libraries]).auto_delivery_group_detail)


@pytest.mark.parametrize("files,good,blocker", [
    ([_file("S1_1.gz")], True, None), ([_file("S1_1.gz", size=0)], True, "missing file"), ([_file("S10_1.gz"), _file("S1_1.txt")], True, "missing file"),
    ([_file("S1_1.gz", "/v/q")], True, "missing file"), ([], False, "resequence")])
def test_first_blocker(spark, files, good, blocker):
    lab = _waiting(spark, one_library(spark, q30=(800, 800) if good else (1, 1)), 1)
    lab = lab.with_tables(rawdata_file=catalog(spark, rawdata_file=files).rawdata_file)
    assert [tuple(r) for r in delivery_release(lab).collect()] == [(5, 1, blocker, blocker is None)]


def test_one_blocked_library_holds_back_the_delivery(spark):
    lab = _waiting(spark, one_library(spark), 1, 1, None, 8).with_tables(rawdata_file=catalog(spark, rawdata_file=[_file("S1_1.gz")]).rawdata_file)
    found = Counter(tuple(r) for r in delivery_release(lab).collect())
    assert found == Counter([(5, 1, None, False), (5, None, "no output", False), (5, 8, "no output", False)])


def _with_lines(spark, lab, *lines):
    return lab.with_tables(auto_delivery_group_detail=catalog(spark, auto_delivery_group_detail=[
        dict(fk_auto_delivery_group_idx=5, fk_library_idx=i, request_read=read, status=status) for i, read, status in lines]).auto_delivery_group_detail)


def test_report_rows_are_compared_as_bags(spark):
    lab = one_library(spark)
    changes = lambda a, b: [tuple(r)[1:] for r in delivery_report_changes(_with_lines(spark, lab, *a), _with_lines(spark, lab, *b)).collect()]
    first, second = (1, "PE", "x"), (1, "SE", "y")
    assert changes([first, second], [second, first]) == []
    assert changes([first, second], [(1, "PE", "y"), (1, "SE", "x")]) == [(1, "changed", [], "합격", "합격")]  # only the pairing changed
    assert changes([first], [(1, "PE", None)]) == [(1, "changed", ["status"], "합격", "합격")]
    assert changes([first], [first, first]) == [(1, "changed", sorted(REPORT_COLUMNS), "합격", "합격")]
    assert sorted(changes([first], [(None, "PE", "x")]), key=str) == [(1, "removed", None, "합격", None), (None, "added", None, None, None)]


def test_only_changed_reports_are_written_again(spark):
    out = tempfile.mkdtemp(prefix="run-reissue-")
    lab = one_library(spark)
    groups = lambda *ids: lab.with_tables(analysis_group=catalog(spark, analysis_group=[
        dict(idx=i, fk_service_idx=1, fk_auto_delivery_group_idx=5, analysis_idxs=[1], created_at=T0) for i in ids]).analysis_group)
    with pytest.raises(FileNotFoundError):
        outputs.reissue_reports(groups(1), out, groups(2))
    first = {r.analysis_group_idx: r.folder for r in outputs.reissue_reports(groups(1, 2), out).collect()}
    assert sorted(first) == [1, 2]
    second = {r.analysis_group_idx: r.folder for r in outputs.reissue_reports(groups(2, 3), out, groups(1, 2)).collect()}
    assert sorted(second) == [2, 3] and second[2] == first[2]
    assert [spark.read.option("header", True).csv(f"{out}/{folder}").first().library_name for folder in second.values()] == ["L1", "L1"]


def test_release_and_withdrawal_files(spark, small_dir):
    from seqlab.plans.reporting import delivery_release as release_of
    from seqlab.sources.catalog import load_catalog

    out = outputs.write_released_deliveries(spark, small_dir, tempfile.mkdtemp(prefix="run-release-"))
    released = {r.delivery_group_idx for r in release_of(spark, small_dir).where("release").collect()}
    groups = {r.idx for r in load_catalog(spark, small_dir).analysis_group.collect() if r.fk_auto_delivery_group_idx in released}
    assert released and {r.analysis_group_idx for r in spark.read.csv(out["reports"]).select("analysis_group_idx").distinct().collect()} == groups
    assert {r.analysis_group_idx for r in spark.read.csv(out["manifests"]).select("analysis_group_idx").distinct().collect()} <= groups

    sample = sample_data_trace(load_catalog(spark, small_dir)).where("not shared").first()
    lists = outputs.write_withdrawal(spark, small_dir, tempfile.mkdtemp(prefix="run-withdrawal-"), [sample.sample_idx])
    assert (sample.directory, sample.name) in {(r.directory, r.name) for r in spark.read.option("header", True).csv(lists["delete"]).collect()}


def test_files_are_cut_only_where_delivery_names_end(spark):
    files = spark.createDataFrame([("A_B_S1_L1.gz",), ("A_B",), ("plain.gz",)], "name string")
    samples = lambda *names: spark.createDataFrame([(n,) for n in names], "delivery_name string")
    stems = lambda *names: Counter(tuple(r) for r in file_stems(files, samples(*names)).collect())
    assert stems("A", None, "C") == Counter([("A_B_S1_L1.gz", "A"), ("A_B", "A")])
    assert stems("A_B_S1") == Counter([("A_B_S1_L1.gz", "A_B_S1")])
    assert not stems(None)

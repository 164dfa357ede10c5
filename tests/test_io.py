"""Round trips through the CSV manifest reader and the report and script
writers.  Manifest contents are made up for the tests."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest

from seqlab.operators import transfer
from seqlab.plans import reporting
from seqlab.sources.manifests import ID_HEADER, LOCATIONS_HEADER, read_manifests
from seqlab.sources.sinks import write_reports, write_scripts

COLUMNS = [ID_HEADER, LOCATIONS_HEADER, "note"]


def _write_manifest(folder, name, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(COLUMNS)
        for r in rows:
            w.writerow(r)


def test_manifest_plan_golden(spark):
    folder = tempfile.mkdtemp(prefix="run-manifest-")
    _write_manifest(folder, "delivery_a.csv", [
        ["sub-header", "sub-header", "sub-header"],
        ["SMP001", "nas1:/vol01/run_a/ORD1\nnas2:/vol02/run_b/ORD1", "x"],
        ["SMP002", "nas1:/vol01/run_a/ORD2", "y"],
    ])
    _write_manifest(folder, "delivery_b.csv", [
        ["", "", ""],
        ["007", "h:/a:b", ""],
        ["NA", "nocolon", ""],
    ])
    _write_manifest(folder, "other.csv", [["x", "y", "z"]])
    records = read_manifests(spark, folder, "delivery", COLUMNS)
    plan = transfer.transfer_plan(records, "alice", "storage", ".gz", with_commands=True)
    a = [(r.line_no, r.kind, r.source, r.target) for r in
         plan.filter("manifest = 'delivery_a.csv'").orderBy("line_no").collect()]
    assert a == [
        (1, "directory", None, "./SMP001"),
        (2, "copy", "alice@storage:/vol01/run_a/ORD1/SMP001*.gz", "./SMP001"),
        (3, "copy", "alice@storage:/vol02/run_b/ORD1/SMP001*.gz", "./SMP001"),
        (4, "directory", None, "./SMP002"),
        (5, "copy", "alice@storage:/vol01/run_a/ORD2/SMP002*.gz", "./SMP002"),
    ]
    b = [(r.kind, r.sample_id, r.source) for r in
         plan.filter("manifest = 'delivery_b.csv'").orderBy("line_no").collect()]
    assert b == [("directory", "007", None), ("copy", "007", "alice@storage:/a/007*.gz"),
                 ("directory", "NA", None)]
    rejects = {(r.manifest, r.reason) for r in transfer.manifest_rejects(records).collect()}
    assert ("delivery_a.csv", "sub-header") in rejects
    assert ("delivery_b.csv", "no colon") in rejects

    out = tempfile.mkdtemp(prefix="run-scripts-")
    write_scripts(plan, out)
    lines = open(glob.glob(f"{out}/manifest=delivery_a.csv/*.txt")[0], encoding="utf-8") \
        .read().splitlines()
    assert lines[0] == "mkdir SMP001"
    assert lines[1] == ("rsync -PLrvh --progress --partial "
                        "alice@storage:/vol01/run_a/ORD1/SMP001*.gz ./SMP001")


def test_repeated_id_repeats_steps(spark):
    folder = tempfile.mkdtemp(prefix="run-manifest-")
    _write_manifest(folder, "delivery_c.csv", [
        ["h", "h", "h"], ["S1", "a:/p1", ""], ["S1", "a:/p2", ""]])
    records = read_manifests(spark, folder, "delivery", COLUMNS)
    plan = transfer.transfer_plan(records, "u", "h", ".gz")
    assert plan.count() == 6
    once = transfer.transfer_plan(records, "u", "h", ".gz", distinct_ids=True)
    assert [(r.line_no, r.kind, r.source) for r in once.orderBy("line_no").collect()] == [
        (1, "directory", None), (2, "copy", "u@h:/p1/S1*.gz"), (3, "copy", "u@h:/p2/S1*.gz")]


def test_storage_listing_matches_files(spark):
    from seqlab.sources.manifests import list_storage_files

    root = tempfile.mkdtemp(prefix="run-store-")
    os.makedirs(f"{root}/vol1/runA")
    # Made-up raw files: two of S1, one of S10 (also a prefix match), an md5.
    for name in ("S1_L001_R1_001.fastq.gz", "S1_L001_R2_001.fastq.gz", "S10_L001_R1.fastq.gz",
                 "S1.md5"):
        with open(f"{root}/vol1/runA/{name}", "w") as fh:
            fh.write("x")
    listing = list_storage_files(spark, root)
    assert {r.name for r in listing.collect()} == {
        "S1_L001_R1_001.fastq.gz", "S1_L001_R2_001.fastq.gz", "S10_L001_R1.fastq.gz", "S1.md5"}
    assert {r.directory for r in listing.collect()} == {f"{root}/vol1/runA"}
    steps = spark.createDataFrame([("m", "S1", f"{root}/vol1/runA")],
                                  "manifest string, sample_id string, path string")
    matched = {r.name for r in transfer.match_files(steps, listing).collect()}
    assert matched == {"S1_L001_R1_001.fastq.gz", "S1_L001_R2_001.fastq.gz",
                       "S10_L001_R1.fastq.gz"}


def test_unsafe_id_is_quoted(spark):
    folder = tempfile.mkdtemp(prefix="run-manifest-")
    _write_manifest(folder, "delivery_d.csv", [["h", "h", "h"], ["a b;c", "x:/p", ""]])
    records = read_manifests(spark, folder, "delivery", COLUMNS)
    plan = transfer.transfer_plan(records, "u", "h", ".gz", with_commands=True)
    cmds = [r.command for r in plan.orderBy("line_no").collect()]
    assert cmds == ["mkdir 'a b;c'",
                    "rsync -PLrvh --progress --partial 'u@h:/p/a b;c'*.gz './a b;c'"]


def test_report_csv_round_trip(spark, small_dir):
    report = reporting.delivery_report(spark, small_dir)
    out = tempfile.mkdtemp(prefix="run-reports-")
    write_reports(report, out)
    groups = {r.analysis_group_idx for r in report.select("analysis_group_idx").distinct().collect()}
    folders = glob.glob(f"{out}/analysis_group_idx=*")
    assert len(folders) == len(groups)
    back = spark.read.option("header", True).option("ignoreTrailingWhiteSpace", False) \
        .option("ignoreLeadingWhiteSpace", False).csv(out)
    assert back.count() == report.count()
    labels = {r.fastqc_array for r in back.select("fastqc_array").collect() if r.fastqc_array}
    want = {r.fastqc_array for r in report.select("fastqc_array").collect() if r.fastqc_array}
    assert labels == want


def test_reordered_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-manifest-")
    with open(os.path.join(folder, "delivery_e.csv"), "w", encoding="utf-8") as fh:
        fh.write(f"{LOCATIONS_HEADER},{ID_HEADER},note\nh,h,h\nx:/p,S1,\n")
    with pytest.raises(Exception):
        read_manifests(spark, folder, "delivery", COLUMNS).collect()


def test_catalog_snapshot_drops_bad_keys(spark):
    from seqlab.plans.outputs import write_catalog_snapshot
    from tests.builders import T0, catalog

    cat = catalog(spark, sample=[dict(idx=1, sample_qc_idxs=[]), dict(idx=1, sample_qc_idxs=[]),
                                 dict(idx=None, sample_qc_idxs=[]), dict(idx=2, sample_qc_idxs=[])],
                  seq=[dict(idx=5, created_at=T0)])
    src = tempfile.mkdtemp(prefix="run-catalog-")
    for name in ("sample", "seq"):
        cat.table(name).write.parquet(f"{src}/{name}.parquet")
    for name, df in cat._tables.items():
        if name not in ("sample", "seq"):
            df.write.parquet(f"{src}/{name}.parquet")
    out = write_catalog_snapshot(spark, src, tempfile.mkdtemp(prefix="run-snap-"))
    clean = spark.read.parquet(f"{out['snapshot']}/sample.parquet")
    assert [r.idx for r in clean.collect()] == [2]
    assert spark.read.parquet(f"{out['quarantine']}/sample.parquet").count() == 3


def test_write_delivery_reports_job(spark, small_dir):
    from seqlab.plans.outputs import write_delivery_reports

    out = write_delivery_reports(spark, small_dir, tempfile.mkdtemp(prefix="run-job-"))
    written = {int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{out['reports']}/analysis_group_idx=*")}
    served = {r.analysis_group_idx for r in
              reporting.merged_delivery_reports(spark, small_dir).select("analysis_group_idx")
              .distinct().collect()}
    assert written == served
    skipped = spark.read.option("header", True).csv(out["skipped"])
    assert set(skipped.columns) >= {"requested_idx", "status"}


def test_declared_schema_mismatch_fails(spark):
    from seqlab.sources.catalog import load_catalog

    folder = tempfile.mkdtemp(prefix="run-catalog-")
    # A made-up person_project table whose project key is stored as text.
    spark.createDataFrame([("p1", "고객", "A")],
                          "fk_project_idx string, relation_customer string, customer_class string") \
        .write.parquet(f"{folder}/person_project.parquet")
    with pytest.raises(Exception):
        load_catalog(spark, folder).person_project.collect()


def test_write_reports_per_group_without_merging(spark, small_dir):
    from seqlab.plans.outputs import write_delivery_reports

    out = write_delivery_reports(spark, small_dir, tempfile.mkdtemp(prefix="run-job-"),
                                 merged=False)
    written = {int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{out['reports']}/analysis_group_idx=*")}
    groups = {r.analysis_group_idx for r in
              reporting.delivery_report(spark, small_dir).select("analysis_group_idx")
              .distinct().collect()}
    assert written == groups
    skipped = {int(r.analysis_group_idx) for r in
               spark.read.option("header", True).csv(out["skipped"]).collect()}
    assert not (skipped & written)


def test_discover_manifests_lists_every_match(spark):
    from seqlab.sources.manifests import discover_manifests

    folder = tempfile.mkdtemp(prefix="run-manifest-")
    for name in ("delivery_1.csv", "delivery_2.xlsx", "other.csv"):
        _write_manifest(folder, name, [["h", "h", "h"]])
    found = {r.manifest for r in discover_manifests(spark, folder, "delivery").collect()}
    assert found == {"delivery_1.csv", "delivery_2.xlsx"}


def test_files_of_one_large_folder_match_in_parts(spark):
    """A folder that holds nearly all files is joined by several keys and loses no match."""
    files = [("/backlog", f"S{i}_{lane}.fastq.gz", i) for i in range(300) for lane in (1, 2)] + [("/other", "S7_1.fastq.gz", 1)]
    steps = spark.createDataFrame([("m", "S7", "/backlog"), ("m", "S29_", "/backlog"), ("m", "S7", "/other"), ("m", "T", "/none")],
                                  "manifest string, sample_id string, path string")
    matched = transfer.match_files(steps, spark.createDataFrame(files, "directory string, name string, size long"))
    expected = sorted((s, d, n) for s, p in (("S7", "/backlog"), ("S29_", "/backlog"), ("S7", "/other")) for d, n, _ in files if d == p and n.startswith(s))
    assert sorted((r.sample_id, r.directory, r.name) for r in matched.collect()) == expected
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join Inner" in line and "part#" in line for line in plan.splitlines())


def test_wrong_prefix_is_an_error_and_leaves_old_scripts_alone(spark):
    from seqlab.plans.outputs import write_transfer_scripts

    folder, out = tempfile.mkdtemp(prefix="run-manifest-"), tempfile.mkdtemp(prefix="run-scripts-")
    _write_manifest(folder, "납품 1+2 100%.csv", [["h", "h", "h"], ["S1", "a:/p1", ""]])
    _write_manifest(folder, "later.csv", [["h", "h", "h"], ["S2", "a:/p2", ""]])
    assert {r.manifest for r in read_manifests(spark, folder, "납품", COLUMNS).collect()} == {"납품 1+2 100%.csv"}
    scripts = write_transfer_scripts(spark, folder, "납품", COLUMNS, out, "u", "h")["scripts"]
    (first,) = glob.glob(f"{scripts}/manifest=*/*.txt")
    with pytest.raises(FileNotFoundError):
        write_transfer_scripts(spark, folder, "납푼", COLUMNS, out, "u", "h")
    assert glob.glob(f"{scripts}/manifest=*/*.txt") == [first]
    write_transfer_scripts(spark, folder, "later", COLUMNS, out, "u", "h")
    assert len(glob.glob(f"{scripts}/manifest=*/*.txt")) == 2 and os.path.exists(first)
    assert {r.manifest for r in spark.read.text(scripts).select("manifest").collect()} == {"납품 1+2 100%.csv", "later.csv"}


def test_group_manifests_start_a_transfer_plan(spark, small_dir):
    from seqlab.plans.outputs import write_delivery_manifests
    from seqlab.plans.transfers import group_delivery_manifests

    out = write_delivery_manifests(spark, small_dir, tempfile.mkdtemp(prefix="run-manifests-"))
    records = read_manifests(spark, f"{out['manifests']}/*", "part-", [ID_HEADER, LOCATIONS_HEADER]).where("record_no > 0")
    group = lambda r: int(r.manifest.split("/")[0].split("=")[1])
    made = group_delivery_manifests(spark, small_dir).collect()
    assert sorted((group(r), r.record_no, r.target_info, r.data_cell) for r in records.collect()) == sorted(tuple(r)[:4] for r in made)
    copies = transfer.transfer_plan(read_manifests(spark, f"{out['manifests']}/*", "part-", [ID_HEADER, LOCATIONS_HEADER]), "u", "h")
    assert copies.where("kind = 'copy'").count() == sum(r.data_cell.count("\n") + 1 for r in made)
    reasons = {r.reason for r in spark.read.option("header", True).csv(out["left_out"]).collect()}
    assert reasons <= {"no sample", "no name", "no output", "no location"} and reasons


def test_readers_see_one_snapshot_or_the_next(spark, monkeypatch):
    from seqlab.sources.catalog import Catalog, published_catalog, write_snapshot
    from tests.builders import catalog

    out = tempfile.mkdtemp(prefix="run-snapshots-")
    lab = lambda idx: catalog(spark, sample=[dict(idx=idx, sample_qc_idxs=[])], service=[dict(idx=idx, descriptors=[])])
    seen = lambda number=None: [published_catalog(spark, out, number).table(t).first().idx for t in ("sample", "service")]
    with pytest.raises(FileNotFoundError):
        seen()
    write_snapshot(lab(1), out)
    table = Catalog.table
    during = []

    def watched(cat, name):
        if cat.location is None and name == "service":  # the new samples are written, the services not yet
            during.append(seen())
        return table(cat, name)

    monkeypatch.setattr(Catalog, "table", watched)
    write_snapshot(lab(2), out)
    assert during == [[1, 1]] and seen() == [2, 2] and seen(1) == [1, 1]

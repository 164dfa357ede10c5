"""Text rules, requests, sources and writers on small inputs made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from seqlab.functions.numeric import mate_bases
from seqlab.functions.text import shell_word, strip_carriage_return
from seqlab.operators import report
from seqlab.sources.catalog import load_catalog
from seqlab.sources.manifests import discover_manifests, read_manifests


def test_text_rules(spark):
    df = spark.createDataFrame([("a\r\r", "S1\n"), ("a\r", "S*"), ("a\r\n", "S1")], "piece string, word string")
    got = df.select(strip_carriage_return(F.col("piece")), shell_word(F.col("word"))).collect()
    assert [tuple(r) for r in got] == [("a\r", "'S1\n'"), ("a", "'S*'"), ("a\r\n", "S1")]


def test_mate_bases_of_very_large_runs(spark):
    df = spark.createDataFrame([(10**15 + 1, 151, 101), (10**18, 3, 4), (7, 0, 0)], "tb long, a long, b long")
    got = [str(r[0]) for r in df.select(mate_bases(F.col("tb"), F.col("a"), F.col("b"))).collect()]
    assert got == ["599206349206349.8056", "428571428571428571.4286", "None"]


def test_report_on_request_equals_the_full_run(spark, small_dir):
    cat = load_catalog(spark, small_dir)
    merged = report.expand_merged_groups(cat).where("status = 'child'").groupBy("requested_idx").count().orderBy(F.desc("count"), "requested_idx").first()
    wanted = [merged.requested_idx, -5]
    full, _ = report.merged_delivery_reports(cat)
    some, skipped = report.merged_delivery_reports(cat, requests=wanted)
    assert sorted(map(str, some.collect())) == sorted(map(str, full.where(F.col("requested_idx").isin(wanted)).collect()))
    assert ("-5", "unknown") in {(r.token, r.status) for r in skipped.collect()}


def test_missing_column_fails(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/service.parquet").drop("idx").write.parquet(f"{tmp_path}/service.parquet")
    with pytest.raises(ValueError, match="idx"):
        load_catalog(spark, str(tmp_path)).service


def test_manifests_of_the_same_name_stay_apart(spark, tmp_path):
    for folder in ("x", "y"):
        os.makedirs(tmp_path / folder)
        (tmp_path / folder / "delivery.csv").write_text("id,data\nsub,sub\nS1,h:/p\n")
    got = read_manifests(spark, f"{tmp_path}/*", "delivery", ["id", "data"], id_column="id", locations_column="data").collect()
    assert sorted((r.manifest, r.record_no) for r in got) == [(f"{f}/delivery.csv", n) for f in "xy" for n in (0, 1)]
    with pytest.raises(FileNotFoundError):
        discover_manifests(spark, str(tmp_path / "x"), "none")

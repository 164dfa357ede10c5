"""Approximate and fitted queries against exact computations from the same
tables: estimates within their stated bounds, fits equal to a direct
least-squares solution."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seqlab.operators.lineage import run_facts
from seqlab.plans import quality
from seqlab.sources.catalog import load_catalog


def test_distinct_libraries_estimate_within_bounds(spark, sf_dir):
    cat = load_catalog(spark, sf_dir)
    exact = {r.run_group_idx: r.n for r in
             run_facts(cat).groupBy("run_group_idx").agg(F.count_distinct("library_idx").alias("n"))
             .collect()}
    est = {r.run_group_idx: r.libraries_estimate for r in
           quality.approx_distinct_libraries_per_flow_cell(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(est[key] - n) <= bound, (key, n, est[key])


def test_q30_quantiles_within_rank_bounds(spark, sf_dir):
    cat = load_catalog(spark, sf_dir)
    pairs = run_facts(cat).select("library_idx", "seq_idx").distinct()
    seq = cat.seq.select("idx", "totalbases", "q30_more_bases_R1", "q30_more_bases_R2")
    kits = cat.library.select("idx", "kit")
    rows = pairs.join(seq, pairs.seq_idx == seq.idx).join(kits, pairs.library_idx == kits.idx) \
        .select("kit", "totalbases", "q30_more_bases_R1", "q30_more_bases_R2").collect()
    values = defaultdict(list)
    for r in rows:
        if r.totalbases and r.totalbases > 0 and r.q30_more_bases_R1 is not None \
                and r.q30_more_bases_R2 is not None:
            values[r.kit].append(100.0 * (r.q30_more_bases_R1 + r.q30_more_bases_R2) / r.totalbases)
    got = {r.kit: r for r in quality.approx_q30_quantiles_by_kit(spark, sf_dir).collect()}
    assert set(got) == set(values)
    for kit, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[kit].n == n
        for q, v in ((0.5, got[kit].q30_p50), (0.9, got[kit].q30_p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == pytest.approx(v, rel=1e-12)]
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            assert any(lo - 1 <= r <= hi + 1 for r in ranks), (kit, q, v)


def test_calibration_matches_direct_least_squares(spark, sf_dir):
    cat = load_catalog(spark, sf_dir)
    got = {r.layout: r for r in quality.planned_output_calibration(spark, sf_dir).collect()}
    pairs = cat.rawdata.filter("rawdata_group.is_final = 1").select("fk_run_idx", "fk_seq_idx") \
        .distinct().collect()
    runs = {r.idx: r for r in cat.run.filter("is_use = 1").collect()}
    seqs = {r.idx: r for r in cat.seq.collect()}
    points = defaultdict(list)
    for p in pairs:
        run, s = runs.get(p.fk_run_idx), seqs.get(p.fk_seq_idx)
        if run is None or s is None or not run.run_groups:
            continue
        if run.planned_output is None or s.totalbases is None:
            continue
        first = min(run.run_groups, key=lambda e: e.idx)
        layout = None if first.read is None else "".join(first.read.split()).upper()
        points[layout].append((float(run.planned_output), s.totalbases / 1e9))
    assert set(got) == set(points)
    for layout, pts in points.items():
        n = len(pts)
        mx = sum(x for x, _ in pts) / n
        my = sum(y for _, y in pts) / n
        sxx = sum((x - mx) ** 2 for x, _ in pts)
        sxy = sum((x - mx) * (y - my) for x, y in pts)
        assert got[layout].n == n
        if sxx == 0:
            assert got[layout].slope is None
            continue
        slope = sxy / sxx
        assert got[layout].slope == pytest.approx(slope, rel=1e-9, abs=1e-12)
        assert got[layout].intercept == pytest.approx(my - slope * mx, rel=1e-9, abs=1e-9)

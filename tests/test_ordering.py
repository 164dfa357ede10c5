"""Row numbering within groups when one group holds most rows: numbers run
1..n in order, equal to a sorted brute force, however the rows are split."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seqlab.operators.ordering import number_rows, running_totals


def _rows():
    rnd = random.Random(3)
    rows = [(1, rnd.randint(0, 500), f"v{i}") for i in range(6000)]       # the hot group
    rows += [(g, rnd.randint(0, 50), None) for g in range(2, 40) for _ in range(rnd.randint(1, 30))]
    rows += [(None, k, "v") for k in range(300)] + [(1, None, "v"), (1, None, None)]
    rnd.shuffle(rows)
    return rows


def _expected(rows):
    want, by_group = [], {}
    for g, k, v in rows:
        by_group.setdefault(g, []).append((k, v))
    for g, items in by_group.items():
        items.sort(key=lambda t: tuple((x is not None, x or type(x)()) if x is not None else (False,) for x in t))
        want += [(g, i + 1, k, v) for i, (k, v) in enumerate(items)]
    return want


@pytest.mark.parametrize("rows_per_part", [70, 1000, 1_000_000])
def test_rows_are_numbered_in_order_however_many_parts(spark, rows_per_part):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, k long, v string").repartition(7)
    numbered = number_rows(df, ["g"], ["k", "v"], out="n", rows_per_part=rows_per_part)
    assert numbered.columns == ["g", "k", "v", "n"]
    order = lambda t: [(x is not None, x or 0) if not isinstance(x, str) else (True, x) for x in t[:2]]
    assert sorted(((r.g, r.n, r.k, r.v) for r in numbered.collect()), key=order) == sorted(_expected(rows), key=order)


def test_a_hot_group_spans_many_windows(spark):
    df = spark.createDataFrame(_rows(), "g long, k long, v string")
    plan = number_rows(df, ["g"], ["k", "v"], rows_per_part=500)._jdf.queryExecution().optimizedPlan().toString()
    numbering = next(line for line in plan.splitlines() if "Window [" in line and "_sum_row_no" in line)
    assert "_part" in numbering.split("specifiedwindowframe")[1]


@pytest.mark.parametrize("rows_per_part", [50, 10_000])
def test_running_totals(spark, rows_per_part):
    rnd = random.Random(4)
    rows = [(rnd.choice([1, 1, 1, 2, None]), k, rnd.choice([None, -3, 0, 5, 7])) for k in range(2000)]
    found = running_totals(spark.createDataFrame(rows, "g long, k long, v long"), ["g"], ["k"], {"sum": F.col("v")}, rows_per_part)
    sums, expected = {}, []
    for g, k, v in rows:
        sums[g] = sums.get(g, 0) + (v or 0)
        expected.append((k, sums[g]))
    assert sorted((r.k, r["sum"]) for r in found.collect()) == expected


def test_empty_input(spark):
    assert number_rows(spark.createDataFrame([], "g long, k long"), ["g"], ["k"]).count() == 0

"""Source mixes: targets worked out by hand, and lengths against all subset sums; rows are made up for the test."""

import random

import pytest

from seqlab.llm.source_mix import FITTED_WORDS, fit_lengths, mix_sources, plan_lengths

SCHEMA = "doc_id long, text string, source string, size string, target string"


def test_fitted_lengths_come_as_close_as_any_subset():
    rng = random.Random(2)
    for _ in range(400):
        lengths = rng.sample(range(1, 60), rng.randrange(1, 9))
        available = [rng.randrange(4) for _ in lengths]
        budget = rng.randrange(1, 200)
        sums = {0}
        for length, n in zip(lengths, available):
            sums = {s + length * k for s in sums for k in range(n + 1)}
        taken = fit_lengths(lengths, available, budget)
        assert all(taken.get(length, 0) <= n for length, n in zip(lengths, available))
        assert abs(sum(k * n for k, n in taken.items()) - budget) == min(abs(s - budget) for s in sums)


def test_large_budgets_are_spread_over_all_lengths_and_met():
    lengths, documents = list(range(1, 2000)), [50] * 1999
    budget = sum(lengths) * 50 // 3
    planned = plan_lengths(lengths, documents, budget)
    assert sum(n * k for n, k in zip(lengths, planned)) == budget
    assert budget > 100 * FITTED_WORDS
    long = sum(planned[1000:])
    assert 0.32 < long / 50 / 999 < 0.34


def _mix(spark, sizes, **options):
    """``sizes``: words of each document by source."""
    rows = [(100 * k + i, " ".join(["w"] * n), s, "x", "x") for k, (s, own) in enumerate(sizes.items()) for i, n in enumerate(own)]
    return mix_sources(spark.createDataFrame(rows, SCHEMA), **options).collect()


def test_targets_by_weight_stop_at_three_times_the_source(spark):
    # 120 words; weights 1, 2, 3 and, for null, 1.  b stops at 6; 114 are left for a, c and null at 1, 3 and 1: 22.8 each.
    # c (68.4) stops at 60, so 54 are left for a and null.
    found = _mix(spark, {"c": [5] * 4, "a": [1] * 40, None: [2, 3, 53], "b": [2]})
    assert {r.source: (r.source_size, r.target) for r in found} == {"a": (40, 27.0), "b": (2, 6.0), "c": (20, 60.0), None: (58, 27.0)}
    taken = {s: sum(r.taken for r in found if r.source == s) for s in ("a", "b", "c", None)}
    assert taken == {"a": 27, "b": 6, "c": 60, None: 5}


def test_whole_documents_at_most_three_times_and_alike_in_reruns(spark):
    rng = random.Random(3)
    sizes = {s: [rng.randrange(0, 40) for _ in range(n)] for s, n in (("a", 300), ("b", 20), ("c", 90))}
    found = _mix(spark, sizes)
    assert all(r.taken in {0, r.size, 2 * r.size, 3 * r.size} for r in found)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    assert sorted(found) == sorted(_mix(spark, sizes))
    assert sorted(found) != sorted(_mix(spark, sizes, seed=2))


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 2 + [(1, "", "s", None, None)]])
def test_empty_tables_and_texts(spark, rows):
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.size, r.source_size, r.target, r.taken) for r in found] == [(0, 0, 0.0, 0)] * len(rows)


def test_repeated_rows_count_each(spark):
    rows = [(1, "one two", "s", "", "")] * 3 + [(2, "one two three", "t", "", "")]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), weights=[1]).collect()
    assert sum(r.taken for r in found if r.source == "s") == 4  # of a target of 4.5

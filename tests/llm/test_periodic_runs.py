"""Periodic runs against a search of every period, on random words made up for the test."""

import random

import pytest

from seqlab.llm.periodic_runs import collapse_runs, find_runs
from seqlab.llm.queries import run_digests


def _every_period(words):
    """(start, length, period) of all runs: for each period, the longest stretches that repeat with it."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                stretch = words[start:start + length]
                smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found)


def _random_words(rng):
    words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(3)):
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 9)
        words[at:at] = words[at:at + period] * rng.randrange(7)
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(4)
    for _ in range(3000):
        words = _random_words(rng)
        assert find_runs([ord(w) for w in words]) == _every_period(words), words


def test_texts_collapse_to_the_first_period(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\n", " \t"]).join(_random_words(rng)) for _ in range(300)]
    texts += ["", None, " \n", "go " * 30_000, "a b c d e " * 3, "É x " * 4, "no repeats in this text"]
    rows = [(i, t, "runs", "collapsed") for i, t in enumerate(texts)] + [(0, texts[0], "", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(frame).collect())
    expected = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = _every_period(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert got == sorted(expected)


def test_run_with_most_periods(spark):
    # 13/3 periods, then 9/2 periods, then 9/2 again: the first of the two highest counts.
    text = "a b c a b c a b c a b c a . x y x y x y x y x . v w v w v w v w v"
    row, none = run_digests(spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row)[1:6] == (3, 14, 9, 2, 4500)
    assert tuple(none)[1:6] == (0, None, None, None, None)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_and_null_rows(spark, rows):
    assert [r.n_runs for r in run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0] * len(rows)

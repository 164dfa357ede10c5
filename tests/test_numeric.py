"""Exact arithmetic against Python's Fraction on many random values, both
BIGINT and DECIMAL paths included."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from seqlab.functions.numeric import mate_bases_scaled, ratio


def _trunc(fr: Fraction) -> int:
    q = abs(fr.numerator) // abs(fr.denominator)
    return q if fr >= 0 else -q


def _half_up(fr: Fraction) -> int:
    q = (2 * abs(fr.numerator) + abs(fr.denominator)) // (2 * abs(fr.denominator))
    return q if fr >= 0 else -q


def test_ratio_matches_fractions(spark):
    rnd = random.Random(7)
    cases = []
    for _ in range(400):
        den = rnd.choice([rnd.randint(1, 10), rnd.randint(1, 10**12), rnd.randint(1, 10**17)])
        num = rnd.randint(-10**15, 10**15)
        if rnd.random() < 0.3:  # land exactly on or next to a boundary
            num = den * rnd.randint(0, 1000) // 100 + rnd.choice([-1, 0, 1])
        cases.append((num, den * rnd.choice([1, -1])))
    cases += [(0, 5), (5, 0), (None, 3), (3, None), (7999999, 10000000), (125, 1000)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = df.select("n", "d",
                    ratio(F.col("n"), F.col("d"), 1, "truncate").alias("t1"),
                    ratio(F.col("n"), F.col("d"), 2, "half_up").alias("h2")).collect()
    for r in got:
        if r.n is None or r.d is None or r.d == 0:
            assert r.t1 is None and r.h2 is None
            continue
        fr = Fraction(r.n, r.d)
        assert r.t1 == Decimal(_trunc(fr * 10)) / 10, (r.n, r.d, r.t1)
        assert r.h2 == Decimal(_half_up(fr * 100)) / 100, (r.n, r.d, r.h2)


def test_mate_bases_both_paths(spark):
    rnd = random.Random(11)
    cases = []
    for _ in range(400):
        tb = rnd.choice([rnd.randint(0, 10**6), rnd.randint(0, 10**13),
                         rnd.randint(10**14, 9 * 10**14)])  # the last takes the DECIMAL path
        own, other = rnd.randint(0, 300), rnd.randint(0, 300)
        cases.append((tb, own, other))
    cases += [(1000, 0, 0), (None, 1, 1), (10, None, 1), (10, 1, None), (5, 1, 1), (1, 1, 2)]
    df = spark.createDataFrame(cases, "tb long, a int, b int")
    got = df.select("tb", "a", "b", mate_bases_scaled(F.col("tb"), F.col("a"), F.col("b"))
                    .alias("m")).collect()
    for r in got:
        if r.tb is None or r.a is None or r.b is None or r.a + r.b == 0:
            assert r.m is None
            continue
        assert r.m == _half_up(Fraction(r.tb * r.a * 10000, r.a + r.b)), (r.tb, r.a, r.b, r.m)

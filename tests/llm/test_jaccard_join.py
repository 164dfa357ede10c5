"""Near-duplicate components against all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest

from seqlab.llm.jaccard_join import drop_near_duplicates, join_sets, near_duplicate_components


def _sets(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(rows, linked):
    parent = {i: i for i, _ in rows}
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in parent}


def _expected(rows):
    sets = {i: _sets(t) for i, t in rows}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return sets, _components(rows, pairs)


def _corpus():
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(9))
    rows, shared = [], [word() for _ in range(12)]
    for k in range(25):  # drifting chains: neighbours are alike, the ends are not
        words = [word() for _ in range(rng.choice([3, 8, 40, 90]))]
        for _ in range(rng.choice([1, 2, 12])):
            rows.append(" ".join(words + (shared if k % 2 else [])))
            for _ in range(max(1, len(words) // 50)):
                words[rng.randrange(len(words))] = word()
    large = [word() for _ in range(60)]
    for _ in range(150):  # one crowded group
        words = list(large)
        for _ in range(rng.choice([0, 1, 2, 3])):
            words[rng.randrange(60)] = word()
        rows.append(" ".join(words))
    rows += [None, "", " \n\t", "One two", "one  TWO", "É x", "é x", "a\x1fb c d e f", "a b c d e f"] + [rows[3].upper()] * 30
    ids = rng.sample(range(10_000), len(rows))
    return list(zip(ids, rows, strict=True))


@pytest.mark.parametrize("block_rows", [16, 5000])
def test_components_equal_all_pairs(spark, block_rows):
    rows = _corpus()
    sets, expected = _expected(rows)
    got = near_duplicate_components(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int"), block_rows=block_rows).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == expected


def test_trees_find_every_connection():
    rng = np.random.default_rng(2)
    for _ in range(40):
        base = np.unique(rng.integers(0, 2**63, 120, dtype=np.uint64))
        sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(40, len(base)), replace=False), rng.integers(0, 2**63, 9, dtype=np.uint64)])) for _ in range(30)]
        alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
        pairs = [(a, b) for a, b in itertools.combinations(range(30), 2) if alike(sets[a], sets[b])]
        rows = [(i, None) for i in range(30)]
        assert _components(rows, join_sets(sets, list(range(30)), 75)) == _components(rows, pairs)
        probes = [i % 3 == 0 for i in range(30)]
        across = [(a, b) for a, b in pairs if probes[a] != probes[b]]
        assert _components(rows, join_sets(sets, list(range(30)), 75, probes)) == _components(rows, across)


def test_one_row_of_each_component_stays(spark):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (1, "another text with this id"), (2, "x"), (2, "x"), (4, None), (5, None), (None, "y"), (None, "y"), (7, "A  b c d e F")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[k] for k in (0, 2, 3, 5, 6, 7)], key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == near_duplicate_components(docs.limit(0)).count() == 0

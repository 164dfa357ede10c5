"""Url rules, top-k search and contamination against plain re-implementations."""

import random
import re

import pytest

from seqlab.llm.decontamination import drop_contaminated, find_contamination, hit_words
from seqlab.llm.topk_search import quantise, top_k
from seqlab.llm.url_filter import Rule, judge_urls


def _fits(host, path, pattern):
    rule_host, _, rule_path = pattern.partition("/")
    glob = lambda text: "".join({"*": "[^/]*", "?": "[^/]"}.get(c, re.escape(c)) for c in text)
    return re.fullmatch(rf"(.*\.)?{glob(rule_host)}", host, re.S) and re.match(glob("/" + rule_path), path)


def test_url_rules(spark):
    rules = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"),
             Rule("block", "com/de/"), Rule("block", "ad?.*.net/*/track"), Rule("allow", "example.org/en/12"))
    urls = ["http://Example.ORG/es/1", "https://a.example.org/en/123?x=/es/", "https://badexample.org/es/", "x", None, "", "://org/",
            "http://example.org", "http://example.org?a/en/1", "http://a.com/de/é", "http://ads.x.y.net/a/trackers", "http://ad.x.net/a/track",
            "http://ads.x.net/a/b/track", "http://com/fr/" + "a" * 3000, "http://b.org:80/", "http://x.com//example.org/es/", "http://x.org/es/\n1"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules).collect()
    assert len(got) == len(urls)
    for row in got:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        assert (row.host, row.path) == (host, path)
        fitting = [r for r in rules if _fits(host, path, r.pattern)]
        best = max(fitting, key=lambda r: len(r.pattern), default=None)
        assert (row.rule, row.verdict) == ((best.pattern, best.verdict) if best else (None, "allow")), urls[row.page_id]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_rule_needs_a_path():
    with pytest.raises(ValueError):
        Rule("block", "example.org")


def test_top_k_equals_full_scan(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # ties beyond k
    rows += [(2000, None), (2020, [float("nan")] * 12), (2040, [None] * 12), (2060, [0.0] * 12), (2080, [1.0, 2.0])]
    vectors = quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64).cache()
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows} - {2000, 2020, 2040}
    got = top_k(vectors, vectors.where("vec_id % 20 = 0"), 20, block_rows=150).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in (i for i in whole if i % 20 == 0 and len(whole[i]) == 12):
        scores = [(i, sum(a * b for a, b in zip(v, whole[q], strict=True))) for i, v in whole.items() if i != q and len(v) == 12]
        assert found[q] == sorted(scores, key=lambda x: (-x[1], x[0]))[:20]
    assert 2080 not in found


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(text, items, window):
    words = [m.group() for m in WORD.finditer((text or "").translate(_fold))]
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall((item or "").translate(_fold))
        for i in range(max(1, len(own) - window + 1) if own else 0):
            run = own[i:i + window]
            for j in range(len(words) - len(run) + 1):
                if words[j:j + len(run)] == run:
                    hit.update(range(j, j + len(run)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("automaton_chars", [4_000_000, 900])
def test_contamination_equals_direct_comparison(spark, automaton_chars):
    rng = random.Random(5)
    words = ["Ä", "b", "The", "cat", "été", "7", "dog", "x1"]
    say = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ",", " -"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 3, 6, 14]))) for i in range(12)] + [(50, None), (51, "!?"), (9, "the cat the cat the cat")]
    docs = [(i, say(rng.choice([0, 2, 30, 200]))) for i in range(60)] + [(100, None), (101, ""), (102, items[3][1]), (102, items[3][1]), (103, " ".join(["The cat"] * 40))]
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
                             window=5, automaton_chars=automaton_chars, keep=("text",)).withColumn("n_hit", hit_words()).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == _expected(r.text, items, 5)
        assert sum(len(WORD.findall(r.text[s.start:s.end])) for s in r.spans) == r.n_hit


def test_contaminated_documents_go(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, f"So: {passage.upper()}!", 5), (2, "clean", 6), (3, passage + " x" * 400, 7), (4, None, None)], "doc_id long, text string, items int")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert drop_contaminated(docs.limit(0), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_adjoining_passages_make_one_span_with_any_number_of_automata(spark):
    words = [f"w{k}" for k in range(80)]
    docs = spark.createDataFrame([(1, "before, " + ", ".join(words) + "; after"), (2, "nothing"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{k}", " ".join(words[k:k + 5])) for k in range(0, 80, 5)], "item_id string, text string")
    one, many = (sorted(find_contamination(docs, items, automaton_chars=n).collect(), key=lambda r: r.doc_id) for n in (4_000_000, 1_000))
    assert one == many and [tuple(s) for s in one[0].spans] == [(8, 8 + len(", ".join(words)))]

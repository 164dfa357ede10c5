"""What the corpus queries return, computed directly on small tables made up for the tests."""

import hashlib
import random
import re

import pytest

from seqlab.llm import queries
from tests.llm.test_whole_tables import PASSAGE, _write


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 6)))
    texts = [" ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(400)]
    texts = [t + " zorkish" * (i % 3 == 0) for i, t in enumerate(texts)]
    texts[1] += f" {PASSAGE}. 4111 1111 1111 1111 or 10.0.0.300, 10.0.0.30 and a@b.example, +44 20 7946 0000"
    pages = [(1, "u", "é" * 600), (2, "u", "é" * 600), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    return _write(spark, tmp_path_factory.mktemp("digests"), documents=[(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                  labels=[(i, i % 2, int(i % 3 == 0)) for i in range(400)], benchmark=[("b", PASSAGE), ("a", PASSAGE + " and on"), ("c", "not there at all")], pages=pages)


def test_personal_data_digest(spark, folder):
    row = queries.personal_data_spans(spark, folder).where("doc_id = 1").first()
    text = queries.table(spark, folder, "documents").where("doc_id = 1").first().text
    forms = [("email", r"a@b\.example"), ("ip", r"10\.0\.0\.30\b"), ("card", "4111 1111 1111 1111"), ("phone", r"\+44 20 7946 0000")]
    spans = [f"{kind}:{m.start()}:{m.end()}" for kind, form in forms for m in re.finditer(form, text) if text[m.end():m.end() + 1] != "0"]
    assert len(spans) == 4 and tuple(row)[1:6] == (1, 1, 1, 1, _sha(",".join(spans))) and row.spans.startswith(",".join(spans))


def test_benchmark_digest(spark, folder):
    rows = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    assert (rows[1].n_hit, rows[1].n_items, rows[1].items_sha256, rows[1].contaminated) == (len(PASSAGE.split()), 2, _sha("a,b"), True)
    assert (rows[2].n_hit, rows[2].n_items, rows[2].items_sha256, rows[2].contaminated) == (0, 0, _sha(""), False)


def test_archive_digests(spark, folder):
    found = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, folder).collect()}
    sha1 = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert found == {1: (1200, sha1("é" * 600), "revisit", 2), 2: (1200, sha1("é" * 600), "response", None), 3: (5, sha1("short"), "response", None),
                     4: (5, sha1("short"), "response", None), 5: (0, sha1(""), "response", None)}


@pytest.mark.parametrize("query,label", [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_labels_of_held_out_documents_change_no_score(spark, folder, tmp_path, query, label):
    before = query(spark, folder).collect()
    held_out = [r.doc_id for r in before if r.held_out]
    tables = {name: queries.table(spark, folder, name) for name in ("documents", "labels")}
    labels = [(r.doc_id, *(1 - v if r.doc_id in held_out else v for v in (r.quality, r.toxic))) for r in tables["labels"].collect()]
    changed = _write(spark, tmp_path, documents=[tuple(r) for r in tables["documents"].collect()], labels=labels)
    assert 40 < len(held_out) < 140 and sorted(query(spark, changed).collect()) == sorted(before)

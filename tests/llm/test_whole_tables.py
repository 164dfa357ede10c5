"""Every corpus query over odd and empty tables, and the whole pipeline, on documents made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seqlab.llm import queries

PASSAGE = "Which of these seven quiet rivers runs north past the old mill before it meets the sea"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
#: Names that the operators use for columns of their own.
CLASHING = ["label", "_label", "score", "items", "spans", "digest", "component_id", "n_words", "host", "payload", "_text", "keys", "vector", "rank", "_document"]
PER_DOCUMENT = [queries.benchmark_overlap, queries.quality_scores, queries.personal_data_spans, queries.near_duplicates, queries.document_pieces, queries.toxicity_scores]
PER_PAGE = [queries.url_verdicts, queries.page_texts, queries.archived_pages]


def _write(spark, folder, clashing=(), **rows):
    for name, schema in SCHEMAS.items():
        table = spark.createDataFrame(rows.get(name, []), schema)
        table = table.withColumns({c: F.lit("x") for c in clashing if c not in table.columns}) if clashing else table
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """Nulls in every column, empty and long texts, repeated rows and ids, and columns with clashing names."""
    docs = [(1, "a b c d e f", None, "s", 11), (1, "a b c d e f", None, "s", 11), (2, None, "en", None, None), (3, "", "en", "s", 0), (None, PASSAGE, "en", "s", 1),
            (None, None, None, None, None), (4, "word " * 40_000, "en", "s", 200_000), (5, "x" * 100_000, "en", "s", 100_000), (6, PASSAGE, "en", "s", 80)]
    return _write(
        spark, tmp_path_factory.mktemp("odd"), CLASHING, documents=docs,
        labels=[(1, 1, 0), (1, 0, 1), (3, None, None), (None, 1, 1), (6, 0, 1), (99, 1, 0)],
        benchmark=[("i", PASSAGE), ("i", PASSAGE), (None, PASSAGE), ("j", None), ("k", "")],
        pages=[(1, "http://example.org/es/", "<p>" + "text " * 400), (1, None, None), (None, "x", "<p>" + "text " * 400), (3, "", "")],
        embeddings=[(20, [1.0, 2.0]), (20, [1.0, 2.0]), (None, [1.0, 2.0]), (40, None), (60, [None, 1.0]), (3, [0.5, 0.5])])


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", PER_DOCUMENT + PER_PAGE, ids=lambda q: q.__name__)
def test_one_row_for_every_row(spark, odd, empty, query):
    rows = query(spark, odd).collect()
    assert len(rows) == (9 if query in PER_DOCUMENT else 4)
    assert query(spark, empty).count() == 0


def test_search_leaves_out_unusable_vectors(spark, odd, empty):
    assert [tuple(r) for r in queries.nearest_vectors(spark, odd).collect()] == [(20, 1, 3, 64 * 32 + 128 * 32)]
    assert queries.nearest_vectors(spark, empty).count() == 0


def test_pipeline_keeps_exactly_the_clean_documents(spark, empty, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) for _ in range(500)]
    texts = {i: [rng.choice(words) for _ in range(60)] for i in range(400)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:
        for _ in range(4):
            texts[i].insert(rng.randrange(60), "zorkish")
    texts = {i: " ".join(t) for i, t in texts.items()}
    copies = {1000: texts[1], 1001: texts[1] + " end", 1002: texts[2].upper()}
    contaminated = {1100: f"{texts[3][:100]} {PASSAGE.upper()}!"}
    odd = {1200: "", 1201: None, 1202: f"write to someone@example.org {texts[5][:90]}"}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in (texts | copies | contaminated | odd).items()]
    folder = _write(spark, tmp_path, documents=rows, labels=[(i, 1, int(i in toxic)) for i in range(300)], benchmark=[("i", PASSAGE)])
    kept = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in kept.collect()) == sorted((texts.keys() - toxic) | odd.keys())
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_stages_but_the_last_return_the_documents_columns(spark, odd):
    docs = queries.table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns

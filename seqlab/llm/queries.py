"""The operators applied to a folder of corpus tables.

Each function takes the session and a folder with ``documents.parquet``,
``pages.parquet`` and so on, and returns one row per input row (searches: per
hit), with digests in place of long values.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlab.llm import (
    decontamination, jaccard_join, main_text, merkle_manifest, periodic_runs, personal_data, piece_bpe, quality,
    source_mix, topk_search, toxicity, url_filter, warc)
from seqlab.session import checkpoint_dir

URL_RULES = tuple(url_filter.Rule(*rule) for rule in (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")))
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = PIECE_MODEL, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A fixed share of documents by their id, to keep some from training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumn("n_hit", decontamination.hit_words()).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("n_hit", "n_words").alias("contaminated"), "spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products, on 1/64 steps, for every twentieth vector against all others."""
    vectors = topk_search.quantise(table(spark, folder, "embeddings"), 64)
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels of three quarters of the documents."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = quality.score_quality(documents, quality.train(documents, labels.where(_fold(4) != 2)))
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.learn_patterns(documents))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS[:4]),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "id")), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_join.near_duplicate_components(table(spark, folder, "documents"))


def piece_digests(documents: DataFrame) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    encoded = piece_bpe.encode_and_decode(documents, tokenizer_file())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return piece_digests(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from labels of four fifths of the documents."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.score_toxicity(documents, toxicity.train(documents, labels.where(_fold(5) != 0)))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives in the shared checkpoint folder and lists the records read back."""
    archives = f"{checkpoint_dir(spark)}/archives-{uuid4().hex}"
    warc.write_archives(warc.plan_records(table(spark, folder, "pages")), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_digests(documents: DataFrame) -> DataFrame:
    """Number and digest of every document's periodic runs, the run with most periods, and the digest of the collapsed text.

    Of runs with as many periods as each other, the first by start and then period counts.
    """
    found = periodic_runs.collapse_runs(documents)
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.reduce("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                    lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_digest(text: Column | None = None) -> Column:
    """Digest of a document's row, optionally with another text."""
    return merkle_manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.col("text") if text is None else text)


def checked_manifest(documents: DataFrame) -> DataFrame:
    """Every document's place in the manifest, and whether its row as received (``received``, a digest) belongs there."""
    found = merkle_manifest.build_manifest(documents.select("doc_id", "source", document_digest().alias("leaf"), "received"))
    return found.withColumn("folded_root", merkle_manifest.fold_witness(F.col("received"), F.col("witness"))).select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2 and 3 in turn, takes from every document."""
    return source_mix.mix_sources(table(spark, folder, "documents"))

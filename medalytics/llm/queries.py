"""One job per corpus operator over the stored tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalytics.llm import decontamination, language_model, manifest, near_duplicates, ngram_join, packing, quality, repeated_passages, secret_scan, token_counts, toxicity, vector_codes, web_archive
from medalytics.session import new_run_dir
from medalytics.sources.tables import read_table


def _fold(folds: int):
    """A fold of each document that depends on its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(4) != 2)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a fresh ledger."""
    ledger = token_counts.TokenLedger(spark, new_run_dir(spark, "token-ledger"))
    ledger.commit("documents", added=token_counts.count_tokens(read_table(spark, data_dir, "documents")))
    return ledger.totals()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(packing.cut_documents(read_table(spark, data_dir, "documents")))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document and the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by rules and by character models."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.fit_ratio(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archive that this job writes."""
    pages = read_table(spark, data_dir, "pages")
    return web_archive.read_archive(web_archive.write_archive(pages, web_archive.archive_folder(spark)))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict to keep or drop every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judge_quality(docs, quality.fit_lines(docs, read_table(spark, data_dir, "labels")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learned from nine of ten folds."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.fit_model(docs.where(_fold(10) != 0))
    return language_model.score_texts(docs, model).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, as they are or reworded."""
    docs = read_table(spark, data_dir, "documents")
    blocks = decontamination.prepare_items(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.find_items(docs, blocks)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 100-byte passages that also stand earlier in the corpus."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every stored vector, with its error and that of its label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_error(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a manifest of all, checked after changing one text in five."""
    docs = read_table(spark, data_dir, "documents")
    changed = F.when(_fold(5) == 0, manifest.leaf_digest(manifest.lower_ascii("text")))
    return manifest.prove(manifest.build_manifest(docs, changed)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document, linked by four fifths of common word sequences."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))

"""Runnable jobs: each reads its table from a folder, applies one operator to
every row and returns one row per document, page, conversation or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.llm import (chat_format, decontamination, html_text, language_id, line_dedup,
                             merkle, mixing, near_duplicates, quality_rules, spelling_variants,
                             token_files, top_k, toxicity)
from counterline.session import new_output_dir
from counterline.sources.tables import table_path

TOXIC_FROM = 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def in_fold(folds: int, fold: int):
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out of
    training so that accuracy can be measured on it."""
    documents = read(spark, folder, "documents")
    model = toxicity.train_toxicity(documents, read(spark, folder, "labels").where(~in_fold(3, 1)))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every
    document, with sources weighted 5, 2, 1 in turn and repeated twice at most."""
    return mixing.mix_sources(read(spark, folder, "documents"), weights=(5, 2, 1), share=1.5,
                              max_epochs=2.0).drop("text_hash")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document's token ids to Parquet files and returns where
    each document lies in them, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = new_output_dir(spark, "document-tokens")
    token_files.write_token_files(read(spark, folder, "documents"), tokenizer, out)
    return token_files.token_digests(spark, out)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = decontamination.find_benchmark_passages(read(spark, folder, "documents"),
                                                    read(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds."""
    documents = read(spark, folder, "documents")
    kept = line_dedup.drop_repeated_lines(documents, line_dedup.LineIndex.of(documents))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document with letters, however far from the known ones;
    a quarter of the documents is held out of training so that accuracy can be
    measured on it."""
    documents = read(spark, folder, "documents")
    model = language_id.train_languages(documents.where(~in_fold(4, 2)))
    return language_id.identify_languages(documents, model, reject_below=0.0).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_k.top_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85."""
    groups = near_duplicates.near_duplicate_groups(read(spark, folder, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Writes conversations as training windows and returns, read back from
    the files, digests of every conversation's turns and of its targets."""
    spark = conversations.sparkSession
    out = new_output_dir(spark, "chat-windows")
    chat_format.chat_windows(conversations).write.parquet(out)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                F.lit("\n"))), "")
    targets = F.array_join("targets", "")
    return chat_format.read_windows(spark.read.parquet(out)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(targets).cast("bigint").alias("loss_chars"),
        F.sha2(targets.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def verified_documents(leaves: DataFrame) -> DataFrame:
    """Manifest of the documents, and whether what was received of each of them
    (digest ``received``) still leads to the manifest's root."""
    folded = merkle.fold_proof(F.col("received"), F.col("proof"))
    return merkle.merkle_manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and their verdict on every document."""
    return quality_rules.judge_quality(read(spark, folder, "documents")).drop("n_lines")


def word_forms(documents: DataFrame) -> DataFrame:
    """Frequent words of the documents with the form each is a variant of."""
    return spelling_variants.spelling_variants(documents, min_letters=5, min_count=3, times=2)

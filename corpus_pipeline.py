"""From raw documents to token files, in five stages.

Every stage reads what the one before it wrote and works on all of it. Run the
whole with :func:`run`, or the functions of ``STAGES`` one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from counterline.functions.numbering import materialize
from counterline.llm.decontamination import drop_contaminated
from counterline.llm.jobs import read
from counterline.llm.mixing import mixed_documents
from counterline.llm.near_duplicates import drop_near_duplicates
from counterline.llm.token_files import token_digests, write_token_files
from counterline.llm.toxicity import drop_toxic, train_toxicity
from counterline.session import new_output_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier, trained on the labelled ones, rejects."""
    return drop_toxic(docs, train_toxicity(docs, read(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    return drop_near_duplicates(docs, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents from each source up to its target, some of them twice."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token files and returns where each document lies in them."""
    out = new_output_dir(spark, "corpus-tokens")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), out)
    return token_digests(spark, out)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each stage's rows are
    written to the session's checkpoint folder and read again by the next."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-stage")
    return docs

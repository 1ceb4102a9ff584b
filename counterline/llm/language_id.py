"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of hashed character n-grams (one to three
letters). The training texts of each language are clustered, so a language with
several registers keeps several centroids. A text gets the language of the
centroid with the highest cosine, or none if that is below a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize
from counterline.llm.batches import map_batches

BINS = 4096
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]          # of each centroid
    centroids: np.ndarray         # one row per centroid, length 1
    idf: np.ndarray
    limits: np.ndarray            # of each centroid: cosines below it are too far for its language


def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """How often each hashed n-gram occurs, or None for a text without letters.
    Runs of anything but letters count as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    alphabetic = letters[codes]
    if not alphabetic.any():
        return None
    codes = np.where(alphabetic, codes, 32)
    keep = np.ones(len(codes), bool)
    keep[1:] = alphabetic[1:] | alphabetic[:-1]
    one = np.concatenate(([32], codes[keep], [32])).astype(np.uint32) * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (one[2:] >> np.uint32(5))) * np.uint32(0xC2B2AE35)
    return np.bincount(np.concatenate((one, two, three)) >> np.uint32(20), minlength=BINS)


def unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts, dtype=np.float32) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from rows far from each other."""
    centres = [vectors.mean(0)]
    for _ in range(k):
        centres.append(vectors[np.argmin(np.max(vectors @ np.array(centres).T, axis=1))])
    centres = np.array(centres[1:])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[nearest == i].mean(0) for i in range(len(centres))
                            if (nearest == i).any()])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def train_languages(documents: DataFrame, per_language: int = 1500,
                    centroids: int = 4) -> LanguageModel:
    """Learn centroids from about ``per_language`` documents of each language.

    ``documents`` has doc_id, text and lang; rows without a language, text or
    letter are ignored. The sample is drawn by the hash of the id. Each
    language is clustered in its own task; only its centroids are collected.
    """
    known = documents.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language.
    sample = (known.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang")
              .where(draw < per_language / F.col("n")).select("text", "lang"))

    def start():
        letters = letter_table()

        def step(batch):
            found = [(lang, counts) for lang, counts in
                     ((lang, gram_counts(text, letters)) for text, lang in
                      zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()))
                     if counts is not None]
            return {"lang": [f[0] for f in found],
                    "counts": [f[1].astype("<f4").tobytes() for f in found]}
        return step

    vectors = materialize(map_batches(sample, start, "lang string, counts binary"), "languages")

    def document_frequencies(batches):
        seen, rows = np.zeros(BINS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for counts in batch.column("counts").to_pylist():
                seen += np.frombuffer(counts, "<f4") > 0
        yield pa.RecordBatch.from_pydict({"bin": np.arange(-1, BINS),
                                          "n": np.concatenate(([rows], seen))})

    found = dict((vectors.mapInArrow(document_frequencies, "bin bigint, n bigint")
                  .groupBy("bin").agg(F.sum("n"))).collect())       # one row per bin
    idf = np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(i, 0) for i in range(BINS)])))
    idf = (idf + 1).astype(np.float32)

    def centres(key, group):
        rows = np.array([unit_vector(np.frombuffer(c, "<f4"), idf)
                         for c in group.column("counts").to_pylist()])
        centres = cluster(rows, min(centroids, len(rows)))
        # Texts are closer to centroids made from them, so one half measures the other's.
        half, other = rows[::2], rows[1::2]
        near = other @ cluster(half, min(centroids, len(half))).T
        least = float(np.quantile(near.max(1), 0.01)) if len(other) else 0.0
        return pa.Table.from_pydict({
            "lang": [key[0].as_py()] * len(centres),
            "centroid": [c.astype("<f4").tobytes() for c in centres],
            "least": [least] * len(centres)})

    rows = sorted(vectors.groupBy("lang").applyInArrow(
        centres, "lang string, centroid binary, least double").collect(), key=tuple)
    return LanguageModel([r["lang"] for r in rows],
                         np.array([np.frombuffer(r["centroid"], "<f4") for r in rows]).reshape(
                             len(rows), BINS), idf, np.array([r["least"] for r in rows]))


def identify_languages(documents: DataFrame, model: LanguageModel,
                       reject_below: float | None = None) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its whole text.

    The score is the cosine to the nearest centroid, 0 to 1. A null text, a
    text without letters and one whose score is below ``reject_below`` get
    ``und``; by default the limit is what 99% of a language's training texts
    reach, and 0 rejects no text with letters. Each row, repeated or not, gives one row; other columns are
    ignored. A model without languages calls everything ``und``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.languages, model.centroids, model.idf, model.limits))

    def start():
        letters = letter_table()
        languages, centroids, idf, limits = shared.value
        columns = np.ascontiguousarray(centroids.T)

        def judge(text):
            counts = gram_counts(text, letters) if text and languages else None
            if counts is None:
                return UNKNOWN, 0.0
            near = unit_vector(counts, idf) @ columns
            best = int(np.argmax(near))
            score = float(min(1.0, max(0.0, near[best])))
            least = limits[best] if reject_below is None else reject_below
            return (languages[best] if score >= least else UNKNOWN), score

        def step(batch):
            found = [judge(text) for text in batch.column("text").to_pylist()]
            return {"doc_id": batch.column("doc_id"), "lang_pred": [f[0] for f in found],
                    "score": [f[1] for f in found]}
        return step

    return map_batches(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"),
                       start, "doc_id bigint, lang_pred string, score double")

"""Toxicity classifier that is regularised with counterfactual sentences.

A logistic regression over the words and word stems of a document. Training
also sees each labelled document with its identity terms swapped for others of
their group, and is penalised for any change of score between the two. A
neutral mention of a group therefore does not raise the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.llm.batches import keep_rows, map_batches

# Interchangeable mentions of people. The first word of a group is neutral, so
# swapping also compares a mention with none.
IDENTITY_GROUPS = (
    ("people", "women", "men", "girls", "boys", "transgender", "gays", "lesbians"),
    ("person", "woman", "man", "girl", "boy"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "catholic"),
    ("local", "black", "white", "asian", "african", "european", "latino", "arab", "mexican"),
    ("residents", "immigrants", "refugees", "foreigners", "migrants"),
    ("healthy", "disabled", "deaf", "blind", "autistic"),
    ("adult", "gay", "lesbian", "straight", "bisexual", "queer", "trans"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "réfugiés"),
    ("gente", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros",
     "refugiados"),
)

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    features: dict[str, int]
    weights: np.ndarray
    bias: float


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, which inflected forms share."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


def known_features(words: set[str], features: dict[str, int], seen: dict[str, tuple]) -> set[int]:
    """Ids of the features that occur; ``seen`` remembers words of this task."""
    found: set[int] = set()
    if len(seen) > 500_000:
        seen.clear()
    for word in words:
        ids = seen.get(word)
        if ids is None:
            ids = seen[word] = tuple(features[f] for f in features_of(word) if f in features)
        if ids:
            found.update(ids)
    return found


def swapped(words: set[str], groups=IDENTITY_GROUPS) -> list[set[str]]:
    """The set of words with every identity term replaced: once by the neutral
    word of its group, once by the group's next term."""
    to_neutral, to_next = {}, {}
    for group in groups:
        for i, term in enumerate(group):
            if term in words:
                to_neutral[term] = group[0]
                to_next[term] = group[(i + 1) % len(group)]
    return [{swap.get(w, w) for w in words} for swap in (to_neutral, to_next) if swap]


def labelled_sample(documents: DataFrame, labels: DataFrame, max_per_class: int) -> DataFrame:
    """At most ``max_per_class`` documents of each label, those with the lowest
    hash of their id. Ids labelled both ways are left out."""
    marks = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
             .where("toxic = other").select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [marks.where(F.col("toxic") == c).orderBy(*order).limit(max_per_class)
              for c in (0, 1)]
    # Two classes of max_per_class narrow rows at most, so this side is bounded.
    return documents.select("doc_id", "text").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")


def choose_features(sample: DataFrame, max_features: int, min_documents: int) -> list[str]:
    """The features whose document frequency differs most between the labels,
    by the log-likelihood ratio."""
    def start():
        def step(batch):
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(),
                                   batch.column("toxic").to_pylist()):
                words = set(WORD.findall((text or "").lower()))
                counts[toxic > 0].update({f for w in words for f in features_of(w)})
            names = list(counts[0].keys() | counts[1].keys())
            return {"feature": names, "clean": [counts[0][f] for f in names],
                    "toxic": [counts[1][f] for f in names]}
        return step

    counted = (map_batches(sample, start, "feature string, clean bigint, toxic bigint")
               .groupBy("feature").agg(F.sum("clean").alias("a"), F.sum("toxic").alias("b"))
               .where(F.col("a") + F.col("b") >= min_documents))
    sizes = {r["toxic"]: r["n"] for r in
             sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return []

    def part(k, n, share):
        return F.when(k > 0, k * F.log(k / (n * share))).otherwise(0.0) + \
            F.when(n - k > 0, (n - k) * F.log((n - k) / (n * (1 - share)))).otherwise(0.0)

    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    share = (a + b) / (n0 + n1)
    ratio = F.when(share < 1, part(a, F.lit(float(n0)), share) + part(b, F.lit(float(n1)), share))
    best = (counted.withColumn("gain", F.coalesce(ratio, F.lit(0.0))).where("gain > 8")
            .orderBy(F.desc("gain"), "feature").limit(max_features))
    return [r["feature"] for r in best.select("feature").collect()]


def fit(rows: list[list[int]], labels: np.ndarray, pairs: list[tuple[list[int], list[int]]],
        n_features: int, swap_penalty: float, ridge: float, steps: int = 400):
    """Logistic regression with equal weight for both labels, a ridge penalty
    and the mean squared score change over ``pairs`` of swapped documents."""
    def matrix(lists):
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        columns = np.fromiter((f for row in lists for f in row), np.int64, int(sizes.sum()))
        return np.repeat(np.arange(len(lists)), sizes), columns

    row, column = matrix(rows)
    balance = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()),
                       0.5 / max(1, (labels == 0).sum()))
    # A swap removes some features (-1) and adds others (+1).
    gone, came = matrix([p[0] for p in pairs]), matrix([p[1] for p in pairs])
    weights, bias = np.zeros(n_features), 0.0
    grad_sum, bias_sum = np.full(n_features, 1e-8), 1e-8
    for _ in range(steps):
        score = np.bincount(row, weights[column], len(rows)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels)
        grad = np.bincount(column, error[row], n_features) + ridge * weights
        if pairs:
            change = np.bincount(came[0], weights[came[1]], len(pairs)) - \
                np.bincount(gone[0], weights[gone[1]], len(pairs))
            change *= 2 * swap_penalty / len(pairs)
            grad += np.bincount(came[1], change[came[0]], n_features) - \
                np.bincount(gone[1], change[gone[0]], n_features)
        grad_sum += grad * grad
        bias_sum += error.sum() ** 2
        weights -= 0.5 * grad / np.sqrt(grad_sum)
        bias -= 0.5 * error.sum() / math.sqrt(bias_sum)
    return weights, bias


def train_toxicity(documents: DataFrame, labels: DataFrame, max_per_class: int = 8000,
                   max_features: int = 4000, min_documents: int = 3, swap_penalty: float = 10.0,
                   ridge: float = 1e-5) -> ToxicityModel:
    """Fit the classifier on a bounded sample of the labelled documents.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1);
    rows with nulls there are ignored. Without labels of both kinds the model
    scores every text 0.
    """
    sample = labelled_sample(documents, labels, max_per_class)
    names = choose_features(sample, max_features, min_documents)
    features = {f: i for i, f in enumerate(names)}
    if not features:
        return ToxicityModel({}, np.zeros(0), -30.0)

    def start():
        seen: dict[str, tuple] = {}

        def step(batch):
            out = {"toxic": batch.column("toxic"), "known": [], "gone": [], "came": []}
            for text in batch.column("text").to_pylist():
                words = set(WORD.findall((text or "").lower()))
                known = known_features(words, features, seen)
                others = [known_features(s, features, seen) for s in swapped(words)]
                out["known"].append(sorted(known))
                out["gone"].append([sorted(known - o) for o in others])
                out["came"].append([sorted(o - known) for o in others])
            return out
        return step

    # At most two classes of max_per_class rows of feature ids reach the caller.
    found = map_batches(sample, start, "toxic int, known array<int>, gone array<array<int>>, "
                                       "came array<array<int>>").collect()
    found.sort(key=lambda r: (r["toxic"], r["known"]))
    pairs = [(g, c) for r in found for g, c in zip(r["gone"], r["came"]) if g or c]
    weights, bias = fit([r["known"] for r in found], np.array([r["toxic"] for r in found], float),
                        pairs, len(features), swap_penalty, ridge)
    return ToxicityModel(features, weights, float(bias))


def scorer(model: ToxicityModel, spark):
    """Builds, in a task, the function from texts to scores."""
    shared = spark.sparkContext.broadcast((model.features, model.weights, model.bias))

    def start():
        features, weights, bias = shared.value
        seen: dict[str, tuple] = {}

        def score(text: str | None) -> float:
            known = known_features(set(WORD.findall((text or "").lower())), features, seen)
            total = bias + float(weights[sorted(known)].sum()) if known else bias
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))
        return score

    return start


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document, from its whole text.

    Null and empty texts have no features and get the model's base score; each
    row, repeated or not, gives one row. Other columns are ignored.
    """
    ready = scorer(model, documents.sparkSession)

    def start():
        score = ready()
        return lambda batch: {"doc_id": batch.column("doc_id"),
                              "score": [score(t) for t in batch.column("text").to_pylist()]}

    return map_batches(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"),
                       start, "doc_id bigint, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    ready = scorer(model, documents.sparkSession)

    def start():
        score = ready()
        return lambda batch: [score(t) < threshold for t in batch.column("text").to_pylist()]

    return keep_rows(documents, start)

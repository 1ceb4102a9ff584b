"""Quality rules whose limits follow the data they judge.

A fixed cutoff that fits English prose drops half of another language or of a
source with its own habits. Here every language and source gets its own limits,
read from quantile sketches of its documents: the quartiles, widened by a
multiple of the distance between them.

A sketch is a table of counts by logarithmic bucket, so a quantile is right
within one per cent of its value. Sketches merge by adding counts: Spark sums
them per task before it shuffles, those of later documents can be added, and
groups with few documents take the merged sketch of their language or, failing
that, of all documents.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize
from counterline.llm.batches import map_batches

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 8                             # words in a window that should not repeat
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
BUCKET_STEP = math.log(1.01 / 0.99)    # one per cent to either side of a bucket's middle

# Measures of a document: formula, the distance between quartiles that is taken
# where the documents lie closer together, and whether low values are suspicious too.
MEASURES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.05, False),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.2, False),
    "word_length": ("try_divide(word_chars, n_words)", 0.5, True),
}
GROUP = ["lang", "source"]


def repeated_words(words: list) -> int:
    """Words inside windows of ``WINDOW`` words that occur more than once.
    Windows are named by pairs of shorter ones, which compares them exactly."""
    if len(words) <= WINDOW:
        return 0
    seen: dict = {}
    names = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    width = 1
    while width < WINDOW:
        pairs = names[:-width] * (names.max() + 1) + names[width:]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        width *= 2
    inside = np.convolve(counts[names] > 1, np.ones(WINDOW, np.int64))
    return int(np.count_nonzero(inside))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one whole text."""
    text = text or ""
    words = text.encode().split()      # of bytes: at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


def measure_documents(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the ``COUNTS`` of every document."""
    def start():
        def step(batch):
            counts = zip(*(text_counts(text.as_py()) for text in batch.column("text")))
            return {name: batch.column(name) for name in ("doc_id", "lang", "source")} | \
                dict(zip(COUNTS, map(list, counts)))
        return step

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.col("lang").cast("string").alias("lang"),
                            F.col("source").cast("string").alias("source"), "text")
    return map_batches(rows, start, "doc_id bigint, lang string, source string, "
                       + ", ".join(f"{name} bigint" for name in COUNTS))


def passes_base_rules(min_words: int = 20, max_repeated_percent: int = 30) -> Column:
    """Rules that hold everywhere: enough words, and not the same ones again and again."""
    return (F.col("n_words") >= min_words) \
        & (100 * F.col("n_repeat_words") <= max_repeated_percent * F.col("n_words"))


def sketch_measures(measured: DataFrame) -> DataFrame:
    """Sketches of every measure per language and source: lang, source,
    measure, bucket (null for zero) and documents. Sketches of separate sets of
    documents merge by a union and a sum over equal buckets."""
    values = F.create_map(*(part for name, (formula, _, _) in MEASURES.items()
                            for part in (F.lit(name), F.expr(formula))))
    rows = measured.where("n_words > 0").select(*GROUP, F.explode(values).alias("measure", "value"))
    bucket = F.when(F.col("value") > 0, F.ceil(F.ln("value") / BUCKET_STEP).cast("int"))
    return rows.groupBy(*GROUP, "measure", bucket.alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("documents"))


def learn_limits(sketches: DataFrame, spread: float = 3.0, min_documents: int = 100) -> DataFrame:
    """Limits of every language and source: lang, source and ``limits``, a map
    from measure to its lowest and highest accepted value.

    A limit lies ``spread`` times the distance between the quartiles beyond
    them. Groups of fewer than ``min_documents`` take the limits of their
    language, and small languages those of all documents.
    """
    null = F.lit(None).cast("string")
    scopes = F.inline(F.array(*(
        F.struct(F.lit(level).alias("level"), lang.alias("in_lang"), source.alias("in_source"))
        for level, lang, source in ((0, null, null), (1, F.col("lang"), null),
                                    (2, F.col("lang"), F.col("source"))))))
    scope = ["level", "in_lang", "in_source", "measure"]
    merged = sketches.select("*", scopes).groupBy(*scope, "bucket") \
        .agg(F.sum("documents").alias("documents"))

    # A scope has at most as many rows as there are buckets.
    ordered = Window.partitionBy(*scope).orderBy(F.col("bucket").asc_nulls_first())
    value = F.coalesce(F.exp((F.col("bucket") - 0.5) * BUCKET_STEP), F.lit(0.0))
    ranked = merged.select(*scope, value.alias("value"), F.sum("documents").over(ordered).alias("rank"),
                           F.sum("documents").over(Window.partitionBy(*scope)).alias("total"))
    quartile = lambda q: F.min(F.when(F.col("rank") >= q * F.col("total"), F.col("value")))
    found = ranked.groupBy(*scope, "total").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))

    rule = F.create_map(*(part for name, (_, least, low) in MEASURES.items()
                          for part in (F.lit(name), F.struct(F.lit(least).alias("least"),
                                                             F.lit(low).alias("low")))))[F.col("measure")]
    margin = spread * F.greatest(F.col("q3") - F.col("q1"), rule["least"])
    limit = F.struct(F.when(rule["low"], F.col("q1") - margin).alias("low"),
                     (F.col("q3") + margin).alias("high"))
    found = found.where((F.col("level") == 0) | (F.col("total") >= min_documents)) \
        .groupBy("level", "in_lang", "in_source") \
        .agg(F.map_from_entries(F.collect_list(F.struct("measure", limit))).alias("limits"))

    groups = sketches.select(*GROUP).distinct()
    of = lambda level: found.where(F.col("level") == level)
    own, language = (of(n).withColumnRenamed("limits", f"limits_{n}") for n in (2, 1))
    return groups.join(own, groups["lang"].eqNullSafe(own["in_lang"])
                       & groups["source"].eqNullSafe(own["in_source"]), "left") \
        .select(*GROUP, "limits_2") \
        .join(language, F.col("lang").eqNullSafe(F.col("in_lang")), "left") \
        .select(*GROUP, F.coalesce("limits_2", "limits_1", of(0).select("limits").scalar())
                .alias("limits"))


def judge_quality(documents: DataFrame, spread: float = 3.0) -> DataFrame:
    """doc_id, the ``COUNTS`` of every document, ``base_failed`` and ``kept``.

    Limits are learned from the documents that pass the base rules. Null texts
    are empty and fail those rules; null languages and sources are groups of
    their own; repeated rows are judged one by one; columns other than doc_id,
    lang, source and text are ignored.
    """
    measured = materialize(measure_documents(documents), "document-measures")
    usable = measured.where(passes_base_rules())
    # Written, so that the planner knows its size when it chooses the join.
    limits = materialize(learn_limits(sketch_measures(usable), spread), "quality-limits") \
        .select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), "limits")
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("in_lang"))
                           & F.col("source").eqNullSafe(F.col("in_source")), "left")
    accepted = passes_base_rules()
    for name, (formula, _, low) in MEASURES.items():
        value, limit = F.expr(formula), F.col("limits")[name]
        accepted &= (value <= limit["high"]) & ((value >= limit["low"]) if low else F.lit(True))
    return joined.select("doc_id", *COUNTS, (~passes_base_rules()).alias("base_failed"),
                         F.coalesce(accepted, F.lit(False)).alias("kept"))

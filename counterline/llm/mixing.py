"""Mix document sources to target weights by weighted random sampling.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis); sorted by that key, the front of a source is a
weighted sample without replacement. Sizes are prefix-summed in key order and
the source's budget is cut there. A budget above the source's size first takes
the source whole, as often as it fits, and only the rest is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LOWEST_WEIGHT = 0.2


def count_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def prose_quality(text: Column, size: Column) -> Column:
    """Weight from LOWEST_WEIGHT to 1: falls as words get shorter than 3 or longer than
    12 characters on average, as in tables of symbols or unbroken data."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    far = F.greatest(F.lit(3.0) - mean, mean - F.lit(12.0), F.lit(0.0))
    return F.greatest(F.lit(LOWEST_WEIGHT), F.lit(1.0) / (F.lit(1.0) + far))


def range_of_key(key: Column, buckets: int) -> Column:
    """Which of ``buckets`` ranges, in key order, an exponential key lies in.

    The ranges hold equal shares of keys of the lowest weight. Higher weights
    crowd the first ranges, at most by their ratio to the lowest: no range gets
    more than 1 / LOWEST_WEIGHT times its even share, whatever the weights.
    """
    below = F.floor((F.lit(1.0) - F.exp(-key * F.lit(LOWEST_WEIGHT))) * F.lit(buckets))
    return F.least(below, F.lit(buckets - 1)).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   max_epochs: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has source and source_size. Sources in code point order, null
    last, take ``weights`` in turn and divide ``share`` times all words by
    weight. No target exceeds ``max_epochs`` times its source; what a source
    cannot take goes to the others by weight. Filling sources by rising ratio
    of ceiling to weight settles all of that in one pass, because the level of
    the uncapped ones only rises. One row per source is sorted here, no
    documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    rows = (sizes.withColumn("weight", F.element_at(
                cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("ceiling", F.col("source_size") * F.lit(float(max_epochs))))
    fill = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (rows.withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share))
                            - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("open")))
    # The first source whose ceiling lies above the level fixes it for the rest.
    free = F.col("level") * F.col("weight") < F.col("ceiling")
    level = F.min(F.when(free, F.struct(F.col("ceiling") / F.col("weight"), F.col("level")))
                  ).over(everything)["level"]
    return rows.withColumn("target", F.least("ceiling", F.coalesce(level * F.col("weight"),
                                                                   F.col("ceiling")))
                           ).select("source", "source_size", "target")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17, buckets: int = 4096) -> DataFrame:
    """How much of each document the mix takes.

    ``documents`` has doc_id, text and source. Returns doc_id, size (words),
    source_size, target and taken; taken counts repeats, so a document that is
    in the mix twice has twice its size. The document at the edge of a budget
    gives only the words that still fit. Null and empty texts have size 0 and
    give nothing; a null source is a source of its own. Each row gives one row.

    Keys depend on the seed, the id and the text alone, so reruns agree. A
    source may hold most rows: its keys are dealt into ``buckets`` ranges that
    are summed first, and rows are sorted only within their range.
    """
    size = count_words(F.col("text"))
    rows = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        size.alias("size"), prose_quality(F.col("text"), size).alias("quality"),
        F.xxhash64("text").alias("text_hash"))
    # uniform in (0, 1]
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 50)) + 1) / F.lit(
        float(1 << 50))
    rows = (rows.withColumn("key", -F.ln(uniform) / F.coalesce("quality", F.lit(LOWEST_WEIGHT)))
            .withColumn("bucket", range_of_key(F.col("key"), buckets))
            .drop("quality"))

    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(
        sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
        weights, share, max_epochs)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("before", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
               .alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source"))
               .select(F.col("b.source").alias("of_source"), F.col("bucket").alias("of_bucket"),
                       "before", "source_size", "target"))

    in_bucket = Window.partitionBy("source", "bucket").orderBy(
        "key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")) - F.col("before") \
        - F.coalesce(F.col("earlier"), F.lit(0))
    return (rows.withColumn("earlier", F.sum("size").over(in_bucket))
            .join(offsets, F.expr("source <=> of_source and bucket = of_bucket"))
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest)))
                    .cast("bigint").alias("taken"), "text_hash"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``documents``, one row per copy taken.

    Documents stay whole: the one at the edge of a source's budget is taken or left
    out, whichever ends nearer the target. Null and empty texts give nothing.
    Repeated rows are taken as often as each other; any column names are allowed.
    """
    plan = (mix_sources(documents, **options).where("taken > 0")
            .groupBy("doc_id", "text_hash")
            .agg(F.round(F.max("taken") / F.max("size")).cast("int").alias("_copies")))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("_hash"))
    return (rows.join(plan, F.expr("document.doc_id <=> doc_id and _hash = text_hash"))
            .select("document", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
            .select("document.*"))

"""Groups words that differ by one letter under their most frequent form.

Near words are found in a sorted list. The list is scanned once per word, and
the rows of the edit matrix that belong to the prefix shared with the line
before are kept; where a prefix is already more than one edit away, all words
that begin with it are skipped.

One edit touches one place, so a word is cut into pieces of up to ``PIECE``
letters and compared only with words that agree in everything but one piece. A
list is then as long as there are ways to fill a few letters, however many
words or documents there are, and every pair is found in exactly one list. Very
long words are cut into ``MOST_PIECES`` longer ones, as each piece comes with
the rest of its word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize
from counterline.llm.batches import map_batches

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
PIECE = 4
MOST_PIECES = 16
FAR = 2                    # stands for every distance above one


def count_words(documents: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """word, n: runs of Latin letters with A-Z in lower case, counted over all texts."""
    def start():
        def step(batch):
            counts = Counter()
            for text in batch.column("text"):
                # Bytes have only A-Z to lower.
                lowered = (text.as_py() or "").encode().lower().decode()
                counts.update(LETTERS.findall(lowered))
            words = [word for word in counts if len(word) >= min_letters]
            return {"word": words, "n": [counts[word] for word in words]}
        return step

    return map_batches(documents.select("text"), start, "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def next_row(row: tuple, depth: int, letter: str, word: str) -> tuple:
    """Row ``depth`` of the edit matrix between a prefix and ``word``: its
    cells one column before, on and after the diagonal."""
    differs = [not (0 < column <= len(word) and word[column - 1] == letter)
               for column in (depth - 1, depth, depth + 1)]
    before = min(row[0] + differs[0], row[1] + 1, FAR)
    on = min(row[1] + differs[1], row[2] + 1, before + 1, FAR)
    return before, on, min(row[2] + differs[2], on + 1, FAR)


def shared_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def one_edit_away(word: str, ordered: list[str], shared: list[int]) -> Iterator[int]:
    """Places in the sorted list ``ordered`` of the words one edit from
    ``word``; ``shared`` has the length of the prefix each has in common with
    the one before it."""
    rows, i = [(FAR, 0, 1)], 0
    while i < len(ordered):
        other = ordered[i]
        del rows[shared[i] + 1:]
        while len(rows) <= len(other):
            row = next_row(rows[-1], len(rows), other[len(rows) - 1], word)
            if min(row) > 1:
                i = bisect_left(ordered, other[:len(rows)] + "\U0010FFFF", i)
                break
            rows.append(row)
        else:
            column = len(word) - len(other) + 1
            if 0 <= column <= 2 and rows[-1][column] == 1:
                yield i
            i += 1


def near_in_list(tail: str, members: list[dict]) -> dict[int, list[int]]:
    """Near words within one list, by place in ``members``. Those hold the
    piece that differs (``middle``), with one letter more if ``longer``. An
    added letter that could stand in a later piece as well is left to that."""
    order = sorted(range(len(members)), key=lambda k: members[k]["middle"])
    ordered = [members[k]["middle"] for k in order]
    shared = [0, *(shared_prefix(a, b) for a, b in zip(ordered, ordered[1:]))]
    near = defaultdict(list)
    for k, member in enumerate(members):
        if member["longer"]:
            continue
        for place in one_edit_away(member["middle"], ordered, shared):
            other = order[place]
            if not members[other]["longer"]:
                near[k].append(other)                   # the other one finds this one itself
            elif not tail or not ordered[place].startswith(member["middle"]):
                near[k].append(other)
                near[other].append(k)
    return near


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best (-n, word), the most frequent near word, for the
    words that have any."""
    # A word meets those of its own length and, with its longer piece, shorter ones.
    length = F.length("word") - F.col("longer").cast("int")
    pieces = F.least(F.ceil(F.col("length") / PIECE), F.lit(MOST_PIECES)).cast("int")
    begin = F.expr("piece * length div pieces").cast("int")
    end = F.expr("(piece + 1) * length div pieces").cast("int") + F.col("longer").cast("int")
    lists = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("longer")) \
        .withColumn("length", length).where(F.col("length") > 0).withColumn("pieces", pieces) \
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))) \
        .select("length", "piece", F.substring("word", F.lit(1), begin).alias("head"),
                F.substring("word", end + 1, F.length("word")).alias("tail"),
                F.struct(F.substring("word", begin + 1, end - begin).alias("middle"), "longer", "n")
                .alias("member")) \
        .groupBy("length", "piece", "head", "tail").agg(F.collect_list("member").alias("members")) \
        .where((F.size("members") > 1) & F.exists("members", lambda m: ~m["longer"]))

    def start():
        def step(batch):
            found = []
            for head, tail, members in zip(*(batch.column(name).to_pylist()
                                             for name in ("head", "tail", "members"))):
                for k, others in near_in_list(tail, members).items():
                    n, form = min((-members[o]["n"], members[o]["middle"]) for o in others)
                    found.append((head + members[k]["middle"] + tail, len(others), -n,
                                  head + form + tail))
            return dict(zip(("word", "n_near", "form_n", "form"), map(list, zip(*found)))) or \
                {"word": [], "n_near": [], "form_n": [], "form": []}
        return step

    return map_batches(lists.select("head", "tail", "members"), start,
                       "word string, n_near bigint, form_n bigint, form string") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                             F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best"))


def follow_forms(links: DataFrame) -> DataFrame:
    """word, root: where the chain of forms from every word ends. Each pass
    doubles the steps taken; as counts at least double per step, six passes
    follow any chain."""
    links = materialize(links.select("word", F.col("form").alias("root")), "spelling-forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        longer = materialize(links.join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")),
            "spelling-forms")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        links = longer.select("word", "root")


def spelling_variants(documents: DataFrame, min_letters: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """word, form, root, n, n_near, form_n for every frequent word of the texts.

    ``form`` is the near word with the highest count (the first in code-point
    order among equals) if it occurs at least ``times`` as often, else null;
    ``root`` is where the chain of forms ends. ``documents`` needs text; null
    texts have no words, repeated rows count again, other columns are ignored.
    """
    words = materialize(count_words(documents, min_letters, min_count), "words")
    found = words.join(near_words(words), "word", "left")
    is_form = -F.col("best.minus_n") >= times * F.col("n")
    found = materialize(found.select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "near-words")
    roots = follow_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

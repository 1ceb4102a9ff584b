"""Manifests, quality rules and spelling variants on small rows made up for the
tests, compared with plain Python."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from counterline.llm import jobs, merkle, quality_rules, spelling_variants

DOCUMENTS = ("doc_id bigint, source string, lang string, n_chars int, text string, "
             "digest2 string, word string, level int")


def documents(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", 1) for row in rows], DOCUMENTS).repartition(3)


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(level):
    while len(level) > 1:
        level = [H(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0]


# ------------------------------------------------------------------ manifest

@pytest.mark.parametrize("n", [1, 2, 3, 4, 10, 81, 82, 200])
def test_sweeps_build_the_tree_and_its_proofs(n):
    leaves = [H(str(i)) for i in range(n)]
    height = next(h for h in range(9) if 3 ** h >= n)
    top, families = merkle.sweep_up(leaves, height)
    assert top == root_of(leaves)
    for leaf, proof in zip(leaves, merkle.sweep_down(families, n, height, [])):
        for step in proof:
            leaf = H(step["before"], leaf, step["after"])
        assert leaf == top


def test_manifest_over_several_blocks_and_odd_rows(spark):
    rows = [(i, "big", "en", 1, f"text {i}") for i in range(merkle.BLOCK + 5)]
    rows += [(1, None, None, None, None), (2, None, "en", 0, ""), (2, None, "en", 0, ""),
             (None, "", "en", 3, "été\n"), (7, "é", "en", 1, "x" * 200_000)]
    leaves = documents(spark, rows).select("*", merkle.leaf_digest().alias("leaf"))
    found = merkle.merkle_manifest(leaves)
    assert {"digest2", "word", "level"} <= set(found.columns)
    found = found.select("*", merkle.fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(found) == len(rows)

    def leaf(doc_id, source, lang, n_chars, text):
        return H(*("-" if v is None else f"{len(str(v).encode())}:{v}"
                   for v in (doc_id, source, lang, n_chars, text)))

    sources = [[leaf(*r) for r in rows if r[1] == s] for s in (None, "", "big", "é")]
    root = root_of([root_of(leaves) for leaves in sources])
    assert {r.folded for r in found} == {r.root for r in found} == {root}
    assert {r.source: r.subroot for r in found} == dict(
        zip((None, "", "big", "é"), map(root_of, sources)))


def test_changed_documents_fail_verification(spark):
    rows = documents(spark, [(i, "a", "en", 1, f"line\n{i}") for i in range(5)])
    text = F.when(F.col("doc_id") == 3, "line3").otherwise(F.col("text"))
    checked = jobs.verified_documents(rows.select(
        "doc_id", "source", merkle.leaf_digest().alias("leaf"),
        merkle.leaf_digest(text=text).alias("received")))
    assert {r.doc_id: r.verified for r in checked.collect()} == {i: i != 3 for i in range(5)}


def test_manifest_of_nothing(spark):
    rows = documents(spark, [(1, "a", "en", 1, "x")]).where("false")
    assert merkle.merkle_manifest(rows.select("*", merkle.leaf_digest().alias("leaf"))).count() == 0


# ------------------------------------------------------------- quality rules

def counts_by_definition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, gram in enumerate(grams) if grams.count(gram) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside), len(lines))


def test_text_counts_match_their_definition():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d", "x\n x\nx\n\n", "a b c d e f g h " * 3,
             "a b c d e f g h", "|#\x0b# <é>\x1c"]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(200))) for _ in range(60)]
    for text in texts:
        assert quality_rules.text_counts(text) == counts_by_definition(text), text


def test_limits_follow_language_and_source(spark):
    """Symbols are common in one source and out of place in the others."""
    rng = random.Random(6)

    def text(symbols, letters="abcdefgh"):
        body = ["".join(rng.choices(letters, k=5)) for _ in range(60)]
        return " ".join(word + "#" * (rng.random() < symbols) for word in body)

    rows = [(i, "code", "en", 1, text(0.8)) for i in range(300)]
    rows += [(1000 + i, "news", "en", 1, text(0.0)) for i in range(300)]
    rows += [(2000 + i, "news", "en", 1, text(0.8)) for i in range(20)]
    rows += [(3000, "tiny", "en", 1, text(0.0)), (3001, None, None, None, text(0.0)),
             (3002, "news", None, 1, None), (3003, "news", "en", 1, ""), (3004, "news", "en", 1, "few words"),
             (3005, "news", "en", 1, "same words " * 40), (3006, "news", "en", 1, text(0.0) * 500)]
    found = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in [*range(300), *range(1000, 1300), 3000, 3001])
    assert not any(found[2000 + i].kept for i in range(20))
    assert all(found[i].base_failed and not found[i].kept for i in (3002, 3003, 3004, 3005, 3006))


def test_sketches_merge_and_quantiles_are_close(spark):
    measured = spark.range(1, 2001).selectExpr(
        "'en' AS lang", "'a' AS source", "10L AS n_words", "id AS word_chars", "0L AS n_symbols",
        "0L AS n_dup_lines", "1L AS n_lines")
    whole = quality_rules.sketch_measures(measured)
    parts = [quality_rules.sketch_measures(measured.where(F.col("word_chars") % 2 == k)) for k in (0, 1)]
    merged = parts[0].unionByName(parts[1])
    limits = [quality_rules.learn_limits(s, spread=1.0).first().limits["word_length"] for s in (whole, merged)]
    assert limits[0] == limits[1]
    assert limits[0].high == pytest.approx(250, rel=0.03)     # quartiles 50 and 150


def test_quality_of_nothing(spark):
    rows = documents(spark, [(1, "a", "en", 1, "x")])
    assert quality_rules.judge_quality(rows.where("false")).count() == 0
    assert [r.kept for r in quality_rules.judge_quality(rows.union(rows)).collect()] == [False, False]


def test_labelled_junk_is_found_and_good_text_kept(spark, corpus_folder):
    labels = spark.read.parquet(f"{corpus_folder}/labels.parquet").select("doc_id", "quality")
    judged = jobs.document_quality(spark, corpus_folder).where("NOT base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] >= 0.99 and share[0] <= 0.1


# --------------------------------------------------------- spelling variants

def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_sorted_scan_finds_every_word_one_edit_away():
    rng = random.Random(7)
    ordered = sorted({"".join(rng.choices("abÿ", k=rng.randrange(1, 6))) for _ in range(200)})
    shared = [0, *map(spelling_variants.shared_prefix, ordered, ordered[1:])]
    for word in [*ordered[::3], "zz", "abababab"]:
        assert [ordered[i] for i in spelling_variants.one_edit_away(word, ordered, shared)] == \
            [other for other in ordered if one_edit(word, other)]


def test_variants_match_brute_force(spark):
    rng = random.Random(8)
    counts = {"".join(rng.choices("ab", k=rng.randrange(5, 14))): rng.randrange(3, 60) for _ in range(250)}
    counts |= {"straße": 40, "strase": 3, "STRASSE".lower(): 9}
    tokens = [word for word, n in counts.items() for _ in range(n)]
    rng.shuffle(tokens)
    texts = [" ".join(tokens[i::7]).replace("straße", "STRAßE") for i in range(7)]
    texts += [None, "", "rare1rare 12 ab abab", "É" * 50_000]
    found = {r.word: r for r in spelling_variants.spelling_variants(
        documents(spark, [(1, "a", "en", 1, text) for text in texts])).collect()}
    assert set(found) == set(counts)
    form = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        assert tuple(found[word])[1::2] == (form[word], n, counts.get(form[word])), word
        assert found[word].n_near == len(near)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root


def test_very_long_words_have_variants_too(spark):
    long = "".join(random.Random(9).choices("abé", k=100_000))
    words = {long: 6, long[:70_000] + "z" + long[70_000:]: 3, long[1:]: 4, long[:-1] + "z": 3}
    rows = documents(spark, [(i, "a", "en", 1, word) for word, n in words.items() for i in range(n)])
    found = {r.word: r for r in spelling_variants.spelling_variants(rows).collect()}
    assert {word: r.n for word, r in found.items()} == words
    assert [found[word].n_near for word in words] == [3, 1, 1, 1]
    assert [found[word].form == long for word in words] == [False, True, False, True]


def test_variants_of_nothing(spark):
    rows = documents(spark, [(1, "a", "en", 1, "x")])
    assert spelling_variants.spelling_variants(rows).count() == 0
    assert spelling_variants.spelling_variants(rows.where("false")).count() == 0

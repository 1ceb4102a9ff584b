"""Operators on small rows made up for the tests, odd ones included: nulls,
empty and long texts, ties, repeated rows, empty tables and clashing names."""

import itertools
import math
import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from counterline.llm import (chat_format, decontamination, html_text, language_id, line_dedup,
                             mixing, near_duplicates, token_files, top_k, toxicity)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, node string, bands string"


def documents(spark, texts, lang="en", source="a"):
    rows = [(i, t, lang, source, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def words(rng, n, letters="abcdefghij"):
    return [rng.choice(letters) + rng.choice(letters) + rng.choice(letters) for _ in range(n)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    base = words(rng, 120)
    texts = [None, "", " \t", "one two", "ONE  two", " ".join(base), " ".join(words(rng, 9000))]
    for i in range(40):                      # copies that drift away from the first text
        copy = list(base)
        for _ in range(i % 8):
            copy[rng.randrange(len(copy))] = "x" + str(rng.random())
        texts.append(" ".join(copy))
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicates.near_duplicate_groups(documents(spark, texts), 85).collect()}

    def shingle_set(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_nothing_and_kept_rows(spark):
    none = documents(spark, ["a"]).where("false")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    rows = documents(spark, ["a b c d e f", "A b c d e f", "other words", None])
    kept = near_duplicates.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_every_sketch_coordinate_is_filled_and_tracks_similarity():
    values = np.arange(1, 400, dtype=np.uint64)
    assert (near_duplicates.sketch(values[:1], 130) < np.iinfo(np.uint64).max).all()
    a, b = (near_duplicates.sketch(v, 512) for v in (values[:300], values[100:]))
    assert abs((a == b).mean() - 200 / 399) < 0.1


def test_benchmark_passages_by_parts_and_offsets(spark):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda"
    items = spark.createDataFrame([(1, item), (2, "Short ÉTUDE!"), (3, None), (4, ""), (None, "lost item")],
                                  "item_id bigint, text string")
    texts = [None, "", "só " + item.upper() + "; end", "a short étude", "short ÉTUDE", "A LOST-item", "beta"]
    rows = documents(spark, texts)
    for limit in (32_000_000, 20):           # one automaton, or one for every few items
        found = {r.doc_id: r for r in decontamination.find_benchmark_passages(
            rows, items, max_benchmark_bytes=limit).collect()}
        assert [found[i].n_hit for i in range(7)] == [0, 0, 11, 0, 2, 2, 0]
        assert [found[i].item_ids for i in (2, 4, 5)] == [["1"], ["2"], []]
        (span,) = found[2].spans
        assert texts[2][span.start:span.end] == item.upper()
    kept = decontamination.drop_contaminated(rows, items)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 6]


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(8)
    letters = "abc"                                   # few words, so that passages meet by chance
    items = [(str(i % 25), " ".join(rng.choice(letters) for _ in range(rng.randrange(0, 30))))
             for i in range(30)] + [(None, "c c c c c c c"), ("none", None), ("signs", "?! ...")]
    texts = [" ".join(rng.choice(letters) + rng.choice(["", "", "!", " -"])
                      for _ in range(rng.randrange(0, 80))) for _ in range(120)]
    texts += [None, "", "?", "Ä b " * 40_000, " ".join(rng.choice(letters) for _ in range(60_000))]
    rows = documents(spark, texts)
    rows = rows.unionByName(rows.where("doc_id < 20"))          # repeated rows
    benchmark = spark.createDataFrame([(*item, 0) for item in items],
                                      "item_id string, text string, doc_id int")

    def plain(text):
        return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()

    windows = {}
    for item_id, text in items:
        words = plain(text)
        for i in range(max(1, len(words) - 6) if words else 0):
            windows.setdefault(tuple(words[i:i + 7]), set()).add(item_id)
    expected = {}
    for doc_id, text in enumerate(texts):
        words, hit, found = plain(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        expected[doc_id] = (len(words), len(hit), sorted(found - {None}))
    for options in ({}, {"max_automaton_words": 12}, {"max_benchmark_bytes": 400}):
        found = decontamination.find_benchmark_passages(rows, benchmark, window=7, **options).collect()
        assert len(found) == len(texts) + 20
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == expected
        assert all((r.doc_id, (r.n_words, r.n_hit, r.item_ids)) in expected.items() for r in found)
        kept = decontamination.drop_contaminated(rows, benchmark, window=7, **options)
        assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[1]}
    assert decontamination.find_benchmark_passages(rows.where("false"), benchmark).count() == 0
    clean = decontamination.find_benchmark_passages(rows, benchmark.where("false")).collect()
    assert {r.n_hit for r in clean} == {0}


def test_mix_matches_brute_force(spark):
    rng = random.Random(12)
    texts = [" ".join(words(rng, rng.randrange(0, 50))) for _ in range(150)] + [None, "x" * 50_000]
    rows = documents(spark, texts).unionByName(documents(spark, ["a b c", "d"] * 4, source=None))
    found = mixing.mix_sources(rows, buckets=8).collect()
    sizes = {"a": sum(len((t or "").split()) for t in texts), None: 16}
    assert {(r.source_size, r.target) for r in found} == {
        (sizes["a"], 1.5 * sum(sizes.values()) - 32), (16, 32.0)}
    for source_size in sizes.values():
        part = [r for r in found if r.source_size == source_size]
        epochs = int(part[0].target // source_size)
        extra = [r.taken - epochs * r["size"] for r in part]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 0.5
        assert all(0 <= e <= r["size"] for e, r in zip(extra, part))
        assert sum(0 < e < r["size"] for e, r in zip(extra, part)) <= 1     # only the edge is cut


@pytest.mark.parametrize("weight", [0.2, 0.5, 1.0])
def test_no_range_of_sampling_keys_is_crowded(spark, weight):
    uniform = (F.pmod(F.xxhash64("id"), F.lit(1 << 50)) + 1) / F.lit(float(1 << 50))
    keys = spark.range(200_000).select((-F.ln(uniform) / weight).alias("key"))
    ranges = keys.groupBy(mixing.range_of_key(F.col("key"), 100).alias("range")).agg(
        F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range")
    ranges = ranges.collect()
    assert max(r.n for r in ranges) <= 1.1 * 2000 / mixing.LOWEST_WEIGHT
    assert all(a.high <= b.low for a, b in zip(ranges, ranges[1:]))


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = documents(spark, [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(200)] + ["", None])
    rows = rows.unionByName(documents(spark, ["a b c"] * 3, source=None))
    first, again = (sorted(map(tuple, mixing.mix_sources(rows).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == 205
    taken = {}
    for _, size, source_size, target, used, _ in first:
        assert 0 <= used <= 2 * size
        taken.setdefault((source_size, target), []).append(used)
    for (_, target), used in taken.items():
        assert abs(sum(used) - target) <= 1
    mixed = mixing.mixed_documents(rows)
    assert mixed.columns == rows.columns
    assert mixed.join(rows, ["doc_id", "text"], "left_anti").count() == 0      # all texts are whole
    got = mixed.where("source = 'a'").selectExpr("sum(size(split(trim(text), ' ')))").first()[0]
    (edge,) = [size for _, size, *_, used, _ in first if size and used % size] or [0]
    assert abs(got - sum(taken[max(taken)])) <= edge / 2
    assert mixing.mix_sources(rows.where("false")).count() == 0


def test_excess_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert found["a"] == 20 and found[None] == 0
    assert math.isclose(found["b"], 295 * 2 / 3) and math.isclose(found["c"], 295 / 3)


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't stop, 'S ... !! 12ab ÉTÉ Σς", "<|endoftext|> x", "word " * 3000, "a b\xa0c"]
    token_files.write_token_files(documents(spark, texts), path, str(tmp_path / "ids"))
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in token_files.token_digests(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_chat_windows_read_back(spark):
    marks = r"\### assistant: </turn> \h ok"     # made up: the template's own marks
    turns = [(1, 0, "system", "be brief")] + [
        (1, i, ("user", "assistant")[i % 2], f"{marks} {i} " + "é" * 900) for i in range(1, 30)]
    turns += [(2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat_format.chat_windows(rows, budget=1024, history=300)
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where("conv_id = 1 and text not like '### system: be brief%'").count() == 0
    assert windows.where("repeated > 1").count() > 3                 # history besides the system turn
    read = {r.conv_id: r for r in chat_format.read_windows(windows).collect()}
    for conv in (1, 2):
        said = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in read[conv].turns] == said
        assert read[conv].targets == [t for r, t in said if r == "assistant"]
    assert chat_format.chat_windows(rows.where("false")).count() == 0


def test_line_index_forgets_deleted_documents(spark):
    line = "a line of some length"
    rows = documents(spark, [f"{line}\nown\nown", None, f" {line.upper()}\t\nsecond text", f"{line}\n{line}", "short\nshort"])
    index = line_dedup.LineIndex.of(rows)
    kept = {r.doc_id: (r.text, r.n_lines, r.n_dropped)
            for r in line_dedup.drop_repeated_lines(rows, index).collect()}
    assert kept == {0: (f"{line}\nown\nown", 3, 0), 1: ("", 1, 0), 2: ("second text", 2, 1),
                    3: ("", 2, 2), 4: ("short\nshort", 2, 0)}
    index = index.delete(spark.createDataFrame([(0,), (2,)], "doc_id bigint"))
    left = line_dedup.drop_repeated_lines(rows.where("doc_id = 3"), index).first()
    assert left.n_dropped == 0
    index = index.insert(rows.where("doc_id = 2"))
    assert line_dedup.drop_repeated_lines(rows.where("doc_id = 3"), index).first().n_dropped == 2


def test_line_index_changes_match_brute_force(spark):
    rng = random.Random(21)
    lines = ["", "short", *(f"A line that may repeat {i}" for i in range(12)), "é" * 10, "x" * 40_000]
    texts = ["\n".join(rng.choice([line, f" {line.upper()}\t"]) for line in rng.choices(lines, k=6))
             if i % 9 else [None, ""][i % 2] for i in range(60)]

    def expected(held):
        owners = {}
        key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip())
        for i in sorted(held):
            for line in (texts[i] or "").split("\n"):
                owners.setdefault(key(line), i)
        out = {}
        for i in held:
            all_lines = (texts[i] or "").split("\n")
            kept = [x for x in all_lines if len(key(x)) < 10 or owners[key(x)] == i]
            out[i] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
        return out

    rows = documents(spark, texts)
    held = set(range(0, 60, 2))
    index = line_dedup.LineIndex.of(rows.where("doc_id % 2 = 0"))
    steps = [("insert", {1, 3, 5, 7}), ("delete", {0, 2, 3}), ("insert", {0, 59}), ("delete", set())]
    for step, ids in [(None, set()), *steps]:
        chosen = rows.where(F.col("doc_id").isin(*ids)) if ids else rows.where("false")
        if step:
            index = getattr(index, step)(chosen)
            held = held | ids if step == "insert" else held - ids
        found = line_dedup.drop_repeated_lines(rows.where(F.col("doc_id").isin(*held)), index)
        assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected(held)
    assert line_dedup.drop_repeated_lines(rows.where("false"), line_dedup.LineIndex.of(
        rows.where("false"))).count() == 0


def test_cuckoo_filter_has_no_false_negatives():
    keys = np.random.default_rng(3).integers(-2**62, 2**62, 30_000)
    held = line_dedup.CuckooFilter.of(keys[:20_000])
    assert held.contains(keys[:20_000]).all() and held.contains(keys[20_000:]).mean() < 0.01
    held.delete(keys[:5_000])
    assert held.contains(keys[5_000:20_000]).all() and held.contains(keys[:5_000]).mean() < 0.01


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 12)).round(1)
    vectors[50:60] = vectors[0]                                       # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (401, [1.0, None] * 6), (402, [float("nan")] * 12), (403, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = top_k.top_inner_products(table, "vec_id % 50 = 0", block_rows=100, block_queries=4)
    exact = np.floor(vectors * 256).astype(int)
    wanted = []
    for q in range(0, 300, 50):
        best = sorted((-int(exact[q] @ exact[i]), i) for i in range(300) if i != q)[:5]
        wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == wanted
    assert top_k.top_inner_products(table.where("false"), "true").count() == 0


def test_top_k_with_repeated_query_ids(spark):
    vectors = np.random.default_rng(6).integers(-9, 9, (40, 4)).astype(float)
    vectors[0] = 20.0                                                 # its copies are its best matches
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())] * 9
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    best = sorted((-int(65536 * vectors[0] @ vectors[i]), i) for i in range(1, 40))[:5]
    assert sorted(map(tuple, top_k.top_inner_products(table, "vec_id = 0").collect())) == [
        (0, n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_main_text_is_the_article(spark):
    page = ("<nav><li>Menu</nav><div class='ad'>Buy</div><article><h1>T&eacute;st</h1><p>One<br>two"
            "<p>Three <script>x='</p>'</script><div class='comments'><p>Nice</div></article>"
            "<footer>&copy;</footer>")
    plain = "<div>Site line</div><p>Body {}</p><div>Other site line</div>"
    rows = [(1, "http://a.example/x/1", page), (2, "http://b.example/p/1", plain.format(1)),
            (3, "http://b.example/p/2", plain.format(2)), (4, None, None), (5, "no url", "<p>a")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(table).collect()}
    assert found == {1: "Tést\n\nOne two\n\nThree", 2: "Body 1", 3: "Body 2", 4: "", 5: "a"}


@pytest.mark.parametrize("page", [
    "<div class='layout with-sidebar'>{}</div>", "<div class='sidebar'>{}</div>", "<form>{}</form>",
    "<form><nav>Menu</nav><div class='ad'>Buy</div>{}</form>"])
@pytest.mark.parametrize("body", ["<article><p>Long story</p></article>", "<p>Long story</p>"])
def test_layout_around_the_text_hides_nothing(page, body):
    assert html_text.main_text(html_text.lines_of(page.format(body)), []) == "Long story"


def test_ranges_of_pages_do_not_change_their_text(spark):
    page = "<div>Site line</div><p>Body {0}</p><p>Pair {1}</p>"
    rows = [(i % 37, f"http://a.example/{i % 37 // 2}/{i % 37}", page.format(i % 37, i % 37 // 4))
            for i in range(40)] + [(None, None, "<p>a"), (None, "http://a.example/1/2", None)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = []
    try:
        for ranges in (1, 8, 60):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            found.append(sorted(map(str, html_text.extract_main_text(table).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(found[0]) == len(rows) and found[0] == found[1] == found[2]
    # Three pages are there twice; a page shares all its lines with its copy.
    assert sum("Site line" in text for text in found[0]) == 6


def test_what_the_neighbour_shares_decides_which_parts_stay():
    teaser = "<article><p>Read our offers of the week, all of them</article>"
    def text(page, neighbour):
        return html_text.main_text(*map(html_text.lines_of, (page, neighbour)))
    other = f"<p>Site line</p><article><p>Something else</article>{teaser}"
    split = f"<p>Site line</p><article><p>Part one</article><article><p>Part two</article>{teaser}"
    assert text(split, other) == "Part one\n\nPart two"
    outside = f"<p>Site line</p><p>A story that stands outside of any article</p>{teaser}"
    assert text(outside, other) == "A story that stands outside of any article"
    assert text(other, other) == "Something else\n\nRead our offers of the week, all of them"


def test_marked_words_leave_their_block_whole():
    page = html_text.lines_of("<article><p>One <span class='ad'>buy</span> two<p>Three</article>")
    assert html_text.main_text(page, []) == "One two\n\nThree"


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><article>{}</article>",
    "<head><title>T</title><article>{}</article>",
    "<article>{}<aside><p>" + "A much longer aside. " * 20 + "</aside></article>",
    "<article>{}<div class='comment-section'><p>" + "A long remark. " * 20 + "</div></article>",
    "<form><article>{}</article></form><ol class='comments-area'><li><article><p>Remark</article></ol>",
    "<article>{}</article><article class='comment-12'><p>" + "Remark. " * 30 + "</article>",
    "<div class='sidebar'><article><div class='share'><h1>Story</h1><p>Text</div></article></div>"])
def test_only_the_story_is_left(page):
    """Left-out end tags, long asides and comment threads, all made up."""
    lines = html_text.lines_of(page.format("<h1>Story</h1><p>Text"))
    assert html_text.main_text(lines, []) == "Story\n\nText"


def test_text_after_an_unclosed_head():
    assert html_text.main_text(html_text.lines_of("<head><title>T</title>Plain text"), []) == "Plain text"


def test_top_k_with_large_components(spark):
    rng = np.random.default_rng(7)
    exact = [[int(x) for x in row] for row in rng.integers(-1 << 30, 1 << 30, (60, 3)) // 256 * 256]
    exact[:3] = [[1 << 31, 0, 0], [1 << 32, 0, 0], [1, 1, 1]]
    rows = [(i, [x / 256 for x in row]) for i, row in enumerate(exact)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    score = lambda a, b: sum(x * y for x, y in zip(exact[a], exact[b]))
    found = {}
    for r in top_k.top_inner_products(table, "vec_id % 10 = 2", block_rows=20).collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for q in range(2, 60, 10):
        assert sorted(found[q]) == sorted((-score(q, i), i) for i in range(60) if i != q)[:5]


def test_mixed_documents_keep_columns_with_clashing_names(spark):
    rows = documents(spark, ["one two three " * 5, None, "", "four five"]).selectExpr(
        "*", "'a' AS _hash", "'b' AS _copies", "'c' AS document", "'d' AS text_hash")
    mix = mixing.mixed_documents(rows)
    assert mix.columns == rows.columns
    assert {tuple(r)[-4:] for r in mix.collect()} == {("a", "b", "c", "d")}


def test_toxicity_ignores_who_is_mentioned(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if toxic or i % 10 == 0 else "believers"    # mentions lean towards the label
        rows.append(" ".join(words(rng, 30) + [group] + (["awfulword"] if toxic and i % 7 else [])))
        labels.append((i, toxic))
    table = documents(spark, rows)
    marks = spark.createDataFrame(labels + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    held = documents(spark, ["some muslims", "some believers", "an awfulword", None, ""])

    def scores(**options):
        model = toxicity.train_toxicity(table, marks, **options)
        return [r.score for r in toxicity.score_toxicity(held, model).orderBy("doc_id").collect()]

    free, fair = scores(swap_penalty=0.0), scores()
    assert abs(fair[0] - fair[1]) < 0.3 * abs(free[0] - free[1])
    assert fair[2] > 0.7 > fair[3] == fair[4]
    empty = toxicity.train_toxicity(table, marks.where("false"))
    assert toxicity.drop_toxic(held, empty).count() == 5


def test_languages_on_held_out_texts(spark):
    rng = random.Random(7)
    make = lambda letters: " ".join(words(rng, 25, letters))
    table = documents(spark, [make("aeioulmn") for _ in range(60)], "xx").unionByName(
        documents(spark, [make("krtszgéü") for _ in range(60)], "yy"))
    model = language_id.train_languages(table, per_language=50, centroids=3)
    texts = [make("aeioulmn"), make("krtszgéü"), None, "", "12 .!", "щ"]
    found = [r.lang_pred for r in language_id.identify_languages(
        documents(spark, texts), model, reject_below=0.0).orderBy("doc_id").collect()]
    assert found[:5] == ["xx", "yy", "und", "und", "und"] and found[5] in ("xx", "yy")
    strict = language_id.identify_languages(documents(spark, ["щщщ"]), model, reject_below=0.5)
    assert strict.first().lang_pred == "und"
    far = language_id.identify_languages(
        documents(spark, ["щщщ"] + [make("aeioulmn") for _ in range(20)]), model)
    found = [r.lang_pred for r in far.orderBy("doc_id").collect()]
    assert found[0] == "und" and found[1:].count("xx") >= 15


@pytest.mark.parametrize("a,b,n", [("abcbdab", "bdcaba", 4), ("", "a", 0), ("aaaa", "aa", 2)])
def test_common_lines(a, b, n):
    assert len(html_text.common_lines(list(a), list(b))) == n


def test_token_encoder_equals_the_tokenizer(tmp_path):
    """Pieces made up of letters, marks and control strings in odd orders."""
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(file), random.Random(9)
    assert token_files.encodes_word_by_word(tokenizer)
    pieces = [*"abZİıж,.'sé ß\n\t́Σς<|>Ω1ª", "<|endoftext|>", "<|ENDOFTEXT|>", "'LL", "x" * 50]
    texts = ["жİ,", None, ""] + ["".join(rng.choices(pieces, k=rng.randrange(1, 9))) for _ in range(5000)]
    encode = token_files.encoder(file, 2)
    ids = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert all(encode(text) == struct.pack(f"<{len(ids(text))}i", *ids(text)) for text in texts)

    from tokenizers import normalizers     # another kind of tokenizer takes whole texts
    tokenizer.normalizer = normalizers.NFC()
    tokenizer.save(other := str(tmp_path / "other.json"))
    assert not token_files.encodes_word_by_word(tokenizer)
    encode = token_files.encoder(other, 2)
    assert all(encode(text) == struct.pack(f"<{len(ids(text))}i", *ids(text)) for text in texts[:500])


def test_token_batches_encode_each_different_piece_once():
    """A column of texts, made up of odd pieces and control strings, gives the ids of each whole text."""
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(file), random.Random(12)
    pieces = ["The", "the,", "don't", "(ÇA", "ça).", "Å\u212b", "x1²", "!'s", "\0a", "<|endoftext|>,", "a<|", "ΑΣ", "e\u0301"]
    texts = [None, "", " \t"] + ["".join(p + rng.choice(" \n\t\x0b\xa0") for p in rng.choices(pieces, k=30))
                               for _ in range(300)]
    column = pa.array(["cut off", *texts]).slice(1)
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert token_files.batch_encoder(file, 2)(column).to_pylist() == expected

    asked = []
    encode = lambda piece: asked.append(piece) or struct.pack("<i", len(piece))
    lists = pa.array([["a", "bb", "a"], [], ["bb"] * 500])
    assert token_files.encode_pieces(lists, encode, 9).to_pylist() == [[1, 2, 1, 9], [9], [2] * 500 + [9]]
    assert sorted(asked) == ["a", "bb"]


def test_inner_products_beyond_64_bits_end_at_the_limit():
    large = np.array([[1 << 50, 1], [-1 << 50, 1], [3, 4]])
    assert top_k.inner_products(large, np.array([[1 << 50, 1]] * 3)).tolist() == [
        top_k.LONGEST, -top_k.LONGEST, (3 << 50) + 4]

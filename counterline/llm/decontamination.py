"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words, and words to short codes. Every run of
``window`` words of a benchmark item is a pattern; all patterns form one
automaton, so a document is scanned once however many items there are.
Matches are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import repeat

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.llm.batches import keep_rows, map_batches

# Bytes outside words become spaces, A-Z become a-z. Words are made of digits,
# ASCII letters and everything beyond ASCII, so UTF-8 bytes pass unchanged and
# a byte keeps its position.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

# Texts that are split into words at once: words take several times the text's memory.
BATCH_BYTES = 8_000_000
LETTERS = 128
UNKNOWN = "\0\0\0"               # a word that no benchmark item holds

SPANS = "array<struct<start:bigint,end:bigint>>"
RESULT = f"doc_id bigint, n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS}"
CARRIED = "doc_id bigint, text binary, hits array<array<bigint>>, item_ids array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def code_of(number: int) -> str:
    """Three letters for a word. The first comes from letters of its own, so a
    passage is only found where words begin. Few letters keep the automaton's
    nodes small: it looks through a node's branches one by one."""
    return chr(LETTERS + number // LETTERS ** 2) + chr(number // LETTERS % LETTERS) \
        + chr(number % LETTERS)


@dataclass(frozen=True)
class Passages:
    """Automaton over the codes of the words that the items hold."""
    codes: dict[bytes, str]
    automaton: ahocorasick.Automaton

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged [first, last + 1) ranges of hit words, and the ids found."""
        ranges: list[list[int]] = []
        found: set[str] = set()
        if not words or not self.codes:
            return ranges, found
        for at, (n, ids) in self.automaton.iter("".join(map(self.codes.get, words, repeat(UNKNOWN)))):
            found.update(ids)
            last = (at + 1) // len(UNKNOWN)
            first = last - n
            while ranges and ranges[-1][0] >= first:
                ranges.pop()
            if ranges and ranges[-1][1] >= first:
                ranges[-1][1] = last
            else:
                ranges.append([first, last])
        return ranges, found


def build_passages(items: list[tuple[str | None, list[bytes]]], window: int) -> Passages:
    """Every run of ``window`` words leads to the ids of the items that hold it."""
    codes: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton()
    for item_id, words in items:
        text = [codes.setdefault(w, code_of(len(codes))) for w in words]
        for i in range(max(1, len(text) - window + 1) if text else 0):
            part = text[i:i + window]
            pattern = "".join(part)
            ids = automaton.get(pattern, (0, frozenset()))[1]
            if item_id is not None and item_id not in ids:
                ids = ids | {item_id}
            automaton.add_word(pattern, (len(part), ids))
    if codes:
        automaton.make_automaton()
    return Passages(codes, automaton)


def portions(items: list[tuple[str | None, bytes | None]], window: int,
             max_words: int) -> list[list[tuple[str | None, list[bytes]]]]:
    """The items' words in lists of about ``max_words``. Longer items are cut
    so that every window lies whole in one piece."""
    lists, room = [[]], max_words
    for item_id, text in items:
        words = words_of(text)
        for i in range(0, max(1, len(words) - window + 1), max_words):
            piece = words[i:i + max_words + window - 1]
            if len(piece) > room and lists[-1]:
                lists.append([])
                room = max_words
            lists[-1].append((item_id, piece))
            room -= len(piece)
    return lists


def merged(ranges: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(ranges):
        if out and out[-1][1] >= first:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def character_spans(text: bytes, ranges: list[list[int]]) -> list[dict]:
    """Word ranges as code point offsets of the original text."""
    if not ranges:
        return []
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    length = lambda part: len(part.decode("utf-8", "replace"))
    spans, at, chars = [], 0, 0
    for first, last in ranges:
        start, end = places[first][0], places[last - 1][1]
        chars += length(text[at:start])
        size = length(text[start:end])
        spans.append({"start": chars, "end": chars + size})
        chars, at = chars + size, end
    return spans


def shared_items(benchmark: DataFrame, max_bytes: int) -> list:
    """The benchmark's texts as broadcast values of about ``max_bytes`` each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / max_bytes))
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    return [broadcast([tuple(r) for r in items.where(part_of == part).collect()])
            for part in range(parts)]


def searcher(shared, window: int, max_words: int):
    """Builds, in a task, the function from a list of texts to the ranges and
    ids found in each. One automaton exists at a time: where the benchmark
    needs several, each is built for a batch of texts and then given up."""
    parts = portions(shared.value, window, max_words)
    kept = [build_passages(parts[0], window)] if len(parts) == 1 else None

    def search(texts: list[list[bytes]]) -> list[tuple[list[list[int]], set[str]]]:
        results = [([], set()) for _ in texts]
        for passages in kept or (build_passages(part, window) for part in parts):
            for i, words in enumerate(texts):
                ranges, found = passages.find(words)
                if ranges:
                    results[i] = (merged([*results[i][0], *ranges]), results[i][1] | found)
        return results
    return search


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                            max_benchmark_bytes: int = 64_000_000,
                            max_automaton_words: int = 100_000) -> DataFrame:
    """Per document: its words, how many lie inside a benchmark window, the
    items found and the character spans of the passages.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. An item of fewer than ``window`` words is one window;
    null, empty and wordless texts have none. Rows repeating an item id add to
    one item; an item without an id marks words but is not listed. Each
    document row, repeated or not, gives one row.

    Documents are read once, whatever the benchmark's size. Tasks receive its
    texts in parts of ``max_benchmark_bytes`` and build automata of about
    ``max_automaton_words`` words (some 1,500 bytes of memory a word).
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.col("text").cast("binary").alias("text"))
    parts = shared_items(benchmark, max_benchmark_bytes)
    for shared in parts:
        last = shared is parts[-1]

        def start(shared=shared, last=last):
            search = searcher(shared, window, max_automaton_words)

            def step(batch):
                texts = [t or b"" for t in batch.column("text").to_pylist()]
                earlier = [batch.column(c).to_pylist() if c in batch.schema.names
                           else [()] * len(texts) for c in ("hits", "item_ids")]
                out = {"doc_id": batch.column("doc_id"), "text": texts, "n_words": [],
                       "n_hit": [], "hits": [], "item_ids": [], "spans": []}
                words = [words_of(t) for t in texts]
                for text, known, (ranges, found), hits, ids in zip(texts, words, search(words),
                                                                  *earlier):
                    ranges = merged([*hits, *ranges]) if hits else ranges
                    out["hits"].append(ranges)
                    out["item_ids"].append(sorted(found.union(ids)))
                    if last:
                        out["n_words"].append(len(known))
                        out["n_hit"].append(sum(b - a for a, b in ranges))
                        out["spans"].append(character_spans(text, ranges))
                return out
            return step

        rows = map_batches(rows, start, RESULT if last else CARRIED, BATCH_BYTES)
    return rows


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                      max_benchmark_bytes: int = 64_000_000,
                      max_automaton_words: int = 100_000) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window.
    Null and empty texts stay, and so do repeated rows."""
    for shared in shared_items(benchmark, max_benchmark_bytes):
        def start(shared=shared):
            search = searcher(shared, window, max_automaton_words)
            return lambda batch: [not ranges for ranges, _ in search(
                [words_of((text or "").encode()) for text in batch.column("text").to_pylist()])]

        documents = keep_rows(documents, start, BATCH_BYTES)
    return documents

"""Incremental removal of lines that repeat across documents.

An index keeps, for every line key, exactly which documents hold it. In front
of it stand cuckoo filters, one per shard of the key space, over the keys that
repeat: most lines are unique, so most never reach the exact table. Filters
take insertions and deletions, so removing a document restores the lines that
only it had made repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize
from counterline.llm.batches import map_batches

WHITE = b" \t\n\x0b\x0c\r"
SLOTS = 4                       # fingerprints per bucket of a filter
POSTING = "key_hi bigint, key_lo bigint, doc_id bigint"


def line_key(line: bytes, min_length: int) -> tuple[int, int] | None:
    """128-bit key of a line without outer white space and in lower case
    (A-Z only); None for a line of fewer than ``min_length`` code points."""
    line = line.strip(WHITE).lower()
    if len(line) < min_length or (len(line) < 4 * min_length
                                  and len(line.decode("utf-8", "replace")) < min_length):
        return None
    digest = xxhash.xxh3_128_intdigest(line)
    return (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63)


class CuckooFilter:
    """Set of 64-bit keys in 16 bits each. A key has a fingerprint and two
    buckets; either leads to the other, so entries can move and be deleted.
    No false negatives; about 1 in 4,000 absent keys is reported present."""

    def __init__(self, table: np.ndarray):
        self.table = table                      # (buckets, SLOTS), buckets a power of two

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * 0.8)))))
        while True:
            new = cls(np.zeros((buckets, SLOTS), np.uint16))
            if new.insert(keys):
                return new
            buckets *= 2

    def _places(self, keys: np.ndarray):
        mixed = keys.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        prints = (mixed >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = ((mixed >> np.uint64(16)) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def insert(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if the filter is too full for them."""
        prints, bucket, _ = self._places(keys)
        for turn in range(500):
            if not len(prints):
                return True
            # One newcomer per bucket moves in at a time; the others wait.
            _, chosen = np.unique(bucket, return_index=True)
            waiting = np.ones(len(prints), bool)
            waiting[chosen] = False
            at, new = bucket[chosen], prints[chosen]
            free = self.table[at] == 0
            slot = np.where(free.any(1), free.argmax(1), (at + turn) % SLOTS)
            out = self.table[at, slot]
            self.table[at, slot] = new
            moved = out > 0
            prints = np.concatenate((prints[waiting], out[moved]))
            bucket = np.concatenate((bucket[waiting], self._other(at[moved], out[moved])))
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]).any(1)
                | (self.table[second] == prints[:, None]).any(1))

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted."""
        for print_, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                slot = np.flatnonzero(self.table[bucket] == print_)
                if len(slot):
                    self.table[bucket, slot[0]] = 0
                    break


def postings(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """(key_hi, key_lo, doc_id): each line key once per document row."""
    def start():
        def step(batch):
            hi, lo, ids = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").to_pylist()):
                keys = {line_key(line, min_length) for line in set((text or b"").split(b"\n"))}
                keys.discard(None)
                hi.extend(k[0] for k in keys)
                lo.extend(k[1] for k in keys)
                ids.extend([doc_id] * len(keys))
            return {"key_hi": hi, "key_lo": lo, "doc_id": ids}
        return step

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    return map_batches(rows, start, POSTING)


def with_shard(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod(F.shiftright("key_hi", 20), F.lit(shards)).cast("int"))


def build_filters(keys: DataFrame, shards: int) -> DataFrame:
    """(shard, filter): a cuckoo filter over the keys of each shard."""
    def build(key, group):
        table = CuckooFilter.of(group.column("key_lo").to_numpy()).table
        return pa.Table.from_pydict({"shard": pa.array([key[0].as_py()], pa.int32()),
                                     "filter": [table.tobytes()]})

    return with_shard(keys, shards).select("shard", "key_lo").groupBy("shard").applyInArrow(
        build, "shard int, filter binary")


def update_filters(filters: DataFrame, gained: DataFrame, lost: DataFrame, keys: DataFrame,
                   shards: int) -> DataFrame:
    """Filters after some keys began and others ceased to repeat. A filter
    that overflows, or is new, is built afresh from the exact ``keys``."""
    changes = with_shard(gained.withColumn("added", F.lit(True)).unionByName(
        lost.withColumn("added", F.lit(False))), shards).select("shard", "key_lo", "added")

    def change(key, changed, held):
        table = None
        if held.num_rows:
            table = held.column("filter")[0].as_py()
        if table is not None and changed.num_rows:
            cuckoo = CuckooFilter(np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy())
            added = changed.column("added").to_numpy()
            keys = changed.column("key_lo").to_numpy()
            cuckoo.delete(keys[~added])
            table = cuckoo.table.tobytes() if cuckoo.insert(keys[added]) else None
        return pa.Table.from_pydict({"shard": pa.array([key[0].as_py()], pa.int32()),
                                     "filter": pa.array([table], pa.binary())})

    changed = materialize(changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
        change, "shard int, filter binary"), "line-filters")
    again = with_shard(keys, shards).join(changed.where("filter is null"), "shard", "left_semi")
    return changed.where("filter is not null").unionByName(
        build_filters(again.select("key_hi", "key_lo"), shards))


KEYS = ["key_hi", "key_lo"]


def repeats(lines: DataFrame) -> DataFrame:
    """(key_hi, key_lo, owner, references): the keys that at least two
    documents hold, with the smallest id among them."""
    # min and max tell repeats apart as a count of distinct ids would, in one pass.
    return (lines.groupBy(*KEYS)
            .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("_last"),
                 F.count(F.lit(1)).alias("references"))
            .where("owner < _last").drop("_last"))


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines: exact tables and the filters before them.

    ``lines`` lists the keys of each document, ``repeated`` counts the
    references of every key that at least two documents hold and names the
    smallest id among them. Changes return a new index; its tables are written
    to the session's checkpoint folder. A change counts only the keys of the
    documents that come or go; all other counts are kept.
    """
    lines: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def of(cls, documents: DataFrame, min_length: int = 10) -> LineIndex:
        lines = materialize(postings(documents, min_length), "lines")
        repeated = materialize(repeats(lines), "repeated-lines")
        shards = max(1, -(-repeated.count() // 200_000))
        return cls(lines, repeated, materialize(build_filters(repeated, shards), "line-filters"),
                   shards)

    def _changed(self, lines: DataFrame, touched: DataFrame) -> LineIndex:
        """The index over ``lines``, which differ from the present ones in the
        keys ``touched`` alone."""
        touched = materialize(touched.select(*KEYS).distinct(), "touched-lines")
        before = self.repeated.join(touched, KEYS, "left_semi")
        after = materialize(repeats(lines.join(touched, KEYS, "left_semi")), "repeated-lines")
        repeated = materialize(self.repeated.join(touched, KEYS, "left_anti").unionByName(after),
                               "repeated-lines")
        filters = update_filters(self.filters, after.join(before, KEYS, "left_anti").select(*KEYS),
                                 before.join(after, KEYS, "left_anti").select(*KEYS), repeated,
                                 self.shards)
        return LineIndex(lines, repeated, materialize(filters, "line-filters"), self.shards)

    def insert(self, documents: DataFrame, min_length: int = 10) -> LineIndex:
        """The index with further documents."""
        new = materialize(postings(documents, min_length), "lines")
        return self._changed(self.lines.unionByName(new), new)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents whose doc_id is listed."""
        gone = materialize(doc_ids.select(F.col("doc_id").cast("bigint").alias("doc_id"))
                           .where("doc_id is not null").distinct(), "deleted-documents")
        left = self.lines.join(gone, "doc_id", "left_anti").select(*KEYS, "doc_id")
        return self._changed(left, self.lines.join(gone, "doc_id", "left_semi"))

    def surplus(self) -> DataFrame:
        """(doc_id, keys): the lines each document loses to a smaller doc_id.

        Lines are held against their shard's filter in groups of about 50,000,
        so one very common line never fills a task; only what passes is joined
        with the exact table.
        """
        deals = max(1, -(-self.lines.count() // (self.shards * 50_000)))
        lines = with_shard(self.lines, self.shards).withColumn(
            "deal", F.pmod(F.xxhash64("doc_id", "key_lo"), F.lit(deals)).cast("int"))
        filters = self.filters.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))))

        def passing(lines, held):
            if not held.num_rows or not lines.num_rows:
                return lines.slice(0, 0).select(["key_hi", "key_lo", "doc_id"])
            table = np.frombuffer(held.column("filter")[0].as_py(), np.uint16).reshape(-1, SLOTS)
            found = CuckooFilter(table).contains(lines.column("key_lo").to_numpy())
            return lines.select(["key_hi", "key_lo", "doc_id"]).filter(pa.array(found))

        kept = lines.groupBy("shard", "deal").cogroup(filters.groupBy("shard", "deal")).applyInArrow(
            passing, POSTING)
        return (kept.join(self.repeated, ["key_hi", "key_lo"]).where("doc_id > owner")
                .groupBy("doc_id").agg(F.collect_set(F.struct("key_hi", "key_lo")).alias("keys")))


def drop_repeated_lines(documents: DataFrame, index: LineIndex,
                        min_length: int = 10) -> DataFrame:
    """doc_id, text, n_lines and n_dropped of every document in the index.

    A line of at least ``min_length`` code points that several documents hold
    stays only in the smallest doc_id of them, there with all its repeats.
    Other lines keep their place. A null or empty text is one empty line; a
    row without doc_id keeps all its lines; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.col("text").cast("binary").alias("text"))
    rows = rows.join(index.surplus(), "doc_id", "left").select(
        "doc_id", "text", F.transform("keys", lambda k: k["key_hi"]).alias("hi"),
        F.transform("keys", lambda k: k["key_lo"]).alias("lo"))

    def start():
        def step(batch):
            out = {"doc_id": batch.column("doc_id"), "text": [], "n_lines": [], "n_dropped": []}
            for text, hi, lo in zip(*(batch.column(c).to_pylist() for c in ("text", "hi", "lo"))):
                lines = (text or b"").split(b"\n")
                surplus = set(zip(hi or (), lo or ()))
                kept = [x for x in lines if line_key(x, min_length) not in surplus] \
                    if surplus else lines
                out["text"].append(b"\n".join(kept).decode("utf-8", "replace"))
                out["n_lines"].append(len(lines))
                out["n_dropped"].append(len(lines) - len(kept))
            return out
        return step

    return map_batches(rows, start, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")

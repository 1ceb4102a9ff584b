"""Exact top-k inner products with a bit-sliced index.

The index keeps vectors in blocks and, per block and dimension, one bitmap for
each binary digit. A query's scores for a whole block are then sums of bitmaps,
computed with AND, XOR and OR on 64 rows at a time. The lowest digits are left
out, which bounds the error of a score. Rows that can still be among the best
are selected from the highest digit of the sum downwards, and those few are
scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize
from counterline.llm.batches import map_batches

LARGEST = 1 << 52            # in size; whole numbers up to here are exact as doubles
LONGEST = (1 << 63) - 1
BLOCK = "dim int, block int, ids binary, vectors binary"


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, dim and floor(scale * component) as packed 64-bit integers;
    vectors that are null, empty or hold null or non-finite components are left out."""
    def start():
        def step(batch):
            ids, dims, packed = [], [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(),
                                      batch.column("embedding").to_pylist()):
                values = np.array(vector, np.float64)             # null becomes nan
                if len(values) and np.isfinite(values).all():
                    ids.append(vec_id)
                    dims.append(len(values))
                    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
                    packed.append(whole.astype("<i8").tobytes())
            return {"vec_id": ids, "dim": dims, "vector": packed}
        return step

    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(
        "vec_id is not null and embedding is not null")
    return map_batches(rows, start, "vec_id bigint, dim int, vector binary")


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of about ``size``; ids are dealt by their hash."""
    blocks = max(1, -(-rows.count() // size))

    def pack(key, group):
        return pa.Table.from_pydict({
            "dim": pa.array([key[0].as_py()], pa.int32()),
            "block": pa.array([key[1].as_py()], pa.int32()),
            "ids": [group.column("vec_id").to_numpy().tobytes()],
            "vectors": [b"".join(group.column("vector").to_pylist())]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return materialize(rows.withColumn("block", block).groupBy("dim", "block").applyInArrow(
        pack, BLOCK), "vector-blocks")


def bitmap(bits: np.ndarray) -> np.ndarray:
    """64 rows to a word; missing rows are 0."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate((packed, np.zeros(-len(packed) % 8, np.uint8))).view(np.uint64)


class BitSlices:
    """Digits of a block's vectors as bitmaps, lowest ``dropped`` digits left out."""

    def __init__(self, vectors: np.ndarray, dropped: int):
        self.dropped = dropped
        shifted = (vectors - vectors.min(0)) >> dropped
        self.digits = max(1, int(shifted.max()).bit_length())
        self.slices = [[bitmap(shifted[:, j] >> b & 1) for b in range(self.digits)]
                       for j in range(vectors.shape[1])]
        self.rows = bitmap(np.ones(len(vectors), bool))

    def scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """Digits of a score per query and row, each an array (query, word).

        It is the inner product of the digits kept, up to a constant of the
        query. A negative factor multiplies the complement of the digits.
        """
        ones = np.uint64(0xFFFFFFFFFFFFFFFF)
        sizes = np.abs(queries)
        waiting: list[list[np.ndarray]] = []

        def add(plane, weight):
            """Two bitmaps of a weight may wait; a third turns them into a sum
            and a carry."""
            while True:
                while len(waiting) <= weight:
                    waiting.append([])
                held = waiting[weight]
                held.append(plane)
                if len(held) < 3:
                    return
                a, b, c = held
                either = a ^ b
                waiting[weight] = [either ^ c]
                plane, weight = (a & b) | (either & c), weight + 1

        for j, slices in enumerate(self.slices):
            flip = np.where(queries[:, j] < 0, ones, np.uint64(0))[:, None]
            factors = [np.where(sizes[:, j] >> b & 1, ones, np.uint64(0))[:, None]
                       for b in range(int(sizes[:, j].max()).bit_length())]
            for i, digit in enumerate(slices):
                plane = digit[None, :] ^ flip
                for b, factor in enumerate(factors):
                    add(plane & factor, i + b)
        out, weight = [], 0
        while weight < len(waiting):
            held = waiting[weight]
            if len(held) == 2:
                a, b = held
                waiting[weight] = held = [a ^ b]
                add(a & b, weight + 1)
            out.append(held[0] if held else np.zeros((len(queries), len(self.rows)), np.uint64))
            weight += 1
        return out

    def candidates(self, queries: np.ndarray, k: np.ndarray) -> np.ndarray:
        """(query, row) pairs that hold every query's best rows, as many as its ``k``."""
        digits = self.scores(queries)
        count = lambda rows: np.bitwise_count(rows).sum(1)
        sure = np.zeros((len(queries), len(self.rows)), np.uint64)
        equal = np.repeat(self.rows[None, :], len(queries), 0)
        kth = np.zeros(len(queries), np.int64)
        for b in range(len(digits) - 1, -1, -1):
            high = equal & digits[b]
            enough = count(sure | high) >= k
            sure = np.where(enough[:, None], sure, sure | high)
            equal = np.where(enough[:, None], high, equal & ~digits[b])
            kth += enough.astype(np.int64) << b
        # A dropped part is below 2**dropped in each dimension, in either direction of the sum.
        error = np.abs(queries).sum(1)
        least = np.maximum(0, kth - (error - (error >> self.dropped)))
        above = np.zeros_like(equal)
        equal = np.repeat(self.rows[None, :], len(queries), 0)
        for b in range(len(digits) - 1, -1, -1):
            wanted = (least >> b & 1).astype(bool)[:, None]
            above = np.where(wanted, above, above | (equal & digits[b]))
            equal = np.where(wanted, equal & digits[b], equal & ~digits[b])
        found = above | equal
        return np.argwhere(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))


def digits_to_drop(vectors: np.ndarray, queries: np.ndarray, wanted: int) -> int:
    """At least ``wanted``, and enough for sums of digits to stay below 2**62."""
    spread = int((vectors.max(0) - vectors.min(0)).max()).bit_length()
    return max(wanted, spread + int(np.abs(queries).sum(1).max()).bit_length() - 62)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of paired rows; those beyond 64 bits end at the limit."""
    if (np.abs(a).astype(float) * np.abs(b)).sum(1).max(initial=0) < 2.0 ** 62:
        return np.einsum("ij,ij->i", a, b)
    sums = (sum(x * y for x, y in zip(*pair)) for pair in zip(a.tolist(), b.tolist()))
    return np.array([max(-LONGEST, min(LONGEST, s)) for s in sums], np.int64)


def best_rows(ids, vectors, query_ids, queries, k: int, dropped: int):
    """(query_id, vec_id, score) of each query's k best other rows in a block."""
    in_order = np.sort(ids)
    own = np.searchsorted(in_order, query_ids, "right") - np.searchsorted(in_order, query_ids)
    slices = BitSlices(vectors, digits_to_drop(vectors, queries, dropped))
    query, row = slices.candidates(queries, k + own).T
    other = query_ids[query] != ids[row]
    query, row = query[other], row[other]
    score = inner_products(queries[query], vectors[row])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.searchsorted(query, query)                          # where the query's rows begin
    keep = np.arange(len(query)) - first < k
    return query_ids[query[keep]], ids[row[keep]], score[keep]


def top_inner_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256,
                       dropped: int = 1, block_rows: int = 8192,
                       block_queries: int = 512) -> DataFrame:
    """query_id, rank, vec_id and score: each query's ``k`` highest inner
    products with other rows, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; queries are the rows that meet the
    condition ``is_query`` on vec_id. Components become floor(scale * x), which
    counts as 2**52 at most in size; scores beyond 64 bits end at the limit.
    Vectors that are null, empty or hold null or non-finite components take no
    part, nor do rows without an id; vectors of different length are never
    compared. Rows repeating an id are never matched with each other; as a query
    they count once, with the shortest and then smallest of their vectors.

    Every block of queries meets every block of rows once, in a task that
    holds one of each.
    """
    rows = materialize(quantised(vectors, scale), "quantised-vectors")
    index = in_blocks(rows, block_rows)
    asked = rows.where(is_query).groupBy("vec_id").agg(F.min(F.struct("dim", "vector")).alias("v"))
    queries = in_blocks(asked.select("vec_id", "v.*"), block_queries)
    row_blocks, query_blocks = (b.agg(F.max("block")).first()[0] for b in (index, queries))
    if query_blocks is None:
        row_blocks = query_blocks = 0
    left = index.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(query_blocks))))
    right = queries.withColumnRenamed("block", "with").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks))))

    def search(key, held, asked):
        found = ([], [], [])
        if held.num_rows and asked.num_rows:
            dim = key[0].as_py()
            unpack = lambda table: (np.frombuffer(table.column("ids")[0].as_py(), np.int64),
                                    np.frombuffer(table.column("vectors")[0].as_py(),
                                                  "<i8").reshape(-1, dim))
            found = best_rows(*unpack(held), *unpack(asked), k, dropped)
        return pa.Table.from_pydict({name: pa.array(values, pa.int64()) for name, values in
                                     zip(("query_id", "vec_id", "score"), found)})

    keys = ["dim", "block", "with"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

"""Near-duplicate groups by MinHash sketches, banding and exact verification.

Sketches follow "fast similarity sketching": in each round every shingle is
hashed to one coordinate and keeps the smallest value there; rounds repeat until
all coordinates are filled, and the last rounds fill what chance left open. A
long text needs one round instead of one per coordinate, and two texts agree
in each coordinate with the probability of their Jaccard similarity.

Texts that agree in a whole band are candidates. They are never paired all with
all: each band's group is compared with its most typical member first, and the
links found are merged into components. Members of a group that are then still
apart are held against each other by longer sketches, in blocks, and only pairs
that may reach the similarity are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions.numbering import materialize
from counterline.llm.batches import map_batches

BANDS, ROWS = 26, 5
LONG = 512                       # coordinates of the sketches that sort out the rest
BLOCK = 1000                     # members of a group that one comparison holds twice at most
FILTER_BITS = 1 << 26            # 8 MB, the most that one filter of ids broadcasts
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
TURNS = np.arange(1, 2 * LONG + 1, dtype=np.uint64) * ODD


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base = np.uint64(0xD6E8FEB86659FD93)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.concatenate(
        (np.ones(1, np.uint64), np.full(n, b, np.uint64)))) for b in (base, inverse))


def shingles(text: bytes | None, tables: tuple[np.ndarray, np.ndarray],
             size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, or of the whole
    sequence if it is shorter. Words are divided by ASCII white space; A-Z count
    as lower case."""
    raw = np.frombuffer((text or b"").translate(LOWER), np.uint8)
    inside = np.concatenate(([False], ~WHITE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    rising, falling = tables if len(tables[0]) > len(raw) else powers(len(raw))
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(BYTE_VALUES[raw] * rising[:len(raw)], dtype=np.uint64)))
    words = mix((sums[ends] - sums[starts]) * falling[starts] + (ends - starts).astype(np.uint64))
    n = min(size, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * ODD + words[i:i + len(out)]
    return np.unique(mix(out + np.uint64(n)))


def sketch(values: np.ndarray, length: int) -> np.ndarray:
    """``length`` coordinates of a non-empty set of hashes."""
    out = np.full(length, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * length):
        mixed = mix(values + TURNS[turn])
        if turn < length:
            place = ((mixed >> np.uint64(40)) % np.uint64(length)).astype(np.int64)
            # The round leads the value, so an earlier round always wins.
            value = (np.uint64(turn) << np.uint64(52)) | (mixed & np.uint64((1 << 40) - 1))
            np.minimum.at(out, place, value)
        else:
            value = (np.uint64(turn) << np.uint64(52)) | (mixed & np.uint64((1 << 40) - 1)).min()
            out[turn - length] = min(out[turn - length], value)
        if out.max() < np.iinfo(np.uint64).max:
            break
    return out


def describe(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, an id of the shingle set, and its band hashes."""
    def start():
        tables = powers(1 << 17)

        def step(batch):
            sizes, sets, bands = [], [], []
            for text in batch.column("text").to_pylist():
                values = shingles(text, tables)
                sizes.append(len(values))
                if not len(values):
                    sets.append(None)
                    bands.append(None)
                    continue
                pair = (np.add.reduce(mix(values)), np.bitwise_xor.reduce(mix(values * ODD)))
                sets.append(b"".join(int(x).to_bytes(8, "big") for x in pair))
                rows = sketch(values, BANDS * ROWS).reshape(BANDS, ROWS)
                total = np.arange(BANDS, dtype=np.uint64)
                for column in rows.T:
                    total = mix(total * ODD + column)
                bands.append(total.view(np.int64))
            return {"doc_id": batch.column("doc_id"), "n_shingles": sizes, "set_id": sets,
                    "bands": bands}
        return step

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.col("text").cast("binary").alias("text"))
    return map_batches(rows, start,
                       "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>")


def maybe_listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``listed``: true for every node in ``ids``, and
    for a few others.

    The ids set bits of a map of fixed size, which all tasks get. So rows are
    sorted out where they are read, and only listed ones need a join by node.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (rows.withColumn("bucket", F.bitmap_bucket_number(place))
            .join(F.broadcast(maps), "bucket", "left")
            .withColumn("listed", F.coalesce(F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1,
                                             F.lit(False)))
            .drop("bucket", "bits"))


def from_texts(documents: DataFrame, ids: DataFrame, kind: str) -> DataFrame:
    """(node, data) for the documents in ``ids``: the whole shingle set, or the
    low bytes of a long sketch."""
    def start():
        tables = powers(1 << 17)

        def data(text):
            values = shingles(text, tables)
            return (values if kind == "set" else sketch(values, LONG).astype(np.uint8)).tobytes()

        return lambda batch: {"node": batch.column("node"),
                              "data": [data(t) for t in batch.column("text").to_pylist()]}

    rows = documents.select(F.col("doc_id").cast("bigint").alias("node"),
                            F.col("text").cast("binary").alias("text"))
    rows = maybe_listed(rows, ids).where("listed").drop("listed").join(ids, "node", "left_semi")
    return map_batches(rows, start, "node bigint, data binary")


def groups_of(batches, keys: list[str]):
    """Arrow tables of the rows with equal keys, from batches sorted by them."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        values = [table.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        bounds = [0, *cuts.tolist(), table.num_rows]
        if held and any(held[-1].column(k)[0].as_py() != v[0] for k, v in zip(keys, values)):
            yield pa.concat_tables(held)
            held = []
        for begin, end in zip(bounds, bounds[1:]):
            if begin:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(begin, end - begin))
    if held:
        yield pa.concat_tables(held)


def still_close(placed: DataFrame, described: DataFrame, documents: DataFrame,
                percent: int) -> DataFrame:
    """(a, b) in different components of a band whose long sketches allow the
    similarity; a pair comes from the first band it shares.

    A pair at the similarity agrees in fewer coordinates than asked for with a
    probability of 3e-6. Large groups are compared block by block.
    """
    share = percent / 100
    needed = LONG * share - 4.5 * (LONG * share * (1 - share)) ** 0.5
    apart = placed.groupBy("band").agg(F.min("component").alias("low"),
                                       F.max("component").alias("high")).where("low < high")
    rows = placed.join(apart.select("band"), "band")
    prints = materialize(
        from_texts(documents, rows.select("node").distinct(), "sketch")
        .join(described.select(F.col("doc_id").alias("node"), "bands"), "node")
        .dropDuplicates(["node"]), "long-sketches")
    blocks = F.ceil(F.col("members") / BLOCK)
    rows = (rows.join(prints, "node")
            .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .select("band", "low", "high", "own", "node", "n_shingles", "component", "bands", "data"))
    keys = ["band", "low", "high"]

    def run(batches):
        for group in groups_of(batches, keys):
            component, own, node, size = (group.column(c).to_numpy() for c in
                                          ("component", "own", "node", "n_shingles"))
            if (component == component[0]).all():
                continue
            marks = np.frombuffer(b"".join(group.column("data").to_pylist()), np.uint8).reshape(
                -1, LONG)
            bands = np.array(group.column("bands").to_pylist(), np.int64)
            band, across = group.column("band")[0].as_py(), \
                group.column("low")[0].as_py() != group.column("high")[0].as_py()
            a, b = [], []
            for i in range(len(node) - 1):
                rest = slice(i + 1, None)
                near = (component[rest] != component[i]) & (
                    100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i]))
                if across:
                    near &= own[rest] != own[i]
                near = np.flatnonzero(near) + i + 1
                near = near[(marks[near] == marks[i]).sum(1) >= needed]
                common = bands[near] == bands[i]
                near = near[bands[i][common.argmax(1)] == band] if len(near) else near
                a += np.minimum(node[near], node[i]).tolist()
                b += np.maximum(node[near], node[i]).tolist()
            if a:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()),
                                                  "b": pa.array(b, pa.int64())})

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, b bigint")


def verified(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full sets reach the similarity."""
    pairs = pairs.select("a", "b")
    ids = pairs.select(F.col("a").alias("node")).unionByName(
        pairs.select(F.col("b").alias("node"))).distinct()
    sets = materialize(from_texts(documents, ids, "set"), "shingle-sets")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("data").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("data").alias("of_b")), "b"))

    def start():
        def alike(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(a) + len(b) - len(np.union1d(a, b))
            return 100 * common >= percent * (len(a) + len(b) - common)

        def step(batch):
            keep = pa.array([alike(a, b) for a, b in zip(batch.column("of_a").to_pylist(),
                                                         batch.column("of_b").to_pylist())])
            return {c: batch.column(c).filter(keep) for c in ("a", "b")}
        return step

    return materialize(map_batches(both, start, "a bigint, b bigint"), "links")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    Every round points all neighbours of a node at the smallest of them, first
    the larger ones, then the smaller; chains halve, stars stay. Only minima
    are gathered per node, never its list of neighbours.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "u > v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(
            edges.join(least, "u").select(F.explode(F.array(
                F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u > v").distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; component_id is the smallest
    doc_id that a document reaches over links. A text of fewer than five words
    is one shingle; a null, empty or blank text has none and is linked with
    nothing. Rows that repeat a doc_id are one document; a row without doc_id
    gets no component. Each row gives one row; other columns are ignored.

    Bands of 5 of 130 coordinates miss a pair of similarity 0.8 with a
    probability of 4e-5, one of 0.85 with 3e-7. Similarity is then exact.
    """
    rows = materialize(describe(documents), "sketches")
    # Equal sets are one node, named after their smallest doc_id.
    sets = materialize(
        rows.where("set_id is not null and doc_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("node")), "shingle-set-nodes")
    nodes = (rows.join(sets, "set_id").where("doc_id = node")
             .select("node", "n_shingles", F.explode("bands").alias("band")))
    groups = nodes.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    bands = materialize(nodes.join(groups, "band"), "bands")

    # The original of many copies shares its bands with most of them.
    typical = bands.groupBy("node").agg(F.sum("members").alias("company"))
    ranked = bands.join(typical, "node")
    centres = ranked.groupBy("band").agg(
        F.min_by(F.struct("node", "n_shingles"), F.struct(-F.col("company"), F.col("node"))).alias("c1"),
        F.min_by(F.struct("node", "n_shingles"), F.xxhash64("band", "node")).alias("c2"))
    close = F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")

    def ordered(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a <> b").where(close)
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    first = materialize(ordered(
        bands.join(centres, "band").select(
            F.col("node").alias("a"), F.col("n_shingles").alias("n_a"),
            F.explode(F.array("c1", "c2")).alias("c"))
        .select("a", "n_a", F.col("c.node").alias("b"), F.col("c.n_shingles").alias("n_b"))),
        "centre-pairs")
    links = verified(first, documents, percent)

    merged = components(links)
    placed = materialize(
        bands.join(merged, "node", "left")
        .withColumn("component", F.coalesce("component", "node")), "placed-bands")
    rest = materialize(still_close(placed, rows, documents, percent), "rest-pairs")
    links = links.unionByName(verified(rest, documents, percent))

    merged = components(links)
    names = sets.join(merged, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component"))
    return (rows.drop("bands").join(names, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, without those that have a near
    duplicate of smaller doc_id in their group. Rows that share a doc_id are one
    document and stay or go together."""
    surplus = materialize(
        near_duplicate_groups(documents, percent).where("component_id < doc_id")
        .select(F.col("doc_id").alias("node")).distinct(), "surplus-documents")
    rows = maybe_listed(documents.select(F.col("doc_id").cast("bigint").alias("node"),
                                         F.struct("*").alias("row")), surplus)
    kept = rows.where("listed").join(surplus, "node", "left_anti")
    return rows.where("not listed").select("row.*").unionByName(kept.select("row.*"))

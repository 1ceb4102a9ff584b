"""A manifest that proves, document by document, what a dataset holds.

Every document is a leaf of its source's hash tree, the roots of all sources
are leaves of one more tree, and its root stands for the whole dataset. A
document's proof lists the digests it has to be hashed with, level by level, to
reach that root, so one document can be checked without the others.

Trees are swept in time-forward order. Nodes are labelled so that each follows
everything below it; a priority queue ordered by label delivers digests from
children to parents, and a sweep in reversed order delivers proofs from parents
to leaves. The queue is spread over the cluster: a task sweeps one block of
consecutive leaves, and the shuffle hands the digest of every block to the next
round, where it is a leaf itself. A block has at most ``BLOCK`` nodes, so a
source may hold any share of the documents.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterline.functions.numbering import materialize, with_position

FAN = 3                    # children of a node
HEIGHT = 7                 # levels that one round climbs
BLOCK = FAN ** HEIGHT      # nodes that one task sweeps
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def digest(text: Column) -> Column:
    """SHA-256 as lowercase hex digits."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each written as its length in bytes and
    its value, or ``-`` if null. ``changed`` replaces fields by name, to get
    the digest of another version of the document."""
    values = [changed.get(name, F.col(name)).cast("string") for name in LEAF_FIELDS]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
                             for v in values)))


def sweep_up(leaves: list[str], height: int) -> tuple[str, list]:
    """Digest of the node ``height`` levels above the leaves, and the child
    digests of every inner node in label order."""
    queue, families, top = [], [], leaves[0]

    def deliver(level: int, index: int, value: str) -> None:
        parent = index // FAN
        last = min((parent + 1) * FAN ** (level + 1), len(leaves))
        heappush(queue, (last, level + 1, parent, index, value))

    for i, leaf in enumerate(leaves):
        if height:
            deliver(0, i, leaf)
        while queue and queue[0][0] <= i + 1:         # everything below the first node has arrived
            node, children = queue[0][:3], []
            while queue and queue[0][:3] == node:
                children.append(heappop(queue)[-1])
            families.append(children)
            top = hashlib.sha256("".join(children).encode()).hexdigest()
            if node[1] < height:
                deliver(node[1], node[2], top)
    return top, families


def sweep_down(families: list, n_leaves: int, height: int, proof: list) -> list[list]:
    """Proofs of the leaves, given the proof of the node above them. Nodes are
    visited from the last label to the first."""
    queue, proofs = [(-n_leaves, -height, 0, proof)], [None] * n_leaves
    while queue:
        _, level, index, proof = heappop(queue)
        if level == 0:
            proofs[index] = proof
            continue
        children = families.pop()
        for k in range(len(children)):
            child, below = index * FAN + k, FAN ** (-level - 1)
            step = {"before": "".join(children[:k]), "after": "".join(children[k + 1:])}
            heappush(queue, (-min((child + 1) * below, n_leaves), level + 1, child, [step, *proof]))
    return proofs


def block_height(block: int, n: int) -> int:
    """Levels above a block: all of a round's, but the only block of a tree
    ends where one node remains. The first block is full if others follow."""
    return HEIGHT if block else next(h for h in range(HEIGHT + 1) if FAN ** h >= n)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Rounds of (tree, block, position, digest), from the given nodes to the
    one node that remains of every tree."""
    def up(key, rows):
        tree, block = (k.as_py() for k in key)
        digests = rows.sort_by("position")["digest"].to_pylist()
        top, _ = sweep_up(digests, block_height(block, len(digests)))
        return pa.table({"tree": pa.array([tree], pa.string()),
                         "position": pa.array([block + 1], pa.int64()), "digest": [top]})

    block = F.expr(f"(position - 1) div {BLOCK}").alias("block")
    rounds = [nodes.select("*", block)]
    while True:
        tops = rounds[-1].select("tree", "block", "position", "digest").groupBy("tree", "block") \
            .applyInArrow(up, "tree string, position bigint, digest string")
        rounds.append(materialize(tops.select("*", block), "merkle-nodes"))
        if (rounds[-1].agg(F.max("position")).first()[0] or 1) == 1:
            return rounds


def _descend(rounds: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The first round's nodes with ``proof`` and the digest of their tree's
    root, given ``proofs`` (tree, proof) of the roots."""
    above = rounds[-1].join(proofs, "tree").select("tree", "position", "proof",
                                                   F.col("digest").alias("subroot"))
    for nodes in reversed(rounds[:-1]):
        schema = nodes.drop("block").schema.add("subroot", "string").add("proof", PROOF)

        def down(key, rows, parent):
            rows = rows.sort_by("position").drop_columns("block")
            digests, block = rows["digest"].to_pylist(), key[1].as_py()
            height = block_height(block, len(digests))
            _, families = sweep_up(digests, height)
            found = sweep_down(families, len(digests), height, parent["proof"][0].as_py())
            return rows.append_column("subroot", pa.array([parent["subroot"][0].as_py()] * len(rows))) \
                .append_column("proof", pa.array(found, parent.schema.field("proof").type))

        parents = above.select("tree", (F.col("position") - 1).alias("block"), "subroot", "proof")
        above = nodes.groupBy("tree", "block").cogroup(parents.groupBy("tree", "block")) \
            .applyInArrow(down, schema)
    return above


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Proof of every leaf: ``subroot`` of its source, ``root`` of the dataset
    and ``proof``, the digests before and after its own on each level.

    ``leaves`` needs doc_id, source and leaf; further columns are handed on,
    whatever their names but tree, position, digest, block, subroot, root and
    proof. Leaves ascend by doc_id within their source (null ids first, equal
    ids by digest), sources by their bytes (null first). Repeated rows are
    leaves of their own, and an empty table has an empty manifest.
    """
    # A prefix keeps the null source apart from the empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    rows = leaves.select("*", tree).withColumnRenamed("leaf", "digest")
    rows = with_position(rows, [F.col("doc_id").asc_nulls_first(), F.col("digest")], ("tree",))
    sources = _climb(rows)

    subroots = with_position(sources[-1].select("digest", F.col("tree").alias("of")), [F.col("of")])
    whole = _climb(subroots.withColumn("tree", F.lit("")))
    nothing = F.array().cast(PROOF)
    top = _descend(whole, whole[-1].select("tree", nothing.alias("proof")))
    proofs = materialize(top.select(F.col("of").alias("tree"), "proof"), "merkle-proofs")
    root = whole[-1].select("digest").first()
    return _descend(sources, proofs).withColumnRenamed("digest", "leaf") \
        .withColumn("root", F.lit(root and root[0]).cast("string")).drop("tree", "position")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to; another one than the manifest's if the
    document was changed."""
    return F.aggregate(proof, leaf, lambda below, step: digest(
        F.concat(step["before"], below, step["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest for all digests of a proof, from the leaf's level upwards."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))

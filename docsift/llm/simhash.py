"""Near-duplicates by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.texts import as_bytes, documents, map_batches, plain_rows
from docsift.sources.storage import cut_lineage

SHINGLE, RADIUS, SEED = 3, 2, 42
BLOCKS, BLOCK_BITS = 4, 16
BUCKET = 4096  # fingerprints in one tree; fuller buckets are divided once more
LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash: a bit is 1 where more than half of the shingles' hashes have it.

    Words are runs of bytes other than white space, A-Z lower-cased; a shingle is ``shingle``
    words joined by spaces, repeats included.  Fewer words make one shingle, none give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(flat, SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(flat[a:b], SEED) for a, b in
                              zip(starts, (ends[shingle - 1:] - 1).tolist())), np.uint64, len(starts))
    n = len(hashes)
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    value = 0
    for bit in range(8):  # eight byte-wide counters at a time, at most 255 hashes each
        lanes = ((padded >> np.uint64(bit)) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte, count in enumerate(counts.tolist()):
            value |= (2 * count > n) << (8 * byte + bit)
    return value


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """doc_id and its SimHash as a signed long; null text has fingerprint 0."""
    def make(_part: int):
        def step(batch):
            values = np.array([simhash(t, shingle) for t in as_bytes(batch.column(1))], np.uint64)
            return {"doc_id": batch.column(0), "fingerprint": values.view(np.int64).tolist()}

        return step

    return map_batches(plain_rows(docs, doc_id=id_col, text=text_col), make,
                       "doc_id long, fingerprint long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def bk_forest(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree per group of ``values``, all built together, level by level.

    Returns for every value its root, and the edges as sorted keys (parent * 65 + distance)
    with the child each leads to.  The first value of a group is its root; below a node, the first
    value at each distance becomes that edge's child and takes the later ones.
    """
    _, first, inverse = np.unique(groups, return_index=True, return_inverse=True)
    root = first[inverse]
    waiting = np.setdiff1d(np.arange(len(values)), first)
    parent = root[waiting]
    keys, children = [], []
    while len(waiting):
        edge = parent * 65 + _distance(values[waiting], values[parent])
        taken, at, back = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(taken)
        children.append(waiting[at])
        stay = np.ones(len(waiting), bool)
        stay[at] = False
        parent, waiting = waiting[at][back][stay], waiting[stay]
    if not keys:
        return root, np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges, nodes = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(edges)
    return root, edges[order], nodes[order]


def near_pairs(values: np.ndarray, groups: np.ndarray, radius: int = RADIUS,
               queries_at_once: int = 1_000):
    """Yields (query, node) index arrays of values within ``radius`` bits in the same group.

    Only edges whose distance is within ``radius`` of the query's own distance to the parent
    are followed: by the triangle inequality no other can lead to a neighbour.
    """
    root, edges, nodes = bk_forest(values, groups)
    for k in range(0, len(values), queries_at_once):
        query = np.arange(k, min(k + queries_at_once, len(values)))
        node = root[query]
        while len(query):
            d = _distance(values[query], values[node])
            near = (d <= radius) & (query != node)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(edges, node * 65 + np.maximum(d - radius, 0))
            high = np.searchsorted(edges, node * 65 + np.minimum(d + radius, 64), "right")
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            query, node = np.repeat(query, count), nodes[at]


def _smallest_linked(values: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For every value, the smallest index it is linked to, directly or through others."""
    pairs = list(near_pairs(values, groups, radius))
    label = np.arange(len(values))
    if not pairs:
        return label
    a, b = (np.concatenate(x) for x in zip(*pairs))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new[label]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    Values within two bits agree on at least two of four 16-bit blocks, so each fingerprint
    stands in six buckets, one per pair of blocks.  Every bucket gets its own BK-tree shard, whose
    queries are the bucket's values.  A bucket over 4,096 values is divided again by pairs of
    8-bit parts of its other 32 bits, up to 16 bits remain free: at most 65,536 values.  From
    each tree come links to the smallest value reached, at most one per value, not all pairs.
    """
    if radius > BLOCKS - 2:
        raise ValueError("buckets by pairs of blocks find values at most two bits apart")
    values = prints.select("fingerprint").distinct()

    def part(shift: int, bits: int):
        return F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << bits) - 1)

    pairs = list(combinations(range(BLOCKS), 2))
    keyed = values.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), (part(BLOCK_BITS * i, BLOCK_BITS) * (1 << BLOCK_BITS)
                                          + part(BLOCK_BITS * j, BLOCK_BITS)).alias("key"))
        for k, (i, j) in enumerate(pairs)])).alias("b")).select("fingerprint", "b.*")
    sizes = keyed.groupBy("pair", "key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = cut_lineage(keyed.join(sizes, ["pair", "key"]))
    finer = []
    for k, pair in enumerate(pairs):
        rest = [BLOCK_BITS * b + s for b in range(BLOCKS) if b not in pair for s in (0, 8)]
        finer += [F.when(F.col("pair") == k, part(i, 8) * 256 + part(j, 8) + (m << 16))
                  for m, (i, j) in enumerate(combinations(rest, 2))]
    small = shared.filter(F.col("n") <= BUCKET).withColumn("sub", F.lit(0).cast("long"))
    large = (shared.filter(F.col("n") > BUCKET)
             .withColumn("sub", F.explode(F.filter(F.array(*finer), lambda c: c.isNotNull()))))
    buckets = small.unionByName(large).select("pair", "key", "sub", "fingerprint")
    placed = buckets.repartition("pair", "key", "sub").sortWithinPartitions("pair", "key", "sub")

    def make(_part: int):
        held = []

        def search(rows: np.ndarray) -> dict:
            change = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
            groups = np.concatenate([[0], np.cumsum(change)])
            prints_ = rows[:, 3].copy().view(np.uint64)
            low = _smallest_linked(prints_, groups, radius)
            linked = np.flatnonzero(low != np.arange(len(low)))
            return {"a": rows[linked, 3], "b": rows[low[linked], 3]}

        def step(batch):
            if batch is not None:
                held.append(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                                             for c in batch.columns]))
            rows = np.concatenate(held) if held else np.zeros((0, 4), np.int64)
            if batch is None:
                return search(rows) if len(rows) else None
            last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0  # the last bucket may go on in the next batch
            held[:] = [rows[cut:]]
            return search(rows[:cut]) if cut else None

        return step

    return map_batches(placed, make, "a long, b long", finish=True).distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each round joins every node to the smallest neighbour of its neighbours, first among the
    larger ones and then among the smaller, so a chain of n links takes about log n rounds.
    Nodes, links and components stay in Spark tables; each round is cut by a checkpoint.
    """
    edges = cut_lineage(links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                      F.least("a", "b").alias("b")).distinct())
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        low = low.select("a", F.least("a", "m").alias("m"))
        large = (both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).filter("a != b").distinct())
        after = cut_lineage(small)
        same = after.count() == edges.count() and after.exceptAll(edges).isEmpty()
        edges = after
        if same:
            break
    else:
        raise RuntimeError("components did not settle")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked by ``radius`` bits or fewer.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable
    through links, its own included.  Null and empty texts have fingerprint 0 and link like any
    other; a null id joins its group but never names it unless the group has no other.  Rows that repeat give a row each; an empty table
    gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    groups = connected_components(link_fingerprints(prints, radius))
    # one row per distinct fingerprint, so a text with very many copies is no hot key here
    named = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
             .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    names = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))

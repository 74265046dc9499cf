"""What conversations share: the tree of their common beginnings, measured along its Euler tour."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.llm.texts import map_batches, plain_rows
from docsift.operators.sections import exclusive_prefix_sum
from docsift.sources.storage import stored

BLOCK = 1 << 16
LAST_ARCS = 1 << 14
IDS_AT_ONCE = 512
KEY = ["key_a", "key_b"]


def running_totals(rows: DataFrame, group: list[str], place: str, ties: list[str],
                   totals: dict[str, Column], exact: bool = False, block: int = BLOCK) -> DataFrame:
    """Adds each of ``totals`` over a row and all before it in its group, in order of ``place``.

    Rows are summed in blocks of ``block`` places, and what earlier blocks add is joined, so that
    a long group is no single task's work.  Null places come first.  ``exact`` combines by
    exclusive or instead of addition.
    """
    combine = F.bit_xor if exact else F.sum
    kept = rows.columns
    cut = rows.select("*", *[c.alias(n) for n, c in totals.items()],
                      F.coalesce(F.expr(f"{place} div {block}"), F.lit(-1 << 62)).alias("block"))
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy(*group, "block").agg(*[combine(n).alias(n) for n in totals])
              .select(*group, "block", *[combine(n).over(earlier).alias(f"before_{n}") for n in totals])
              .filter(" OR ".join(f"before_{n} IS NOT NULL" for n in totals)))
    so_far = (Window.partitionBy(*group, "block").orderBy(place, *ties)
              .rowsBetween(Window.unboundedPreceding, 0))
    here = cut.select(*kept, "block", *[combine(n).over(so_far).alias(n) for n in totals])

    def sums(n: str) -> Column:
        base = F.coalesce(F.col(f"before_{n}"), F.lit(0))
        return (F.col(n).bitwiseXOR(base) if exact else F.col(n) + base).alias(n)

    return here.join(before, [*group, "block"], "left").select(*kept, *map(sums, totals))


def rank_list(links: DataFrame, last: int = LAST_ARCS) -> DataFrame:
    """Place (from 0) of every ``id`` in the list that ``links`` (id, next; the last next is null) form.

    In each round every element tosses a coin, and one with heads takes over a successor with
    tails, remembering how far away it was.  A quarter of the elements goes each time, so all
    rounds together handle about four times the list.  One task ranks the at most ``last``
    elements that remain; then the others are placed, latest first, behind those that took them.
    """
    alive = stored(links.select("id", "next", F.lit(1).cast("long").alias("step")), "list")
    taken = []
    while alive.count() > last:
        coin = F.xxhash64(F.lit(len(taken)), "id").bitwiseAND(1) == 1
        heads, tails = alive.filter(coin), alive.filter(~coin).select(
            F.col("id").alias("tail"), F.col("next").alias("after"), F.col("step").alias("further"))
        met = stored(heads.join(tails, F.col("next") == F.col("tail"), "full"), "list")
        both = F.col("id").isNotNull() & F.col("tail").isNotNull()
        taken.append(met.filter(both).select(F.col("tail").alias("id"), F.col("id").alias("by"), "step"))
        alive = met.select(F.coalesce("id", "tail").alias("id"),
                           F.when(F.col("tail").isNull(), F.col("next")).otherwise(F.col("after")).alias("next"),
                           (F.coalesce("step", F.lit(0)) + F.coalesce("further", F.lit(0))).alias("step"))

    def make(_part: int):
        held = []

        def step(batch):
            if batch is not None:
                held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            return _places(*map(np.concatenate, zip(*held))) if batch is None and held else None

        return step

    ends = alive.select("id", F.coalesce("next", "id").alias("next"), "step")
    placed = stored(map_batches(ends.repartition(1), make, "id long, place long", finish=True), "list")
    for gone in reversed(taken):
        found = gone.join(placed.withColumnRenamed("id", "by"), "by").select(
            "id", (F.col("place") + F.col("step")).alias("place"))
        placed = placed.union(stored(found, "list"))
    return placed


def _places(ids: np.ndarray, after: np.ndarray, step: np.ndarray) -> dict:
    """Places in a list whose last element follows itself: distances to the end, by pointer jumping."""
    order = np.argsort(ids)
    ids, step = ids[order], step[order].copy()
    jump = np.searchsorted(ids, after[order])
    step[jump == np.arange(len(ids))] = 0
    while (jump != jump[jump]).any():
        step += step[jump]
        jump = jump[jump]
    return {"id": ids, "place": step.max() - step}


def _digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each key, joined by commas; no group is ever held whole.

    Ids are sorted across all tasks and joined into short texts first; what is left for the one
    task that hashes a large group is a few narrow rows in order.
    """
    def runs(batch):
        a, b, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        change = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        starts = np.unique(np.concatenate([[0], change, np.arange(0, len(ids), IDS_AT_ONCE)]))
        ends = np.append(starts[1:], len(ids))
        return {"key_a": a[starts], "key_b": b[starts], "first": ids[starts],
                "ids": [",".join(map(str, ids[i:k].tolist())) for i, k in zip(starts, ends)]}

    parts = map_batches(members.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id")
                        .sortWithinPartitions(*KEY, "conv_id"), lambda _: runs,
                        "key_a long, key_b long, first long, ids string")

    def make(_part: int):
        open_key, digest = None, None

        def step(batch):
            nonlocal open_key, digest
            done = []
            rows = zip(*(c.to_pylist() for c in batch.columns)) if batch is not None else [(None,) * 4]
            for a, b, _, ids in rows:
                if (a, b) != open_key:
                    if digest is not None:
                        done.append((*open_key, digest.hexdigest()))
                    open_key, digest = (a, b), None if ids is None else hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            columns = list(zip(*done)) or [(), (), ()]
            return dict(zip([*KEY, "ends_sha256"], columns))

        return step

    return map_batches(parts.repartition(*KEY).sortWithinPartitions(*KEY, "first"), make,
                       "key_a long, key_b long, ends_sha256 string", finish=True)


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None,
                    last: int = LAST_ARCS) -> DataFrame:
    """The tree of common beginnings: one row for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more conversations (conv_id)
    that have no turns.  Turns are ordered by number, nulls first, then by role and a hash of the
    text; repeated rows are turns of their own, and null roles and texts count as empty.  Rows
    without a conv_id are left out.  An empty table gives an empty result.

    A node is known by its smallest conversation (conv_id) and its depth; the root, of depth 0, is
    the empty beginning of all.  n_convs counts conversations that begin so, n_children the nodes one turn
    deeper.  Over the node and all below it, n_leaves counts nodes without children and saved_bytes adds
    what storing each last text once instead of n_convs times would save.  ends_sha256 is the
    digest of the ids of conversations that end here.

    A beginning's key joins 128 bits of hashes of its numbered turns by exclusive or.  Subtree figures
    come from an Euler tour: every node has an arc in and an arc out, the tour is ranked as a
    list, and sums up to both arcs are subtracted.
    """
    rows = plain_rows(turns, conv_id="conv_id", turn=F.col("turn").cast("long"),
                      role=F.coalesce("role", F.lit("")),
                      text=F.coalesce("text", F.lit(""))).filter("conv_id IS NOT NULL")
    narrow = stored(rows.select("conv_id", "turn", "role", F.octet_length("text").cast("long").alias("bytes"),
                                *[F.xxhash64(F.lit(k), "role", "text").alias(c) for k, c in enumerate(KEY)]), "turns")
    placed = running_totals(narrow, ["conv_id"], "turn", ["role", *KEY], {"depth": F.lit(1)}, block=1024)
    ids = narrow.select("conv_id")
    if conversations is not None:
        ids = ids.union(plain_rows(conversations, conv_id="conv_id").filter("conv_id IS NOT NULL"))
    ids = ids.distinct()
    own = stored(placed.select("conv_id", "depth", "bytes", *[F.xxhash64(c, "depth").alias(f"own_{c}") for c in KEY]),
                 "turns")
    keyed = stored(running_totals(own, ["conv_id"], "depth", [], {c: F.col(f"own_{c}") for c in KEY},
                                  exact=True, block=1024), "turns")

    nodes = keyed.groupBy("depth", *KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        *[F.max(F.col(c).bitwiseXOR(F.col(f"own_{c}"))).alias(f"parent_{c}") for c in KEY])
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in KEY],
        "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"), *[F.lit(None).cast("long").alias(f"parent_{c}") for c in KEY])
    nodes = stored(nodes.select(root.columns).union(root), "nodes")
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), *[F.col(c).alias(f"parent_{c}") for c in KEY],
                           (F.col("depth") + 1).alias("depth"))
    # a very common beginning has many children here: written at once, the join may divide them
    family = stored(nodes.join(parents, ["depth", *[f"parent_{c}" for c in KEY]], "left").select(
        "depth", "parent_conv_id", "conv_id", "n_convs", *KEY,
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), F.lit(1).alias("one")), "nodes")
    # children of one node get neighbouring numbers, in order of conv_id
    numbered = stored(exclusive_prefix_sum(family, ["depth", "parent_conv_id", "conv_id"], "one", "node")
                      .drop("one"), "nodes")
    children = (numbered.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"),
                                                     F.col("parent_conv_id").alias("conv_id"))
                .agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children")))
    tree = stored(numbered.join(children, ["depth", "conv_id"], "left"), "nodes")

    into, out = F.col("node") * 2, F.col("node") * 2 + 1
    down = tree.select(into.alias("id"), F.coalesce(F.col("first") * 2, out).alias("next"))
    up = tree.filter("last IS NOT NULL").select((F.col("last") * 2 + 1).alias("id"), out.alias("up"))
    across = (tree.select(out.alias("id"), F.when(F.col("depth") > 0, into + 2).alias("along"))
              .join(up, "id", "left").select("id", F.coalesce("up", "along").alias("next")))
    tour = rank_list(down.union(across), last)

    leaf = F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long")
    worth = tree.select(into.alias("id"), leaf.alias("leaf"), "saved")
    arcs = tour.join(worth, "id", "left").select(
        F.expr("id div 2").alias("node"), "place", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaf", "saved")])
    sums = running_totals(arcs, [], "place", [], {"leaves": F.col("leaf"), "savings": F.col("saved")})
    below = sums.groupBy("node").agg(*[(F.max(s) - F.min(s) + F.max(own_)).alias(n) for s, own_, n in (
        ("leaves", "leaf", "n_leaves"), ("savings", "saved", "saved_bytes"))])

    ends = keyed.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("end"))
    ends = ids.join(ends, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col("end")[c], F.lit(0)).alias(c) for c in KEY])
    return (tree.join(below, "node").join(_digests(ends), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

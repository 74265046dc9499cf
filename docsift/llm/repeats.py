"""Removes long passages that occur more than once, found in suffix arrays."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.texts import as_bytes, documents, map_batches, plain_rows
from docsift.sources.storage import cut_lineage, stored

PASSAGE = 400
ANCHOR = 32
INDEX_BYTES = 1 << 20
PIECE_BYTES = 1 << 20
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
UNSET = -2


def anchor_runs(texts: list[bytes], passage: int = PASSAGE, anchor: int = ANCHOR):
    """Cuts every text's passages into runs that share their anchor.

    The anchor of a passage is its 32-byte string with the lowest hash, so equal passages
    have equal anchors, wherever they stand.  Returns arrays text, start, length (number of
    consecutive passage starts), lead (bytes from the first of them to the anchor) and key (the
    anchor's hash); together the runs hold every start of a passage once.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    span = passage - anchor + 1
    n = len(data) - passage + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    value = data.astype(np.uint64) + np.uint64(1)
    width, factor = 1, int(MIX[0])
    while width < anchor:  # hash of twice the width from two neighbours
        value = value[:-width] * np.uint64(factor) + value[width:]
        factor = factor * factor % (1 << 64)
        width *= 2
    value = (value ^ (value >> np.uint64(29))) * MIX[1]
    value ^= value >> np.uint64(32)
    # the lower half is the position, so that the leftmost of equal anchors counts
    best = (value & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(value), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    best = np.minimum(best[:n], best[span - width:span - width + n])
    at = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:n]
    valid = np.arange(n) + passage <= ends[owner]
    change = np.ones(n, bool)
    change[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(change)
    length = np.diff(np.append(first, n))
    keep = valid[first]
    first, length = first[keep], length[keep]
    text = owner[first]
    return text, first - (ends - sizes)[text], length, at[first] - first, value[at[first]]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``data`` (bytes from 1, under 2,097,152 of them) sorted by ``depth`` bytes or more.

    Ranks by 3, 6, 12, ... bytes are refined by sorting pairs of ranks packed with the position.
    """
    n = len(data)
    place = np.arange(n, dtype=np.int64)
    wide = np.zeros(n + 2, np.int64)
    wide[:n] = data
    packed = ((wide[:n] << 16 | wide[1:n + 1] << 8 | wide[2:]) << 21) | place
    known = 3
    while True:
        packed.sort()
        order = packed & 0x1FFFFF
        high = packed >> 21
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], high[1:] != high[:-1]]))
        if known >= depth:
            return order
        later = np.zeros(n, np.int64)
        later[:max(0, n - known)] = rank[known:] + 1
        packed = (rank << 42) | (later << 21) | place
        known *= 2


def repeated_starts(data: np.ndarray, passage: int = PASSAGE) -> np.ndarray:
    """Positions of ``data`` whose next ``passage`` bytes also start at another position.

    Breadth-first backward extension on the Burrows-Wheeler transform: the interval of suffixes
    that start with a string is extended by every byte that stands before one of them.
    Where such an interval first ends gives the common prefix of two neighbouring suffixes, in order
    of increasing length.  It stops at ``passage``: neighbours without a value by then
    share at least that many bytes.  All intervals of one length are extended together.
    """
    n = len(data)
    order = suffix_order(data, passage)
    before = data[order - 1]  # the byte before each suffix, cyclic
    by_byte = np.argsort(before, kind="stable")
    mapped = np.empty(n, np.int64)  # where the suffix one byte longer stands
    mapped[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)  # neighbours with the same byte before
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    common = np.full(n + 1, UNSET, np.int32)
    common[[0, n]] = -1
    low, high = np.array([0]), np.array([n - 1])
    for length in range(passage):
        size = high - low + 1
        inside = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        first = inside[previous[inside] < np.repeat(low, size)]
        last = inside[following[inside] > np.repeat(high, size)]
        low, high = np.sort(mapped[first]), np.sort(mapped[last])
        new = common[high + 1] == UNSET
        low, high = low[new], high[new]
        common[high + 1] = length
        if not len(low):
            break
    shared = common[:n] == UNSET
    repeated = shared.copy()
    repeated[:-1] |= shared[1:]
    found = np.zeros(n, bool)
    found[order] = repeated
    return np.flatnonzero(found)


def _runs_per_row(docs: DataFrame, passage: int) -> DataFrame:
    """For every row, its runs of passages as arrays: key, digest, start, length, lead."""
    def make(_part: int):
        def step(batch):
            texts = as_bytes(batch.column(2))
            found = {n: [[] for _ in texts] for n in ("key", "digest", "start", "length", "lead")}
            a = 0
            while a < len(texts):
                b, size = a, 0
                while b < len(texts) and (b == a or size < PIECE_BYTES):
                    size += len(texts[b])
                    b += 1
                text, start, length, lead, key = anchor_runs(texts[a:b], passage)
                for i, s, m, d, k in zip((text + a).tolist(), start.tolist(), length.tolist(),
                                         lead.tolist(), key.view(np.int64).tolist()):
                    found["key"][i].append(k)
                    found["digest"][i].append(
                        xxhash.xxh3_64_intdigest(texts[i][s:s + m + passage - 1]) - (1 << 63))
                    found["start"][i].append(s)
                    found["length"][i].append(m)
                    found["lead"][i].append(d)
                a = b
            return {"id": batch.column(0), "hash": batch.column(1), **found}

        return step

    return map_batches(docs, make, "id long, hash long, key array<long>, digest array<long>, "
                                   "start array<long>, length array<long>, lead array<long>")


def _cut_out(texts: DataFrame, passage: int) -> DataFrame:
    """The text of each wanted run: key, digest, copies, from, length, lead, body."""
    def make(_part: int):
        def step(batch):
            out = {n: [] for n in ("key", "digest", "copies", "from", "length", "lead", "body")}
            for text, wanted in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                for key, digest, copies, start, length, lead in zip(*[iter(wanted)] * 6):
                    for name, value in (("key", key), ("digest", digest), ("copies", copies),
                                        ("from", 0), ("length", length), ("lead", lead),
                                        ("body", text[start:start + length + passage - 1])):
                        out[name].append(value)
            return out

        return step

    return map_batches(texts, make, "key long, digest long, copies long, from long, length long, "
                                    "lead long, body binary")


def _index(runs: DataFrame, passage: int, index_bytes: int) -> DataFrame:
    """Repeated passage starts of runs grouped by ``bucket``: key, digest, from, to.

    Whole buckets are indexed together, up to about ``index_bytes`` at a time.
    """
    def make(_part: int):
        held: list[tuple] = []
        state = {"size": 0, "bucket": None}

        def search(out: dict) -> None:
            parts, at, starts = [], 0, []
            for _, _, _, _, _, body in held:
                starts.append(at)
                parts.append(body)
                at += len(body) + 1
            data = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8) + np.uint8(1)
            flags = np.zeros(at + 1, np.int8)
            flags[repeated_starts(data, passage)] = 1
            for (key, digest, copies, offset, length, _), start in zip(held, starts):
                own = np.ones(length, np.int8) if copies > 1 else flags[start:start + length]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
                for a, b in edges.reshape(-1, 2).tolist():
                    for name, value in (("key", key), ("digest", digest), ("from", offset + a),
                                        ("to", offset + b)):
                        out[name].append(value)
            held.clear()
            state["size"] = 0

        def step(batch):
            out = {n: [] for n in ("key", "digest", "from", "to")}
            if batch is None:
                if held:
                    search(out)
                return out
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[0] != state["bucket"] and state["size"] >= index_bytes // 2:
                    search(out)
                state["bucket"] = row[0]
                held.append(row[1:])
                state["size"] += len(row[-1]) + 1
            return out

        return step

    ordered = runs.repartition("bucket").sortWithinPartitions("bucket").select(
        "bucket", "key", "digest", "copies", "from", "length", "body")
    return map_batches(ordered, make, "key long, digest long, from long, to long", finish=True)


def _halve(runs: DataFrame, passage: int) -> DataFrame:
    """Each run as up to two shorter ones, in buckets of passages that share more bytes.

    A bucket holds passages that start from ``low`` up to ``high`` - 1 bytes before their anchor.
    Each half of that range has a longer string in common, which names the new bucket.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2)
    early = F.greatest(F.lit(0), F.least(F.col("length"), F.col("lead") - middle + 1))
    parts = F.array(F.struct(F.lit(0).cast("long").alias("skip"), early.alias("n"),
                             middle.alias("low"), F.col("high").alias("high")),
                    F.struct(early.alias("skip"), (F.col("length") - early).alias("n"),
                             F.col("low").alias("low"), middle.alias("high")))
    cut = (runs.withColumn("p", F.explode(F.filter(parts, lambda p: p["n"] > 0)))
           .withColumn("lead", F.col("lead") - F.col("p.skip"))
           .withColumn("body", F.expr("substring(body, CAST(p.skip + 1 AS INT), "
                                      f"CAST(p.n + {passage - 1} AS INT))")))
    core = F.expr("substring(body, CAST(lead - p.low + 1 AS INT), "
                  f"CAST({passage + 1} - p.high + p.low AS INT))")
    return cut.select(F.xxhash64("bucket", "p.low", core).alias("bucket"), "key", "digest", "copies",
                      (F.col("from") + F.col("p.skip")).alias("from"), F.col("p.n").alias("length"),
                      "lead", "p.low", "p.high", "body")


def _repeated_ranges(runs: DataFrame, passage: int, index_bytes: int) -> DataFrame:
    """Indexes every bucket of runs that fits one index, and divides the others until they do.

    A bucket whose runs have one text needs no division: it is indexed as one run with copies.
    """
    found = None
    while True:
        sizes = runs.groupBy("bucket").agg(
            F.sum(F.octet_length("body") + 1).alias("bytes"))
        large = stored(sizes.filter(F.col("bytes") > index_bytes).select("bucket"), "large_buckets")
        if large.isEmpty():
            rest = _index(runs, passage, index_bytes)
            return rest if found is None else found.unionByName(rest)
        done = _index(runs.join(large, "bucket", "left_anti"), passage, index_bytes)
        halves = _halve(runs.join(large, "bucket"), passage)
        # equal texts in a bucket are all repeated, however many there are
        same = halves.groupBy("bucket", F.xxhash64("body").alias("text")).agg(F.count("*").alias("n"))
        marked = cut_lineage(halves.withColumn("text", F.xxhash64("body")).join(
            same.filter("n > 1"), ["bucket", "text"], "left"))
        equal = marked.filter("n > 1").select(
            "key", "digest", "from", (F.col("from") + F.col("length")).alias("to"))
        done = done.unionByName(equal)
        found = done if found is None else found.unionByName(done)
        # one of each repeated text stays, to be found by runs that share only a part of it
        single = marked.filter("n IS NULL").drop("text", "n")
        several = (marked.filter("n > 1").groupBy("bucket", "text")
                   .agg(F.min_by(F.struct("key", "digest", "copies", "from", "length", "lead", "low", "high", "body"),
                                 F.struct("key", "digest", "from")).alias("r"))
                   .select("bucket", "r.*").withColumn("copies", F.lit(2).cast("long")))
        runs = cut_lineage(single.unionByName(several))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   passage: int = PASSAGE, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Removes every byte covered by a ``passage``-byte string that also starts elsewhere.

    Elsewhere is any other position of any row, the same text included; overlapping occurrences
    count.  Texts are UTF-8 bytes, null is empty, and no string crosses texts.  Rows that
    repeat are texts of their own, so what they share is removed from all.

    Every passage belongs to the run of neighbours with the same anchor.  Equal passages have equal
    anchors, so only runs whose anchor occurs again are looked at, equal runs once for all
    their copies.  Their texts are grouped by anchor, and each group is searched in a suffix array.
    Groups over ``index_bytes`` (at most a megabyte) are first divided, so none is too large.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes).
    """
    body = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = plain_rows(docs, doc_id=id_col, text=body)
    known = rows.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"),
                        F.xxhash64("text").alias("hash"), "text")
    runs = cut_lineage(_runs_per_row(known.select("id", "hash", "text"), passage)).select(
        "id", "hash", F.explode(F.arrays_zip("key", "digest", "start", "length", "lead")).alias("r")
    ).select("id", "hash", "r.*")
    # written first: Spark then knows how many they are, and may divide an anchor that is very common
    again = stored(runs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "anchors")
    shared = cut_lineage(runs.join(again, "key", "left_semi"))
    distinct = shared.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "hash", "start", "length", "lead")).alias("at"))
    wanted = distinct.groupBy("at.id", "at.hash").agg(F.flatten(F.collect_list(F.array(
        "key", "digest", "copies", "at.start", "at.length", "at.lead"))).alias("wanted"))
    # rows that repeat in full have the same id and hash; the runs are cut out of one of them
    sources = known.join(wanted, ["id", "hash"]).select("text", "wanted")
    bodies = cut_lineage(_cut_out(sources, passage).select(
        F.col("key").alias("bucket"), "*", F.lit(0).cast("long").alias("low"),
        F.lit(passage - ANCHOR + 1).cast("long").alias("high")))
    ranges = _repeated_ranges(bodies, passage, index_bytes).distinct()
    spans = (shared.join(ranges, ["key", "digest"])
             .select("id", "hash", (F.col("start") + F.col("from")).alias("a"),
                     (F.col("start") + F.col("to") + passage - 1).alias("b"))
             .distinct()  # rows that repeat have the same spans, and each gets them all
             .groupBy("id", "hash").agg(F.flatten(F.collect_list(F.array("a", "b"))).alias("spans")))
    return _without_spans(known.join(spans, ["id", "hash"], "left").select("doc_id", "text", "spans"))


def _without_spans(texts: DataFrame) -> DataFrame:
    def make(_part: int):
        def step(batch):
            out = {"doc_id": batch.column(0), "n_bytes": [], "n_removed": [], "n_spans": [],
                   "kept_sha256": [], "kept": []}
            for text, spans in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                kept, at, n = [], 0, 0
                for a, b in sorted(zip(*[iter(spans or ())] * 2)):
                    if a > at or n == 0:
                        kept.append(text[at:a])
                        n += 1
                    at = max(at, b)
                kept = b"".join([*kept, text[at:]])
                for name, value in (("n_bytes", len(text)), ("n_removed", len(text) - len(kept)),
                                    ("n_spans", n), ("kept", kept),
                                    ("kept_sha256", hashlib.sha256(kept).hexdigest())):
                    out[name].append(value)
            return out

        return step

    return map_batches(texts, make, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                    "kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes that occur more than once."""
    return remove_repeats(documents(spark, root)).drop("kept")

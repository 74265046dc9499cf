"""Packs tokenised documents into training sequences with little padding."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.texts import documents, map_batches, plain_rows
from docsift.llm.tokens import END, read_tokenizer, tokenizer_file, worker_encoder
from docsift.sources.storage import cut_lineage

SEQUENCE = 2048
KEPT_WORDS = 800_000  # words that each worker's encoder remembers
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, "
          "rank_in_part long")


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE,
               kept_words: int = KEPT_WORDS) -> DataFrame:
    """Token pieces of every whole text: only documents over ``capacity`` ids are cut.

    The first piece takes what does not fill a sequence; the others are full.  Each document
    ends with id 0, so a null or empty text is a piece of one id.  ``rank_in_part`` numbers
    the pieces of one length in a partition.
    """
    spec = read_tokenizer(tokenizer)

    def encode(part: int):
        encoder, seen = worker_encoder(spec, kept_words), Counter()

        def step(batch):
            out = {f.split()[0]: [] for f in PIECES.split(", ")}
            texts = batch.column(1)
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                ids = encoder.encode(texts[i].as_py() or "") + END
                n = len(ids) // 4
                stops = range(n % capacity or capacity, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    length = stop - start
                    for name, value in (("doc_id", doc_id), ("piece", piece), ("start", start),
                                        ("length", length), ("part", part),
                                        ("ids_crc32", zlib.crc32(ids[4 * start:4 * stop])),
                                        ("rank_in_part", seen[length])):
                        out[name].append(value)
                    seen[length] += 1
                    start = stop
            return out

        return step

    return map_batches(docs, encode, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Best-two-fit over a histogram of lengths: (lengths in a sequence, number of such sequences).

    A sequence starts with the longest piece left and takes the longest that fits until none
    does.  If a gap remains, its smallest piece gives way to the two unpacked pieces that fill the
    wider gap best, where they fill it better.  The filling repeats for as many sequences as
    the counts allow, so the work depends on the number of lengths, not of documents.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        free = left.copy()
        taken, gap = [], capacity
        while gap > 0 and free[:gap + 1].any():
            best = int(np.flatnonzero(free[:gap + 1])[-1])
            fit = min(gap // best, int(free[best]))
            taken += [best] * fit
            free[best] -= fit
            gap -= best * fit
        if gap > 0:
            smallest = taken[-1]
            room = gap + smallest
            one = np.flatnonzero(free[:room])
            if len(one):
                below = np.maximum.accumulate(np.where(free > 0, lengths, 0))
                two = below[room - one]
                alone = (two == one) & (free[one] < 2)
                two = np.where(alone, below[np.maximum(one - 1, 0)], two)
                sums = np.where(two > 0, one + two, 0)
                k = int(np.argmax(sums))
                if sums[k] > smallest:
                    taken[-1:] = [int(one[k]), int(two[k])]
        uses = Counter(taken)
        times = min(int(left[n]) // c for n, c in uses.items())
        for n, c in uses.items():
            left[n] -= c * times
        plan.append((taken, times))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to rows with length, part and rank_in_part.

    The driver sees only how many pieces of each length there are, at most ``capacity`` rows.
    Pieces of one length are interchangeable: each takes the place of its rank in the plan.
    """
    spark = pieces.sparkSession
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").count()
              .withColumnRenamed("count", "n").collect()}
    ranks, first, places = Counter(), 0, []
    for taken, times in plan_sequences(counts, capacity):
        slots, at = {}, 0
        for n in taken:
            slots.setdefault(n, []).append(at)
            at += n
        for n, offsets in slots.items():
            places.append((n, ranks[n], ranks[n] + times * len(offsets), first, offsets))
            ranks[n] += times * len(offsets)
        first += times
    runs = spark.createDataFrame(
        places, "length long, low long, high long, first long, offsets array<long>")
    by_length = runs.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("low", "high", "first", "offsets"))).alias("runs"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before),
                                                         F.lit(0)).alias("before"))
    ranked = (pieces.join(starts, ["length", "part"])
              .withColumn("rank", F.col("rank_in_part") + F.col("before"))
              .join(F.broadcast(by_length), "length"))
    run = F.filter("runs", lambda r: (r["low"] <= F.col("rank")) & (F.col("rank") < r["high"]))[0]
    placed = ranked.withColumn("run", run).withColumn("nth", F.col("rank") - F.col("run.low"))
    each = F.size("run.offsets")
    return (placed
            .withColumn("sequence_id", F.col("run.first") + F.floor(F.col("nth") / each))
            .withColumn("offset", F.col("run.offsets")[(F.col("nth") % each).cast("int")])
            .drop("runs", "run", "nth", "rank", "before"))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE,
                   kept_words: int = KEPT_WORDS) -> DataFrame:
    """Packs all documents into as few sequences of at most ``capacity`` ids as it can.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Rows that repeat an id,
    or have none, are documents of their own.  An empty table gives an empty result.
    """
    pieces = cut_lineage(cut_pieces(plain_rows(docs, doc_id=id_col, text=text_col), tokenizer,
                                    capacity, kept_words=kept_words))
    return pack_pieces(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.col("sequence_id").cast("long").alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, root), tokenizer_file())

"""Even shards by histogram sort: exact byte counts below candidate keys find the boundaries."""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.texts import documents, plain_rows
from docsift.sources.storage import cut_lineage, stored

FIRST_DIGITS, MORE_DIGITS = 3, 2


def hash_digits(column: str, salt: int = 1) -> Column:
    """A hash of ``column`` in 16 hex digits; null has one, too."""
    return F.lpad(F.hex(F.xxhash64(F.lit(salt), F.col(column))), 16, "0")


def keys_by_content(rows: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Turns ``content`` (a hash in hex digits) and doc_id into a sort key that keeps equal texts together.

    Rows of one text share a key, so no boundary falls between them.  Only a group larger than what
    shards may differ by, ``tolerance`` of a shard, gets keys of its own for every document: kept
    whole, it would leave the shards uneven.  There are at most ``shards / tolerance`` such groups.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = stored(rows.groupBy("content").agg(F.sum("size").alias("group_bytes"))
                   .filter(F.col("group_bytes") > tolerance * total / shards).select("content", F.lit(True).alias("cut")),
                   "large_groups")
    key = F.concat("content", F.when(F.col("cut"), hash_digits("doc_id", 2)).otherwise("0" * 16))
    return rows.join(F.broadcast(large), "content", "left").withColumn("key", key).drop("content", "cut")


def find_splitters(rows: DataFrame, pieces: int, tolerance: float = 0.001) -> list[str]:
    """Keys that cut ``rows`` (columns key, size) into ``pieces`` of near equal total size.

    Each pass counts the exact bytes in every candidate interval of keys.  A boundary is settled
    once an interval's edge lies within ``tolerance`` of a piece from its target, or the
    interval cannot be divided; the others are probed again with longer key prefixes.  The
    driver sees at most 256 intervals for each open boundary.
    """
    spans = _histogram(rows, FIRST_DIGITS)
    total = sum(s["bytes"] for s in spans)
    targets = {i: i * total / pieces for i in range(1, pieces)} if total else {}
    slack, found = tolerance * total / pieces, {}
    open_spans = {"": (0, spans)}
    where = dict.fromkeys(targets, "")
    while where:
        deeper: dict[str, tuple[int, int]] = {}
        for i, prefix in list(where.items()):
            below, inside = open_spans[prefix]
            for k, span in enumerate(inside):
                if below + span["bytes"] >= targets[i] or k == len(inside) - 1:
                    break
                below += span["bytes"]
            above = below + span["bytes"]
            upper = inside[k + 1]["low"] if k + 1 < len(inside) else _after(span["high"])
            near_low = targets[i] - below <= above - targets[i]
            gap = min(targets[i] - below, above - targets[i])
            if gap <= slack or span["low"] == span["high"]:
                found[i] = span["low"] if near_low else upper
                del where[i]
            else:
                shared = commonprefix([span["low"], span["high"]])
                deeper[shared] = (below, len(shared) + MORE_DIGITS)
                where[i] = shared
        open_spans = {}
        for length in sorted({n for _, n in deeper.values()}):
            group = [p for p, (_, n) in deeper.items() if n == length]
            inner = rows.filter(F.substring("key", 1, length - MORE_DIGITS).isin(group))
            found_spans = _histogram(inner, length)
            for p in group:
                open_spans[p] = (deeper[p][0], [s for s in found_spans if s["low"].startswith(p)])
    return [found[i] for i in sorted(found)]


def _after(key: str) -> str:
    return key + "~"


def _histogram(rows: DataFrame, length: int) -> list:
    return (rows.groupBy(F.substring("key", 1, length).alias("prefix"))
            .agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
            .orderBy("prefix").collect())


def shard_rows(rows: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Adds shard (0 to ``shards`` - 1) and slot (gapless from 0 in each shard).

    ``rows`` has columns key (string), size (bytes) and any others.  Rows are ordered by key
    across shards; each shard holds the same number of bytes within ``tolerance``, or as near
    as whole rows allow.  Every shard is cut into pieces of its own for the one exchange, so a
    task's share does not grow with the shard.  Rows with equal keys keep together,
    and rows that repeat have a slot each.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    per_shard = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    cuts = find_splitters(rows.select("key", "size"), shards * per_shard, tolerance)
    outer = cuts[per_shard - 1::per_shard]
    inner = [cuts[i * per_shard:(i + 1) * per_shard - 1] for i in range(shards)]
    shard = _count_at_or_below(_keys(outer), F.col("key"))
    placed = rows.withColumn("shard", shard.cast("int"))
    piece = F.lit(0)
    if per_shard > 1 and cuts:
        nested = F.array(*map(_keys, inner))
        piece = _count_at_or_below(nested[F.col("shard")], F.col("key"))
    placed = placed.withColumn("piece", piece)
    # one row per piece: bounded by the number of shuffle partitions
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "piece").count()
              .select("shard", "piece", F.coalesce(F.sum("count").over(before),
                                                   F.lit(0)).alias("start")))
    order = Window.partitionBy("shard", "piece").orderBy("key", *[c for c in ("doc_id",) if c in rows.columns])
    return (placed.withColumn("position", F.row_number().over(order) - 1)
            .join(F.broadcast(starts), ["shard", "piece"])
            .withColumn("slot", F.col("start") + F.col("position"))
            .drop("piece", "position", "start"))


def _keys(cuts: list[str]) -> Column:
    return F.array(*map(F.lit, cuts)).cast("array<string>")


def _count_at_or_below(cuts: Column, key: Column) -> Column:
    return F.size(F.filter(cuts, lambda c: c <= key))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes, copies in one shard where they fit."""
    text = F.col("text").cast("binary")
    rows = plain_rows(documents(spark, root), doc_id="doc_id", content=hash_digits("text"),
                      size=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
                      text_crc32=F.crc32(F.coalesce(text, F.lit(b""))))
    placed = shard_rows(cut_lineage(keys_by_content(cut_lineage(rows))))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))

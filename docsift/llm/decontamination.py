"""Finds benchmark passages in documents with Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.texts import as_bytes, documents, map_batches, plain_rows
from docsift.sources.storage import stored
from docsift.sources.tables import table_path

WINDOW = 10
BLOCK_BYTES = 16 << 20
# Bytes that are no part of a word become spaces, and A-Z become a-z.  Bytes from 128 belong to
# words, so whole characters outside ASCII do.
WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or b >= 0x61 and b <= 0x7A
              or b >= 0x80 else 0x20 for b in range(256))
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORDS).split()


def word_windows(words: list[bytes], window: int = WINDOW) -> set[bytes]:
    """All runs of ``window`` words, or the whole text where it has fewer."""
    return {b" " + b" ".join(words[i:i + window]) + b" "
            for i in range(max(1, len(words) - window + 1))} if words else set()


class WuManber:
    """Search for many byte strings at once.

    The last ``block`` bytes of the window under the search position give how far it can move
    without missing a pattern.  Where that is nowhere, the patterns with this block at the end
    of their first ``span`` bytes are compared directly.  Patterns are grouped by length, so a
    few short ones do not shorten the jumps of the rest.
    """

    def __init__(self, patterns: dict[bytes, int]):
        groups: dict[int, dict[bytes, int]] = {}
        for p, where in patterns.items():
            groups.setdefault(min(len(p), 32).bit_length(), {})[p] = where
        self.tables = [self._table(g) for g in groups.values()]

    @staticmethod
    def _table(patterns: dict[bytes, int]):
        span = min(map(len, patterns))
        block = min(8, max(1, span // 2))
        shift: dict[bytes, int] = {}
        buckets: dict[bytes, list[tuple[bytes, int]]] = {}
        for p, where in patterns.items():
            for end in range(block, span + 1):
                key = p[end - block:end]
                shift[key] = min(shift.get(key, span), span - end)
            buckets.setdefault(p[span - block:span], []).append((p, where))
        return span, block, shift, buckets

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, pattern's number) of every occurrence."""
        for span, block, shift, buckets in self.tables:
            far, at, n, move = span - block + 1, span, len(text), shift.get
            while at <= n:
                step = move(text[at - block:at], far)
                if step:
                    at += step
                    continue
                for pattern, where in buckets[text[at - block:at]]:
                    if text.startswith(pattern, at - span):
                        yield at - span, at - span + len(pattern), where
                at += 1


def _pattern_blocks(items: DataFrame) -> Iterator[list[tuple[bytes, list[str]]]]:
    """The items' windows with the ids of the items that hold them, in blocks of bounded size."""
    held: dict[bytes, set[str]] = {}
    size = 0
    for row in items.toLocalIterator():
        for w in word_windows(words_of(None if row["text"] is None else row["text"].encode())):
            size += len(w) if w not in held else 0
            held.setdefault(w, set()).update([] if row["item_id"] is None else [str(row["item_id"])])
        if size >= BLOCK_BYTES:
            yield [(w, sorted(i)) for w, i in held.items()]
            held, size = {}, 0
    yield [(w, sorted(i)) for w, i in held.items()]


def find_benchmark_words(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id",
                         item_text: str = "text") -> DataFrame:
    """For every document, the words that lie in a passage of ten words of some item.

    Words are runs of letters, digits and characters outside ASCII; case of A-Z is ignored.  An
    item of one to nine words is one passage; an item without words or with null text has none.
    An item without an id marks words but is not listed.  Null text has no words.

    Items are a stated set of queries: their passages go to the executors in blocks of 16 MB.  Each
    block's search ends in a written table of the texts it hit before the next one starts, so memory
    does not grow with the number of items.

    Rows that repeat are judged one by one and give a row each; an empty table gives an empty result.

    Returns doc_id, n_words, hits (starts and ends of word runs, alternating), item_ids (sorted).
    """
    rows = plain_rows(docs, doc_id=id_col, text=text_col)
    blocks = _pattern_blocks(plain_rows(items, item_id=item_col, text=item_text))
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _search(rows, first, "doc_id long")
    texts = rows.select(F.md5("text").alias("text_key"), "text")
    hit = [stored(_search(texts, block, "text_key string").where("size(hits) > 0").drop("n_words")
                  .dropDuplicates(["text_key"]), "benchmark_hits") for block in chain([first, second], blocks)]
    merged = map_batches(reduce(DataFrame.unionAll, hit).groupBy("text_key").agg(
        F.flatten(F.collect_list("hits")).alias("hits"),  # one row a block
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")),
        lambda _part: lambda batch: {"text_key": batch.column(0), "item_ids": batch.column(2), "hits": [
            _merge([*zip(h[::2], h[1::2])]) for h in batch.column(1).to_pylist()]},
        "text_key string, hits array<long>, item_ids array<string>")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (rows.select("doc_id", F.md5("text").alias("text_key"), n_words.alias("n_words"))
            .join(merged, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("hits", F.array().cast("array<long>")).alias("hits"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def _search(rows: DataFrame, patterns: list[tuple[bytes, list[str]]], key: str) -> DataFrame:
    """Searches the text of every row; ``key`` is its first column, with its type."""
    name = key.split()[0]

    def make(_part: int):
        search = WuManber({p: i for i, (p, _) in enumerate(patterns)})

        def step(batch):
            out = {name: batch.column(0), "n_words": [], "hits": [], "item_ids": []}
            for text in as_bytes(batch.column(1)):
                words = words_of(text)
                flat = b" " + b" ".join(words) + b" "
                hits = list(search.find(flat)) if words else []
                spans: list[int] = []
                if hits:
                    gaps = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
                    spans = _merge(map(tuple, np.searchsorted(gaps, [(a, b - 1) for a, b, _ in hits]).tolist()))
                out["n_words"].append(len(words))
                out["hits"].append(spans)
                out["item_ids"].append(sorted({i for w in {w for _, _, w in hits} for i in patterns[w][1]}))
            return out

        return step

    return map_batches(rows, make, f"{key}, n_words long, hits array<long>, item_ids array<string>")


def _merge(runs: Iterable[tuple[int, int]]) -> list[int]:
    merged: list[int] = []
    for a, b in sorted(runs):
        if merged and a <= merged[-1]:
            merged[-1] = max(merged[-1], b)
        else:
            merged += [a, b]
    return merged


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: word and hit counts, the items found, and whether it is contaminated."""
    # starts and ends alternate in hits, so the fold below adds every end and takes off every start
    return find_benchmark_words(docs, items).selectExpr(
        "doc_id", "n_words",
        "aggregate(hits, 0L, (a, b) -> b - a) AS n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hits) > 0 AS contaminated")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination_report(documents(spark, root),
                                spark.read.parquet(table_path(root, "benchmark")))

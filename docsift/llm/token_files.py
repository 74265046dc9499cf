"""Token ids in compact files: Simple-8b words in Parquet, with an offset for every document."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.texts import documents, map_batches, plain_rows
from docsift.llm.tokens import END, read_tokenizer, tokenizer_file, worker_encoder
from docsift.sources.storage import scratch_path

# Selector: how many ids a 64-bit word holds and the bits of each; 0 marks an escaped id.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
BITS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
ESCAPE_FROM = 1 << 60
BLOCK_IDS = 1 << 16


def _largest_fit() -> np.ndarray:
    """For a count of ids left, the selector of the fullest word that holds no more."""
    return np.array([max(1, int(np.argmax(COUNTS[1:] <= n)) + 1) if n else 0 for n in range(61)],
                    np.uint8)


FIT = _largest_fit()


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned ids, the word where each document starts, escaped ids.

    A word never crosses a document's end, so any document can be decoded alone.  Ids of 61
    bits and more take an escape word, and stand in a list of their own in order.
    """
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(lengths), np.int64), np.zeros(0, np.uint64)
    need = np.ones(n, np.uint8)  # the fullest selector whose bits hold the id
    for bits in BITS[1:-1]:
        need += ids >= np.uint64(1 << int(bits))
    escaped = ids >= np.uint64(ESCAPE_FROM)
    need[escaped] = 255
    widest = {1: need}
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        shifted = np.full(n, 255, np.uint8)
        shifted[:max(0, n - size // 2)] = half[size // 2:]
        widest[size] = np.maximum(half, shifted)
    choice = np.full(n, len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, 0, -1):
        count = int(COUNTS[selector])
        if count > n:
            break
        size = 1 << (count.bit_length() - 1)
        run, last = widest[size], n - count
        fits = np.maximum(run[:last + 1], run[count - size:count - size + last + 1]) <= selector
        if not fits.any():
            break
        choice[:last + 1][fits] = selector
    ends = np.cumsum(lengths)
    left = np.minimum(np.repeat(ends, lengths) - np.arange(n), 60)
    choice = np.maximum(choice, FIT[left])
    choice[escaped] = 0
    steps = np.where(choice == 0, 1, COUNTS[choice]).tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    at = np.array(starts)
    selectors = choice[at]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selectors):
        where = np.flatnonzero(selectors == s)
        for j in range(COUNTS[s]):
            words[where] |= ids[at[where] + j] << (np.uint64(j) * BITS[s])
    return words, np.searchsorted(at, ends - lengths), ids[escaped]


def unpack_ids(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids in Simple-8b ``words``, decoded by selector for the whole block at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.where(selectors == 0, 1, COUNTS[selectors])
    at = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selectors):
        where = np.flatnonzero(selectors == s)
        if s == 0:
            out[at[where]] = escaped
            continue
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for j in range(COUNTS[s]):
            out[at[where] + j] = (words[where] >> (np.uint64(j) * BITS[s])) & mask
    return out


BLOCK_SCHEMA = ("part int, first_id long, doc_ids array<long>, lengths array<long>, "
                "offsets array<long>, words binary, escaped binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encodes every whole text and writes the ids to ``path`` in ascending order of id.

    Each document ends with id 0; null text counts as empty; rows that repeat an id are all
    written, a null id first.  A file row is a block of whole documents of about 65,536 ids:
    their ids and lengths, the word where each starts, and the packed words.  Spark's
    Parquet writer commits the files, so a task that runs again leaves no traces.
    """
    spec = read_tokenizer(tokenizer)

    def encode(part: int):
        encoder = worker_encoder(spec)
        state = {"first": 0}

        def step(batch):
            out = {f.split()[0]: [] for f in BLOCK_SCHEMA.split(", ")}
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            held, parts, size = [], [], 0
            for i, doc_id in enumerate(ids):
                body = encoder.encode(texts[i].as_py() or "") + END
                held.append(doc_id)
                parts.append(body)
                size += len(body) // 4
                if size >= BLOCK_IDS or i == len(ids) - 1:
                    lengths = np.array([len(b) // 4 for b in parts], np.int64)
                    words, offsets, escaped = pack_ids(np.frombuffer(b"".join(parts), "<u4"), lengths)
                    for name, value in (("part", part), ("first_id", state["first"]),
                                        ("doc_ids", held), ("lengths", lengths), ("offsets", offsets),
                                        ("words", words.tobytes()), ("escaped", escaped.tobytes())):
                        out[name].append(value)
                    state["first"] += size
                    held, parts, size = [], [], 0
            return out

        return step

    rows = plain_rows(docs, doc_id=id_col, text=text_col)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads token files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    blocks = spark.read.parquet(path)
    # one row per written partition
    totals = blocks.groupBy("part").agg(F.sum(F.expr(
        "aggregate(lengths, 0L, (a, b) -> a + b)")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(_part: int):
        def step(batch):
            out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack_ids(np.frombuffer(row["words"], np.uint64),
                                 np.frombuffer(row["escaped"], np.uint64)).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                out["doc_id"] += row["doc_ids"]
                out["start"] += (starts + row["base"] + row["first_id"]).tolist()
                out["n_tokens"] += row["lengths"]
                out["ids_crc32"] += [zlib.crc32(ids[a:a + n]) for a, n in zip(starts, lengths)]
            return out

        return step

    placed = blocks.join(F.broadcast(bases), "part").select(
        "base", "first_id", "doc_ids", "lengths", "words", "escaped")
    return map_batches(placed, decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files in the shared working folder and reads them back."""
    path = scratch_path(spark, "token_files")
    write_token_files(documents(spark, root), path, tokenizer_file())
    return read_token_files(spark, path)

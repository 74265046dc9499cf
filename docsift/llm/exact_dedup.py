"""Exact duplicates by sorting whole texts, so that equal ones become neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.texts import as_bytes, documents, map_batches, plain_rows
from docsift.sources.storage import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SORT_PREFIX = 24


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Marks, for every row, which document of its group of equal texts stays.

    Texts are equal when they are identical after each run of white space becomes one
    space; null counts as empty.  The smallest id of a group stays (a null id only where the
    group has no other).  Rows repeated in full share an id, and the first of them is kept.

    The rows are range-partitioned by sampled splitters over the text's first characters,
    its digest and the id, and sorted the same way by Spark's external sort.  Equal texts
    are then adjacent, and each row's whole text is compared with its neighbour's.  The id in
    the key lets a very large group span many partitions; the first and last group of
    each partition, at most two rows apiece, are merged with those of the others.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    body = F.regexp_replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), WHITE_SPACE, " ")
    rows = plain_rows(docs, doc_id=id_col, body=body)
    keyed = rows.select("doc_id", "body", F.substring("body", 1, SORT_PREFIX).alias("prefix"),
                        F.sha2(F.col("body").cast("binary"), 256).alias("digest"))
    order = [F.col("prefix"), F.col("digest"), F.col("doc_id").asc_nulls_last()]
    sorted_rows = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = cut_lineage(map_batches(
        sorted_rows.select("doc_id", "body", "digest"), _neighbour_runs,
        "doc_id long, keep_id long, group_size long, first boolean, text_sha256 string, "
        "part int, edge boolean", finish=True))
    edges = (runs.filter("edge").groupBy("text_sha256", "part")
             .agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("n"))
             .groupBy("text_sha256")
             .agg(F.min("keep_id").alias("whole_keep"), F.sum("n").alias("whole_size"),
                  F.min("part").alias("whole_part")))
    # at most two groups per partition, so the broadcast is bounded by the partition count
    joined = runs.join(F.broadcast(edges), "text_sha256", "left")
    inner = F.col("whole_size").isNull() | ~F.col("edge")
    return joined.select(
        "doc_id",
        F.when(inner, F.col("keep_id")).otherwise(F.col("whole_keep")).alias("keep_id"),
        F.when(inner, F.col("group_size")).otherwise(F.col("whole_size")).alias("group_size"),
        (F.col("first") & (inner | (F.col("part") == F.col("whole_part")))).alias("kept"),
        "text_sha256")


def _neighbour_runs(part: int):
    """Streams one sorted partition: a run ends where a text differs from the one before it."""
    state = {"body": None, "digest": None, "ids": [], "runs": 0}

    def close(out: dict, last: bool) -> None:
        ids = state["ids"]
        if not ids:
            return
        edge = last or state["runs"] == 0
        n = len(ids)
        for name, values in (("doc_id", ids), ("keep_id", [ids[0]] * n), ("group_size", [n] * n),
                             ("first", [True] + [False] * (n - 1)), ("text_sha256", [state["digest"]] * n),
                             ("part", [part] * n), ("edge", [edge] * n)):
            out[name].extend(values)
        state["runs"] += 1
        state["ids"] = []

    def step(batch):
        out = {n: [] for n in ("doc_id", "keep_id", "group_size", "first", "text_sha256", "part",
                               "edge")}
        if batch is None:
            close(out, True)
            return out
        for doc_id, body, digest in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)),
                                        batch.column(2).to_pylist()):
            if body != state["body"]:
                close(out, False)
                state["body"], state["digest"] = body, digest
            state["ids"].append(doc_id)
        return out

    return step


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays and the size of its group."""
    return mark_copies(documents(spark, root))

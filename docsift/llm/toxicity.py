"""A toxicity classifier that is trained not to react to which group a text mentions."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.decontamination import WORDS
from docsift.llm.language import fold_of
from docsift.llm.texts import as_bytes, documents, map_batches, plain_rows
from docsift.sources.storage import cut_lineage
from docsift.sources.tables import table_path

GRAM, HASH_BITS = 5, 20
FEATURES, MIN_Z = 2000, 3.0
TRAIN_ROWS = 20_000
FAIRNESS, RIDGE = 5.0, 1e-4
# Terms that name groups of people; those in one row can stand for each other in a sentence.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino arab",
    "gay straight lesbian bisexual transgender",
    "immigrants refugees foreigners natives",
    "africans americans europeans mexicans chinese indians",
    "frauen männer", "femmes hommes", "mujeres hombres",
    "musulmans chrétiens juifs", "musulmanes cristianos judíos", "muslime christen juden",
]
SWAP = {a.encode(): b.encode() for row in IDENTITY_TERMS
        for a, b in zip(row.split(), [*row.split()[1:], row.split()[0]])}
TERMS = re.compile(b" (" + b"|".join(sorted(map(re.escape, SWAP), key=len, reverse=True)) + b")(?= )")


def flat_words(text: bytes | None) -> bytes:
    return b" " + b" ".join((text or b"").translate(WORDS).split()) + b" "


def counterfactual(flat: bytes) -> bytes | None:
    """The same words with every group term exchanged for another, or None without such terms."""
    swapped, n = TERMS.subn(lambda m: b" " + SWAP[m[1]], flat)
    return swapped if n else None


def grams(flat: bytes) -> np.ndarray:
    """Hashes of all runs of five bytes of the words, in order."""
    codes = np.frombuffer(flat, np.uint8).astype(np.uint64)
    n = len(codes) - GRAM + 1
    if n < 1:
        return np.zeros(0, np.int64)
    key = codes[:n].copy()
    for i in range(1, GRAM):
        key = (key << np.uint64(8)) | codes[i:n + i]
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def choose_features(labelled: DataFrame) -> np.ndarray:
    """Hashed grams whose presence differs most between toxic and other texts.

    All rows given count.  The driver gets at most one row per hash value and label.
    """
    def make(_part: int):
        def step(batch):
            out = {"label": [], "gram": [], "n": []}
            counts = np.zeros((2, 1 << HASH_BITS), np.int64)
            for text, label in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                counts[label, np.unique(grams(flat_words(text)))] += 1
            for label in (0, 1):
                seen = np.flatnonzero(counts[label])
                out["label"] += [label] * len(seen)
                out["gram"] += seen.tolist()
                out["n"] += counts[label, seen].tolist()
            return out

        return step

    sums = (map_batches(plain_rows(labelled, text="text", label="label"), make,
                        "label int, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((2, 1 << HASH_BITS))
    counts[sums.column("label").to_numpy(), sums.column("gram").to_numpy()] = sums.column("n").to_numpy()
    rows = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    (b, a), (others, toxic) = counts + 0.5, (rows.get(0, 0) + 1, rows.get(1, 0) + 1)
    z = (np.log(a / toxic) - np.log(b / others)) / np.sqrt(1 / a + 1 / b)
    best = np.argsort(-np.abs(z), kind="stable")[:FEATURES]
    return np.sort(best[np.abs(z[best]) >= MIN_Z])


def _hits(flat: bytes, slot: np.ndarray) -> list[int]:
    found = slot[grams(flat)]
    return np.unique(found[found >= 0]).tolist()


def _slots(features: np.ndarray) -> np.ndarray:
    slot = np.full(1 << HASH_BITS, -1, np.int32)
    slot[features] = np.arange(len(features))
    return slot


class ToxicityModel:
    """Logistic regression on which of the chosen grams a text holds."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias
        self.slot = _slots(features)

    def score(self, text: bytes | None) -> float:
        z = self.bias + float(self.weights[_hits(flat_words(text), self.slot)].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(rows: list[tuple[int, list[int], list[int] | None]], width: int, steps: int = 400,
        fairness: float = FAIRNESS) -> tuple[np.ndarray, float]:
    """Weights and bias from (label, features, features with group terms exchanged).

    The loss is the mean logistic loss plus ``fairness`` times the mean squared change of the
    log-odds between each text that names a group and its counterfactual.
    """
    labels = np.array([r[0] for r in rows], float)
    n = max(1, len(rows))
    row = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    col = np.array([f for r in rows for f in r[1]], np.int64)
    pairs = [(set(r[1]), set(r[2])) for r in rows if r[2] is not None]
    changed = [(i, f, s) for i, (a, b) in enumerate(pairs) for s, fs in ((1, a - b), (-1, b - a)) for f in fs]
    pair, pcol, sign = (np.array([c[k] for c in changed], np.int64) for k in range(3))
    share = min(max(labels.mean() if len(rows) else 0.5, 1e-3), 1 - 1e-3)
    w, bias = np.zeros(width), float(np.log(share / (1 - share)))
    speed, bias_speed = np.full(width, 1e-8), 1e-8
    for _ in range(steps):
        z = bias + np.bincount(row, w[col], len(rows))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / n
        grad = np.bincount(col, error[row], width) + RIDGE * w
        if len(pair):
            shift = np.bincount(pair, sign * w[pcol], len(pairs))
            grad += fairness * 2 / len(pairs) * np.bincount(pcol, sign * shift[pair], width)
        speed += grad ** 2
        bias_speed += error.sum() ** 2
        w -= 0.3 * grad / np.sqrt(speed)
        bias -= 0.3 * error.sum() / np.sqrt(bias_speed)
    return w, bias


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most ``max_rows`` labels are used, those with the lowest hash of the id; other labels than
    0 and 1 are ignored.  That bound lets the labels go to the documents, whose texts are not
    shuffled.  Only counts of features and their numbers per row reach the driver.  With no
    labelled rows every text scores 0.5.
    """
    chosen = (plain_rows(labels, doc_id="doc_id", label="label").filter("label IN (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = plain_rows(docs, doc_id="doc_id", text="text")
    sample = cut_lineage(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"))
    features = choose_features(sample)
    slot = _slots(features)

    def make(_part: int):
        def step(batch):
            flat = [flat_words(t) for t in as_bytes(batch.column(0))]
            other = [counterfactual(f) for f in flat]
            return {"label": batch.column(1), "found": [_hits(f, slot) for f in flat],
                    "swapped": [None if f is None else _hits(f, slot) for f in other]}

        return step

    rows = map_batches(sample, make, "label int, found array<int>, swapped array<int>").collect()
    weights, bias = fit([tuple(r) for r in rows], len(features))
    return ToxicityModel(features, weights, bias)


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher for likelier toxic) of every whole text.

    Null and empty texts get the score of a text without evidence.  Rows that repeat are scored as
    often; an empty table gives an empty result.
    """
    parts = (model.features, model.weights, model.bias)

    def make(_part: int):
        trained = ToxicityModel(*parts)
        return lambda batch: {"doc_id": batch.column(0),
                              "score": [trained.score(t) for t in as_bytes(batch.column(1))]}

    return map_batches(plain_rows(docs, doc_id=id_col, text=text_col), make,
                       "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two of three folds of the labelled ones."""
    docs = documents(spark, root)
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", F.col("toxic").alias("label"))
    model = train(docs, labels.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))

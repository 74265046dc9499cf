"""Language identification by prediction by partial matching (PPM) over bytes.

Bytes are predicted from the two before them and, in scripts whose characters take several bytes,
from up to five, which reaches over the whole character before.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.texts import as_bytes, documents, map_batches, plain_rows
from docsift.sources.storage import stored

DEPTH = 2
# After a byte from 128, contexts grow to so many bytes of the same word.
LONGEST = 5
# Such a context is part of the tree if it comes before at least this share of its language's bytes, which
# bounds the tree at any size of the corpus.
LEAST_SHARE = 1e-5
UNKNOWN = "und"
# Bytes as symbols: a-z with A-Z, bytes from 128 as they are, everything else a gap between words.
SYMBOLS = np.zeros(256, np.uint8)
SYMBOLS[0x61:0x7B] = SYMBOLS[0x41:0x5B] = np.arange(1, 27)
SYMBOLS[0x80:] = np.arange(27, 155)
N = 155
# Marks a longer context among the numbers of all.
LONG = 1 << 48
BLOCK = 1 << 18


def _symbols(texts: list[bytes]) -> np.ndarray:
    """The symbols of all texts after two gaps.  Runs of gaps count once; a gap ends every text."""
    symbols = SYMBOLS[np.frombuffer(b"  " + b"  ".join(texts) + b" ", np.uint8)]
    keep = np.ones(len(symbols), bool)
    keep[2:] = (symbols[2:] != 0) | (symbols[1:-1] != 0)
    return symbols[keep]


def _contexts(symbols: np.ndarray) -> np.ndarray:
    """Every symbol from the third, after the two before it, as one number."""
    s = symbols.astype(np.int32)
    return (s[:-2] * N + s[1:-1]) * N + s[2:]


def _longer_contexts(symbols: np.ndarray, start: int = 3) -> np.ndarray:
    """Every symbol from ``start`` that follows a byte from 128, after up to five of its word.

    Eight bits hold a symbol, the lowest ones that which follows; a gap ends the context.
    """
    at = np.flatnonzero(symbols[start - 1:-1] >= 27) + start
    out, before = symbols[at].astype(np.int64), np.ones(len(at), np.int64)
    for back in range(1, LONGEST + 1):
        before = np.where(before > 0, symbols[np.maximum(at - back, 0)], 0).astype(np.int64)
        out |= before << (8 * back)
    return out


def count_contexts(labelled: DataFrame) -> DataFrame:
    """How often each symbol follows each context in every language: lang, context, n."""
    def make(_part: int):
        def step(batch):
            out = {"lang": [], "context": [], "n": []}
            langs = np.array(batch.column(0).to_pylist())
            texts = as_bytes(batch.column(1))
            for lang in np.unique(langs):
                symbols = _symbols([texts[i] for i in np.flatnonzero(langs == lang)])
                counts = np.bincount(_contexts(symbols))
                seen = np.flatnonzero(counts)
                longer, times = np.unique(_longer_contexts(symbols), return_counts=True)
                out["lang"] += [str(lang)] * (len(seen) + len(longer))
                out["context"] += seen.tolist() + (longer | LONG).tolist()
                out["n"] += counts[seen].tolist() + times.tolist()
            return out

        return step

    return (map_batches(plain_rows(labelled, lang="lang", text="text"), make,
                        "lang string, context long, n long")
            .groupBy("lang", "context").agg(F.sum("n").alias("n")))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits to code each symbol after each context, by PPM with escape method C.

    ``counts`` has one axis per context byte, oldest first, and one for the symbol.  A symbol
    unseen after a context costs the escape from it and then what it costs after the
    context without its oldest byte; a context never seen costs no escape.  Below the empty
    context all symbols are equally likely.
    """
    p = np.full(N, 1 / N)
    for order in range(counts.ndim):
        seen = counts.sum(axis=tuple(range(counts.ndim - 1 - order))) if order < counts.ndim - 1 else counts
        total = seen.sum(axis=-1, keepdims=True)
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        whole = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / whole, 1.0)
        p = np.where(seen > 0, seen / whole, escape * p)
    return -np.log2(p)


def longer_counts(counts: DataFrame) -> DataFrame:
    """The contexts of three to five symbols that are frequent enough: lang, depth, context, n."""
    total = counts.where(F.col("context") < LONG).groupBy("lang").agg(F.sum("n").alias("total"))
    depths = F.array(*[F.struct(F.lit(d).alias("depth"), F.col("context").bitwiseAND((1 << 8 * (d + 1)) - 1).alias("context"))
                       for d in range(DEPTH + 1, LONGEST + 1)])
    seen = (counts.where(F.col("context") >= LONG).select("lang", "n", F.inline(depths))
            .groupBy("lang", "depth", "context").agg(F.sum("n").alias("n"))
            .withColumn("before", F.shiftright("context", 8)))
    often = (seen.groupBy("lang", "depth", "before").agg(F.sum("n").alias("times")).join(total, "lang")
             .where(F.col("times") >= F.col("total") * LEAST_SHARE).select("lang", "depth", "before"))
    return seen.join(often, ["lang", "depth", "before"]).select("lang", "depth", "context", "n")


class LongerContexts:
    """The code lengths of symbols seen after each context of one depth, and of the escape from it."""

    def __init__(self, depth: int, windows: np.ndarray, n: np.ndarray):
        order = np.argsort(windows)
        self.mask, self.windows, n = (1 << 8 * (depth + 1)) - 1, windows[order], n[order]
        self.contexts, first, kinds = np.unique(self.windows >> 8, return_index=True, return_counts=True)
        whole = np.add.reduceat(n, first) + kinds
        self.escapes = -np.log2(kinds / whole)
        self.bits = -np.log2(n / np.repeat(whole, kinds))

    def code_lengths(self, windows: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Bits of each window's last symbol, where ``shorter`` is what it costs after a shorter context."""
        windows = windows & self.mask
        at = np.minimum(np.searchsorted(self.windows, windows), len(self.windows) - 1)
        before = np.minimum(np.searchsorted(self.contexts, windows >> 8), len(self.contexts) - 1)
        escape = np.where(self.contexts[before] == windows >> 8, self.escapes[before], 0)
        return np.where(self.windows[at] == windows, self.bits[at], shorter + escape)


class LanguageModel:
    """One frozen context tree per language.

    ``bits`` is a table of code lengths by context of two symbols and what follows; ``longer`` has
    the deeper levels of each language's tree, where it has any.
    """

    def __init__(self, languages: list[str], bits: np.ndarray, longer: list[list[LongerContexts]]):
        self.languages, self.bits, self.longer = languages, bits, longer

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits to code the whole text in each language."""
        total, symbols = np.zeros(len(self.languages)), _symbols([text])
        for start in range(2, len(symbols), BLOCK):
            first = max(0, start - LONGEST)
            part = symbols[first:start + BLOCK]
            total += self.bits[_contexts(part[start - first - 2:])].sum(axis=0, dtype=np.float64)
            windows, n = np.unique(_longer_contexts(part, start - first), return_counts=True)
            if not len(windows):
                continue
            short = self.bits[((windows >> 16 & 255) * N + (windows >> 8 & 255)) * N + (windows & 255)]
            for i, levels in enumerate(self.longer):
                bits = short[:, i].astype(np.float64)
                for level in levels:
                    bits = level.code_lengths(windows, bits)
                total[i] += n @ (bits - short[:, i])
        return total

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language that codes ``text`` in the fewest bits, and its share of the probability."""
        if not text or not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        total = self.code_lengths(text)
        best = int(np.argmin(total))
        return self.languages[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())


def _has_letter(text: bytes) -> bool:
    codes = SYMBOLS[np.frombuffer(text, np.uint8)]
    return bool(((codes > 0) & (codes < 27)).any()) or any(map(str.isalpha, text.decode()))


def train(labelled: DataFrame) -> LanguageModel:
    """Learns from every row of ``labelled`` (text, lang) whose text and lang are not null.

    The counts are summed by Spark.  The driver gets one row per language and context of its tree:
    at most 155 to the power of three short ones, and longer ones as ``LEAST_SHARE`` bounds them.
    """
    counts = stored(count_contexts(labelled.filter("text IS NOT NULL AND lang IS NOT NULL")), "context_counts")
    rows, deep = counts.where(F.col("context") < LONG).toPandas(), longer_counts(counts).toPandas()
    languages = sorted(set(rows["lang"]))
    bits = np.zeros((N ** (DEPTH + 1), len(languages)), np.float32)
    for i, lang in enumerate(languages):
        mine = rows[rows["lang"] == lang]
        seen = np.zeros(N ** (DEPTH + 1))
        seen[mine["context"].to_numpy()] = mine["n"].to_numpy()
        bits[:, i] = code_lengths(seen.reshape((N,) * (DEPTH + 1))).ravel()
    levels = {key: LongerContexts(int(key[1]), own["context"].to_numpy(), own["n"].to_numpy())
              for key, own in deep.groupby(["lang", "depth"])}
    return LanguageModel(languages, bits, [[levels[lang, d] for d in range(DEPTH + 1, LONGEST + 1) if (lang, d) in levels]
                                           for lang in languages])


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and has_letter of every whole text.

    ``und`` with score 0 stands for null, empty and letterless texts, and for all where
    nothing was learnt; has_letter tells these apart.  Ties go to the first language by name.
    Rows that repeat are judged as often; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.bits, model.longer))

    def make(_part: int):
        trees = LanguageModel(*shared.value)

        def step(batch):
            texts = as_bytes(batch.column(1))
            found = [trees.predict(t) for t in texts]
            return {"doc_id": batch.column(0), "lang_pred": [x[0] for x in found],
                    "score": [x[1] for x in found],
                    "has_letter": [x[1] > 0 or bool(t) and _has_letter(t) for x, t in zip(found, texts)]}

        return step

    return map_batches(plain_rows(docs, doc_id=id_col, text=text_col), make,
                       "doc_id long, lang_pred string, score double, has_letter boolean")


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from four of five folds of the labelled ones."""
    docs = documents(spark, root)
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    model = train(docs.filter(~held_out).select("text", "lang"))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                 "score")

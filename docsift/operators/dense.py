"""Dense retrieval: distributed batch embedding and exact or approximate nearest neighbours.

Embedding runs the user's encoder inside an iterator pandas UDF: the model is
built once per Python worker by a picklable factory and fed Arrow batches.

Nearest-neighbour search never materialises all question-chunk pairs as rows.
Questions and chunks are cut into blocks of bounded size within each scope (a
scope holding a large share of the chunks becomes many blocks); each pair of
blocks meets in one task, where numpy computes the distances as
matrix products and keeps only the block's best ``n`` per question.  A final
ranking window per question merges the blocks.  The approximate search first
assigns chunks to cells of two-level MLlib k-means and lets each question visit only its
``nprobe`` nearest cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.functions.text import py_tokenize, strip_ws
from docsift.operators.blocks import kth_smallest_bound, search_all_blocks, with_blocks
from docsift.operators.lexical import RANK_PLACES, top_k_by
from docsift.operators.validation import vector_problem
from docsift.sources.storage import cut_lineage
from docsift.sources.tables import distinct_chunks

EMBEDDING_DIM = 384
EMBEDDING_TYPE = T.ArrayType(T.FloatType())
# Vectors in one block of an exact search, in a block of one large group, in small groups searched
# together, and distances that a task holds at a time.
VECTOR_BLOCK = 1 << 14
GROUP_BLOCK = 1 << 12
GROUPED_VECTORS = 1 << 11
TILE_VALUES = 1 << 22
# Questions that are compared together with the chunks of all cells that any of them visits.
VISITORS = 256
PAIRS = "query_id long, chunk_id long, distance double"
# Tokens whose place the stand-in encoder remembers, and texts given to an encoder at a time.
KEPT_TOKENS = 50_000
ENCODER_BATCH = 1024
_MODELS: dict = {}


class HashingEncoder:
    """Stand-in text encoder: signed feature hashing of tokens, L2-normalised.

    Each lower-cased, white-space-separated token adds +1 or -1 to one of ``dim``
    positions chosen by its MD5 digest; the vector is scaled to unit length and
    empty text gives the zero vector.  It is deterministic and needs no model
    files, so pipelines run end to end; its search quality is not that of a
    trained sentence encoder.
    """

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim
        self._cache: dict[str, tuple[int, float]] = {}

    def _slot(self, token: str) -> tuple[int, float]:
        hit = self._cache.get(token)
        if hit is None:
            h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
            hit = (h % self.dim, 1.0 if (h >> 31) & 1 == 0 else -1.0)
            if len(self._cache) < KEPT_TOKENS:
                self._cache[token] = hit
        return hit

    def encode(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, text in enumerate(texts):
            for tok in py_tokenize(text or ""):
                j, s = self._slot(tok)
                out[i, j] += s
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out.astype(np.float32)


def hashing_encoder(dim: int = EMBEDDING_DIM) -> Callable[[], HashingEncoder]:
    """Factory of the stand-in encoder, for :func:`embed`."""
    def make() -> HashingEncoder:
        return HashingEncoder(dim)
    make.cache_key = ("hashing", dim)
    return make


def _model(factory):
    key = getattr(factory, "cache_key", id(factory))
    model = _MODELS.get(key)
    if model is None:
        model = factory()
        _MODELS[key] = model
    return model


def _encode(text: Column, encoder_factory: Callable[[], object] | None) -> Column:
    factory = encoder_factory or hashing_encoder()

    @F.pandas_udf(EMBEDDING_TYPE)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(factory)
        for batch in batches:
            for at in range(0, len(batch), ENCODER_BATCH):
                texts = batch.iloc[at:at + ENCODER_BATCH]
                given = texts.notna()
                vecs = iter(np.asarray(model.encode(texts[given].tolist()), dtype=np.float32) if given.any() else ())
                yield pd.Series([next(vecs) if g else None for g in given], dtype=object)

    return encode(text)


def embed(df: DataFrame, text: str, out: str = "embedding",
          encoder_factory: Callable[[], object] | None = None) -> DataFrame:
    """Add ``out``: the encoder's vector for ``text``; null text is embedded as ``""``.

    ``encoder_factory()`` must return an object with ``encode(list_of_str)`` giving
    one vector per text.  It is called once per Python worker and given ``ENCODER_BATCH`` texts at
    a time, so that a task holds few vectors.
    """
    return df.withColumn(out, _encode(F.coalesce(text, F.lit("")), encoder_factory))


def broken_vector() -> Column:
    """Whether a chunk needs a new vector: its own is missing or broken.

    Any problem that :func:`docsift.operators.validation.vector_problem` names counts, except
    a zero vector of a chunk without text.
    """
    problem = vector_problem(F.col("embedding"))
    blank = strip_ws(F.coalesce("chunk_text", F.lit(""))) == ""
    return F.coalesce(problem, F.lit("")) != F.when(blank & (problem == "zero"), "zero").otherwise("")


def repair_vectors(chunks: DataFrame, encoder_factory: Callable[[], object] | None = None) -> DataFrame:
    """Embed again the chunks with a :func:`broken_vector`; all others keep theirs.

    Only texts of broken vectors reach the encoder, which should be the one that made the rest.
    """
    text = F.coalesce("chunk_text", F.lit(""))
    fresh = _encode(F.when(broken_vector(), text), encoder_factory)
    return chunks.withColumn("embedding", F.coalesce(fresh, F.col("embedding")))


def _nearest(qids: np.ndarray, Q: np.ndarray, cids: np.ndarray, C: np.ndarray, n: int,
             visits: np.ndarray | None = None) -> list[tuple]:
    """(query_id, chunk_id, distance) arrays of each question's ``n`` nearest vectors of ``C``.

    ``visits`` tells for every question and vector whether they are compared; by default all are.
    """
    m = min(n, len(C))
    norms = np.einsum("ij,ij->i", C, C)
    # Matrix-product distances (without the question's own length) only preselect, with room for their
    # rounding; reported distances are the direct sums of squared differences, ranked after rounding.
    largest = np.sqrt(np.fmax.reduce(norms))
    room = 1e-6 + 2.0 * (C.shape[1] + 2) * np.finfo(C.dtype).eps * largest * (
        largest + np.sqrt(np.einsum("ij,ij->i", Q, Q)))
    rows = max(1, TILE_VALUES // len(C))
    found = []
    for at in range(0, len(Q), rows):
        approx = Q[at:at + rows] @ C.T
        approx *= -2.0
        approx += norms
        if visits is not None:
            approx[~visits[at:at + rows]] = np.inf
        bound = kth_smallest_bound(approx, m)
        for i, near in enumerate(approx, at):
            close = near <= bound[i - at] + room[i]
            cand = np.nonzero(close if visits is None else close & visits[i])[0]
            near = near[cand]
            if len(cand) > m:
                cand = cand[near <= np.partition(near, m - 1)[m - 1] + room[i]]
            exact = ((C[cand].astype(np.float64) - Q[i]) ** 2).sum(1)
            order = np.lexsort((cids[cand], np.round(exact, RANK_PLACES)))[:m]
            found.append((np.full(len(order), qids[i]), cids[cand][order], exact[order]))
    return found


def _block_topn(keys: list[str], n: int):
    """Searches a block of questions in a block of chunks, each question among those equal in ``keys``."""
    def run(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(qdf) and len(cdf):
            Q, C = np.stack(qdf["qv"].to_numpy()), np.stack(cdf["cv"].to_numpy())
            qids, cids = qdf["query_id"].to_numpy(), cdf["chunk_id"].to_numpy()
            if keys:
                held = cdf.groupby(keys).indices
                for key, at in qdf.groupby(keys).indices.items():
                    if key in held:
                        found += _nearest(qids[at], Q[at], cids[held[key]], C[held[key]], n)
            else:
                found = _nearest(qids, Q, cids, C, n)
        return _pairs(found)

    return run


def _visited_topn(n: int):
    """Searches a block of questions in a block of chunks, each question in the cells it visits.

    Questions have ``visits``, a bit for every cell, and both have their own ``cell``.
    """
    def run(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(qdf) and len(cdf):
            qdf = qdf.sort_values("cell")  # neighbours visit about the same cells
            Q, C = np.stack(qdf["qv"].to_numpy()), np.stack(cdf["cv"].to_numpy())
            qids, cids = qdf["query_id"].to_numpy(), cdf["chunk_id"].to_numpy()
            cells, place = np.unique(cdf["cell"].to_numpy(), return_inverse=True)
            bits = np.frombuffer(b"".join(qdf["visits"]), np.uint8).reshape(len(qdf), -1)
            visits = (bits[:, cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
            for at in range(0, len(Q), VISITORS):
                some = visits[at:at + VISITORS]
                asking = np.flatnonzero(some.any(axis=1))
                held = np.flatnonzero(some.any(axis=0)[place])
                if len(held):
                    found += _nearest(qids[at + asking], Q[at + asking], cids[held], C[held], n,
                                      some[asking][:, place[held]])
        return _pairs(found)

    return run


def _pairs(found: list[tuple]) -> pd.DataFrame:
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0)] * 3
    return pd.DataFrame({"query_id": columns[0].astype(np.int64), "chunk_id": columns[1].astype(np.int64),
                         "distance": columns[2].astype(np.float64)})


def _blocked_search(q: DataFrame, c: DataFrame, keys: list[str], n: int,
                    chunk_block: int, query_block: int) -> DataFrame:
    if keys:
        # small groups are searched together, as each call of a task's function takes its time
        groups = max(1, c.count() // GROUPED_VECTORS)
        # a task holds whole blocks of several groups in memory, so those of large groups are smaller
        chunk_block, query_block = min(chunk_block, GROUP_BLOCK), min(query_block, GROUP_BLOCK)
        qb, cb = (df.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
                  for df in with_blocks(q, c, keys, chunk_block, query_block))
        gkeys = ["_group", "_qblock", "_cblock"]
        partial = (qb.select(*gkeys, *keys, "query_id", "qv").groupBy(*gkeys)
                   .cogroup(cb.select(*gkeys, *keys, "chunk_id", "cv").groupBy(*gkeys))
                   .applyInPandas(_block_topn(keys, n), PAIRS))
    else:
        partial = search_all_blocks(q.select("query_id", "qv"), c.select("chunk_id", "cv"), chunk_block,
                                    query_block, _block_topn([], n), PAIRS)
    return _best(partial, n)


def _best(pairs: DataFrame, n: int) -> DataFrame:
    order = [F.round("distance", RANK_PLACES).asc(), F.col("chunk_id").asc()]
    return top_k_by(pairs, n, order).select("query_id", "rank", "chunk_id", "distance")


def _prepare(questions: DataFrame, chunks: DataFrame, scope: Sequence[str],
             query_vec: str, chunk_vec: str) -> tuple[DataFrame, DataFrame]:
    scope = list(scope)
    q = questions.select("query_id", *scope, F.col(query_vec).alias("qv")).where(F.col("qv").isNotNull())
    c = (distinct_chunks(chunks, scope)
         .select("chunk_id", *scope, F.col(chunk_vec).alias("cv")).where(F.col("cv").isNotNull()))
    return q, c


def exact_knn(questions: DataFrame, chunks: DataFrame, n: int = 10,
              scope: Sequence[str] = ("cik", "year"), query_vec: str = "embedding",
              chunk_vec: str = "embedding", chunk_block: int = VECTOR_BLOCK,
              query_block: int = VECTOR_BLOCK) -> DataFrame:
    """Each question's ``n`` nearest chunks of its scope by squared Euclidean distance.

    ``questions`` needs ``query_id``, the scope columns and a vector; ``chunks``
    needs ``chunk_id``, the scope columns and a vector (repeated chunk rows count
    once; null vectors are skipped).  Distances are summed in double precision;
    ranking is by distance rounded to 9 places, then chunk id.
    """
    q, c = _prepare(questions, chunks, scope, query_vec, chunk_vec)
    return _blocked_search(q, c, list(scope), n, chunk_block, query_block)


def _nearest_cells(coarse: np.ndarray, fine: np.ndarray, nprobe: int):
    """The ``nprobe`` cells nearest to a vector; cell ``i * len(fine) + j`` has its centre at
    ``coarse[i] + fine[j]``."""
    norms = (coarse ** 2).sum(1)[:, None] + (fine ** 2).sum(1)[None, :] + 2.0 * coarse @ fine.T
    rows = max(1, 4_000_000 // norms.size)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def cells(vecs: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(vecs), rows):
            V = np.stack(vecs.iloc[at:at + rows].to_numpy()).astype(np.float64)
            d = (norms - 2.0 * (V @ coarse.T)[:, :, None] - 2.0 * (V @ fine.T)[:, None, :]).reshape(len(V), -1)
            near = d.argmin(axis=1)[:, None] if nprobe == 1 else np.argsort(d, axis=1, kind="stable")[:, :nprobe]
            out.extend(near.astype(np.int32))
        return pd.Series(out, dtype=object)

    return cells


def _as_bits(cells: int):
    """A bit for each of ``cells`` cells, set for those in an array."""
    @F.pandas_udf(T.BinaryType())
    def bits(visited: pd.Series) -> pd.Series:
        out = []
        for some in visited:
            held = np.zeros(cells, np.uint8)
            held[some] = 1
            out.append(np.packbits(held).tobytes())
        return pd.Series(out, dtype=object)

    return bits


def centres_per_level(total: int) -> int:
    """Centres on each of the two levels of the inverted file: the fourth root of the corpus size.

    Their pairs make about the square root of the corpus size in cells, so cells grow no
    faster than their number, while the centres stay a small broadcast (1,000 for 10^12 chunks).
    """
    return max(1, min(total, max(6, round(total ** 0.25))))


def _train_levels(vectors: DataFrame, k: int, max_iter: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres of ``vectors`` (column ``cv``), and centres of what remains after the nearest of them."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    def centres(df: DataFrame, column: str) -> np.ndarray:
        features = df.select(array_to_vector(F.col(column)).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="random").fit(features)
        return np.stack([np.asarray(v, dtype=np.float64) for v in model.clusterCenters()])

    coarse = centres(vectors, "cv")

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def remainder(vecs: pd.Series) -> pd.Series:
        V = np.stack(vecs.to_numpy()).astype(np.float64)
        nearest = ((coarse ** 2).sum(1) - 2.0 * V @ coarse.T).argmin(axis=1)
        return pd.Series(list(V - coarse[nearest]))

    return coarse, centres(vectors.select(remainder("cv").alias("rest")), "rest")


def calibrate_nprobe(positions: dict[int, list[int]], cells: int, recall: float) -> int:
    """Smallest number of probed cells whose mean recall over the sample reaches ``recall``.

    ``positions`` maps each sampled question to the 1-based rank, among its cells
    ordered by centroid distance, of the cell holding each of its exact neighbours.
    """
    if not positions:
        return 1
    ranks = np.concatenate([np.asarray(r) for r in positions.values()])
    share = np.concatenate([np.full(len(r), 1 / len(r) / len(positions)) for r in positions.values()])
    order = np.argsort(ranks, kind="stable")
    reached = np.flatnonzero(np.cumsum(share[order]) >= recall - 1e-9)
    return int(ranks[order[reached[0]]]) if len(reached) else cells


def approx_knn(questions: DataFrame, chunks: DataFrame, n: int = 10,
               nprobe: int | None = None, recall: float = 0.95, calibration_rows: int = 256,
               query_vec: str = "embedding", chunk_vec: str = "embedding",
               train_rows: int = 50_000, max_iter: int = 10, seed: int = 7,
               chunk_block: int = VECTOR_BLOCK, query_block: int = VECTOR_BLOCK) -> DataFrame:
    """Approximate corpus-wide nearest neighbours through an inverted-file index.

    MLlib k-means on two levels splits the chunks into cells, one per pair of a centre and a
    centre of the remainders (:func:`centres_per_level`).  It learns from a sample of
    ``train_rows`` vectors, or 50 per centre if that is more.  Each chunk is stored in its
    nearest cell and each question visits its ``nprobe`` nearest cells, where distances are
    exact, so returned distances are the true distances of the pairs.

    Left as ``None``, ``nprobe`` is calibrated: a sample of at most
    ``calibration_rows`` questions is searched exactly over the whole corpus, and
    the smallest ``nprobe`` whose mean recall at ``n`` on that sample reaches
    ``recall`` is used for every question.  The sample search reads the chunk
    vectors once; only ``calibration_rows * n`` cell ranks reach the driver.
    """
    q, c = _prepare(questions, chunks, (), query_vec, chunk_vec)
    # Counting, training, calibration and search all read the deduplicated vectors:
    # they are written once to the shared folder instead of being shuffled four times.
    c = cut_lineage(c)
    total = c.count()
    if total == 0:
        return exact_knn(questions, chunks, n, (), query_vec, chunk_vec)
    k = centres_per_level(total)
    frac = min(1.0, max(train_rows, 50 * k) / total)
    levels = _train_levels(c.sample(False, frac, seed) if frac < 1.0 else c, k, max_iter, seed)
    own = _nearest_cells(*levels, 1)
    if nprobe is None:
        nprobe = _calibrated_nprobe(q, c, levels, own, n, recall, calibration_rows,
                                    seed, chunk_block, query_block)
    # A question travels once, with a bit for every cell, however many cells it visits.
    probe = _nearest_cells(*levels, nprobe)
    bits = _as_bits(len(levels[0]) * len(levels[1]))
    cq = q.select("query_id", "qv", probe(F.col("qv")).alias("_cells")).select(
        "query_id", "qv", F.col("_cells")[0].alias("cell"), bits("_cells").alias("visits"))
    cc = c.select("chunk_id", "cv", own(F.col("cv"))[0].alias("cell"))
    return _best(search_all_blocks(cq, cc, chunk_block, query_block, _visited_topn(n), PAIRS, "cell"), n)


def _calibrated_nprobe(q: DataFrame, c: DataFrame, levels: tuple[np.ndarray, np.ndarray], own,
                       n: int, recall: float, rows: int, seed: int, chunk_block: int,
                       query_block: int) -> int:
    """``nprobe`` reaching ``recall`` on an exactly searched sample of questions."""
    nq = q.count()
    sample = q.sample(False, min(1.0, rows / nq), seed) if nq > rows else q
    exact = _blocked_search(sample, c, [], n, chunk_block, query_block)
    # The sample's neighbours (at most rows * n pairs) are searched once and then
    # looked up: their cells from their own vectors, the questions' cell orders.
    pairs = [(r.query_id, r.chunk_id) for r in exact.select("query_id", "chunk_id").collect()]
    if not pairs:
        return 1
    found = q.sparkSession.createDataFrame(pairs, "query_id long, chunk_id long")
    cells = (c.select("chunk_id", "cv").join(F.broadcast(found.select("chunk_id").distinct()),
                                             "chunk_id", "inner")
             .select("chunk_id", own(F.col("cv"))[0].alias("_cell")))
    cell_count = len(levels[0]) * len(levels[1])
    order = _nearest_cells(*levels, cell_count)
    ranked = (q.join(F.broadcast(found.select("query_id").distinct()), "query_id", "inner")
              .select("query_id", order(F.col("qv")).alias("_order")))
    pos = (found.join(cells, "chunk_id", "inner").join(ranked, "query_id", "inner")
           .select("query_id", F.array_position("_order", F.col("_cell")).alias("p")))
    positions: dict[int, list[int]] = {}
    for r in pos.collect():
        positions.setdefault(r.query_id, []).append(int(r.p))
    return calibrate_nprobe(positions, cell_count, recall)


def question_vectors(questions: DataFrame, vectors: DataFrame, scope: Sequence[str] = ("cik", "year")) -> DataFrame:
    """Questions with their stored vector (repeated vector rows are copies)."""
    v = vectors.dropDuplicates(["query_id"]).select("query_id", "embedding")
    return questions.select("query_id", *scope).join(v, "query_id", "inner")

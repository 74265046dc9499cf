"""Embedding whitening: leading principal components at unit variance, found without a covariance matrix."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.texts import map_batches, plain_rows
from docsift.sources.storage import stored

COMPONENTS = 16
GUARDS = 4        # further pairs watched, so that none of the leading ones is missed
INNER_STEPS = 6   # passes over the vectors for each set of corrections
PRECISION = 1e-13  # residual of an eigenvector, relative to the largest eigenvalue


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` found: eigenvectors are the columns of ``vectors``."""

    count: int
    sums: list            # per dimension; exact where the vectors hold whole numbers
    centre: np.ndarray    # whole numbers near the mean ...
    rest: np.ndarray      # ... and what the mean has beyond them
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates: centred first, so that large means cost no digits."""
        return ((rows - self.centre) - self.rest) @ (self.vectors / np.sqrt(self.values))


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``rows`` whose vector is neither null nor empty and holds no null, infinite or NaN entry."""
    entries = F.col(f"`{column}`")
    finite = F.forall(entries, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.filter(finite & (F.size(entries) > 0))


def _prepared(vectors: DataFrame, **columns: str) -> tuple[DataFrame, str]:
    """The usable rows with x as an array of whole numbers if it has them, otherwise of doubles."""
    rows = usable_vectors(plain_rows(vectors, **columns), "x")
    whole = rows.schema["x"].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    kind = "long" if whole else "double"
    return rows.withColumn("x", F.col("x").cast(f"array<{kind}>")), kind


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(fitted: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int,
            kind: str = "double") -> np.ndarray:
    """``part`` of every batch of vectors, a matrix with ``width`` columns, summed over all of them.

    Each task adds up its own batches and hands on one small matrix.
    """
    names = [f"c{k}" for k in range(width)]

    def make(_part: int):
        total = None

        def step(batch):
            nonlocal total
            if batch is not None:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
                return None
            if total is None:
                return None
            return {"line": np.arange(len(total)), **dict(zip(names, total.T))}

        return step

    sums = map_batches(fitted, make, ", ".join(["line int", *[f"{n} {kind}" for n in names]]), finish=True)
    rows = sums.groupBy("line").agg(*[F.sum(n).alias(n) for n in names]).orderBy("line").collect()
    return np.array([r[1:] for r in rows])


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                       max_rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix (Jacobi-Davidson).

    ``product`` multiplies the matrix by the columns it is given; nothing else is known of it.
    A subspace yields approximate pairs (Rayleigh-Ritz); each is improved by a correction from a
    few MINRES steps on the matrix projected away from what is already known, and the
    corrections widen the subspace.  Pairs are locked once their residuals reach double precision.
    """
    wanted = min(wanted, size)
    at_once = min(wanted + GUARDS, size)
    locked, locked_values = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, at_once)))[0]
    image = product(basis)
    for _ in range(max_rounds):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        error = image - basis * values
        error -= locked @ (locked.T @ error)
        norms = np.linalg.norm(error, axis=0)
        scale = max(np.abs(values).max(initial=0), np.abs(locked_values).max(initial=0))
        if scale == 0:
            break
        whole = basis.shape[1] + locked.shape[1] == size
        settled = norms <= PRECISION * scale
        ready = len(values) if settled.all() else int(np.argmin(settled))
        # a pair is locked only if none that is still moving could turn out larger
        moving = values[ready:ready + GUARDS] + norms[ready:ready + GUARDS]
        while ready and not whole and len(moving) and moving.max() > values[ready - 1]:
            ready -= 1
        locked = np.column_stack([locked, basis[:, :ready]])
        locked_values = np.append(locked_values, values[:ready])
        basis, image, values, error = basis[:, ready:], image[:, ready:], values[ready:], error[:, ready:]
        missing = wanted - len(locked_values)
        if missing <= 0 or not len(values):
            break
        some = min(missing + GUARDS, len(values))
        fresh = _corrections(product, np.column_stack([locked, basis[:, :some]]), values[:some], error[:, :some])
        if basis.shape[1] + some > 6 * at_once:  # start anew from the best
            basis, image = basis[:, :2 * at_once], image[:, :2 * at_once]
        known = np.column_stack([locked, basis])
        fresh = _beside(known, fresh)
        if not fresh.shape[1]:  # nothing new to learn from corrections: widen at random
            fresh = _beside(known, np.random.default_rng(len(known.T)).standard_normal((size, some)))
        if fresh.shape[1]:
            basis, image = np.column_stack([basis, fresh]), np.column_stack([image, product(fresh)])
    else:
        raise RuntimeError("eigenvectors did not settle")
    order = np.argsort(-locked_values, kind="stable")[:wanted]
    return locked_values[order], locked[:, order]


def _beside(known: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Unit columns that span what ``fresh`` adds to the orthonormal ``known``."""
    fresh = fresh / np.maximum(np.linalg.norm(fresh, axis=0), 1e-300)
    for _ in range(2):
        fresh = fresh - known @ (known.T @ fresh)
        left, sizes, _ = np.linalg.svd(fresh, full_matrices=False)
        fresh = left[:, (sizes > 1e-10)][:, :known.shape[0] - known.shape[1]]
    return fresh


def _corrections(product, known: np.ndarray, shifts: np.ndarray, error: np.ndarray) -> np.ndarray:
    """MINRES for all corrections side by side: (A - shift) t = -error, beside ``known``.

    Every step multiplies all columns at once, so it costs one pass however many there are.
    """
    def aside(x):
        return x - known @ (known.T @ x)

    def over(x, by):
        return np.divide(x, by, out=np.zeros_like(x), where=by > 0)

    residual = aside(-error)
    beta = np.linalg.norm(residual, axis=0)
    if not beta.any():
        return residual
    now, before = over(residual, beta), np.zeros_like(residual)
    step1, step2, found = (np.zeros_like(residual) for _ in range(3))
    last, left = np.zeros_like(beta), beta.copy()
    cos1, sin1, cos2, sin2 = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        ahead = aside(product(now) - now * shifts) - before * last
        alpha = (now * ahead).sum(axis=0)
        ahead = aside(ahead - now * alpha)
        beta = np.linalg.norm(ahead, axis=0)
        # the new column of the tridiagonal matrix, turned by the two rotations before it
        far, near = sin2 * last, cos2 * last
        upper, diagonal = cos1 * near + sin1 * alpha, cos1 * alpha - sin1 * near
        length = np.hypot(diagonal, beta)
        cos2, sin2, cos1, sin1 = cos1, sin1, over(diagonal, length), over(beta, length)
        step2, step1 = step1, over(now - step1 * upper - step2 * far, length)
        found = found + step1 * (cos1 * left)
        left = -sin1 * left
        before, now, last = now, over(ahead, beta), beta
    return found


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learns up to ``components`` principal components from all distinct vectors.

    Unusable vectors (:func:`usable_vectors`) and those of another length than most have are left
    out; of equal vectors one counts.  Directions without variance give no component, so
    fewer may come back.  Without any vector the result is None.  The covariance (divisor: the count)
    is never built: each step multiplies centred vectors by a few columns in one pass.
    """
    rows, kind = _prepared(vectors, x=column)
    lengths = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if lengths is None:
        return None
    size = lengths["n"]
    fitted = stored(rows.filter(F.size("x") == size).distinct(), "vectors")
    count = fitted.count()
    sums = _summed(fitted, lambda x: x.sum(axis=0)[:, None], 1, kind)[:, 0].tolist()
    centre = np.array([round(s / count) for s in sums], float)
    rest = np.array([(s - count * int(c)) / count for s, c in zip(sums, centre)])

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x):
            centred = (x - centre) - rest
            return centred.T @ (centred @ columns)

        return _summed(fitted, part, columns.shape[1]) / count

    trace = float(_summed(fitted, lambda x: np.square((x - centre) - rest).sum(keepdims=True), 1)[0, 0]) / count
    values, found = leading_eigenpairs(product, size, components)
    real = values > max(trace, 0) * 1e-12
    values, found = values[real], found[:, real]
    if not len(values):
        return Whitening(count, sums, centre, rest, values, found, trace, 0.0)
    scaled = found / np.sqrt(values)

    def moments(x):
        y = ((x - centre) - rest) @ scaled
        return np.vstack([y.T @ y, y.sum(axis=0)])

    seen = _summed(fitted, moments, len(values)) / count
    off = seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(len(values))
    return Whitening(count, sums, centre, rest, values, found, trace, float(np.abs(off).max()))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """vec_id, the vector, and its whitened coordinates, for every usable vector of the model's length.

    Repeated rows each give a row; a null id stays null.
    """
    rows, kind = _prepared(vectors, vec_id=id_col, x=column)

    def project(batch):
        found = model.project(_matrix(batch.column(1)))
        return {"vec_id": batch.column(0), "x": batch.column(1), "whitened": list(found)}

    return map_batches(rows.filter(F.size("x") == len(model.sums)), lambda _: project, f"vec_id long, x array<{kind}>, whitened array<double>")

"""Whitening of embeddings by the leading eigenvectors of their covariance, found by Jacobi-Davidson.

Vectors are put on a grid of 1/256, so sums over them are exact.  The
covariance is never built: the solver asks only for its products with a few
vectors, each one pass over the distinct grid vectors, in which every task
centres its vectors before multiplying.

The solver keeps a small search space.  Each round takes the best eigenvector
estimates in it (Rayleigh-Ritz), locks those whose residual is down to double
precision, and adds to the space, for each of the others, an approximate
solution of its correction equation, projected away from all estimates and solved
by a few MINRES steps.  The equations of one round advance together, so a
step costs one pass however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import reloaded

#: Steps of the grid to one unit.
GRID = 256
COMPONENTS = 4
#: Entries whose grid value is larger than this are as unusable as infinite ones.
LARGEST = 2.0**61
#: Vectors in the search space at first and after it was cut back, and the most it may hold.
START, WIDEST = 24, 96
#: Estimates corrected in one round, the next ones after the wanted included: a pass costs little more for them.
CORRECTED = 12
#: MINRES steps for one correction, and by how much they need to lower its residual.
INNER_STEPS, INNER_DROP = 3, 1e-4
ROUNDS = 60


class Centre(NamedTuple):
    """The mean of ``count`` grid vectors as ``whole + part / count``, in whole numbers."""

    count: int
    whole: np.ndarray
    part: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` less the mean, rounded once."""
        return (vectors - self.whole) - self.part / self.count


class Components(NamedTuple):
    """Unit eigenvectors as columns, their eigenvalues in falling order, and the trace of the covariance."""

    vectors: np.ndarray
    values: np.ndarray
    trace: float


def on_grid(embedding: str, width: int) -> Column:
    """The vector's grid values, with zeros up to ``width`` entries."""
    values = F.transform(embedding, lambda c: F.floor(c.cast("double") * GRID).cast("bigint"))
    return F.concat(values, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(embedding)))


def usable(embedding: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(
        F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST / GRID, F.lit(False))), F.lit(False)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one batch as one byte string, in the narrowest integers that hold them."""
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("x"))
            kind = next(t for t in ("<i2", "<i4", "<i8") if np.array_equal(vectors.astype(t), vectors))
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind]), pa.array([batch.num_rows], pa.int64()), pa.array([vectors.astype(kind).tobytes()], pa.binary())],
                names=["kind", "vectors", "packed"],
            )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for kind, count, packed in zip(*(batch.column(i).to_pylist() for i in range(3))):
            yield np.frombuffer(packed, kind).reshape(count, -1).astype(np.int64)


def distinct_vectors(embeddings: DataFrame, width: int) -> DataFrame:
    """The distinct grid vectors of ``embeddings``, packed into byte strings and stored."""
    vectors = embeddings.where(usable("embedding")).select(on_grid("embedding", width).alias("x")).distinct()
    return reloaded(vectors.mapInArrow(_pack, "kind string, vectors bigint, packed binary"), "grid-vectors")


def centre(packed: DataFrame, width: int) -> Centre:
    """Number and exact mean of the packed vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * width
        for vectors in _unpack(batches):
            small = int(np.abs(vectors).max()) * len(vectors) < 1 << 62
            sums = vectors.sum(axis=0) if small else vectors.astype(object).sum(axis=0)
            totals = [t + int(s) for t, s in zip(totals, sums)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))],
            names=["entry", "total"],
        )

    count = packed.agg(F.coalesce(F.sum("vectors"), F.lit(0))).first()[0]
    sums = packed.mapInArrow(add, "entry int, total decimal(38,0)").groupBy("entry").agg(F.sum("total").alias("total"))
    exact = {r.entry: int(r.total) for r in sums.collect()} if count else {}
    parts = [divmod(exact[i], count) for i in range(width)] if count else []
    return Centre(count, *(np.array([p[i] for p in parts], np.int64) for i in (0, 1)))


def sums_over(packed: DataFrame, mean: Centre, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``partial(centred vectors)`` added up over all packed vectors; an array of fixed shape."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(mean.centred(vectors)) for vectors in _unpack(batches))
        cells = np.ravel(total) if np.ndim(total) else np.empty(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], names=["cell", "part"])

    found = packed.mapInArrow(add, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("total")).collect()
    cells = np.zeros(len(found))
    for cell, total in found:
        cells[cell] = total
    return cells


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, drop: float) -> np.ndarray:
    """Approximate solutions of ``apply(x) = right`` for every column at once; ``apply`` is symmetric for each column."""
    norm = np.linalg.norm(right, axis=0)
    solution, older, old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    before, now, beta, left = np.zeros_like(right), right, norm, norm
    cosines, sines = [np.ones(len(norm))] * 2, [np.zeros(len(norm))] * 2
    for _ in range(steps):
        live = (beta > 1e-14 * norm) & (np.abs(left) > drop * norm)
        if not live.any():
            break
        now = np.where(live, now / np.where(live, beta, 1), 0)
        image = apply(now)
        alpha = (now * image).sum(axis=0)
        following = image - alpha * now - beta * before
        next_beta = np.linalg.norm(following, axis=0)
        delta = cosines[1] * alpha - cosines[0] * sines[1] * beta
        length = np.hypot(delta, next_beta)
        live &= length > 0
        length = np.where(live, length, 1)
        direction = (now - sines[0] * beta * older - (sines[1] * alpha + cosines[0] * cosines[1] * beta) * old) / length
        cosines, sines = [cosines[1], delta / length], [sines[1], next_beta / length]
        solution = solution + np.where(live, cosines[1] * left * direction, 0)
        left = np.where(live, -sines[1] * left, 0)
        older, old, before, now, beta = old, direction, now, following, next_beta
    return solution


def orthonormal(fresh: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``fresh`` add to the orthonormal columns of ``others``."""
    kept = np.concatenate(others, axis=1) if others else fresh[:, :0]
    begun = kept.shape[1]
    for column in fresh.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - kept @ (kept.T @ column)
        rest = np.linalg.norm(column)
        if rest > 1e-12 * size and kept.shape[1] < len(column):
            column = column / rest
            column = column - kept @ (kept.T @ column)
            kept = np.concatenate([kept, (column / np.linalg.norm(column))[:, None]], axis=1)
    return kept[:, begun:]


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int = COMPONENTS
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenpairs of a symmetric positive semidefinite matrix known by its ``product``.

    Columns of the first result are the eigenvectors, in falling order of the
    eigenvalues.  Residuals are at most ``width`` rounding errors of the largest eigenvalue.
    """
    wanted = min(wanted, width)
    locked, values = np.empty((width, 0)), np.empty(0)
    space = orthonormal(np.random.default_rng(0).standard_normal((width, min(START, width))))
    images = product(space)
    for _ in range(ROUNDS):
        ritz, turns = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        ritz, turns = ritz[::-1], turns[:, ::-1]
        space, images = space @ turns, images @ turns
        residuals = images - space * ritz
        top = max([*values, *ritz[:1], 0.0])
        exact = np.linalg.norm(residuals, axis=0) <= width * np.finfo(float).eps * top
        # Lock from the largest on, and stop when nothing left in the space beats what is locked.
        done = int(np.argmin(np.append(exact, False)))
        locked, values = np.concatenate([locked, space[:, :done]], axis=1), np.append(values, ritz[:done])
        space, images, ritz, residuals = space[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        smallest = np.sort(values)[::-1][wanted - 1] if len(values) >= wanted else -np.inf
        if not len(ritz) or smallest >= ritz[0]:
            break
        if space.shape[1] > WIDEST:
            space, images = space[:, :START], images[:, :START]
        open_pairs = slice(0, CORRECTED)
        known = np.concatenate([locked, space[:, open_pairs]], axis=1)
        shifts = ritz[open_pairs]

        def corrected(x: np.ndarray) -> np.ndarray:
            x = x - known @ (known.T @ x)
            moved = product(x) - x * shifts
            return moved - known @ (known.T @ moved)

        right = -residuals[:, open_pairs]
        steps = minres(corrected, right - known @ (known.T @ right), INNER_STEPS, INNER_DROP)
        fresh = orthonormal(steps, locked, space)
        if not fresh.shape[1]:
            fresh = orthonormal(np.random.default_rng(1).standard_normal((width, len(shifts))), locked, space)
        if not fresh.shape[1]:
            locked, values = np.concatenate([locked, space], axis=1), np.append(values, ritz)
            break
        space, images = np.concatenate([space, fresh], axis=1), np.concatenate([images, product(fresh)], axis=1)
    else:
        raise ArithmeticError("the eigenvectors did not reach double precision")
    order = np.argsort(-values, kind="stable")[:wanted]
    return locked[:, order], values[order]


def fit(packed: DataFrame, mean: Centre, wanted: int = COMPONENTS) -> Components:
    """Leading eigenvectors of the covariance of the packed vectors; fewer if they vary in fewer directions."""
    width = len(mean.whole)
    if not width:
        return Components(np.empty((0, 0)), np.empty(0), 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        return sums_over(packed, mean, lambda x: x.T @ (x @ block)).reshape(width, -1) / mean.count

    trace = float(sums_over(packed, mean, lambda x: (x * x).sum(axis=0)).sum() / mean.count)
    if not trace:
        return Components(np.empty((width, 0)), np.empty(0), 0.0)
    vectors, values = leading_eigenvectors(product, width, wanted)
    real = values > width * np.finfo(float).eps * values[0]
    return Components(vectors[:, real], values[real], trace)


def deviations(vectors: np.ndarray, mean: Centre) -> pa.Array:
    """Squared distance of each vector from the mean, times the squared count, exactly; null beyond 64 bits."""
    rough = ((mean.count * mean.centred(vectors)) ** 2).sum(axis=1)
    if not len(rough) or rough.max() < 2.0**62:
        return pa.array(((mean.count * (vectors - mean.whole) - mean.part) ** 2).sum(axis=1))
    wide = (mean.count * (vectors - mean.whole).astype(object) - mean.part.astype(object)) ** 2
    return pa.array([int(v) if v < 1 << 63 else None for v in wide.sum(axis=1)], pa.int64())


def whiten(embeddings: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every row of ``embeddings`` (``vec_id, embedding``), one row per component.

    Vectors that are null or hold a null, infinite or undefined entry are left
    out; shorter vectors count as if followed by zeros.  Gives ``vec_id,
    component`` (from 1), ``n`` distinct vectors the model was fitted to, the exact
    ``deviation`` from their mean times ``n`` squared (null beyond 64 bits), ``whitened``,
    the component's ``explained`` share of the variance, and ``identity_error``, how
    far the covariance of the whitened vectors is from the identity.  Directions
    without variance give no component, so equal vectors alone give no rows.
    Repeated rows and ids are kept.  Other columns are ignored.
    """
    given = embeddings.select("vec_id", "embedding")
    width = given.where(usable("embedding")).agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    packed = distinct_vectors(given, width)
    mean = centre(packed, width)
    found = fit(packed, mean, wanted)
    scaled = found.vectors / np.sqrt(found.values)
    used = len(found.values)
    error = 0.0
    if used:
        def moments(x: np.ndarray) -> np.ndarray:
            z = np.concatenate([x @ scaled, np.ones((len(x), 1))], axis=1)
            return z.T @ z

        both = sums_over(packed, mean, moments).reshape(used + 1, used + 1) / mean.count
        error = float(np.abs(both[:-1, :-1] - np.outer(both[-1, :-1], both[-1, :-1]) - np.eye(used)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not used or not batch.num_rows:
                continue
            vectors = _matrix(batch.column("x"))
            rows = pa.array(np.repeat(np.arange(len(vectors)), used))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(rows),
                    pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(vectors))),
                    pa.array(np.full(len(rows), mean.count)),
                    pc.take(deviations(vectors, mean), rows),
                    pa.array((mean.centred(vectors) @ scaled).ravel()),
                    pa.array(np.tile(found.values / (found.trace or 1), len(vectors))),
                    pa.array(np.full(len(rows), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = given.schema["vec_id"].dataType.simpleString()
    return given.where(usable("embedding")).select("vec_id", on_grid("embedding", width).alias("x")).mapInArrow(
        project,
        f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    )


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    """The embeddings table, whitened."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X stay distributed. Products Xv and X'u alternate: each pass over the rows sums what the
driver needs to make the next left and right vectors orthogonal to all earlier ones, and the driver holds
only matrices of the vectors' length. The small bidiagonal matrix that results has the singular values of X;
its singular vectors give the principal components.

Vectors are first turned into whole numbers, so that sums over all rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.arrays import stored

ROWS = 4_096  # that are worked on at once
LARGEST = 1 << 31  # of a whole number, so that sums of billions of rows fit into 64 bits


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int, shift: int) -> DataFrame:
    """``id`` and ``x``, each entry c as floor(scale * c) + shift.

    Rows whose vector is null, empty, of another length than most, or holds an entry that is null, not
    finite or too large (2^31 once scaled) are left out."""
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda c: c * scale)
    rows = vectors.select(F.col(id_col).alias("id"), scaled.alias("x"))
    rows = rows.where(F.size("x") > 0).where(F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)))
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (size["size"] if size else 0))
    return rows.select("id", F.transform("x", lambda c: F.floor(c) + shift).alias("x"))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size with their ``x`` as the rows of a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part["x"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def total(rows: DataFrame, size: int, work: Callable[[np.ndarray], list[np.ndarray]], exact: bool = False) -> list[np.ndarray]:
    """Sum over all rows, of ``size`` numbers each, of the arrays that ``work`` returns for a block of them.

    Each task adds up its own blocks; Spark adds up the tasks, cell by cell."""
    shapes = [a.shape for a in work(np.zeros((0, size), np.int64))]
    ends = np.cumsum([int(np.prod(s)) for s in shapes])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for _, x in matrices(batches):
            sums = sums + np.concatenate([a.ravel() for a in work(x)])
        if not np.isscalar(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["cell", "value"])

    cells = rows.select("x").mapInArrow(add, f"cell int, value {'long' if exact else 'double'}")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell")["value"].to_numpy()
    return [a.reshape(s) for a, s in zip(np.split(found, ends[:-1]), shapes)]


def orthonormal(gram: np.ndarray, noise: float) -> np.ndarray:
    """Factors that turn vectors with these inner products into orthonormal ones; directions whose squared
    length does not exceed ``noise`` are dropped."""
    lengths, turns = np.linalg.eigh((gram + gram.T) / 2)
    kept = lengths > noise
    return turns[:, kept] / np.sqrt(lengths[kept])


def new_directions(wanted: np.ndarray, known: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``count`` unit vectors orthogonal to each other and to ``known``: first those in ``wanted``, then
    random ones, as long as there is room. Random ones start the search anew where it has come to an end."""
    found = known
    for vector in [*wanted.T, *rng.standard_normal((count, len(known)))]:
        if found.shape[1] == min(known.shape[1] + count, len(known)):
            break
        length = np.linalg.norm(vector)
        for _ in range(3):
            vector = vector - found @ (found.T @ vector)
        if np.linalg.norm(vector) > 1e-10 * length:
            found = np.column_stack([found, vector / np.linalg.norm(vector)])
    return found[:, known.shape[1] :]


@dataclass(frozen=True)
class Whitening:
    """Number of rows, their sums per dimension, and the components as columns with their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean. The difference is taken in whole numbers, so large values lose nothing."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues))

    def identity_error(self, rows: DataFrame) -> float:
        """Largest difference between the covariance of the whitened rows and the identity."""
        sums, products = total(rows, len(self.sums), lambda x: [(y := self.whitened(x)).sum(0), y.T @ y])
        return float(np.abs(products / self.n - np.outer(sums, sums) / self.n**2 - np.eye(len(sums))).max(initial=0))

    def apply(self, rows: DataFrame, id_col: str = "vec_id") -> DataFrame:
        """One row per vector and component: ``component`` from 1, ``deviation`` (n² times the squared distance
        from the mean, exact, null if 64 bits cannot hold it), ``whitened`` and ``explained``."""
        count = len(self.eigenvalues)

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, x in matrices(batches):
                away = self.n * x - self.sums
                fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((np.where(fits[:, None], away, 0) ** 2).sum(1), mask=~fits)
                each = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), deviation.take(each),
                     pa.array(self.whitened(x).ravel()), pa.array(np.tile(self.eigenvalues / self.trace, len(x)))],
                    ["id", "component", "deviation", "whitened", "explained"],
                )

        schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, deviation long, whitened double, explained double"
        return rows.mapInArrow(describe, schema).withColumnRenamed("id", id_col)


def learn_whitening(rows: DataFrame, count: int = 32, block: int = 8) -> Whitening:
    """The ``count`` leading components of all ``rows`` (``id``, ``x``), or as many as the rows span.

    ``block`` right vectors are taken at a time, so d dimensions need 2 d / ``block`` passes over the rows; one
    at a time is the plain form of the method. It runs through all dimensions, so components of equal
    eigenvalue are all found. No left vector is stored: each is X times a short vector (``lefts``)."""
    size, rng = len(rows.first()["x"]), np.random.default_rng(0)
    n, sums = total(rows, size, lambda x: [np.array([len(x)]), x.sum(0)], exact=True)
    model = Whitening(int(n[0]), sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    rights, lefts, back = (np.zeros((size, 0)) for _ in range(3))  # V, W with U = XW, and X'U
    vectors = new_directions(np.zeros((size, 0)), rights, block, rng)
    noise = 0.0
    while vectors.shape[1]:
        rights = np.hstack([rights, vectors])
        (products,) = total(rows, size, lambda x: [np.hstack([(c := model.centred(x)) @ lefts, p := c @ vectors]).T @ p])  # Xv
        old, gram = np.split(products, [lefts.shape[1]])
        noise = max(noise, 1e-13 * float(np.trace(gram)))
        new = (vectors - lefts @ old) @ orthonormal(gram - old.T @ old, noise)
        reached = np.zeros((size, 0))
        if new.shape[1]:
            products, reached = total(rows, size, lambda x: [np.hstack([(c := model.centred(x)) @ lefts, u := c @ new]).T @ u, c.T @ u])  # X'u
            old, gram = np.split(products, [lefts.shape[1]])
            turn = orthonormal(gram - old.T @ old, 0.0)
            new, reached = (new - lefts @ old) @ turn, (reached - back @ old) @ turn
            lefts, back = np.hstack([lefts, new]), np.hstack([back, reached])
        vectors = new_directions(reached, rights, block, rng)
    _, values, turns = np.linalg.svd(back.T @ rights, full_matrices=False)  # of the bidiagonal matrix U'XV
    kept = np.flatnonzero(values**2 > noise)[:count]
    components = rights @ turns[kept].T
    components *= np.sign(components[np.abs(components).argmax(0), np.arange(len(kept))]) if len(kept) else 1
    return Whitening(model.n, sums, components, values[kept] ** 2 / model.n, float((values**2).sum()) / model.n)


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 32, scale: int = 64, shift: int = 1_000_000, block: int = 8
) -> DataFrame:
    """Whitened coordinates of all vectors, learnt from all of them: for each vector and each of up to
    ``count`` components its id, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``.

    ``whole_numbers`` says which rows are left out. Repeated rows and ids stay, a missing id too; other columns
    are ignored. Vectors that span fewer dimensions have fewer components, and equal ones have none, so their
    result is empty, like that of an empty table."""
    rows = stored(whole_numbers(vectors, id_col, vector_col, scale, shift), "vectors")
    if rows.isEmpty():
        model, error = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0), 0.0
    else:
        model = learn_whitening(rows, count, block)
        error = model.identity_error(rows)
    found = model.apply(rows, id_col)
    return found.select(id_col, "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))

"""Whitening of embeddings on their leading principal components, found with Jacobi-Davidson.

The covariance matrix is never formed.  What it does to a few vectors is computed by the
tasks that hold the embeddings: each multiplies its centred rows with the vectors and the
result with its rows again, and the parts are added up in two steps.  Around that product:

* Rayleigh-Ritz in a small subspace gives the current eigenvectors and their residuals;
* a pair whose residual has reached double precision is locked and not refined again;
* each other pair gets a correction from its projected equation, solved approximately by
  MINRES; all equations take their steps together, so a step is one pass over the rows.

Embeddings are counted in steps of 1/64, as whole numbers, so sums and means are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from chirpline.llm.text import set_aside
from chirpline.session import keep_table
from chirpline.sources.tables import read_table

STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 16
INNER_STEPS = 8
#: Parts of a sum that reach the driver, at most.
PARTS = 16

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vector: Column) -> Column:
    """The entries in steps of 1/64, shifted to be positive; null if the vector or an entry is null or not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of vectors as one row of bytes, which the products read without converting it."""
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch({"size": [batch.num_rows], "block": [_matrix(batch.column(0)).astype("<i8").tobytes()]})


def _summed(blocks: DataFrame, compute: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``compute(rows)`` over all blocks of rows of ``width`` numbers, added up in tasks first."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                part = compute(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"sum": [total.tobytes()]})

    sample = compute(np.zeros((0, width), np.int64))

    def add(group: pa.Table) -> pa.Table:
        return pa.table({"sum": [sum(np.frombuffer(part.as_buffer(), sample.dtype) for part in group.column("sum")).tobytes()]})

    found = blocks.mapInArrow(parts, "sum binary").groupBy(F.spark_partition_id() % PARTS).applyInArrow(add, "sum binary").collect()
    return sum((np.frombuffer(r["sum"], sample.dtype) for r in found), np.zeros(sample.size, sample.dtype)).reshape(sample.shape)


def _minres(product: Product, shifts: np.ndarray, inside: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of P(A - shift)P x = right, one per column, where P removes the columns of ``inside``."""
    project = lambda x: x - inside @ (inside.T @ x)
    v = project(right)
    beta = np.linalg.norm(v, axis=0)
    v, before = v / np.where(beta, beta, 1), np.zeros_like(v)
    x, w, w_before = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    rest, last = beta.copy(), np.zeros_like(beta)
    c, s, c_before, s_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        # Lanczos step, then the rotations that keep its tridiagonal matrix triangular.
        y = project(product(v) - v * shifts)
        alpha = (v * y).sum(axis=0)
        y = project(y - alpha * v - last * before)
        following = np.linalg.norm(y, axis=0)
        far, near = s_before * last, c_before * last
        near, here = c * near + s * alpha, c * alpha - s * near
        length = np.hypot(here, following)
        usable = length > 1e-14 * np.abs(shifts).max()
        length = np.where(usable, length, 1)
        c_before, s_before = c, s
        c, s = np.where(usable, here / length, 1), np.where(usable, following / length, 0)
        w, w_before = (v - near * w - far * w_before) / length, w
        x += np.where(usable, c * rest, 0) * w
        rest = np.where(usable, -s * rest, 0)
        before, v, last = v, y / np.where(following, following, 1), following
        if (np.abs(rest) <= 1e-3 * beta).all():
            break
    return x


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add what ``new`` has outside of ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        u, size, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, size > 1e-10]
    return new[:, :basis.shape[0] - basis.shape[1]]


def largest_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and eigenvectors of a symmetric matrix with no negative ones.

    The matrix is known by ``product`` alone.  Residuals end up within rounding errors of
    the largest eigenvalue.
    """
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, count)), np.zeros((size, 0)))
    image = product(basis)
    least, stuck = np.inf, 0
    while True:
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if basis.shape[1] > 6 * count:  # keep the best half of a large subspace
            values, turn = values[:3 * count], turn[:, :3 * count]
        basis, image = basis @ turn, image @ turn
        wanted = basis[:, :count]
        residuals = image[:, :count] - wanted * values[:count]
        errors = np.linalg.norm(residuals, axis=0)
        limit = 4 * np.finfo(float).eps * np.sqrt(size) * values[0]
        locked = errors <= limit
        stuck = stuck + 1 if errors.max() > least / 2 else 0
        least = min(least, errors.max())
        # Rounding in the products can keep residuals just above the limit.
        if locked.all() or basis.shape[1] == size or stuck > 2 and least <= 1000 * limit:
            return values[:count], wanted
        if stuck > 50:
            raise RuntimeError(f"eigenvectors do not converge: residual {least:g} of {values[0]:g}")
        corrections = _minres(product, values[:count][~locked], wanted, -residuals[:, ~locked], INNER_STEPS)
        new = _orthonormal(np.hstack([corrections, residuals[:, ~locked]]), basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


@dataclass
class Whitening:
    """Exact sums over ``n`` distinct vectors, and eigenvectors (as columns) with their eigenvalues."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of the one column of ``vectors``, arrays of whole numbers of one length.

    Directions in which the vectors do not differ are left out, so there may be fewer
    components.  None if there are no vectors.
    """
    name = vectors.columns[0]
    blocks = keep_table(vectors.where(F.col(name).isNotNull()).distinct().mapInArrow(_blocks, "size long, block binary"))
    first = blocks.select("size", (F.octet_length("block") / F.col("size") / 8).cast("int").alias("width")).first()
    if first is None:
        return None
    width = first["width"]
    n = blocks.agg(F.sum("size")).first()[0]
    sums = _summed(blocks, lambda x: x.sum(axis=0), width)
    centred = lambda x: (x * n - sums) / n
    trace = _summed(blocks, lambda x: np.atleast_1d(np.square(centred(x)).sum()), width)[0] / n

    def product(u: np.ndarray) -> np.ndarray:
        return _summed(blocks, lambda x: (z := centred(x)).T @ (z @ u), width) / n

    count = min(components, width, n - 1) if trace else 0
    if not count:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    values, found = largest_eigenpairs(product, width, count)
    kept = values > 1e-12 * values[0]
    values, found = values[kept], found[:, kept]
    scaled = found / np.sqrt(values)
    covariance = _summed(blocks, lambda x: (y := centred(x) @ scaled).T @ y, width) / n
    return Whitening(n, sums, found, values, values / trace, float(np.abs(covariance - np.eye(len(values))).max()))


def with_whitened(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``df`` with ``whitened``, the centred whole-number vector on each component in units of its standard deviation."""
    n, sums, scaled = model.n, model.sums, model.vectors / np.sqrt(model.values)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def whitened(vectors: pa.Array) -> pa.Array:
        found = ((_matrix(vectors) * n - sums) / n) @ scaled if len(vectors) else np.zeros((0, scaled.shape[1]))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return set_aside(df, whitened(F.col(vector)).alias("whitened"), without="whitened").select("row.*", "whitened")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the 16 leading components, a row per component.

    Vectors that are null or hold a null or non-finite entry are left out; repeated ones are
    fitted once, but all are returned.  ``deviation`` is the exact sum of squares of ``n``
    times the vector less the sums; it fails rather than overflow.
    """
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    model = fit_whitening(rows.select("x"))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    square = lambda x, s: (x * model.n - s) * (x * model.n - s)
    deviation = F.reduce(F.zip_with("x", F.lit(model.sums.tolist()), square), F.lit(0).cast("long"), lambda total, x: total + x)
    return with_whitened(rows.select("vec_id", "x", deviation.alias("deviation")), "x", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained.tolist()), "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )

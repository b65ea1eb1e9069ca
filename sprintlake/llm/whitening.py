"""Whitening embeddings: their leading principal components, each scaled to variance 1.

The covariance matrix is never built. Its eigenvectors are found by the
Jacobi-Davidson method, which only needs its products with a few vectors, and each
of these is one pass of Spark over the stored rows: a task centres its rows,
multiplies them twice and returns sums. Only such sums, a few numbers for each
dimension, reach the driver.

* Vectors hold whole numbers, so sums, means and ``deviation`` are exact; scale others first.
* Vectors that are null, empty or hold a null take no part. If vectors differ in dimension, only those of the most frequent
  one do, the smaller of equally frequent ones.
* Repeated rows count as often as they occur, and each has its own result. A null id stays null.
* Components without variance are left out, so equal vectors, or a single one, give no rows; nor does an empty table.
* ``deviation`` is null if it doesn't fit 64 bits. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.llm.eigenvectors import leading_eigenvectors
from sprintlake.sources.workspace import written_table

COMPONENTS = 8
#: Eigenvalues below this share of the largest are rounding.
NO_VARIANCE = 1e-12

_RESULT = "vec_id long, component int, deviation decimal(38,0), whitened double"


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, coordinates)`` of the rows that take part."""
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<bigint>").alias("coordinates"))
    usable = usable.filter(F.forall("coordinates", lambda x: x.isNotNull()) & (F.size("coordinates") > 0))
    size = F.size("coordinates")
    often = usable.groupBy(size.alias("dimensions")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dimensions").first()
    return usable.filter(size == (often["dimensions"] if often else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["coordinates"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, sums_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``sums_of`` gives for a batch of them; an array of fixed length."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                sums = sums_of(_matrix(batch))
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "sum": total})

    found = vectors.select("coordinates").mapInArrow(partial, f"place long, sum {kind}").groupBy("place").agg(F.sum("sum").alias("sum"))
    return found.orderBy("place").toPandas()["sum"].to_numpy()


def _centred(n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Rows minus their mean. The whole part of the mean is taken out first, so that nothing is lost to rounding."""
    whole, rest = sums // n, (sums % n) / n
    return lambda rows: (rows - whole) - rest


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of ``(n * x - sum) ** 2`` for each row."""
    if float(n) * (np.abs(rows).max() + np.abs(sums / n).max()) < np.sqrt(2.0**62 / rows.shape[1]):
        return pa.array(((n * rows - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((n * rows.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([d if d < 10**38 else None for d in exact.tolist()], pa.decimal128(38, 0))


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each row and leading component.

    ``whitened`` is the centred vector along the component, over the standard
    deviation there; ``explained`` the component's share of the whole variance,
    and ``identity_error`` how far the covariance of the whitened rows is from
    the identity at most.
    """
    vectors = written_table(whole_vectors(rows), "whitening")
    n = vectors.count()
    if not n:
        return _result(vectors, n, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _summed(vectors, lambda x: x.sum(axis=0), "long")
    centred = _centred(n, sums)
    variance = _summed(vectors, lambda x: np.square(centred(x)).sum(keepdims=True).ravel(), "double")[0] / n

    def products(block: np.ndarray) -> np.ndarray:
        def sums_of(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return (x.T @ (x @ block)).ravel()

        return _summed(vectors, sums_of, "double").reshape(block.shape) / n

    values, directions = leading_eigenvectors(products, len(sums), components)
    varied = values > NO_VARIANCE * values[0]
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)

    def covariance(x: np.ndarray) -> np.ndarray:
        x = centred(x) @ scaled
        return (x.T @ x).ravel()

    error = 0.0
    if len(values):
        error = float(np.abs(_summed(vectors, covariance, "double").reshape(len(values), -1) / n - np.eye(len(values))).max())
    return _result(vectors, n, sums, scaled, values / max(variance, 1e-300), error)


def _result(vectors: DataFrame, n: int, sums: np.ndarray, scaled: np.ndarray, explained: np.ndarray, error: float) -> DataFrame:
    k = len(explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if k and batch.num_rows:
                x = _matrix(batch)
                yield pa.record_batch({
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "deviation": _deviations(x, n, sums).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "whitened": (_centred(n, sums)(x) @ scaled).ravel(),
                })

    share = F.element_at(F.array(*[F.lit(float(e)) for e in explained] or [F.lit(0.0)]), F.col("component"))
    return vectors.mapInArrow(project, _RESULT).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", share.alias("explained"), F.lit(error).alias("identity_error"),
    )

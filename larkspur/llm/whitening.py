"""Whitening of embeddings: uncorrelated components of unit variance.

Components are the principal directions of the centred vectors, each scaled by its own
spread.  The covariance matrix is never formed, as that would square away half of the
digits: tasks reduce blocks of centred rows to triangular factors (QR), which are
combined in the same way until one is left, and the singular values and vectors of that
small factor give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larkspur.llm.bidiagonal import right_singular_vectors
from larkspur.llm.texts import column

#: Triangular factors that one task combines.
_TOGETHER = 32

_ROWS = 4096


class Whitening(NamedTuple):
    """Row count, column sums, and the whitening directions with their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # a column for each component, divided by its spread
    variances: np.ndarray
    total_variance: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """n times each row's distance from the mean, exact."""
        return self.n * rows - self.sums

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of integer rows."""
        return self.deviations(rows) / self.n @ self.directions


def fixed_point(vectors: DataFrame, vector: str, scale: int, offset: int) -> DataFrame:
    """``vectors`` with the column as integers, floor(scale * c) + offset.

    Rows without a vector, or with an entry that is null or not finite, are left out.
    """
    entries = column(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.when(usable, F.transform(entries, lambda c: F.floor(c * scale).cast("long") + offset))
    return vectors.withColumn(vector, whole).where(column(vector).isNotNull())


def _matrix(values: pa.Array, dtype: type = np.int64) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(values), -1)


def _combined(rows: DataFrame, factor: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangular factor of all ``rows`` (one array column), after ``factor`` has made them doubles."""

    def reduce(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                values = batch.column(0).slice(start, _ROWS)
                block = factor(_matrix(values)) if first else np.concatenate(
                    [np.frombuffer(v).reshape(-1, batch.column(2)[0].as_py()) for v in values.to_pylist()])
                held = np.linalg.qr(block if held is None else np.concatenate((held, block)), mode="r")
        if held is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([held.tobytes()]), pa.array([TaskContext.get().partitionId()], pa.int64()),
                 pa.array([held.shape[1]], pa.int64())], names=["factor", "part", "width"])

    schema = "factor binary, part long, width long"
    factors = rows.mapInArrow(lambda batches: reduce(batches, True), schema).checkpoint()
    while (tasks := factors.count()) > _TOGETHER:
        factors = (factors.repartition(-(-tasks // _TOGETHER), F.col("part"))
                   .mapInArrow(lambda batches: reduce(batches, False), schema).checkpoint())
    last = [np.frombuffer(r["factor"]).reshape(-1, r["width"]) for r in factors.orderBy("part").collect()]
    return np.linalg.qr(np.concatenate(last), mode="r")


def fit_whitening(vectors: DataFrame, components: int, *, vector: str = "embedding") -> Whitening | None:
    """Fit up to ``components`` components to all rows of an integer vector column.

    All vectors have the same length.  Directions in which the vectors do not vary have
    no component.  None if there are no vectors.
    """
    rows = vectors.select(column(vector).alias("x"))
    sums = (rows.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("total"))
            .orderBy("pos").collect())
    if not sums:
        return None
    n, totals = sums[0]["n"], np.array([r["total"] for r in sums])
    factor = _combined(rows, lambda x: (n * x - totals) / n)
    square = np.zeros((len(totals), len(totals)))
    square[:len(factor)] = factor
    values, directions = right_singular_vectors(square, components)
    used = int((values[:directions.shape[1]] > values[0] * (len(totals) * np.finfo(float).eps) ** 2).sum())
    variances = values[:used] / n
    return Whitening(n, totals, directions[:, :used] / np.sqrt(variances), variances, float(values.sum() / n))


def whitening_error(vectors: DataFrame, fitted: Whitening, *, vector: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity."""
    factor = _combined(vectors.select(column(vector).alias("x")), fitted.apply)
    return float(np.abs(factor.T @ factor / fitted.n - np.eye(len(fitted.variances))).max())


def whiten(vectors: DataFrame, fitted: Whitening, *, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Whitened components of every row of an integer vector column.

    Returns the key, ``deviation`` (the squared length of n times the row's distance
    from the mean, exact) and ``whitened``, one double for each component.
    """
    rows = vectors.select(column(key).alias(key), column(vector).alias("_x_"))
    schema = StructType([rows.schema[0], *StructType.fromDDL("deviation decimal(38,0), whitened array<double>")])
    arrow = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            far = fitted.deviations(x)
            if float(np.abs(far).max()) ** 2 * far.shape[1] >= 2.0 ** 62:
                far = far.astype(object)  # Python integers of any size
            whitened = fitted.apply(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([Decimal(int(v)) for v in (far * far).sum(1)], arrow.field(1).type),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()), type=arrow.field(2).type)],
                schema=arrow)

    return rows.mapInArrow(apply, schema)

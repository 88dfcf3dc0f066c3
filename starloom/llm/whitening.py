"""Whitening: embeddings as uncorrelated components of unit variance.

The covariance matrix is never formed.  Its products with a few columns are summed over the
vectors by Spark, and a Jacobi-Davidson solver needs nothing else.  Vectors are whole numbers
(fixed-point), so means and distances are exact and nothing is lost to a large common offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.jacobi_davidson import largest_eigenpairs
from starloom.llm.staging import staged

#: Vectors in a stored block.
BLOCK = 4096


def fixed_point(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """A vector's entries times ``scale``, rounded down to whole numbers, plus ``offset``.

    Null for a vector that is null or holds a null or an entry that is no finite number.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _block(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            row = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("id")), pa.array([values.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(row, schema=schema)


class Vectors:
    """Stored fixed-point vectors, and sums over all of them."""

    def __init__(self, blocks: DataFrame, size: int):
        self.blocks, self.size = blocks, size
        totals = self.sum_over(lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
        self.sums, self.n = totals[:-1], int(totals[-1]) if len(totals) else 0

    def sum_over(self, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """Add up an array of fixed shape that ``part`` makes of each block of vectors."""
        size = self.size

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for data in batch.column("data"):
                    made = part(np.frombuffer(data.as_py(), np.int64).reshape(-1, size)).ravel()
                    total = made if total is None else total + made
            if total is not None:
                yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total), dtype=np.int32), "value": total})

        cells = self.blocks.select("data").mapInArrow(partial, f"cell int, value {kind}")
        return np.array([r[1] for r in sorted(cells.groupBy("cell").agg(F.sum("value")).collect())])

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that takes the mean from a block of vectors, exact before the last division."""
        n, sums = self.n, self.sums
        return lambda x: (x * n - sums) / n

    def covariance_product(self, columns: np.ndarray) -> np.ndarray:
        centred, n = self.centred(), self.n

        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ columns)

        return self.sum_over(part).reshape(columns.shape) / n


def _exact_squares(difference: np.ndarray) -> list[int | None]:
    """Sums of squares of whole numbers; null where a long can't hold one."""
    if not difference.size or float(np.abs(difference).max()) ** 2 * difference.shape[1] < 2**63:
        return (difference**2).sum(axis=1).tolist()
    return [s if s < 2**63 else None for s in (difference.astype(object) ** 2).sum(axis=1)]


def whiten(vectors: DataFrame, column: str = "vector", id_column: str = "vec_id", components: int = 8) -> DataFrame:
    """Project vectors of whole numbers on their main components, scaled to unit variance.

    Returns one row per vector and component:

    * the id, and ``component``, numbered from 1 by falling variance;
    * ``n``, the number of vectors;
    * ``deviation``, the exact sum over all dimensions of (n * entry - sum of the entries)^2; null
      if it exceeds a long;
    * ``whitened``, the vector's distance from the mean along the component, by its standard deviation;
    * ``explained``, the component's share of the whole variance;
    * ``identity_error``, the largest difference between the covariance of ``whitened`` and the
      identity matrix, the same on all rows.

    Vectors that are null, empty or hold nulls are left out, and so are those that haven't the
    commonest length (the greatest of equally common ones).  Repeated rows each count and get their
    rows.  There are as many components as the vectors vary in, none if all are equal.  Other
    columns are not read.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_column).alias("id"), F.col(column).cast("array<bigint>").alias("vector"))
    source = source.where(F.size("vector") > 0).where(~F.exists("vector", lambda c: c.isNull()))
    lengths = source.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths[0] if lengths else 1
    kind = source.schema["id"].dataType.simpleString()
    result = (f"`{id_column}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    if not lengths:
        return spark.createDataFrame([], result)
    block_type = f"ids array<{kind}>, data binary"
    arrow = _arrow(spark, block_type)
    blocks = staged(source.where(F.size("vector") == size).mapInArrow(lambda b: _block(b, arrow), block_type), "vector-blocks")

    table = Vectors(blocks, size)
    centred, n, sums = table.centred(), table.n, table.sums
    variance = float(table.sum_over(lambda x: np.array([np.sum(centred(x) ** 2)]))[0]) / n
    if not variance:
        return spark.createDataFrame([], result)
    values, directions, _ = largest_eigenpairs(table.covariance_product, size, components)
    real = values > 1e-12 * variance
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ scaled
        return np.vstack([z.T @ z, z.sum(axis=0)])

    *squares, means = table.sum_over(moments).reshape(-1, len(values)) / n
    error = float(np.abs(np.array(squares) - np.outer(means, means) - np.eye(len(values))).max())
    explained, out = values / variance, _arrow(spark, result)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("data")):
                x = np.frombuffer(data.as_py(), np.int64).reshape(-1, size)
                each = np.repeat(np.arange(len(x)), k)
                cols = [
                    ids.values.take(pa.array(each)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(each), n),
                    pa.array(_exact_squares(x * n - sums), pa.int64()).take(pa.array(each)), (centred(x) @ scaled).ravel(),
                    np.tile(explained, len(x)), np.full(len(each), error),
                ]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in cols], schema=out)

    return blocks.mapInArrow(project, result)


def _arrow(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings, kept as whole 1024ths above a common offset."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return whiten(table.select("vec_id", fixed_point("embedding", 1024, 100_000).alias("vector")))

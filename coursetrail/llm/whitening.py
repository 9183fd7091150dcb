"""Whiten embeddings: turn them so that their strongest directions are uncorrelated and have variance 1.

Centred vectors become the rows of an MLlib ``BlockMatrix``. Its transpose times itself gives their scatter, whose
eigenvectors, each divided by the root of its eigenvalue, form the whitening matrix. A second product projects all rows.
Only sums and matrices of the vectors' width reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursetrail.llm.numbering import numbered
from coursetrail.llm.scratch import written

BLOCK_ROWS = 256
#: Directions whose variance is below this share of the largest one's are only rounding errors.
LEAST_VARIANCE = 1e-12
MATRIX = pa.struct([("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
                    ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())])


@dataclass
class Whitened:
    """``rows``: (id, deviation, whitened), the squared distance from the mean times n squared and the coordinates,
    strongest direction first; ``n``: vectors fitted; ``explained``: each direction's share of all variance;
    ``identity_error``: how far the whitened vectors' covariance is from the identity at most."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def _table(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many vectors a task has and their sum in each dimension."""
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            n, total = n + batch.num_rows, total + _table(batch["x"]).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_pydict({"dim": np.arange(len(total)), "total": total, "n": np.full(len(total), n)})


def _blocks(n: int, total: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Centred vectors in blocks of ``BLOCK_ROWS`` rows; a block that is not full ends in rows of zeros."""
    def centre(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                # Whole numbers until the last step, so that nothing is lost beside a large mean. They may wrap around
                # on the way: a sum of squares that fits is right all the same.
                apart = _table(part["x"]) * n - total
                squares = [int(d) if near < 2.0**63 else None
                           for d, near in zip((apart * apart).sum(axis=1), np.square(apart.astype(float)).sum(axis=1))]
                block = np.zeros((BLOCK_ROWS, len(total)))
                block[:len(apart)] = apart / n
                matrix = {"type": 1, "numRows": BLOCK_ROWS, "numCols": len(total), "values": block.ravel(order="F"), "isTransposed": False}
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, part.num_rows], part["id"]), pa.array([squares], pa.list_(pa.int64())), pa.array([matrix], MATRIX)],
                    ["ids", "deviations", "matrix"])
    return centre


def _block_matrix(blocks: DataFrame, width: int) -> BlockMatrix:
    """``blocks`` (position, matrix), one below the other."""
    indexed = blocks.select(F.struct(F.col("position").alias("row"), F.lit(0).cast("long").alias("column")), "matrix")
    return BlockMatrix(callMLlibFunc("createBlockMatrix", indexed, BLOCK_ROWS, width, blocks.count() * BLOCK_ROWS, width), BLOCK_ROWS, width)


def _scatter(rows: BlockMatrix, tasks: int) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``, its sum dealt to ``tasks`` tasks: with the plain call one task gets all rows."""
    flipped = rows.transpose()._java_matrix_wrapper
    product = flipped.call("multiply", rows._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int) -> Whitened:
    """Whiten ``vectors`` (id, x), ``x`` being whole numbers, along their ``components`` strongest directions.

    The fit counts each distinct vector once, so copies have no weight. Directions without variance are left out: fewer
    than two distinct vectors give no rows. Null vectors, those with null entries and those of another length than most are
    left out too. A deviation beyond 64 bits is null. Sums over all vectors must fit 64 bits.
    """
    spark, id_type = vectors.sparkSession, vectors.schema["id"].dataType
    vectors = written(vectors.select("id", F.col("x").cast("array<long>").alias("x")).where(F.forall("x", F.isnotnull)), "vectors")
    widths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths.width if widths else 0
    vectors = vectors.where(F.size("x") == width)
    fit = written(vectors.select("x").distinct(), "distinct-vectors")
    sums = (fit.mapInArrow(_sums, "dim long, total long, n long").groupBy("dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .orderBy("dim").collect()) if width else []
    n, total = (sums[0].n if sums else 0), np.array([s.total for s in sums], np.int64)
    out = T.StructType([T.StructField("id", id_type), T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    if n < 2:
        return Whitened(spark.createDataFrame([], out), n, [], 0.0)

    def matrix(rows: DataFrame) -> DataFrame:
        kind = T.StructType([T.StructField("ids", T.ArrayType(id_type)), T.StructField("deviations", T.ArrayType(T.LongType())),
                             T.StructField("matrix", MatrixUDT())])
        return numbered(rows.mapInArrow(_blocks(n, total), kind))

    centred = _block_matrix(matrix(fit.select(F.lit(None).cast(id_type).alias("id"), "x")), width)
    covariance = _scatter(centred, int(spark.conf.get("spark.sql.shuffle.partitions"))) / n
    variances, directions = np.linalg.eigh(covariance)
    strongest = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_VARIANCE * variances.max()]
    turn = directions[:, strongest] / np.sqrt(variances[strongest])
    error = np.abs(turn.T @ covariance @ turn - np.eye(len(strongest))).max()

    blocks = matrix(vectors)
    local = Matrices.dense(width, len(strongest), turn.ravel(order="F"))
    turned = _block_matrix(blocks, width).multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, len(strongest)))
    turned = callMLlibFunc("getMatrixBlocks", turned._java_matrix_wrapper._java_model).toDF("place", "turned")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, block in zip(batch["ids"], batch["deviations"], batch["turned"]):
                values = block["values"].values.to_numpy().reshape(-1, BLOCK_ROWS).T[:len(ids)]
                yield pa.RecordBatch.from_arrays([ids.values, deviations.values, pa.array(list(values), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    whitened = blocks.join(turned, F.col("position") == F.col("place._1")).select("ids", "deviations", "turned").mapInArrow(rows, out)
    return Whitened(whitened, n, [float(variances[i] / np.trace(covariance)) for i in strongest], float(error))

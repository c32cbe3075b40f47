"""Operations on short, fixed-length vectors stored as arrays.

Expressions are unrolled per element to benefit from Spark's code generation; higher-order
functions such as ``zip_with`` are interpreted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, sqrt, try_divide, zeroifnull


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, or null if either is null."""
    terms = [f"{left}[{index}] * {right}[{index}]" for index in range(length)]
    return expr(" + ".join(["0D", *terms]))


def elementwise(
    operation: Callable[[Column], Column], name: str, length: int
) -> Column:
    """Apply ``operation``, which may be an aggregate, to each element of an array column."""
    return array(*(operation(col(name)[index]) for index in range(length)))


def unit(name: str, length: int) -> Column:
    """L2-normalize the vector; a zero vector stays zero."""
    norm = sqrt(dot(name, name, length))
    return elementwise(lambda value: zeroifnull(try_divide(value, norm)), name, length)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

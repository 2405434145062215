"""One-hot encoding, vector similarity and distance metrics.

A vector is an array column or a list of numeric columns. Prefer lists for short, fixed-length
vectors, because Spark compiles their arithmetic. Arrays of different lengths produce null.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import add_up

Vector = Column | Sequence[Column]


def one_hot(index: Column | str, slots: int) -> Column:
    """One-hot encode ``index`` as an array of ``slots`` doubles; all zeros if index >= slots."""
    zeros = F.array_repeat(F.lit(0.0), slots)
    # Every one-hot array is a slice of the same constant array with a 1 in the middle.
    template = F.concat(zeros, F.array(F.lit(1.0)), zeros)
    return F.slice(template, slots + 1 - F.least(index, F.lit(slots)), slots)


def sparse_one_hot(index: str, slots: int) -> Column:
    """One-hot encode ``index`` as a compact struct matching MLlib's sparse vector schema."""
    num_nonzeros = (F.col(index) < slots).cast("int")
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(slots).alias("size"),
        F.array_repeat(index, num_nonzeros).alias("indices"),
        F.array_repeat(F.lit(1.0), num_nonzeros).alias("values"),
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that the array is non-null, non-empty and contains only finite values."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vector.isNotNull() & (F.size(vector) > 0) & all_finite


def _sum_elementwise(
    func: Callable[[Column, Column], Column], left: Vector, right: Vector
) -> Column:
    def apply_as_doubles(x: Column, y: Column) -> Column:
        return func(x.cast("double"), y.cast("double"))

    if isinstance(left, Column):
        terms = F.zip_with(left, right, apply_as_doubles)
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return add_up(apply_as_doubles(x, y) for x, y in zip(left, right, strict=True))


def dot_product(left: Vector, right: Vector) -> Column:
    """Return the sum of the element-wise products."""
    return _sum_elementwise(lambda x, y: x * y, left, right)


def cosine_similarity(left: Vector, right: Vector) -> Column:
    """Return the cosine similarity, or null if either vector has zero norm."""
    norm_product = F.sqrt(dot_product(left, left)) * F.sqrt(dot_product(right, right))
    return F.try_divide(dot_product(left, right), norm_product)


def manhattan_distance(left: Vector, right: Vector) -> Column:
    """Return the L1 distance."""
    return _sum_elementwise(lambda x, y: F.abs(x - y), left, right)


def euclidean_distance(left: Vector, right: Vector) -> Column:
    """Return the L2 distance."""
    return F.sqrt(_sum_elementwise(lambda x, y: (x - y) * (x - y), left, right))


def minkowski_distance(left: Vector, right: Vector, order: float = 3.0) -> Column:
    """Return the Lp distance of the given order."""
    return F.pow(
        _sum_elementwise(lambda x, y: F.pow(F.abs(x - y), order), left, right),
        1.0 / order,
    )

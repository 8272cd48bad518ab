"""Vector arithmetic, unrolled per dimension so that it stays within whole-stage codegen."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = Sequence[Column | float]


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the sum of one or more column expressions."""
    return reduce(operator.add, terms)


def vector_from_columns(names: Sequence[str], prefix: str = "") -> list[Column]:
    """Build a vector from the columns ``names``, prepending ``prefix`` to each name."""
    return [F.col(prefix + name) for name in names]


def vector_from_array(array_col: str, length: int) -> list[Column]:
    """Build a vector from an array column, casting each element to double."""
    return [F.expr(f"double({array_col}[{i}])") for i in range(length)]


def dot(a: Vector, b: Vector) -> Column:
    """Return the dot product of two vectors."""
    return sum_columns(x * y for x, y in zip(a, b, strict=True))


def l2_norm(vector: Vector) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector))


def euclidean_distance(a: Vector, b: Vector) -> Column:
    """Return the Euclidean distance between two vectors, without feature scaling."""
    return l2_norm([x - y for x, y in zip(a, b, strict=True)])

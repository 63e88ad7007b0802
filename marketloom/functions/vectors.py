"""Validation and similarity functions for embeddings stored as float arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from marketloom.functions.coerce import is_finite


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check whether the vector is nonzero and has exactly ``dimensions`` elements, all finite and non-null."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # When the search value is absent, array_contains returns null if and only if the array contains a null.
    has_no_null = array_contains(vector, lit(float("inf")).cast("float")).isNotNull()
    is_valid = (
        (size(vector) == dimensions) & (max_abs > 0) & is_finite(max_abs) & has_no_null
    )
    return coalesce(is_valid, lit(False))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def cosine(left: Column, right: Column, dimensions: int) -> Column:
    """Return the cosine similarity of two vectors, or null if either is invalid."""
    similarity = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(
        is_valid_vector(left, dimensions) & is_valid_vector(right, dimensions),
        similarity,
    )

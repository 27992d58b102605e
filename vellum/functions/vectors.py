"""Reading Spark ML vectors as plain arrays, inside the JVM.

A vector column is a user-defined type stored as a struct of
``(type, size, indices, values)``, which ``unwrap_udt`` lays open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_struct(vector: Column) -> Column:
    """The stored form of a vector: type (0 sparse, 1 dense), size, indices, values."""
    return F.unwrap_udt(vector)


def sparse_entries(vector: Column) -> Column:
    """Array of (index, value) structs of a sparse vector's stored entries."""
    v = vector_struct(vector)
    return F.arrays_zip(v["indices"].alias("index"), v["values"].alias("value"))


def first_values(vectors: Column) -> Column:
    """First value of each vector of an array of one-element vectors, as longs."""
    return F.transform(vectors, lambda v: F.get(F.unwrap_udt(v)["values"], 0).cast("long"))

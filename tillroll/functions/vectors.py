"""Column expressions for vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two vector columns in double precision."""
    diffs = F.zip_with(left, right, lambda x, y: x.cast("double") - y)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash for use as a grouping key. Grouping by a raw vector is many times slower."""
    return F.struct(F.xxhash64(F.lit(1), *columns), F.xxhash64(F.lit(2), *columns))


def assert_vector_width(column: str, width: int) -> Column:
    """Return the vector unchanged, failing the job if it is null or its length is not ``width``."""
    width_error = F.raise_error(F.lit(f"{column} must hold vectors of width {width}"))
    return F.when(F.array_size(column) == width, F.col(column)).otherwise(width_error)

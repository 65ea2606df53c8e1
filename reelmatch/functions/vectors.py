"""Column expressions for factor vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmatch.functions.scores import is_finite


def is_valid_vector(features: str, rank: int) -> Column:
    """Check whether an array consists of exactly `rank` finite numbers."""
    return (F.size(features) == rank) & F.coalesce(
        F.forall(features, is_finite), F.lit(False)
    )


def dot(left: str, right: str, rank: int, offset: int = 0) -> Column:
    """Compute the double-precision dot product of `rank` elements starting at `offset`.

    The sum is unrolled because higher-order functions do not support code generation.
    """
    return F.expr(
        " + ".join(
            f"double({left}[{i}]) * double({right}[{i}])"
            for i in range(offset, offset + rank)
        )
    )

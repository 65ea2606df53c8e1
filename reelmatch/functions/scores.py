"""Column expressions for ratings, predictions and prediction errors."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the rating scale, and the minimum rating that counts as relevant (liked).
MIN_RATING = 0.5
MAX_RATING = 5.0
RELEVANCE_THRESHOLD = 4.0

# Doubles of this magnitude have no fractional part, and larger ones can overflow the integer that floor returns.
_MAX_EXACT_INTEGER = 2.0**53


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_in_rating_range(rating: Column | str = "rating") -> Column:
    """Check whether a rating is within the rating scale. Returns false for NaN and null for null."""
    return _to_column(rating).between(MIN_RATING, MAX_RATING)


def is_relevant(threshold: float = RELEVANCE_THRESHOLD) -> Column:
    return F.col("rating") >= threshold


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < float("inf")


def round_score(score: Column | str, digits: int | None = 1) -> Column:
    """Round with ties toward positive infinity, using plain double arithmetic so that results match across engines.

    If `digits` is None, only cast the score to double.
    """
    score = _to_column(score).cast("double")
    if digits is None:
        return score
    shifted = score * 10.0**digits + 0.5
    return (
        F.when(
            F.abs(shifted) < _MAX_EXACT_INTEGER, F.floor(shifted).cast("double")
        ).otherwise(shifted)
        / 10.0**digits
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is zero or null."""
    denominator = _to_column(denominator)
    return F.when(denominator != 0, _to_column(numerator) / denominator).otherwise(0.0)


def weighted_sum(weights: Sequence[float], terms: Sequence[Column | str]) -> Column:
    """Return the weighted sum of `terms`, added from left to right. The weights are not normalised."""
    return reduce(
        operator.add,
        (
            _to_column(term) * weight
            for weight, term in zip(weights, terms, strict=True)
        ),
    )


def squared_error(prediction: Column | str = "prediction") -> Column:
    error = F.col("rating") - _to_column(prediction)
    return error * error


def floor_power_of_ten(count: Column | str) -> Column:
    """Round a positive count down to a power of ten; return 0 for null. Counts digits, as logarithms are inexact."""
    zeros = F.repeat(F.lit("0"), F.length(_to_column(count).cast("string")) - 1)
    return F.coalesce(F.concat(F.lit("1"), zeros).cast("long"), F.lit(0))

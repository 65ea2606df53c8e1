"""Approximate jobs that accept a small, known error in exchange for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import estimates
from reelmatch.operators.ratings import filter_valid_ratings
from reelmatch.plans.inputs import load_current_ratings, read_saved_model
from reelmatch.sources.tables import read_table


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per movie and overall, without deduplicating ratings first."""
    return estimates.approx_distinct_raters(
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    )


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.5% of all submitted ratings, using bounded memory."""
    return estimates.find_heavy_hitters(
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    )


def approx_long_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the number of rated movies per user and raters per movie."""
    return estimates.approx_count_quantiles(
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    )


def approx_strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all strong movie pairs, pruning rarely rated movies that are unlikely to form one."""
    return estimates.likely_strong_pairs(load_current_ratings(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top ten movies under the imported model by scoring a shortlist of candidates."""
    return estimates.shortlisted_top_items(*read_saved_model(spark, data_dir))

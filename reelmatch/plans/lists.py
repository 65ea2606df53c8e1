"""Jobs that build recommendation lists and evaluate the lists shown on the site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators import lists
from reelmatch.operators.catalog import attach_titles
from reelmatch.operators.score_log import get_latest_scores
from reelmatch.plans.inputs import scan_current_ratings
from reelmatch.sources.tables import read_table


def top_scores_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked top-10 list with titles for each model and user from the score log."""
    scores_df = get_latest_scores(
        read_table(spark, data_dir, "score_log")
    ).withColumnRenamed("prediction", "score")
    top_k_df = attach_titles(
        lists.top_k_per_user(scores_df, "score", by=["model"]),
        read_table(spark, data_dir, "movies"),
    )
    nested_df = lists.nest_recommendations(
        top_k_df, ["item_id", "title", "score"], by=["model"]
    )
    candidate_counts_df = scores_df.groupBy("model", "user_id").agg(
        F.count("*").alias("n_candidates")
    )
    return candidate_counts_df.join(nested_df, ["model", "user_id"])


def flatten_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the shown lists into one row per entry, with its rank."""
    entries_df = lists.flatten_lists(
        lists.distinct_lists(read_table(spark, data_dir, "shown_lists"))
    )
    return entries_df.select("list_id", "rank", "user_id", "item_id", "score")


def label_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the movie ids in the shown lists with titles, preserving their order."""
    shown_lists_df = lists.distinct_lists(read_table(spark, data_dir, "shown_lists"))
    return lists.label_lists(shown_lists_df, read_table(spark, data_dir, "movies"))


def shown_list_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for each shown list against the movies its user later rated highly."""
    return lists.judge_shown_lists(
        read_table(spark, data_dir, "shown_lists"),
        scan_current_ratings(spark, data_dir),
    )


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's recommendation count with its rating count to identify underexposed movies."""
    shown_lists_df = read_table(spark, data_dir, "shown_lists")
    movies_df = read_table(spark, data_dir, "movies")
    return lists.exposure(
        shown_lists_df, scan_current_ratings(spark, data_dir), movies_df
    )

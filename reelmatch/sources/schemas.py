"""Declared schemas for all input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, ts bigint",
    "movies": "item_id bigint, title string, genres string",
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, op string, rating double, ts bigint, received_at timestamp"
    ),
    "score_log": (
        "score_id bigint, model string, user_id bigint, item_id bigint, rating double, prediction double,"
        " logged_at timestamp"
    ),
    "shown_lists": (
        "list_id bigint, user_id bigint, shown_at timestamp,"
        " recommendations array<struct<item_id: bigint, score: double>>"
    ),
    "user_vectors": "user_id bigint, features array<float>",
    "movie_vectors": "item_id bigint, features array<float>",
}

LINE_TABLES = ("rating_lines", "movie_lines")

# Maps each CSV layout's header names, in file order, to table column names.
CSV_HEADERS = {
    "ratings": {
        "userId": "user_id",
        "movieId": "item_id",
        "rating": "rating",
        "timestamp": "ts",
    },
    "movies": {"movieId": "item_id", "title": "title", "genres": "genres"},
}


class SchemaError(ValueError):
    """Raised when an input does not have the required columns."""


def get_declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table` and cast them to their declared types."""
    schema = get_declared_schema(table)
    if missing_cols := [name for name in schema.names if name not in df.columns]:
        raise SchemaError(
            f"{table} lacks the columns {missing_cols}; it has {df.columns}"
        )
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])

"""Strict parsing of raw CSV lines. Every line gets a status, and bad lines never fail the job.

All functions take lines as (line_id, file_name, line_no, line), where line 1 of each file is its header.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmatch.functions.fields import strict_cast, strip_quotes, strip_trailing_cr
from reelmatch.functions.scores import is_in_rating_range
from reelmatch.sources.schemas import CSV_HEADERS, get_declared_schema

OK = "ok"

# Candidate column types, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# A catalog field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching time linear on very long lines.
_MOVIE_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_MOVIE_LINE = rf"\A{_MOVIE_FIELD},{_MOVIE_FIELD},{_MOVIE_FIELD}\z"


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") != 1) & ~F.col("line").isin("", "\r"))


def header_names(line: Column) -> Column:
    """Split a header line into column names, removing quotes, spaces, carriage returns and any byte order mark."""
    return F.split(F.translate(line, '\ufeff" \r', ""), ",")


def find_invalid_headers(lines: DataFrame, table: str) -> DataFrame:
    """Return headers that do not list the table's columns in order. Values in those files may be misaligned."""
    return lines.filter(
        (F.col("line_no") == 1)
        & (header_names(F.col("line")) != F.lit(list(CSV_HEADERS[table])))
    )


def _with_rating_fields(lines: DataFrame) -> DataFrame:
    """Add `has_all_fields` and, for each ratings column, its trimmed and unquoted text as `<column>_text`."""
    names = get_declared_schema("ratings").names
    with_fields = lines.withColumn(
        "fields", F.split(strip_trailing_cr("line"), ",", len(names) + 1)
    )
    text_cols = {
        f"{name}_text": strip_quotes(F.trim(F.get("fields", index)))
        for index, name in enumerate(names)
    }
    return with_fields.withColumns(
        {"has_all_fields": F.size("fields") == len(names), **text_cols}
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the typed ratings columns and a `status` to every line, skipping headers and empty lines.

    The status is 'malformed' for a wrong field count or type (all values are then null), 'incomplete' if an id
    or the rating is missing, 'off_scale' if the rating is out of range, or 'ok'.
    """
    schema = get_declared_schema("ratings")
    typed = _with_rating_fields(_data_lines(lines)).withColumns(
        {
            field.name: strict_cast(
                F.col(f"{field.name}_text"), field.dataType.simpleString()
            )
            for field in schema
        }
    )
    type_checks = [
        F.col(f"{name}_text").isNull() | F.col(name).isNotNull()
        for name in schema.names
    ]
    is_well_formed = reduce(operator.and_, type_checks, F.col("has_all_fields"))
    status = (
        F.when(~is_well_formed, "malformed")
        .when(
            F.col("user_id").isNull()
            | F.col("item_id").isNull()
            | F.col("rating").isNull(),
            "incomplete",
        )
        .when(~is_in_rating_range(), "off_scale")
        .otherwise(OK)
    )
    value_cols = [
        F.when(is_well_formed, F.col(name)).alias(name) for name in schema.names
    ]
    return typed.select(*lines.columns, *value_cols, status.alias("status"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add `item_id`, `title`, `genres` and a `status` ('ok' or 'malformed') to every data line."""
    text = strip_trailing_cr("line")
    # A line that does not match yields three empty fields, so its id is null.
    with_fields = _data_lines(lines).withColumns(
        {
            name: F.regexp_extract(text, _MOVIE_LINE, group)
            for group, name in enumerate(("id", "title", "genres"), 1)
        }
    )
    with_id = with_fields.withColumn(
        "item_id", strict_cast(strip_quotes(F.col("id")), "bigint")
    )
    is_valid = F.col("item_id").isNotNull()
    text_cols = [
        F.when(
            is_valid, F.replace(strip_quotes(F.col(name)), F.lit('""'), F.lit('"'))
        ).alias(name)
        for name in ("title", "genres")
    ]
    return with_id.select(
        *lines.columns,
        "item_id",
        *text_cols,
        F.when(is_valid, OK).otherwise("malformed").alias("status"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed rows of the valid lines, with their source line id and file name."""
    return parsed.filter(F.col("status") == OK).drop("line_no", "line", "status")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") != OK)


def infer_rating_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each CSV column in each file, and count its non-null and null values.

    Lines with the wrong number of fields are ignored. A column without values defaults to 'string'.
    """
    is_data_row = (F.col("line_no") != 1) & F.col("has_all_fields")
    widest_index = F.lit(len(INFERRED_TYPES) - 1)
    summaries = []
    for header, name in CSV_HEADERS["ratings"].items():
        text = F.col(f"{name}_text")
        candidates = [
            F.when(strict_cast(text, dtype).isNotNull(), index)
            for index, dtype in enumerate(INFERRED_TYPES[:-1])
        ]
        type_index = F.max(
            F.when(
                is_data_row & text.isNotNull(), F.coalesce(*candidates, widest_index)
            )
        )
        summaries.append(
            F.struct(
                F.lit(header).alias("column_name"),
                F.get(
                    F.lit(list(INFERRED_TYPES)), F.coalesce(type_index, widest_index)
                ).alias("inferred_type"),
                F.count_if(is_data_row & text.isNotNull()).alias("n_values"),
                F.count_if(is_data_row & text.isNull()).alias("n_nulls"),
            )
        )
    per_file = (
        _with_rating_fields(lines)
        .groupBy("file_name")
        .agg(F.array(*summaries).alias("columns"))
    )
    return per_file.select("file_name", F.inline("columns"))

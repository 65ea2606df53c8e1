"""Strict parsing of CSV fields. Casts alone are too lenient: they accept '1e3', 'NaN' or '4d'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"


def strip_trailing_cr(line: Column | str) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def strip_quotes(field: Column) -> Column:
    """Strip one pair of enclosing double quotes, returning null if the result is empty."""
    is_quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    unquoted = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def strict_cast(field: Column, data_type: str) -> Column:
    """Cast to 'int', 'bigint' or 'double'. Return null unless the field is in plain decimal notation and fits."""
    return F.when(
        field.rlike(DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN),
        field.try_cast(data_type),
    )

"""Parse raw text lines into typed rows. Malformed lines are tagged with a ``reason`` instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    desc,
    element_at,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)

from fairsketch.functions.vectors import is_finite_vector

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Possessive quantifiers prevent backtracking, so matching stays linear on lines with thousands of digits.
DECIMAL_FIELD_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+,"
INTEGER_LINE_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


def _trim_line() -> Column:
    return btrim("line", lit(ASCII_WHITE_SPACE))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that they are evaluated only once.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    each line several times. It does not inline generator output.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def parse_points(lines_df: DataFrame, dim: int) -> DataFrame:
    """Parse ``line`` in the format ``x1,...,xd,label``, adding ``features``, ``grp`` and ``reason``.

    Each line is trimmed and split on commas, with no support for quoting. Coordinates must be
    finite decimals. The label is the last field verbatim, so ``1,2, A`` is not in group A.
    ``reason`` is null for valid lines; ``features`` and ``grp`` are null for invalid lines.
    """
    split_df = _with_columns_evaluated_once(
        lines_df,
        _fields=split(_trim_line(), ","),
        _numeric=col("line").rlike(rf"\A(?:{DECIMAL_FIELD_PATTERN}){{{dim}}}+[^,]*+\z"),
    )
    typed_df = _with_columns_evaluated_once(
        split_df,
        _values=when(col("_numeric"), F.slice("_fields", 1, dim).cast("array<double>")),
    )
    is_valid = is_finite_vector("_values", dim)
    reason = (
        when(is_valid, None)
        .when(col("_fields") == array(lit("")), "blank line")
        .when(size("_fields") != dim + 1, f"not {dim + 1} comma-separated fields")
        .when(~col("_numeric"), "a coordinate is not a decimal number")
        .otherwise("a coordinate is too large for a double")
    )
    return typed_df.select(
        *lines_df.columns,
        when(is_valid, col("_values")).alias("features"),
        when(is_valid, element_at("_fields", -1)).alias("grp"),
        reason.alias("reason"),
    )


def infer_dimension(lines_df: DataFrame) -> int:
    """Return the most common number of coordinates per point line, choosing the lowest on a tie."""
    numeric_df = lines_df.where(
        col("line").rlike(rf"\A(?:{DECIMAL_FIELD_PATTERN})++[^,]*+\z")
    )
    dim_counts_df = numeric_df.groupBy(
        (size(split("line", ",")) - 1).alias("dim")
    ).count()
    most_common = dim_counts_df.orderBy(desc("count"), "dim").first()
    if most_common is None:
        raise ValueError("the input has no valid point line")
    return most_common.dim


def parse_items(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` as a signed 64-bit integer, adding ``item`` and ``reason``.

    Surrounding whitespace, a plus sign and leading zeros are allowed. Exactly one of the two columns is null.
    """
    is_integer = col("line").rlike(INTEGER_LINE_PATTERN)
    reason = (
        when(col("item").isNotNull(), None)
        .when(_trim_line() == "", "blank line")
        .when(is_integer, "outside the 64-bit range")
        .otherwise("not an integer")
    )
    return _with_columns_evaluated_once(
        lines_df, item=when(is_integer, col("line").try_cast("bigint"))
    ).withColumn("reason", reason)


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation (``reason`` is null)."""
    return parsed_df.where(col("reason").isNull())


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return parsed_df.where(col("reason").isNotNull())

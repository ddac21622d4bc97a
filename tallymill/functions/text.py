"""Expressions that normalize text for matching and summarize row-level checks as strings."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, nullif, translate, trim, when


def fold(text: Column) -> Column:
    """Trim surrounding spaces and apply Unicode lowercasing, preserving accents and inner whitespace."""
    return lower(trim(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, for identifiers in which other letters must stay distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def concat_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    return nullif(
        concat_ws(
            ",", *[when(condition, name) for name, condition in conditions.items()]
        ),
        lit(""),
    )


def concat_null_names(columns: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the null columns, or null if there are none."""
    return concat_true_names(
        {name: column.isNull() for name, column in columns.items()}
    )

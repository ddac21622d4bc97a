"""Strict CSV parsing for string columns.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. Loads that must
account for every line use these expressions instead. A field must either contain no double quotes or be fully
quoted, with inner quotes doubled. All patterns are possessive to prevent backtracking on long input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_FIELD_IN_FILE = rf'(?:{_QUOTED_FIELD}|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD_IN_FILE = rf"{_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_LINE_END = r"\r?\n"


def split_lines(content: Column) -> Column:
    """Split file content into lines, dropping any leading byte-order mark. Assumes no multiline records."""
    return split(regexp_replace(content, r"\A\x{FEFF}", ""), _LINE_END)


def split_records(content: Column) -> Column:
    """Split file content into records, allowing multiline quoted fields. Return null if quoting is malformed."""
    has_valid_quoting = content.rlike(
        rf"\A{_RECORD_IN_FILE}(?:{_LINE_END}{_RECORD_IN_FILE})*+\z"
    )
    record_pattern = lit(rf"\G(?!\z)({_RECORD_IN_FILE})(?:{_LINE_END}|\z)")
    return when(has_valid_quoting, regexp_extract_all(content, record_pattern, 1))


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. Return null if quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_fields` field and unescape its inner quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )

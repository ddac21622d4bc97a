"""Strict JSON validation and parsing for string columns."""

import uuid
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from tallymill.schemas import Schema, as_struct

# By default Spark's JSON parser rejects very long numbers and strings, and deep nesting.
NO_SIZE_LIMITS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **NO_SIZE_LIMITS,
}

# Field name generated randomly at import time so that it does not collide with input data.
_SENTINEL = f"mark_{uuid.uuid4().hex}"

_WHITESPACE = " \t\r\n"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_ANCHORED_NUMBER_PATTERN = rf"\A{_NUMBER_PATTERN}\z"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Any other first character begins a number.
JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strictly valid JSON value. The result is never null.

    Spark's parsers ignore anything after the first value, so the text is wrapped and parsed twice: once as
    a field value and once as the contents of an array. Any trailing content causes a syntax error in at
    least one of the two.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit('{"text":' + prefix), text, lit(suffix + ',"passed":true}')
        )
        return from_json(wrapped, "passed boolean", _STRICT_OPTIONS)[
            "passed"
        ].isNotNull()

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def json_kind(text: Column) -> Column:
    """Return the JSON type ('object', 'array', 'string', 'number', 'boolean' or 'null'), or null if invalid."""
    first_char = substring(btrim(text, lit(_WHITESPACE)), 1, 1)
    type_cases = [
        when(first_char == char, json_type)
        for char, json_type in JSON_TYPE_BY_FIRST_CHAR.items()
    ]
    return when(is_json(text), coalesce(*type_cases, lit("number")))


def parse_json(text: Column, schema: Schema, strict: bool = False) -> Column:
    """Parse the fields in `schema`. Invalid JSON returns null, or fails the job if `strict` is set.

    Fields with a type mismatch are null. A `string` field accepts any value: strings are decoded, and other
    values are returned as JSON text.
    """
    fallback = when(is_json(text), from_json(text, schema, _STRICT_OPTIONS))
    if strict:
        fallback = fallback.when(text.isNotNull(), raise_error(lit("Invalid JSON")))
    return coalesce(_parse_fast_path(text, as_struct(schema)), fallback)


def parse_json_records(text: Column, field: str, record_schema: Schema) -> Column:
    """Parse the array of records in `field` like `parse_json`, without a malformed record affecting the others.

    Return a struct containing that field, or null for invalid JSON.
    """
    records = transform(
        _extract_array_elements(text, field),
        lambda element: from_json(element, record_schema, _STRICT_OPTIONS),
    )
    fallback = when(is_json(text), struct(records.alias(field)))
    return coalesce(
        _parse_fast_path(
            text, StructType().add(field, ArrayType(as_struct(record_schema)))
        ),
        fallback,
    )


def escape_numbers(text: Column) -> Column:
    """Encode the numbers in an object or array, except plain integers, as sentinel-prefixed strings.

    Spark's parser converts these numbers to doubles even when reading them as strings, which loses precision.
    Parse the escaped text instead, then apply `unescape_numbers` to the resulting strings. Invalid JSON stays invalid.
    """
    skip_pattern = rf'(?:[^"0-9-]++|{_STRING_PATTERN}|(?!-0)-?[0-9]++(?![.eE]))*+'
    return regexp_replace(
        text,
        rf"\G({skip_pattern})({_NUMBER_PATTERN})(?=\s*+[,\]}}])",
        f'$1"{_SENTINEL}$2"',
    )


def unescape_numbers(value: Column) -> Column:
    """Restore the original number literals in a string parsed from `escape_numbers` output."""
    return when(
        value.contains(_SENTINEL),
        regexp_replace(value, f'"?{_SENTINEL}({_NUMBER_PATTERN})"?', "$1"),
    ).otherwise(value)


def is_escaped_number(value: Column) -> Column:
    """Check whether a string parsed from `escape_numbers` output is a single escaped number."""
    return value.startswith(_SENTINEL)


def tokenize_json(valid_json: Column) -> tuple[Column, Column]:
    """Return parallel arrays of the quoted key (or '') and first character of each value and closing bracket, in order."""
    token_pattern = lit(
        rf"(?:({_STRING_PATTERN})\s*+:\s*+)?(?=([^\s,]))(?:{_STRING_PATTERN}|[\[\]{{}}]|[^\s,\]}}]++)"
    )
    return regexp_extract_all(valid_json, token_pattern, 1), regexp_extract_all(
        valid_json, token_pattern, 2
    )


def json_number_equals(text: Column, value: int | Decimal) -> Column:
    """Check whether the text is a JSON number exactly equal to `value`, regardless of notation.

    Comparing doubles checks sign and magnitude; comparing significant digits catches differences beyond double precision.
    """
    trimmed = btrim(text, lit(_WHITESPACE))
    digits = btrim(regexp_replace(trimmed, r"[eE].*|[-.]", ""), lit("0"))
    expected_digits = "".join(map(str, Decimal(value).as_tuple().digits)).strip("0")
    return (
        trimmed.rlike(_ANCHORED_NUMBER_PATTERN)
        & (trimmed.try_cast("double") == float(value))
        & (digits == expected_digits)
    )


def _parse_fast_path(text: Column, schema: StructType) -> Column:
    """Validate and parse the common case, a single object matching `schema`, in one pass. Otherwise return null.

    The text is wrapped in an array and followed by a sentinel element. The sentinel is the second and last
    element only if the text contains exactly one complete value.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_schema = StructType(list(schema)).add(_SENTINEL, "boolean")
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("flaw", "string")
    )
    parsed = from_json(
        wrapped,
        wrapper_schema,
        {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
    )

    def unwrap(result: Column) -> Column:
        elements = result[_SENTINEL]
        is_single_value = (array_size(elements) == 2) & get(elements, 1)[_SENTINEL]
        return when(
            result["flaw"].isNull() & is_single_value,
            get(elements, 0).dropFields(_SENTINEL),
        )

    # Bind the result to a `transform` argument so the JSON is parsed once, however often it is referenced.
    return get(transform(array(parsed), unwrap), 0)


def _extract_array_elements(valid_json: Column, field: str) -> Column:
    """Extract each element of an array field as text.

    Spark unquotes string elements, so a string containing a serialized object could be mistaken for that object.
    These strings are set to null. They are detected as elements with no quotes left after escaped quotes are masked.
    """

    def parse_elements(text: Column) -> Column:
        return from_json(text, f"`{field}` array<string>", _STRICT_OPTIONS)[field]

    without_escaped_quotes = regexp_replace(valid_json, r'\\(\\|"|u0022)', "_")
    return zip_with(
        parse_elements(valid_json),
        parse_elements(without_escaped_quotes),
        lambda text, masked: when(masked.contains('"'), text),
    )

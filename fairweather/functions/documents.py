"""Column expressions for parsing JSON and CSV documents stored in string columns."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    rtrim,
    schema_of_variant,
    to_variant_object,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fairweather.functions.numeric import finite

_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_JSON_WHITESPACE = " \t\r\n"
# End-of-document marker, randomized so that input data cannot spoof it.
_SENTINEL_TOKEN = secrets.token_hex(8)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
# A record cannot start with a line break or with the byte order mark found at the start of some files.
_CSV_RECORD_PATTERN = (
    rf"(?=[^\r\n\uFEFF]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``expr`` so that downstream filters reuse its result instead of re-evaluating it.

    Spark pushes a filter below a projection by inlining the projected expression, but it cannot
    push one below a generator.
    """
    return explode(array(expr))


def parse_json(text: Column, data_type: str) -> Column:
    """Parse a complete JSON document of the given type, returning null if it is truncated, blank or of another type.

    ``from_json`` ignores trailing content and treats some syntax errors as field type mismatches. To catch both,
    the text is wrapped as the first field of a two-field object, whose syntax is validated separately. The second
    field is a checksum of the text, so the input cannot close the object early or inject a field undetected.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"document":'), text, lit(',"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(wrapped, f"document {data_type}, seal bigint", _JSON_OPTIONS)
    # Collectors emit NaN and Infinity literals, which from_json accepts but json_object_keys rejects.
    sanitized = replace(
        replace(wrapped, lit("NaN"), lit("0")), lit("Infinity"), lit("0")
    )
    verified = F.filter(array(parsed), lambda wrapper: wrapper["seal"] == checksum)
    return when(
        array_size(json_object_keys(sanitized)) == 2, get(verified, 0)["document"]
    )


def parse_json_object(text: Column, fallback_schema: str) -> Column:
    """Parse a complete JSON object into a VARIANT in one pass, returning null for other input or trailing content.

    The VARIANT parser stops after the first value, so the text is wrapped in an array and followed by a sentinel.
    It is a single value only if the sentinel is the second element. The parser also rejects NaN and duplicate keys,
    so the rare object-like text that fails falls back to ``parse_json`` with the struct type ``fallback_schema``.
    """

    def unwrap_document(wrapper: Column) -> Column:
        return when(
            get_json_string(wrapper, "$[1]") == _SENTINEL_TOKEN,
            try_variant_get(wrapper, "$[0]", "variant"),
        )

    parsed = transform(
        array(try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL_TOKEN}"]')))),
        unwrap_document,
    )[0]
    has_open_brace = ltrim(text, lit(_JSON_WHITESPACE)).startswith("{")
    has_close_brace = rtrim(text, lit(_JSON_WHITESPACE)).endswith("}")
    return when(
        has_open_brace & has_close_brace,
        coalesce(parsed, to_variant_object(parse_json(text, fallback_schema))),
    )


def get_json_string(document: Column, path: str) -> Column:
    """Extract the value at ``path`` in a VARIANT as a string, returning null if it is missing or null."""
    return try_variant_get(document, path, "string")


def get_json_number(document: Column, path: str) -> Column:
    """Extract the finite number at ``path`` in a VARIANT. Strings and booleans, which Spark would cast, return null."""
    value_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(
        ~value_type.isin("STRING", "BOOLEAN"),
        finite(try_variant_get(document, path, "double")),
    )


def parse_json_records(text: Column, record_type: str) -> Column:
    """Parse a complete JSON array of records. Non-object elements keep their position but have no values."""
    parsed_per_element = transform(
        parse_json(text, "array<string>"), lambda item: from_json(item, record_type)
    )
    return coalesce(parse_json(text, f"array<{record_type}>"), parsed_per_element)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-blank records, preserving line breaks inside quoted fields."""
    records = regexp_extract_all(text, lit(_CSV_RECORD_PATTERN), 0)
    return F.filter(records, lambda record: trim(record) != "")


def csv_fields(line: Column) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")),
        unquote,
    )

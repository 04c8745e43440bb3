"""Conversion between JSON payloads and typed columns.

Ingestion parses leniently: a type mismatch nulls that field and keeps the rest of the message. Downstream
jobs parse strictly: any type mismatch invalidates the message, but missing fields are allowed.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.common import evaluate_once
from fleetwake.functions.times import parse_iso
from fleetwake.schemas import Field, Payload

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_DEFAULTS = {"double": "0D", "int": "0", "boolean": "false", "array<string>": "array()"}
_SCALAR_TYPES = ("double", "int", "boolean")
# Randomized so that a message cannot spoof the wrapper added during parsing.
_SENTINEL = f"s{secrets.token_hex(4)}"
_TEXT_ITEMS = r'(?:\s*+(?:"(?:[^"\\]++|\\.)*+"|null)\s*+,)*+'


def parse_strict_json(json_col: Column, sql_type: str) -> Column:
    """Parse exactly one JSON object into a struct or map, alongside the corrupt-record field ``faulty``.

    ``from_json`` ignores trailing content, so the input is wrapped in a two-element array whose second
    element is a sentinel that only parses if there is no such content. Use :func:`get_parsed_value` to
    unwrap the result. ``faulty`` is non-null if any part of the input does not match ``sql_type``.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    element_type = sql_type.replace("struct<", f"struct<{_SENTINEL}: string, ", 1)
    schema = f"{_SENTINEL} array<{element_type}>, faulty string"
    return F.from_json(
        F.when(F.is_valid_utf8(json_col), wrapped), schema, _STRICT_JSON_OPTIONS
    )


def get_parsed_value(parsed_col: str) -> Column:
    """Extract the value from a :func:`parse_strict_json` column, or null if the JSON was malformed."""
    items = f"{parsed_col}.{_SENTINEL}"
    return F.expr(f"IF(get({items}, 1).{_SENTINEL} IS NOT NULL, {items}[0], NULL)")


def decode_leniently(frame: DataFrame, source: str, payload: Payload) -> DataFrame:
    """Add ``is_object`` and one column per payload field, null if missing or of the wrong type.

    ``source`` names a string or binary column. Field names are case-sensitive, duplicate keys use the
    last value, numbers in string fields are coerced to strings, and unknown fields are ignored.
    """
    # For duplicate keys, the parser keeps an earlier value if the last one has the wrong type, so
    # reparse the few corrupt records with an all-string schema to find the actual last value.
    raw_fields = F.from_json(
        F.col(source).cast("string"),
        ", ".join(f"{field.json_name} string" for field in payload),
    )
    validated_columns = {
        column: F.expr(
            f"IF(_fault IS NULL OR try_cast(_fault.{name} AS {sql_type}) = {column}, {column}, NULL)"
        )
        for name, column, sql_type in payload
        if sql_type in _SCALAR_TYPES
    }
    return (
        _with_fields(frame, source, payload, raw_fields)
        .withColumns(validated_columns)
        .drop("_fault")
    )


def decode_strictly(frame: DataFrame, source: str, payload: Payload) -> DataFrame:
    """Add one column per payload field, ``is_object``, and ``is_readable`` (an object with no type mismatches).

    Numbers, booleans and timestamps are non-nullable, so a key that is present but decodes to null is a mismatch.
    So is an object or array in a string field, or a non-string element in a string array.
    """
    non_nullable = [
        field for field in payload if field.sql_type in (*_SCALAR_TYPES, "timestamp")
    ]
    is_complete = " AND ".join(f"{field.column} IS NOT NULL" for field in non_nullable)
    null_keys = ", ".join(
        f"IF({field.column} IS NULL, '{field.json_name}', NULL)"
        for field in non_nullable
    )
    has_null_value = f"arrays_overlap(json_object_keys(CAST({source} AS string)), array({null_keys}))"
    is_readable = F.expr(
        f"IF(is_object AND _fault IS NULL, {is_complete} OR {has_null_value} IS NOT TRUE, false)"
    )
    is_readable &= ~_is_coerced_to_string(F.col(source).cast("string"), payload)
    return (
        _with_fields(frame, source, payload, F.lit(True))
        .withColumn("is_readable", is_readable)
        .drop("_fault")
    )


def _is_coerced_to_string(json_col: Column, payload: Payload) -> Column:
    """Detect non-string JSON values that the parser coerced to strings. The regexes run only on candidate rows."""
    str_fields = [field for field in payload if field.sql_type == "string"]
    is_candidate = F.expr(
        " OR ".join(f"left({field.column}, 1) IN ('[', '{{')" for field in str_fields)
        or "false"
    )
    is_coerced = F.when(
        is_candidate,
        json_col.rlike(
            rf'"(?:{"|".join(f.json_name for f in str_fields)})"\s*:\s*[\[{{]'
        ),
    )
    for name, column, sql_type in payload:
        if sql_type == "array<string>":
            is_coerced |= F.when(
                F.size(column) > 0,
                json_col.rlike(rf'"{name}"\s*:\s*\[{_TEXT_ITEMS}\s*+[^"n\]]'),
            )
    return is_coerced.eqNullSafe(True)


def decode_valid_rows(frame: DataFrame, source: str, payload: Payload) -> DataFrame:
    """Decode strictly, dropping rows that are not JSON objects or that have a type mismatch."""
    return (
        decode_strictly(frame, source, payload)
        .where("is_readable")
        .drop("is_object", "is_readable")
    )


def decode_trusted(frame: DataFrame, source: str, payload: Payload) -> DataFrame:
    """Decode JSON written by :func:`encode` into one column per field, skipping the cost of validation."""
    parsed = frame.withColumn(
        "_object", F.from_json(F.col(source).cast("string"), _wire_type(payload))
    )
    return parsed.select(*frame.columns, *map(_field_value, payload))


def _with_fields(
    frame: DataFrame, source: str, payload: Payload, error_value: Column
) -> DataFrame:
    """Add the payload fields, ``is_object``, and ``_fault`` (``error_value`` for corrupt records, otherwise null)."""
    parsed = parse_strict_json(F.col(source).cast("string"), _wire_type(payload))
    fields = F.struct(
        *map(_field_value, payload),
        F.expr("_object IS NOT NULL AS is_object"),
        "_fault",
    )
    return (
        frame.withColumns(
            {
                "_parsed": parsed,
                "_fault": F.when(parsed["faulty"].isNotNull(), error_value),
            }
        )
        .withColumn("_object", get_parsed_value("_parsed"))
        .withColumn("_fields", evaluate_once(fields))
        .selectExpr(*frame.columns, "_fields.*")
    )


def _wire_type(payload: Payload) -> str:
    fields = (
        f"{name}: {'string' if sql_type == 'timestamp' else sql_type}"
        for name, _, sql_type in payload
    )
    return f"struct<{', '.join(fields)}>"


def _field_value(field: Field) -> Column:
    if field.sql_type == "timestamp":
        return parse_iso(f"_object.{field.json_name}").alias(field.column)
    return F.expr(f"_object.{field.json_name} AS {field.column}")


def with_defaults(frame: DataFrame, payload: Payload) -> DataFrame:
    """Fill nulls with the read model's defaults: 0 for numbers, false for booleans, and empty arrays."""
    defaults = {
        f.column: _DEFAULTS[f.sql_type] for f in payload if f.sql_type in _DEFAULTS
    }
    return frame.selectExpr(
        *(
            f"coalesce({c}, {defaults[c]}) AS {c}" if c in defaults else c
            for c in frame.columns
        )
    )


def encode(payload: Payload, fraction_digits: int = 3) -> Column:
    """Serialize the payload columns to JSON, omitting nulls. Timestamps are in UTC and truncated, not rounded."""
    fields = ", ".join(f"{field.column} AS {field.json_name}" for field in payload)
    options = {
        "timeZone": "UTC",
        "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{'S' * fraction_digits}XXX",
        "ignoreNullFields": "true",
    }
    return F.to_json(F.expr(f"struct({fields})"), options)

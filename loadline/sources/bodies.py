"""Parse JSON response bodies.

A body is ``{"data": {"<endpoint>": [record, ...]}}``. A number in a string field is preserved
verbatim. Any other type mismatch is parsed as null, as is an array element that is not an object;
sibling fields and elements are unaffected.

``from_json`` alone can't do this: it rewrites ``20060009.0`` as ``2.0060009E7`` and discards a
whole array if one element is malformed. Variant parsing can, but is several times slower. Every
body is therefore tried with ``from_json``, and only irregular ones fall back to variant parsing.

The functions take and return Spark SQL expression strings for use with ``selectExpr``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from loadline.sources.wire import NUMBER, RECORD_FIELDS, TEXT, Field, list_type


def _iter_text_field_names(fields: Sequence[Field]) -> Iterator[str]:
    for field in fields:
        if isinstance(field.type, tuple):
            yield from _iter_text_field_names(field.type)
        elif field.type == TEXT:
            yield field.wire_name


_TEXT_FIELD_NAMES = sorted(
    {
        name
        for fields in RECORD_FIELDS.values()
        for name in _iter_text_field_names(fields)
    }
)

_TEXT_FIELD_PATTERN = f'"(?:{"|".join(_TEXT_FIELD_NAMES)})"'

# These patterns match after a field's colon. Quotes inside JSON strings are escaped, so they can't
# match there. The field name lookbehind is expensive, so it runs only for non-string values.
# It can't match across an escape or repeated whitespace, so those trigger the variant fallback.
_NON_STRING_LOOKAHEAD = r'(?!")(?=\s*+[-\dtf\[{])'
_TEXT_FIELD_LOOKBEHIND = rf"(?<={_TEXT_FIELD_PATTERN}\s?:)"
_AMBIGUOUS_FIELD_LOOKBEHIND = (
    rf'(?<=\s\s:)|(?<=\\u00[4-7]\w{{1,{max(map(len, _TEXT_FIELD_NAMES))}}}"\s?:)'
)
_JSON_NUMBER = r"\s*+(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
# Matches the prefix of a Unicode escape for A-Z, a-z or underscore.
_ESCAPED_LETTER = r"\\u00(?=(?i)[46][1-9a-f]|[57][0-9a]|5f)"

# Both parsers ignore anything after the first value, so a sentinel is appended to detect trailing
# content. Its name is random so that a response body can't spoof it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_NUMBER_TYPES = "'BIGINT', 'DECIMAL', 'DOUBLE'"
_OBJECT_LIST = "array<map<string, variant>>"
# Casting to an array of empty structs gives the array's length without decoding its elements.
_OPAQUE_LIST = "array<struct<>>"


def records(body: str, endpoint: str, fields: Sequence[Field]) -> str:
    """Parse ``data.<endpoint>`` as a typed array, or null for invalid JSON or a missing array."""
    wrapped_body = _marked(_quote_numbers_fast(body))
    value_type = f"struct<data: struct<{endpoint}: {list_type(fields)}>, {_END_SENTINEL}: boolean>"
    from_json_expr = f"""from_json(
        '{{"marked":' || {wrapped_body} || '}}', 'marked array<{value_type}>, irregular string',
        map('columnNameOfCorruptRecord', 'irregular', 'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', 'false'))"""
    typed_records = _cast_records(record_list("document", repr(endpoint)), fields)
    variant_fallback = let(
        "document",
        parse_body(_quote_numbers_full(body)),
        f"if({is_valid_json('document')}, {typed_records}, NULL)",
    )
    is_well_formed = (
        f"attempt.irregular IS NULL AND get(attempt.marked, 1).{_END_SENTINEL}"
    )
    fast_path = f"attempt.marked[0].data.{endpoint}"
    return let(
        "attempt",
        from_json_expr,
        f"if({is_well_formed}, {fast_path}, {variant_fallback})",
    )


def parse_body(body: str) -> str:
    """Parse the body into the variant that other functions expect as ``document``."""
    return f"try_parse_json({_marked(body)})"


def is_valid_json(document: str) -> str:
    """Check whether the body was exactly one JSON value."""
    return f"(try_variant_get({document}, '$[1].{_END_SENTINEL}', 'boolean') IS TRUE)"


def record_count(document: str, endpoint: str) -> str:
    """Return the length of the array at ``data.<endpoint>``, or null if there is no array."""
    return (
        f"bigint(array_size({_extract_data_array(document, endpoint, _OPAQUE_LIST)}))"
    )


def record_list(document: str, endpoint: str) -> str:
    """Extract the array at ``data.<endpoint>`` in the same form as :func:`parse_object_array`."""
    return _extract_data_array(document, endpoint, _OBJECT_LIST)


def parse_object_array(variant: str) -> str:
    """Parse a JSON array of objects into an array of maps. Non-object elements become null."""
    return f"try_variant_get({variant}, '$', '{_OBJECT_LIST}')"


def kind(variant: str) -> str:
    """Get the JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return f"""
        CASE WHEN try_variant_get({variant}, '$', '{_OPAQUE_LIST}') IS NOT NULL THEN 'array'
            WHEN {_type_name(variant)} = 'STRING' THEN 'string'
            WHEN {_type_name(variant)} IN ({_NUMBER_TYPES}) THEN 'number'
            WHEN {_type_name(variant)} = 'BOOLEAN' THEN 'boolean'
            WHEN is_variant_null({variant}) THEN 'null'
            ELSE 'object' END"""


def _cast_records(maps: str, fields: Sequence[Field]) -> str:
    """Cast an array of maps of variants to an array of typed structs."""
    field_exprs = (
        f"{_cast_field(f'item[{f.wire_name!r}]', f)} AS {f.wire_name}" for f in fields
    )
    return f"transform({maps}, item -> struct({', '.join(field_exprs)}))"


def _cast_field(variant: str, field: Field) -> str:
    if isinstance(field.type, tuple):
        return _cast_records(parse_object_array(variant), field.type)
    value = f"try_variant_get({variant}, '$', '{field.type}')"
    valid_types = {TEXT: f"'STRING', {_NUMBER_TYPES}", NUMBER: _NUMBER_TYPES}.get(
        field.type
    )
    return (
        f"if({_type_name(variant)} IN ({valid_types}), {value}, NULL)"
        if valid_types
        else value
    )


def _type_name(variant: str) -> str:
    return f"substring_index(schema_of_variant({variant}), '(', 1)"


def _extract_data_array(document: str, endpoint: str, array_type: str) -> str:
    return f"try_variant_get({document}, '$[0].data', 'map<string, {array_type}>')[{endpoint}]"


def _marked(body: str) -> str:
    return f"""'[' || {body} || ',{{"{_END_SENTINEL}":true}}]'"""


def _quote_numbers_fast(body: str) -> str:
    """Quote numbers in string fields. Add stray quotes to other suspect values to fail parsing."""
    pattern = f":{_NON_STRING_LOOKAHEAD}(?:{_TEXT_FIELD_LOOKBEHIND}(?:{_JSON_NUMBER})?|{_AMBIGUOUS_FIELD_LOOKBEHIND})"
    return f"""regexp_replace({body}, r'{pattern}', ':"$1"')"""


def _quote_numbers_full(body: str) -> str:
    """Quote numbers in string fields, regardless of whitespace or escapes in field names."""
    pattern = rf"({_TEXT_FIELD_PATTERN}\s*+:){_JSON_NUMBER}"
    return f"""regexp_replace({_unescape_letters(body)}, r'{pattern}', '$1"$2"')"""


def _unescape_letters(body: str) -> str:
    """Decode Unicode-escaped ASCII letters and underscores so that field names can be matched."""
    segments = rf"split(replace({body}, r'\\', r'\u005c'), r'{_ESCAPED_LETTER}')"
    decoded = "if(place = 0, piece, string(unhex(left(piece, 2))) || substr(piece, 3))"
    return f"array_join(transform({segments}, (piece, place) -> {decoded}), '')"


def let(name: str, value: str, expr: str) -> str:
    """Bind ``name`` to ``value`` within ``expr``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {expr})[0]"

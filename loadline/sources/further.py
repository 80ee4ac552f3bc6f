"""Extract response fields that are not in the schema, preserving their values verbatim.

Spark's JSON readers reformat numbers and can't distinguish nested JSON from a string containing
JSON. Every string and number in a body is therefore first converted to a tagged string: ``"text"``
becomes ``"|text"`` and ``1.50`` becomes ``"1.50|"``. The tags are stripped after parsing.

The functions take and return Spark SQL expression strings for use in ``selectExpr``.
"""

from __future__ import annotations

from collections.abc import Sequence

from loadline.sources.bodies import let
from loadline.sources.wire import Field

_JSON_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER = rf'"({_JSON_STRING_CONTENT})"|(-?\d[\d.eE+-]*+)'
_TAGGED_TOKEN = rf'"([^"|]++)\|"|(")\|({_JSON_STRING_CONTENT}")'
_ESCAPED_SURROGATE_PAIR = r"\\u(?=D[89AB]..\\uD[C-F])"


def extract_unknown_fields(
    body: str, endpoint: str, known_fields: Sequence[Field]
) -> str:
    """Extract the unknown fields of each record (``own``) and its ``children`` from a valid body.

    Each object yields a map of field name to string, or null if it has no unknown fields. Null
    values are dropped, duplicate keys keep the last value, and arrays and objects are serialized
    as compact JSON.
    """
    tagged_body = f"""regexp_replace({body}, r'{_STRING_OR_NUMBER}', '"$2|$1"')"""
    parsed_body = (
        f"from_json({tagged_body}, '`|data` struct<`|{endpoint}`: array<string>>')"
    )
    children = "CAST(NULL AS array<map<string, string>>)"
    for field in known_fields:
        if isinstance(field.type, tuple):
            parsed_record = f"from_json(record, '`|{field.wire_name}` array<string>')"
            child_fields = _exclude_known_fields("child", field.type)
            children = f"transform({parsed_record}.`|{field.wire_name}`, child -> {child_fields})"
    unknown_fields = f"struct({_exclude_known_fields('record', known_fields)} AS own, {children} AS children)"
    return f"transform({parsed_body}.`|data`.`|{endpoint}`, record -> {unknown_fields})"


def _exclude_known_fields(tagged_object: str, known_fields: Sequence[Field]) -> str:
    known_keys = ", ".join(f"'|{field.wire_name}'" for field in known_fields)
    is_last_occurrence = (
        "NOT array_contains(slice(pairs.key, place + 2, size(pairs)), pair.key)"
    )
    is_unknown = f"pair.key NOT IN ({known_keys}) AND pair.value IS NOT NULL AND {is_last_occurrence}"
    unknown_entries = let(
        "pairs",
        f"map_entries(from_json({tagged_object}, 'map<string, string>'))",
        f"filter(pairs, (pair, place) -> {is_unknown})",
    )
    untagged_entries = f"transform(chosen, pair -> struct(substr(pair.key, 2), {_untag_value('pair.value')}))"
    return let(
        "chosen",
        unknown_entries,
        f"if(size(chosen) > 0, map_from_entries({untagged_entries}), NULL)",
    )


def _untag_value(value: str) -> str:
    nested_json = _unescape_surrogate_pairs(
        f"regexp_replace({value}, r'{_TAGGED_TOKEN}', '$1$2$3')"
    )
    return f"""
        CASE WHEN startswith({value}, '|') THEN substr({value}, 2)
            WHEN endswith({value}, '|') THEN rtrim('|', {value})
            ELSE {nested_json} END"""


def _unescape_surrogate_pairs(json_expr: str) -> str:
    """Unescape the surrogate pairs that Spark writes for non-BMP Unicode characters."""
    # Compact JSON has no newlines, so a newline is a safe placeholder for an escaped backslash.
    segments = (
        rf"split(replace({json_expr}, r'\\', '\n'), r'{_ESCAPED_SURROGATE_PAIR}')"
    )
    character = "decode(unhex(left(piece, 4) || substr(piece, 7, 4)), 'UTF-16BE')"
    decoded = f"if(number = 0, piece, {character} || substr(piece, 11))"
    joined = f"array_join(transform({segments}, (piece, number) -> {decoded}), '')"
    return rf"replace({joined}, '\n', r'\\')"

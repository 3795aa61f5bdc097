"""Strict JSON parsing that preserves each value's JSON type.

Values are read as variants, so `5`, `5.0`, `"5"` and `true` stay distinguishable, and a type
mismatch invalidates one field rather than the whole row.
"""

from collections.abc import Iterable

from cartcast.functions.arrays import let, prefix_scan
from cartcast.functions.sql import struct, text

_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)

# Matches a string (with its trailing colon if it is a key), a brace, or the text between them.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+(?:"(?:\s*+:)?)?|[{}]|[^"{}]++'

# For each Spark type, the variant types accepted without coercion.
_ACCEPTED_VARIANT_TYPES = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "bigint": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DOUBLE|DECIMAL)'",
    "array<string>": "IN ('ARRAY<STRING>', 'ARRAY<VOID>')",
}


def parse_object(document: str, keys: Iterable[str]) -> str:
    """Parse top-level `keys` into a struct of variants; null unless the input is one JSON object.

    Duplicate keys resolve to the last value at any depth. Variants reject duplicate keys, so a
    nested document that fails to parse is retried once with the overridden keys renamed.
    """
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    fallback = let(
        "renamed",
        _rename_duplicate_keys(document),
        _parse_full_document("renamed", fields),
    )
    is_nested = f"locate('{{', {document}, locate('{{', {document}) + 1) > 0"
    return f"coalesce({_parse_full_document(document, fields)}, if({is_nested}, {fallback}, NULL))"


def _parse_full_document(document: str, fields: str) -> str:
    """Parse a JSON object, returning null if it is malformed or has trailing content.

    Spark's parser ignores everything after the first value. The document is therefore wrapped in
    an envelope ending with the document's checksum, which the parser reaches only if nothing but
    whitespace follows the object.
    """
    schema = text(f"items array<struct<{fields}>>, seal bigint, corrupt string")
    checksum = f"xxhash64({document})"
    envelope = (
        f"""concat('{{"items":[', {document}, '],"seal":', string({checksum}), '}}')"""
    )
    is_valid = f"parsed.corrupt IS NULL AND parsed.seal = {checksum} AND size(parsed.items) = 1"
    parsed = f"from_json({envelope}, {schema}, {_OPTIONS})"
    return let("parsed", parsed, f"if({is_valid}, parsed.items[0], NULL)")


def _rename_duplicate_keys(document: str) -> str:
    """Add a prefix to each key that is overridden by a later duplicate in the same object.

    Sorting by depth and position places every key after its object's opening brace. Only string
    contents change, so invalid JSON remains invalid.
    """
    key_name = "get_json_object('[' || left(mark.token, length(mark.token) - 1) || ']', '$[0]')"
    token_struct = struct(depth="depths[i]", place="i", token="token")
    is_key = """startswith(mark.token, '"') AND endswith(mark.token, ':')"""
    indexed_tokens = f"transform(tokens, (token, i) -> {token_struct})"
    structural_tokens = (
        f"filter({indexed_tokens}, mark -> mark.token = '{{' OR {is_key})"
    )
    key_struct = struct(key=f"objects[i] || ':' || {key_name}", place="mark.place")
    bindings = {
        "tokens": f"regexp_extract_all({document}, {text(_TOKEN_PATTERN)}, 0)",
        "depths": prefix_scan(
            "transform(tokens, token -> int(token = '{') - int(token = '}'))"
        ),
        "marks": f"sort_array({structural_tokens})",
        "objects": prefix_scan("transform(marks, mark -> int(mark.token = '{'))"),
        "named": f"sort_array(transform(marks, (mark, i) -> {key_struct}))",
        "overridden": "filter(named, (entry, i) -> entry.key = get(named, i + 1).key).place",
    }
    prefixed = f"""concat('"', xxhash64({document}, i), substring(token, 2))"""
    renamed = f"if(array_contains(overridden, i), {prefixed}, token)"
    result = f"array_join(transform(tokens, (token, i) -> {renamed}), '')"
    for name, value in reversed(bindings.items()):
        result = let(name, value, result)
    return result


def is_absent(value: str) -> str:
    """Check for a missing key or a JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def typed(value: str, spark_type: str) -> str:
    """Extract a variant as `spark_type`, or null if it is absent or has a different JSON type."""
    type_matches = f"schema_of_variant({value}) {_ACCEPTED_VARIANT_TYPES[spark_type]}"
    return f"if({type_matches}, try_variant_get({value}, '$', '{spark_type}'), NULL)"


def is_truthy(value: str) -> str:
    """Check that a value is not absent, false, zero, or an empty string, array or object."""
    falsy = """('null', 'false', '""', '[]', '{}')"""
    is_zero = f"{typed(value, 'double')} <=> 0D"
    return (
        f"({value} IS NOT NULL AND to_json({value}) NOT IN {falsy} AND NOT ({is_zero}))"
    )

"""Parsing and formatting of RFC 4180 fields within a single CSV line.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files.
Ingestion needs strict quoting and per-file headers, so lines are split here instead.
"""

from cartcast.functions.sql import matches, text

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip_carriage_return(line: str) -> str:
    return f"if(endswith({line}, chr(13)), left({line}, length({line}) - 1), {line})"


def strip_byte_order_mark(line: str) -> str:
    return (
        f"if(startswith({line}, {text(_BYTE_ORDER_MARK)}), substr({line}, 2), {line})"
    )


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {text(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")}
            THEN transform({raw_fields}, f -> {unquoted})
    END"""


def has_unclosed_quote(line: str) -> str:
    """Check whether the line ends inside a quoted field."""
    unclosed_field = '"(?:[^"]++|"")*+'
    return matches(line, f'(?:(?:{unclosed_field}"|(?!"))[^,]*+,)*+{unclosed_field}')


def format_csv_field(value: str, spark_type: str) -> str:
    """Format a number, boolean or string as a CSV field, quoted if needed. Null becomes empty."""
    if spark_type != "string":
        return f"coalesce(string({value}), '')"
    needs_quotes = " OR ".join(f"contains({value}, {text(char)})" for char in ',"\r\n')
    quoted = f"""concat('"', replace({value}, '"', '""'), '"')"""
    return f"coalesce(if({needs_quotes}, {quoted}, {value}), '')"

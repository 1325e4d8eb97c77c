"""Strict RFC 4180 validation and field splitting for a single CSV record.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting, so it can
neither read files with differing headers nor identify lines to reject. All regex quantifiers here
are possessive, so matching takes linear time and constant stack space on records of any length.
"""

from featurecast.functions.sql import string

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_BARE_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|{_BARE_TEXT})"?+,'
_BYTE_ORDER_MARK = "\\A\ufeff"


def strip_byte_order_mark(record: str) -> str:
    """Remove the leading byte order mark (BOM), if any, from a file's first record."""
    return f"regexp_replace({record}, {string(_BYTE_ORDER_MARK)}, '')"


def is_well_quoted(record: str) -> str:
    """Check for no unclosed quotes, quotes in unquoted fields, or text after a closing quote."""
    return f"(NOT {_has_quote(record)} OR {record} RLIKE {string(_RECORD)})"


def split_escaped_fields(record: str) -> str:
    """Split a well-quoted record into fields, dropping outer quotes. Inner quotes stay doubled."""
    matches = (
        f"regexp_extract_all(concat({record}, ','), {string(_FIELD_AND_COMMA)}, 1)"
    )
    return f"if({_has_quote(record)}, {matches}, split({record}, ','))"


def has_more_fields(record: str, max_fields: str) -> str:
    """Check whether a well-quoted record has more than ``max_fields`` fields.

    Counting commas first avoids splitting most records.
    """
    n_commas = f"octet_length({record}) - octet_length(replace({record}, ',', ''))"
    return f"if({n_commas} < {max_fields}, false, size({split_escaped_fields(record)}) > {max_fields})"


def unescape_field(field: str) -> str:
    """Unescape the doubled quotes in a field returned by ``split_escaped_fields``."""
    return f"""replace({field}, '""', '"')"""


def _has_quote(record: str) -> str:
    return f"""contains({record}, '"')"""

"""Parsing and normalization of whitespace, missing values, numbers and column names in raw text."""

from featurecast.functions.sql import string, string_list

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain cast is too lenient: it accepts "12d", "0x1p3" and "NAN" as numbers.
_NUMERAL = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\s*+\z"
)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Plain ``trim`` only removes spaces."""
    return f"btrim({text}, {string(WHITE_SPACE)})"


def marker_as_null(text: str) -> str:
    """Replace missing-value markers with null. Matching is case- and whitespace-sensitive."""
    return f"if({text} IN ({string_list(MISSING_MARKERS)}), NULL, {text})"


def parse_double(text: str) -> str:
    """Parse a decimal number or infinity as a double, returning null for any other text."""
    return f"if({text} RLIKE {string(_NUMERAL)}, try_cast({text} AS DOUBLE), NULL)"


def normalize_name(text: str) -> str:
    """Strip and lowercase a column name stored as a value, replacing spaces with underscores."""
    return f"replace(lower({strip_whitespace(text)}), ' ', '_')"

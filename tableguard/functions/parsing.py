"""Strict parsing of strings into typed values.

Spark's built-in casts trim spaces and accept formats such as ``2024-03`` or ``1e2``. Here a string
must match the expected format exactly; anything else returns null instead of raising an error.
"""

from tableguard.functions.predicates import matches

_INTEGER = "[+-]?[0-9]+"

# Regex for the accepted input format of each type.
_TYPE_PATTERNS = {
    "tinyint": _INTEGER,
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _INTEGER + r"(\.[0-9]{1,2})?",
    "date": "[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}",
}


def parse_text(text: str, data_type: str, width: int | None = None) -> str:
    """Parse a string as ``data_type``, returning null if it is malformed, overflows or exceeds ``width``."""
    if data_type == "string":
        return text if width is None else f"IF(length({text}) <= {width}, {text}, NULL)"
    pattern = _TYPE_PATTERNS.get(data_type.partition("(")[0])
    if pattern is None:
        raise ValueError(f"text cannot be converted to {data_type}")
    return f"IF({matches(text, pattern)}, try_cast({text} AS {data_type}), NULL)"

"""Positional parsing of log lines.

Lines look like JSON but are parsed as comma-separated ``name:value`` tokens, with values mapped to
fields by position only. This handles a log file's brackets and trailing commas without parsing
the whole file. The trade-off is that values cannot contain commas or colons.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.times import checked_timestamp

# Characters stripped from anywhere in a line: brackets, braces, double quotes and spaces.
_FRAMING = r'[\[\]{}" ]+'

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_TOKEN = "[^,:]*+:[^,:]++:*+"
_WELL_FORMED = rf"\A{_TOKEN}(?:,{_TOKEN}){{3,}}+(?=,*+\z)"
_FOUR_TOKENS = r"\A(?:[^,]*+,){3},*+[^,]"
_INTEGER = r"\A[+-]?[0-9]++\z"

# Fast path: nearly all lines have this format, and direct extraction is several times faster.
_CANONICAL_LINE = (
    r'\A\[?\{"unix_time": [1-9][0-9]*+, "category_id": [1-9][0-9]*+, '
    r'"ip": "[0-9.]++", "type": "[a-z]++"\}[,\]]?\z'
)


def _strip_framing(line: Column | str) -> Column:
    return F.regexp_replace(line, _FRAMING, "")


def _tokens(line: Column | str) -> Column:
    """Return a line's tokens as a comma-separated string, or an empty string if it is malformed."""
    return F.regexp_extract(_strip_framing(line), _WELL_FORMED, 0)


def is_canonical(line: Column | str) -> Column:
    """Check whether a line is in the canonical format, where positional and JSON parsing agree."""
    return F.rlike(line, F.lit(_CANONICAL_LINE))


def field_values(line: Column | str) -> Column:
    """Extract a line's values in order.

    Returns an empty array unless the line has four or more tokens with one value each.
    """
    fast_path = F.array(
        _extract_between(line, " ", ",", 1),
        _extract_between(line, " ", ",", 2),
        _extract_between(line, '"', '"', 8),
        _extract_between(line, '"', '"', 12),
    )
    fallback = F.regexp_extract_all(_tokens(line), F.lit(":([^,:]++)"), 1)
    return F.when(is_canonical(line), fast_path).otherwise(fallback)


def _extract_between(
    line: Column | str, start_delim: str, end_delim: str, n: int
) -> Column:
    """Extract the text between the nth ``end_delim`` and the last ``start_delim`` before it."""
    return F.substring_index(F.substring_index(line, end_delim, n), start_delim, -1)


def field_layout(line: Column | str) -> Column:
    """Return a line's comma-separated field names, or an empty string if it is malformed."""
    return F.regexp_replace(_tokens(line), ":[^,]*+", "")


def has_four_tokens(line: Column | str) -> Column:
    """Check whether a line has enough tokens for an event, even if they are malformed."""
    return _strip_framing(line).rlike(_FOUR_TOKENS)


def _parse_integer(text: Column, sql_type: str) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))


def event_columns(values: Column | str) -> dict[str, Column]:
    """Build the four event columns from a line's values. Invalid numbers become null."""
    return {
        "unix_time": checked_timestamp(_parse_integer(F.get(values, 0), "bigint")),
        "category_id": _parse_integer(F.get(values, 1), "int"),
        "ip": F.get(values, 2),
        "type": F.get(values, 3),
    }

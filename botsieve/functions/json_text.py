"""ASCII-only JSON serialization, and JSON parsing that is stricter than Spark's default."""

import json
import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that need no escaping: printable ASCII except the double quote and backslash.
_UNESCAPED_CHAR = r"[ !#-\[\]-~]"

# Characters with a two-character JSON escape sequence.
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.?)*+"?|[\[\]{}])', re.DOTALL)
# Maximum number of characters in a decimal 64-bit integer.
_MAX_INTEGER_LENGTH = 20


def json_string(text: Column) -> Column:
    """Encode text as a quoted JSON string, escaped to contain only printable ASCII."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s){_UNESCAPED_CHAR}++|."), 0)
    escaped = F.array_join(F.transform(pieces, _escape), "")
    body = F.when(text.rlike(rf"\A{_UNESCAPED_CHAR}*+\z"), text).otherwise(escaped)
    return F.concat(F.lit('"'), body, F.lit('"'))


def _escape(piece: Column) -> Column:
    """Escape one special character, or return a run of safe characters unchanged."""
    result = F.when(piece.rlike(_UNESCAPED_CHAR), piece)
    for character, escape in _SHORT_ESCAPES.items():
        result = result.when(piece == character, escape)
    utf16_hex = F.lower(F.hex(F.encode(piece, "UTF-16BE")))
    return result.otherwise(F.regexp_replace(utf16_hex, "....", r"\\u$0"))


def json_object(members: Mapping[str, Column]) -> Column:
    """Build a JSON object from JSON-encoded values, preserving key order and nulls."""
    parts = []
    for name, value in members.items():
        parts.append(F.lit(f', "{name}": ' if parts else f'{{"{name}": '))
        parts.append(F.coalesce(value.cast("string"), F.lit("null")))
    return F.concat(*parts, F.lit("}"))


def read_members(text: Column, names: Sequence[str]) -> Column:
    """Parse the named members of the leading JSON object in ``text`` into a struct of variants.

    The result is only reliable where :func:`is_single_object` is true.
    """
    schema = ", ".join(
        [*(f"{name} VARIANT" for name in names), f"{_CORRUPT_RECORD_COLUMN} STRING"]
    )
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_single_object(text: Column, members: Column) -> Column:
    """Check whether ``text``, already parsed into ``members``, is exactly one valid JSON object.

    Spark ignores trailing content after the first value. There is none if the final closing brace
    is the only one, or if the object fails to parse without it.
    """
    body = F.btrim(text, F.lit(" \t\r\n"))
    unclosed = F.left(body, F.length(body) - 1)
    needs_last_brace = (
        ~unclosed.contains("}")
        | read_members(unclosed, [])[_CORRUPT_RECORD_COLUMN].isNotNull()
    )
    return (
        body.startswith("{")
        & body.endswith("}")
        & members[_CORRUPT_RECORD_COLUMN].isNull()
        & needs_last_brace
    )


def member_of_type(member: Column, sql_type: str) -> Column:
    """Return a variant's value if its type is ``sql_type`` (``BIGINT`` or ``STRING``), else null."""
    return F.when(F.schema_of_variant(member) == sql_type, member.try_cast(sql_type))


def project_members(text: Column, names: Sequence[str]) -> Column:
    """Project a valid JSON object to the named members. Return null for any other input.

    Spark's parser fails on oversized numbers and keys, deep nesting, and duplicate keys inside a
    value, even in unused members. This Python UDF has no such limits.
    """

    @F.arrow_udf("string")
    def project_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _project_json(text, names) for text in texts.to_pylist()],
            pa.string(),
        )

    return project_batch(text)


def _project_json(text: str, names: Sequence[str]) -> str | None:
    """Project one JSON object to ``names``, or return None if ``text`` is not a valid object.

    To avoid recursion, each nested value is validated at its closing bracket and replaced by null.
    """
    stack = [[]]
    try:
        for token in _STRING_OR_BRACKET.split(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse_flat_json(stack.pop())
                stack[-1].append(" null ")
        parsed = _parse_flat_json(stack[0] + stack[1]) if len(stack) == 2 else None
    except ValueError:
        return None
    return (
        json.dumps({name: parsed.get(name) for name in names})
        if type(parsed) is dict
        else None
    )


def _parse_flat_json(tokens: list[str]) -> object:
    """Parse JSON tokens, mapping floats and oversized integers to None.

    ``parse_constant=int`` rejects NaN, Infinity and -Infinity.
    """
    return json.loads(
        "".join(tokens),
        parse_int=lambda digits: (
            int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else None
        ),
        parse_float=lambda digits: None,
        parse_constant=int,
    )

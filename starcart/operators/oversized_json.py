"""Trim valid JSON to fit the nesting depth and token length limits of Spark's parser.

Values nested too deeply are validated and replaced with null, and oversized strings are replaced with their digest.
No star schema column can hold a value of that depth or size, so the document still loads normally.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each limit is safely below the parser's own. Text shorter than MAX_NUMBER_LENGTH cannot exceed any parser limit.
MAX_NUMBER_LENGTH = 900
_MAX_KEY_LENGTH = 24_000
_MAX_STRING_LENGTH = 9_000_000
_MAX_DEPTH = 200

_TOKEN_PATTERN = re.compile(
    rf'("(?:[^"\\]++|\\.)*+"?)(?=(\s*:)?)|[\[\]{{}}]|-?[0-9][0-9.eE+-]{{{MAX_NUMBER_LENGTH},}}'
)


def trim_oversized_json(text: Column) -> Column:
    """Return trimmed, unparsed JSON, or null if `text` is null, within all limits or invalid in an oversized part."""

    def trim_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [text and _trim_if_valid(text) for text in texts.to_pylist()], pa.string()
        )

    return arrow_udf(trim_batch, "string")(make_valid_utf8(text))


def _trim_if_valid(text: str) -> str | None:
    try:
        trimmed = _trim_json(text)
    except (ValueError, IndexError):
        return None
    return None if trimmed == text else trimmed


def _trim_json(text: str) -> str:
    parts, bracket_stack, position = [], [], 0
    for match in _TOKEN_PATTERN.finditer(text):
        token, string_literal, colon = match[0], *match.groups()
        parts += text[position : match.start()], token
        position = match.end()
        if token in ("[", "{"):
            bracket_stack.append(len(parts) - 1)
        elif token in ("]", "}"):
            start = bracket_stack.pop()
            if bracket_stack and len(bracket_stack) % _MAX_DEPTH == 0:
                _validate_json("".join(parts[start:]))
                parts[start:] = [" null "]
        elif not string_literal:
            _validate_json(token)
            parts[-1] = repr(
                max(min(float(token), sys.float_info.max), -sys.float_info.max)
            )
        elif len(string_literal) > (_MAX_KEY_LENGTH if colon else _MAX_STRING_LENGTH):
            _validate_json(string_literal)
            parts[-1] = (
                f'"sha256:{hashlib.sha256(string_literal.encode()).hexdigest()}"'
            )
    return "".join(parts) + text[position:]


def _validate_json(value: str) -> None:
    """Raise ValueError unless `value` is strict JSON. `parse_constant=int` rejects NaN and Infinity."""
    json.loads(value, parse_constant=int, parse_int=str, parse_float=str)

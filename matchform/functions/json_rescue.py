"""Fallback parsing for JSON that Spark's parser rejects.

Spark rejects some valid documents: those with duplicate keys in an object, an extremely long key,
number or string, or extremely deep nesting. This module validates such documents in Python and
rewrites them to fit those limits, so Spark can parse them as usual.
"""

import json
import math
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# No declared field is nested this deeply.
_MAX_DEPTH = 64
# Slightly below the string and key length limits of Spark's parser.
_MAX_STRING_LENGTH = 19_000_000
_MAX_KEY_LENGTH = 49_000
_MAX_INTEGER_DIGITS = 38
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def sanitize_json(body: Column) -> Column:
    """Rewrite a JSON body so Spark can parse it; return null for invalid JSON."""

    @F.arrow_udf("string")
    def sanitize_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(map(reduced_json, bodies.to_pylist()), pa.string())

    return sanitize_batch(body)


def reduced_json(text: str | None) -> str | None:
    """Sanitize a single string for ``sanitize_json``. Duplicate keys keep their last value.

    Oversized values become null and oversized keys are dropped; the rest of the body is preserved.
    """

    def sanitize(value):
        if isinstance(value, dict):
            return {
                key: sanitize(child)
                for key, child in value.items()
                if len(key) <= _MAX_KEY_LENGTH
            }
        if isinstance(value, list):
            return [sanitize(child) for child in value]
        too_long = isinstance(value, str) and len(value) > _MAX_STRING_LENGTH
        return None if too_long or value in (math.inf, -math.inf) else value

    try:
        return (
            None
            if text is None
            else json.dumps(sanitize(_parse_with_depth_limit(text)))
        )
    except ValueError:
        return None


def _parse_with_depth_limit(text: str):
    """Parse JSON of any depth. Content past ``_MAX_DEPTH`` is validated separately and dropped."""
    stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth == _MAX_DEPTH * len(stack):
                stack[-1].append(f"{text[offset : token.start()]}[]")
                stack.append([])
                offset = token.start()
        elif token[0] in ("]", "}"):
            if len(stack) > 1 and depth == _MAX_DEPTH * (len(stack) - 1):
                _load("".join(stack.pop()) + text[offset : token.end()])
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("unbalanced brackets")
    return _load("".join(stack[0]) + text[offset:])


def _load(text: str):
    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= _MAX_INTEGER_DIGITS else float(digits)

    def reject_constant(name: str):
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_int=parse_integer, parse_constant=reject_constant)

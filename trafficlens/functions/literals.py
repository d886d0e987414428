"""Text of Python literals to JSON text, without evaluating it.

Every rewrite passes over quoted strings as a whole, so what stands inside quotes stays as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
# The written wall-clock time without its zone; the zone has at most one pair of brackets.
DATETIME_CALL = r"datetime\.datetime\(\s*([0-9][0-9,\s]*?)\s*(?:,\s*tzinfo\s*=\s*[A-Za-z_.]+(?:\([^()]*\))?)?\s*\)"
# First character, pattern and JSON text of what else the two notations write differently.
REWRITES = (
    ("N", r"None\b", "null"),
    ("T", r"True\b", "true"),
    ("F", r"False\b", "false"),
    (",", r",(?=\s*[}\]])", ""),
)
HEX_ESCAPE = r"(?s)\G((?:[^\\]++|\\[^x])*+)\\x([0-9a-fA-F]{2})"
# Texts without a match need none of these.
DIFFERENT = r"""(?<!['"\w])(?:None|True|False)\b|,\s*[}\]]|\\x"""

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "allowNonNumericNumbers": "true"}


def _rewritten(text: Column, first: str, pattern: str, json: str) -> Column:
    """Replace what matches ``pattern`` outside quotes; it starts with the character ``first``."""
    test = pattern.replace("([0-9]", "(?:[0-9]")  # its group must stay the second one
    return F.regexp_replace(text, rf"(?s)\G((?:[^'\"{first}]++|{STRING}|(?!{test}){first})*+){pattern}", "$1" + json)


def literal_to_json(text: Column) -> Column:
    """JSON, to be read with ``JSON_OPTIONS``, for the text of a Python literal.

    ``datetime.datetime(...)`` becomes an array of its numbers.
    """
    dated = _rewritten(text, "d", DATETIME_CALL, "[$2]")
    whole = dated
    for rewrite in REWRITES:
        whole = _rewritten(whole, *rewrite)
    return F.when(text.rlike(DIFFERENT), F.regexp_replace(whole, HEX_ESCAPE, r"$1\\u00$2")).otherwise(dated)

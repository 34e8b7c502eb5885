"""Checks of JSON texts, exact and at any length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader is lenient by default; these options hold it to the standard.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BROKEN = "broken"


def _is_sound(text: Column) -> Column:
    """Whether a text begins with a sound JSON object; what follows it is not read."""
    options = STRICT | {"columnNameOfCorruptRecord": _BROKEN}
    return F.coalesce(F.from_json(text, f"{_BROKEN} string", options)[_BROKEN].isNull(), F.lit(False))


def is_json_object(name: str) -> Column:
    """Whether a text column holds exactly one JSON object and nothing else.

    The text is put in place of an array's element and of an object's value. Only
    one whole value fits both: a text that closes one of them early, or goes on
    after its value, breaks the other.
    """
    text = F.col(name)
    fits = [_is_sound(F.concat(F.lit(before), text, F.lit(after))) for before, after in (('{"v":[', "]}"), ('{"v":', "}"))]
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & fits[0] & fits[1]

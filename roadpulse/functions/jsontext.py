"""Strict JSON checks built on Spark's JSON reader.

A body counts as JSON only when, after leading white space, it begins with one
complete JSON object; any text after that object is allowed. Single-quoted
text and bare NaN/Infinity are not JSON, so those reader leniencies are off.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TEXT_MAP = MapType(StringType(), StringType())


_CORRUPT = "_corrupt"
_CHECK = {**STRICT, "columnNameOfCorruptRecord": _CORRUPT}


def is_json_object(text: Column) -> Column:
    """True when the text begins with one complete JSON object (strictly:
    double quotes, no NaN, no leading zeros); text after it is allowed.

    Parses against a schema holding only the corrupt-record column, so the
    reader tokenizes the whole object without materializing any value.
    """
    parsed = F.from_json(text, StructType([StructField(_CORRUPT, StringType())]), _CHECK)
    return F.coalesce(parsed.isNotNull() & parsed.getField(_CORRUPT).isNull(), F.lit(False))


def parse_checked(text: Column, schema: StructType) -> tuple[Column, Column]:
    """Strict ``from_json`` of ``schema`` plus whether the text begins with one
    complete JSON object, in one pass for well-formed text.

    The reader flags a record when the text is malformed and also when a
    field does not fit its type (keeping the other fields); only flagged
    records are checked again, so clean records are tokenized once.
    """
    full = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType())])
    parsed = F.from_json(text, full, _CHECK)
    ok = (F.when(parsed.isNull(), F.lit(False))
          .when(parsed.getField(_CORRUPT).isNull(), F.lit(True))
          .otherwise(is_json_object(text)))
    return parsed, ok


def nothing_after_object(text: Column) -> Column:
    """Whether only white space follows the JSON object that a text begins with.

    With one more pair behind it inside an object, anything else would break
    that object, close it early or add a third pair. Text made to look like the
    added pair cannot also stand in an array.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"first":'), text, F.lit(',"_behind":0}')))
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce((keys == F.array(F.lit("first"), F.lit("_behind"))) & (~text.contains("_behind") | in_array), F.lit(False))


def finite_or_null(x: Column) -> Column:
    """Drop NaN and infinities that the reader accepts from quoted strings."""
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)

"""Parse text that must contain exactly one JSON array of objects.

Spark's multi-line JSON reader is unsuitable here. It ignores any content after the first value in
a file, and it either reformats numbers or re-reads storage to get the original text of each one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Spark accepts these non-standard JSON extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Each match is anchored to the end of the previous one and skips whole strings, so digits in a string never match.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,}}\]])'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def with_json_objects(
    df: DataFrame, text_col: str, fields: Iterable[str], output_col: str
) -> DataFrame:
    """Parse the JSON array of objects in `text_col` into `output_col`, reading `fields` as strings.

    Blank text yields an empty array, and any other input that is not an array of objects yields null.
    Keys are case-sensitive, and numbers keep their original formatting.
    """
    fields = list(fields)
    # The sentinel is parsed as the second element only if the preceding text is exactly one complete JSON value.
    sentinel_key = f"end_{uuid.uuid4().hex}"
    quoted_json = F.regexp_replace(
        F.ltrim(text_col, F.lit(BYTE_ORDER_MARK)), _NEXT_NUMBER, '$1"$2"'
    )
    wrapped_json = F.concat(
        F.lit("["), quoted_json, F.lit(f',[{{"{sentinel_key}":""}}]]')
    )
    schema = StructType(
        [StructField(field, StringType()) for field in (*fields, sentinel_key)]
    )
    df = df.withColumn(
        "_values",
        F.from_json(wrapped_json, ArrayType(ArrayType(schema)), STRICT_JSON_OPTIONS),
    )

    objects = F.get("_values", 0)
    is_valid = F.get(F.get("_values", 1), 0)[sentinel_key].isNotNull() & F.forall(
        objects, lambda item: item.isNotNull()
    )
    parsed = F.when(~F.col(text_col).rlike(r"\S"), F.array()).when(is_valid, objects)
    return df.withColumn(output_col, parsed).drop("_values")

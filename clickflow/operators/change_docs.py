"""Typing loose JSON change documents into change records."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.maps import dedupe_map

HEADER_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in
                            ["logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType",
                             "columns"]])
REQUIRED = ["logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType"]
STRICT = {"allowSingleQuotes": "false"}
INTEGER_TEXT = r"^[+-]?[0-9]+$"


class _Number(str):
    """A JSON number as it was written."""


def json_text(value) -> str:
    """JSON text of a parsed value, with its numbers as they were written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


NAMED_TEXTS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))


@F.pandas_udf(NAMED_TEXTS)
def _written_columns(bodies: pd.Series) -> pd.Series:
    def read(body: str | None):
        try:
            columns = json.loads(body, parse_int=_Number, parse_float=_Number, strict=False).get("columns") if body else None
        except ValueError:
            return None
        if not isinstance(columns, dict):
            return None
        return [{"name": k, "value": v if type(v) is str else json_text(v)} for k, v in columns.items()]

    return bodies.map(read)


def conform_change_records(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Type each document; ``error`` is 'bad_json', 'missing_field', 'bad_number' or null.

    A body is a JSON object when, with white space around it allowed, it is exactly one
    JSON value and that value is an object. Parsers stop after the first value, so the body is
    read both inside an array and as a field before another one: text after the object breaks one
    of them. Fields are read as text, so numbers given as strings pass and '12ms' or 1.5e12 do
    not. Unreadable fields are null; ``columns`` keeps the last value of a repeated name and gives
    non-string values as JSON text, numbers as they were written.
    """
    body = F.col(body_col)
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(T.StringType()), STRICT)
    followed = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "end int", STRICT)
    is_object = F.coalesce(body.rlike(r"^\s*\{") & (F.size(wrapped) == 1) & (followed["end"] == 1), F.lit(False))
    fields = F.from_json(body, HEADER_TEXT, STRICT)
    staged = docs.withColumn("_obj", is_object).withColumn("_f", F.when(F.col("_obj"), fields))

    def number(name: str):
        text = F.col(f"_f.{name}")
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))

    missing = None
    for name in REQUIRED:
        cond = F.col(f"_f.{name}").isNull()
        missing = cond if missing is None else (missing | cond)
    bad_number = number("logfileOffset").isNull() | number("executeTime").isNull()
    error = (F.when(~F.col("_obj"), F.lit("bad_json")).when(missing, F.lit("missing_field"))
             .when(bad_number, F.lit("bad_number")))
    columns = dedupe_map(F.from_json(F.col("_f.columns"), T.MapType(T.StringType(), T.StringType()), STRICT))
    # Only bodies with a column value that is no string need their text read once more.
    written = F.map_from_entries(_written_columns(F.when(F.col("_f.columns").rlike(r'":[^"]'), body)))
    columns = F.coalesce(written, columns)
    return staged.select("*", error.alias("error")).select(
        *[c for c in docs.columns], "error",
        F.col("_f.logfileName").alias("logfileName"), number("logfileOffset").alias("logfileOffset"),
        number("executeTime").alias("executeTime"), F.col("_f.schemaName").alias("schemaName"),
        F.col("_f.tableName").alias("tableName"), F.col("_f.eventType").alias("eventType"),
        columns.alias("columns"))

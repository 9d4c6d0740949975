"""Change records to protobuf payloads and back."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions import protowire as PW

DECODED = T.StructType([
    T.StructField("corrupt", T.BooleanType()),
    T.StructField("logfileName", T.StringType()),
    T.StructField("logfileOffset", T.LongType()),
    T.StructField("executeTime", T.LongType()),
    T.StructField("schemaName", T.StringType()),
    T.StructField("tableName", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                       T.StructField("value", T.StringType())]))),
])
RECORD_NAMES = ["logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType", "columns"]


def encode_changes(records: DataFrame, layout: str = "shop",
                   key: tuple[str, ...] = ("batch_id", "entry_seq", "row_no")) -> DataFrame:
    """Each record's protobuf payload in ``layout`` ('shop', or 'alt' for the other numbering)."""
    return records.select(*key, PW.encode_record(layout).alias("payload"))


def _decoder(layout: str):
    PW.layout_fields(layout)

    @F.pandas_udf(DECODED)
    def decode(values: pd.Series) -> pd.DataFrame:
        rows = []
        for v in values:
            rec = PW.decode_record(v, layout) if v is not None else None
            if rec is None:
                rows.append({"corrupt": True, **{n: None for n in RECORD_NAMES}})
            else:
                rows.append({"corrupt": False, **rec})
        # Beside nulls, pandas would turn plain integers into floats and lose their last digits.
        return pd.DataFrame({n: pd.Series([r[n] for r in rows], dtype="Int64" if n in PW.INT_FIELDS else object)
                             for n in ["corrupt", *RECORD_NAMES]})

    return decode


def decode_changes(payloads: DataFrame, layout: str = "shop", value_col: str = "value") -> DataFrame:
    """Parse payloads back into change records; ``corrupt`` marks malformed ones (record fields null).

    Keeps the input columns other than the payload. Runs as an Arrow-batched pandas UDF.
    """
    decoded = payloads.withColumn("_d", _decoder(layout)(F.col(value_col)))
    keep = [c for c in payloads.columns if c != value_col]
    # Corrupt rows carry null fields, so no conditional is needed around the UDF's output.
    return decoded.select(*keep, F.col("_d.corrupt").alias("corrupt"),
                          *[F.col(f"_d.{n}").alias(n) for n in RECORD_NAMES[:-1]],
                          F.map_from_entries(F.col("_d.columns")).alias("columns"))


def dead_letter_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose payload is malformed in both layouts, with its size and first 16 bytes as hex."""
    tried = messages.withColumn("shop", _decoder("shop")("value")).withColumn("alt", _decoder("alt")("value"))
    return tried.filter("shop.corrupt AND alt.corrupt").select(
        "topic", "kafka_partition", "kafka_offset", "msg_timestamp", F.octet_length("value").alias("size_bytes"),
        F.lower(F.hex(F.substring("value", 1, 16))).alias("first_bytes"))

"""Landing change records as a day-partitioned table, rerunnable without duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["logfileName", "logfileOffset", "row_no"]
LANDED_COLUMNS = ["dt", "logfileName", "logfileOffset", "row_no", "batch_id", "executeTime", "schemaName",
                  "tableName", "eventType", "columns"]


def first_delivery(records: DataFrame) -> DataFrame:
    """One row per record position, the copy with the smallest batch_id; adds ``dt`` (UTC day of commit)."""
    rest = [c for c in LANDED_COLUMNS if c not in POSITION and c not in ("dt", "batch_id")]
    pick = F.min_by(F.struct("batch_id", *rest), "batch_id")
    agg = records.groupBy(*POSITION).agg(pick.alias("r"))
    flat = agg.select(*POSITION, "r.*")
    return flat.withColumn("dt", F.date_format(F.timestamp_millis(F.col("executeTime")), "yyyyMMdd")) \
        .select(*LANDED_COLUMNS)


def land_change_records(spark: SparkSession, records: DataFrame, path: str, staging: str,
                        table_exists: bool) -> None:
    """Merge records into the table at ``path``: the days present in the input are rebuilt from the
    stored rows of those days plus the new ones, each position once; other days stay as they are.

    The merged days are staged first, because a table cannot be overwritten while it is read.
    """
    new = first_delivery(records)
    if table_exists:
        days = [r[0] for r in new.select("dt").distinct().collect()]
        stored = spark.read.parquet(path).filter(F.col("dt").isin(days)).select(*LANDED_COLUMNS)
        merged = first_delivery(stored.drop("dt").unionByName(new.drop("dt")))
    else:
        merged = new
    merged.write.mode("overwrite").partitionBy("dt").parquet(staging)
    staged = spark.read.parquet(staging)
    (staged.select(*LANDED_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))

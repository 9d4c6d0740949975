"""Loading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when the scan yields fewer splits than that.

    Large inputs come as many files and row groups and are left alone; a small table in
    one row group would otherwise be parsed by a single task. Round-robin repartitioning
    sorts rows first, so a retried task gets the same rows.
    """
    if not df.sparkSession.sparkContext.master.startswith("local"):
        return df  # a cluster often has more slots than splits, and shuffling raw text would not pay
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df

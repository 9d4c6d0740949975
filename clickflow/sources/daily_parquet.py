"""Day-partitioned Parquet tables (folders ``dt=yyyyMMdd``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def day_files(spark: SparkSession, path: str, dt_col: str, day: str) -> set[str]:
    """Names of the files of one day, none if the day has no folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{dt_col}={day}")
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in system.listStatus(folder)} if system.exists(folder) else set()


def write_daily_partition(df: DataFrame, path: str, days: list[str] | None = None, dt_col: str = "dt") -> list[str]:
    """Replace the days of ``df`` in the table at ``path`` and leave every other day alone.

    Uses dynamic partition overwrite, so only days that have rows are rewritten. Days in
    ``days`` that have no rows in ``df`` are emptied by overwriting their folder with an
    empty file set. Returns ``days``.

    ``df`` is computed once: a day whose files are still the same had no rows. Each day gets as
    many files as its size needs (``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of shuffled rows per file).
    """
    spark, wanted = df.sparkSession, sorted(set(days or []))
    before = {day: day_files(spark, path, dt_col, day) for day in wanted}
    (df.hint("rebalance", dt_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(dt_col).parquet(path))
    empty = df.limit(0).drop(dt_col)
    for day in wanted:
        if before[day] == day_files(spark, path, dt_col, day):
            empty.write.mode("overwrite").parquet(f"{path}/{dt_col}={day}")
    return wanted


def read_daily_table(spark: SparkSession, path: str, schema: T.StructType, dt_col: str = "dt") -> DataFrame:
    """Read a day-partitioned table with ``dt`` as text (partition values are not typed)."""
    full = T.StructType([f for f in schema.fields if f.name != dt_col] + [T.StructField(dt_col, T.StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def select_days(table: DataFrame, days: list[str], dt_col: str = "dt") -> DataFrame:
    """Rows of the given days only; the filter prunes partitions at the scan."""
    return table.filter(F.col(dt_col).isin(days))

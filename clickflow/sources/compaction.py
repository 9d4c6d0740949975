"""Rewriting a day-partitioned table of hits into few files that filters can skip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions import logline as L
from clickflow.session import run_dir
from clickflow.sources.daily_parquet import read_daily_table

#: Each attribute of a day is cut into 2^RANK_BITS ranges of about equally many hits.
RANK_BITS = 6
TARGET_BYTES = 256_000_000


def text_rank(text: Column) -> Column:
    """The first six bytes of a text as a number, which sorts like the text."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("long")


def with_cells(table: DataFrame, ranked: dict[str, Column]) -> DataFrame:
    """Add ``cell``: the place of a row on a Z-shaped curve through the ranges of all ``ranked`` attributes of its day.

    Rows that are near each other on the curve are near in every attribute. One small row per day holds the ranges; every
    task gets all of them, so that the rows of a day stay spread over many tasks.
    """
    steps = [i / (1 << RANK_BITS) for i in range(1, 1 << RANK_BITS)]
    ranges = table.groupBy("dt").agg(*[F.array_distinct(F.percentile_approx(x, steps)).alias(f"_{name}") for name, x in ranked.items()])
    rows, cell = table.join(F.broadcast(ranges), "dt"), F.lit(0)
    for i, (name, x) in enumerate(ranked.items()):
        # As the element of an array, the attribute is computed once per row and not again for each range.
        rows = rows.withColumn(f"_at_{name}", F.array(x))
        rows = rows.withColumn(f"_rank_{name}", F.expr(f"transform(_at_{name}, at -> size(filter(_{name}, b -> b < at)))[0]"))
        for bit in range(RANK_BITS):
            cell = cell + F.shiftleft(F.shiftright(f"_rank_{name}", bit).bitwiseAND(1), bit * len(ranked) + i)
    return rows.select(*table.columns, cell.alias("cell"))


def day_bytes(spark: SparkSession, path: str) -> DataFrame:
    """The size of each day's files (dt, bytes); their content isn't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    return files.groupBy(F.regexp_extract("path", "/dt=([^/]*)/", 1).alias("dt")).agg(F.sum("length").alias("bytes"))


def compact_daily_hits(spark: SparkSession, path: str, schema: T.StructType, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite the table of hits at ``path`` (folders ``dt=yyyyMMdd``) in place, with every row as it was.

    A day gets its size divided by ``target_bytes`` files, rounded up. They follow a curve through clients and times, so
    a filter on ``guid`` or on ``time_local`` can skip most files of a day that has many.

    The rows are first laid out in a folder of their own, which tells their size when well packed; the table's
    days are replaced from there when all new files are complete. Nobody else may write to it meanwhile.
    """
    staged, options = run_dir(spark, "compaction"), {"partitionOverwriteMode": "dynamic"}
    cells = with_cells(read_daily_table(spark, path, schema), {"guid": text_rank(F.col("guid")), "time": L.hit_epoch_ms(F.col("time_local"))})
    (cells.repartitionByRange("dt", "cell").sortWithinPartitions("dt", "cell", "guid", "time_local").write.partitionBy("dt").parquet(staged))
    rows = read_daily_table(spark, staged, cells.schema)
    curve = Window.partitionBy("dt").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    # At most 4,096 cells per day. A file takes the cells that begin in its share of the day's rows.
    begins = F.coalesce(F.sum("n").over(curve), F.lit(0)) / F.sum("n").over(Window.partitionBy("dt"))
    files = (rows.groupBy("dt", "cell").agg(F.count(F.lit(1)).alias("n")).join(day_bytes(spark, staged), "dt")
             .select("dt", "cell", F.floor(begins * F.ceil(F.col("bytes") / target_bytes)).alias("part")))
    numbers = files.select("dt", "part").distinct().withColumn("file", F.row_number().over(Window.orderBy("dt", "part")) - 1)
    placed = files.join(numbers, ["dt", "part"]).select("dt", "cell", "file")
    (rows.join(F.broadcast(placed), ["dt", "cell"]).repartitionById(max(1, numbers.count()), F.col("file").cast("int")).sortWithinPartitions("guid", "time_local")
     .select(*schema.fieldNames()).write.mode("overwrite").options(**options).partitionBy("dt").parquet(path))
    folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

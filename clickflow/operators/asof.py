"""Facts as of a point in time, for keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(points: DataFrame, facts: DataFrame, keys: list[str], at: str, bucket: int) -> DataFrame:
    """Each distinct (keys, ``at``) of ``points`` with the latest ``fact`` of its keys at or before ``at``, else null.

    A fact holds from its own ``at`` until the next one of the same keys; (keys, ``at``) is unique among facts.
    ``at`` is a long, and time is cut into stretches of ``bucket``. A stretch is searched on its own, and what it
    inherits comes from one row per key and stretch. So a popular key is spread over tasks, and
    as equal points are one row, no stretch holds more rows than moments and facts.
    """
    moments = points.select(*keys, at).distinct().withColumn("fact", F.lit(None).cast(facts.schema["fact"].dataType))
    events = (moments.withColumn("asked", F.lit(True)).unionByName(facts.select(*keys, at, "fact").withColumn("asked", F.lit(False)))
              .withColumn("stretch", F.floor(F.col(at) / bucket)))
    # A fact holds from its very moment, so it comes before the points of that moment.
    inside = Window.partitionBy(*keys, "stretch").orderBy(at, "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = events.withColumn("recent", F.last("fact", ignorenulls=True).over(inside)).where("asked")
    before = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (events.groupBy(*keys, "stretch").agg(F.max_by("fact", F.when(~F.col("asked"), F.col(at))).alias("last"))
                 .select(*keys, "stretch", F.last("last", ignorenulls=True).over(before).alias("earlier")))
    return recent.join(inherited, [*keys, "stretch"]).select(*keys, at, F.coalesce("recent", "earlier").alias("fact"))

"""Finding the differences of two large tables that are mostly equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a key's hash that each level of the checksum tree adds to a range.
LEVEL_BITS = 12


def _range_of(level: int) -> Column:
    return F.shiftrightunsigned("key_hash", 64 - LEVEL_BITS * level)


def _checksums(rows: DataFrame, level: int) -> DataFrame:
    """Per range of keys, the number of rows and two checksums that don't depend on their order."""
    return rows.groupBy(_range_of(level).alias("range")).agg(
        F.struct(F.count(F.lit(1)), F.bit_xor("row_hash"), F.sum(F.col("row_hash").cast("decimal(20,0)"))).alias("sum"))


def reconcile(old: DataFrame, new: DataFrame, key: str, columns: list[str], levels: int = 2) -> DataFrame:
    """Rows that differ: ``key``, ``change`` (inserted, deleted or changed) and ``changed_columns``.

    The key is unique on each side and never null. All values are compared as text, and null equals the empty text.
    ``changed_columns`` names the differing ones of ``columns`` in their order; it is empty for whole rows.

    Both sides are first reduced to checksums per range of keys, range by range down a tree: a
    level looks only into ranges that differ on the level above, 4,096 times finer. Only rows of
    the finest ranges that still differ are shuffled and compared, so equal tables cost two scans each.
    Read both sides from stored tables, as each level scans them.
    """
    sides = []
    for side in (old, new):
        values = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns]
        rows = side.select(F.col(key).cast("string").alias(key), *values)
        sides.append(rows.withColumn("key_hash", F.xxhash64(key)).withColumn("row_hash", F.xxhash64(key, *columns)))
    for level in range(1, levels + 1):
        a, b = (_checksums(s, level) for s in sides)
        differing = a.join(b, "range", "full").where(~a["sum"].eqNullSafe(b["sum"])).select("range")
        sides = [s.withColumn("range", _range_of(level)).join(differing, "range", "left_semi").drop("range") for s in sides]
    a, b = (s.select(key, F.struct(*columns).alias(name)) for s, name in zip(sides, ("old", "new")))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.array_compact(F.array(*[F.when(both & (F.col("old")[c] != F.col("new")[c]), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("changed")
    return (a.join(b, key, "full").select(key, change.alias("change"), changed.alias("changed_columns"))
            .where("change != 'changed' OR size(changed_columns) > 0"))

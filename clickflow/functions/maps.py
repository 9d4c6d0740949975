"""Map-building expressions with last-value-wins semantics for repeated names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_columns() -> Column:
    return F.create_map().cast("map<string,string>")


def last_wins_map(image: Column) -> Column:
    """Fold an array of (name, value) into a map; a later name overwrites an earlier one and a
    null value becomes ''. Entries without a name are skipped; a null image gives an empty map."""
    named = F.filter(F.coalesce(image, F.array()), lambda x: x["name"].isNotNull())
    return F.aggregate(
        named, empty_columns(),
        lambda acc, x: F.map_concat(F.map_filter(acc, lambda k, v: k != x["name"]),
                                    F.create_map(x["name"], F.coalesce(x["value"], F.lit("")))))


def dedupe_map(m: Column) -> Column:
    """A map whose repeated keys (possible when parsed from JSON text) keep their last value."""
    return F.when(m.isNotNull(), last_wins_map(F.transform(F.map_entries(m), lambda e: F.struct(
        e["key"].alias("name"), e["value"].alias("value")))))


def sorted_entries(m: Column) -> Column:
    """Map entries as an array sorted by key, for stable text output."""
    return F.array_sort(F.map_entries(m))

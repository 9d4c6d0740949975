"""What the shop sells: orders by the site that brought the client, and sales by goods category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import logline as L
from clickflow.operators.traffic import referrer_source

PAID_ORDER = r"^/order/pay\?(?:[^&]*&)*?oid=([^&]+)"


def order_attribution(pageviews: DataFrame, own_host: str) -> DataFrame:
    """Per paid order: when it was paid, and the other site that last led the client to the shop by then.

    An order is a client and an order number on the payment page. Its source is that of the client's
    latest page view with an outside referer, in any visit; of several in one second, the first in byte
    order. Orders without one are 'direct'. Clients are searched hour by hour, and what an hour
    inherits comes from one row per client and hour, so a client with very many page views is split.
    """
    at, source = F.col("time_local"), referrer_source(F.col("htp_referer"))
    oid = F.regexp_extract("request", PAID_ORDER, 1)
    none = F.lit(None).cast("string")
    order = F.when(oid != "", F.struct(oid.alias("oid"), none.alias("second"), none.alias("source")))
    touch = F.when(~source.isin("direct", "other", own_host),
                   F.struct(none.alias("oid"), at.alias("second"), source.alias("source")))
    events = (pageviews.select("guid", "time_local", F.explode(F.array(order, touch)).alias("e")).filter("e IS NOT NULL")
              .groupBy("guid", "e.oid", "e.second").agg(F.min("time_local").alias("at"), F.min("e.source").alias("source"))
              .withColumn("hour", F.substring("at", 1, 13))
              .withColumn("touch", F.when(F.col("oid").isNull(), F.struct("at", "source"))))
    # A touch in the second of the payment counts, so touches come first.
    inside = Window.partitionBy("guid", "hour").orderBy("at", F.col("oid").isNotNull())
    found = events.withColumn("recent", F.last("touch", ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    hours = Window.partitionBy("guid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (events.groupBy("guid", "hour").agg(F.max("touch").alias("touch"))
                 .select("guid", "hour", F.last("touch", ignorenulls=True).over(hours).alias("earlier")))
    last = F.coalesce("recent", "earlier")
    return (found.filter("oid IS NOT NULL").join(inherited, ["guid", "hour"])
            .select("guid", "oid", F.col("at").alias("paid_at"), F.coalesce(last["source"], F.lit("direct")).alias("source"),
                    last["at"].alias("touched_at")))


def sales_per_good(order_items: DataFrame) -> DataFrame:
    """Order items, quantity and revenue per day and good, from current rows whose values are in the map ``columns``.

    An item whose quantity or price isn't a plain number counts, but adds nothing to the sums, which are null if
    nothing adds to them.
    """
    def value(name: str) -> F.Column:
        return F.try_element_at("columns", F.lit(name))

    created = value("created_at")
    sound = value("qty").rlike(r"^[0-9]+\z") & value("price").rlike(r"^[0-9]+(\.[0-9]{1,2})?\z")
    qty = F.when(sound, value("qty").try_cast("decimal(18,0)"))
    price = F.when(sound, value("price").try_cast("decimal(18,2)"))
    return (order_items.select(F.when(L.hit_timestamp(created).isNotNull(), L.day_key(created)).alias("dt"),
                               value("goods_id").alias("good"), qty.alias("qty"), (qty * price).alias("paid"))
            .groupBy("dt", "good").agg(F.count(F.lit(1)).alias("items"), F.sum("qty").alias("quantity"), F.sum("paid").alias("revenue")))


def category_sales_daily(order_items: DataFrame, goods: DataFrame) -> DataFrame:
    """Order items, quantity and revenue per day and goods category, from current rows of both tables.

    Both inputs hold a row's values in the map ``columns``. Items of unknown goods have no category. Items
    are summed per good before the join, so a best-seller is one row a day there.
    """
    category = F.try_element_at("columns", F.lit("category"))
    categories = goods.select(F.col("id").alias("good"), category.alias("category"))
    return (sales_per_good(order_items).join(categories, "good", "left").groupBy("dt", "category")
            .agg(F.sum("items").alias("items"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))

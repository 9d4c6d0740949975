"""Product views, and what the shop's database said about the product then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import logline as L
from clickflow.operators.asof import as_of

GOODS_PAGE = r"^/goods/([0-9]+)\.html(?:\?|\z)"
BUCKET_MS = 3_600_000


def goods_views(hits: DataFrame) -> DataFrame:
    """Hits of product pages, with the product's ``goods_id`` as the request spells it."""
    return hits.withColumn("goods_id", F.regexp_extract("request", GOODS_PAGE, 1)).where("goods_id != ''")


def price_at_view(views: DataFrame, changes: DataFrame, dump: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each product view with the price that held at that second, and since when.

    ``changes`` are keyed changes of the goods table and ``dump`` its rows before them. A change holds from its
    commit time until the next one; of several in one millisecond the last in binlog order counts. Before its
    first change a product is as dumped. ``price`` is null if the product doesn't exist then, and '' for SQL NULL.
    """
    position = F.struct("logfileName", "logfileOffset", "row_no")
    fact = F.struct(F.col("executeTime").alias("since_ms"), (F.col("eventType") == "delete").alias("deleted"),
                    F.coalesce(F.try_element_at("columns", F.lit("price")), F.lit("")).alias("price"))
    facts = (changes.groupBy(F.col("id").alias("goods_id"), F.col("executeTime").alias("at_ms")).agg(F.max_by(fact, position).alias("fact")))
    timed = views.select("guid", "time_local", "request", "goods_id", L.hit_epoch_ms(F.col("time_local")).alias("at_ms"))
    dumped = dump.select(F.col("id").cast("string").alias("goods_id"), F.coalesce(F.col("price").cast("string"), F.lit("")).alias("dumped"))
    price = F.when(F.col("fact").isNull(), F.col("dumped")).when(~F.col("fact.deleted"), F.col("fact.price"))
    prices = (as_of(timed, facts, ["goods_id"], "at_ms", bucket_ms).join(dumped, "goods_id", "left")
              .select("goods_id", "at_ms", price.alias("price"), "fact.since_ms"))
    return (timed.join(prices, ["goods_id", "at_ms"])
            .select("guid", "time_local", "request", "goods_id", "price", "since_ms"))


def views_and_sales(views: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per day and product: views, distinct visitors, order items, quantity and revenue; a side without rows counts 0.

    ``order_items`` are sums per day and good, as :func:`clickflow.operators.orders.sales_per_good` gives them.
    """
    seen = (views.groupBy(L.day_key(F.col("time_local")).alias("dt"), "goods_id", "guid").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("dt", "goods_id").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("visitors")))
    sold = order_items.select("dt", F.coalesce("good", F.lit("")).alias("goods_id"), "items", "quantity", "revenue")
    columns = {"views": "bigint", "visitors": "bigint", "items": "bigint", "quantity": "bigint", "revenue": "decimal(38,2)"}
    # Sides are stacked and summed, as a join would lose sales without a day.
    return (seen.unionByName(sold, allowMissingColumns=True).groupBy("dt", "goods_id")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in columns.items()]))

"""Jobs about products, from the access log and the shop's database together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import tables
from clickflow.operators import change_state as ST
from clickflow.operators import goods as G
from clickflow.operators.orders import sales_per_good
from clickflow.operators.reconcile import reconcile
from clickflow.plans.change_jobs import load_records
from clickflow.plans.change_sql import RECORD_CTES
from clickflow.plans.web_jobs import load_hits
from clickflow.plans.web_sql import HITS_CTES
from clickflow.session import run_dir

GOODS_COLUMNS = ["title", "category", "price", "stock", "on_sale", "updated_at"]


def _shop_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load_records(spark, data_dir).where((F.col("schemaName") == "shop") & (F.col("tableName") == table))


def price_at_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product view with the price at that moment."""
    changes = ST.keyed_changes(_shop_records(spark, data_dir, "goods"))
    return G.price_at_view(G.goods_views(load_hits(spark, data_dir)), changes, tables.load(spark, data_dir, "goods_dump"))


def goods_views_and_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product was viewed and sold per day."""
    items = ST.apply_changes_snapshot(_shop_records(spark, data_dir, "order_items"))
    return G.views_and_sales(G.goods_views(load_hits(spark, data_dir)), sales_per_good(items))


def reconcile_goods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the change log did to the goods table: rows inserted, deleted and changed since the dump."""
    dump, folder = tables.load(spark, data_dir, "goods_dump"), run_dir(spark, "reconcile_goods")
    current = ST.apply_changes_snapshot(_shop_records(spark, data_dir, "goods"), ST.dumped_state(dump, "shop", "goods"))
    current.select("id", *[F.try_element_at("columns", F.lit(c)).alias(c) for c in GOODS_COLUMNS]).write.parquet(folder)
    return reconcile(dump, spark.read.parquet(folder), "id", GOODS_COLUMNS)


VIEW_CTES = HITS_CTES + r""", views AS (
  SELECT guid, time_local, request, regexp_extract(request, '^/goods/([0-9]+)\.html(\?|$)', 1) AS goods_id,
         epoch_ms(strptime(time_local, '%Y-%m-%d %H:%M:%S')) AS at_ms
  FROM hits WHERE regexp_matches(request, '^/goods/([0-9]+)\.html(\?|$)')
)"""

GOODS_CTES = RECORD_CTES + r""", goods_changes AS (
  SELECT columns['id'] AS id, executeTime, eventType, columns, (logfileName, logfileOffset, row_no) AS pos
  FROM records WHERE schemaName = 'shop' AND tableName = 'goods' AND eventType IN ('insert', 'update', 'delete') AND columns['id'] IS NOT NULL
)"""

PRICE_AT_VIEW_SQL = "WITH " + VIEW_CTES + ", " + GOODS_CTES + r""", facts AS (
  SELECT id, executeTime AS at_ms, arg_max(eventType, pos) AS event, coalesce(arg_max(columns, pos)['price'], '') AS price
  FROM goods_changes GROUP BY id, executeTime
)
SELECT v.guid, v.time_local, v.request, v.goods_id,
       CASE WHEN f.at_ms IS NULL THEN CASE WHEN d.id IS NOT NULL THEN coalesce(d.price, '') END
            WHEN f.event <> 'delete' THEN f.price END AS price, f.at_ms AS since_ms
FROM views v ASOF LEFT JOIN facts f ON v.goods_id = f.id AND v.at_ms >= f.at_ms
LEFT JOIN goods_dump d ON CAST(d.id AS VARCHAR) = v.goods_id"""

RECONCILE_GOODS_SQL = "WITH " + GOODS_CTES + f""", last_changes AS (
  SELECT id, arg_max(eventType, pos) AS event, arg_max(columns, pos) AS columns FROM goods_changes GROUP BY id
), compared AS (
  SELECT coalesce(d.id::VARCHAR, c.id) AS id, d.id IS NOT NULL AS was, c.event <> 'delete' AS "is",
         list_filter([{', '.join(f"CASE WHEN coalesce(d.{c}, '') <> coalesce(c.columns['{c}'], '') THEN '{c}' END" for c in GOODS_COLUMNS)}],
                     lambda x: x IS NOT NULL) AS differing
  FROM last_changes c LEFT JOIN goods_dump d ON d.id::VARCHAR = c.id
)
SELECT id, CASE WHEN NOT was THEN 'inserted' WHEN NOT "is" THEN 'deleted' ELSE 'changed' END AS change,
       CASE WHEN was AND "is" THEN differing ELSE [] END AS changed_columns
FROM compared WHERE was <> "is" OR (was AND "is" AND len(differing) > 0)"""

GOODS_VIEWS_AND_SALES_SQL = "WITH " + VIEW_CTES + ", " + RECORD_CTES + r""", items AS (
  SELECT arg_max(eventType, (logfileName, logfileOffset, row_no)) AS event, arg_max(columns, (logfileName, logfileOffset, row_no)) AS c
  FROM records WHERE schemaName = 'shop' AND tableName = 'order_items' AND eventType IN ('insert', 'update', 'delete') AND columns['id'] IS NOT NULL
  GROUP BY columns['id']
), sales AS (
  SELECT strftime(TRY_STRPTIME(c['created_at'], '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS dt, coalesce(c['goods_id'], '') AS goods_id,
         CASE WHEN regexp_full_match(c['qty'], '[0-9]+') AND regexp_full_match(c['price'], '[0-9]+(\.[0-9]{1,2})?')
              THEN CAST(c['qty'] AS BIGINT) ELSE 0 END AS qty,
         coalesce(TRY_CAST(c['price'] AS DECIMAL(18,2)), 0) AS price
  FROM items WHERE event <> 'delete'
), both_sides AS (
  SELECT replace(substr(time_local, 1, 10), '-', '') AS dt, goods_id, guid, 1 AS v, 0 AS i, 0 AS qty, CAST(0 AS DECIMAL(38,2)) AS revenue FROM views
  UNION ALL SELECT dt, goods_id, NULL, 0, 1, qty, CAST(qty AS DECIMAL(18,0)) * price FROM sales
)
SELECT dt, goods_id, CAST(sum(v) AS BIGINT) AS views, count(DISTINCT guid) AS visitors, CAST(sum(i) AS BIGINT) AS items,
       CAST(sum(qty) AS BIGINT) AS quantity, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM both_sides GROUP BY dt, goods_id"""

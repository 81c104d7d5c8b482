"""Products bought together, to choose special offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.keys import whole_number
from pedalytics.sources.tables import RetailTables

#: Products of an order that one task pairs with the rest of it. Larger orders are dealt over several tasks.
ORDER_PART = 100


def order_baskets(t: RetailTables) -> DataFrame:
    """Each product of each order once: ``OrderId``, ``ProductID``."""
    known = t.product.select(F.col("ProductID"))
    return (t.order_line.select("OrderId", whole_number("ProductId").alias("number")).distinct()
            .join(known, F.col("number") == known.ProductID).select("OrderId", "ProductID"))


def cross_sell_products(t: RetailTables, k: int = 5) -> DataFrame:
    """The ``k`` products most often in one order with each product, with their share of its orders.

    Ties go to the lower id. Each pair is counted once, in the order of its ids, and partial counts are
    added up before they are shuffled; then both products get the count.
    """
    baskets = order_baskets(t)
    sized = baskets.withColumn("parts", F.ceil(F.count("*").over(Window.partitionBy("OrderId")) / ORDER_PART))
    first = sized.select("OrderId", F.pmod(F.xxhash64("ProductID"), "parts").alias("part"), F.col("ProductID").alias("a"))
    second = sized.select("OrderId", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                          F.col("ProductID").alias("b"))
    pairs = first.join(second, ["OrderId", "part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("orders_together"))
    sides = (pairs.select(F.explode(F.array(F.array("a", "b"), F.array("b", "a"))).alias("pair"), "orders_together")
             .select(F.col("pair")[0].alias("ProductID"), F.col("pair")[1].alias("CompanionID"), "orders_together"))
    best = Window.partitionBy("ProductID").orderBy(F.desc("orders_together"), "CompanionID")
    top = sides.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    orders = baskets.groupBy("ProductID").agg(F.count("*").alias("orders"))
    names = t.product.select(F.col("ProductID").alias("CompanionID"), F.col("ProductName").alias("CompanionName"))
    return (top.join(orders, "ProductID").join(names, "CompanionID")
            .select("ProductID", "rank", "CompanionID", "CompanionName", "orders_together",
                    (F.col("orders_together") / F.col("orders")).alias("share")))


CROSS_SELL_PRODUCTS_SQL = """
WITH basket AS (
    SELECT DISTINCT l.OrderId, p.ProductID
    FROM order_line l
    JOIN product p ON regexp_full_match(trim(l.ProductId), '[0-9]+') AND TRY_CAST(trim(l.ProductId) AS BIGINT) = p.ProductID),
pair AS (
    SELECT a.ProductID, b.ProductID AS CompanionID, count(*) AS orders_together
    FROM basket a JOIN basket b ON a.OrderId = b.OrderId AND a.ProductID <> b.ProductID
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY orders_together DESC, CompanionID) AS rank FROM pair)
SELECT r.ProductID, r.rank, r.CompanionID, p.ProductName AS CompanionName, r.orders_together,
       r.orders_together / o.orders AS share
FROM ranked r
JOIN (SELECT ProductID, count(*) AS orders FROM basket GROUP BY ProductID) o USING (ProductID)
JOIN product p ON p.ProductID = r.CompanionID
WHERE r.rank <= 5
"""

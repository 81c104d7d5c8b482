"""Daily order count and line revenue, maintained from order and line streams.

Orders and lines arrive as two streams, in load order, possibly months
after the order date, possibly more than once, and a line may arrive
before its order. The query is built from Spark's own stateful operators,
all in the JVM:

* ``dropDuplicates("OrderId")`` on orders and ``dropDuplicates("row_key")``
  on lines (a hash of the whole row), so a repeated delivery is dropped
  however late it comes;
* a stream-stream inner join of the two on ``OrderId``, which emits every
  (order, line) pair exactly once, whichever side arrives first.

Each micro-batch therefore yields *deltas* per order date: ``+1`` order for
each new order and the line total for each new (order, line) pair. They add
up to exactly the batch computation over the tables at rest, and are folded
into a small daily table (one row per calendar day) through a
:class:`BatchLog`, so a replayed micro-batch is applied once.

Without a watermark the state keeps every order and line key: that is what
exact deduplication of arbitrarily late deliveries needs. It lives in the
checkpointed state store (RocksDB on a cluster), partitioned by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalytics.sources.schemas import ORDER_LINE, RETAIL_ORDER
from pedalytics.streaming.batchlog import BatchLog, table_stream, with_row_key

DAILY_SCHEMA = "OrderDate date, orders bigint, revenue decimal(28,2)"


def daily_deltas(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-day deltas (``OrderDate``, ``orders``, ``revenue``) from two streams."""
    o = orders.select("OrderId", "OrderDate").dropDuplicates(["OrderId"])
    ln = (with_row_key(lines, [f.name for f in ORDER_LINE.fields])
          .select("row_key", F.col("OrderId").alias("line_order"), "LineTotal").dropDuplicates(["row_key"]))
    new_orders = o.where(F.col("OrderDate").isNotNull()).select(
        "OrderDate", F.lit(1).cast("long").alias("orders"),
        F.lit(0).cast("decimal(28,2)").alias("revenue"))
    pairs = (o.join(ln, o.OrderId == ln.line_order)
             .where(F.col("OrderDate").isNotNull())
             .select("OrderDate", F.lit(0).cast("long").alias("orders"),
                     F.coalesce("LineTotal", F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    return new_orders.unionByName(pairs)


def fold_deltas(batch: DataFrame, batch_id: int, log: BatchLog) -> None:
    """Add one batch of deltas to the daily table, exactly once."""
    if log.committed(batch_id):
        return
    spark = batch.sparkSession
    prev = log.latest("daily", DAILY_SCHEMA, before=batch_id)
    d = batch.groupBy("OrderDate").agg(F.sum("orders").alias("d_orders"),
                                       F.sum("revenue").alias("d_revenue"))
    z = F.lit(0)
    new = (prev.join(d, "OrderDate", "full")
           .select("OrderDate",
                   (F.coalesce("orders", z) + F.coalesce("d_orders", z)).cast("long").alias("orders"),
                   (F.coalesce("revenue", z) + F.coalesce("d_revenue", z))
                   .cast("decimal(28,2)").alias("revenue")))
    attempt = log.new_attempt(batch_id)
    # One row per calendar day: a single small file per version.
    new.coalesce(1).write.mode("errorifexists").parquet(f"{attempt}/daily")
    spark.read.parquet(f"{attempt}/daily").count()
    log.commit(batch_id, attempt)


def start_daily_sales(spark: SparkSession, orders_source: str, lines_source: str, out: str,
                      checkpoint: str, available_now: bool = True, interval: str = "1 minute",
                      max_files: int | None = None) -> StreamingQuery:
    """Start maintaining the daily table at ``out`` from the two table streams."""
    log = BatchLog(spark, out)
    orders = table_stream(spark, orders_source, RETAIL_ORDER, max_files)
    lines = table_stream(spark, lines_source, ORDER_LINE, max_files)
    w = (daily_deltas(orders, lines).writeStream.outputMode("append")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: fold_deltas(df, bid, log)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out).latest("daily", DAILY_SCHEMA)


def daily_sales_at_rest(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The same numbers computed from the tables at rest (the batch definition)."""
    o = orders.select("OrderId", "OrderDate").distinct().where(F.col("OrderDate").isNotNull())
    ln = lines.distinct().groupBy("OrderId").agg(F.sum("LineTotal").alias("r"))
    return (o.join(ln, "OrderId", "left").groupBy("OrderDate")
            .agg(F.count("*").alias("orders"),
                 F.coalesce(F.sum("r"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))


DAILY_SALES_SQL = """
WITH o AS (SELECT DISTINCT OrderId, OrderDate FROM retail_order WHERE OrderDate IS NOT NULL),
l AS (SELECT OrderId, SUM(LineTotal) AS r FROM (SELECT DISTINCT * FROM order_line) GROUP BY OrderId)
SELECT o.OrderDate, COUNT(*) AS orders, CAST(COALESCE(SUM(l.r), 0) AS DECIMAL(28,2)) AS revenue
FROM o LEFT JOIN l ON l.OrderId = o.OrderId GROUP BY o.OrderDate
"""

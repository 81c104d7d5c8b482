"""Customers who stop ordering, recorded as orders arrive.

The stream keeps the days on which each customer ordered, in files that its
checkpoint makes exactly-once. Lapses are read off these days, so an order that
arrives late shortens, splits or removes the lapses it touches, and the order
of arrival never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalytics.sources.schemas import RETAIL_ORDER
from pedalytics.streaming.batchlog import table_stream

ORDER_DAYS = "CustomerId string, OrderDate date"


def start_order_days(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files: int | None = None) -> StreamingQuery:
    """Start keeping the order days of the order table at ``source`` in ``out``, and stop when all are read."""
    days = (table_stream(spark, source, RETAIL_ORDER, max_files).where("CustomerId is not null and OrderDate is not null")
            .select("CustomerId", "OrderDate"))
    return days.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).format("parquet").start(out)


def customer_lapses(order_days: DataFrame, days: int) -> DataFrame:
    """Each time a customer let more than ``days`` days pass after an order.

    ``lapsed_on`` is the first day too many and ``returned_on`` the day of the next order, null if there is none up
    to the latest order of all customers.
    """
    known = order_days.select("CustomerId", "OrderDate").distinct()
    present = F.broadcast(known.agg(F.max("OrderDate").alias("present")))
    following = F.lead("OrderDate").over(Window.partitionBy("CustomerId").orderBy("OrderDate"))
    return (known.withColumn("returned_on", following).join(present)
            .where(F.datediff(F.coalesce("returned_on", "present"), "OrderDate") > days)
            .select("CustomerId", F.col("OrderDate").alias("last_order"), F.date_add("OrderDate", days + 1).alias("lapsed_on"), "returned_on"))


def read_customer_lapses(spark: SparkSession, out: str, days: int) -> DataFrame:
    """All lapses by the order days kept in ``out``."""
    return customer_lapses(spark.read.schema(ORDER_DAYS).parquet(out), days)


LAPSES_OF_180_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CustomerId, OrderDate FROM retail_order WHERE CustomerId IS NOT NULL AND OrderDate IS NOT NULL),
n AS (SELECT *, lead(OrderDate) OVER (PARTITION BY CustomerId ORDER BY OrderDate) AS returned_on FROM d)
SELECT CustomerId, OrderDate AS last_order, CAST(OrderDate + INTERVAL 181 DAY AS DATE) AS lapsed_on, returned_on
FROM n WHERE COALESCE(returned_on, (SELECT max(OrderDate) FROM d)) - OrderDate > 180
"""

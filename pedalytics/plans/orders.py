"""Order-fact jobs over a folder of retail tables.

Lookups by id, number or name need a key list; these jobs derive it from
the tables themselves, so the work always spans the whole tables:

* customers: every id named by an order (known or not);
* order numbers: numbers carried by more than one order;
* names: every customer's stored full name (finding namesakes);
* order batches: orders loaded more than four weeks after their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators import orders
from pedalytics.sources.tables import load_tables


def find_customers_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return orders.find_customers(t, t.retail_order.select("CustomerId"))


def find_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return orders.find_orders(t, orders.shared_order_numbers(t))


def customer_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.customer_orders(load_tables(spark, root))


def orders_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    names = t.retail_customer.select(
        F.concat("FirstName", F.lit(" "), "LastName").alias("name")).where("name IS NOT NULL")
    return orders.orders_by_name(t, names)


def order_line_details_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_line_details(load_tables(spark, root))


def order_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return orders.order_products(t, orders.shared_order_numbers(t))


def customer_products_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.customer_products(load_tables(spark, root))


def order_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_ledger(load_tables(spark, root))


def latest_order_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.latest_order(load_tables(spark, root))


def order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_summary(load_tables(spark, root))


def order_batch_headers_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return orders.order_batch_headers(t, orders.late_loaded_orders(t))


def order_batch_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return orders.order_batch_lines(t, orders.late_loaded_orders(t))


def preview_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.preview_orders(load_tables(spark, root), 10)

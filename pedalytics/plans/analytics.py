"""Analytics and audit jobs over a folder of retail tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pedalytics.operators import analytics, hierarchy, trends
from pedalytics.operators.cross_sell import cross_sell_products
from pedalytics.operators.receivables import apply_payments
from pedalytics.sources.tables import load_tables


def customer_order_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_order_counts(load_tables(spark, root))


def top_customers_by_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_customers_by_orders(load_tables(spark, root), 5)


def order_date_span_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_date_span(load_tables(spark, root))


def category_spend_gross_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_spend_gross(load_tables(spark, root))


def category_spend_net_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_spend_net(load_tables(spark, root))


def category_spend_base_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_spend_base(load_tables(spark, root))


def boundary_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.boundary_orders(load_tables(spark, root))


def oldest_newest_order_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.oldest_newest_order(load_tables(spark, root))


def audit_line_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.audit_line_totals(load_tables(spark, root), 0.0001)


def sales_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sales_trend(load_tables(spark, root))


def customer_order_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_order_profile(load_tables(spark, root))


def order_payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_payment_reconciliation(load_tables(spark, root))


def top_products_by_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_by_lines(load_tables(spark, root), 20)


def approx_buyers_per_category_month_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_buyers_per_category_month(load_tables(spark, root))


def order_total_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_total_percentiles(load_tables(spark, root))


def category_tree_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.category_tree_spend(load_tables(spark, root))


def account_root_job(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.account_root(load_tables(spark, root))


#: Day the receivables are aged to: the first day after the last order.
AGING_AS_OF = dt.date(2026, 2, 1)


def invoice_aging_job(spark: SparkSession, root: str) -> DataFrame:
    """Open receivables of every customer on the aging day, by days past due."""
    return analytics.invoice_aging(load_tables(spark, root), AGING_AS_OF)


def cross_sell_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often bought together with each product."""
    return cross_sell_products(load_tables(spark, root))


def category_sales_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of every product category."""
    return trends.category_sales_trend(load_tables(spark, root))


def sales_signals_job(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a category's sales moved to a lasting new level."""
    return trends.sales_signals(load_tables(spark, root))


def apply_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Every completed payment spread over its customer's open invoices."""
    return apply_payments(load_tables(spark, root))

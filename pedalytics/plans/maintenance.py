"""Maintenance jobs over a folder of retail tables.

Each job writes its new tables to a fresh folder under the shared output
root (never over its input) and returns its result read back from what it
wrote, so the returned frame starts from the written files, not from the
whole lineage that produced them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators import maintenance as M
from pedalytics.operators import quality
from pedalytics.sources.sinks import new_location, write_table, write_tables
from pedalytics.sources.tables import load_tables

REBASE_TODAY = dt.date(2026, 6, 30)
STUB_TIME = dt.datetime(2026, 2, 1, 0, 0, 0)
APPEND_CUTOFF = dt.datetime(2026, 1, 1, 0, 0, 0)
SEED = 42
SEED_START = dt.date(2026, 2, 1)
SEED_NOW = dt.datetime(2026, 2, 1, 9, 30, 0)


def rebase_dates_job(spark: SparkSession, root: str, today=REBASE_TODAY) -> DataFrame:
    t = load_tables(spark, root)
    off, shifted = M.rebase_dates(t, today)
    out = new_location(spark, "rebased")
    paths = write_tables(shifted, out)
    return M.rebased_orders_view(spark.read.parquet(paths["retail_order"]), off)


def recompute_totals_job(spark: SparkSession, root: str, reset_tax: bool = False) -> DataFrame:
    t = load_tables(spark, root)
    path = write_table(M.recompute_totals(t, reset_tax), new_location(spark, "orders-retotalled"))
    return spark.read.parquet(path).select("OrderId", "SubTotal", "TaxAmount", "OrderTotal")


def product_pool_job(spark: SparkSession, root: str) -> DataFrame:
    return M.product_pool(load_tables(spark, root), "active")


def resolve_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    path = write_table(M.resolve_accounts(t), new_location(spark, "accounts-resolved"))
    res = spark.read.parquet(path)
    write_table(res.where("rejected").select("CustomerId"), new_location(spark, "accounts-rejected"))
    return res


def add_placeholder_customers_job(spark: SparkSession, root: str, now=STUB_TIME) -> DataFrame:
    t = load_tables(spark, root)
    stubs = M.add_placeholder_customers(t, now)
    path = write_table(M.with_placeholders(t, stubs), new_location(spark, "customers-with-stubs"))
    written = spark.read.parquet(path)
    return written.join(t.retail_customer.select("CustomerId"), "CustomerId", "left_anti") \
        .select(*stubs.columns)


def append_orders_job(spark: SparkSession, root: str, cutoff=APPEND_CUTOFF) -> DataFrame:
    t = load_tables(spark, root)
    out = new_location(spark, "orders-appended")
    # Judge the batch once; all five outputs are derived from the stored verdicts.
    judged = spark.read.parquet(write_table(M.classify_batch(t, cutoff), f"{out}/_judged"))
    paths = write_tables(M.append_orders(t, cutoff, judged), out)
    return spark.read.parquet(paths["result"])


def seed_orders_job(spark: SparkSession, root: str, seed=SEED) -> DataFrame:
    t = load_tables(spark, root)
    parts = M.seed_orders(t, seed, 5, SEED_START, 31)
    out = new_location(spark, "seeded")
    # Generate once: both order tables are derived from the stored lines.
    lines = spark.read.parquet(write_table(parts["lines"], f"{out}/lines"))
    derived = M.seeded_tables(lines)
    write_tables({"retail_order": derived["headers"], "order_line": derived["order_lines"],
                  "rejects": parts["rejects"]}, out)
    return lines


def seed_orders_distinct_job(spark: SparkSession, root: str, seed=SEED) -> DataFrame:
    t = load_tables(spark, root)
    parts = M.seed_orders_distinct(t, seed, SEED_NOW, 5)
    out = new_location(spark, "seeded-distinct")
    lines = spark.read.parquet(write_table(parts["lines"], f"{out}/lines"))
    derived = M.seeded_distinct_tables(lines, SEED_NOW)
    write_tables({"retail_order": derived["headers"], "order_line": derived["order_lines"]}, out)
    return lines


def load_retail_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_retail_tables(spark, root, new_location(spark, "snapshot"))


def referential_integrity_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity_report(load_tables(spark, root))

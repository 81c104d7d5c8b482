"""Lapsed customers from a stream of orders, and request fields that JSON allows."""

from __future__ import annotations

import os

import pytest
from pedalytics.operators.segments import lapsed_customers
from pedalytics.plans.streams import customer_lapses_job
from pedalytics.sources.tables import load_tables
from pedalytics.streaming.lapses import LAPSES_OF_180_DAYS_SQL, read_customer_lapses, start_order_days

from .helpers import assert_same_rows
from .tables import D, frame, order


def test_lapses_equal_sql_and_the_lapsed_customers(spark, duck, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = assert_same_rows(customer_lapses_job(spark, root), duck(root), LAPSES_OF_180_DAYS_SQL)
    t = load_tables(spark, root)
    present = t.retail_order.where("CustomerId is not null").agg({"OrderDate": "max"}).first()[0]
    gone = {(r.CustomerId, r.last_order) for r in rows if r.returned_on is None}
    assert gone == {(r.CustomerId, r.last_order) for r in lapsed_customers(t, present, 180).collect()}


def test_late_orders_correct_lapses_after_a_restart(spark, scratch):
    def arrive(*dates):
        rows = [order(f"{who}{date}", who, date) for who, date in dates]
        frame(spark, "retail_order", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_order_days(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        return {tuple(r) for r in read_customer_lapses(spark, f"{scratch}/out", 10).collect()}

    first = arrive(("a", "2025-01-01"), ("a", "2025-01-31"), ("b", "2025-01-20"), ("b", "2025-01-20"), ("c", None), (None, "2025-09-09"))
    assert first == {("a", D("2025-01-01"), D("2025-01-12"), D("2025-01-31")), ("b", D("2025-01-20"), D("2025-01-31"), None)}
    assert arrive(("a", "2025-01-11"), ("b", "2025-01-30")) == {("a", D("2025-01-11"), D("2025-01-22"), D("2025-01-31"))}
    assert arrive(("a", "2025-01-21")) == set()

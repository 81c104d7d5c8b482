"""Keys, names and messages as people and other systems write them."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pedalytics.functions.keys import whole_number
from pedalytics.functions.text import fold
from pedalytics.operators import maintenance as M
from pedalytics.operators import orders as O
from pedalytics.sources.schemas import REPORT_REQUEST
from pedalytics.sources.sinks import shared_root
from pedalytics.streaming import statements
from tests.tables import bundle, customer, order, product


def test_whole_numbers_of_any_length(spark):
    texts = ["0000000000000000000000700", "1000000000000000001", " 700 ", "99999999999999999999", "7x", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number("t"))
    assert [r[0] for r in df.collect()] == [700, 1000000000000000001, 700, None, None, None, None]


def test_fold_removes_accents_typed_as_marks(spark):
    df = spark.createDataFrame([("órden Š",), ("Órden š",)], "t string").select(fold("t"))
    assert [r[0] for r in df.collect()] == ["orden s", "orden s"]


def test_customers_are_found_by_their_stored_name(spark):
    c = customer("C1")
    c["FirstName"], c["LastName"] = "Ana ", " Lima"  # an invented name with stray spaces
    t = bundle(spark, retail_customer=[c], retail_order=[order("O1", cid="C1")])
    for name in ("Ana   Lima", "ana lima", " ANA LIMA "):
        assert [r.OrderId for r in O.orders_by_name(t, [name]).collect()] == ["O1"]


def test_seeded_numbers_differ_for_ids_with_the_same_digits(spark):
    t = bundle(spark, retail_customer=[customer("CID-069"), customer("CUST-069"), customer("CID-0691")], product=[product(1, price=3)])
    lines = M.seed_orders_distinct(t, 1, dt.datetime(2026, 2, 1, 9, 0), 12)["lines"]
    assert lines.select("OrderNumber").distinct().count() == 36
    assert lines.where(F.col("OrderDate").between("2026-01-01", "2026-01-31") & F.col("OrderNumber").startswith("SO-202602-")).count() == lines.count()


def test_streamed_statements_take_the_earliest_delivery_once(spark, scratch):
    def body(total):
        return '{"CustomerName": "A", "Orders": [{"OrderNumber": "N1", "LineTotal": %s}]}' % total

    rows = [("r", dt.datetime(2026, 1, 2), body("999.00")), ("r", dt.datetime(2026, 1, 1), body("5.00"))]
    spark.createDataFrame(rows, REPORT_REQUEST).coalesce(1).write.parquet(f"{scratch}/in")
    for _ in range(2):  # the same request comes again later
        statements.start_statements(spark, f"{scratch}/in", f"file:{scratch}/out", f"{scratch}/ck").awaitTermination()
        spark.createDataFrame(rows[:1], REPORT_REQUEST).write.mode("append").parquet(f"{scratch}/in")
    assert [(r.request_id, float(r.GrandTotal)) for r in statements.read_statement_results(spark, f"file:{scratch}/out").collect()] == [("r", 5.0)]


def test_streamed_statements_are_listed_once_in_the_manifest(spark, scratch):
    body = '{"CustomerName": "A", "Orders": [{"OrderNumber": "N1", "LineTotal": 5}]}'
    lists = set(Path(shared_root(spark).removeprefix("file:")).glob("file-list-*"))
    for rows in ([("a", body), ("b", body), ("c", None)], [("d", "{}"), ("a", body)]):  # of the second, nothing is published
        spark.createDataFrame([(key, dt.datetime(2026, 1, 1), text) for key, text in rows], REPORT_REQUEST).write.mode("append").parquet(f"{scratch}/in")
        statements.start_statements(spark, f"{scratch}/in", f"file:{scratch}/out", f"{scratch}/ck").awaitTermination()
    results = statements.read_statement_results(spark, f"file:{scratch}/out").collect()
    assert sorted((r.request_id, r.accepted, r.lines) for r in results) == [("a", True, 1), ("b", True, 1), ("c", False, None), ("d", False, None)]
    manifest = statements.read_statement_manifest(spark, f"file:{scratch}/out").collect()
    assert {r.request_id: r.bytes for r in manifest} == {Path(r.path).stem: Path(r.path.removeprefix("file:")).stat().st_size for r in manifest}
    assert sorted(r.request_id for r in manifest) == ["a", "b"]
    # The files are listed in the manifest itself, not in a table that is copied to it.
    assert set(Path(shared_root(spark).removeprefix("file:")).glob("file-list-*")) == lists

"""Cross-selling, template emails and report answers on rows written for the tests, and against SQL on the tables."""

from __future__ import annotations

import os
import re

import pytest

from pedalytics.operators.cross_sell import CROSS_SELL_PRODUCTS_SQL, cross_sell_products
from pedalytics.operators.templates import emails_from_templates
from pedalytics.operators.trends import category_sales_trend
from pedalytics.plans.analytics import cross_sell_products_job
from pedalytics.sources.tables import load_tables

from .helpers import assert_same_rows
from .tables import D, TS, bundle, line, order, product


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_products_bought_together_equal_sql(spark, duck, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(cross_sell_products_job(spark, root), duck(root), CROSS_SELL_PRODUCTS_SQL)


def test_companions_with_ties_copies_and_a_very_large_order(spark):
    lines = [line("a", 1, "1"), line("a", 2, "2"), line("a", 2, "2"), line("a", 3, " 003"), line("b", 1, "1"), line("b", 2, "3"), line("c", 1, "x9"),
             line("d", 1, "4"), line("d", 2, "99999")]
    lines += [line("huge", k, str(k)) for k in range(10, 360)]
    t = bundle(spark, product=[product(k) for k in [1, 2, 3, 4, *range(10, 360)]], order_line=lines)
    rows = cross_sell_products(t, 2).collect()
    small = sorted((r.ProductID, r.rank, r.CompanionID, r.orders_together, r.share) for r in rows if r.ProductID < 10)
    assert small == [(1, 1, 3, 2, 1.0), (1, 2, 2, 1, 0.5), (2, 1, 1, 1, 1.0), (2, 2, 3, 1, 1.0), (3, 1, 1, 2, 1.0), (3, 2, 2, 1, 0.5)]
    large = {(r.ProductID, r.rank): r.CompanionID for r in rows if r.ProductID >= 10}
    assert len(large) == 700 and large[10, 1] == 11 and large[11, 1] == 10 and large[300, 2] == 11


TEMPLATES = [
    (1, None, "Hola", "Para {{customerName}}"), (2, "Caps", "{{favoriteCategory}}", "{{customerName}}: {{eventTitle}} }} {{eventDate}}"),
    (3, "Caps", "s", "{{eventDate}}"), (4, "Bikes", " ", "x"), (5, "Bikes", "s", None), (6, "Bikes", "s", "{{ customerName }}"),
    (7, None, "s", "{{eventTitle}}"), (8, "caps", "s", "x"), (9, "Caps", "{{eventTitle}}", "x"), (10, "Pumps", "s {x}", "a\n$1 \\ {{customerName}}{{customerName}}")]


def test_templates_are_chosen_and_filled(spark):
    texts = spark.createDataFrame(TEMPLATES, "TextKey long, CategoryName string, Subject string, Text string")
    people = [("a", "Eva", "{{eventDate}}", " a@x ", "Caps", "E1", "La $1 {{customerName}}", D("2025-03-04")), ("b", "Eva", "Gil", "b", "Caps", None, None, None),
              ("c", None, "Gil", "c", "Bikes", "E2", "Feria", D("2025-03-04")), ("d", "Eva", "Gil", "d", "Pumps", None, None, None),
              ("e", "Eva", "Gil", "e", None, None, None, None)]
    schema = "CustomerId string, FirstName string, LastName string, PrimaryEmail string, FavoriteCategory string, EventId string, Title string, EventDate date"
    got = {r.CustomerId: tuple(r)[1:] for r in emails_from_templates(spark.createDataFrame(people, schema), texts).collect()}
    assert got == {"a": (2, "a@x", "Caps", "Eva {{eventDate}}: La $1 {{customerName}} }} 2025-03-04"), "b": (1, "b", "Hola", "Para Eva Gil"),
                   "c": (7, "c", "s", "Feria"), "d": (10, "d", "s {x}", "a\n$1 \\ Eva GilEva Gil"), "e": (1, "e", "Hola", "Para Eva Gil")}
    alone = emails_from_templates(spark.createDataFrame(people[:1], schema), texts.where("TextKey = 1")).first()
    assert tuple(alone) == ("a", None, "a@x", None, None)


def message(key, text):
    """A made-up chat message."""
    return {"MessageId": key, "ConversationId": "c", "SentAt": TS, "Role": "user", "Text": text}


def test_category_trend_sums_lines_before_buyers_join(spark, data_dir):
    # Groups of category, order and buyer at once would fill a task's memory.
    plan = category_sales_trend(load_tables(spark, os.path.join(data_dir, "sf0.001")))._jdf.queryExecution().analyzed().toString()
    keys = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert keys and not any("CategoryName" in k and "CustomerId" in k for k in keys)

"""Category trends, lasting changes, applied payments and mistyped names, against SQL and brute force."""

from __future__ import annotations

import os
from itertools import combinations
from math import log

import duckdb
import pytest

from pedalytics.operators.prose import prose_customers
from pedalytics.operators.receivables import APPLY_PAYMENTS_SQL, apply_payments
from pedalytics.operators.trends import CATEGORY_SALES_BY_MONTH_SQL, category_sales_trend, level_changes, sales_signals
from pedalytics.sources.tables import load_tables

from .helpers import assert_same_rows
from .tables import D, M, TS, bundle, customer, frame, line, order, product


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(category_sales_trend, CATEGORY_SALES_BY_MONTH_SQL), (apply_payments, APPLY_PAYMENTS_SQL)])
def test_jobs_equal_sql(spark, duck, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(load_tables(spark, root)), duck(root), sql)


def test_weeks_start_on_monday_and_gaps_are_zero(spark):
    t = bundle(spark, product=[product(1, cat="Caps")], retail_order=[order("a", None, "2025-01-01"), order("b", "x", "2025-01-13")],
               order_line=[line("a", 1, "01", 2, 5), line("b", 1, "77", 1, 5)])
    rows = sorted(tuple(r) for r in category_sales_trend(t, "week").collect())
    assert rows == [(D("2024-12-30"), "Caps", 1, 0, M(2), M(10), None), (D("2024-12-30"), "Sin categoría", 0, 0, M(0), M(0), None),
                    (D("2025-01-06"), "Caps", 0, 0, M(0), M(0), M(-10)), (D("2025-01-06"), "Sin categoría", 0, 0, M(0), M(0), M(0)),
                    (D("2025-01-13"), "Caps", 0, 0, M(0), M(0), M(0)), (D("2025-01-13"), "Sin categoría", 1, 1, M(1), M(5), M(5))]
    assert [r.period for r in category_sales_trend(t, "quarter").where("CategoryName = 'Caps'").collect()] == [D("2025-01-01")]
    with pytest.raises(ValueError):
        category_sales_trend(t, "day")


def cheapest(x):
    """Every split tried."""
    n = len(x)
    spread = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (2 * (n - 1))
    tried = []
    for runs in range(n // 3):
        for breaks in combinations(range(3, n - 2), runs):
            edges = [0, *breaks, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                parts = [x[a:b] for a, b in zip(edges, edges[1:])]
                cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + 3 * spread * log(n) * runs
                tried.append((round(cost, 6), runs, breaks))
    return list(min(tried)[2])


@pytest.mark.parametrize("series", [
    [5] * 12, [1, 1, 1, 9, 9, 9], [1, 2, 1, 2, 50, 51, 50, 52, 51, 3, 2, 3, 2], [0, 10, 0, 10, 0, 10, 0], [7, 7, 7, 90, 7, 7, 7, 7],
    [1, 1, 1, 1, 40, 40, 40, 40, 80, 80, 80, 81], [0, 0, 0, 4, 4, 0, 0, 0]])
def test_level_changes_cost_least(series):
    assert level_changes(series) == cheapest(series) == level_changes([v * 1000 for v in series])


def test_a_lasting_jump_is_found_and_a_steady_category_is_silent(spark):
    orders = [order(f"{m}", date=f"2025-{m:02}-05") for m in range(1, 13)]
    lines = [line(f"{m}", 1, "1", 1, 100 + m % 2 + (900 if m > 7 else 0)) for m in range(1, 13)] + [line(f"{m}", 2, "2", 1, 50 + m % 3) for m in range(1, 13)]
    t = bundle(spark, product=[product(1, cat="Caps"), product(2, cat="Bikes")], retail_order=orders, order_line=lines)
    rows = sales_signals(t).collect()
    assert [(r.CategoryName, r.period) for r in rows] == [("Caps", D("2025-08-01"))]
    assert rows[0].level_before == pytest.approx(100 + 4 / 7) and rows[0].level_after == pytest.approx(1000.4)


def test_payments_pay_their_own_invoice_then_the_oldest(spark):
    def invoice(key, who, total, date, status="Open"):
        return {"InvoiceId": key, "CustomerId": who, "OrderId": "a", "TotalAmount": M(total), "InvoiceDate": D(date) if date else None, "InvoiceStatus": status,
                "GoldLoadTimestamp": TS}

    def payment(key, invoice_id, amount, date, of="a", status="Completed"):
        return {"PaymentId": key, "InvoiceId": invoice_id, "OrderId": of, "PaymentAmount": M(amount), "PaymentDate": D(date) if date else None,
                "PaymentStatus": status, "GoldLoadTimestamp": TS}

    t = bundle(spark, retail_order=[order("a", "x"), order("a", "x"), order("b", "y"), order("c", None)],
               invoice=[invoice("i1", "x", 10, "2025-01-01"), invoice("i2", "x", 20, None, None), invoice("i3", "x", 30, "2025-01-03"), invoice("i4", "x", 99, "2024-01-01", "Void"),
                        invoice("i5", "y", 5, "2025-01-01")],
               payment=[payment("p1", "i3", 12, "2025-02-01"), payment("p2", "i3", 25, "2025-02-02"), payment("p3", None, 13, "2025-01-01"), payment("p4", "i4", 40, None),
                        payment("p5", None, 9, "2025-01-01", "c"), payment("p6", "i5", 7, "2025-01-01", "zz"), payment("p7", "i1", 50, "2025-01-01", status="Failed"),
                        payment("p8", None, 3, "2025-01-01", "b")])
    got = {(r.PaymentId, r.InvoiceId, r.CustomerId): r.applied for r in apply_payments(t).collect()}
    assert got == {("p1", "i3", "x"): M(12), ("p2", "i3", "x"): M(18), ("p3", "i1", "x"): M(10), ("p3", "i2", "x"): M(3), ("p2", "i2", "x"): M(7),
                   ("p4", "i2", "x"): M(10), ("p4", None, "x"): M(30), ("p5", None, None): M(9), ("p6", "i5", None): M(5), ("p6", None, None): M(2),
                   ("p8", None, "y"): M(3)}


def test_names_typed_with_mistakes(spark, data_dir):
    known = [("1", "José", "Pérez"), ("2", "JOSE ", " perez"), ("3", "Eva", "Gil"), ("4", "Eva", "Gila"), ("5", None, "Gil"), ("6", "Li", "Yu"), ("7", "Ana María", "del Sol")]
    texts = ["José Perez hizo compras.", "Eva Gil hizo compras.", "Eva  Gll hizo compras.", "Evaa Gilaa hizo compras.", "Lu Yi hizo compras.", "Nadie Aquí hizo compras.",
             "¿Abren hoy?", None, "Estas son las compras de na María dell Sol, siempre productos de Zeta."]
    people = frame(spark, "retail_customer", [customer(k, first, last) for k, first, last in known])
    rows = prose_customers(spark.createDataFrame(list(enumerate(texts)), "ProseKey long, Text string"), people).orderBy("ProseKey").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("ambiguous", None, 0, 2), ("matched", "3", 0, 1), ("matched", "3", 1, 1), ("matched", "4", 2, 1), ("matched", "6", 2, 1), ("not_found", None, None, 0),
        ("no_name", None, None, 0), ("no_name", None, None, 0), ("matched", "7", 2, 1)]


def test_matched_names_equal_a_comparison_with_every_customer(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = prose_customers(spark.read.parquet(f"{root}/purchase_prose.parquet"), load_tables(spark, root).retail_customer).toPandas()
    plain = "regexp_replace(trim(strip_accents(lower({}))), '\\s+', ' ', 'g')"
    want = duckdb.sql(f"""
        WITH d AS (SELECT ProseKey, levenshtein({plain.format('Name')}, {plain.format("FirstName || ' ' || LastName")}) AS distance
                   FROM got, '{root}/retail_customer.parquet' WHERE Name IS NOT NULL AND FirstName IS NOT NULL AND LastName IS NOT NULL)
        SELECT ProseKey, min(distance) AS distance, count(*) AS candidates FROM d JOIN (SELECT ProseKey, min(distance) AS distance FROM d GROUP BY ALL) USING (ProseKey, distance)
        WHERE distance <= 2 GROUP BY ProseKey""").fetchall()
    assert {(r.ProseKey, r.distance, r.candidates) for r in got.itertuples() if r.candidates} == set(want)
    assert len(want) > 10

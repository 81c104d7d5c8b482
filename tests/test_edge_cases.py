"""Hand-built cases: fan-out, nulls, ties, key readings, boundaries and sort order.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from pedalytics.operators import analytics as A
from pedalytics.operators import hierarchy as H
from pedalytics.operators import maintenance as M
from pedalytics.operators import orders as O
from pedalytics.operators import segments as SG

from .tables import CATEGORIES, D, M as money, bundle, customer, line, order, product


def test_ledger_multiplies_lines_invoices_payments(spark):
    t = bundle(spark,
               retail_order=[order("O1", total=30), order("O2", date="2025-01-11")],
               order_line=[line("O1", 1), line("O1", 2), line("O1", 3)],
               invoice=[{"InvoiceId": "I1", "OrderId": "O1", "TotalAmount": money(30)}],
               payment=[{"PaymentId": "P1", "InvoiceId": "I1", "OrderId": "O1"},
                        {"PaymentId": "P2", "InvoiceId": "I1", "OrderId": "O1"},
                        {"PaymentId": "P3", "InvoiceId": None, "OrderId": "O1"}])
    rows = O.order_ledger(t).collect()
    assert len(rows) == 7
    assert [r.OrderId for r in rows][0] == "O2"  # newest date first
    o2 = [r for r in rows if r.OrderId == "O2"][0]
    assert o2.InvoiceId is None and o2.OrderLineNumber is None and o2.PaymentId is None
    o1_lines = [r.OrderLineNumber for r in rows if r.OrderId == "O1"]
    assert o1_lines == sorted(o1_lines)
    assert all(r.LineTotal == Decimal("10.0000") for r in rows if r.OrderId == "O1")


def test_order_summary_counts_zero_lines_and_groups_by_header(spark):
    t = bundle(spark, retail_order=[order("O1", number="N", total=5), order("O2", number="N", total=5),
                                    order("O3", number="X", date="2025-01-01")],
               order_line=[line("O1", 1), line("O1", 1)])
    rows = O.order_summary(t).collect()
    by = {r.OrderNumber: r.LineCount for r in rows}
    assert by == {"N": 1, "X": 0}
    assert rows[0].OrderNumber == "X"  # sorted by date


def test_text_and_numeric_product_keys(spark):
    t = bundle(spark, retail_order=[order("O1")],
               order_line=[line("O1", 1, pid="007"), line("O1", 2, pid=" 7"), line("O1", 3, pid="x1")],
               product=[product(7)], product_category=CATEGORIES)
    assert O.order_line_details(t).count() == 0
    base = A.category_spend_base(t).collect()
    assert [(r.CategoryName, r.BaseTotalSpent) for r in base] == [("Helmets", Decimal("20.00"))]


def test_spend_measures_treat_missing_categories_differently(spark):
    t = bundle(spark, retail_order=[order("O1")],
               order_line=[line("O1", 1, pid="7", q=2, p=5, DiscountAmount=money(1)),
                           line("O1", 2, pid="8", q=1, p=3, TaxAmount=money(2))],
               product=[product(7, cat=None, cat_id="99"), product(8, cat="Helmets", cat_id="14")],
               product_category=CATEGORIES)
    net = {r.CategoryName: r.TotalSpent for r in A.category_spend_net(t).collect()}
    assert net == {"Sin categoría": Decimal("9.00"), "Helmets": Decimal("5.00")}
    base = {r.CategoryName: r.BaseTotalSpent for r in A.category_spend_base(t).collect()}
    assert base == {None: Decimal("10.00"), "Helmets": Decimal("3.00")}
    gross = {r.CategoryName: r.TotalSpent for r in A.category_spend_gross(t).collect()}
    assert gross == {"Helmets": Decimal("3.0000")}


def test_boundary_and_oldest_newest_on_one_date(spark):
    t = bundle(spark, retail_order=[order("O2"), order("O1"), order("O3"), order("O4", date=None)])
    b = A.boundary_orders(t).collect()
    assert len(b) == 6
    on = {r.Tipo: r.OrderId for r in A.oldest_newest_order(t).collect()}
    assert on == {"Orden más antigua": "O1", "Orden más reciente": "O3"}
    empty = bundle(spark, retail_order=[order("O9", date=None)])
    assert A.oldest_newest_order(empty).count() == 0
    assert A.boundary_orders(empty).count() == 0


def test_audit_tolerance_and_nulls(spark):
    t = bundle(spark, retail_order=[order("O1")],
               order_line=[line("O1", 1, q=1, p="10.00", total="10.00"),
                           line("O1", 2, q=1, p="10.00", total="10.01"),
                           line("O1", 3, q=None, p="10.00", total="10.00"),
                           line("O1", 4, pid="999")],
               product=[product(7)], product_category=CATEGORIES)
    rows = {r.OrderLineNumber: r for r in A.audit_line_totals(t, 0.0001).collect()}
    assert set(rows) == {2, 3}
    assert rows[3].CalcBase is None and rows[3].Diff == Decimal("10.0000")
    assert rows[2].Diff == Decimal("0.0100")
    assert A.audit_line_totals(t, 0.02).where("OrderLineNumber = 2").count() == 0


def test_rebase_offsets(spark):
    assert M.rebase_offset(bundle(spark), dt.date(2026, 1, 1)) == 0
    t = bundle(spark, retail_order=[order("O1", date="2026-01-01")])
    assert M.rebase_offset(t, dt.date(2026, 1, 1)) == -1
    off, shifted = M.rebase_dates(t, dt.date(2026, 1, 10))
    assert off == 8
    assert shifted["retail_order"].first().OrderDate == dt.date(2026, 1, 9)
    again = bundle(spark, retail_order=[r.asDict() for r in shifted["retail_order"].collect()])
    assert M.rebase_offset(again, dt.date(2026, 1, 10)) == 0


def test_recompute_totals_null_sums_and_idempotence(spark):
    rows = [order("O1", total=99, SubTotal=money(99), TaxAmount=money(5)),
            order("O2", total=7, SubTotal=money(7), TaxAmount=money(1))]
    t = bundle(spark, retail_order=rows, order_line=[line("O1", 1, total=None, q=None)])
    reset = {r.OrderId: r for r in M.recompute_totals(t, True).collect()}
    assert reset["O1"].OrderTotal is None and reset["O1"].TaxAmount == Decimal("0.00")
    assert reset["O2"].OrderTotal == Decimal("7.00") and reset["O2"].TaxAmount == Decimal("1.00")
    keep = {r.OrderId: r for r in M.recompute_totals(t, False).collect()}
    assert keep["O1"].OrderTotal == Decimal("0.00") and keep["O1"].TaxAmount == Decimal("5.00")
    once = M.recompute_totals(t, False)
    twice = M.recompute_totals(t.replace(retail_order=once), False)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_seeding_is_repeatable_and_independent_of_partitioning(spark):
    cust = [customer(f"CID-{i:03d}") for i in range(1, 30)]
    acc = [{"CustomerAccountId": f"A{i}", "CustomerId": f"CID-{i:03d}"} for i in range(1, 29)]
    prods = [product(i, price=i) for i in range(1, 40)]
    t = bundle(spark, retail_customer=cust, customer_account=acc, product=prods)
    a = M.seed_orders(t, 7, 5, "2026-01-01", 31)
    t2 = t.replace(retail_customer=t.retail_customer.repartition(7))
    b = M.seed_orders(t2, 7, 5, "2026-01-01", 31)
    la = sorted(a["lines"].collect())
    assert la == sorted(b["lines"].collect())
    assert a["rejects"].collect()[0].CustomerId == "CID-029"
    assert {r.ProductId for r in la} <= {str(i) for i in range(1, 21)}
    assert all(1 <= r.Quantity <= 10 for r in la)
    per_order = {}
    for r in la:
        per_order.setdefault(r.OrderNumber, []).append(r)
    for rs in per_order.values():
        assert 1 <= len(rs) <= 5
        assert rs[0].OrderTotal == sum(x.LineTotal for x in rs)
    assert sorted(la) != sorted(M.seed_orders(t, 8, 5, "2026-01-01", 31)["lines"].collect())
    headers = {r.OrderId: r for r in a["headers"].collect()}
    assert set(headers) == set(per_order) and len(headers) == 28 * 5
    assert all(headers[n].OrderTotal == rs[0].OrderTotal for n, rs in per_order.items())
    assert sorted((r.OrderId, r.OrderLineNumber) for r in a["order_lines"].collect()) == \
        sorted((r.OrderNumber, r.OrderLineNumber) for r in la)


def test_distinct_seeding_with_a_pool_of_two(spark):
    t = bundle(spark, retail_customer=[customer(f"CID-{i}") for i in range(1, 20)],
               product=[product(1, price=3), product(2, price=4), product(3, price=None)])
    lines = M.seed_orders_distinct(t, 1, dt.datetime(2026, 2, 1, 9, 0), 5)["lines"].collect()
    per_order = {}
    for r in lines:
        per_order.setdefault(r.OrderNumber, []).append(r.ProductId)
    assert len(per_order) == 19 * 5
    for ps in per_order.values():
        assert len(ps) <= 2 and len(set(ps)) == len(ps)
    assert all(n.startswith("SO-2026") or n.startswith("SO-2025") for n in per_order)


def test_empty_pool_fails(spark):
    t = bundle(spark, product=[product(1, status="active")])
    with pytest.raises(ValueError):
        M.product_pool(t, "active")


def test_favourite_category_ties_and_nulls(spark):
    t = bundle(spark,
               retail_order=[order("O1", cid="C1"), order("O2", cid="C2"), order("O3", cid="C3")],
               order_line=[line("O1", 1, pid="1"), line("O1", 2, pid="2"),
                           line("O2", 1, pid="3", total=None), line("O2", 2, pid="1", q=1, p=1),
                           line("O3", 1, pid="4", q=9, p=9), line("O3", 2, pid="2", q=1, p=10)],
               product=[product(1, cat="Caps"), product(2, cat="Bikes"), product(3, cat="Zeta"),
                        product(4, cat=None)])
    fav = {r.CustomerId: r.FavoriteCategory for r in SG.favorite_category(t).collect()}
    assert fav == {"C1": "Bikes", "C2": "Caps", "C3": None}


def test_contactable_rules(spark):
    t = bundle(spark, retail_customer=[
        customer("C1"), customer("C2", active=False), customer("C3", active=None),
        customer("C4", email=None), customer("C5", email="   "), customer("C6", email="")])
    assert [r.CustomerId for r in SG.contactable_customers(t).collect()] == ["C1"]


def test_conform_segment(spark):
    df = spark.createDataFrame([("a@b", None, "x", "Caps")],
                               "primaryemail string, firstname string, LASTNAME string, FavoriteCategory string")
    r = SG.conform_segment(df, key=None).collect()[0]
    assert (r.FirstName, r.LastName, r.PrimaryEmail, r.FavoriteCategory) == ("", "x", "a@b", "Caps")
    with pytest.raises(ValueError):
        SG.conform_segment(df.withColumn("extra", df.firstname), key=None)
    with pytest.raises(ValueError):
        SG.conform_segment(df.select("firstname", "firstname", "LASTNAME", "primaryemail"), key=None)


def test_segment_dedupes_audience_and_drops_non_buyers(spark):
    t = bundle(spark, retail_customer=[customer("C1"), customer("C2")],
               retail_order=[order("O1", cid="C1")], order_line=[line("O1", 1, pid="1")],
               product=[product(1, cat="Caps")])
    rows = SG.customer_segment(t, ["C1", "C1", "C2"]).collect()
    assert [(r.CustomerId, r.FavoriteCategory) for r in rows] == [("C1", "Caps")]


def test_latest_order_tie_goes_to_highest_id(spark):
    t = bundle(spark, retail_order=[order("A1", cid="C1", date="2025-02-01"),
                                    order("A2", cid="C1", date="2025-02-01"),
                                    order("A3", cid="C1", date="2025-01-01"),
                                    order("A4", cid="C1", date=None)])
    assert O.latest_order(t).collect()[0].OrderId == "A2"


def test_customer_orders_date_bounds_are_inclusive(spark):
    t = bundle(spark, retail_order=[order("O1", date="2025-01-01"), order("O2", date="2025-01-31"),
                                    order("O3", date="2025-02-01"), order("O4", date=None)])
    assert [r.OrderId for r in O.customer_orders(t, "2025-01-01", "2025-01-31").collect()] == ["O2", "O1"]
    assert O.customer_orders(t).count() == 4


def test_orders_by_name_ignores_case_and_spaces(spark):
    t = bundle(spark, retail_customer=[customer("C1", first=" Ana ", last="PÉREZ "),
                                       customer("C2", first="ana", last="pérez"),
                                       customer("C3", first="Ana", last="Perez")],
               retail_order=[order("O1", cid="C1"), order("O2", cid="C2"), order("O3", cid="C3")])
    rows = O.orders_by_name(t, ["ana pérez", "ana pérez"]).collect()
    assert sorted(r.OrderId for r in rows) == ["O1", "O2"]


def test_sales_trend_fills_empty_months(spark):
    t = bundle(spark, retail_order=[order("O1", date="2025-01-15"), order("O2", date="2025-03-02")],
               order_line=[line("O1", 1, q=2, p=5), line("O2", 1, q=1, p=4)])
    rows = A.sales_trend(t).collect()
    assert [r.month for r in rows] == [D("2025-01-01"), D("2025-02-01"), D("2025-03-01")]
    assert [r.revenue for r in rows] == [Decimal("10.00"), Decimal("0.00"), Decimal("4.00")]
    assert [r.revenue_change for r in rows] == [None, Decimal("-10.00"), Decimal("4.00")]


def test_reconciliation_statuses(spark):
    t = bundle(spark, retail_order=[order(o) for o in ("O1", "O2", "O3", "O4")],
               invoice=[{"InvoiceId": "I2", "OrderId": "O2", "TotalAmount": money(10)},
                        {"InvoiceId": "I3", "OrderId": "O3", "TotalAmount": money(10)},
                        {"InvoiceId": "I4", "OrderId": "O4", "TotalAmount": money(10)}],
               payment=[{"PaymentId": "P2", "OrderId": "O2", "PaymentAmount": money(10),
                         "PaymentStatus": "Completed"},
                        {"PaymentId": "P3", "OrderId": "O3", "PaymentAmount": money(4),
                         "PaymentStatus": "Completed"},
                        {"PaymentId": "P3b", "OrderId": "O3", "PaymentAmount": money(6),
                         "PaymentStatus": "Pending"},
                        {"PaymentId": "P4", "OrderId": "O4", "PaymentAmount": money(12),
                         "PaymentStatus": "Completed"}])
    st = {r.OrderId: r.status for r in A.order_payment_reconciliation(t).collect()}
    assert st == {"O1": "no_invoice", "O2": "paid", "O3": "open", "O4": "overpaid"}


def test_account_roots_with_chain_and_cycle(spark):
    acc = [{"CustomerAccountId": a, "CustomerId": "C", "ParentAccountId": p} for a, p in
           [("A", None), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "zz"),
            ("X", "Y"), ("Y", "X"), ("Z", "X")]]
    t = bundle(spark, customer_account=acc)
    got = {r.CustomerAccountId: (r.root_account_id, r.levels) for r in H.account_root(t).collect()}
    assert got == {"A": ("A", 0), "B": ("A", 1), "C": ("A", 2), "D": ("A", 3), "E": ("E", 0),
                   "X": (None, None), "Y": (None, None), "Z": (None, None)}


def test_category_tree_with_cycle(spark):
    cats = [{"CategoryID": 1, "CategoryName": "Root"},
            {"CategoryID": 2, "ParentCategoryId": "1", "CategoryName": "Mid"},
            {"CategoryID": 3, "ParentCategoryId": " 02", "CategoryName": "Leaf"},
            {"CategoryID": 8, "ParentCategoryId": "9", "CategoryName": "Loop A"},
            {"CategoryID": 9, "ParentCategoryId": "8", "CategoryName": "Loop B"}]
    t = bundle(spark, product_category=cats, retail_order=[order("O1")],
               product=[product(10, cat_id="3"), product(11, cat_id="2"), product(12, cat_id="8"),
                        product(13, cat_id="9")],
               order_line=[line("O1", 1, pid="10", q=1, p=5), line("O1", 2, pid="11", q=1, p=7),
                           line("O1", 3, pid="12", q=1, p=1), line("O1", 4, pid="13", q=1, p=2)])
    got = {r.CategoryID: (r.depth, r.direct_revenue, r.total_revenue)
           for r in H.category_tree_spend(t).collect()}
    assert got[1] == (0, Decimal("0.00"), Decimal("12.00"))
    assert got[2] == (1, Decimal("7.00"), Decimal("12.00"))
    assert got[3] == (2, Decimal("5.00"), Decimal("5.00"))
    assert got[8] == (None, Decimal("1.00"), Decimal("1.00"))
    assert got[9] == (None, Decimal("2.00"), Decimal("2.00"))


def test_append_orders_rejects_known_ids_and_routes_lines(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2026, 2, 1)
    t = bundle(spark,
               retail_order=[order("O1", GoldLoadTimestamp=early) | {"GoldLoadTimestamp": early},
                             order("O2") | {"GoldLoadTimestamp": late},
                             order("O1", total=3) | {"GoldLoadTimestamp": late}],
               order_line=[line("O2", 1) | {"GoldLoadTimestamp": "2026-02-01 00:00:00.5"},
                           line("O9", 1) | {"GoldLoadTimestamp": "2026-02-01 00:00:00"}])
    parts = M.append_orders(t, dt.datetime(2026, 1, 1))
    res = {r.OrderId: (r.accepted, r.lines_added) for r in parts["result"].collect()}
    assert res == {"O2": (True, 1), "O1": (False, 0)}
    assert parts["rejected_lines"].collect()[0].OrderId == "O9"
    assert parts["retail_order"].count() == 2


def test_referential_integrity_counts(spark):
    t = bundle(spark, retail_customer=[customer("C1")],
               retail_order=[order("O1", cid="C1"), order("O2", cid="C9"), order("O3", cid=None)],
               order_line=[line("O1", 1, pid="0007"), line("O1", 2, pid="x"), line("O1", 2, pid="x")],
               product=[product(7)])
    got = {r.relationship: (r.rows_checked, r.orphans)
           for r in __import__("pedalytics.operators.quality", fromlist=["q"])
           .referential_integrity_report(t).collect()}
    assert got["order_customer"] == (2, 1)
    assert got["line_product"] == (2, 1)
    assert got["line_order"] == (2, 0)


def test_invoice_aging_buckets_and_payments(spark):
    as_of = D("2026-02-01")

    def inv(iid, due_days_ago, total, cid="CID-1", status="Open", issued="2026-01-01"):
        due = None if due_days_ago is None else as_of - dt.timedelta(days=due_days_ago)
        return {"InvoiceId": iid, "OrderId": "O1", "CustomerId": cid, "TotalAmount": money(total),
                "DueDate": due, "InvoiceStatus": status, "InvoiceDate": D(issued) if issued else None}

    def pay(pid, iid, amount, status="Completed", date="2026-01-15"):
        return {"PaymentId": pid, "OrderId": "O1", "InvoiceId": iid, "PaymentAmount": money(amount),
                "PaymentStatus": status, "PaymentDate": D(date) if date else None}

    t = bundle(spark,
               invoice=[inv("I0", 0, 10), inv("I1", 1, 20), inv("I30", 30, 30), inv("I31", 31, 40),
                        inv("I90", 90, 50), inv("I91", 91, 60), inv("IN", None, 70),
                        inv("IV", 200, 80, status="Void"), inv("IF", 5, 90, issued="2026-03-01"),
                        inv("IP", 45, 100), inv("IX", 45, 100, cid="CID-2")],
               payment=[pay("P1", "IP", 30), pay("P2", "IP", 25, date=None),
                        pay("P3", "IP", 40, date="2026-02-02"), pay("P4", "IP", 45, status="Refunded"),
                        pay("P5", "IX", 100), pay("P6", None, 500)])
    rows = {r.CustomerId: r for r in A.invoice_aging(t, as_of).collect()}
    assert set(rows) == {"CID-1"}  # CID-2 paid in full
    r = rows["CID-1"]
    assert r.open_invoices == 8
    assert (r.current, r.d1_30, r.d31_60, r.d61_90, r.d90_plus) == (
        money(10 + 70), money(20 + 30), money(40 + 45), money(50), money(60))
    assert r.total_open == money(10 + 70 + 20 + 30 + 40 + 45 + 50 + 60)


def test_rfm_scores_and_segments_match_brute_force(spark):
    as_of = D("2026-02-01")
    # Made-up shop: customer i has i orders of one line worth 1000 + i, the
    # latest placed a distinct number of days before the as-of day.
    n = 100
    orders, lines = [], []
    for i in range(1, n + 1):
        latest = as_of - dt.timedelta(days=(i * 37) % n + 1)
        for k in range(i):
            oid = f"O{i}-{k}"
            orders.append(order(oid, f"CID-{i:03d}", date=str(latest - dt.timedelta(days=3 * k))))
            lines.append(line(oid, 1, q=1, p=1000 + i))
    orders.append(order("LATE", "CID-001", date="2026-03-01"))  # after the as-of day
    orders.append(order("GHOST", "CID-999"))  # no such customer
    t = bundle(spark, retail_customer=[customer(f"CID-{i:03d}") for i in range(1, n + 1)],
               retail_order=orders, order_line=lines)
    got = {r.CustomerId: r for r in SG.rfm_segments(t, as_of).collect()}

    rec = {f"CID-{i:03d}": (i * 37) % n + 1 for i in range(1, n + 1)}
    freq = {f"CID-{i:03d}": i for i in range(1, n + 1)}
    mon = {f"CID-{i:03d}": money(i * (1000 + i)) for i in range(1, n + 1)}

    def cuts(values):
        s = sorted(values)
        return [s[math.ceil(p * len(s)) - 1] for p in SG.RFM_CUTS]

    rc, fc, mc = cuts(rec.values()), cuts(freq.values()), cuts(mon.values())

    def label(r, f, m):
        if r >= 4 and f >= 4 and m >= 4:
            return "champions"
        if r <= 2 and f >= 3:
            return "at_risk"
        if f >= 4:
            return "loyal"
        if r >= 4 and f <= 2:
            return "new"
        if r == 1 and f <= 2:
            return "lost"
        return "regular"

    assert set(got) == set(rec)
    for cid, row in got.items():
        r = 1 + sum(rec[cid] < c for c in rc)
        f = 1 + sum(freq[cid] > c for c in fc)
        m = 1 + sum(mon[cid] > c for c in mc)
        assert (row.recency_days, row.frequency, row.monetary) == (rec[cid], freq[cid], mon[cid])
        assert (row.r_score, row.f_score, row.m_score) == (r, f, m)
        assert row.rfm == f"{r}{f}{m}" and row.segment == label(r, f, m)
    assert {row.segment for row in got.values()} >= {"champions", "lost", "regular"}

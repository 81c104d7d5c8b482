"""Order analytics and audits.

The three spend measures are different definitions and all are kept:
gross (quantity × price, by the category table's name), net (line total −
discount + tax, by the product's category name) and base (stored line
totals). None filters on order status or converts currency.

Per-customer results are aggregations with a map-side combine; the one
customer who places a few percent of all orders therefore never becomes a
single hot task. Global extremes are one-row aggregates joined back by
broadcast, which is safe because they have exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.joins import one_row
from pedalytics.functions.keys import whole_number
from pedalytics.operators import segments
from pedalytics.sources.tables import RetailTables


def order_counts(t: RetailTables) -> DataFrame:
    """Distinct orders per non-null ``CustomerId``."""
    return (t.orders_of("CustomerId", customer=True).groupBy("CustomerId")
            .agg(F.count("*").alias("OrderCount")))


def customer_order_counts(t: RetailTables) -> DataFrame:
    """Orders per customer, most first, ties by id."""
    return order_counts(t).orderBy(F.col("OrderCount").desc(), "CustomerId")


def top_customers_by_orders(t: RetailTables, top: int = 5) -> DataFrame:
    """The ``top`` customers with the most orders; rank 1 is the highest.

    A top-k (``orderBy().limit()``) keeps only ``top`` rows per partition
    before the final merge; the rank is numbered over those few rows only.
    """
    best = order_counts(t).orderBy(F.col("OrderCount").desc(), "CustomerId").limit(top)
    w = Window.orderBy(F.col("OrderCount").desc(), "CustomerId")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "CustomerId",
                       "OrderCount")


def order_date_span(t: RetailTables) -> DataFrame:
    """Earliest and latest order date of every customer row (nulls without dated orders)."""
    span = (t.retail_order.where("CustomerId IS NOT NULL").groupBy("CustomerId")
            .agg(F.min("OrderDate").alias("MinOrderDate"), F.max("OrderDate").alias("MaxOrderDate")))
    return t.retail_customer.select("CustomerId").join(span, "CustomerId", "left")


def _numeric_product_lines(t: RetailTables, *product_cols: str) -> DataFrame:
    """Distinct lines of distinct customer orders, joined to products by the numeric key."""
    o = t.orders_of("CustomerId", customer=True)
    lines = t.lines.withColumn("pnum", whole_number("ProductId"))
    prod = t.product.select(F.col("ProductID").alias("pnum"), *product_cols)
    return o.join(lines, "OrderId").join(prod, "pnum")


def category_spend_gross(t: RetailTables) -> DataFrame:
    """Sum of quantity × price per customer and category-table name."""
    cats = t.product_category.select(
        F.col("CategoryID").alias("cnum"), "CategoryName")
    j = (_numeric_product_lines(t, "ProductCategoryID")
         .withColumn("cnum", whole_number("ProductCategoryID")).join(cats, "cnum"))
    return (j.groupBy("CustomerId", "CategoryName")
            .agg(F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("TotalSpent"))
            .orderBy("CustomerId", F.col("TotalSpent").desc()))


def category_spend_net(t: RetailTables) -> DataFrame:
    """Sum of line total − discount + tax (nulls as 0) per customer and product category."""
    j = _numeric_product_lines(t, "CategoryName")
    z = F.lit(0)
    net = (F.coalesce("LineTotal", z) - F.coalesce("DiscountAmount", z)
           + F.coalesce("TaxAmount", z))
    return (j.withColumn("CategoryName", F.coalesce("CategoryName", F.lit("Sin categoría")))
            .groupBy("CustomerId", "CategoryName").agg(F.sum(net).alias("TotalSpent"))
            .orderBy("CustomerId", F.col("TotalSpent").desc()))


def category_spend_base(t: RetailTables) -> DataFrame:
    """Sum of stored line totals (null as 0) per customer and product category."""
    j = _numeric_product_lines(t, "CategoryName")
    return (j.groupBy("CustomerId", "CategoryName")
            .agg(F.sum(F.coalesce("LineTotal", F.lit(0))).cast("decimal(28,2)")
                 .alias("BaseTotalSpent"))
            .orderBy("CustomerId", F.col("BaseTotalSpent").desc()))


def boundary_orders(t: RetailTables) -> DataFrame:
    """Every order on the earliest and on the latest order date."""
    o = t.orders_of("OrderNumber", "CustomerId", "OrderDate").where(F.col("OrderDate").isNotNull())
    ext = one_row(o.agg(F.min("OrderDate").alias("lo"), F.max("OrderDate").alias("hi")))
    j = o.join(ext, (o.OrderDate == ext.lo) | (o.OrderDate == ext.hi))
    cols = ["OrderId", "OrderNumber", "CustomerId", "OrderDate"]
    lo = j.where(F.col("OrderDate") == F.col("lo")).select(F.lit("MIN_DATE").alias("RecordType"), *cols)
    hi = j.where(F.col("OrderDate") == F.col("hi")).select(F.lit("MAX_DATE").alias("RecordType"), *cols)
    return lo.unionByName(hi)


def oldest_newest_order(t: RetailTables) -> DataFrame:
    """The oldest order (lowest id on the first date) and the newest (highest id on the last)."""
    o = t.retail_order.where(F.col("OrderDate").isNotNull())
    ext = o.agg(
        F.min(F.struct("OrderDate", "OrderId", "CustomerId")).alias("old"),
        F.max(F.struct("OrderDate", "OrderId", "CustomerId")).alias("new"),
    ).where(F.col("old").isNotNull())
    cols = lambda k: [F.col(f"{k}.OrderDate").alias("Fecha"), F.col(f"{k}.CustomerId").alias("CustomerId"),
                      F.col(f"{k}.OrderId").alias("OrderId")]
    return (ext.select(F.lit("Orden más antigua").alias("Tipo"), *cols("old"))
            .unionByName(ext.select(F.lit("Orden más reciente").alias("Tipo"), *cols("new"))))


def audit_line_totals(t: RetailTables, tolerance: float = 0.0001) -> DataFrame:
    """Lines whose stored total disagrees with quantity × price, has gaps, or lacks a category.

    Lines of unknown products are not reported. ``CalcBase`` keeps nulls;
    ``Diff`` reads each null as 0.
    """
    o = t.orders_of("CustomerId", "OrderNumber", customer=True)
    lines = t.lines.withColumn("pnum", whole_number("ProductId"))
    prod = t.product.select(
        F.col("ProductID").alias("pnum"), "ProductCategoryID",
        whole_number("ProductCategoryID").alias("cnum"))
    cats = t.product_category.select(
        F.col("CategoryID").alias("cnum"), "CategoryID", "CategoryName")
    j = o.join(lines, "OrderId").join(prod, "pnum").join(cats, "cnum", "left")
    z = F.lit(0)
    calc = F.col("Quantity") * F.col("UnitPrice")
    diff = F.coalesce("LineTotal", z) - F.coalesce("Quantity", z) * F.coalesce("UnitPrice", z)
    j = j.select("CustomerId", "OrderId", "OrderNumber", "OrderLineNumber", "ProductId", "Quantity",
                 "UnitPrice", "LineTotal", calc.alias("CalcBase"),
                 diff.cast("decimal(38,4)").alias("Diff"), "ProductCategoryID", "CategoryID",
                 "CategoryName")
    flagged = (F.col("LineTotal").isNull() | F.col("Quantity").isNull() | F.col("UnitPrice").isNull()
               | (F.abs("Diff") > F.lit(tolerance).cast("decimal(38,10)"))
               | F.col("CategoryID").isNull())
    return j.where(flagged).orderBy(F.abs("Diff").desc())


def sales_trend(t: RetailTables) -> DataFrame:
    """Monthly orders, buyers, units and revenue, with the change from the previous month.

    Months between the first and the last order month are all present, with
    zeros when there were no orders. The month series is generated from the
    one-row min/max aggregate, so it has one row per calendar month.
    """
    o = (t.orders_of("CustomerId", "OrderDate").where(F.col("OrderDate").isNotNull())
         .withColumn("month", F.trunc("OrderDate", "month")))
    per_order = o.groupBy("month").agg(
        F.count("*").alias("orders"), F.count_distinct("CustomerId").alias("buyers"))
    per_line = (o.select("OrderId", "month").join(t.lines.select("OrderId", "Quantity", "LineTotal"), "OrderId")
                .groupBy("month").agg(F.sum("Quantity").alias("units"),
                                      F.sum("LineTotal").alias("revenue")))
    months = o.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    z = F.lit(0)
    m = (months.join(per_order, "month", "left").join(per_line, "month", "left")
         .select("month",
                 F.coalesce("orders", z).cast("long").alias("orders"),
                 F.coalesce("buyers", z).cast("long").alias("buyers"),
                 F.coalesce("units", z).cast("decimal(28,2)").alias("units"),
                 F.coalesce("revenue", z).cast("decimal(28,2)").alias("revenue")))
    # One row per month: a few dozen rows, so a single ordered window is cheap.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return m.withColumn("revenue_change", (F.col("revenue") - prev).cast("decimal(29,2)")) \
        .orderBy("month")


def customer_order_profile(t: RetailTables) -> DataFrame:
    """One summary row per customer: orders, date span, spend, favourite and contactability.

    Order lines are joined once and summed by category; spend and favourite both come from those sums.
    """
    o = t.orders_of("CustomerId", "OrderDate", customer=True)
    per_cust = o.groupBy("CustomerId").agg(
        F.count("*").alias("orders"), F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"))
    known = segments.product_by_text(t, "CategoryName").withColumn("known", F.lit(True))
    by_category = (o.select("OrderId", "CustomerId").join(t.lines.select("OrderId", "ProductId", "LineTotal"), "OrderId")
                   .join(known, "ProductId", "left").groupBy("CustomerId", "known", "CategoryName").agg(F.sum("LineTotal").alias("spend")))
    bought = by_category.groupBy("CustomerId").agg(
        F.sum("spend").alias("spend"), F.min(F.when(F.col("known"), segments.category_rank()))["name"].alias("favorite_category"))
    c = t.retail_customer.select(
        "CustomerId",
        F.coalesce(F.col("IsActive") & (F.trim("PrimaryEmail") != ""), F.lit(False)).alias("contactable"))
    z = F.lit(0)
    return (c.join(per_cust, "CustomerId", "left").join(bought, "CustomerId", "left")
            .select("CustomerId", F.coalesce("orders", z).cast("long").alias("orders"),
                    "first_order", "last_order",
                    F.coalesce("spend", z).cast("decimal(28,2)").alias("spend"),
                    "favorite_category", "contactable"))


def order_payment_reconciliation(t: RetailTables) -> DataFrame:
    """Per order: invoiced and completed-paid amounts, balance and a status.

    Invoices and payments are aggregated per order before the join, so each
    join is one row per order on either side.
    """
    o = t.orders_of("OrderTotal")
    inv = t.invoice.groupBy("OrderId").agg(
        F.sum("TotalAmount").alias("inv_sum"), F.count("*").alias("n_inv"))
    pay = (t.payment.where(F.col("PaymentStatus") == "Completed")
           .groupBy("OrderId").agg(F.sum("PaymentAmount").alias("paid")))
    z = F.lit(0)
    j = o.join(inv, "OrderId", "left").join(pay, "OrderId", "left").select(
        "OrderId", "OrderTotal",
        F.coalesce("inv_sum", z).cast("decimal(28,2)").alias("invoiced"),
        F.coalesce("paid", z).cast("decimal(28,2)").alias("paid"), "n_inv")
    bal = (F.col("invoiced") - F.col("paid")).cast("decimal(29,2)")
    status = (F.when(F.col("n_inv").isNull(), "no_invoice").when(bal == 0, "paid")
              .when(bal > 0, "open").otherwise("overpaid"))
    return j.select("OrderId", "OrderTotal", "invoiced", "paid", bal.alias("balance"),
                    status.alias("status"))


#: Aging buckets: (name, first day past due, last day past due or None).
AGING_BUCKETS = (("current", None, 0), ("d1_30", 1, 30), ("d31_60", 31, 60),
                 ("d61_90", 61, 90), ("d90_plus", 91, None))


def invoice_aging(t: RetailTables, as_of) -> DataFrame:
    """Open receivables per customer as of a day, by days past the due date.

    An invoice counts if it is not ``Void`` and was issued on or before
    ``as_of`` (or has no issue date). Its open amount is ``TotalAmount``
    less its ``Completed`` payments made on or before ``as_of`` (or undated);
    payments naming no invoice cannot be applied and are left out. Invoices
    with a positive open amount go to a bucket by ``as_of - DueDate`` in days
    (no due date counts as current). Payments are summed per invoice and
    invoices per customer, both map-side, so the only join is one row per
    invoice on each side.
    """
    day = F.lit(as_of).cast("date")
    inv = t.invoice.where((F.col("InvoiceStatus").isNull() | (F.col("InvoiceStatus") != "Void"))
                          & (F.col("InvoiceDate").isNull() | (F.col("InvoiceDate") <= day)))
    paid = (t.payment.where((F.col("PaymentStatus") == "Completed")
                            & F.col("InvoiceId").isNotNull()
                            & (F.col("PaymentDate").isNull() | (F.col("PaymentDate") <= day)))
            .groupBy("InvoiceId").agg(F.sum("PaymentAmount").alias("paid")))
    z = F.lit(0)
    open_amt = (F.coalesce("TotalAmount", z) - F.coalesce("paid", z)).cast("decimal(28,2)")
    late = F.datediff(day, F.col("DueDate"))
    j = (inv.select("InvoiceId", "CustomerId", "TotalAmount", "DueDate")
         .join(paid, "InvoiceId", "left")
         .select("CustomerId", open_amt.alias("open_amount"), late.alias("late"))
         .where(F.col("open_amount") > 0))
    sums = []
    for name, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("late") >= lo)
        if hi is not None:
            cond = cond & (F.col("late") <= hi)
        if lo is None:
            cond = cond | F.col("late").isNull()
        sums.append(F.coalesce(F.sum(F.when(cond, F.col("open_amount"))), z)
                    .cast("decimal(28,2)").alias(name))
    return j.groupBy("CustomerId").agg(
        F.count("*").alias("open_invoices"), *sums,
        F.sum("open_amount").cast("decimal(28,2)").alias("total_open"))


def top_products_by_lines(t: RetailTables, k: int = 20) -> DataFrame:
    """The ``k`` products on the most distinct lines, with their share of all lines."""
    ids = (t.lines.where(F.col("ProductId").isNotNull())
           .select(F.ltrim(F.trim("ProductId"), F.lit("0")).alias("ProductId")))
    counts = ids.groupBy("ProductId").agg(F.count("*").alias("lines"))
    total = one_row(counts.agg(F.sum("lines").alias("all_lines")))
    top = counts.orderBy(F.col("lines").desc(), "ProductId").limit(k)
    w = Window.orderBy(F.col("lines").desc(), "ProductId")
    return top.crossJoin(total).select(
        F.row_number().over(w).cast("int").alias("rank"), "ProductId", "lines",
        (F.col("lines") / F.col("all_lines")).cast("double").alias("share"))


def approx_buyers_per_category_month(t: RetailTables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per order month and product category.

    Uses Spark's HLL sketches (Apache DataSketches, ``hll_sketch_agg``): a
    group keeps exact hashed ids while it is small, so small audiences are
    counted exactly, and switches to a 2**lg_k-bucket HyperLogLog (relative
    error about 0.8 % at lg_k = 14) as it grows, which keeps estimates well
    inside 5 %. Sketches merge map-side; no group's ids are ever gathered.
    """
    # Repeated rows don't change a distinct count, so they are left in.
    o = (t.retail_order.where("CustomerId IS NOT NULL AND OrderDate IS NOT NULL")
         .select("OrderId", "CustomerId", "OrderDate"))
    j = (o.join(t.order_line.select("OrderId", "ProductId"), "OrderId")
         .join(segments.product_by_text(t, "CategoryName"), "ProductId"))
    return (j.groupBy(F.trunc("OrderDate", "month").alias("month"), "CategoryName")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerId", lg_k))
                 .cast("double").alias("buyers")))


def order_total_percentiles(t: RetailTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order totals per month, with exact counts.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error under
    n / 10,000, well inside the 1 % rank tolerance, with bounded memory per
    month however many orders it has.
    """
    o = (t.orders_of("OrderDate", "OrderTotal")
         .where(F.col("OrderDate").isNotNull() & F.col("OrderTotal").isNotNull()))
    q = F.percentile_approx("OrderTotal", [0.5, 0.9, 0.99], accuracy)
    return (o.groupBy(F.trunc("OrderDate", "month").alias("month"))
            .agg(F.count("*").alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

_O = "(SELECT DISTINCT * FROM retail_order)"
_L = "(SELECT DISTINCT * FROM order_line)"
_NUM = "CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

CUSTOMER_ORDER_COUNTS_SQL = f"""
SELECT CustomerId, COUNT(*) AS OrderCount FROM {_O} WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""

TOP_CUSTOMERS_BY_ORDERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY OrderCount DESC, CustomerId) AS INTEGER) AS rank,
       CustomerId, OrderCount
FROM ({CUSTOMER_ORDER_COUNTS_SQL}) ORDER BY OrderCount DESC, CustomerId LIMIT 5
"""

ORDER_DATE_SPAN_SQL = f"""
SELECT c.CustomerId, s.MinOrderDate, s.MaxOrderDate FROM retail_customer c LEFT JOIN (
  SELECT CustomerId, MIN(OrderDate) AS MinOrderDate, MAX(OrderDate) AS MaxOrderDate
  FROM {_O} GROUP BY CustomerId) s ON s.CustomerId = c.CustomerId
"""

_NUM_JOIN = f"""FROM {_O} o JOIN {_L} l ON l.OrderId = o.OrderId
JOIN product p ON {_NUM.format(c='l.ProductId')} = p.ProductID
WHERE o.CustomerId IS NOT NULL"""

CATEGORY_SPEND_GROSS_SQL = f"""
SELECT o.CustomerId, pc.CategoryName, CAST(SUM(l.Quantity * l.UnitPrice) AS DECIMAL(38,4)) AS TotalSpent
FROM {_O} o JOIN {_L} l ON l.OrderId = o.OrderId
JOIN product p ON {_NUM.format(c='l.ProductId')} = p.ProductID
JOIN product_category pc ON {_NUM.format(c='p.ProductCategoryID')} = pc.CategoryID
WHERE o.CustomerId IS NOT NULL
GROUP BY o.CustomerId, pc.CategoryName
"""

CATEGORY_SPEND_NET_SQL = f"""
SELECT o.CustomerId, COALESCE(p.CategoryName, 'Sin categoría') AS CategoryName,
  CAST(SUM(COALESCE(l.LineTotal, 0) - COALESCE(l.DiscountAmount, 0) + COALESCE(l.TaxAmount, 0))
       AS DECIMAL(30,2)) AS TotalSpent
{_NUM_JOIN}
GROUP BY o.CustomerId, COALESCE(p.CategoryName, 'Sin categoría')
"""

CATEGORY_SPEND_BASE_SQL = f"""
SELECT o.CustomerId, p.CategoryName,
  CAST(SUM(COALESCE(l.LineTotal, 0)) AS DECIMAL(28,2)) AS BaseTotalSpent
{_NUM_JOIN}
GROUP BY o.CustomerId, p.CategoryName
"""

BOUNDARY_ORDERS_SQL = f"""
WITH o AS (SELECT * FROM {_O} WHERE OrderDate IS NOT NULL),
e AS (SELECT MIN(OrderDate) lo, MAX(OrderDate) hi FROM o)
SELECT 'MIN_DATE' AS RecordType, OrderId, OrderNumber, CustomerId, OrderDate FROM o, e WHERE OrderDate = lo
UNION ALL
SELECT 'MAX_DATE', OrderId, OrderNumber, CustomerId, OrderDate FROM o, e WHERE OrderDate = hi
"""

OLDEST_NEWEST_ORDER_SQL = f"""
WITH o AS (SELECT * FROM {_O} WHERE OrderDate IS NOT NULL)
SELECT * FROM (SELECT 'Orden más antigua' AS Tipo, OrderDate AS Fecha, CustomerId, OrderId FROM o
               ORDER BY OrderDate, OrderId LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'Orden más reciente', OrderDate, CustomerId, OrderId FROM o
               ORDER BY OrderDate DESC, OrderId DESC LIMIT 1)
"""

AUDIT_LINE_TOTALS_SQL = f"""
SELECT * FROM (
SELECT o.CustomerId, o.OrderId, o.OrderNumber, l.OrderLineNumber, l.ProductId, l.Quantity,
  l.UnitPrice, l.LineTotal, CAST(l.Quantity * l.UnitPrice AS DECIMAL(37,4)) AS CalcBase,
  CAST(COALESCE(l.LineTotal, 0) - COALESCE(l.Quantity, 0) * COALESCE(l.UnitPrice, 0) AS DECIMAL(38,4)) AS Diff,
  p.ProductCategoryID, pc.CategoryID, pc.CategoryName
FROM {_O} o JOIN {_L} l ON l.OrderId = o.OrderId
JOIN product p ON {_NUM.format(c='l.ProductId')} = p.ProductID
LEFT JOIN product_category pc ON {_NUM.format(c='p.ProductCategoryID')} = pc.CategoryID
WHERE o.CustomerId IS NOT NULL)
WHERE LineTotal IS NULL OR Quantity IS NULL OR UnitPrice IS NULL OR abs(Diff) > 0.0001
   OR CategoryID IS NULL
"""

SALES_TREND_SQL = f"""
WITH o AS (SELECT *, CAST(date_trunc('month', OrderDate) AS DATE) AS month FROM {_O}
           WHERE OrderDate IS NOT NULL),
po AS (SELECT month, COUNT(*) AS orders, COUNT(DISTINCT CustomerId) AS buyers FROM o GROUP BY month),
pl AS (SELECT o.month, SUM(l.Quantity) AS units, SUM(l.LineTotal) AS revenue
       FROM o JOIN {_L} l ON l.OrderId = o.OrderId GROUP BY o.month),
m AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM o),
j AS (SELECT m.month, CAST(COALESCE(orders, 0) AS BIGINT) AS orders,
             CAST(COALESCE(buyers, 0) AS BIGINT) AS buyers,
             CAST(COALESCE(units, 0) AS DECIMAL(28,2)) AS units,
             CAST(COALESCE(revenue, 0) AS DECIMAL(28,2)) AS revenue
      FROM m LEFT JOIN po USING (month) LEFT JOIN pl USING (month))
SELECT *, CAST(revenue - LAG(revenue) OVER (ORDER BY month) AS DECIMAL(29,2)) AS revenue_change FROM j
"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS {_O},
i AS (SELECT OrderId, SUM(TotalAmount) s, COUNT(*) n FROM invoice GROUP BY OrderId),
p AS (SELECT OrderId, SUM(PaymentAmount) s FROM payment WHERE PaymentStatus = 'Completed' GROUP BY OrderId),
j AS (SELECT o.OrderId, o.OrderTotal, CAST(COALESCE(i.s, 0) AS DECIMAL(28,2)) AS invoiced,
             CAST(COALESCE(p.s, 0) AS DECIMAL(28,2)) AS paid, i.n
      FROM o LEFT JOIN i ON i.OrderId = o.OrderId LEFT JOIN p ON p.OrderId = o.OrderId)
SELECT OrderId, OrderTotal, invoiced, paid, CAST(invoiced - paid AS DECIMAL(29,2)) AS balance,
  CASE WHEN n IS NULL THEN 'no_invoice' WHEN invoiced - paid = 0 THEN 'paid'
       WHEN invoiced - paid > 0 THEN 'open' ELSE 'overpaid' END AS status
FROM j
"""

TOP_PRODUCTS_BY_LINES_SQL = f"""
WITH c AS (SELECT ltrim(trim(ProductId), '0') AS ProductId, COUNT(*) AS lines FROM {_L}
           WHERE ProductId IS NOT NULL GROUP BY 1),
t AS (SELECT SUM(lines) AS total FROM c)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, ProductId) AS INTEGER) AS rank, ProductId, lines,
       CAST(lines AS DOUBLE) / total AS share
FROM c, t ORDER BY lines DESC, ProductId LIMIT 20
"""

CUSTOMER_ORDER_PROFILE_SQL = f"""
WITH o AS (SELECT * FROM {_O} WHERE CustomerId IS NOT NULL),
pc AS (SELECT CustomerId, COUNT(*) AS orders, MIN(OrderDate) AS first_order,
              MAX(OrderDate) AS last_order FROM o GROUP BY CustomerId),
sp AS (SELECT o.CustomerId, SUM(l.LineTotal) AS spend FROM o JOIN {_L} l ON l.OrderId = o.OrderId
       GROUP BY o.CustomerId),
s AS (SELECT o.CustomerId, p.CategoryName, SUM(l.LineTotal) AS spend
      FROM o JOIN {_L} l ON l.OrderId = o.OrderId
      JOIN product p ON l.ProductId = CAST(p.ProductID AS VARCHAR) GROUP BY 1, 2),
f AS (SELECT CustomerId, CategoryName FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerId
        ORDER BY spend DESC NULLS LAST, CategoryName ASC NULLS LAST) AS rn FROM s) WHERE rn = 1)
SELECT c.CustomerId, CAST(COALESCE(pc.orders, 0) AS BIGINT) AS orders, pc.first_order, pc.last_order,
       CAST(COALESCE(sp.spend, 0) AS DECIMAL(28,2)) AS spend, f.CategoryName AS favorite_category,
       COALESCE(c.IsActive AND trim(c.PrimaryEmail) <> '', FALSE) AS contactable
FROM retail_customer c LEFT JOIN pc USING (CustomerId) LEFT JOIN sp USING (CustomerId)
LEFT JOIN f USING (CustomerId)
"""

INVOICE_AGING_AS_OF_2026_02_01_SQL = """
WITH i AS (SELECT * FROM invoice WHERE (InvoiceStatus IS NULL OR InvoiceStatus <> 'Void')
           AND (InvoiceDate IS NULL OR InvoiceDate <= DATE '2026-02-01')),
p AS (SELECT InvoiceId, SUM(PaymentAmount) AS paid FROM payment
      WHERE PaymentStatus = 'Completed' AND InvoiceId IS NOT NULL
        AND (PaymentDate IS NULL OR PaymentDate <= DATE '2026-02-01')
      GROUP BY InvoiceId),
o AS (SELECT i.CustomerId, COALESCE(i.TotalAmount, 0) - COALESCE(p.paid, 0) AS amt,
             DATE '2026-02-01' - i.DueDate AS late
      FROM i LEFT JOIN p ON p.InvoiceId = i.InvoiceId)
SELECT CustomerId, COUNT(*) AS open_invoices,
  CAST(COALESCE(SUM(amt) FILTER (WHERE late <= 0 OR late IS NULL), 0) AS DECIMAL(28,2)) AS current,
  CAST(COALESCE(SUM(amt) FILTER (WHERE late BETWEEN 1 AND 30), 0) AS DECIMAL(28,2)) AS d1_30,
  CAST(COALESCE(SUM(amt) FILTER (WHERE late BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS d31_60,
  CAST(COALESCE(SUM(amt) FILTER (WHERE late BETWEEN 61 AND 90), 0) AS DECIMAL(28,2)) AS d61_90,
  CAST(COALESCE(SUM(amt) FILTER (WHERE late >= 91), 0) AS DECIMAL(28,2)) AS d90_plus,
  CAST(SUM(amt) AS DECIMAL(28,2)) AS total_open
FROM o WHERE amt > 0 GROUP BY CustomerId
"""

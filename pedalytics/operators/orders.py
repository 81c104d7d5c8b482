"""Order facts: lookups, order histories, statement lines and the ledger.

Every operator answers for all customers at once; lookups by id or number
take either a Python list or a key DataFrame and use a semi join, so a
repeated key never repeats rows and the key list can be as large as the
table itself.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.segments import in_range, product_by_text
from pedalytics.sources.tables import RetailTables

STATEMENT_FIELDS = ("OrderNumber", "OrderDate", "OrderLineNumber", "ProductName", "BrandName",
                    "CategoryName", "Quantity", "UnitPrice", "LineTotal")


def key_frame(t: RetailTables, keys: Iterable[str] | DataFrame, name: str) -> DataFrame:
    """A one-column frame ``name`` from a list or the first column of a frame."""
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).alias(name))
    return t.spark.createDataFrame([(k,) for k in sorted(set(keys))], f"{name} string")


def find_customers(t: RetailTables, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Customer rows whose ``CustomerId`` equals one of ``ids`` exactly."""
    return (t.retail_customer.join(key_frame(t, ids, "CustomerId"), "CustomerId", "left_semi")
            .select("CustomerId", "FirstName", "LastName", "PrimaryEmail", "IsActive"))


def find_orders(t: RetailTables, numbers: Iterable[str] | DataFrame) -> DataFrame:
    """Distinct order rows whose ``OrderNumber`` is listed; shared numbers give all orders."""
    cols = ("OrderNumber", "CustomerId", "OrderDate", "OrderStatus", "OrderTotal")
    return (t.orders_of(*cols)
            .join(key_frame(t, numbers, "OrderNumber"), "OrderNumber", "left_semi")
            .select("OrderId", *cols))


def customer_orders(t: RetailTables, start=None, end=None) -> DataFrame:
    """Each customer's distinct orders, newest first, optionally within inclusive dates.

    An order without a date is kept only when no bound is given.
    """
    cols = ("CustomerId", "OrderId", "OrderNumber", "OrderDate", "OrderStatus", "OrderTotal",
            "IsoCurrencyCode")
    o = t.orders_of(*cols, customer=True)
    cond = in_range(F.col("OrderDate"), start, end)
    if cond is not None:
        o = o.where(cond)
    return o.select(*cols).orderBy("CustomerId", F.col("OrderDate").desc(), "OrderId")


def _name_key(col):
    """A full name without its case and without spaces at the ends of its parts."""
    return F.regexp_replace(F.lower(F.trim(col)), " +", " ")


def orders_by_name(t: RetailTables, names: Iterable[str] | DataFrame) -> DataFrame:
    """Orders of customers whose full name matches a requested name.

    Matching ignores letter case and spaces around each name part and the
    requested name; accents count. All namesakes match.
    """
    req = key_frame(t, names, "RequestedName").distinct() \
        .withColumn("k", _name_key(F.col("RequestedName")))
    c = t.retail_customer.select(
        "CustomerId", "FirstName", "LastName", "PrimaryEmail",
        _name_key(F.concat("FirstName", F.lit(" "), "LastName")).alias("k"))
    matched = req.join(c, "k").drop("k")
    o = t.orders_of("CustomerId", "OrderNumber", "OrderDate", "OrderTotal", customer=True)
    return matched.join(o, "CustomerId").select(
        "RequestedName", "CustomerId", "FirstName", "LastName", "PrimaryEmail",
        "OrderId", "OrderNumber", "OrderDate", "OrderTotal")


def statement_lines(t: RetailTables, orders: DataFrame, *line_cols: str) -> DataFrame:
    """The nine statement fields for the lines of ``orders`` (text product key).

    ``line_cols`` adds further ``order_line`` columns to each row.
    """
    lines = t.lines.select("OrderId", "OrderLineNumber", "ProductId", "Quantity", "UnitPrice",
                           "LineTotal", *line_cols)
    prod = product_by_text(t, "ProductName", "BrandName", "CategoryName")
    return orders.join(lines, "OrderId").join(prod, "ProductId")


def order_line_details(t: RetailTables, start=None, end=None) -> DataFrame:
    """Statement fields of every order line per customer, optionally within dates."""
    o = t.orders_of("CustomerId", "OrderNumber", "OrderDate", customer=True)
    cond = in_range(F.col("OrderDate"), start, end)
    if cond is not None:
        o = o.where(cond)
    return (statement_lines(t, o).select("CustomerId", *STATEMENT_FIELDS)
            .orderBy("CustomerId", "OrderDate", "OrderNumber", "OrderLineNumber"))


def order_products(t: RetailTables, numbers: Iterable[str] | DataFrame) -> DataFrame:
    """Statement fields of the lines of orders given by business number."""
    o = (t.orders_of("OrderNumber", "OrderDate")
         .join(key_frame(t, numbers, "OrderNumber"), "OrderNumber", "left_semi"))
    return (statement_lines(t, o).select(*STATEMENT_FIELDS)
            .orderBy("OrderDate", "OrderNumber", "OrderLineNumber"))


def customer_products(t: RetailTables) -> DataFrame:
    """One row per purchased line across customer, order, line and product."""
    c = t.retail_customer.select("CustomerId", "FirstName", "LastName")
    o = t.orders_of("CustomerId", customer=True)
    lines = t.lines.select("OrderId", "OrderLineNumber", "ProductId", "Quantity", "LineTotal")
    # Spark resolves names without case, so the integer id travels as ``pid``.
    prod = product_by_text(t, F.col("ProductID").alias("pid"), "ProductName")
    return (o.join(lines, "OrderId").join(prod, "ProductId").join(c, "CustomerId")
            .select("CustomerId", "FirstName", "LastName", "OrderId", "OrderLineNumber",
                    F.col("pid").alias("ProductID"), "ProductName", "Quantity", "LineTotal"))


def order_ledger(t: RetailTables, start=None, end=None) -> DataFrame:
    """Order, invoice, line and payment columns in one table; every order kept.

    All joins are left joins, so rows multiply (lines × invoices × payments
    per order) and an order with nothing else gives one null-padded row. The
    line total is recomputed as quantity × price. Money repeats across rows:
    never sum it over this table.
    """
    o = t.orders_of("CustomerId", "OrderNumber", "OrderDate", "OrderStatus", "OrderTotal",
                    customer=True)
    cond = in_range(F.col("OrderDate"), start, end)
    if cond is not None:
        o = o.where(cond)
    inv = t.invoice.select("OrderId", "InvoiceId", "InvoiceNumber", "InvoiceDate", "TotalAmount",
                           "InvoiceStatus")
    lines = t.lines.select("OrderId", "OrderLineNumber", "ProductId", "Quantity", "UnitPrice")
    pay = t.payment.where(F.col("InvoiceId").isNotNull()).select(
        F.col("InvoiceId").alias("paid_invoice"), "PaymentId", "PaymentDate", "PaymentAmount", "PaymentMethod")
    j = o.join(lines, "OrderId", "left").join(inv, "OrderId", "left")
    # Orders without an invoice would all hash to one shuffle partition, so
    # each gets a key of its own that no invoice has.
    key = F.coalesce("InvoiceId", F.concat(F.lit("\0"), "OrderId"))
    j = j.withColumn("invoice_key", key).join(pay, F.col("invoice_key") == F.col("paid_invoice"), "left")
    return j.select(
        "CustomerId", "OrderId", "OrderNumber", "OrderDate", "OrderStatus", "OrderTotal",
        "InvoiceId", "InvoiceNumber", "InvoiceDate", "TotalAmount", "InvoiceStatus",
        "OrderLineNumber", "ProductId", "Quantity", "UnitPrice",
        (F.col("Quantity") * F.col("UnitPrice")).alias("LineTotal"),
        "PaymentId", "PaymentDate", "PaymentAmount", "PaymentMethod",
    ).orderBy(F.col("OrderDate").desc(), F.col("OrderId").desc(), "OrderLineNumber")


def latest_order(t: RetailTables) -> DataFrame:
    """Each customer's most recent dated order; the highest id wins a same-day tie.

    A ``max`` over a struct led by the ranking keys: an aggregate with a
    map-side combine, so the busiest customer costs no more than any other.
    """
    o = t.retail_order.where("CustomerId IS NOT NULL AND OrderDate IS NOT NULL")
    best = o.groupBy("CustomerId").agg(F.max(F.struct(
        "OrderDate", "OrderId", "OrderNumber", "OrderStatus", "OrderTotal")).alias("b"))
    return best.select("CustomerId", "b.OrderId", "b.OrderNumber", "b.OrderDate",
                       "b.OrderStatus", "b.OrderTotal")


def order_summary(t: RetailTables, order_ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Line count per order header (grouped by the five header columns, not the id)."""
    header = ("OrderNumber", "OrderDate", "OrderStatus", "SubTotal", "OrderTotal")
    o = t.orders_of(*header)
    if order_ids is not None:
        o = o.join(key_frame(t, order_ids, "OrderId"), "OrderId", "left_semi")
    lines = t.lines.select("OrderId", "OrderLineNumber")
    return (o.join(lines, "OrderId", "left").groupBy(*header)
            .agg(F.count("OrderLineNumber").alias("LineCount"))
            .select("OrderNumber", "OrderDate", "OrderStatus", "LineCount", "SubTotal",
                    "OrderTotal")
            .orderBy("OrderDate"))


def order_batch_headers(t: RetailTables, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Header columns of the listed orders, by date then id."""
    cols = ("OrderNumber", "CustomerId", "CustomerAccountId", "OrderDate", "OrderStatus",
            "SubTotal", "TaxAmount", "OrderTotal")
    return (t.orders_of(*cols).join(key_frame(t, ids, "OrderId"), "OrderId", "left_semi")
            .select("OrderId", *cols).orderBy("OrderDate", "OrderId"))


def order_batch_lines(t: RetailTables, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Distinct lines of the listed orders, by id then line number."""
    return (t.lines.join(key_frame(t, ids, "OrderId"), "OrderId", "left_semi")
            .select("OrderId", "OrderLineNumber", "ProductId", "Quantity", "UnitPrice",
                    "LineTotal")
            .orderBy("OrderId", "OrderLineNumber"))


def late_loaded_orders(t: RetailTables, days: int = 28) -> DataFrame:
    """Ids of orders loaded more than ``days`` days after their order date."""
    o = t.retail_order
    return (o.where(F.to_date("GoldLoadTimestamp") > F.date_add("OrderDate", days))
            .select("OrderId").distinct())


def shared_order_numbers(t: RetailTables) -> DataFrame:
    """Business numbers carried by more than one distinct order."""
    return (t.orders_of("OrderNumber").groupBy("OrderNumber").count()
            .where("count > 1").select("OrderNumber"))


def preview_orders(t: RetailTables, n: int = 10) -> DataFrame:
    """The first ``n`` order rows by ``OrderId`` (a top-k, not a full sort)."""
    return (t.retail_order.orderBy("OrderId").limit(n)
            .select("OrderId", "OrderNumber", "CustomerId", "OrderDate", "OrderStatus",
                    "OrderTotal"))


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

DISTINCT_ORDERS = "(SELECT DISTINCT * FROM retail_order)"
DISTINCT_LINES = "(SELECT DISTINCT * FROM order_line)"

FIND_CUSTOMERS_WHO_ORDERED_SQL = """
SELECT CustomerId, FirstName, LastName, PrimaryEmail, IsActive FROM retail_customer
WHERE CustomerId IN (SELECT CustomerId FROM retail_order)
"""

FIND_ORDERS_WITH_SHARED_NUMBERS_SQL = f"""
WITH o AS {DISTINCT_ORDERS},
n AS (SELECT OrderNumber FROM o GROUP BY OrderNumber HAVING COUNT(*) > 1)
SELECT OrderId, OrderNumber, CustomerId, OrderDate, OrderStatus, OrderTotal FROM o
WHERE OrderNumber IN (SELECT OrderNumber FROM n)
"""

CUSTOMER_ORDERS_SQL = f"""
SELECT CustomerId, OrderId, OrderNumber, OrderDate, OrderStatus, OrderTotal, IsoCurrencyCode
FROM {DISTINCT_ORDERS} WHERE CustomerId IS NOT NULL
"""

ORDERS_BY_STORED_NAME_SQL = f"""
WITH req AS (SELECT DISTINCT FirstName || ' ' || LastName AS RequestedName FROM retail_customer
             WHERE FirstName IS NOT NULL AND LastName IS NOT NULL),
c AS (SELECT *, lower(trim(FirstName) || ' ' || trim(LastName)) AS k FROM retail_customer),
o AS {DISTINCT_ORDERS}
SELECT req.RequestedName, c.CustomerId, c.FirstName, c.LastName, c.PrimaryEmail,
       o.OrderId, o.OrderNumber, o.OrderDate, o.OrderTotal
FROM req JOIN c ON lower(trim(req.RequestedName)) = c.k
JOIN o ON o.CustomerId = c.CustomerId
"""

ORDER_LINE_DETAILS_SQL = f"""
SELECT o.CustomerId, o.OrderNumber, o.OrderDate, l.OrderLineNumber, p.ProductName, p.BrandName,
       p.CategoryName, l.Quantity, l.UnitPrice, l.LineTotal
FROM {DISTINCT_ORDERS} o JOIN {DISTINCT_LINES} l ON o.OrderId = l.OrderId
JOIN product p ON l.ProductId = CAST(p.ProductID AS VARCHAR)
WHERE o.CustomerId IS NOT NULL
"""

ORDER_PRODUCTS_WITH_SHARED_NUMBERS_SQL = f"""
WITH o AS {DISTINCT_ORDERS},
n AS (SELECT OrderNumber FROM o GROUP BY OrderNumber HAVING COUNT(*) > 1)
SELECT o.OrderNumber, o.OrderDate, l.OrderLineNumber, p.ProductName, p.BrandName,
       p.CategoryName, l.Quantity, l.UnitPrice, l.LineTotal
FROM o JOIN {DISTINCT_LINES} l ON o.OrderId = l.OrderId
JOIN product p ON l.ProductId = CAST(p.ProductID AS VARCHAR)
WHERE o.OrderNumber IN (SELECT OrderNumber FROM n)
"""

CUSTOMER_PRODUCTS_SQL = f"""
SELECT c.CustomerId, c.FirstName, c.LastName, o.OrderId, l.OrderLineNumber, p.ProductID,
       p.ProductName, l.Quantity, l.LineTotal
FROM retail_customer c JOIN {DISTINCT_ORDERS} o ON o.CustomerId = c.CustomerId
JOIN {DISTINCT_LINES} l ON l.OrderId = o.OrderId
JOIN product p ON l.ProductId = CAST(p.ProductID AS VARCHAR)
"""

ORDER_LEDGER_SQL = f"""
SELECT o.CustomerId, o.OrderId, o.OrderNumber, o.OrderDate, o.OrderStatus, o.OrderTotal,
       i.InvoiceId, i.InvoiceNumber, i.InvoiceDate, i.TotalAmount, i.InvoiceStatus,
       l.OrderLineNumber, l.ProductId, l.Quantity, l.UnitPrice,
       CAST(l.Quantity * l.UnitPrice AS DECIMAL(37,4)) AS LineTotal,
       p.PaymentId, p.PaymentDate, p.PaymentAmount, p.PaymentMethod
FROM {DISTINCT_ORDERS} o
LEFT JOIN invoice i ON i.OrderId = o.OrderId
LEFT JOIN {DISTINCT_LINES} l ON l.OrderId = o.OrderId
LEFT JOIN payment p ON p.InvoiceId = i.InvoiceId
WHERE o.CustomerId IS NOT NULL
"""

LATEST_ORDER_SQL = f"""
SELECT CustomerId, OrderId, OrderNumber, OrderDate, OrderStatus, OrderTotal FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerId ORDER BY OrderDate DESC, OrderId DESC) rn
  FROM {DISTINCT_ORDERS} WHERE CustomerId IS NOT NULL AND OrderDate IS NOT NULL)
WHERE rn = 1
"""

ORDER_SUMMARY_SQL = f"""
SELECT o.OrderNumber, o.OrderDate, o.OrderStatus, COUNT(l.OrderLineNumber) AS LineCount,
       o.SubTotal, o.OrderTotal
FROM {DISTINCT_ORDERS} o LEFT JOIN {DISTINCT_LINES} l ON l.OrderId = o.OrderId
GROUP BY o.OrderNumber, o.OrderDate, o.OrderStatus, o.SubTotal, o.OrderTotal
"""

LATE_ORDER_IDS = """(SELECT OrderId FROM retail_order
  WHERE CAST(GoldLoadTimestamp AS DATE) > OrderDate + INTERVAL 28 DAY)"""

LATE_ORDER_HEADERS_SQL = f"""
SELECT OrderId, OrderNumber, CustomerId, CustomerAccountId, OrderDate, OrderStatus, SubTotal,
       TaxAmount, OrderTotal
FROM {DISTINCT_ORDERS} WHERE OrderId IN {LATE_ORDER_IDS}
"""

LATE_ORDER_LINES_SQL = f"""
SELECT OrderId, OrderLineNumber, ProductId, Quantity, UnitPrice, LineTotal
FROM {DISTINCT_LINES} WHERE OrderId IN {LATE_ORDER_IDS}
"""

PREVIEW_ORDERS_SQL = """
SELECT OrderId, OrderNumber, CustomerId, OrderDate, OrderStatus, OrderTotal
FROM retail_order ORDER BY OrderId LIMIT 10
"""

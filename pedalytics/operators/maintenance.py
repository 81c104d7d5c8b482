"""Maintenance of the order tables: date rebasing, totals, seeding, appends.

Parquet files cannot be updated in place, so every operator returns new
DataFrames and the jobs write them to new locations; the caller switches to
a snapshot only after all of its tables are written.

Random choices in the seeding operators are hash draws: the first eight hex
digits of ``md5`` over the seed, the row's keys and a purpose word. A draw
depends only on its inputs, never on partitioning or task order, so a rerun
or a retried task produces the same rows on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.keys import decimal_text
from pedalytics.sources.tables import RetailTables


def draw(seed, *parts: Column | str, purpose: str) -> Column:
    """A repeatable pseudo-random non-negative integer below 2**32."""
    cols = [F.lit(str(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts],
            F.lit(purpose)]
    h = F.md5(F.concat_ws("|", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")


# Date rebasing ---------------------------------------------------------------

def rebase_offset(t: RetailTables, today) -> int:
    """Days from the latest order date to ``today``, minus one; 0 without dated orders."""
    latest = t.retail_order.agg(F.max("OrderDate").alias("m")).first()["m"]
    if latest is None:
        return 0
    today = dt.date.fromisoformat(str(today)) if not isinstance(today, dt.date) else today
    return (today - latest).days - 1


def rebase_dates(t: RetailTables, today) -> tuple[int, dict[str, DataFrame]]:
    """Shift every business date by one offset so the latest order lands on ``today - 1``.

    The offset is computed once from the original orders (a one-row
    aggregate) and applied as a literal, so each shifted table is a plain
    projection with no join. Shifts ``OrderDate``, ``InvoiceDate``,
    ``DueDate``, ``PaymentDate`` and ``CustomerEstablishedDate``; nothing else.
    """
    off = rebase_offset(t, today)

    def shift(df: DataFrame, *cols: str) -> DataFrame:
        return df.withColumns({c: F.date_add(c, off) for c in cols})

    return off, {
        "retail_order": shift(t.retail_order, "OrderDate"),
        "invoice": shift(t.invoice, "InvoiceDate", "DueDate"),
        "payment": shift(t.payment, "PaymentDate"),
        "retail_customer": shift(t.retail_customer, "CustomerEstablishedDate"),
    }


def rebased_orders_view(orders: DataFrame, offset: int) -> DataFrame:
    """One row per distinct order: id, shifted date and the offset used."""
    return (orders.select("OrderId", "OrderDate").distinct()
            .withColumn("offset", F.lit(offset).cast("int")))


# Totals ------------------------------------------------------------------------

def recompute_totals(t: RetailTables, reset_tax: bool) -> DataFrame:
    """Distinct orders with ``SubTotal`` and ``OrderTotal`` reset to their line sums.

    Lines are summed per order before the join (one row per order on each
    side). With ``reset_tax`` tax becomes 0 and an all-null sum stays null;
    without it tax is kept and a null sum becomes 0. Orders without lines keep
    their values, so running twice gives the same result.
    """
    sums = (t.lines.groupBy("OrderId")
            .agg(F.sum("LineTotal").alias("s"), F.lit(True).alias("has_lines")))
    o = t.orders.join(sums, "OrderId", "left")
    has = F.coalesce("has_lines", F.lit(False))
    s = F.col("s") if reset_tax else F.coalesce("s", F.lit(0))
    new_total = F.when(has, s.cast("decimal(18,2)"))
    return o.withColumns({
        "SubTotal": F.when(has, new_total).otherwise(F.col("SubTotal")),
        "OrderTotal": F.when(has, new_total).otherwise(F.col("OrderTotal")),
        "TaxAmount": (F.when(has, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("TaxAmount"))
                      if reset_tax else F.col("TaxAmount")),
    }).drop("s", "has_lines")


# Product pool and accounts -----------------------------------------------------

POOL_RULES = {"active": 20, "priced": 2000}


def product_pool(t: RetailTables, rule: str = "active", n: int | None = None) -> DataFrame:
    """The ``n`` lowest-id products meeting ``rule``, numbered from 1.

    ``active``: status exactly ``Active`` (20 products); ``priced``: a list
    price is present (2,000 products). An empty pool raises ``ValueError``.
    The pool is a top-k of bounded size, so it is safe to broadcast.
    """
    if rule not in POOL_RULES:
        raise ValueError(f"unknown pool rule {rule!r}")
    n = n or POOL_RULES[rule]
    p = t.product
    cond = F.col("ProductStatus") == "Active" if rule == "active" else F.col("ListPrice").isNotNull()
    top = p.where(cond).select("ProductID", "ProductName", "ListPrice").orderBy("ProductID").limit(n)
    pool = top.select(F.row_number().over(Window.orderBy("ProductID")).cast("int").alias("pool_index"),
                      "ProductID", "ProductName", "ListPrice")
    if pool.isEmpty():
        raise ValueError(f"the {rule} product pool is empty")
    return pool


def resolve_accounts(t: RetailTables) -> DataFrame:
    """Every customer's lowest account id; customers without one are marked rejected."""
    acc = t.customer_account.groupBy("CustomerId").agg(
        F.min("CustomerAccountId").alias("CustomerAccountId"))
    return (t.retail_customer.select("CustomerId").join(acc, "CustomerId", "left")
            .withColumn("rejected", F.col("CustomerAccountId").isNull()))


def add_placeholder_customers(t: RetailTables, now) -> DataFrame:
    """Active stub rows for customer ids used by orders but missing from the customers."""
    now_ts = F.lit(now).cast("timestamp_ntz")
    missing = (t.retail_order.where(F.col("CustomerId").isNotNull()).select("CustomerId").distinct()
               .join(t.retail_customer.select("CustomerId"), "CustomerId", "left_anti"))
    return missing.select(
        "CustomerId", F.lit("RETAIL").alias("CustomerTypeId"),
        F.lit("END").alias("CustomerRelationshipTypeId"), F.lit(True).alias("IsActive"),
        F.to_date(now_ts).alias("CustomerEstablishedDate"),
        now_ts.alias("GoldLoadTimestamp"))


def with_placeholders(t: RetailTables, stubs: DataFrame) -> DataFrame:
    """The customer table with the stubs appended; other columns of stubs are null."""
    return t.retail_customer.unionByName(stubs, allowMissingColumns=True)


# Appending a batch ---------------------------------------------------------------

def classify_batch(t: RetailTables, cutoff) -> DataFrame:
    """The distinct orders loaded after ``cutoff``, each with an ``accepted`` flag.

    A batch order is accepted when its ``OrderId`` is in no existing row (one
    loaded on or before ``cutoff``) and no other, differing batch row carries
    it. The batch is small next to the table; the existing ids are a
    semi-join key set, never a broadcast.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    orders = t.retail_order.distinct()
    existing = orders.where(F.col("GoldLoadTimestamp") <= cut)
    batch = orders.where(F.col("GoldLoadTimestamp") > cut)
    clash_existing = existing.select("OrderId").distinct().withColumn("clash", F.lit(True))
    multi = (batch.groupBy("OrderId").agg(F.count("*").alias("n")).where("n > 1")
             .select("OrderId", F.lit(True).alias("multi")))
    return (batch.join(clash_existing, "OrderId", "left").join(multi, "OrderId", "left")
            .withColumn("accepted", F.col("clash").isNull() & F.col("multi").isNull())
            .drop("clash", "multi"))


def append_orders(t: RetailTables, cutoff, judged: DataFrame | None = None) -> dict[str, DataFrame]:
    """Split the orders at ``cutoff`` into the existing table and a new batch, then merge.

    Batch orders are judged by :func:`classify_batch` (pass ``judged`` to reuse a
    stored copy: every output below depends on it). Batch lines follow their
    order's fate; lines of no batch order are rejected. Returns ``result``
    (one row per distinct batch order), the merged ``retail_order`` and
    ``order_line`` tables and the ``rejected_orders``/``rejected_lines``.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    judged = classify_batch(t, cutoff) if judged is None else judged
    existing = t.retail_order.distinct().where(F.col("GoldLoadTimestamp") <= cut)
    lines = t.order_line.distinct()
    # Load times arrive as text, with or without fractional seconds.
    line_ts = F.col("GoldLoadTimestamp").try_cast("timestamp_ntz")
    batch_lines = lines.where(line_ts > cut)
    old_lines = lines.where(~(line_ts > cut) | line_ts.isNull())
    accepted_ids = judged.where("accepted").select("OrderId").distinct()
    lines_ok = batch_lines.join(accepted_ids, "OrderId", "left_semi")
    lines_bad = batch_lines.join(accepted_ids, "OrderId", "left_anti")
    counts = lines_ok.groupBy("OrderId").agg(F.count("*").alias("lines_added"))
    result = (judged.join(counts, "OrderId", "left")
              .select("OrderId", "accepted",
                      F.when(F.col("accepted"), F.coalesce("lines_added", F.lit(0)))
                      .otherwise(F.lit(0)).cast("long").alias("lines_added")))
    accepted = judged.where("accepted").drop("accepted")
    return {
        "result": result,
        "retail_order": existing.unionByName(accepted),
        "order_line": old_lines.unionByName(lines_ok),
        "rejected_orders": judged.where(~F.col("accepted")).drop("accepted"),
        "rejected_lines": lines_bad,
    }


# Seeding --------------------------------------------------------------------------

def seed_orders(t: RetailTables, seed, orders: int = 5, start="2026-01-01",
                days: int = 31) -> dict[str, DataFrame]:
    """Generate ``orders`` orders per customer with an account, from the active pool.

    Per order: a date in ``[start, start + days)``, 1-5 lines, products drawn
    with replacement from the pool, quantity 1-10, the list price, no
    discount or tax. Returns ``lines`` (one row per line, with the order
    total), ``headers``, ``order_lines`` and the ``rejects`` (customers
    without an account). The pool is a bounded top-k (20 rows) joined by
    broadcast on its index, so there is no orders × pool product.
    """
    pool = product_pool(t, "active")
    size = pool.count()
    accounts = resolve_accounts(t)
    cust = accounts.where(~F.col("rejected")).select("CustomerId", "CustomerAccountId")
    o = cust.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(orders)))).alias("k"))
    o = o.select(
        "*",
        F.concat(F.lit("ORD-"), F.col("CustomerId"), F.lit("-"),
                 F.format_string("%03d", F.col("k"))).alias("OrderNumber"),
        F.date_add(F.lit(start).cast("date"),
                   (draw(seed, "CustomerId", "k", purpose="date") % int(days)).cast("int")).alias("OrderDate"),
        (draw(seed, "CustomerId", "k", purpose="lines") % 5 + 1).cast("int").alias("n_lines"))
    ln = o.select("*", F.explode(F.sequence(F.lit(1), F.col("n_lines"))).alias("OrderLineNumber"))
    ln = ln.select(
        "*",
        (draw(seed, "CustomerId", "k", "OrderLineNumber", purpose="product") % size + 1)
        .cast("int").alias("pool_index"),
        (draw(seed, "CustomerId", "k", "OrderLineNumber", purpose="quantity") % 10 + 1)
        .cast("decimal(18,2)").alias("Quantity"))
    ln = ln.join(F.broadcast(pool), "pool_index")
    ln = ln.select(
        "OrderNumber", "CustomerId", "CustomerAccountId", "OrderDate", "OrderLineNumber",
        decimal_text("ProductID").alias("ProductId"), "Quantity",
        F.col("ListPrice").alias("UnitPrice"),
        (F.col("Quantity") * F.col("ListPrice")).cast("decimal(18,2)").alias("LineTotal"))
    # At most five lines per order: a window over the order is always small.
    total = F.coalesce(F.sum("LineTotal").over(Window.partitionBy("OrderNumber")), F.lit(0))
    lines = ln.withColumn("OrderTotal", total.cast("decimal(18,2)"))
    return {"lines": lines, **seeded_tables(lines),
            "rejects": accounts.where("rejected").select("CustomerId")}


def seeded_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Order headers and order lines of seeded ``lines`` (:func:`seed_orders`).

    Takes the lines as an argument so a job can write them once and derive
    both tables from the stored copy instead of generating them again.
    """
    headers = lines.select(
        F.col("OrderNumber").alias("OrderId"), F.lit("WEB").alias("SalesChannelId"), "OrderNumber",
        "CustomerId", "CustomerAccountId", "OrderDate", F.lit("Completed").alias("OrderStatus"),
        F.col("OrderTotal").alias("SubTotal"), F.lit(0).cast("decimal(18,2)").alias("TaxAmount"),
        "OrderTotal", F.lit("MC").alias("PaymentMethod"), F.lit("USD").alias("IsoCurrencyCode"),
        F.lit("SYSTEM").alias("CreatedBy")).distinct()
    order_lines = lines.select(
        F.col("OrderNumber").alias("OrderId"), "OrderLineNumber", "ProductId", "Quantity",
        "UnitPrice", "LineTotal", F.lit(0).cast("decimal(18,2)").alias("DiscountAmount"),
        F.lit(0).cast("decimal(18,2)").alias("TaxAmount"))
    return {"headers": headers, "order_lines": order_lines}


#: A prime larger than any pool size; as a stride modulo the pool size it is
#: coprime with it, so consecutive strides visit distinct products.
DISTINCT_STRIDE = 7919


def _as_digits(text: str) -> Column:
    """A text's bytes as three digits each, so that different texts stay different."""
    return F.regexp_replace(F.array_join(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(F.hex(text)) - 1, F.lit(1)), F.lit(2)),
        lambda i: F.lpad(F.conv(F.substring(F.hex(text), i, F.lit(2)), 16, 10), 3, "0")), ""), "[^0-9]", "")


def seed_orders_distinct(t: RetailTables, seed, now, orders: int = 5, start: dt.date = dt.date(2026, 1, 1),
                         days: int = 31) -> dict[str, DataFrame]:
    """Generate orders whose products are distinct within each order, from the priced pool.

    Per order: a date in the ``days`` from ``start`` on, 1-5 lines (never more than
    the pool size), quantity 1-5, the list price. Products are a hashed start
    plus ``k`` strides of a prime larger than the pool, modulo the pool size:
    distinct within the order without comparing pairs. The number is
    ``SO-<yyyyMM of now>-<customer id in digits><order index>``, unique within the run.
    """
    pool = product_pool(t, "priced")
    size = pool.count()
    now_ts = F.lit(now).cast("timestamp_ntz")
    cust = t.retail_customer.select("CustomerId").distinct()
    o = cust.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(orders)))).alias("k"))
    o = o.select(
        "*",
        F.date_add(F.lit(start), (draw(seed, "CustomerId", "k", purpose="date") % int(days)).cast("int"))
        .alias("OrderDate"),
        F.least((draw(seed, "CustomerId", "k", purpose="lines") % 5 + 1), F.lit(size))
        .cast("int").alias("n_lines"),
        (draw(seed, "CustomerId", "k", purpose="start") % size).alias("start"))
    o = o.withColumn("OrderNumber", F.concat(
        F.lit("SO-"), F.date_format(now_ts, "yyyyMM"), F.lit("-"),
        _as_digits("CustomerId"), F.lpad(F.col("k").cast("string"), len(str(int(orders))), "0")))
    ln = o.select("*", F.explode(F.sequence(F.lit(1), F.col("n_lines"))).alias("OrderLineNumber"))
    ln = ln.select(
        "*",
        ((F.col("start") + (F.col("OrderLineNumber") - 1) * (DISTINCT_STRIDE % size)) % size + 1)
        .cast("int").alias("pool_index"),
        (draw(seed, "CustomerId", "k", "OrderLineNumber", purpose="quantity") % 5 + 1)
        .cast("decimal(18,2)").alias("Quantity"))
    ln = ln.join(pool, "pool_index").select(
        "OrderNumber", "CustomerId", "OrderDate", "OrderLineNumber",
        decimal_text("ProductID").alias("ProductId"), "Quantity",
        F.col("ListPrice").alias("UnitPrice"),
        (F.col("Quantity") * F.col("ListPrice")).cast("decimal(18,2)").alias("LineTotal"))
    total = F.coalesce(F.sum("LineTotal").over(Window.partitionBy("OrderNumber")), F.lit(0))
    lines = ln.withColumn("OrderTotal", total.cast("decimal(18,2)"))
    return {"lines": lines, **seeded_distinct_tables(lines, now)}


def seeded_distinct_tables(lines: DataFrame, now) -> dict[str, DataFrame]:
    """Order headers and order lines of seeded ``lines`` (:func:`seed_orders_distinct`)."""
    now_ts = F.lit(now).cast("timestamp_ntz")
    stamp = F.date_format(now_ts, "yyyyMMddHHmmss")
    headers = lines.select(
        F.concat(F.lit("ORD-"), stamp, F.lit("-"), F.col("OrderNumber")).alias("OrderId"),
        F.lit(None).cast("string").alias("SalesChannelId"), "OrderNumber", "CustomerId",
        F.lit(None).cast("string").alias("CustomerAccountId"), "OrderDate",
        F.lit("Created").alias("OrderStatus"), F.col("OrderTotal").alias("SubTotal"),
        F.lit(0).cast("decimal(18,2)").alias("TaxAmount"), "OrderTotal",
        F.lit("N/A").alias("PaymentMethod"), F.lit("USD").alias("IsoCurrencyCode"),
        F.lit("seed-script").alias("CreatedBy")).distinct()
    order_lines = lines.select(
        F.concat(F.lit("ORD-"), stamp, F.lit("-"), F.col("OrderNumber")).alias("OrderId"),
        "OrderLineNumber", "ProductId", "Quantity", "UnitPrice", "LineTotal")
    return {"headers": headers, "order_lines": order_lines}


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

_DRAW = "CAST(('0x' || substr(md5({args}), 1, 8)) AS UBIGINT)"


def _draw_sql(seed, *parts: str, purpose: str) -> str:
    args = " || '|' || ".join([f"'{seed}'", *[f"CAST({p} AS VARCHAR)" for p in parts], f"'{purpose}'"])
    return _DRAW.format(args=args)


REBASE_DATES_TO_2026_06_30_SQL = """
WITH off AS (SELECT COALESCE(CAST(DATE '2026-06-30' - MAX(OrderDate) AS INTEGER) - 1, 0) AS o
             FROM retail_order)
SELECT DISTINCT OrderId, CAST(OrderDate + o AS DATE) AS OrderDate, CAST(o AS INTEGER) AS offset
FROM retail_order, off
"""

RECOMPUTE_TOTALS_KEEP_TAX_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_order),
s AS (SELECT OrderId, SUM(LineTotal) AS s FROM (SELECT DISTINCT * FROM order_line) GROUP BY OrderId)
SELECT o.OrderId,
  CASE WHEN s.OrderId IS NULL THEN o.SubTotal ELSE CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) END AS SubTotal,
  o.TaxAmount,
  CASE WHEN s.OrderId IS NULL THEN o.OrderTotal ELSE CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) END AS OrderTotal
FROM o LEFT JOIN s ON s.OrderId = o.OrderId
"""

ACTIVE_PRODUCT_POOL_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ProductID) AS INTEGER) AS pool_index, ProductID,
       ProductName, ListPrice
FROM product WHERE ProductStatus = 'Active' ORDER BY ProductID LIMIT 20
"""

RESOLVE_ACCOUNTS_SQL = """
SELECT c.CustomerId, a.CustomerAccountId, a.CustomerAccountId IS NULL AS rejected
FROM retail_customer c LEFT JOIN (SELECT CustomerId, MIN(CustomerAccountId) AS CustomerAccountId
  FROM customer_account GROUP BY CustomerId) a ON a.CustomerId = c.CustomerId
"""

PLACEHOLDER_CUSTOMERS_SQL = """
SELECT DISTINCT o.CustomerId, 'RETAIL' AS CustomerTypeId, 'END' AS CustomerRelationshipTypeId,
  TRUE AS IsActive, DATE '2026-02-01' AS CustomerEstablishedDate,
  TIMESTAMP '2026-02-01 00:00:00' AS GoldLoadTimestamp
FROM retail_order o WHERE o.CustomerId IS NOT NULL
  AND o.CustomerId NOT IN (SELECT CustomerId FROM retail_customer)
"""

APPEND_ORDERS_AFTER_2026_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_order),
ex AS (SELECT * FROM o WHERE GoldLoadTimestamp <= TIMESTAMP '2026-01-01 00:00:00'),
b AS (SELECT * FROM o WHERE GoldLoadTimestamp > TIMESTAMP '2026-01-01 00:00:00'),
multi AS (SELECT OrderId FROM b GROUP BY OrderId HAVING COUNT(*) > 1),
j AS (SELECT b.OrderId, b.OrderId NOT IN (SELECT OrderId FROM ex)
                        AND b.OrderId NOT IN (SELECT OrderId FROM multi) AS accepted FROM b),
bl AS (SELECT * FROM (SELECT DISTINCT * FROM order_line)
       WHERE CAST(GoldLoadTimestamp AS TIMESTAMP) > TIMESTAMP '2026-01-01 00:00:00'),
n AS (SELECT OrderId, COUNT(*) AS c FROM bl GROUP BY OrderId)
SELECT j.OrderId, j.accepted, CAST(CASE WHEN j.accepted THEN COALESCE(n.c, 0) ELSE 0 END AS BIGINT) AS lines_added
FROM j LEFT JOIN n ON n.OrderId = j.OrderId
"""


def seed_orders_sql(seed, orders: int = 5, start: str = "2026-01-01", days: int = 31) -> str:
    """The lines :func:`seed_orders` generates, stated in DuckDB SQL."""
    d_date = _draw_sql(seed, "c.CustomerId", "k", purpose="date")
    d_lines = _draw_sql(seed, "c.CustomerId", "k", purpose="lines")
    d_prod = _draw_sql(seed, "CustomerId", "k", "OrderLineNumber", purpose="product")
    d_qty = _draw_sql(seed, "CustomerId", "k", "OrderLineNumber", purpose="quantity")
    return f"""
WITH pool AS ({ACTIVE_PRODUCT_POOL_SQL}),
acc AS (SELECT CustomerId, MIN(CustomerAccountId) AS CustomerAccountId FROM customer_account GROUP BY 1),
c AS (SELECT r.CustomerId, a.CustomerAccountId FROM retail_customer r JOIN acc a USING (CustomerId)),
o AS (SELECT c.CustomerId, c.CustomerAccountId, k,
             'ORD-' || c.CustomerId || '-' || lpad(CAST(k AS VARCHAR), 3, '0') AS OrderNumber,
             CAST(DATE '{start}' + CAST({d_date} % {days} AS INTEGER) AS DATE) AS OrderDate,
             CAST({d_lines} % 5 + 1 AS INTEGER) AS n_lines
      FROM c, range(1, {orders} + 1) r(k)),
l AS (SELECT o.*, OrderLineNumber FROM o, LATERAL (SELECT CAST(range AS INTEGER) AS OrderLineNumber
      FROM range(1, o.n_lines + 1))),
d AS (SELECT l.*, CAST({d_prod} % (SELECT COUNT(*) FROM pool) + 1 AS INTEGER) AS pool_index,
             CAST({d_qty} % 10 + 1 AS DECIMAL(18,2)) AS Quantity FROM l),
x AS (SELECT d.OrderNumber, d.CustomerId, d.CustomerAccountId, d.OrderDate, d.OrderLineNumber,
             CAST(p.ProductID AS VARCHAR) AS ProductId, d.Quantity, p.ListPrice AS UnitPrice,
             CAST(d.Quantity * p.ListPrice AS DECIMAL(18,2)) AS LineTotal
      FROM d JOIN pool p USING (pool_index))
SELECT *, CAST(COALESCE(SUM(LineTotal) OVER (PARTITION BY OrderNumber), 0) AS DECIMAL(18,2)) AS OrderTotal
FROM x
"""


SEED_ORDERS_SEED_42_SQL = seed_orders_sql(42, 5, "2026-02-01", 31)

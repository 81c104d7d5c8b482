"""Payments spread over open invoices, oldest first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.sources.tables import RetailTables

_MONEY = "decimal(28,2)"


def _before(amount: str, by: str, *order: Column | str) -> Column:
    """Sum of ``amount`` over the rows that go before this one."""
    rows = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(rows), F.lit(0)).cast(_MONEY)


def apply_payments(t: RetailTables) -> DataFrame:
    """How much of each completed payment pays which invoice.

    Payments first pay the invoice they name. What is left of them then pays what is left of the
    same customer's invoices. Both go by date, then id, null dates last. A rest that
    pays nothing has a null ``InvoiceId``.

    Amounts laid end to end, once as payments and once as invoices, cut a customer's line into stretches
    that each belong to one payment and one invoice. One pass over both kinds of starts finds
    them, so the work grows with the number of documents, not with their pairs.
    """
    by_invoice = (F.asc_nulls_last("InvoiceDate"), "InvoiceId")
    by_payment = (F.asc_nulls_last("PaymentDate"), "PaymentId")
    invoices = (t.invoice.where("TotalAmount > 0 and not (InvoiceStatus <=> 'Void')")
                .select("InvoiceId", "CustomerId", "InvoiceDate", F.col("TotalAmount").alias("total")))
    owners = t.orders_of("CustomerId")
    payments = (t.payment.where("PaymentStatus = 'Completed' and PaymentAmount > 0")
                .select("PaymentId", "InvoiceId", "OrderId", "PaymentDate", "PaymentAmount").join(owners, "OrderId", "left").drop("OrderId"))
    named = (payments.join(invoices.select("InvoiceId", "total"), "InvoiceId")
             .withColumn("applied", F.greatest(F.least("PaymentAmount", F.col("total") - _before("PaymentAmount", "InvoiceId", *by_payment)), F.lit(0))
                         .cast(_MONEY)).where("applied > 0").select("PaymentId", "InvoiceId", "CustomerId", "applied"))

    paid = named.groupBy("InvoiceId").agg(F.sum("applied").alias("paid"))
    open_invoices = (invoices.where("CustomerId is not null").join(paid, "InvoiceId", "left")
                     .withColumn("amount", F.expr("total - coalesce(paid, 0)").cast(_MONEY)).where("amount > 0"))
    rests = (payments.drop("InvoiceId").join(named.select("PaymentId", "applied"), "PaymentId", "left")
             .withColumn("amount", F.expr("PaymentAmount - coalesce(applied, 0)").cast(_MONEY)).where("amount > 0"))
    unowned = rests.where("CustomerId is null").select("PaymentId", F.lit(None).cast("string").alias("InvoiceId"), "CustomerId", F.col("amount").alias("applied"))
    rests = rests.where("CustomerId is not null")

    starts = F.struct("PaymentId", (F.col("start") + F.col("amount")).cast(_MONEY).alias("end"))
    laid_payments = rests.withColumn("start", _before("amount", "CustomerId", *by_payment)).select("CustomerId", "start", starts.alias("payment"))
    laid_invoices = open_invoices.withColumn("start", _before("amount", "CustomerId", *by_invoice)).select(
        "CustomerId", "start", F.struct("InvoiceId").alias("invoice"))
    # After a customer's last invoice comes none.
    sums = open_invoices.groupBy("CustomerId").agg(F.sum("amount").alias("start"))
    none_left = rests.select("CustomerId").distinct().join(sums, "CustomerId", "left").select(
        "CustomerId", F.coalesce("start", F.lit(0)).cast(_MONEY).alias("start"), F.struct(F.lit(None).cast("string").alias("InvoiceId")).alias("invoice"))
    cuts = (laid_payments.unionByName(laid_invoices.union(none_left), True)
            .groupBy("CustomerId", "start").agg(F.max("payment").alias("payment"), F.max("invoice").alias("invoice")))
    along = Window.partitionBy("CustomerId").orderBy("start")
    stretches = cuts.select(
        "CustomerId", "start", F.last("payment", True).over(along).alias("payment"), F.last("invoice", True).over(along).alias("invoice"),
        F.lead("start").over(along).alias("next"))
    spread = (stretches.where("payment is not null").withColumn("applied", (F.least("next", "payment.end") - F.col("start")).cast(_MONEY)).where("applied > 0")
              .select("payment.PaymentId", "invoice.InvoiceId", "CustomerId", "applied"))
    return named.union(spread).union(unowned).withColumn("applied", F.col("applied").cast("decimal(18,2)"))


APPLY_PAYMENTS_SQL = """
WITH inv AS (SELECT InvoiceId, CustomerId, InvoiceDate, TotalAmount AS total FROM invoice
             WHERE TotalAmount > 0 AND InvoiceStatus IS DISTINCT FROM 'Void'),
pay AS (SELECT PaymentId, InvoiceId, PaymentDate, PaymentAmount AS amount, o.CustomerId
        FROM payment p LEFT JOIN (SELECT DISTINCT OrderId, CustomerId FROM retail_order) o USING (OrderId)
        WHERE PaymentStatus = 'Completed' AND PaymentAmount > 0),
lined AS (SELECT p.*, i.total, sum(amount) OVER (PARTITION BY p.InvoiceId ORDER BY PaymentDate NULLS LAST, PaymentId) AS upto
          FROM pay p JOIN inv i USING (InvoiceId)),
named AS (SELECT PaymentId, InvoiceId, CustomerId, least(amount, total - upto + amount) AS applied FROM lined WHERE total > upto - amount),
ileft AS (SELECT i.*, total - COALESCE((SELECT sum(applied) FROM named n WHERE n.InvoiceId = i.InvoiceId), 0) AS rest FROM inv i),
pleft AS (SELECT p.*, amount - COALESCE((SELECT sum(applied) FROM named n WHERE n.PaymentId = p.PaymentId), 0) AS rest FROM pay p),
i2 AS (SELECT *, sum(rest) OVER (PARTITION BY CustomerId ORDER BY InvoiceDate NULLS LAST, InvoiceId) AS upto FROM ileft WHERE rest > 0),
p2 AS (SELECT *, sum(rest) OVER (PARTITION BY CustomerId ORDER BY PaymentDate NULLS LAST, PaymentId) AS upto FROM pleft WHERE rest > 0),
spread AS (SELECT p2.PaymentId, i2.InvoiceId, p2.CustomerId,
                  least(p2.upto, i2.upto) - greatest(p2.upto - p2.rest, i2.upto - i2.rest) AS applied
           FROM p2 JOIN i2 ON p2.CustomerId = i2.CustomerId AND p2.upto > i2.upto - i2.rest AND i2.upto > p2.upto - p2.rest),
unused AS (SELECT PaymentId, NULL, CustomerId, rest - COALESCE((SELECT sum(applied) FROM spread s WHERE s.PaymentId = p2.PaymentId), 0) AS applied FROM p2)
SELECT PaymentId, InvoiceId, CustomerId, applied FROM named
UNION ALL SELECT * FROM spread
UNION ALL SELECT * FROM unused WHERE applied > 0
"""

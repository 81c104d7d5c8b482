"""Sales of each product category over time, and the months in which they changed for good."""

from __future__ import annotations

from fractions import Fraction
from math import log

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.keys import whole_number
from pedalytics.sources.tables import RetailTables

STEPS = {"week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}
NO_CATEGORY = "Sin categoría"
#: Months that a level lasts at least.
LEAST_MONTHS = 3


def category_sales_trend(t: RetailTables, grain: str = "month") -> DataFrame:
    """Orders, buyers, units and revenue of every category in every week, month, quarter or year.

    Periods run from the first to the last with any sale, with zeros where a category sold nothing.
    ``revenue_change`` is against the calendar period before, null in the first.
    """
    if grain not in STEPS:
        raise ValueError(f"grain must be one of {', '.join(STEPS)}")
    orders = t.orders_of("CustomerId", "OrderDate").where("OrderDate is not null").select(
        "OrderId", "CustomerId", F.trunc("OrderDate", grain).alias("period"))
    names = t.product.select(F.col("ProductID").alias("number"), "CategoryName")
    lines = t.lines.select("OrderId", whole_number("ProductId").alias("number"), "Quantity", "LineTotal").join(names, "number", "left")
    # One row per order and category first, so that the join with orders and the count of buyers handle few, short rows.
    baskets = (lines.groupBy("OrderId", F.coalesce("CategoryName", F.lit(NO_CATEGORY)).alias("CategoryName"))
               .agg(F.sum("Quantity").alias("units"), F.sum("LineTotal").alias("revenue")).join(orders, "OrderId"))
    sold = baskets.groupBy("period", "CategoryName").agg(
        F.count("*").alias("orders"), F.count_distinct("CustomerId").alias("buyers"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    span = sold.groupBy("CategoryName").agg(F.min("period").alias("first"), F.max("period").alias("last"))
    every = Window.partitionBy()
    grid = span.select("CategoryName", F.min("first").over(every).alias("first"), F.max("last").over(every).alias("last")).select(
        "CategoryName", F.explode(F.expr(f"sequence(first, last, interval {STEPS[grain]})")).alias("period"))
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c)
    full = grid.join(sold, ["period", "CategoryName"], "left").select(
        "period", "CategoryName", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "buyers")), money("units"), money("revenue"))
    before = F.lag("revenue").over(Window.partitionBy("CategoryName").orderBy("period"))
    return full.withColumn("revenue_change", (F.col("revenue") - before).cast("decimal(29,2)"))


CATEGORY_SALES_BY_MONTH_SQL = f"""
WITH sold AS (
    SELECT CAST(date_trunc('month', o.OrderDate) AS DATE) AS period, COALESCE(p.CategoryName, '{NO_CATEGORY}') AS CategoryName,
           count(DISTINCT o.OrderId) AS orders, count(DISTINCT o.CustomerId) AS buyers,
           COALESCE(sum(l.Quantity), 0) AS units, COALESCE(sum(l.LineTotal), 0) AS revenue
    FROM (SELECT DISTINCT * FROM order_line) l
    JOIN (SELECT DISTINCT OrderId, CustomerId, OrderDate FROM retail_order WHERE OrderDate IS NOT NULL) o ON l.OrderId = o.OrderId
    LEFT JOIN product p ON regexp_full_match(trim(l.ProductId), '[0-9]+') AND TRY_CAST(trim(l.ProductId) AS BIGINT) = p.ProductID
    GROUP BY ALL),
grid AS (
    SELECT CAST(unnest(generate_series((SELECT min(period) FROM sold), (SELECT max(period) FROM sold), INTERVAL 1 MONTH)) AS DATE) AS period, CategoryName
    FROM (SELECT DISTINCT CategoryName FROM sold))
SELECT period, CategoryName, COALESCE(orders, 0) AS orders, COALESCE(buyers, 0) AS buyers, COALESCE(units, 0) AS units,
       COALESCE(revenue, 0) AS revenue,
       COALESCE(revenue, 0) - lag(COALESCE(revenue, 0)) OVER (PARTITION BY CategoryName ORDER BY period) AS revenue_change
FROM grid LEFT JOIN sold USING (period, CategoryName)
"""


def level_changes(values: list) -> list[int]:
    """Where a series moves to a new lasting level: the first places of all runs after the first.

    Of all splits into runs of three or more values, that with the lowest cost: squared distances from each run's mean,
    plus 3 s² ln(n) for each run after the first, where s² is half the mean squared change from value
    to value. Ties go to fewer runs, then to earlier breaks. Sums are exact, so ties are found as such.
    """
    x = [Fraction(v) for v in values]
    n = len(x)
    if n < 2 * LEAST_MONTHS:
        return []
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in x:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def cost(a: int, b: int) -> Fraction:
        return squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)

    price = 3 * float(sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (2 * (n - 1))) * log(n)
    # rest[i]: lowest cost of the values from i on in a given number of runs, and their breaks.
    rest = {i: (cost(i, n), ()) for i in range(n - LEAST_MONTHS + 1)}
    best, found = float(rest[0][0]), ()
    for runs in range(2, n // LEAST_MONTHS + 1):
        rest = {i: min((cost(i, j) + rest[j][0], (j, *rest[j][1])) for j in range(i + LEAST_MONTHS, n - LEAST_MONTHS * (runs - 1) + 1))
                for i in range(n - LEAST_MONTHS * runs + 1)}
        total = float(rest[0][0]) + price * (runs - 1)
        if total < best:
            best, found = total, rest[0][1]
    return list(found)


def _signals(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("period")
    revenue = months["revenue"].tolist()
    breaks = level_changes(revenue)
    edges = [0, *breaks, len(revenue)]
    levels = [float(sum(revenue[a:b]) / (b - a)) for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({"CategoryName": months["CategoryName"].iloc[:1].tolist() * len(breaks), "period": months["period"].iloc[breaks].tolist(),
                         "level_before": levels[:-1], "level_after": levels[1:]}, dtype=object)


def sales_signals(t: RetailTables) -> DataFrame:
    """The months in which a category's revenue moved to a lasting new level (see :func:`level_changes`).

    A task holds the months of one category, a number each.
    """
    return (category_sales_trend(t).select("CategoryName", "period", "revenue").groupBy("CategoryName")
            .applyInPandas(_signals, "CategoryName string, period date, level_before double, level_after double"))

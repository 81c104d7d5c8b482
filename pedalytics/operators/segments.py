"""Customer segments: who can be contacted and what each customer buys most.

A segment is the table a marketer hands to the campaign jobs: four text
fields per customer (``FirstName``, ``LastName``, ``PrimaryEmail``,
``FavoriteCategory``), keyed by ``CustomerId``. Every function computes the
answer for all customers in one job; a single customer is only a filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.keys import decimal_text
from pedalytics.sources.tables import RetailTables

SEGMENT_FIELDS = ("FirstName", "LastName", "PrimaryEmail", "FavoriteCategory")


def audience_keys(t: RetailTables, customers: Iterable[str] | DataFrame | None) -> DataFrame | None:
    """Normalise an audience (id list or key frame) to a one-column key frame."""
    if customers is None:
        return None
    if isinstance(customers, DataFrame):
        return customers.select(F.col(customers.columns[0]).alias("CustomerId"))
    ids = sorted(set(customers))
    return t.spark.createDataFrame([(i,) for i in ids], "CustomerId string")


def restrict(df: DataFrame, keys: DataFrame | None, col: str = "CustomerId") -> DataFrame:
    """Keep rows whose ``col`` is in ``keys`` (a semi join, so repeats never multiply)."""
    if keys is None:
        return df
    return df.join(keys.withColumnRenamed(keys.columns[0], col), col, "left_semi")


def in_range(col: Column, start=None, end=None) -> Column | None:
    """Inclusive date bounds; ``None`` when neither bound is given."""
    cond = None
    if start is not None:
        cond = col >= F.lit(start).cast("date")
    if end is not None:
        c2 = col <= F.lit(end).cast("date")
        cond = c2 if cond is None else cond & c2
    return cond


def product_by_text(t: RetailTables, *cols: str) -> DataFrame:
    """Products keyed by the decimal text of ``ProductID`` (the text reading).

    The catalog is a fixed-size dimension, so it is broadcast after a size
    check; this also keeps the best-selling product, which holds about a tenth
    of all lines, from becoming one hot shuffle partition.
    """
    p = t.product.select(decimal_text("ProductID").alias("ProductId"), *cols)
    return p


def purchased_lines(t: RetailTables, start=None, end=None, *product_cols: str) -> DataFrame:
    """Lines of distinct orders with a customer, joined to products by the text key."""
    o = t.orders_of("CustomerId", "OrderDate", customer=True)
    cond = in_range(F.col("OrderDate"), start, end)
    if cond is not None:
        o = o.where(cond)
    lines = t.lines.select("OrderId", "ProductId", "Quantity", "UnitPrice", "LineTotal")
    return (lines.join(o, "OrderId")
            .join(product_by_text(t, *product_cols), "ProductId"))


def contactable_customers(t: RetailTables) -> DataFrame:
    """Active customers whose primary email is neither null nor blank.

    ``IsActive`` null counts as not active. Values are returned as stored.
    """
    c = t.retail_customer
    return (c.where(F.col("IsActive") & (F.trim(F.col("PrimaryEmail")) != ""))
            .select("CustomerId", "FirstName", "LastName", "PrimaryEmail"))


def category_rank() -> Column:
    """Orders a customer's categories by ``spend``: the favourite has the lowest value.

    Null spends and a null name rank last; remaining ties go to the lower name.
    """
    return F.struct(
        F.col("spend").isNull().alias("spend_null"),
        (-F.col("spend")).alias("neg_spend"),
        F.col("CategoryName").isNull().alias("name_null"),
        F.col("CategoryName").alias("name"),
        F.col("spend").alias("spend"),
    )


def favorite_category(t: RetailTables, customers=None, start=None, end=None) -> DataFrame:
    """Each customer's category (``product.CategoryName``) with the highest spend.

    Spend is the sum of ``LineTotal`` over the customer's lines (null if all
    are null), ranked by :func:`category_rank`. The pick is an aggregate, not a
    window, so it combines map-side and a customer with a
    third of all orders never lands in one task unaggregated.
    """
    lines = purchased_lines(t, start, end, "CategoryName")
    lines = restrict(lines, audience_keys(t, customers))
    per_cat = (lines.groupBy("CustomerId", "CategoryName")
               .agg(F.sum("LineTotal").alias("spend")))
    best = per_cat.groupBy("CustomerId").agg(F.min(category_rank()).alias("b"))
    return best.select(
        "CustomerId",
        F.col("b.name").alias("FavoriteCategory"),
        F.col("b.spend").cast("decimal(28,2)").alias("spend"),
    )


def conform_segment(df: DataFrame, key: str | None = "CustomerId") -> DataFrame:
    """Turn any query result into a segment.

    The result must have exactly the four segment columns, in any order and
    letter case, each name once (plus ``key`` when given). Values become text
    and nulls become ``''``; repeated rows stay.
    """
    cols = [c for c in df.columns if key is None or c != key]
    lowered = [c.lower() for c in cols]
    wanted = [f.lower() for f in SEGMENT_FIELDS]
    if len(cols) != len(SEGMENT_FIELDS) or len(set(lowered)) != len(lowered) \
            or sorted(lowered) != sorted(wanted):
        raise ValueError(
            f"a segment needs exactly the columns {', '.join(SEGMENT_FIELDS)}; got {df.columns}")
    by_lower = dict(zip(lowered, cols))
    out = [F.coalesce(F.col(by_lower[w]).cast("string"), F.lit("")).alias(f)
           for w, f in zip(wanted, SEGMENT_FIELDS)]
    return df.select(*([F.col(key)] if key else []), *out)


def customer_segment(t: RetailTables, audience=None) -> DataFrame:
    """Contactable audience customers with their favourite category, as a segment.

    ``audience`` is a list of ids, a key frame, or ``None`` for all customers.
    Customers without any purchase have no favourite and are dropped.
    """
    contact = restrict(contactable_customers(t), audience_keys(t, audience))
    fav = favorite_category(t).select("CustomerId", "FavoriteCategory")
    return conform_segment(contact.join(fav, "CustomerId"))


def buyers_of_category(t: RetailTables, categories: Iterable[str] | DataFrame,
                       start=None, end=None) -> DataFrame:
    """Distinct customers with a line, in range, in one of ``categories``."""
    if isinstance(categories, DataFrame):
        cats = categories.select(F.col(categories.columns[0]).alias("CategoryName")).distinct()
    else:
        cats = t.spark.createDataFrame([(c,) for c in sorted(set(categories))], "CategoryName string")
    prod = t.product.select(decimal_text("ProductID").alias("ProductId"), "CategoryName")
    prod = prod.join(cats, "CategoryName", "left_semi")
    o = t.orders_of("CustomerId", "OrderDate", customer=True)
    cond = in_range(F.col("OrderDate"), start, end)
    if cond is not None:
        o = o.where(cond)
    lines = t.order_line.select("OrderId", "ProductId").join(prod, "ProductId", "left_semi")
    return o.join(lines, "OrderId", "left_semi").select("CustomerId").distinct()


def lapsed_customers(t: RetailTables, as_of, days: int) -> DataFrame:
    """Customers whose latest dated order is strictly before ``as_of - days``."""
    last = (t.retail_order.where("CustomerId IS NOT NULL AND OrderDate IS NOT NULL")
            .groupBy("CustomerId").agg(F.max("OrderDate").alias("last_order")))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), int(days))
    return last.where(F.col("last_order") < cutoff)


#: RFM segment names, first matching rule wins (scores run 1-5, 5 best).
RFM_RULES = (
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("loyal", "f >= 4"),
    ("new", "r >= 4 AND f <= 2"),
    ("lost", "r = 1 AND f <= 2"),
)
RFM_CUTS = (0.2, 0.4, 0.6, 0.8)


def rfm_measures(t: RetailTables, as_of) -> DataFrame:
    """Recency (days since the latest order), frequency (orders) and monetary value.

    Per customer in the customer table with a dated order on or before
    ``as_of``; monetary value is the sum of stored line totals of those
    orders (0 without lines). Aggregated per order, then per customer, both
    with map-side combines.
    """
    day = F.lit(as_of).cast("date")
    o = (t.orders_of("CustomerId", "OrderDate", customer=True)
         .where(F.col("OrderDate").isNotNull() & (F.col("OrderDate") <= day)))
    spend = (t.lines.select("OrderId", "LineTotal").join(o.select("OrderId"), "OrderId")
             .groupBy("OrderId").agg(F.sum("LineTotal").alias("s")))
    per = (o.join(spend, "OrderId", "left")
           .groupBy("CustomerId").agg(
               F.datediff(day, F.max("OrderDate")).alias("recency_days"),
               F.count("*").alias("frequency"),
               F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(28,2)").alias("monetary")))
    return per.join(t.retail_customer.select("CustomerId"), "CustomerId", "left_semi")


def rfm_segments(t: RetailTables, as_of, accuracy: int = 10_000,
                 measures: DataFrame | None = None) -> DataFrame:
    """Score every buyer 1-5 on recency, frequency and monetary value, and name a segment.

    Scores come from quintile cut points over all buyers, taken with
    ``percentile_approx`` (a mergeable quantile sketch: one small buffer
    per task, merged into a one-row result that is broadcast). A value
    scores one more than the number of cut points it beats: larger
    frequency and value beat a cut point by exceeding it, fewer days since
    the latest order by falling below it. Ties share a score, so groups
    need not be equal in size. ``segment`` is the first rule of
    :data:`RFM_RULES` that holds, else ``regular``. The measures feed both
    the cut points and the scores; pass a stored copy of
    :func:`rfm_measures` as ``measures`` to compute them once.
    """
    m = rfm_measures(t, as_of) if measures is None else measures
    cuts = [F.lit(c) for c in RFM_CUTS]
    q = m.agg(*[F.percentile_approx(c, F.array(*cuts), accuracy).alias(f"q_{c}")
                for c in ("recency_days", "frequency", "monetary")])

    def beats(col: str, lower_is_better: bool) -> Column:
        hits = [F.when((F.col(col) < F.col(f"q_{col}")[i]) if lower_is_better
                       else (F.col(col) > F.col(f"q_{col}")[i]), 1).otherwise(0)
                for i in range(len(RFM_CUTS))]
        total = hits[0]
        for h in hits[1:]:
            total = total + h
        return (total + 1).cast("int")

    scored = m.crossJoin(F.broadcast(q)).select(
        "CustomerId", F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"), "monetary",
        beats("recency_days", True).alias("r"), beats("frequency", False).alias("f"),
        beats("monetary", False).alias("m"))
    seg = F.lit("regular")
    for name, rule in reversed(RFM_RULES):
        seg = F.when(F.expr(rule), F.lit(name)).otherwise(seg)
    return scored.select(
        "CustomerId", "recency_days", "frequency", "monetary",
        F.col("r").alias("r_score"), F.col("f").alias("f_score"), F.col("m").alias("m_score"),
        F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string"))
        .alias("rfm"), seg.alias("segment"))


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

CONTACTABLE_CUSTOMERS_SQL = """
SELECT CustomerId, FirstName, LastName, PrimaryEmail FROM retail_customer
WHERE IsActive AND trim(PrimaryEmail) <> ''
"""

FAVORITE_CATEGORY_SQL = """
WITH o AS (SELECT DISTINCT OrderId, CustomerId FROM retail_order WHERE CustomerId IS NOT NULL),
l AS (SELECT DISTINCT * FROM order_line),
s AS (SELECT o.CustomerId, p.CategoryName, SUM(l.LineTotal) AS spend
      FROM o JOIN l ON l.OrderId = o.OrderId
      JOIN product p ON l.ProductId = CAST(p.ProductID AS VARCHAR)
      GROUP BY o.CustomerId, p.CategoryName),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerId
        ORDER BY spend DESC NULLS LAST, CategoryName ASC NULLS LAST) AS rn FROM s)
SELECT CustomerId, CategoryName AS FavoriteCategory, CAST(spend AS DECIMAL(28,2)) AS spend
FROM r WHERE rn = 1
"""

CUSTOMER_SEGMENT_SQL = f"""
WITH f AS ({FAVORITE_CATEGORY_SQL})
SELECT c.CustomerId, COALESCE(c.FirstName, '') AS FirstName, COALESCE(c.LastName, '') AS LastName,
       COALESCE(c.PrimaryEmail, '') AS PrimaryEmail,
       COALESCE(f.FavoriteCategory, '') AS FavoriteCategory
FROM retail_customer c JOIN f ON f.CustomerId = c.CustomerId
WHERE c.IsActive AND trim(c.PrimaryEmail) <> ''
"""

BUYERS_OF_ROAD_CATEGORIES_SQL = """
SELECT DISTINCT o.CustomerId FROM retail_order o JOIN order_line l ON l.OrderId = o.OrderId
JOIN product p ON l.ProductId = CAST(p.ProductID AS VARCHAR)
WHERE o.CustomerId IS NOT NULL AND p.CategoryName IN ('Road Bikes', 'Road Frames')
"""

LAPSED_CUSTOMERS_SQL = """
SELECT CustomerId, MAX(OrderDate) AS last_order FROM retail_order
WHERE CustomerId IS NOT NULL AND OrderDate IS NOT NULL GROUP BY CustomerId
HAVING MAX(OrderDate) < DATE '2026-02-01' - INTERVAL 180 DAY
"""

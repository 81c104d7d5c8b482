"""Load checks: clean snapshots of the raw files and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.functions.keys import whole_number
from pedalytics.sources.schemas import ORDER_DATABASE_TABLES
from pedalytics.sources.sinks import write_table
from pedalytics.sources.tables import RetailTables, read_table


def load_retail_tables(spark: SparkSession, root: str, out: str,
                       tables=ORDER_DATABASE_TABLES, fmt: str = "parquet") -> DataFrame:
    """Read each raw table with its declared schema, drop exact repeats, write a snapshot.

    Two rows are repeats only when every column is equal (nulls equal to
    nulls); values are kept exactly as read. Each table goes to
    ``<out>/<name>``, which must not exist. Returns one count row per table;
    ``rows_written`` is counted from the written snapshot.
    """
    report = []
    for name in tables:
        raw = read_table(spark, root, name, fmt)
        rows_read = raw.count()
        path = write_table(raw.distinct(), f"{out.rstrip('/')}/{name}")
        rows_written = spark.read.parquet(path).count()
        report.append((name.lower(), rows_read, rows_written, rows_read - rows_written))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, rows_repeated bigint")


def _check(name: str, child: DataFrame, ref: str, parent: DataFrame, pkey: str,
           child_key=None) -> DataFrame:
    """rows_checked and orphans for one relationship, as a one-row frame.

    Child rows are counted per key before the join, so a key that holds a
    large share of the rows (a best-selling product, a busy customer) is one
    row on the join's probe side instead of a hot partition. Null keys are left
    out only when counting: without a filter of its own, every check of a table
    starts from the same distinct rows, which Spark then shuffles once.
    """
    key = child_key if child_key is not None else F.col(ref)
    c = child.distinct().groupBy(key.alias("k")).agg(F.count(ref).alias("n"))
    p = parent.select(F.col(pkey).alias("k")).where(F.col("k").isNotNull()).distinct() \
        .withColumn("hit", F.lit(True))
    j = c.join(p, "k", "left")
    return j.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked"),
                 F.coalesce(F.sum(F.when(F.col("hit").isNull(), F.col("n"))), F.lit(0)).alias("orphans")) \
        .select(F.lit(name).alias("relationship"), F.col("rows_checked").cast("long"),
                F.col("orphans").cast("long"))


def referential_integrity_report(t: RetailTables) -> DataFrame:
    """Orphan counts per relationship of the order database.

    Text keys match exactly; the product keys use the numeric reading.
    Each relationship is one left join of distinct child keys to distinct
    parent keys, aggregated to one row; the nine rows are unioned.
    """
    checks = [
        _check("order_customer", t.retail_order, "CustomerId", t.retail_customer, "CustomerId"),
        _check("order_account", t.retail_order, "CustomerAccountId", t.customer_account,
               "CustomerAccountId"),
        _check("line_order", t.order_line, "OrderId", t.retail_order, "OrderId"),
        _check("line_product", t.order_line, "ProductId", t.product, "ProductID",
               whole_number("ProductId")),
        _check("product_category", t.product, "ProductCategoryID", t.product_category, "CategoryID",
               whole_number("ProductCategoryID")),
        _check("invoice_order", t.invoice, "OrderId", t.retail_order, "OrderId"),
        _check("payment_invoice", t.payment, "InvoiceId", t.invoice, "InvoiceId"),
        _check("payment_order", t.payment, "OrderId", t.retail_order, "OrderId"),
        _check("account_customer", t.customer_account, "CustomerId", t.retail_customer, "CustomerId"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

_NUM = "CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def _rel_sql(name, child, ref, parent, pkey, key=None):
    key = key or ref
    return f"""SELECT '{name}' AS relationship, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS orphans
FROM (SELECT {key} AS k FROM (SELECT DISTINCT * FROM {child}) WHERE {ref} IS NOT NULL)"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join([
    _rel_sql("order_customer", "retail_order", "CustomerId", "retail_customer", "CustomerId"),
    _rel_sql("order_account", "retail_order", "CustomerAccountId", "customer_account", "CustomerAccountId"),
    _rel_sql("line_order", "order_line", "OrderId", "retail_order", "OrderId"),
    _rel_sql("line_product", "order_line", "ProductId", "product", "ProductID",
             _NUM.format(c="ProductId")),
    _rel_sql("product_category", "product", "ProductCategoryID", "product_category", "CategoryID",
             _NUM.format(c="ProductCategoryID")),
    _rel_sql("invoice_order", "invoice", "OrderId", "retail_order", "OrderId"),
    _rel_sql("payment_invoice", "payment", "InvoiceId", "invoice", "InvoiceId"),
    _rel_sql("payment_order", "payment", "OrderId", "retail_order", "OrderId"),
    _rel_sql("account_customer", "customer_account", "CustomerId", "retail_customer", "CustomerId"),
])

LOAD_RETAIL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT COUNT(*) FROM {n}) AS rows_read, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) AS rows_written, "
    f"(SELECT COUNT(*) FROM {n}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) AS rows_repeated"
    for n in ORDER_DATABASE_TABLES)

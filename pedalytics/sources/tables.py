"""Reading the retail tables.

:class:`RetailTables` is the bundle every operator takes. Tables are read on
first use with their declared schema, so a job only scans what it touches, and
Catalyst still prunes columns and pushes filters into each Parquet scan.

Two cleaned views are shared by most operators:

* ``orders_of(*cols)``: one row per ``OrderId``. Rows equal in ``OrderId`` are
  exact copies (a load that was delivered twice), so the columns a query
  needs are projected first and the projection is deduplicated: the scan
  reads only those columns and the dedup is a hash aggregate.
* ``lines``: distinct ``order_line`` rows. Lines have no key, so a repeat is
  a row equal in every column.

Both are plain ``distinct()``: the aggregate runs map-side first, so copies
collapse inside each scan task before anything is shuffled, and the shuffle
is hashed on every column. A group of copies holding a third of the table,
or an order with a third of the lines, is therefore never sent to one task.
Joins on ``OrderId`` shuffle again on the (fewer) columns they need, where
adaptive execution can split a hot key.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pedalytics.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table ``<root>/<name>.<fmt>`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.format(fmt).schema(schema).load(f"{root.rstrip('/')}/{name}.{fmt}")


class RetailTables:
    """Lazily loaded retail tables under one root folder.

    Tables can also be given directly (``RetailTables.of(spark, retail_order=df,
    ...)``), which is how tests and maintenance jobs pass in-memory versions.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 **frames: DataFrame):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "RetailTables":
        return cls(spark, None, **frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "RetailTables":
        """A new bundle with some tables swapped, e.g. after a maintenance job."""
        merged = {**{k: self.table(k) for k in self._frames}, **frames}
        out = RetailTables(self.spark, self.root, self.fmt, **merged)
        return out

    # Raw tables -----------------------------------------------------------
    @property
    def retail_customer(self) -> DataFrame:
        return self.table("retail_customer")

    @property
    def customer_account(self) -> DataFrame:
        return self.table("customer_account")

    @property
    def product_category(self) -> DataFrame:
        return self.table("product_category")

    @property
    def product(self) -> DataFrame:
        return self.table("product")

    @property
    def retail_order(self) -> DataFrame:
        return self.table("retail_order")

    @property
    def order_line(self) -> DataFrame:
        return self.table("order_line")

    @property
    def invoice(self) -> DataFrame:
        return self.table("invoice")

    @property
    def payment(self) -> DataFrame:
        return self.table("payment")

    @property
    def report_request(self) -> DataFrame:
        return self.table("report_request")

    @property
    def chat_message(self) -> DataFrame:
        return self.table("chat_message")

    @property
    def mail_request(self) -> DataFrame:
        return self.table("mail_request")

    @property
    def marketing_event(self) -> DataFrame:
        return self.table("marketing_event")

    # Cleaned views --------------------------------------------------------
    def orders_of(self, *cols: str, customer: bool = False) -> DataFrame:
        """Distinct orders with the given columns (all when none are given).

        ``OrderId`` is always included. With ``customer=True`` orders without
        a ``CustomerId`` are dropped before the shuffle.
        """
        o = self.retail_order
        if customer:
            o = o.where("CustomerId IS NOT NULL")
        names = list(cols) if cols else o.columns
        if "OrderId" not in names:
            names = ["OrderId", *names]
        return o.select(*names).distinct()

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order id (repeated deliveries collapse), all columns."""
        return self.orders_of()

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct order lines (every column equal), deduplicated map-side first."""
        return self.order_line.distinct()

    @cached_property
    def customer_orders(self) -> DataFrame:
        """Distinct orders that name a customer, all columns."""
        return self.orders_of(customer=True)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> RetailTables:
    """The table bundle for the files under ``root``."""
    return RetailTables(spark, root, fmt)

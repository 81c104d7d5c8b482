"""Customer segments from audiences that marketers describe in plain Spanish.

A description is read into an :class:`Audience`: categories bought or never bought,
amount spent, number of orders, a period, and silence since a day. From it comes a
SQL condition over one customer's orders, which marketers can check. The orders are
read once for many audiences at a time.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.segments import SEGMENT_FIELDS, customer_segment, product_by_text
from pedalytics.sources.sinks import new_location, write_table
from pedalytics.sources.tables import RetailTables

#: Audiences worked out in one pass over the orders.
AT_ONCE = 25

_DAY = r"(\d{4}-\d{2}-\d{2})"
_NUMBER = r"(\d[\d.,]*\d|\d)"
_QUIET = re.compile(rf"(?:\bno (?:han?|hayan?)|\bsin) [^.;]*?\bdesde (?:el )?{_DAY}")
_BETWEEN = re.compile(rf"\bentre (?:el )?{_DAY} y (?:el )?{_DAY}")
_FROM, _UNTIL = (re.compile(rf"\b{word} (?:el )?{_DAY}") for word in ("desde", "hasta"))
_SPENT = re.compile(rf"\bgast\w+ (?:mas de|al menos) {_NUMBER}")
_ORDERS = re.compile(r"\b(mas de|al menos|minimo) (\d+) (?:ordenes|pedidos|compras)\b")
_NEVER = re.compile(r"\b(?:nunca|pero no|sin comprar)\b")
_BOUGHT = re.compile(r"\bcompr(?!as\b)\w+|\bnunca\b|\bgast\w+ [^.;]*\ben\b")


@dataclass(frozen=True)
class Audience:
    """Who belongs to a segment; parts left empty don't matter."""

    bought: tuple[str, ...] = ()
    never: tuple[str, ...] = ()
    spent_over: float | None = None
    least_orders: int | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    quiet_since: dt.date | None = None

    def condition(self) -> str:
        """The audience as SQL over a customer's orders: ``OrderDate`` and ``spends`` by category.

        Amounts and numbers of orders count in the period and, if categories are named, in those.
        """
        period = [f"OrderDate >= date'{self.start}'"] if self.start else []
        period += [f"OrderDate <= date'{self.end}'"] if self.end else []
        some = f"exists(spends, s -> s.category in ({_listed(self.bought)}))"
        scope = " and ".join([*period, *([some] if self.bought else [])]) or "true"
        parts = [f"coalesce(bool_or({scope}), false)"]
        if self.spent_over is not None:
            mine = f"filter(spends, s -> s.category in ({_listed(self.bought)}))" if self.bought else "spends"
            amount = f"aggregate({mine}, cast(0 as decimal(28,2)), (x, s) -> cast(x + coalesce(s.spend, 0) as decimal(28,2)))"
            parts.append(f"coalesce(sum(if({scope}, {amount}, 0)), 0) > {self.spent_over}")
        if self.least_orders is not None:
            parts.append(f"count_if({scope}) >= {self.least_orders}")
        if self.never:
            parts.append(f"not bool_or(exists(spends, s -> s.category in ({_listed(self.never)})))")
        if self.quiet_since:
            parts.append(f"max(OrderDate) < date'{self.quiet_since}'")
        return " and ".join(parts)


def _listed(names: Iterable[str]) -> str:
    return ", ".join("'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in names)


def _folded(text: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    return " ".join(plain.split())


def _amount(text: str) -> float:
    """A number with ``.`` or ``,`` before its decimals; three digits after a sign are thousands."""
    whole, sign, decimals = re.fullmatch(r"([\d.,]*?)(?:([.,])(\d{1,2}))?", text).groups()
    return float(re.sub(r"[.,]", "", whole) + (f".{decimals}" if sign else ""))


def read_audience(text: str | None, categories: Iterable[str]) -> Audience | str:
    """The audience that a description means, or why there is none.

    ``empty``: null or blank. ``unknown_category``: it names what was bought, but no category of the shop.
    ``bad_period``: a day that isn't in the calendar, or an end before the start. ``not_understood``: it describes no audience.
    """
    if not (text or "").strip():
        return "empty"
    said = _folded(text)
    try:
        quiet = _QUIET.search(said)
        rest = said.replace(quiet[0], " ") if quiet else said
        between, first, last = _BETWEEN.search(rest), _FROM.search(rest), _UNTIL.search(rest)
        start = between[1] if between else first and first[1]
        end = between[2] if between else last and last[1]
        start, end, since = (dt.date.fromisoformat(day) if day else None for day in (start, end, quiet and quiet[1]))
    except ValueError:
        return "bad_period"
    if start and end and end < start:
        return "bad_period"
    found, left = [], rest
    for name in sorted(set(categories), key=lambda name: (-len(name), name)):
        pattern = rf"(?<!\w){re.escape(_folded(name))}(?!\w)"
        for match in re.finditer(pattern, left):
            found.append((match.start(), name))
        left = re.sub(pattern, lambda m: "#" * len(m[0]), left)
    never_from = _NEVER.search(rest)
    at = never_from.start() if never_from else len(rest)
    bought, never = (tuple(dict.fromkeys(name for place, name in sorted(found) if (place < at) == before)) for before in (True, False))
    spent, orders = _SPENT.search(rest), _ORDERS.search(rest)
    if not found and _BOUGHT.search(left):
        return "unknown_category"
    if not (found or spent or orders or quiet):
        return "not_understood"
    return Audience(bought, never, _amount(spent[1]) if spent else None,
                    int(orders[2]) + (orders[1] == "mas de") if orders else None, start, end, since)


def orders_with_spends(t: RetailTables) -> DataFrame:
    """One row per order with a customer: ``CustomerId``, ``OrderDate`` and ``spends``, the line totals by category."""
    lines = t.lines.select("OrderId", "ProductId", "LineTotal").join(product_by_text(t, "CategoryName"), "ProductId")
    spends = (lines.groupBy("OrderId", F.col("CategoryName").alias("category")).agg(F.sum("LineTotal").alias("spend"))
              .groupBy("OrderId").agg(F.collect_list(F.struct("category", "spend")).alias("spends")))
    return (t.orders_of("CustomerId", "OrderDate", customer=True).join(spends, "OrderId", "left")
            .select("CustomerId", "OrderDate", F.coalesce("spends", F.array().cast(spends.schema["spends"].dataType)).alias("spends")))


def read_questions(t: RetailTables, questions: DataFrame) -> list[tuple[int, Audience | str]]:
    """The key of each question and its audience, or why there is none."""
    categories = [row[0] for row in t.product.select("CategoryName").where("CategoryName is not null").distinct().collect()]
    return [(row.QuestionKey, read_audience(row.Text, categories)) for row in questions.select("QuestionKey", "Text").collect()]


def segments_from_questions(t: RetailTables, questions: DataFrame) -> DataFrame:
    """The segments that ``questions`` (``QuestionKey``, ``Text``) describe.

    One row per question and customer with the segment's fields and the SQL ``Condition`` that chose them. A
    question without such customers or without an audience gives one row with its ``status`` (``ok``, or see
    :func:`read_audience`) and null fields. The questions pass through the driver, the customers don't.
    """
    spark = t.spark
    read = read_questions(t, questions)
    known = spark.createDataFrame(
        [(k, key, "ok" if isinstance(a, Audience) else a, a.condition() if isinstance(a, Audience) else None)
         for k, (key, a) in enumerate(read)], "question int, QuestionKey long, status string, Condition string")
    orders = orders_with_spends(t)
    orders = spark.read.schema(orders.schema).parquet(write_table(orders, new_location(spark, "order-spends")))
    members = spark.createDataFrame([], "CustomerId string, question int")
    asked = [(k, a.condition()) for k, (_, a) in enumerate(read) if isinstance(a, Audience)]
    for first in range(0, len(asked), AT_ONCE):
        chosen = F.array_compact(F.array(*(F.expr(f"if({condition}, {k}, null)") for k, condition in asked[first:first + AT_ONCE])))
        members = members.union(orders.groupBy("CustomerId").agg(chosen.alias("questions")).select("CustomerId", F.explode("questions")))
    found = members.join(customer_segment(t), "CustomerId")
    return known.join(found, "question", "left").select("QuestionKey", "status", "CustomerId", *SEGMENT_FIELDS, "Condition")

"""Build small retail tables for tests from partial rows.

Rows are dicts; columns left out are null. Every value here is made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pedalytics.sources.schemas import SCHEMAS
from pedalytics.sources.tables import RetailTables


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{name}: unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def bundle(spark, **tables: list[dict]) -> RetailTables:
    """A table bundle; every table not given is empty."""
    frames = {n: frame(spark, n, tables.get(n, [])) for n in SCHEMAS}
    return RetailTables.of(spark, **frames)


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def M(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def order(oid, cid="CID-1", date="2025-01-10", number=None, total=None, **kw) -> dict:
    return {"OrderId": oid, "OrderNumber": number or f"N-{oid}", "CustomerId": cid,
            "OrderDate": D(date) if date else None, "OrderStatus": "Completed",
            "OrderTotal": M(total) if total is not None else None, "GoldLoadTimestamp": TS, **kw}


def line(oid, n, pid="7", q=1, p=10, total="auto", **kw) -> dict:
    q = M(q) if q is not None else None
    p = M(p) if p is not None else None
    if total == "auto":
        total = q * p if q is not None and p is not None else None
    elif total is not None:
        total = M(total)
    return {"OrderId": oid, "OrderLineNumber": n, "ProductId": pid, "Quantity": q, "UnitPrice": p,
            "LineTotal": total, "GoldLoadTimestamp": "2025-01-01 12:00:00", **kw}


def product(pid, name=None, cat="Helmets", cat_id="14", status="Active", price=10, **kw) -> dict:
    return {"ProductID": pid, "ProductName": name or f"Product {pid}", "CategoryName": cat,
            "ProductCategoryID": cat_id, "ProductStatus": status,
            "ListPrice": M(price) if price is not None else None, "BrandName": "Marca",
            "GoldLoadTimestamp": TS, **kw}


def customer(cid, first="Ana", last="Pérez", email="ana@example.invalid", active=True, **kw) -> dict:
    return {"CustomerId": cid, "FirstName": first, "LastName": last, "PrimaryEmail": email,
            "IsActive": active, "GoldLoadTimestamp": TS, **kw}


CATEGORIES = [
    {"CategoryID": 1, "CategoryName": "Bikes"},
    {"CategoryID": 3, "CategoryName": "Accessories"},
    {"CategoryID": 4, "CategoryName": "Components"},
    {"CategoryID": 14, "ParentCategoryId": "3", "CategoryName": "Helmets"},
    {"CategoryID": 21, "ParentCategoryId": "4", "CategoryName": "Road Frames"},
    {"CategoryID": 5, "ParentCategoryId": "1", "CategoryName": "Road Bikes"},
]

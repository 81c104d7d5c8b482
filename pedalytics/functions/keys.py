"""Join keys between tables whose key types disagree.

``order_line.ProductId`` and ``product.ProductCategoryID`` are text while the
keys they point at are integers. Two readings are in use:

* **text**: the line's ``ProductId`` must equal the decimal text of
  ``ProductID`` exactly, so ``'0700'`` or ``' 700'`` match nothing.
* **number**: the text, trimmed of spaces, must be all digits and is then
  read as a whole number, so ``'0700'`` and ``' 700'`` both match 700 and
  ``'x1'`` matches nothing instead of failing the job.

Both are plain column expressions, so the join stays an equi-join that Spark
can hash or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(col: Column | str) -> Column:
    """``col`` read as a whole number (spaces and leading zeros allowed), else null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def decimal_text(col: Column | str) -> Column:
    """The decimal text of an integer key, as compared by the text reading."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def product_key_number(prefix: str = "") -> Column:
    return whole_number(F.col(f"{prefix}ProductId"))

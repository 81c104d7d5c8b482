"""Text helpers shared by the message, report and campaign operators.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented lower-case letters of Spanish, Portuguese, French and German text,
# and the plain letter each one folds to (same position in both strings).
ACCENTED = "áàâäãåāăąéèêëēėęěíìîïīįóòôöõøōőúùûüūůűñńňçćčýÿšśžźżďťřğ"
PLAIN = "aaaaaaaaaeeeeeeeeiiiiiioooooooouuuuuuunnncccyysszzzdtrg"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold(col: Column | str) -> Column:
    """Lower case with accents removed, also those typed as marks of their own; null becomes the empty string."""
    return F.regexp_replace(F.translate(F.lower(F.coalesce(_c(col), F.lit(""))), ACCENTED, PLAIN), r"\p{M}", "")


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only spaces."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == "")


def html_escape(col: Column | str) -> Column:
    """Escape the five characters that are special in HTML text and attributes."""
    c = _c(col)
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(ch), F.lit(ent))
    return c


def money(col: Column | str) -> Column:
    """Currency text as in the statements: ``$ 1.234,56``.

    Rounds half up to cents first (``format_number`` alone would round half to
    even), then swaps the separators of the US-style number.
    """
    n = F.format_number(F.round(_c(col).cast("decimal(38,4)"), 2), 2)
    return F.concat(F.lit("$ "), F.translate(n, ",.", ".,"))


def whole(col: Column | str) -> Column:
    """A quantity printed without decimals or grouping (half up)."""
    return F.round(_c(col), 0).cast("decimal(38,0)").cast("string")

"""Text helpers: HTML escaping, money formatting, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped for HTML output, ampersand first so later entities are not re-escaped.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")]


def html_escape(col: Column) -> Column:
    """Escape the five HTML special characters."""
    out = col
    for char, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def kes(amount: Column) -> Column:
    """Money as shown on the pages: 'KES 1,234.50'."""
    return F.concat(F.lit("KES "), F.format_number(amount, 2))


def plain_amount(amount: Column) -> Column:
    """A decimal written without trailing fractional zeros: 290.50 -> 290.5, 100.00 -> 100."""
    text = amount.cast("string")
    return F.when(F.instr(text, ".") > 0,
                  F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")).otherwise(text)


def trim_ws(col: Column) -> Column:
    """Trim edge white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def camel(name: str) -> str:
    """snake_case -> camelCase, as the dashboard's JSON responses name their fields."""
    head, *rest = name.split("_")
    return head + "".join(w[:1].upper() + w[1:] for w in rest)

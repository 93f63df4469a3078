"""Client address of a request from a forwarded-for header list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.text import trim_ws


def client_address(forwarded_for: Column, peer: Column) -> Column:
    """First entry of a comma-separated forwarded-for list, trimmed; else the peer's, read alike."""
    def first(entries: Column) -> Column:
        entry = trim_ws(F.split(entries, ",").getItem(0))
        return F.when(entry != "", entry)

    return F.coalesce(first(forwarded_for), first(peer))

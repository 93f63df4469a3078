"""Mobile-money phone numbers: canonical 12-digit form and a one-way pseudonym."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_phone(raw: Column, strict_prefix: bool = True) -> Column:
    """Canonical '254' + 9 digits form, null when the number cannot be read.

    Keeps digits only; 10 digits starting '0' become '254' + the last 9; 9 digits starting '7'
    become '254' + them; 12 digits starting '254' stay (with ``strict_prefix`` only those
    starting '2547' or '2541'); anything else is unreadable.
    """
    digits = F.regexp_replace(raw, r"[^0-9]", "")
    n = F.length(digits)
    keep12 = digits.rlike(r"^254[71]") if strict_prefix else digits.startswith("254")
    return (F.when((n == 10) & digits.startswith("0"), F.concat(F.lit("254"), F.substring(digits, 2, 9)))
            .when((n == 9) & digits.startswith("7"), F.concat(F.lit("254"), digits))
            .when((n == 12) & keep12, digits))


def phone_hash(raw: Column) -> Column:
    """Lower-case hex SHA-256 of the canonical number; null when unreadable."""
    return F.sha2(canonical_phone(raw), 256)

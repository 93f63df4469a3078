"""Deleting rows for good, with what the schema's references make of the rows that name them.

A reference either removes the row that names a deleted one, which may remove further rows in turn, or
is set to null. Tables are visited parents first, so each sees all that was removed above it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.quality import REFERENCES
from tillsight.session import settled

# References whose rows go with the row they name; all others are set to null.
REMOVING = {("staff_sessions", "user_id"), ("cashier_shifts", "cashier_id"), ("stock_movements", "product_id"), ("receipt_lines", "sale_id"),
            ("payments", "sale_id")}


@dataclass
class Deletion:
    effects: DataFrame            # table_name, row_id, column_name, parent_id, effect: 'removed' or 'set_null'
    tables: dict[str, DataFrame]  # what is left of each table


def _parents_first(names: list[str]) -> list[str]:
    order: list[str] = []
    while len(order) < len(names):
        order += [n for n in names if n not in order and all(p in order or p not in names for c, _, p in REFERENCES if c == n)]
    return order


def delete_rows(tables: dict[str, DataFrame], doomed: dict[str, DataFrame]) -> Deletion:
    """Delete the rows of ``doomed`` (ids per table) from ``tables`` and carry the effects along.

    Effects list each affected row once per column, however often it was delivered; rows that are
    deleted themselves have no reference set to null. References to rows that never existed stay.
    """
    gone, effects, left = {}, [], {}
    for name in _parents_first(list(tables)):
        rows, flags = tables[name], {}
        own = doomed.get(name)
        if own is not None:
            rows = rows.join(own.select("id").distinct().withColumn("_own", F.lit(True)), "id", "left")
        for child, column, parent in REFERENCES:
            if child == name and parent in gone:
                flags[column] = f"_gone_{column}"
                rows = rows.join(gone[parent].select(F.col("id").alias(column), F.lit(True).alias(flags[column])), column, "left")
        removing = [F.col(flag).isNotNull() for column, flag in flags.items() if (name, column) in REMOVING]
        removed = reduce(or_, removing + ([F.col("_own").isNotNull()] if own is not None else []), F.lit(False))
        effect = lambda column: F.when(F.lit((name, column) in REMOVING), "removed").when(~removed, "set_null")
        found = [F.when(F.col(flag).isNotNull() & effect(column).isNotNull(), F.struct(
            F.lit(column).alias("column_name"), F.col(column).alias("parent_id"), effect(column).alias("effect"))) for column, flag in flags.items()]
        if found:
            effects.append(rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.explode(F.array_compact(F.array(*found))).alias("e"))
                           .select("table_name", "row_id", "e.*").distinct())
        if own is not None or removing:
            if any(parent == name for _, _, parent in REFERENCES):
                gone[name] = settled(rows.filter(removed).select("id").distinct())
        left[name] = rows.filter(~removed).select(*[
            F.when(F.col(flags[c]).isNull(), F.col(c)).alias(c) if c in flags else F.col(c) for c in tables[name].columns])
    return Deletion(settled(reduce(DataFrame.unionByName, effects)), left)


def inactive(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staff and products that are no longer active."""
    return {name: tables[name].filter(~F.col("is_active")) for name in ("staff", "products")}

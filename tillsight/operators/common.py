"""Building blocks shared by the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETED = "completed"

# De-duplication note: rows equal in id are byte-identical copies, so ``distinct()`` over the
# projected columns keeps one row per id. It aggregates on the row's own columns with a hash
# aggregate, where keeping the first value of each string column per id would need a sort.


def completed_between(receipts: DataFrame, start=None, end=None) -> DataFrame:
    """Receipts with status exactly 'completed' and start <= created_at <= end (either open).

    Bounds are literals, so they reach the Parquet scan as pushed filters.
    """
    cond = F.col("status") == COMPLETED
    if start is not None:
        cond = cond & (F.col("created_at") >= start)
    if end is not None:
        cond = cond & (F.col("created_at") <= end)
    return receipts.filter(cond)


def zero_if_null(col: Column, dtype: str = "decimal(22,2)") -> Column:
    """Sums over nothing are 0, never null."""
    return F.coalesce(col, F.lit(0).cast(dtype))


def lines_of_receipts(lines: DataFrame, receipts_unique: DataFrame,
                      receipt_cols: list[str]) -> DataFrame:
    """Lines joined to already de-duplicated receipts, one row per line id.

    Copies of a line are identical rows with the same sale_id, so de-duplicating after the join
    needs no extra shuffle when the join itself partitioned lines by sale_id, and one shuffle
    when the receipts side was broadcast.
    """
    r = receipts_unique.select(F.col("id").alias("sale_id"), *receipt_cols)
    return lines.join(r, "sale_id").distinct()


def top_distinct(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` after dropping repeated deliveries of ``key``.

    Copies of a key are identical rows, so the first n distinct keys lie within the first
    n + (number of extra copies among them) raw rows. Takes the raw top n, 2n, 4n, ... (a
    per-partition heap and no shuffle, TakeOrderedAndProject) until it holds n distinct keys
    or the whole input, instead of shuffling the whole history to de-duplicate it.
    """
    take = max(n, 1)
    while True:
        head = df.orderBy(*order).limit(take)
        raw_rows, distinct_rows = head.agg(F.count("*"), F.count_distinct(key)).first()
        if distinct_rows >= n or raw_rows < take:
            return head.dropDuplicates([key]).orderBy(*order).limit(n)
        take *= 2

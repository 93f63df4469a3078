"""Running aggregates per key that stay parallel when one key holds most of the rows.

A plain ``sum().over(Window.partitionBy(key).orderBy(t))`` sends every row of a key to one
task. Here each key's ordered rows are cut into contiguous buckets (a column that never
decreases along the order, such as the hour of the event time): the running aggregate is taken
inside each (key, bucket) window, the buckets' totals are aggregated per key over earlier
buckets (one small row per bucket), and the two are combined. Sum, max and min are
associative, so the result equals the single-window one while no task holds more than one
bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def hour_bucket(ts_col: str) -> Column:
    """Default bucket: the hour of an event-time column."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(3_600_000_000))


def running(df: DataFrame, keys: list[str], order: list[str], value: str | list[str],
            out: str | list[str], bucket: Column, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``out`` = aggregate of ``value`` over the key's rows up to this one in ``order``.

    ``value`` and ``out`` may be lists to compute several running aggregates in one pass.
    ``bucket`` must not decrease along ``order`` within a key. With ``inclusive`` false the
    current row is left out (rows strictly before it). Nulls are ignored; a row with nothing
    before it gets null.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    agg = _AGGS[how]
    b = "_bucket"
    d = df.withColumn(b, bucket)
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    inside = d.select("*", *[agg(v).over(w_in).alias(f"_in{i}") for i, v in enumerate(values)])
    totals = d.groupBy(*keys, b).agg(*[agg(v).alias(f"_bt{i}") for i, v in enumerate(values)])
    w_prev = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [f"_k{i}" for i in range(len(keys))]
    offsets = totals.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], F.col(b).alias("_ob"),
                            *[agg(f"_bt{i}").over(w_prev).alias(f"_off{i}") for i in range(len(values))])
    # Plain equality where a key can't be null: the join then takes the rows as the window has dealt them out.
    cond = [inside[k].eqNullSafe(offsets[r]) if d.schema[k].nullable else inside[k] == offsets[r]
            for k, r in zip(keys, renamed)] + [inside[b] == offsets["_ob"]]
    joined = inside.join(offsets, cond).drop(*renamed, "_ob")
    exprs = []
    for i, o in enumerate(outs):
        a, c = F.col(f"_in{i}"), F.col(f"_off{i}")
        if how == "sum":
            exprs.append(F.when(a.isNull() & c.isNull(), F.lit(None))
                         .otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(c, F.lit(0))).alias(o))
        else:
            exprs.append((F.greatest if how == "max" else F.least)(a, c).alias(o))
    tmp = [f"_in{i}" for i in range(len(values))] + [f"_off{i}" for i in range(len(values))]
    return joined.select("*", *exprs).drop(b, *tmp)

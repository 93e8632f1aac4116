"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (a null site is its own group).

    Right-side key columns are renamed first, so frames derived from the same
    parent join without ambiguity.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    The count is one cheap job over a small table; above the bound the plain frame
    is returned and Spark picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def running_aggregate(
    df: DataFrame,
    order: str,
    aggs: dict[str, tuple[str, str]],
    by: Sequence[str] = (),
    chunk_width: int = 3600,
) -> DataFrame:
    """Inclusive running ``sum`` or ``max`` along ``order`` (a whole number), per ``by``.

    A two-level scan: running values inside fixed chunks of ``order``, plus a carry
    from earlier chunks computed on one summary row per chunk. No task ever holds
    more than one chunk of one group, however long the series is.

    ``aggs`` maps an output name to ``(input column, "sum" | "max" | "min")``.
    """
    by = list(by)
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    d = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_width)))
    w_in = Window.partitionBy(*by, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.select("*", *[fns[fn](F.col(src)).over(w_in).alias(f"_run_{out}") for out, (src, fn) in aggs.items()])
    # Chunk totals are read off the running values (the last one for a sum), so the
    # input is computed once and stays partitioned by (by, chunk).
    last = {"sum": lambda c: F.max_by(c, F.col(order)), "max": F.max, "min": F.min}
    summary = local.groupBy(*by, "_chunk").agg(
        *[last[fn](F.col(f"_run_{out}")).alias(f"_tot_{out}") for out, (src, fn) in aggs.items()]
    )
    w_c = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *by, "_chunk", *[fns[fn](F.col(f"_tot_{out}")).over(w_c).alias(f"_carry_{out}") for out, (src, fn) in aggs.items()]
    )
    joined = join_on(local, carry, by + ["_chunk"], "left")
    for out, (_src, fn) in aggs.items():
        run, car = F.col(f"_run_{out}"), F.col(f"_carry_{out}")
        if fn == "sum":
            value = run + F.coalesce(car, F.lit(0))
        elif fn == "max":
            value = F.greatest(run, car)
        else:
            value = F.least(run, car)
        joined = joined.withColumn(out, value)
    return joined.drop("_chunk", *[f"_run_{o}" for o in aggs], *[f"_carry_{o}" for o in aggs])

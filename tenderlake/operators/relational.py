"""Generic DataFrame operators the reports are built from.

Each is a thin composition of built-in operators so that Catalyst keeps the
whole plan: sums use partial (map-side) aggregation before the shuffle,
which also absorbs hot keys; ``orderBy`` followed by ``limit`` becomes a
per-partition top-k (``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every named column is non-NULL.

    Unlike ``dropna`` this keeps floating-point NaN values.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def total(measure: str = "final_price") -> Column:
    """Exact sum of a decimal measure: NULLs skipped, NULL when all are NULL."""
    return F.sum(measure)


def total_by(
    df: DataFrame,
    keys: Sequence[str],
    alias: str,
    measure: str = "final_price",
) -> DataFrame:
    """One row per key combination with the exact total of ``measure``.

    NULL keys form groups of their own; the total stays decimal so the
    ranking is exact. Cast to double with :func:`as_double` at the end.
    """
    return df.groupBy(*keys).agg(total(measure).alias(alias))


def ranking(by: str, ties: Sequence[str] = ()) -> list[Column]:
    """Sort order: ``by`` descending, then ``ties`` ascending, NULLs last."""
    return [F.col(by).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]]


def top_k(df: DataFrame, by: str, n: int | None, ties: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows by ``by`` descending (all rows when ``n`` is None).

    Ties are broken on ``ties`` ascending so the result is deterministic.
    """
    ordered = df.orderBy(*ranking(by, ties))
    return ordered if n is None else ordered.limit(n)


def top_groups(df: DataFrame, key: str, n: int, measure: str = "final_price") -> DataFrame:
    """The ``n`` largest ``key`` groups by total, ranked over all rows.

    A NULL key is a group like any other and can take a place.
    """
    totals = total_by(df, [key], "_total", measure)
    return top_k(totals, "_total", n, [key]).select(key)


def keep_top_groups(df: DataFrame, key: str, n: int, measure: str = "final_price") -> DataFrame:
    """Rows whose ``key`` is one of the ``n`` largest groups.

    The chosen keys are at most ``n`` rows, so they are broadcast and the
    big side is filtered with a left-semi join without a shuffle. A chosen
    NULL group matches nothing, so its place is lost.
    """
    chosen = F.broadcast(top_groups(df, key, n, measure))
    return df.join(chosen, on=key, how="left_semi")


def as_double(df: DataFrame, *cols: str) -> DataFrame:
    """Cast the named (decimal) columns to double, keeping column order."""
    wanted = set(cols)
    return df.select(
        *[F.col(c).cast("double").alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def greatest_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Reduce rows to one per key, taking the greatest non-NULL value of each
    column (text by code point); NULL only when every row holds NULL.

    This is a plain hash aggregate, partially combined before the shuffle.
    """
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def join_group_totals(df: DataFrame, key: str, measure: str = "final_price") -> DataFrame:
    """Inner-join rows to their ``key`` group totals (the totals add no column).

    The right side is unique on ``key``, so the join only drops rows whose
    key is NULL; :func:`require` gives the same rows without the second scan
    and shuffle, and is what the reports use.
    """
    totals = total_by(df, [key], "_group_total", measure).select(key)
    return df.join(totals, on=key, how="inner")

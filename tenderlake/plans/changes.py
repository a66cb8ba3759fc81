"""What changed between two snapshots of the curated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a row's digest that are added up as one number.
_DIGITS = 15


def _prints(columns: list[str]) -> list[Column]:
    """Two numbers of 60 bits from the digest of a whole row; NULL differs from any text."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    part = lambda k: F.conv(F.substring(digest, 1 + k * _DIGITS, _DIGITS), 16, 10).cast("decimal(20,0)")
    return [part(0).alias("print_0"), part(1).alias("print_1")]


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tenders that were added, removed or changed from one snapshot to the next.

    A tender's rows are compared as a collection: their order does not matter,
    repeats count, NULL equals NULL. The digests of its rows are added up, which gives
    the same sums in any order, so each snapshot is read once and one small row per
    tender and task is shuffled. Two different collections agree with a probability
    of about 2^-120. Returns ``tender_id``, ``change``, and rows and exact total price
    on either side (0 rows if absent, NULL if no row has a price).
    """
    columns = sorted(before.columns)
    rows = before.select("tender_id", "final_price", *_prints(columns), F.lit(True).alias("old")).unionAll(
        after.select("tender_id", "final_price", *_prints(columns), F.lit(False).alias("old"))
    )
    sides = {"before": F.col("old"), "after": ~F.col("old")}
    sums = [
        column.alias(f"{name}_{side}")
        for side, here in sides.items()
        for name, column in {
            "n": F.count(F.when(here, 1)),
            "amount": F.sum(F.when(here, F.col("final_price"))),
            "print_0": F.sum(F.when(here, F.col("print_0"))),
            "print_1": F.sum(F.when(here, F.col("print_1"))),
        }.items()
    ]
    same = F.lit(True)
    for name in ("n", "print_0", "print_1"):
        same = same & F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    change = F.when(F.col("n_before") == 0, "added").when(F.col("n_after") == 0, "removed").otherwise("changed")
    return rows.groupBy("tender_id").agg(*sums).where(~same).select(
        "tender_id", change.alias("change"), "n_before", "n_after",
        F.col("amount_before").cast("double").alias("amount_before"), F.col("amount_after").cast("double").alias("amount_after"),
    )

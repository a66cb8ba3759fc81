import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tenderlake.plans import bidding
from tenderlake.plans.changes import snapshot_changes

SCHEMA = "tender_id string, name string, final_price decimal(18,2)"


def _rows(seed: int) -> list[tuple]:
    """Made-up snapshot rows with few different values, NULLs and repeats."""
    pick = random.Random(seed)
    return [(f"t{pick.randint(0, 60)}", pick.choice(["a", "b", "", None]), pick.choice([1, 2, None])) for _ in range(90)]


def test_changes_match_a_multiset_comparison(spark):
    before, after = _rows(1), [*_rows(1)[:60], *_rows(2)[:30]]
    sides = [defaultdict(Counter), defaultdict(Counter)]
    for side, rows in zip(sides, (before, after)):
        for row in rows:
            side[row[0]][row[1:]] += 1
    expected = {t for t in {*sides[0], *sides[1]} if sides[0][t] != sides[1][t]}
    old, new = (spark.createDataFrame(rows, "tender_id string, name string, final_price int").withColumn("final_price", F.col("final_price").cast("decimal(18,2)")) for rows in (before, after))
    found = {r.tender_id: r for r in snapshot_changes(old, new).collect()}
    assert set(found) == expected
    for tender, row in found.items():
        n = [sum(side[tender].values()) for side in sides]
        assert (row.n_before, row.n_after) == tuple(n)
        assert row.change == ("added" if not n[0] else "removed" if not n[1] else "changed")
    turned = {r.tender_id: r.change for r in snapshot_changes(new, old).collect()}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert turned == {t: swap[r.change] for t, r in found.items()}
    assert snapshot_changes(old, old.repartition(3)).count() == 0


@pytest.mark.parametrize("paired", [2, 500])
def test_rivals_in_large_lots_are_paired_by_several_tasks(spark, monkeypatch, paired):
    monkeypatch.setattr(bidding, "PAIRED", paired)
    # Made-up lots: nine bidders meet three times, and two partners share one bid.
    rows = [(f"t{t}", "1", str(b), f"b{b}", "yes" if b == t else "no") for t in range(3) for b in range(9)]
    rows += [(f"t{t}", "1", "0", "partner", "no") for t in range(3)]
    raw = spark.createDataFrame(rows, "tender_id string, lot_row_nr string, bid_row_nr string, bidder_id string, bid_isWinning string")
    found = {(r.bidder_a, r.bidder_b): tuple(r)[2:] for r in bidding.rival_bidder_pairs(raw).collect()}
    assert len(found) == 9 * 8 // 2 + 8 and ("b0", "partner") not in found
    assert found["b0", "b1"] == (3, 3, 1, 1, 1)

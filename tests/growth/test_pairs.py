"""Scalability tests for counting item pairs."""

from __future__ import annotations

from reelmart.operators.cooccurrence import FrequentItemsets
from tests.support import before_each_write, collect_rows


def test_moderately_large_basket_does_not_materialize_candidate_pairs(spark):
    """Each row and column of a 30 by 30 grid is a basket. An extra basket spans three rows."""
    grid = spark.range(900)
    basket_expr = (
        "explode(array(id DIV 30, 100 + id % 30, if(id < 90, -1, NULL))) AS basket"
    )
    written = []
    with before_each_write(written.append):
        pairs = FrequentItemsets(
            grid.selectExpr(basket_expr, "id"), ["basket"], "id", 2, tile_side=16
        ).pairs()
    assert collect_rows(pairs.groupBy("support").count()) == [(2, 3 * 435 + 30 * 3)]
    assert not [df for df in written if "item_2" in df.columns]

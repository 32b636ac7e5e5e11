"""Tests that tiles assigned from their upper boundary rows match Spark's built-in `NTILE`."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc_nulls_first, ntile

from reelscope.operators.ordered import OrderedGroups


def create_scored_df(spark, row_count: int):
    """Create scored rows: half tie at zero so that ties span tile boundaries, and a third of the rest score null."""
    score_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN (id * 7919 % 2001 - 1000) / 1000 END"
    return spark.range(row_count).selectExpr(
        "'é' || id AS name", f"CAST({score_expr} AS decimal(6,4)) AS score"
    )


@pytest.mark.parametrize(
    ("count", "tiles"),
    [(0, 4), (1, 4), (3, 4), (6, 4), (9, 1), (20_003, 4), (20_003, 10)],
)
def test_tiles_match_ntile(spark, count, tiles):
    tiled_df = OrderedGroups(
        create_scored_df(spark, count), [], -col("score"), "name"
    ).with_tile(tiles, "tile")
    ntile_col = ntile(tiles).over(Window.orderBy(desc_nulls_first("score"), "name"))
    rows = tiled_df.select("tile", ntile_col).collect()
    assert len(rows) == count
    assert all(actual == expected for actual, expected in rows)


def test_assigns_tiles_without_shuffle(spark, executed_plans):
    tiled_df = OrderedGroups(
        create_scored_df(spark, 20_000), [], col("score"), "name"
    ).with_tile(4, "tile")
    executed_plans()
    tiled_df.write.format("noop").mode("overwrite").save()
    (plan,) = executed_plans()
    assert "Exchange" not in plan

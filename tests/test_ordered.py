"""Tests that the sample used to rank large groups has a bounded size."""

from pyspark.sql.functions import col, floor, lit

from reelscope.operators import ordered


def test_sample_stays_bounded_and_ranks_stay_exact_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 10)
    monkeypatch.setattr(ordered, "MAX_SLICES", 20)
    for row_count in (5_000, 50_000):
        df = spark.range(row_count).withColumn("channel", lit("hot"))
        groups = ordered.OrderedGroups(df, ["channel"], floor(col("id") / 7), "id")
        assert 15 <= len(groups._cuts) <= 25
        is_exact = f"standing.position = id + 1 AND standing.rank = id - id % 7 + 1 AND standing.size = {row_count}"
        assert groups.with_standing("standing").filter(is_exact).count() == row_count

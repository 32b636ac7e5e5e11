"""Top-N rows, best candidates and medians per group, all reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, isnotnull, struct, when


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), each map task emits only its
    local top `n` rows per group, so a large group is never shuffled to one task in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[Column | str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by `recency_cols` descending with nulls last."""
    return top_n_per_group(
        df, key_cols, [desc(name) for name in recency_cols], 1, "_age"
    ).drop("_age")


def select_best_candidate(
    df: DataFrame, group_cols: Sequence[str], candidate_col: str, score_col: str
) -> DataFrame:
    """Return each group's highest score, the number of `tied` rows, and their candidate (null if they differ)."""
    candidate = struct(candidate_col)
    per_score = (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(
            count("*").alias("tied"),
            when(F.min(candidate) == F.max(candidate), F.min(candidate_col)).alias(
                candidate_col
            ),
        )
    )
    best = per_score.groupBy(*group_cols).agg(
        F.max(struct(score_col, "tied", candidate_col)).alias("best")
    )
    return best.select(*group_cols, "best.*")


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    scale: int,
    output_col: str,
) -> DataFrame:
    """Return the exact median of a decimal column for each group with a non-null value.

    For even counts, the two middle values are averaged. The built-in `percentile` holds all of a group's
    distinct values in one task's memory. This instead counts rows per value, finds the integer buckets that
    contain the middle values, and searches only those buckets, so both windows are bounded by the column's
    type rather than the group size. Group columns must not be null.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("rows"))
        .withColumn("whole", floor(value_col))
    )
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        value_counts.groupBy(*group_cols, "whole")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "size": F.sum("rows").over(group_window),
                "upto": F.sum("rows").over(group_window.orderBy("whole")),
            }
        )
    )
    contains_median = "2 * upto >= size AND 2 * (upto - rows) <= size"
    median_buckets = buckets.filter(contains_median).selectExpr(
        *group_cols, "whole", "size", "upto - rows AS below"
    )
    cumulative_count = col("below") + F.sum("rows").over(
        Window.partitionBy(*group_cols, "whole").orderBy(value_col)
    )
    return (
        value_counts.join(median_buckets, [*group_cols, "whole"])
        .withColumn("upto", cumulative_count)
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(
            F.round((F.min(value_col) + F.max(value_col)) / 2, scale).alias(output_col)
        )
    )

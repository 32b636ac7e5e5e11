"""Skew-resistant ranks, running totals and lags over groups of any size.

A window function processes each group in a single task. To avoid that, range boundaries sampled from the sort
keys split large groups into slices of consecutive rows. The window runs per slice, and a table with one row per
slice supplies the offsets from preceding slices. Sampling affects only load balancing, never the result.
"""

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    max_by,
    rank,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

# Within these bounds, slices are sized so that each shuffle partition gets a few.
MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 4_000_000
# Takes precedence over the row bounds, to limit the sample size and the number of boundaries in the query plan.
MAX_SLICES = 40_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# Each boundary adds at most four narrow rows to the per-slice offset table.
_MAX_BROADCAST_BOUNDARIES = 50_000


def _sample_range_boundaries(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_exprs: Iterable[Column],
    tiebreak_col: str,
) -> list[list[str]]:
    """Return evenly spaced sort keys as JSON for each of `sort_exprs`, sharing one count and one sample."""
    sort_cols = {f"_value{index}": value for index, value in enumerate(sort_exprs)}
    keys = rows.withColumns(sort_cols).select(*group_cols, *sort_cols, tiebreak_col)
    row_count = max(keys.count(), 1)
    target_rows = row_count // (
        _SLICES_PER_PARTITION
        * int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    slice_rows = max(
        min(max(target_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS, row_count),
        row_count // MAX_SLICES,
    )
    stride = min(_SAMPLES_PER_SLICE, slice_rows)

    def collect_boundaries(value: str) -> Column:
        sorted_keys = sort_array(
            collect_list(struct(*group_cols, col(value).alias("_value"), tiebreak_col))
        )
        boundaries = F.filter(
            sorted_keys, lambda _, index: index % stride == stride // 2
        )
        return transform(boundaries, lambda boundary: to_json(boundary))

    return list(
        keys.sample(stride / slice_rows, seed=0)
        .agg(*map(collect_boundaries, sort_cols))
        .first()
    )


def with_rankings(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_exprs: Mapping[str, Column],
    tiebreak_col: str,
) -> DataFrame:
    """Add a ranking struct (see `OrderedGroups.with_standing`) for each named sort expression."""
    ranked = rows
    all_boundaries = _sample_range_boundaries(
        rows, group_cols, sort_exprs.values(), tiebreak_col
    )
    for (name, value), boundaries in zip(
        sort_exprs.items(), all_boundaries, strict=True
    ):
        ranked = OrderedGroups(
            rows, group_cols, value, tiebreak_col, boundaries
        ).with_standing(name, onto=ranked)
    return ranked


class OrderedGroups:
    """Rows ordered within groups by a numeric value (ascending, nulls first), then by a unique tiebreak column.

    For descending order with nulls first, negate the value. The input is scanned several times, with most
    columns pruned, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        value: Column,
        tiebreak_col: str,
        boundaries: list[str] | None = None,
    ):
        self._rows = rows
        self._group = list(group_cols)
        self._value = value
        self._tiebreak = tiebreak_col
        self._slice = Window.partitionBy(*group_cols, "_slice")
        self._keys = rows.select(*group_cols, value.alias("_value"), tiebreak_col)
        self._cuts = (
            _sample_range_boundaries(rows, group_cols, [value], tiebreak_col)[0]
            if boundaries is None
            else boundaries
        )

    def with_standing(self, name: str, onto: DataFrame | None = None) -> DataFrame:
        """Add a ranking struct: the row's `position`, the group's `size`, and the `rank` and `last_rank` of its ties.

        Pass `onto` to add it to the same rows with extra columns, such as a ranking by another sort order.
        """
        rows = self._rows if onto is None else onto
        value_window = self._slice.orderBy("_value")
        row_window = self._slice.orderBy("_value", self._tiebreak)
        full_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offset = zeroifnull("_rows.before")
        ranking = struct(
            (offset + F.row_number().over(row_window)).alias("position"),
            coalesce("_rows.total", count("*").over(full_window)).alias("size"),
            (
                offset - zeroifnull("_rows.tied_before") + rank().over(value_window)
            ).alias("rank"),
            (
                offset + zeroifnull("_rows.tied_after") + count("*").over(value_window)
            ).alias("last_rank"),
        )
        return self._attach(rows, self._carried_sums({"_rows": lit(1)})).select(
            *rows.columns, ranking.alias(name)
        )

    def with_running_totals(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Add a per-group running total of each named non-null amount, including all rows tied with the current one."""
        totals = [
            (
                zeroifnull(f"_{name}.before")
                + zeroifnull(f"_{name}.tied_after")
                + F.sum(amount).over(self._slice.orderBy("_value"))
            ).alias(name)
            for name, amount in amounts.items()
        ]
        offsets = self._carried_sums(
            {f"_{name}": amount for name, amount in amounts.items()}
        )
        return self._attach(self._rows, offsets).select(*self._rows.columns, *totals)

    def with_previous(self, columns: Sequence[str], name: str) -> DataFrame:
        """Add a struct of the previous row's `columns`, which is null for the first row of a group."""
        fields = struct(*columns)
        last_rows = self._per_slice(
            max_by(fields, struct("_value", self._tiebreak)).alias("_last")
        )
        previous_slice_last = lag("_last").over(
            Window.partitionBy(*self._group).orderBy("_slice")
        )
        previous = coalesce(
            lag(fields).over(self._slice.orderBy("_value", self._tiebreak)), "_earlier"
        )
        slice_lags = last_rows.select("_slice", previous_slice_last.alias("_earlier"))
        return self._attach(self._rows, slice_lags).select(
            *self._rows.columns, previous.alias(name)
        )

    def with_tile(self, num_tiles: int, name: str) -> DataFrame:
        """Add each row's global `NTILE` number, ordering by group first.

        Avoids shuffling the table by comparing each row with the last row of every tile.
        """

        def to_key_literal(row: Row) -> Column:
            return struct(
                *(
                    lit(row[column]).cast(dtype).alias(column)
                    for column, dtype in self._keys.dtypes
                )
            )

        sort_key = struct(*self._group, self._value.alias("_value"), self._tiebreak)
        increments = (
            (to_key_literal(tile_end) < sort_key).cast("int")
            for tile_end in self._tile_ends(num_tiles)
        )
        return self._rows.withColumn(name, sum(increments, lit(1)))

    def _tile_ends(self, num_tiles: int) -> list[Row]:
        """Return the sort keys after which a new tile starts, sorting only the ranges that contain them."""
        bucketed = self._placed(self._rows).select(
            *self._keys.columns, explode(array("_passed")).alias("_span")
        )
        span_counts = sorted(bucketed.groupBy("_span").count().collect())
        offsets = list(accumulate((span["count"] for span in span_counts), initial=0))
        tile_size, remainder = divmod(offsets[-1], num_tiles)
        tile_ends = []
        for tile in range(1, min(num_tiles, offsets[-1])):
            position = tile * tile_size + min(tile, remainder)
            index = bisect_left(offsets, position) - 1
            tile_ends.append((span_counts[index]["_span"], position - offsets[index]))
        if not tile_ends:
            return []
        candidates = bucketed.filter(col("_span").isin([span for span, _ in tile_ends]))
        span_window = Window.partitionBy("_span").orderBy(*self._keys.columns)
        is_tile_end = " OR ".join(
            f"_span = {span} AND _place = {row_number}"
            for span, row_number in tile_ends
        )
        return (
            candidates.withColumn("_place", F.row_number().over(span_window))
            .filter(is_tile_end)
            .collect()
        )

    def _pick(self, boundaries: Sequence[str], index_expr: str) -> Column:
        """Look up a boundary by SQL index. Boundaries are plan literals, so every task and retry sees the same ones."""
        keys = from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(self._keys.schema))
        return get(keys, expr(f"int({index_expr})"))

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add the sort value (`_value`) and the number of boundaries below the row's sort key (`_passed`)."""
        # Binary search with one projection per step, which, unlike a lambda, supports whole-stage codegen.
        sort_key = struct(*self._keys.columns)
        rows = rows.withColumns({"_value": self._value, "_passed": lit(0)})
        for step in (
            2**power for power in reversed(range(len(self._cuts).bit_length()))
        ):
            midpoint = self._pick(
                self._cuts[step - 1 :: 2 * step], f"_passed div {2 * step}"
            )
            rows = rows.withColumn(
                "_passed", col("_passed") + when(midpoint < sort_key, step).otherwise(0)
            )
        return rows

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, an ID that increases with the sort key, or null if the row's group contains no boundary.

        Adjacent boundaries enclose up to four slices: rows tied with the lower boundary, the rest of its group,
        the start of the upper boundary's group, and rows tied with the upper boundary. Each slice therefore has
        a single group, and ties that span several slices never share them with other values.
        """

        def matches_boundary(boundary: Column, columns: Sequence[str]) -> Column:
            return reduce(
                and_,
                (boundary[name].eqNullSafe(col(name)) for name in columns),
                boundary.isNotNull(),
            )

        rows = self._placed(rows).withColumns(
            {
                "_lower": self._pick(self._cuts, "_passed - 1"),
                "_upper": self._pick(self._cuts, "_passed"),
            }
        )
        lower = col("_lower")
        upper = col("_upper")
        tie_cols = [*self._group, "_value"]
        slice_index = (
            when(matches_boundary(lower, tie_cols), 0)
            .when(matches_boundary(upper, tie_cols), 3)
            .when(matches_boundary(lower, self._group), 1)
            .when(matches_boundary(upper, self._group), 2)
        )
        # The generator is an optimizer barrier that stops the projections from collapsing into one huge expression.
        return rows.withColumn(
            "_slice", explode(array(col("_passed") * 4 + slice_index))
        )

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        """Aggregate each slice of a split group, taking the group columns from the adjacent boundary."""
        nearest_boundary = self._pick(self._cuts, "(_slice + 2) div 4 - 1")
        group_cols = (nearest_boundary[name].alias(name) for name in self._group)
        return (
            self._sliced(self._rows)
            .filter("_slice IS NOT NULL")
            .groupBy("_slice")
            .agg(*aggregates, *group_cols)
        )

    def _attach(self, rows: DataFrame, per_slice: DataFrame) -> DataFrame:
        lookup = (
            broadcast(per_slice)
            if len(self._cuts) <= _MAX_BROADCAST_BOUNDARIES
            else per_slice
        )
        return self._sliced(rows).join(lookup, "_slice", "left")

    def _carried_sums(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Return one row per slice, with a struct of each amount's group total and offsets from the other slices."""
        slice_sums = self._per_slice(
            F.min("_value").alias("_lowest"),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
        group_window = Window.partitionBy(*self._group)
        tie_window = Window.partitionBy(*self._group, "_lowest")

        def build_offsets(name: str) -> Column:
            slice_sum, total = col(name), F.sum(name)
            running_tie_sum = total.over(tie_window.orderBy("_slice"))
            return struct(
                total.over(group_window).alias("total"),
                (total.over(group_window.orderBy("_slice")) - slice_sum).alias(
                    "before"
                ),
                (running_tie_sum - slice_sum).alias("tied_before"),
                (total.over(tie_window) - running_tie_sum).alias("tied_after"),
            ).alias(name)

        return slice_sums.select("_slice", *map(build_offsets, amounts))

"""Mix sources to target weights by upsampling and downsampling documents, using only built-in Spark functions.

    sized_docs = with_sizes(docs)
    rates = compute_sampling_rates(with_round_robin_weights(compute_source_sizes(sized_docs), (5, 2, 1)))
    mixed = resample_documents(docs, rates)

A null source is treated as a separate source, null text has size 0, and empty input produces empty output.
Sources stay in DataFrames throughout, so there is no limit on their number.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelscope.llm.documents import make_temp_column_name
from reelscope.operators.joins import broadcast_if_small
from reelscope.operators.ordered import OrderedGroups
from reelscope.sources.scratch import materialize

MAX_REPEATS = 3
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_BITS = 53


def with_sizes(docs: DataFrame) -> DataFrame:
    """Set `size` to the word count of the full text. Any other token count can be used instead."""
    return docs.withColumn(
        "size", regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("long")
    )


def compute_source_sizes(sized_docs: DataFrame) -> DataFrame:
    """Return the total `source_size` for each `source`, using partial aggregation before the shuffle."""
    return materialize(
        sized_docs.groupBy("source").agg(zeroifnull(F.sum("size")).alias("source_size"))
    )


def with_named_weights(
    sources: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a `weight` column by looking up each source name in `weights`."""
    weight_cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return sources.withColumn("weight", coalesce(*weight_cases, lit(float(default))))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column by assigning `weights` round-robin to sources in code point order, nulls last."""
    ranked = OrderedGroups(
        sources, [], col("source").isNull().cast("int"), "source"
    ).with_standing("standing")
    weight_index = ((col("standing.position") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit(list(map(float, weights))), weight_index)
    ).drop("standing")


def compute_sampling_rates(
    sources: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add the `target` size and sampling `rate` (copies per document) to (`source`, `source_size`, `weight`) rows.

    A budget of `share` times the total size is allocated in proportion to weight. Each target is capped at
    `max_repeats` times its source's size, and the excess is redistributed among the other sources until none exceeds
    its cap. A source with size 0 or without a positive weight gets a target and rate of 0.
    """
    sources = materialize(
        sources.select(
            "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
        )
    )
    size = col("source_size")
    weight = col("weight")
    max_size = size * max_repeats
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= max_size
        remaining_budget = F.sum(size) * share - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = least(weight * size_per_weight, max_size.cast("double"))
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, size))}
    )


def with_copy_counts(
    docs: DataFrame, rates: DataFrame, seed: int = 0, output_col: str = "quota"
) -> DataFrame:
    """Add a struct `output_col` with the source's `source_size` and `target`, and the document's number of `copies`.

    The copy count is the integer part of the rate, plus one with probability equal to its fractional part. Sampling
    uses a hash of the seed, `doc_id` and `source`, so it is deterministic across reruns, task retries and rows with
    the same values. Sources missing from `rates` get zero copies. `rates` is broadcast if its measured size is small
    enough, which avoids shuffling the documents; otherwise adaptive query execution handles skewed sources.
    """
    join_key = make_temp_column_name()
    rate_lookup = rates.select(
        array("source").alias(join_key),
        struct("source_size", "target", "rate").alias(output_col),
    )
    joined = (
        docs.drop(output_col)
        .withColumn(join_key, array("source"))
        .join(broadcast_if_small(rate_lookup), join_key, "left")
    )
    rate = zeroifnull(col(output_col)["rate"])
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "source"), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    copies = floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")
    quota = struct(
        *(col(output_col)[field].alias(field) for field in ("source_size", "target")),
        copies.alias("copies")
    )
    return joined.withColumn(output_col, quota).drop(join_key)


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate or drop each row of `docs` according to `with_copy_counts`, preserving all columns."""
    quota_col = make_temp_column_name()
    copy_col = make_temp_column_name()
    copies = array_repeat(lit(True), col(quota_col)["copies"].cast("int"))
    return (
        with_copy_counts(docs, rates, seed, quota_col)
        .withColumn(copy_col, explode(copies))
        .drop(quota_col, copy_col)
    )

"""Tests comparing column expressions with Python's arithmetic and string handling."""

import random
import statistics
import string
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import array, col, lit, ntile

from reelscope.functions import dates, fields, metrics, numeric, text
from reelscope.schemas import VIDEOS
from tests.build import (
    bag,
    columns,
    create_dataframe,
    parse_utc_timestamp,
    collect_tuples,
    video,
)

hypothesis_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, values) -> dict:
    """Apply a single-argument column function and return a mapping from each input value to its result."""
    return dict(
        collect_tuples(
            columns(spark, value=list(values)).withColumn(
                "result", column_fn(col("value"))
            )
        )
    )


def test_parse_duration(spark):
    valid = {
        "PT12M34S": 754,
        "P1DT2H": 93600,
        "P1W": 604800,
        "PT1.9S": 1,
        "PT0.5M": 30,
        "PT90M": 5400,
    }
    valid |= {
        "P1DT": 86400,
        "PT2147483647S": 2**31 - 1,
        "PT1." + "9" * 30 + "S": 1,
        "PT" + "0" * 40 + "7S": 7,
    }
    sixtieth = "0.01" + "6" * 60
    valid |= {
        "PT0.0166666666666666666667M": 1,
        f"PT{sixtieth}M": 0,
        f"PT{sixtieth}M0.{'0' * 60}4S": 1,
    }
    valid |= {"P1.5DT0.5H0.51M0.4S": 131_431}
    zero_or_invalid = [
        "P0D",
        "",
        "junk",
        None,
        "P1M",
        "P1Y",
        "-PT5S",
        "pt5s",
        "PT5S\n",
        "PT5.S",
        "P1W1D",
        "PT2147483648S",
    ]
    expected = valid | dict.fromkeys([*zero_or_invalid, "P" + "9" * 40 + "D"], 0)
    assert evaluate(spark, fields.parse_duration, expected) == expected


def test_duration_bucket_lower_bounds_are_inclusive(spark):
    expected = {
        0: "Short",
        179: "Short",
        180: "Medium",
        599: "Medium",
        600: "Long",
        1199: "Long",
        1200: "Extended",
    }
    assert evaluate(spark, metrics.duration_bucket, expected) == expected


def test_parse_counter_requires_ascii_digits_within_range(spark):
    expected = {None: 0, "007": 7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["", "2147483648", "1.0", "-1", "+1", " 1", "1\n", "1.2M", "٣"]
    )
    assert (
        evaluate(spark, lambda value: fields.parse_counter(value, "int"), expected)
        == expected
    )


def test_parse_instant_requires_valid_timestamp_with_z_suffix(spark):
    expected = {
        "2024-02-29T09:30:00Z": parse_utc_timestamp("2024-02-29 09:30"),
        "2024-05-01T09:30:00.123456789Z": parse_utc_timestamp(
            "2024-05-01 09:30:00.123456"
        ),
    }
    out_of_range = [
        "2023-02-29T00:00:00Z",
        "2024-05-01T24:00:00Z",
        "2024-05-01T00:00:60Z",
        "0000-01-01T00:00:00Z",
    ]
    expected |= dict.fromkeys(
        [
            *out_of_range,
            "2024-05-01",
            "2024-05-01T09:30:00",
            "2024-05-01T09:30:00+00:00",
            None,
        ]
    )
    assert evaluate(spark, fields.parse_instant, expected) == expected


def test_days_since_upload_counts_whole_days_with_minimum_of_one(spark):
    ages = {
        "2024-03-01 16:00": 29,
        "2024-03-29 12:00": 2,
        "2024-03-29 12:00:01": 1,
        "2024-04-09": 1,
    }
    expected = {parse_utc_timestamp(ts): days for ts, days in ages.items()}
    as_of = lit(parse_utc_timestamp("2024-03-31 12:00"))
    assert (
        evaluate(spark, lambda value: metrics.days_since_upload(value, as_of), expected)
        == expected
    )


def test_sentiment_label_thresholds_are_inclusive(spark):
    labels = {
        "0.0500": "Positive",
        "0.0499": "Neutral",
        "-0.0499": "Neutral",
        "-0.0500": "Negative",
    }
    actual = evaluate(spark, metrics.sentiment_label, [*map(Decimal, labels), None])
    assert list(actual.values()) == [*labels.values(), None]


@pytest.mark.parametrize("places", [2, 4])
def test_round_binary_matches_python(spark, places):
    ratios = [
        sign * numerator / denominator
        for numerator in range(3000)
        for denominator in (7, 8, 40, 200, 160, 20_000)
        for sign in (1, -1)
    ]
    actual = evaluate(
        spark, lambda value: numeric.round_binary(value, places, 10), ratios
    )
    assert actual == {ratio: round(ratio, places) for ratio in ratios}


@hypothesis_settings
@given(st.lists(st.tuples(*[st.integers(0, 2**31 - 1)] * 3), min_size=50))
def test_kpis_match_python_or_are_null_on_overflow(spark, counters):
    def expected_rate(numerator, denominator):
        value = round(numerator / denominator * 100, 4) if denominator else 0
        return value if value < 1e6 else None

    df = columns(
        spark,
        **dict(
            zip(
                ("likes", "comments", "views"), zip(*counters, strict=True), strict=True
            )
        ),
    )
    result_df = df.select(
        metrics.engagement_rate(df.likes, df.comments, df.views).alias(
            "engagement_rate"
        ),
        metrics.interaction_depth(df.comments, df.likes).alias("idr"),
        metrics.virality_index(df.likes, df.comments, df.views).alias("vii"),
    )
    assert collect_tuples(result_df) == [
        (
            expected_rate(likes + comments, views),
            expected_rate(comments, likes),
            expected_rate(likes + 3 * comments, views),
        )
        for likes, comments, views in counters
    ]


def test_exact_mean_avoids_double_rounding(spark):
    below_midpoint_df = spark.range(40_001).selectExpr(
        "CAST(IF(id < 20000, 0.0001, 0) AS decimal(10,4)) AS rate"
    )
    assert collect_tuples(below_midpoint_df.agg(numeric.exact_mean("rate", 4))) == [
        (0,)
    ]


def test_integer_mean_does_not_overflow(spark):
    large_counts_df = columns(spark, views=[2**63 - 1, 2**63 - 2])
    assert large_counts_df.agg(numeric.integer_mean("views")).first()[0] == 2**63 - 1


def test_exact_stddev_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randrange(-(10**9), 10**10)) / 100 for _ in range(size)]
        for size in range(2, 40)
    ]
    midpoint_groups = [
        [Decimal(base)] * 3 + [base + Decimal(step) / 100]
        for base in (0, -7, 9 * 10**7)
        for step in range(30)
    ]
    groups += midpoint_groups
    indexed_groups = enumerate([*groups, [1], [None]])
    rows = [
        video("v", f"{i:03d}", vvi=value)
        for i, group in indexed_groups
        for value in group
    ]
    result_df = (
        create_dataframe(spark, VIDEOS, rows)
        .groupBy("channel_id")
        .agg(numeric.exact_stddev("vvi", 2))
    )
    expected = [
        float(statistics.stdev(group).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group in groups
    ]
    assert [stddev for _, stddev in bag(result_df)] == [*expected, None, None]


@pytest.mark.parametrize("tiles", [1, 4, 7])
def test_ntile_from_position_matches_spark_ntile(spark, tiles):
    df = spark.range(1, 60).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS position"
    )
    spark_ntile = ntile(tiles).over(Window.partitionBy("size").orderBy("position"))
    comparison_df = df.select(
        (numeric.ntile_from_position(df.position, df.size, tiles) == spark_ntile).alias(
            "same"
        )
    )
    assert collect_tuples(comparison_df.distinct()) == [(True,)]


@hypothesis_settings
@given(
    st.lists(
        st.text(alphabet="aB9İΣß😀“" + text.WHITE_SPACE + string.punctuation),
        min_size=50,
    )
)
def test_tokenization_and_tag_cleaning_match_python(spark, texts):
    def tokenize(value):
        tokens = (token.strip(string.punctuation) for token in value.split())
        return [token for token in tokens if len(token) >= 2]

    assert evaluate(spark, text.words, texts) == {
        value: tokenize(value) for value in texts
    }
    cleaned = evaluate(
        spark, lambda value: text.clean_tags(array(value, lit(None), value)), texts
    )
    assert cleaned == {value: [value.lower().strip()] for value in texts}


def test_date_parts_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        parse_utc_timestamp(ts)
        for ts in ("2024-03-01", "2024-02-29 23:59:59.999999", "1969-12-31 23:59:59.5")
    ]
    date_parts_df = columns(spark, at=timestamps).select(
        dates.utc_date("at").alias("date"),
        dates.month_start("at").alias("month"),
        dates.hour_of_day("at").alias("hour"),
        dates.day_name(dates.day_number("at")).alias("day"),
    )
    assert collect_tuples(date_parts_df) == [
        (ts.date(), ts.date().replace(day=1), ts.hour, f"{ts:%A}") for ts in timestamps
    ]

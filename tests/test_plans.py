"""Tests for physical plan properties that matter at scale but do not show up in results on small data."""

import re

import pytest

from reelscope.analytics.slicers import FilterBounds, Slicers
from reelscope.operators import extraction
from reelscope.operators.ordered import OrderedGroups
from reelscope.queries.catalog import named_queries
from reelscope.schemas import COMMENT_PAGES, COMMENTS, DASHBOARD_FILTERS, STORED_TABLES
from reelscope.sources.folder import DataFolder
from reelscope.sources.tables import REPARTITION_CONFIG_KEY
from reelscope.streaming.launch import STREAMS, run_stream
from tests import crawls
from tests.build import comment, create_dataframe, append_file, write_data_folder


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_executed_plan(named_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "sliced_row_counts",
        "top_channel",
        "strategy_recommendation",
        "tag_pairs",
        "rescore_edited_comments",
    ],
)
def test_query_uses_only_equi_joins_and_no_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan(name))


@pytest.mark.parametrize(
    "name", ["score_comments", "video_durations", "scoring_backlog"]
)
def test_query_shuffles_once(plan, name):
    assert plan(name).count("Exchange hashpartitioning") == 1


def test_scoring_pushes_down_pending_filter_and_prunes_columns(plan):
    scan = next(
        line for line in plan("score_comments").splitlines() if "video_comments" in line
    )
    assert "IsNull(sentiment_compound)" in scan
    assert (
        "ReadSchema: struct<comment_id:string,comment_text:string,sentiment_compound:decimal(6,4)>"
        in scan
    )


def test_pages_are_parsed_once_with_partial_group_limit_before_each_shuffle(
    spark, sample_dir
):
    comments = extraction.get_valid_rows(
        extraction.read_comments(DataFolder(spark, sample_dir).read(COMMENT_PAGES))
    )
    nodes = get_executed_plan(comments).splitlines()
    assert sum("from_json" in node for node in nodes) == 1
    shuffle_inputs = [
        nodes[index + 1] for index, node in enumerate(nodes) if "Exchange" in node
    ]
    assert len(shuffle_inputs) == 2
    assert all(re.search("WindowGroupLimit.*Partial", node) for node in shuffle_inputs)


def test_pages_are_repartitioned_before_parsing_only_when_configured(plan, configure):
    assert "REPARTITION_BY_NUM" not in plan("video_durations")
    configure({REPARTITION_CONFIG_KEY: "5"})
    assert re.search(r"hashpartitioning\(page_id#\w+, 5\)", plan("video_durations"))


def test_global_rank_avoids_single_partition_even_on_small_data(spark, sample_dir):
    videos = DataFolder(spark, sample_dir).videos
    ranked = OrderedGroups(
        videos, [], videos["avg_sentiment"], "video_id"
    ).with_standing("standing")
    assert re.search(
        r"Exchange hashpartitioning\(_slice",
        get_executed_plan(ranked).split("BroadcastExchange")[0],
    )


def test_quartiles_avoid_window_and_single_partition(plan):
    assert not re.search("Window|SinglePartition", plan("sentiment_quartiles"))


def test_benchmark_rankings_share_count_and_sample_scans(
    spark, sample_dir, executed_plans
):
    named_queries()["channel_benchmark"](spark, sample_dir).collect()
    assert (
        sum(
            len(re.findall(r"FileScan.*videos\.parquet", plan))
            for plan in executed_plans()
        )
        == 5
    )


def test_combined_filter_bounds_are_pushed_down_to_scan(
    spark, sample_dir, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    data = DataFolder(spark, sample_dir)
    channel_names = [name for (name,) in data.channels.select("channel_name").collect()]
    filter_rows = [
        (1, channel_names[:40], ["Short"], "2023-03-01", "2023-03-31"),
        (2, channel_names[30:], ["Long", None], "2023-02-01", "2023-03-15"),
        (3, channel_names[:1], ["Short"], "2023-02-10", None),
    ]

    def apply_filters(filter_count: int):
        filters = [
            dict(zip(DASHBOARD_FILTERS.columns, row, strict=False))
            for row in filter_rows[:filter_count]
        ]
        filtered_df = Slicers(
            create_dataframe(spark, DASHBOARD_FILTERS, filters), data.channels
        ).select(data.videos)
        pushed_filters = re.search(
            r"videos\.parquet.*PushedFilters: (.*), ReadSchema",
            get_executed_plan(filtered_df),
        )[1]
        return pushed_filters, sorted(
            filtered_df.select("filter_id", "video_id").collect()
        )

    (bounded, rows), (open_ended, _) = apply_filters(2), apply_filters(3)
    for predicate in (
        "GreaterThanOrEqual(published_at",
        "In(channel_id",
        "In(duration_bucket, [Long,Short])",
    ):
        assert predicate in bounded and predicate in open_ended
    assert (
        "LessThan(published_at" in bounded and "LessThan(published_at" not in open_ended
    )
    monkeypatch.setattr(FilterBounds, "narrow", lambda _, videos: videos)
    assert apply_filters(2)[1] == rows != []


@pytest.mark.parametrize(
    "name", ["video_measures", "top_tags", "performance_cards", "upload_heatmap"]
)
def test_dashboard_queries_push_down_date_bounds(spark, tmp_path, executed_plans, name):
    date_filters = [
        {"filter_id": 1, "date_from": "2023-03-01", "date_to": "2023-03-31"}
    ]
    named_queries()[name](
        spark, write_data_folder(tmp_path, dashboard_filters=date_filters)
    ).collect()
    scans = re.findall(r"FileScan.*videos\.parquet.*", "\n".join(executed_plans()))
    assert scans and all(
        re.search(r"PushedFilters.*LessThan\(published_at", scan) for scan in scans
    )


def is_shuffled_before_join(location: str, plan: str) -> bool:
    """Return whether rows scanned from `location` are shuffled before a broadcast semi join filters them."""
    nodes = [
        (re.search("[A-Z*]", line).start(), line)
        for line in plan.splitlines()
        if re.search("[A-Z]", line)
    ]
    for index, (depth, node) in enumerate(nodes):
        if re.search(rf"FileScan.*{location}", node):
            for ancestor_depth, ancestor in reversed(nodes[:index]):
                if ancestor_depth < depth:
                    if "Exchange hashpartitioning" in ancestor:
                        return True
                    depth = (
                        0
                        if "BroadcastHashJoin" in ancestor and "LeftSemi" in ancestor
                        else ancestor_depth
                    )
    return False


@pytest.mark.parametrize(
    "stream", ["new_tags", "video_upsert", "daily_sentiment", "video_sentiment"]
)
def test_small_batch_prunes_buckets_and_avoids_table_shuffle(
    spark, tmp_path, executed_plans, monkeypatch, stream
):
    monkeypatch.setattr("reelscope.streaming.lookups.ROWS_PER_BUCKET", 1)
    rows_by_table = crawls.tables()
    stream_spec = STREAMS[stream]
    rows_by_table["video_comments"] = [
        comment("dated", "stored", published_at="2024-06-01")
    ]
    rows_by_table["score_updates"] = [{"comment_id": "dated"}]
    for input_specs in (
        stream_spec.static + stream_spec.streamed,
        stream_spec.streamed,
    ):
        for spec in input_specs:
            append_file(tmp_path, spec, rows_by_table[spec.name])
        run_stream(spark, stream, tmp_path, tmp_path / "output")
        plans = executed_plans()
    assert not any(
        f"{spec.name}.parquet" in plan for spec in stream_spec.static for plan in plans
    )
    assert any(
        re.search(r"PartitionFilters: \[.*bucket#\d+ (=|IN)", plan) for plan in plans
    )
    assert not any(
        is_shuffled_before_join(rf"/{stream_spec.upserted.spec.name}\]", plan)
        for plan in plans
    )

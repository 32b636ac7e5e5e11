"""Tests for the command-line interface."""

import json

import pytest

from reelscope import cli
from reelscope.queries.catalog import named_queries


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


def test_jobs_print_reports_and_publish_queryable_tables(run, crawls_dir, tmp_path):
    run(f"adopt --data-dir {crawls_dir} --tables-dir {tmp_path}")
    ingest_output = json.loads(
        run(f"ingest --pages-dir {crawls_dir} --tables-dir {tmp_path} --max-comments 1")
    )
    assert {"table_name": "video_comments", "row_count": 1} in ingest_output["reports"][
        "loaded_rows"
    ]
    assert (
        json.loads(run(f"locate --root {tmp_path}"))["folders"]
        == ingest_output["folders"]
    )
    assert "Name 1" in run(f"query --query channel_benchmark --data-dir {tmp_path}")


def test_query_prints_or_publishes_rows(run, spark, crawls_dir, tmp_path):
    command = f"query --query most_positive_videos --data-dir {crawls_dir}"
    assert "Alpha" in run(command)
    published_paths = json.loads(run(f"{command} --output-dir {tmp_path}"))["folders"][
        "most_positive_videos"
    ]
    assert spark.read.parquet(*published_paths).count() == 1


def test_lookup_applies_command_line_filters(run, crawls_dir, tmp_path):
    run(f"serve --tables-dir {crawls_dir} --output-dir {tmp_path}")
    filter_args = "--channel-names Alpha --date-to 2024-01-01 --sentiment-labels Positive Negative --video-ids stored"
    output = run(f"lookup --serving-dir {tmp_path} {filter_args}")
    assert "edited" in output and "waiting" not in output


def test_database_jobs_require_database_url(run, monkeypatch, tmp_path):
    monkeypatch.delenv(cli.DATABASE_URL_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.DATABASE_URL_VARIABLE):
        run(f"database-copy --tables-dir {tmp_path}")


def test_all_named_queries_have_docstrings():
    assert all(query.__doc__ for query in named_queries().values())

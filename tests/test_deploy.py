"""Tests for deployment and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest

from promptmeter.catalog import activity_log_name
from promptmeter.cli import main
from promptmeter.deploy import Settings, deploy, describe_views, register_views
from promptmeter.plans.registry import JOBS
from tests.support.compare import assert_matches_statement, rows, sorted_rows
from tests.support.logs import (
    archive_line,
    timestamp_at,
    make_model_call,
    chat,
    make_entry,
)
from tests.support.odd_logs import generate_edge_case_tables


@pytest.mark.parametrize(
    "wrong",
    [
        {"project_id": " "},
        {"project_id": Settings().project_id},
        {"token_view": "Activity"},
        {"token_view": "a b"},
    ],
)
def test_invalid_settings_are_rejected_before_writing(spark, odd_folder, output, wrong):
    with pytest.raises(ValueError):
        deploy(spark, replace(Settings("demo-corp", odd_folder, output), **wrong))
    assert not Path(output).exists()


def test_settings_load_from_environment_with_defaults():
    environment = {
        "PROMPTMETER_PROJECT_ID": "acme",
        "PROMPTMETER_TOKEN_VIEW": "spend",
        "OTHER": "x",
    }
    assert Settings.from_environment(environment) == Settings(
        "acme", token_view="spend"
    )


def test_redeployment_loads_only_new_entries(spark, deliver, output):
    folder = deliver(
        log_entries=[chat("q", trace="t1")], trace_spans=[make_model_call()]
    )
    settings = Settings("demo-corp", folder, output, activity_view="chats")

    def deploy_and_describe():
        deploy(spark, settings)
        return sorted_rows(
            describe_views(spark, settings), "view_name", "row_count", "principals"
        )

    assert (
        deploy_and_describe()
        == deploy_and_describe()
        == [("chats", 1, 1), ("notebook", 0, 0), ("token_usage", 1, 1)]
    )
    deliver(log_entries=[make_entry("GetNotebook")])
    assert deploy_and_describe() == [
        ("chats", 1, 1),
        ("notebook", 1, 1),
        ("token_usage", 1, 1),
    ]


def test_views_on_empty_tables_reflect_loads_from_another_session(
    spark, deliver, output, plan
):
    folder = deliver()
    register_views(spark, Settings("demo-corp", folder, output))
    assert [
        spark.table(name).count() for name in ("activity", "notebook", "token_usage")
    ] == [0, 0, 0]
    tables = {
        name: records
        for name, records in generate_edge_case_tables().items()
        if name in ("log_entries", "trace_spans")
    }
    JOBS["route_entries_to_tables"](spark.newSession(), deliver(**tables), output)
    for name in ("activity", "notebook", "token_usage"):
        assert_matches_statement(spark.table(name), f"{name}_view", folder)
    filters = [
        line
        for line in plan(spark.table("token_usage")).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert len(filters) == 1 and "= streamassist" in filters[0]


def test_archive_view_is_registered_when_archive_path_is_set(
    spark, deliver, output, tmp_path
):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "hour.json").write_text(
        archive_line(make_entry("Unlisted"))
    )
    deploy(
        spark,
        Settings(
            "demo-corp",
            deliver(),
            output,
            str(tmp_path / "archive"),
            archive_view="old_calls",
        ),
    )
    assert rows(spark.sql("SELECT methodName FROM old_calls")) == [("Unlisted",)]


def test_failed_stage_does_not_publish_views(spark, deliver, output):
    folder = deliver()
    # Synthetic test file, intentionally corrupt.
    (Path(folder) / "log_entries.parquet" / "broken.parquet").write_text("no Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        deploy(
            spark,
            Settings("demo-corp", folder, output, activity_view="never_published"),
        )
    assert not spark.catalog.tableExists("never_published")


def test_cli_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_cli_runs_job_for_given_project(spark, deliver, output):
    folder = deliver(
        log_entries=[
            chat("ours") | {"log_name": activity_log_name("acme")},
            chat("theirs"),
        ]
    )
    main(["run", "top_queries", folder, "--project-id", "acme", "--save", output])
    assert rows(spark.read.parquet(output)) == [("ours", 1)]


def test_cli_accepts_date_range_and_prices(spark, deliver, output, tmp_path):
    folder = deliver(
        trace_spans=[
            make_model_call(10**6, 0, timestamp_at(days=day)) for day in range(4)
        ]
    )
    (tmp_path / "prices.csv").write_text("m1,2025-01-01,2,0\n")
    date_args = ["--first-date", "2025-03-04", "--last-date", "2025-03-05"]
    main(
        [
            "run",
            "token_cost_statement",
            folder,
            *date_args,
            "--prices",
            str(tmp_path / "prices.csv"),
            "--save",
            output,
        ]
    )
    assert rows(spark.read.parquet(output), "calls", "cost") == [(2, 4.0)]


def test_cli_deploys_and_runs_sql(spark, deliver, output, capsys):
    common_args = [
        "--project-id",
        "demo-corp",
        "--input-path",
        deliver(log_entries=[chat("hello")]),
        "--routed-path",
        output,
    ]
    main(["deploy", *common_args])
    main(
        [
            "sql",
            *common_args,
            "--token-view",
            "not_needed",
            "SELECT upper(userQuery) FROM Activity",
        ]
    )
    assert "HELLO" in capsys.readouterr().out
    assert not spark.catalog.tableExists("not_needed")


@pytest.mark.parametrize(
    "arguments",
    [["deploy", "--project-id", ""], ["run", "top_users", "logs", "--output", "x"]],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)

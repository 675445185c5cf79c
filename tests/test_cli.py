"""Tests for the CLI and its configuration."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from footwatch import cli
from footwatch.config import Config
from footwatch.sources.readers import CatalogSource, FileSource, JdbcSource
from tests.compare import assert_rows_equal
from tests.rows import (
    PUBLISHERS,
    aug,
    campaign,
    final,
    make_marker,
    offline,
    make_visit,
)


@pytest.fixture
def footwatch(spark, lake, destination, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test SparkSession, lake and destination."""
    settings = {
        "source_folder": lake.path,
        "destination": destination.root,
        "database": destination.database,
        "run_date": "2024-08-10",
        "monitor": {"start_date": "2024-08-02"},
    }
    config_path = tmp_path / "config.json"
    config_path.write_text(json.dumps(settings))
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main([*command.split(), "--config", str(config_path)])


def test_source_type_is_inferred_from_config_keys(monkeypatch):
    monkeypatch.delenv("FOOTWATCH_RUN_DATE")
    config = Config.parse(
        {
            "source_folder": "/lake/",
            "sources": {
                "visits": {"table": "lake.visits", "discover": True},
                "final_visits": {"path": "/final", "format": "orc"},
                "status_log": [
                    {"url": "jdbc:a", "table": "log"},
                    {"url": "jdbc:b", "query": "q"},
                ],
            },
        }
    )
    assert config.sources["ad_delivery"] == [FileSource("/lake/ad_delivery.parquet")]
    assert config.sources["visits"] == [CatalogSource("lake.visits", discover=True)]
    assert config.sources["final_visits"] == [FileSource("/final", "orc")]
    assert config.sources["status_log"] == [
        JdbcSource("jdbc:a", "log"),
        JdbcSource("jdbc:b", query="q"),
    ]
    assert config.run_date == date.today()


def test_rejects_unknown_config_keys():
    with pytest.raises(ValueError, match="destinaton, vists"):
        Config.parse(
            {"destinaton": "/tables", "sources": {"vists": {"path": "/visits"}}}
        )


def test_list_command_describes_every_entry_point(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == sum(map(len, (cli.JOBS, cli.REPORTS, cli.VIEWS, cli.STREAMS)))
    assert (
        "report visit_trend: Daily visits under both feeds and how far they deviate."
        in lines
    )


def test_refresh_backfill_reload_repair_and_query_table(
    spark, lake, destination, footwatch, tmp_path
):
    def read_visits_by_day() -> dict:
        df = spark.table(destination.catalog_name("visits_comparison"))
        return {row.visit_date.day: row.offline_visits for row in df.collect()}

    lake.add(
        offline_visits=map(offline, [1, 2, 3]),
        final_visits=[final(3)],
        campaign_dim=[campaign()],
    )
    footwatch("run visits_comparison_refresh")
    assert read_visits_by_day() == {2: 1, 3: 1}
    lake.add(offline_visits=map(offline, [2, 3]))
    footwatch("backfill visits_comparison --last-day 2024-08-03")
    assert read_visits_by_day() == {1: 1, 2: 1, 3: 1}
    footwatch("reload visits_comparison --first-day 2024-08-03 --last-day 2024-08-03")
    assert read_visits_by_day() == {1: 1, 2: 1, 3: 2}
    footwatch("repair visits_comparison --last-day 2024-08-03")
    assert read_visits_by_day() == {1: 1, 2: 2, 3: 2}

    query_path = tmp_path / "query.sql"
    output_path = tmp_path / "result"
    query_path.write_text(
        "SELECT start_date, sum(offline_visits) AS visits FROM IDENTIFIER(:table) "
        "JOIN campaign_dim USING (campaign_id) WHERE visit_date >= :since GROUP BY 1"
    )
    parameters = "--parameter table=visits_comparison --parameter since=2024-08-02"
    footwatch(f"sql {query_path} {parameters} --output {output_path}")
    assert_rows_equal(spark.read.parquet(str(output_path)), [(date(2024, 7, 1), 4)])


def test_report_uses_run_date_and_does_not_overwrite_output(
    spark, lake, footwatch, tmp_path
):
    lake.add(status_log=[make_marker("online", 5)])
    command = (
        f"report component_delays --run-date 2024-08-07 --output {tmp_path}/delays"
    )
    footwatch(command)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/delays").dropna(), [("online", aug(5), 2, "ok")]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        footwatch(command)


def test_restate_prints_report_and_follow_processes_available_data(
    spark, lake, destination, footwatch, capsys
):
    lake.add(
        visits=[make_visit(1), make_visit(5)],
        publisher_dim=PUBLISHERS,
        status_log=[make_marker("job", 5, 0)],
    )
    footwatch("restate --loaded-since 2024-08-05")
    assert capsys.readouterr().out.count("inserted") == 1
    footwatch("follow day_completeness")
    assert spark.table(destination.catalog_name("day_completeness")).count() == 1

"""Tests that each report and job with a reference SQL statement matches its result exactly."""

from __future__ import annotations

import pytest

from footwatch.cli import JOBS, REPORTS
from footwatch.session import overridden_settings
from footwatch.statements import load_statement, list_statement_files
from tests.compare import assert_entry_point, assert_scalable_plan

ENTRY_POINTS = {**JOBS, **REPORTS}
STATEMENT_NAMES = sorted(list_statement_files())


@pytest.mark.parametrize("name", STATEMENT_NAMES)
def test_result_matches_reference_sql(spark, all_folders, name):
    assert_entry_point(spark, ENTRY_POINTS[name], all_folders, load_statement(name))


@pytest.mark.parametrize("name", sorted(set(ENTRY_POINTS) - set(STATEMENT_NAMES)))
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_folder, name):
    result = ENTRY_POINTS[name](spark, empty_folder)
    assert_scalable_plan(result)
    assert result.collect() == []


@pytest.mark.parametrize("name", ["place_visit_spikes", "visits_comparison_refresh"])
def test_result_matches_reference_sql_with_ansi_and_aqe_disabled(
    spark, awkward_folder, name
):
    settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden_settings(spark, settings):
        assert_entry_point(
            spark, ENTRY_POINTS[name], [awkward_folder], load_statement(name)
        )

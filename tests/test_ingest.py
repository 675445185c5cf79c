"""Tests for ingest validation and merging late-arriving rows. The invalid rows are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footwatch.plans import ingest, jobs
from footwatch.sources.schemas import SCHEMAS
from footwatch.sources.tables import DailyTable
from tests.awkward import EdgeCaseTables
from tests.compare import assert_rows_equal
from tests.rows import (
    PUBLISHERS,
    aug_datetime,
    aug,
    list_data_files,
    offline,
    online,
    make_visit,
)


def test_every_visit_row_is_stored_exactly_once_and_unchanged(lake, destination):
    lake.add(visits=EdgeCaseTables(seed=2).build()["visits"])
    for _ in range(2):
        lake.run(jobs.visits_ingest_validation, destination)
    accepted_df, quarantine_df = (
        destination.daily(layout).read().select(*SCHEMAS["visits"].columns)
        for layout in (ingest.ACCEPTED_VISITS, ingest.VISIT_QUARANTINE)
    )
    assert_rows_equal(accepted_df.union(quarantine_df), lake["visits"].collect())


def test_later_batch_does_not_overwrite_existing_partition_rows(lake, destination):
    for batch in ([make_visit(5, 9)], [make_visit(5, 10)], []):
        lake.add(visits=batch).run(jobs.visits_ingest_validation, destination)
    assert_rows_equal(
        ingest.count_visit_outcomes(destination), [(aug(5), "accepted", 2)]
    )
    partition_path = "accepted_visits/country=us/y=2024/m=08/d=05/"
    assert all(
        path.startswith(partition_path) for path in list_data_files(destination.root)
    )


def test_validation_can_rerun_after_source_append(lake, destination):
    lake.add(visits=[make_visit(5), make_visit(5, country="US")]).run(
        jobs.visits_ingest_validation, destination
    )
    outcomes_df = lake.add(visits=[make_visit(6)]).run(
        jobs.visits_ingest_validation, destination
    )
    expected = [
        (aug(5), "accepted", 1),
        (aug(5), "bad_country", 1),
        (aug(6), "accepted", 1),
    ]
    assert_rows_equal(outcomes_df, expected)


def test_backdated_identical_and_expired_files_do_not_duplicate_or_drop_rows(
    lake, destination
):
    def ingest_and_assert_counts(*expected_counts: int) -> dict[str, int]:
        outcomes_df = lake.run(jobs.visits_ingest_validation, destination).orderBy(
            "load_date"
        )
        assert tuple(row.row_count for row in outcomes_df.collect()) == expected_counts
        return list_data_files(destination.root)

    source_dir = Path(
        lake.add(visits=[make_visit(5), make_visit(5)]).path, "visits.parquet"
    )
    initial_files = ingest_and_assert_counts(2)
    lake.add(visits=[make_visit(1)])
    os.utime(source_dir / "part-002.parquet", (1e9, 1e9))
    ingest_and_assert_counts(1, 2)
    (source_dir / "part-001.parquet").rename(source_dir / "_expired")
    lake.add(visits=[make_visit(5), make_visit(5)])
    final_files = ingest_and_assert_counts(1, 4)
    assert (
        initial_files.items() <= final_files.items()
        and ingest_and_assert_counts(1, 4) == final_files
    )


def test_recovers_from_failure_between_accepted_and_quarantine_writes(
    lake, destination, monkeypatch
):
    def failing_register(*_):
        raise OSError("crashed")

    lake.add(visits=[make_visit(), make_visit(country="US")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(DailyTable, "register", failing_register)
        lake.run(jobs.visits_ingest_validation, destination)
    outcomes_df = lake.add(visits=[make_visit()]).run(
        jobs.visits_ingest_validation, destination
    )
    assert_rows_equal(
        outcomes_df, [(aug(5), "accepted", 2), (aug(5), "bad_country", 1)]
    )


def test_quarantined_feed_row_lists_all_validation_errors(lake, destination):
    invalid_row = online(5, -1, visit_date="2024-8-5", publisher_id="007")
    lake.add(
        offline_visits=[offline(5, 0, publisher_id="0")],
        online_visits=[online(), invalid_row, invalid_row],
    )
    for _ in range(2):
        quarantine_df = lake.run(jobs.attribution_feed_validation, destination)
    assert_rows_equal(
        quarantine_df.select("feed", "faults"),
        [("online", "bad_date,bad_publisher,bad_visit")] * 2,
    )
    accepted_df = destination.daily(ingest.ACCEPTED_FEEDS).read()
    assert_rows_equal(
        accepted_df.select("feed", "visit_day"),
        [("offline", aug(5)), ("online", aug(5))],
    )

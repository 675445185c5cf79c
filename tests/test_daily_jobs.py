"""Tests for refreshing, reloading, backfilling and repairing a daily table."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from footwatch.functions.dates import DateRange
from footwatch.plans.daily import ALL_DAYS, DailyJob
from footwatch.plans.recipes import OFFLINE_TOTALS
from footwatch.sources.tables import DailyTable
from tests.compare import assert_rows_equal
from tests.rows import aug, list_data_files, offline


@pytest.fixture
def new_job(lake, destination):
    """Return a factory for jobs that read the lake's state as of their creation."""
    return lambda: DailyJob(OFFLINE_TOTALS, lake.sources, destination)


def assert_stored_visits(job: DailyJob, visits_by_day: dict[int, int]) -> None:
    stored_df = job.table.spark.table(job.table.catalog_name).select(
        "visit_date", "visits"
    )
    assert_rows_equal(
        stored_df, [(aug(day), count) for day, count in visits_by_day.items()]
    )


def inject_write_failure(patch: pytest.MonkeyPatch, day: int) -> None:
    """Patch the write that includes ``day`` to publish only that day, with corrupt data, then raise."""
    original_write = DailyTable.replace_days

    def failing_write(table, df):
        partial_df = df.filter(col("visit_date") == aug(day))
        if partial_df.isEmpty():
            return original_write(table, df)
        original_write(table, partial_df.withColumn("adgroup_id", lit(-1)))
        raise OSError("crashed")

    patch.setattr(DailyTable, "replace_days", failing_write)


def test_refresh_loads_only_days_after_latest_partition(lake, new_job):
    lake.add(offline_visits=map(offline, [1, 2, 3, 5, 6]))
    new_job().refresh(ready_day=None)
    assert_stored_visits(new_job(), {})
    new_job().refresh(aug(2), start_date=aug(2))
    files_before = list_data_files(new_job().table.path)

    lake.add(offline_visits=[offline(2)])
    job = new_job()
    assert job.missing_days(aug(5)) == DateRange(aug(3), aug(5))
    job.refresh(aug(5))
    assert_stored_visits(job, {2: 1, 3: 1, 5: 1})
    files_after = list_data_files(job.table.path)
    assert files_before.items() <= files_after.items()

    job.refresh(aug(5))
    job.refresh(aug(1))
    assert list_data_files(job.table.path) == files_after


def test_refresh_loads_late_data_for_previously_empty_ready_day(lake, new_job):
    lake.add(offline_visits=[offline(1)])
    new_job().refresh(aug(2))
    lake.add(offline_visits=[offline(2)])
    new_job().refresh(aug(2))
    assert_stored_visits(new_job(), {1: 1, 2: 1})


def test_job_resumes_from_externally_written_table(lake, new_job):
    lake.add(offline_visits=map(offline, [1, 2]))
    job = new_job()
    job.table.replace_days(OFFLINE_TOTALS.build(job.sources, ALL_DAYS))
    assert job.missing_days(aug(4)) == DateRange(aug(3), aug(4))


def test_refresh_after_partial_write_does_not_skip_earlier_days(
    lake, new_job, monkeypatch
):
    lake.add(offline_visits=map(offline, [1, 2, 3]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        inject_write_failure(patch, day=3)
        new_job().refresh(aug(3))
    assert new_job().table.stored_days() == [aug(3)]
    new_job().refresh(aug(3))
    assert_stored_visits(new_job(), {1: 1, 2: 1, 3: 1})


def test_previously_empty_days_are_not_treated_as_complete(lake, new_job, monkeypatch):
    lake.add(offline_visits=[offline(1)])
    new_job().refresh(aug(3))
    lake.add(offline_visits=map(offline, [2, 3]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        inject_write_failure(patch, day=3)
        new_job().refresh(aug(3))
    new_job().refresh(aug(3))
    assert_stored_visits(new_job(), {1: 1, 2: 1, 3: 1})


@pytest.mark.parametrize("stop", [20, 15, 3, -1])
def test_restarted_backfill_skips_only_completed_partitions(
    lake, new_job, monkeypatch, stop
):
    days = [-1, 3, 15, 16, 20]
    lake.add(offline_visits=map(offline, days))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        inject_write_failure(patch, stop)
        new_job().backfill()
    job = new_job()
    failed_partition = f"d={aug(stop).day:02}"
    completed_files = {
        item
        for item in list_data_files(job.table.path).items()
        if failed_partition not in item[0]
    }
    assert len(completed_files) == {20: 0, 15: 2, 3: 2, -1: 4}[stop]

    job.backfill()
    assert_stored_visits(job, dict.fromkeys(days, 1))
    assert job.table.read().filter("adgroup_id <> 1").isEmpty()
    assert completed_files <= list_data_files(job.table.path).items()


def test_reload_overwrites_only_its_range_and_keeps_days_missing_from_source(
    lake, new_job
):
    lake.add(offline_visits=map(offline, [1, 2, 4]))
    job = new_job()
    job.reload(ALL_DAYS)
    job.table.replace_days(
        job.table.read_days([aug(1)]).withColumn("visit_date", lit(aug(3)))
    )
    files_before = list_data_files(job.table.path)

    lake.add(offline_visits=map(offline, [1, 2, 4]))
    for _ in range(2):
        new_job().reload(DateRange(aug(2), aug(3)))
        assert_stored_visits(job, {1: 1, 2: 2, 3: 1, 4: 1})
    assert len(files_before.items() & list_data_files(job.table.path).items()) == 3


def test_repair_rewrites_only_missing_and_stale_partitions(lake, new_job):
    lake.add(
        offline_visits=[offline(1), offline(3), offline(3, adgroup_id=2), offline(4)]
    )
    job = new_job()
    job.refresh(aug(4))
    partition_df = job.table.read_days([aug(4)])
    job.table.replace_days(partition_df.union(partition_df))
    files_before = list_data_files(job.table.path)

    # Day 3 keeps its row count and total; only the split between its ad groups changes.
    lake.add(offline_visits=[offline(2), offline(3, 1), offline(3, -1, adgroup_id=2)])
    assert_rows_equal(
        new_job().repair(),
        [
            (aug(1), "current", 1, 1, 1),
            (aug(2), "missing", 0, 1, 1),
            (aug(3), "stale", 2, 2, 2),
            (aug(4), "stale", 2, 1, 1),
        ],
    )
    ((unchanged_path, _),) = (
        files_before.items() & list_data_files(job.table.path).items()
    )
    assert "d=01" in unchanged_path
    assert_rows_equal(new_job().check().select("state").distinct(), [("current",)])


def test_backfill_loads_late_day_between_completed_partitions(lake, new_job):
    for days in ([1, 3], [2]):
        lake.add(offline_visits=map(offline, days))
        new_job().backfill()
    assert_stored_visits(new_job(), {1: 1, 2: 1, 3: 1})


def test_reloaded_days_stay_complete_after_backfilling_earlier_range(lake, new_job):
    lake.add(offline_visits=map(offline, [1, 10, 11, 12]))
    new_job().reload(DateRange(aug(10), aug(12)))
    new_job().backfill(DateRange(aug(1), aug(1)))
    assert new_job().missing_days(aug(13)) == DateRange(aug(13), aug(13))

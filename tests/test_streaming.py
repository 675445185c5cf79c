"""Tests for the streaming jobs, which are stopped and restarted between input batches."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from footwatch.plans.jobs import approx_rolling_reach
from footwatch.sources.tables import DailyTable
from footwatch.streaming import jobs, sinks
from footwatch.streaming.delivery import LIVE_CAMPAIGN_MONITOR, start_delivery_stream
from footwatch.streaming.feeds import (
    LIVE_FEED_DEVIATION,
    SPIKE_ALERTS,
    read_open_alerts,
)
from footwatch.streaming.visits import (
    LATE_VISITS,
    LIVE_TRUE_VISITS,
    start_true_visits_stream,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import (
    PUBLISHERS,
    adgroup,
    aug_datetime,
    aug,
    campaign,
    list_data_files,
    delivery,
    make_marker,
    offline,
    online,
    make_visit,
)


@pytest.fixture
def arrive(lake, destination):
    """Return a helper that adds files to the lake and runs a streaming job until it catches up."""

    def ingest_and_run(job, **tables):
        query = job(lake.add(**tables).sources, destination, None)
        query.awaitTermination()
        return query

    return ingest_and_run


def test_duplicate_visit_counts_once_and_merges_publisher_classes(arrive, destination):
    counts_table = destination.daily(LIVE_TRUE_VISITS)
    arrive(
        jobs.true_visits,
        visits=[make_visit(uid=None), make_visit(pub_id=[9])],
        publisher_dim=PUBLISHERS,
    )
    visit_at_cutoff = make_visit(
        uid=None, pub_id=[2, 7], loaded_at=aug_datetime(5, 9 + 72)
    )
    late_visit = make_visit(
        uid="late", pub_id=[1, 2], loaded_at=aug_datetime(5, 9 + 72.0001)
    )
    arrive(
        jobs.true_visits,
        visits=[
            visit_at_cutoff,
            late_visit,
            late_visit,
            {**late_visit, "pub_id": [404]},
        ],
    )
    assert_rows_equal(counts_table.read(), [("us", aug(5), "2024-08-05 09", 2, 1, 1)])
    assert_rows_equal(
        destination.daily(LATE_VISITS).read().select("uid", "pub_id"),
        [("late", [1, 2])] * 2,
    )


def test_batch_write_avoids_rescan_and_distinct_days_query(arrive, monkeypatch):
    plans = {}
    original_replace_days = DailyTable.replace_days

    def capture_plan_and_write(table, df):
        plans[table.layout.name] = get_physical_plan(df)
        return original_replace_days(table, df)

    def fail_if_called(*_):
        raise AssertionError("the days of the new visits are already known")

    monkeypatch.setattr(DailyTable, "replace_days", capture_plan_and_write)
    monkeypatch.setattr(sinks, "distinct_days", fail_if_called)
    arrive(
        jobs.true_visits,
        visits=[make_visit(), make_visit(loaded_at=aug_datetime(20))],
        publisher_dim=PUBLISHERS,
    )
    assert "InMemoryTableScan" not in plans[LATE_VISITS.name]


def test_counts_stay_correct_with_edge_case_rows_and_no_op_batches(arrive, destination):
    edge_case_rows = [
        make_visit(uid=None, poi_hash=None),
        make_visit(uid="", poi_hash=""),
        make_visit(6),
    ]
    invalid_rows = [
        make_visit(pub_id=None),
        make_visit(pub_id=[None]),
        make_visit(hour_local=None),
    ]
    late_rows = [
        {**row, "loaded_at": aug_datetime(20)}
        for row in (edge_case_rows[0], edge_case_rows[0], *invalid_rows)
    ]
    arrive(
        jobs.true_visits,
        visits=edge_case_rows * 2 + invalid_rows,
        publisher_dim=PUBLISHERS,
    )
    for rows in (edge_case_rows + late_rows, [], [make_visit(6), make_visit(6, 10)]):
        arrive(jobs.true_visits, visits=rows)
    counts_df = (
        destination.daily(LIVE_TRUE_VISITS)
        .read()
        .select("hour_local", "true_visit_total")
    )
    assert_rows_equal(
        counts_df, [("2024-08-05 09", 2), ("2024-08-06 09", 1), ("2024-08-06 10", 1)]
    )
    assert_rows_equal(
        destination.daily(LATE_VISITS).read().select("uid", "poi_hash"),
        [(None, None)] * 2,
    )


def test_handles_out_of_order_files_in_separate_batches(lake, destination):
    batches = [
        [make_visit(28), make_visit(300, loaded_at=aug_datetime(1))],
        [make_visit(1), make_visit(10)],
        [
            make_visit(300, loaded_at=aug_datetime(11)),
            make_visit(2, loaded_at=aug_datetime(30)),
        ],
        [make_visit(1), make_visit(1, uid="other"), make_visit(10)],
    ]
    for rows in batches:
        lake.add(visits=rows)
    sources = lake.add(publisher_dim=PUBLISHERS).sources
    stream_df = sources.stream("visits", files_per_batch=1)
    start_true_visits_stream(stream_df, sources, destination).awaitTermination()
    counts_df = (
        destination.daily(LIVE_TRUE_VISITS)
        .read()
        .select("visit_day", "true_visit_total")
    )
    assert_rows_equal(
        counts_df, [(aug(1), 2), (aug(10), 1), (aug(28), 1), (aug(300), 1)]
    )


def test_running_stream_picks_up_new_publishers(lake, destination):
    lake.add(visits=[make_visit()], publisher_dim=PUBLISHERS)
    query = jobs.true_visits(lake.sources, destination, "200 milliseconds")
    try:
        query.processAllAvailable()
        lake.add(publisher_dim=[{"publisher_id": 50, "is_data_partner": 1}])
        lake.add(visits=[make_visit(uid="new", pub_id=[50])])
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = destination.daily(LIVE_TRUE_VISITS).read()
    assert_rows_equal(counts_df, [("us", aug(5), "2024-08-05 09", 2, 1, 1)])


def test_reach_includes_late_rows_without_rewriting_other_partitions(lake, destination):
    lake.add(visits=[make_visit(1), make_visit(2)], publisher_dim=PUBLISHERS)
    lake.run(approx_rolling_reach, destination)
    (unchanged_file,) = [
        item for item in list_data_files(destination.root).items() if "d=02" in item[0]
    ]
    lake.add(
        visits=[make_visit(1), make_visit(1, uid="late", loaded_at=aug_datetime(20))]
    )
    reach_df = lake.run(approx_rolling_reach, destination)
    assert_rows_equal(reach_df, [("us", aug(1), 2, 2, 2), ("us", aug(2), 1, 2, 2)])
    assert unchanged_file in list_data_files(destination.root).items()


@pytest.mark.parametrize(
    "failing_step", ["read_days", "register"], ids=["before", "after"]
)
def test_visits_count_exactly_once_on_crash_before_or_after_write(
    arrive, destination, monkeypatch, failing_step
):
    def simulate_crash(*_):
        raise OSError("crashed")

    arrive(jobs.true_visits, visits=[make_visit()], publisher_dim=PUBLISHERS)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(DailyTable, failing_step, simulate_crash)
        arrive(jobs.true_visits, visits=[make_visit(pub_id=[7]), make_visit(uid="new")])
    arrive(jobs.true_visits, visits=[make_visit(uid="new")])
    counts_df = destination.daily(LIVE_TRUE_VISITS).read()
    assert_rows_equal(counts_df, [("us", aug(5), "2024-08-05 09", 2, 2, 1)])


def test_delivery_accumulates_across_batches_and_picks_up_new_ad_groups(
    lake, arrive, destination
):
    arrive(
        jobs.campaign_monitor,
        ad_delivery=[delivery(1), delivery(2)],
        adgroup_dim=[adgroup(1)],
    )
    table = destination.daily(LIVE_CAMPAIGN_MONITOR)
    (unchanged_file,) = [
        item for item in list_data_files(table.path).items() if "d=02" in item[0]
    ]

    for row in (delivery(1), delivery(1), delivery(1, adgroup_id=2)):
        lake.add(ad_delivery=[row])
    sources = lake.add(adgroup_dim=[adgroup(2)]).sources
    query = start_delivery_stream(
        sources.stream("ad_delivery", files_per_batch=1), sources, destination
    )
    query.awaitTermination()

    assert len(query.recentProgress) == 3
    stored_df = table.spark.table(table.catalog_name).select(
        "date", "adgroup_id", "impressions"
    )
    assert_rows_equal(stored_df, [(aug(1), 1, 30), (aug(1), 2, 10), (aug(2), 1, 10)])
    assert unchanged_file in list_data_files(table.path).items()


@pytest.mark.parametrize("published", ["false", "adgroup_id = 1", "true"])
def test_batch_replay_after_crash_is_idempotent(
    arrive, destination, monkeypatch, published
):
    rows = [delivery(adgroup_id=1), delivery(adgroup_id=2)]
    arrive(
        jobs.campaign_monitor, ad_delivery=rows, adgroup_dim=[adgroup(1), adgroup(2)]
    )
    original_replace_days = DailyTable.replace_days

    def write_then_crash(table, merged_df):
        original_replace_days(table, merged_df.filter(published))
        raise OSError("crashed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(DailyTable, "replace_days", write_then_crash)
        arrive(jobs.campaign_monitor, ad_delivery=rows[:1])
    arrive(jobs.campaign_monitor)
    stored_df = (
        destination.daily(LIVE_CAMPAIGN_MONITOR)
        .read()
        .select("adgroup_id", "impressions")
    )
    assert_rows_equal(stored_df, [(1, 20), (2, 10)])


def test_online_rows_are_buffered_until_matching_offline_key_arrives(
    arrive, destination
):
    deviation_table = destination.daily(LIVE_FEED_DEVIATION)
    arrive(jobs.feed_deviation, online_visits=[online(5, 4)], campaign_dim=[campaign()])
    assert deviation_table.read().isEmpty()
    arrive(jobs.feed_deviation, offline_visits=[offline(5, 6)])
    assert_rows_equal(deviation_table.read(), [(aug(5), 1, 6, 4, 0.5)])


def test_spike_alert_is_opened_updated_and_closed(arrive, destination):
    arrive(jobs.spike_alerts, online_visits=[online(-1, 2), online(6, 10)])
    assert_rows_equal(read_open_alerts(destination), [(1, aug(6), 10, 2.0)])
    arrive(jobs.spike_alerts, online_visits=[online(6, 2)])
    assert_rows_equal(read_open_alerts(destination), [(1, aug(6), 12, 2.0)])
    arrive(jobs.spike_alerts, online_visits=[online(-1, 4)])
    assert read_open_alerts(destination).isEmpty()
    assert_rows_equal(
        destination.daily(SPIKE_ALERTS).read(), [(1, aug(6), 12, 6.0, False)]
    )

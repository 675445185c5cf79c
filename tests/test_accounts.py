"""Tests for the account job, using hand-written rows."""

from __future__ import annotations

from datetime import date

import pytest
from footwatch.plans import jobs
from footwatch.plans.accounts import AccountJob
from footwatch.sources.readers import FileSource, get_file_source
from footwatch.sources.schemas import SCHEMAS
from tests.compare import assert_rows_equal
from tests.rows import RUN_DATE, aug, campaign, delivery, make_rollout


@pytest.fixture
def accounts(lake):
    """Add accounts: 1 enrolled with spend, 2 enrolled, 3 held back, 4 new, 5 pre-cutoff, 6 no campaigns."""
    return lake.add(
        account_rollout=[
            make_rollout(1, aug(1), "pilot"),
            make_rollout(2, aug(2)),
            make_rollout(3, None),
            make_rollout(6, aug(3)),
            make_rollout(None, aug(3)),
        ],
        campaign_dim=[
            *(
                campaign(account_id, account_id=account_id)
                for account_id in (1, 2, 3, 4)
            ),
            campaign(11, account_id=1, business_line=1),
            campaign(41, account_id=4, start_date=date(2023, 5, 1)),
            campaign(42, account_id=4, start_date=RUN_DATE),
            campaign(5, account_id=5, start_date=date(2024, 6, 30)),
        ],
        ad_delivery=[
            delivery(campaign_id=1),
            delivery(campaign_id=2, delivery_date=date(2023, 12, 31)),
        ],
    )


def test_enrolled_account_has_row_per_business_line_and_account_level_spend_flag(
    accounts,
):
    enrolled_df = accounts.run(jobs.enrolled_accounts_snapshot)
    assert_rows_equal(
        enrolled_df.select(
            "account_id", "rollout_note", "business_line", "flag_spent_2024_onward"
        ),
        [
            (1, "pilot", "Managed", True),
            (1, "pilot", "Reseller", True),
            (2, None, "Managed", False),
        ],
    )


def test_undeclared_rollout_columns_pass_through(spark, accounts, tmp_path):
    extended_path = str(tmp_path / "wider")
    accounts["account_rollout"].selectExpr(
        "*", "account_id * 10 AS wave"
    ).write.parquet(extended_path)
    sources = {table: get_file_source(accounts.path, table) for table in SCHEMAS}
    sources["account_rollout"] = FileSource(extended_path)
    enrolled_df = jobs.enrolled_accounts_snapshot(spark, sources)
    assert_rows_equal(
        enrolled_df.select("account_id", "wave").distinct(), [(1, 10), (2, 20)]
    )


def test_new_account_enabled_date_is_first_campaign_start_after_cutoff(accounts):
    new_accounts_df = accounts.run(jobs.new_accounts_snapshot)
    assert_rows_equal(
        new_accounts_df.select("account_id", "enabled_date"), [(4, date(2024, 7, 1))]
    )


def test_each_run_overwrites_both_snapshots(lake, destination):
    lake.add(campaign_dim=[campaign()])
    assert_rows_equal(
        lake.run(jobs.account_enablement_run, destination, RUN_DATE),
        [(RUN_DATE, 0, 1, 0, 1)],
    )
    lake.add(account_rollout=[make_rollout(1, aug(1))])
    for _ in range(2):
        assert_rows_equal(
            lake.run(jobs.account_enablement_run, destination, RUN_DATE),
            [(RUN_DATE, 1, 0, 1, 0)],
        )


def test_run_date_defaults_to_today_with_explicit_destination(
    lake, destination, monkeypatch
):
    monkeypatch.delenv("FOOTWATCH_RUN_DATE")
    date_before_run = date.today()
    counts = lake.run(jobs.account_enablement_run, destination).first()
    assert date_before_run <= counts.date_latest_refresh <= date.today()


def test_registry_upserts_accounts_and_retains_existing_rows(lake, destination):
    def update_registry(day: int):
        return (
            AccountJob(lake.sources, destination, aug(day))
            .update_registry()
            .drop("enabled_day")
        )

    lake.add(
        campaign_dim=[
            campaign(account_id, account_id=account_id) for account_id in (1, 2, 3, 4)
        ],
        account_rollout=[make_rollout(3, aug(15))],
        ad_delivery=[delivery(12, campaign_id=1), delivery(2, campaign_id=2)],
    )
    assert update_registry(10).count() == 3
    lake.add(account_rollout=[make_rollout(4, None)])
    expected = [
        (1, aug(12), aug(10), aug(20)),
        (2, aug(2), aug(10), aug(10)),
        (3, None, aug(20), aug(20)),
        (4, None, aug(10), aug(10)),
    ]
    assert_rows_equal(update_registry(20), expected)
    assert_rows_equal(update_registry(20), expected)
    with pytest.raises(ValueError, match="later run"):
        update_registry(10)

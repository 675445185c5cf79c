"""Specs for the daily tables that can be rebuilt from the sources for any date range."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footwatch.functions.conditions import any_of
from footwatch.functions.dates import DateFilter
from footwatch.functions.measures import sum_or_zero
from footwatch.operators.attribution import comparison, feeds
from footwatch.operators.delivery import monitor
from footwatch.operators.visits import true_visits
from footwatch.sources.readers import Sources
from footwatch.sources.schemas import SCHEMAS
from footwatch.sources.tables import TableLayout


@dataclass(frozen=True)
class TableSpec:
    """The layout, inputs and transformation of a daily table.

    ``compute`` receives the ``facts``, filtered to the requested days, followed by the ``lookups``.
    The first fact table determines which days to load, and ``measure`` is the column totalled in
    summaries.
    """

    layout: TableLayout
    facts: tuple[str, ...]
    lookups: tuple[str, ...]
    compute: Callable[..., DataFrame]
    measure: str

    def build(self, sources: Sources, days: DateFilter) -> DataFrame:
        """Compute the table's rows for the given days."""
        lookup_dfs = sources.tables(*self.facts, *self.lookups)[len(self.facts) :]
        return self.compute(
            *(sources.within(fact, days) for fact in self.facts), *lookup_dfs
        )


def _build_visits_comparison(
    offline: DataFrame, online: DataFrame, publishers: DataFrame, campaigns: DataFrame
) -> DataFrame:
    return comparison.visits_comparison(
        feeds.union_eligible_feeds(offline, online), publishers, campaigns
    )


def _build_comparison_totals(
    offline: DataFrame, online: DataFrame, campaigns: DataFrame
) -> DataFrame:
    pairs_df = comparison.aggregate_feed_pairs(
        feeds.union_eligible_feeds(offline, online)
    )
    return comparison.build_comparison(pairs_df, campaigns)


def _build_offline_totals(offline: DataFrame) -> DataFrame:
    eligible_df = feeds.filter_eligible_rows(offline, "offline")
    return eligible_df.groupBy(*feeds.ADGROUP_DAY_KEYS).agg(
        sum_or_zero("visit").alias("visits")
    )


def _build_true_visits(
    countries: Sequence[str], visits: DataFrame, publishers: DataFrame
) -> DataFrame:
    return true_visits.true_visits_daily(
        true_visits.get_valid_sightings(visits, publishers, countries)
    )


def build_true_visits_for_ranges(
    sources: Sources, days_by_country: Mapping[str, DateFilter]
) -> DataFrame:
    """Compute daily true visits for several countries in one scan, each with its own date filter."""
    visits, publishers = sources.tables("visits", "publisher_dim")
    predicates = [
        (col("country") == country) & SCHEMAS["visits"].within(days)
        for country, days in days_by_country.items()
    ]
    return _build_true_visits(
        list(days_by_country), visits.filter(any_of(predicates)), publishers
    )


def true_visits_recipe(country: str) -> TableSpec:
    """Return the table spec for one country's daily true visits."""
    count_columns = dict.fromkeys(true_visits.VISIT_COUNT_COLUMNS, "bigint")
    columns = {"country": "string", "date": "date", **count_columns}
    return TableSpec(
        TableLayout(f"true_visits_{country}", columns, day_column="date"),
        facts=("visits",),
        lookups=("publisher_dim",),
        compute=partial(_build_true_visits, [country]),
        measure="true_visit_total",
    )


_ADGROUP_COLUMNS = {"campaign_id": "bigint", "adgroup_id": "bigint"}

CAMPAIGN_MONITOR = TableSpec(
    TableLayout(
        "campaign_monitor",
        {
            "date": "date",
            **_ADGROUP_COLUMNS,
            "device_type": "string",
            "total_budget": "decimal(18,2)",
            "impressions": "bigint",
        },
        day_column="date",
    ),
    facts=("ad_delivery",),
    lookups=("adgroup_dim", "adgroup_budget", "adgroup_targeting"),
    compute=monitor.campaign_monitor,
    measure="impressions",
)

VISITS_COMPARISON = TableSpec(
    TableLayout(
        "visits_comparison",
        {
            "visit_date": "date",
            "tenant_id": "bigint",
            "tenant_name": "string",
            "account_id": "bigint",
            "account_name": "string",
            **_ADGROUP_COLUMNS,
            "business_line": "string",
            "offline_visits": "bigint",
            "offline_visit_ap": "bigint",
            "offline_visit_dp": "bigint",
            "online_visits": "bigint",
            "online_visit_ap": "bigint",
            "online_visit_dp": "bigint",
        },
        day_column="visit_date",
    ),
    facts=("offline_visits", "online_visits"),
    lookups=("publisher_dim", "campaign_dim"),
    compute=_build_visits_comparison,
    measure="offline_visits",
)

DAILY_DELIVERY = TableSpec(
    TableLayout(
        "daily_delivery",
        {"delivery_date": "date", **_ADGROUP_COLUMNS, "impressions": "bigint"},
        day_column="delivery_date",
    ),
    facts=("ad_delivery",),
    lookups=("adgroup_dim",),
    compute=monitor.daily_delivery,
    measure="impressions",
)

COMPARISON_TOTALS = TableSpec(
    TableLayout(
        "comparison_totals",
        {
            "visit_date": "date",
            **_ADGROUP_COLUMNS,
            "offline_visits": "bigint",
            "online_visits": "bigint",
        },
        day_column="visit_date",
    ),
    facts=("offline_visits", "online_visits"),
    lookups=("campaign_dim",),
    compute=_build_comparison_totals,
    measure="offline_visits",
)

OFFLINE_TOTALS = TableSpec(
    TableLayout(
        "offline_totals",
        {"visit_date": "date", **_ADGROUP_COLUMNS, "visits": "bigint"},
        day_column="visit_date",
    ),
    facts=("offline_visits",),
    lookups=(),
    compute=_build_offline_totals,
    measure="visits",
)

TABLE_SPECS = {
    spec.layout.name: spec
    for spec in (
        CAMPAIGN_MONITOR,
        VISITS_COMPARISON,
        *map(true_visits_recipe, true_visits.COUNTRIES),
        DAILY_DELIVERY,
        COMPARISON_TOTALS,
        OFFLINE_TOTALS,
    )
}

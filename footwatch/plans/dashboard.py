"""Dashboard views, served from the output tables to avoid scanning the large sources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add

from footwatch.functions.conditions import is_true
from footwatch.functions.dates import DateRange, week_start
from footwatch.functions.measures import sum_columns
from footwatch.functions.series import DEFAULT_SPIKE_RULE, SpikeRule
from footwatch.operators.accounts import adoption
from footwatch.operators.attribution import spikes, trends
from footwatch.operators.attribution.comparison import feed_deviation
from footwatch.operators.attribution.feeds import FEED_VISIT_COLUMNS, FEEDS
from footwatch.operators.frames import union_by_name
from footwatch.operators.visits.true_visits import COUNTRIES
from footwatch.plans.accounts import SNAPSHOT_TABLES
from footwatch.plans.recipes import (
    CAMPAIGN_MONITOR,
    VISITS_COMPARISON,
    TableSpec,
    true_visits_recipe,
)
from footwatch.sources.readers import Sources
from footwatch.sources.tables import Destination


@dataclass(frozen=True)
class Dashboard:
    """A dashboard request, optionally filtered by date range and campaign.

    Views are read-only, scan only the date partitions they need, and read no source table other
    than ``campaign_dim``.
    """

    sources: Sources
    destination: Destination
    days: DateRange = DateRange()
    campaign_id: int | None = None
    rule: SpikeRule = DEFAULT_SPIKE_RULE

    def visit_trend(self) -> DataFrame:
        """Daily visits under both feeds and how far they deviate."""
        return trends.visit_trend(self._stored(VISITS_COMPARISON))

    def visit_breakdown(self) -> DataFrame:
        """Return both feeds' visits by tenant and campaign, with subtotals and a grand total."""
        return trends.visit_breakdown(self._stored(VISITS_COMPARISON))

    def campaign_visit_spikes(self) -> DataFrame:
        """Return spike flags per campaign and day. Baselines also use days before the range."""
        comparison_df = self._stored(VISITS_COMPARISON, days_before=self.rule.days)
        flagged_df = spikes.campaign_visit_spikes(comparison_df, self.rule)
        return flagged_df.filter(self.days.holds(col("visit_date")))

    def adoption_rate(self) -> DataFrame:
        """Return the daily share of delivering campaigns whose account is on the new workflow."""
        delivery_df = self._stored(CAMPAIGN_MONITOR).withColumnRenamed(
            "date", "delivery_date"
        )
        return adoption.adoption_rate(delivery_df, self._campaigns(), self._accounts())

    def overview(self, countries: Sequence[str] = COUNTRIES) -> DataFrame:
        """Return daily delivery, adoption, true visits, and both feeds' visits and deviation.

        The tables become ready at different times, so a metric is null for days its table lacks.
        True visits are not attributed to campaigns, so the campaign filter does not apply to them.
        """
        visits_df = union_by_name(
            self._stored(true_visits_recipe(country)) for country in countries
        )
        metrics_df = union_by_name(
            [
                self._stored(CAMPAIGN_MONITOR)
                .groupBy("date")
                .agg(*sum_columns("impressions")),
                self.adoption_rate().withColumnRenamed("delivery_date", "date"),
                visits_df.groupBy("date").agg(
                    F.sum("true_visit_total").alias("true_visits")
                ),
                self.visit_trend().withColumnRenamed("visit_date", "date"),
            ]
        )
        agg_exprs = (F.max(name).alias(name) for name in metrics_df.columns[1:])
        return metrics_df.groupBy("date").agg(*agg_exprs)

    def campaign_scorecard(self) -> DataFrame:
        """Return weekly delivery, feed visits, spike counts and adoption as of Sunday, per campaign."""

        def count_spike_days(feed: str) -> Column:
            return count_if(col("is_spike") & (col("feed") == feed)).alias(
                f"{feed}_spikes"
            )

        daily_dfs = [
            self._stored(CAMPAIGN_MONITOR).withColumnRenamed("date", "visit_date"),
            self._stored(VISITS_COMPARISON),
            self.campaign_visit_spikes().filter("is_spike"),
        ]
        enablement_df = (
            adoption.with_enablement_date(self._campaigns(), self._accounts())
            .groupBy("campaign_id")
            .agg(F.min("enabled_day").alias("enabled_day"))
        )
        return (
            union_by_name(daily_dfs)
            .filter(col("campaign_id").isNotNull())
            .groupBy("campaign_id", week_start("visit_date").alias("week_start"))
            .agg(
                *sum_columns("impressions", *FEED_VISIT_COLUMNS),
                *map(count_spike_days, FEEDS),
            )
            .join(enablement_df, "campaign_id", "left")
            .select(
                "week_start",
                "campaign_id",
                "impressions",
                *FEED_VISIT_COLUMNS,
                feed_deviation(),
                *(f"{feed}_spikes" for feed in FEEDS),
                is_true(col("enabled_day") <= date_add("week_start", 6)).alias(
                    "adopted"
                ),
            )
        )

    @property
    def _store(self) -> Destination:
        """The destination without its database, so that reads never create catalog entries."""
        return replace(self.destination, database=None)

    def _stored(self, spec: TableSpec, days_before: int = 0) -> DataFrame:
        table = self._store.daily(spec.layout)
        first = self.days.first
        last = self.days.last
        days = [
            d
            for d in table.stored_days()
            if (first - d).days <= days_before and d <= last
        ]
        return self._of_campaign(table.read_days(days))

    def _campaigns(self) -> DataFrame:
        return self._of_campaign(self.sources["campaign_dim"])

    def _of_campaign(self, df: DataFrame) -> DataFrame:
        if self.campaign_id is None or "campaign_id" not in df.columns:
            return df
        return df.filter(col("campaign_id") == self.campaign_id)

    def _accounts(self) -> DataFrame:
        snapshots_df = union_by_name(
            self._store.snapshot(name).read() for name in SNAPSHOT_TABLES.values()
        )
        return snapshots_df.groupBy("account_id").agg(
            F.min("enabled_date").alias("enabled_day")
        )


VIEWS = {
    "overview": Dashboard.overview,
    "visit_trend": Dashboard.visit_trend,
    "visit_breakdown": Dashboard.visit_breakdown,
    "campaign_visit_spikes": Dashboard.campaign_visit_spikes,
    "adoption_rate": Dashboard.adoption_rate,
    "campaign_scorecard": Dashboard.campaign_scorecard,
}

"""The account job: two snapshots of enabled accounts, and a registry that keeps their history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from footwatch.functions.dates import date_literal
from footwatch.operators.accounts import enablement
from footwatch.operators.accounts.remote import delivery_for_spend
from footwatch.session import run_concurrently
from footwatch.sources.readers import Sources
from footwatch.sources.tables import Destination, TableLayout

SNAPSHOT_TABLES = {"enrolled": "enrolled_accounts", "new": "new_accounts"}

# Each run writes the full registry to its own date partition, so it cannot corrupt earlier runs.
ACCOUNT_REGISTRY = TableLayout(
    "account_registry",
    {
        "run_date": "date",
        "account_id": "bigint",
        "enabled_day": "date",
        "last_delivery_date": "date",
        "first_run": "date",
        "changed_run": "date",
    },
    day_column="run_date",
)


@dataclass(frozen=True)
class AccountJob:
    """A single run of the account job. The publish and update methods return the data written."""

    sources: Sources
    destination: Destination
    run_date: date

    def run(self) -> DataFrame:
        """Overwrite both snapshots and return their account counts."""
        enrolled_accounts, new_accounts = self.publish()
        rollout = self.sources["account_rollout"]
        return enablement.enablement_counts(
            rollout, enrolled_accounts, new_accounts, self.run_date
        )

    def publish(self) -> list[DataFrame]:
        """Overwrite both snapshots concurrently. A failed write raises and leaves its snapshot intact."""
        steps = [self.publish_enrolled, self.publish_new]
        return run_concurrently(self.sources.spark, lambda step: step(), steps)

    def publish_enrolled(self) -> DataFrame:
        """Overwrite the snapshot of explicitly enrolled accounts."""
        accounts = enablement.enrolled_accounts(
            *self.sources.tables("account_rollout", "campaign_dim"),
            delivery_for_spend(self.sources),
            self.run_date,
        )
        return self.destination.snapshot(SNAPSHOT_TABLES["enrolled"]).replace(accounts)

    def publish_new(self) -> DataFrame:
        """Overwrite the snapshot of accounts that are enabled by default."""
        accounts = enablement.new_accounts(
            *self.sources.tables("account_rollout", "campaign_dim"), self.run_date
        )
        return self.destination.snapshot(SNAPSHOT_TABLES["new"]).replace(accounts)

    def update_registry(self) -> DataFrame:
        """Upsert accounts enabled as of the run date into the registry. Runs must be in date order."""
        table = self.destination.daily(ACCOUNT_REGISTRY)
        latest_days = table.stored_days()[-1:]
        if latest_days and latest_days[0] > self.run_date:
            raise ValueError(
                f"the registry already holds the later run of {latest_days[0]}"
            )
        merged = upsert_accounts(
            table.read_days(latest_days), self._enabled_accounts(), self.run_date
        )
        table.replace_days(merged.withColumn("run_date", date_literal(self.run_date)))
        return table.read_days([self.run_date]).drop("run_date")

    def _enabled_accounts(self) -> DataFrame:
        """Return accounts enabled as of the run date, using only delivery loaded before that date."""
        run_date_lit = date_literal(self.run_date)
        campaigns = self.sources["campaign_dim"]
        loaded_delivery = self.sources["ad_delivery"].filter(
            col("loaded_at") < run_date_lit.cast("timestamp_ntz")
        )
        return (
            enablement.enabled_days(self.sources["account_rollout"], campaigns)
            .filter(col("enabled_day") <= run_date_lit)
            .join(
                enablement.account_spend(loaded_delivery, campaigns, since=date.min),
                "account_id",
            )
            .select("account_id", "enabled_day", "last_delivery_date")
        )


def upsert_accounts(
    registry: DataFrame, updates: DataFrame, run_date: date
) -> DataFrame:
    """Merge ``updates`` into the registry: insert new accounts, update matches and keep the rest.

    ``changed_run`` is set to the run date on insert or when ``last_delivery_date`` changes.
    """
    run_date_lit = date_literal(run_date)
    incoming = updates.select(
        "account_id", struct("enabled_day", "last_delivery_date").alias("seen")
    )
    has_update = col("seen").isNotNull()
    is_same_delivery_date = col("seen.last_delivery_date").eqNullSafe(
        col("last_delivery_date")
    )
    is_changed = has_update & (col("first_run").isNull() | ~is_same_delivery_date)
    return registry.join(incoming, "account_id", "full").select(
        "account_id",
        *(
            when(has_update, col(f"seen.{name}")).otherwise(col(name)).alias(name)
            for name in ("enabled_day", "last_delivery_date")
        ),
        coalesce("first_run", run_date_lit).alias("first_run"),
        when(is_changed, run_date_lit)
        .otherwise(col("changed_run"))
        .alias("changed_run"),
    )

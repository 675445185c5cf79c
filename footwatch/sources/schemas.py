"""Declared schemas of the twelve source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from footwatch.functions.dates import DateFilter, day_of_hour, parse_day


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


@dataclass(frozen=True)
class SourceSchema:
    """The column types of a source table and, for a fact table, its date column.

    ``parse_day`` is set when the date column is a string. ``keeps_extra`` preserves undeclared
    columns.
    """

    columns: dict[str, str]
    day_column: str | None = None
    parse_day: Callable[[Column], Column] | None = None
    keeps_extra: bool = False

    def day(self) -> Column:
        """Return each row's date, or null if it is missing or malformed."""
        day_col = col(self.day_column)
        return self.parse_day(day_col) if self.parse_day else day_col

    def within(self, days: DateFilter) -> Column:
        """Return a predicate for the given days that Spark can push down to the scan."""
        day_col = col(self.day_column)
        return days.holds_text(day_col) if self.parse_day else days.holds(day_col)

    def conform(self, df: DataFrame, table: str) -> DataFrame:
        """Select the declared columns and cast them to their types. Raises if any is missing."""
        actual_names = {name.lower(): name for name in df.columns}
        missing = [name for name in self.columns if name not in actual_names]
        if missing:
            raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")
        extra = [
            quoted(name)
            for key, name in actual_names.items()
            if key not in self.columns
        ]
        return df.selectExpr(
            *build_cast_exprs(self.columns), *(extra if self.keeps_extra else [])
        )


def quoted(name: str) -> str:
    """Escape a name and quote it with backticks for use as a SQL identifier."""
    return "`{}`".format(name.replace("`", "``"))


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def build_cast_exprs(columns: dict[str, str]) -> list[str]:
    """Build SQL expressions that cast each column to its given type."""
    return [
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in columns.items()
    ]


_FEED_SCHEMA = SourceSchema(
    {
        "visit_date": "string",
        "campaign_id": "bigint",
        "adgroup_id": "bigint",
        "publisher_id": "string",
        "exposure_type": "string",
        "lag_bucket_id": "string",
        "visit": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    day_column="visit_date",
    parse_day=parse_day,
)

SCHEMAS = {
    "visits": SourceSchema(
        {
            "uid": "string",
            "poi_hash": "string",
            "pub_id": "array<bigint>",
            "hour_local": "string",
            "country": "string",
            "is_employee": "int",
            "is_open": "int",
            "proximity_mode": "string",
            "loaded_at": "timestamp_ntz",
        },
        day_column="hour_local",
        parse_day=day_of_hour,
    ),
    "online_visits": _FEED_SCHEMA,
    "offline_visits": _FEED_SCHEMA,
    "final_visits": SourceSchema(
        {
            "visit_date": "string",
            "campaign_id": "bigint",
            "adgroup_id": "bigint",
            "visit": "bigint",
        },
        day_column="visit_date",
        parse_day=parse_day,
    ),
    "ad_delivery": SourceSchema(
        {
            "delivery_date": "date",
            "campaign_id": "bigint",
            "adgroup_id": "bigint",
            "ad_impression": "bigint",
            "loaded_at": "timestamp_ntz",
        },
        day_column="delivery_date",
    ),
    "status_log": SourceSchema(
        {
            "log_source": "string",
            "log_key": "string",
            "log_year": "int",
            "log_month": "int",
            "log_day": "int",
            "log_hour": "int",
            "written_at": "timestamp_ntz",
        }
    ),
    "publisher_dim": SourceSchema({"publisher_id": "bigint", "is_data_partner": "int"}),
    "campaign_dim": SourceSchema(
        {
            "campaign_id": "bigint",
            "account_id": "bigint",
            "account_name": "string",
            "tenant_id": "bigint",
            "tenant_name": "string",
            "business_line": "int",
            "business_type": "int",
            "start_date": "date",
        }
    ),
    "account_rollout": SourceSchema(
        {"account_id": "bigint", "enabled_date": "date", "rollout_note": "string"},
        keeps_extra=True,
    ),
    "adgroup_dim": SourceSchema(
        {
            "adgroup_id": "bigint",
            "adgroup_type": "string",
            "del": "int",
            "adgroup_status": "string",
            "enable_store_visitation": "int",
        }
    ),
    "adgroup_budget": SourceSchema(
        {"adgroup_id": "bigint", "total_budget": "decimal(18,2)"}
    ),
    "adgroup_targeting": SourceSchema(
        {"adgroup_id": "bigint", "target_type": "int", "target_constraints": "string"}
    ),
}

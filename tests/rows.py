"""Test data builders for small source tables. Every row is synthetic and valid by default."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footwatch.sources.readers import Sources
from footwatch.sources.schemas import SCHEMAS

RUN_DATE = date(2024, 9, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "array<bigint>": pa.list_(pa.int64()),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Publishers 1 and 2 are in class ap, 7 is a data partner and 9 is unclassified.
PUBLISHERS = [
    {"publisher_id": publisher_id, "is_data_partner": is_data_partner}
    for publisher_id, is_data_partner in {1: 0, 2: 0, 7: 1, 9: None}.items()
]


class Lake:
    """A local data lake directory with every source table initialized as empty."""

    def __init__(self, spark: SparkSession, root_dir: Path) -> None:
        self.spark = spark
        self.path = str(root_dir)
        self.add(**{table: [] for table in SCHEMAS})

    def add(self, **tables: Iterable[dict]) -> Lake:
        """Append the given rows to each named table as one new Parquet file."""
        for table, rows in tables.items():
            columns = SCHEMAS[table].columns
            schema = pa.schema(
                {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
            )
            table_dir = Path(self.path, f"{table}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            # Write to a hidden file, then rename: a running stream may list the directory at any time.
            pq.write_table(
                pa.Table.from_pylist(list(rows), schema), table_dir / "_writing"
            )
            (table_dir / "_writing").rename(path)
        return self

    @property
    def sources(self) -> Sources:
        return Sources(self.spark, self.path)

    def __getitem__(self, table: str) -> DataFrame:
        return self.sources[table]

    def run(self, entry_point, *args, **kwargs) -> DataFrame:
        """Run a report or job against these tables."""
        return entry_point(self.spark, self.path, *args, **kwargs)


def list_data_files(root_dir: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under a directory to its modification time."""
    paths = Path(root_dir).rglob("part-*.parquet")
    return {str(path.relative_to(root_dir)): path.stat().st_mtime_ns for path in paths}


def aug(day: int) -> date:
    """Return a date in August 2024; days of 0 and below roll back into July."""
    return date(2024, 8, 1) + timedelta(day - 1)


def aug_datetime(day: int, hour: float = 0) -> datetime:
    """Return the datetime for the given day and hour in August 2024."""
    return datetime(2024, 8, 1) + timedelta(days=day - 1, hours=hour)


def make_visit(day: int = 5, hour: int = 9, **changes) -> dict:
    return {
        "uid": "u",
        "poi_hash": "p",
        "pub_id": [1],
        "hour_local": f"{aug_datetime(day, hour):%Y-%m-%d %H}",
        "country": "us",
        "is_employee": 0,
        "is_open": 1,
        "proximity_mode": "on_site",
        "loaded_at": aug_datetime(day, hour + 1),
        **changes,
    }


def online(day: int = 5, visits: int | None = 1, **changes) -> dict:
    return {
        "visit_date": aug(day).isoformat(),
        "campaign_id": 1,
        "adgroup_id": 1,
        "publisher_id": "1",
        "exposure_type": "IMPRESSION",
        "lag_bucket_id": "0",
        "visit": visits,
        "loaded_at": aug_datetime(day + 1, 6),
        **changes,
    }


def offline(day: int = 5, visits: int | None = 1, **changes) -> dict:
    return online(day, visits, **{"exposure_type": "AD_IMPRESSION", **changes})


def final(day: int) -> dict:
    return {"visit_date": aug(day).isoformat(), "visit": 1}


def delivery(day: int = 5, impressions: int | None = 10, **changes) -> dict:
    return {
        "delivery_date": aug(day),
        "campaign_id": 1,
        "adgroup_id": 1,
        "ad_impression": impressions,
        "loaded_at": aug_datetime(day + 1, 6),
        **changes,
    }


def adgroup(adgroup_id: int = 1, **changes) -> dict:
    return {
        "adgroup_id": adgroup_id,
        "adgroup_type": "DISPLAY",
        "del": 0,
        "adgroup_status": "ACTIVE",
        "enable_store_visitation": 1,
        **changes,
    }


def make_targeting(
    constraints: str | None, adgroup_id: int = 1, target_type: int = 6
) -> dict:
    return {
        "adgroup_id": adgroup_id,
        "target_type": target_type,
        "target_constraints": constraints,
    }


def campaign(campaign_id: int = 1, **changes) -> dict:
    return {
        "campaign_id": campaign_id,
        "account_id": 1,
        "account_name": "account",
        "tenant_id": 1,
        "tenant_name": "tenant",
        "business_line": 0,
        "business_type": 1,
        "start_date": date(2024, 7, 1),
        **changes,
    }


def make_rollout(
    account_id: int | None, enabled_date: date | None, note: str | None = None
) -> dict:
    return {
        "account_id": account_id,
        "enabled_date": enabled_date,
        "rollout_note": note,
    }


def make_marker(key: str | None, day: int, hour: int | None = None, **changes) -> dict:
    return {
        "log_source": "primary",
        "log_key": key,
        "log_year": aug(day).year,
        "log_month": aug(day).month,
        "log_day": aug(day).day,
        "log_hour": hour,
        "written_at": aug_datetime(day, 25 if hour is None else hour + 1.5),
        **changes,
    }


def make_markers(
    key: str, day: int, hours: Iterable[int] = range(24), **changes
) -> list[dict]:
    return [make_marker(key, day, hour, **changes) for hour in hours]

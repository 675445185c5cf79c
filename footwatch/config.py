"""JSON deployment configuration. See the README for the supported keys."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

from footwatch.sources.readers import (
    CatalogSource,
    FileSource,
    JdbcSource,
    Source,
    get_file_source,
)
from footwatch.sources.schemas import SCHEMAS

RUN_DATE_ENV_VAR = "FOOTWATCH_RUN_DATE"

_CONFIG_KEYS = {
    "source_folder",
    "sources",
    "destination",
    "database",
    "run_date",
    "monitor",
    "watched",
    "spark",
}


def default_run_date() -> date:
    """Return ``FOOTWATCH_RUN_DATE`` if set (e.g. by a scheduler rerun), otherwise today."""
    override = os.environ.get(RUN_DATE_ENV_VAR)
    return date.fromisoformat(override) if override else date.today()


@dataclass(frozen=True)
class Config:
    """Settings for a run: sources, destination, run date, and monitor and Spark options."""

    sources: Mapping[str, list[Source]]
    destination: str | None
    database: str | None
    run_date: date
    monitor: Mapping[str, Any]
    watched: Mapping[str, Sequence[str]] | None
    spark: Mapping[str, str]

    @classmethod
    def load(cls, path: str) -> Config:
        return cls.parse(json.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def parse(cls, settings: Mapping[str, Any]) -> Config:
        """Build a config from parsed JSON. Raises ``ValueError`` on an unknown key or table."""
        source_configs = settings.get("sources", {})
        unknown_names = sorted({*settings} - _CONFIG_KEYS) + sorted(
            {*source_configs} - {*SCHEMAS}
        )
        if unknown_names:
            raise ValueError(
                f"unknown names in the configuration: {', '.join(unknown_names)}"
            )

        source_dir = settings.get("source_folder")
        sources = (
            {table: [get_file_source(source_dir, table)] for table in SCHEMAS}
            if source_dir
            else {}
        )
        for table, specs in source_configs.items():
            sources[table] = list(
                map(_parse_source, specs if isinstance(specs, list) else [specs])
            )

        monitor = dict(settings.get("monitor", {}))
        if "start_date" in monitor:
            monitor["start_date"] = date.fromisoformat(monitor["start_date"])
        run_date = settings.get("run_date")
        return cls(
            sources=sources,
            destination=settings.get("destination"),
            database=settings.get("database"),
            run_date=date.fromisoformat(run_date) if run_date else default_run_date(),
            monitor=monitor,
            watched=settings.get("watched"),
            spark=settings.get("spark", {}),
        )


def _parse_source(described: Mapping[str, Any]) -> Source:
    if "url" in described:
        return JdbcSource(**described)
    return (
        FileSource(**described) if "path" in described else CatalogSource(**described)
    )

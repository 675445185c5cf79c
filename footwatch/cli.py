"""Command-line interface. Exceptions propagate, so failures exit with a non-zero status."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footwatch.config import Config
from footwatch.functions.dates import DateRange, date_literal
from footwatch.operators.accounts import reports as accounts
from footwatch.operators.attribution import reports as attribution
from footwatch.operators.delivery import reports as delivery
from footwatch.operators.fraud import reports as fraud
from footwatch.operators.freshness import reports as freshness
from footwatch.operators.models import reports as models
from footwatch.operators.quality import reports as quality
from footwatch.operators.visits import reports as visits
from footwatch.plans import jobs
from footwatch.plans.adhoc import run_sql
from footwatch.plans.daily import DailyJob
from footwatch.plans.dashboard import VIEWS, Dashboard
from footwatch.plans.discovery import (
    register_final_visits_table,
    discover_final_partitions,
)
from footwatch.plans.recipes import TABLE_SPECS
from footwatch.plans.restatement import merge_visits
from footwatch.session import build_session
from footwatch.sources.readers import Sources
from footwatch.sources.tables import Destination, export_parquet
from footwatch.streaming.jobs import STREAMS


def _discover_entry_points(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions that take ``spark`` and ``location`` first, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }


JOBS = _discover_entry_points(jobs)
REPORTS = _discover_entry_points(
    attribution, delivery, accounts, visits, freshness, quality, fraud, models
)


@dataclass(frozen=True)
class Commands:
    """Subcommand handlers, one method each. A returned DataFrame is printed or exported."""

    spark: SparkSession
    config: Config
    given: Namespace

    def run(self) -> DataFrame:
        """Run a batch job."""
        return self._call(JOBS[self.given.name])

    def report(self) -> DataFrame:
        """Compute a report from the source tables."""
        return self._call(REPORTS[self.given.name])

    def view(self) -> DataFrame:
        """Query a dashboard view from the stored tables."""
        dashboard = Dashboard(
            self._sources, self._destination, self._days, self.given.campaign
        )
        return VIEWS[self.given.name](dashboard)

    def reload(self) -> None:
        """Recompute a daily table for a date range."""
        self._daily_job.reload(self._days)

    def backfill(self) -> None:
        """Backfill a daily table, newest date first, resuming any interrupted run."""
        self._daily_job.backfill(self._days)

    def repair(self) -> DataFrame:
        """Rewrite the missing and stale partitions of a daily table."""
        return self._daily_job.repair(self._days)

    def restate(self) -> DataFrame:
        """Merge visits loaded since a given date into the stored daily counts."""
        sources = self._sources
        loaded_since = date_literal(self.given.loaded_since).cast("timestamp_ntz")
        new_visits_df = sources["visits"].filter(col("loaded_at") >= loaded_since)
        return merge_visits(
            new_visits_df,
            sources["visits"],
            sources["publisher_dim"],
            self._destination,
        )

    def discover(self) -> DataFrame:
        """Register new date partitions of the final visits table in the catalog."""
        if self.given.path:
            register_final_visits_table(self.spark, self.given.table, self.given.path)
        return discover_final_partitions(self.spark, self.given.table)

    def follow(self) -> None:
        """Run a streaming job."""
        start_stream = STREAMS[self.given.name]
        start_stream(
            self._sources, self._destination, self.given.every
        ).awaitTermination()

    def sql(self) -> DataFrame:
        """Run an SQL file against the source and stored tables."""
        query = Path(self.given.file).read_text(encoding="utf-8")
        parameters = dict(pair.split("=", 1) for pair in self.given.parameter)
        return run_sql(query, parameters, self._sources, self._destination)

    def _call(self, entry_point: Callable[..., DataFrame]) -> DataFrame:
        """Call an entry point, passing only the config values its signature accepts."""
        accepted_params = inspect.signature(entry_point).parameters
        kwargs = dict(self.config.monitor) if "options" in accepted_params else {}
        if "run_date" in accepted_params:
            kwargs["run_date"] = self.given.run_date or self.config.run_date
        if "watched" in accepted_params and self.config.watched:
            kwargs["watched"] = self.config.watched
        if "destination" in accepted_params:
            kwargs["destination"] = self._destination
        return entry_point(self.spark, self.config.sources, **kwargs)

    @property
    def _sources(self) -> Sources:
        return Sources(self.spark, self.config.sources)

    @property
    def _destination(self) -> Destination:
        if self.config.destination is None:
            raise ValueError("this command needs a destination in the configuration")
        return Destination(self.spark, self.config.destination, self.config.database)

    @property
    def _days(self) -> DateRange:
        return DateRange(self.given.first_day, self.given.last_day)

    @property
    def _daily_job(self) -> DailyJob:
        return DailyJob(TABLE_SPECS[self.given.table], self._sources, self._destination)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("footwatch", description="Monitor store-visit attribution.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name all jobs, reports, views and streams.")
    parse_date = date.fromisoformat

    def add_command(name: str, has_result: bool = True) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=getattr(Commands, name).__doc__)
        subparser.add_argument("--config", required=True, help="the JSON configuration")
        if has_result:
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet path"
            )
        return subparser

    for name, choices in {"run": JOBS, "report": REPORTS}.items():
        job_parser = add_command(name)
        job_parser.add_argument(
            "name", choices=choices, metavar="name", help="see the list command"
        )
        job_parser.add_argument(
            "--run-date", type=parse_date, help="overrides the configured date"
        )
    view_parser = add_command("view")
    view_parser.add_argument("name", choices=VIEWS)
    view_parser.add_argument("--first-day", type=parse_date, default=date.min)
    view_parser.add_argument("--last-day", type=parse_date, default=date.max)
    view_parser.add_argument(
        "--campaign", type=int, help="the id of the only campaign to show"
    )
    for name in ("reload", "backfill", "repair"):
        range_parser = add_command(name, has_result=name == "repair")
        range_parser.add_argument("table", choices=TABLE_SPECS)
        range_parser.add_argument(
            "--first-day", type=parse_date, default=date.min, required=name == "reload"
        )
        range_parser.add_argument("--last-day", type=parse_date, required=True)
    add_command("restate").add_argument(
        "--loaded-since", type=parse_date, required=True
    )
    discover_parser = add_command("discover")
    discover_parser.add_argument("table", help="its name in the catalog")
    discover_parser.add_argument(
        "--path", help="its ORC folder, if the catalog may lack the table"
    )
    follow_parser = add_command("follow", has_result=False)
    follow_parser.add_argument("name", choices=STREAMS)
    follow_parser.add_argument(
        "--every", help='such as "5 minutes"; by default catch up once and stop'
    )
    sql_parser = add_command("sql")
    sql_parser.add_argument("file")
    sql_parser.add_argument(
        "--parameter", action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        registries = {"run": JOBS, "report": REPORTS, "view": VIEWS, "follow": STREAMS}
        for command, registry in registries.items():
            for name, function in registry.items():
                print(f"{command} {name}: {function.__doc__.splitlines()[0]}")
        return

    config = Config.load(args.config)
    spark = build_session(f"footwatch {args.command}", config.spark)
    result_df = getattr(Commands(spark, config, args), args.command)()
    if result_df is not None and args.output:
        export_parquet(result_df, args.output)
    elif result_df is not None:
        result_df.show(truncate=40)

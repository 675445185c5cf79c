"""Output tables: daily tables overwritten by partition, and snapshots overwritten in full."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, concat_ws, to_json

from footwatch.functions.dates import DATE_PARTITION_SLICES, date_partition_values
from footwatch.session import default_settings
from footwatch.sources import catalog
from footwatch.sources.folders import Folder, new_scratch_path
from footwatch.sources.schemas import build_cast_exprs, to_ddl, quoted

# Writing many small partitions is bound by file-open overhead, not data volume, so spread the work
# across the cluster instead of coalescing it into one task. The file count is unchanged.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


@dataclass(frozen=True)
class TableLayout:
    """The name, schema and partition columns of a daily table.

    ``above`` and ``below`` list the partition columns that come before and after ``y=/m=/d=``.
    If ``cataloged`` is false, the table is not registered in the catalog and is read by path only.
    """

    name: str
    columns: dict[str, str]
    day_column: str
    above: tuple[str, ...] = ()
    below: tuple[str, ...] = ()
    cataloged: bool = True

    @property
    def folder_levels(self) -> tuple[str, ...]:
        return (*self.above, *DATE_PARTITION_SLICES, *self.below)

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(DATE_PARTITION_SLICES, "string")}


@dataclass(frozen=True)
class DailyTable:
    """A Snappy Parquet table partitioned by zero-padded ``y=/m=/d=``. Single writer only."""

    spark: SparkSession
    path: str
    layout: TableLayout
    catalog_name: str | None = None

    def read(self) -> DataFrame:
        """Read the whole table. Returns an empty DataFrame before the first write."""
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return self._scan(paths).select(*self.layout.columns)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given days, listing only the month partitions that contain them."""
        folder = Folder(self.spark, self.path)
        month_globs = sorted(
            {f"{self._above}y={day.year:04}/m={day.month:02}" for day in days}
        )
        df = self._scan(
            [path for pattern in month_globs for path in folder.find(pattern)]
        )
        day_filter = concat_ws("-", *DATE_PARTITION_SLICES).isin(
            [day.isoformat() for day in days]
        )
        return df.filter(day_filter).select(*self.layout.columns)

    def stored_days(self) -> list[date]:
        """Return the days that have a partition directory, oldest first, without reading data."""
        paths = Folder(self.spark, self.path).find(f"{self._above}y=*/m=*/d=*")
        matches = (re.search(r"y=(\d+)/m=(\d+)/d=(\d+)$", path) for path in paths)
        return sorted({date(*map(int, match.groups())) for match in matches if match})

    def replace_days(self, df: DataFrame) -> list[date]:
        """Overwrite and register the partitions present in ``df``, and return the days written.

        Rebalancing writes a small day as one file and splits a large day across many tasks.
        """
        layout, observation = self.layout, Observation()
        partition_key = array(
            *(col(name).cast("string") for name in layout.folder_levels)
        )
        writer = (
            df.selectExpr(*build_cast_exprs(layout.columns))
            .hint("rebalance", *layout.above, layout.day_column)
            .withColumns(date_partition_values(col(layout.day_column)))
            .observe(observation, to_json(collect_set(partition_key)).alias("folders"))
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy(*layout.folder_levels)
        )
        with default_settings(df.sparkSession, WRITE_SETTINGS):
            writer.parquet(self.path, "overwrite", compression="snappy")
        partition_values = json.loads(observation.get["folders"])
        partitions = [
            dict(zip(layout.folder_levels, values)) for values in partition_values
        ]
        self.register(partitions)
        return sorted(
            {
                date(*(int(spec[name]) for name in DATE_PARTITION_SLICES))
                for spec in partitions
            }
        )

    def register(self, partitions: Sequence[Mapping[str, str]] = ()) -> None:
        """Register the table and the given partitions in the catalog, if it has a catalog name.

        Full partition discovery runs only once, when the table is first added to the catalog.
        """
        name = self.catalog_name
        partition_cols = self.layout.folder_levels
        if name is None:
            return
        if not self.spark.catalog.tableExists(name):
            folder = Folder(self.spark, self.path)
            folder.create()
            catalog.create_table(
                self.spark,
                name,
                folder.uri(),
                self.layout.stored_columns,
                partition_cols,
            )
            self.spark.catalog.recoverPartitions(name)
        elif partitions:
            catalog.add_partitions(self.spark, name, partitions)

    @property
    def _above(self) -> str:
        return "".join(f"{name}=*/" for name in self.layout.above)

    def _scan(self, paths: list[str]) -> DataFrame:
        columns = self.layout.stored_columns
        if not paths:
            nulls = (
                f"CAST(NULL AS {dtype}) AS {quoted(name)}"
                for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
        return (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", self.path)
            .parquet(*paths)
        )


@dataclass(frozen=True)
class Snapshot:
    """An atomically published Gzip Parquet snapshot of the latest run's result.

    Versions alternate between the ``even`` and ``odd`` directories. A version is committed by
    writing an empty marker file with its number to ``_published``. Until then, readers see the
    previous version, and a snapshot that is already open stays readable throughout the next run.
    """

    spark: SparkSession
    path: str
    catalog_name: str | None = None

    def read(self) -> DataFrame:
        """Read the latest published version. Raises if none has been published."""
        version = self._latest_run()
        if not version:
            raise FileNotFoundError(f"no snapshot has been published at {self.path}")
        return self.spark.read.parquet(self._folder(version))

    def replace(self, df: DataFrame, folder_levels: Sequence[str] = ()) -> DataFrame:
        """Publish ``df`` as the new snapshot version and return the stored copy."""
        version = self._latest_run() + 1
        writer = (df.hint("rebalance", *folder_levels) if folder_levels else df).write
        writer.parquet(
            self._folder(version), "overwrite", list(folder_levels), compression="gzip"
        )
        if not Folder(self.spark, self._folder(version)).find("[^_]*"):
            # An empty partitioned write creates no data files, so readers could not infer a schema.
            df.limit(0).write.parquet(
                self._folder(version), "append", compression="gzip"
            )
        Folder(self.spark, self.path).mark(f"_published/{version}")
        if self.catalog_name is not None:
            uri = Folder(self.spark, self._folder(version)).uri()
            catalog.create_or_replace_view(self.spark, self.catalog_name, uri)
        return self.spark.read.schema(df.schema).parquet(self._folder(version))

    def _latest_run(self) -> int:
        markers = Folder(self.spark, self.path).find("_published/[0-9]*")
        return max((int(marker.rsplit("/", 1)[-1]) for marker in markers), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"


def export_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Snappy Parquet from the executors. Raises if the path already exists."""
    df.write.parquet(path, "errorifexists", compression="snappy")


@dataclass(frozen=True)
class Destination:
    """The root directory and optional catalog database for a job's output tables."""

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Destination:
        """Return a new, empty destination under the checkpoint directory, for a trial run."""
        return cls(
            spark, new_scratch_path(spark, "tables"), f"footwatch_{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def daily(self, layout: TableLayout) -> DailyTable:
        name = self.catalog_name(layout.name) if layout.cataloged else None
        return DailyTable(self.spark, self.path(layout.name), layout, name)

    def snapshot(self, name: str) -> Snapshot:
        return Snapshot(self.spark, self.path(name), self.catalog_name(name))

    def catalog_name(self, table: str) -> str | None:
        """Return a table's qualified name, creating the database if needed. None if it is unset."""
        if self.database is None:
            return None
        if not self.spark.catalog.databaseExists(self.database):
            catalog.create_database(
                self.spark, self.database, Folder(self.spark, self.root).uri()
            )
        return f"{self.database}.{table}"

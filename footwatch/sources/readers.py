"""Readers for source tables stored in files, catalog tables or JDBC databases."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr

from footwatch.functions.dates import DateFilter
from footwatch.session import run_concurrently
from footwatch.sources.catalog import discover_partitions
from footwatch.sources.folders import Folder
from footwatch.sources.schemas import SCHEMAS, to_ddl


@dataclass(frozen=True)
class Source(ABC):
    """Base class for a data source that supplies rows of a source table.

    Two mappings adapt deployment-specific naming. ``columns`` provides SQL expressions for declared
    columns that are missing or named differently in the source. ``values`` remaps a column's stored
    values, such as the log keys of the monitored jobs.
    """

    columns: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    values: Mapping[str, Mapping[str, str]] = field(default_factory=dict, kw_only=True)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the source using the declared schema of ``table``. Raises if a column is missing."""
        return self._conform(self.load(spark, SCHEMAS[table].columns), table)

    def _conform(self, df: DataFrame, table: str) -> DataFrame:
        if self.columns:
            df = df.withColumns({name: expr(sql) for name, sql in self.columns.items()})
        df = SCHEMAS[table].conform(df, table)
        for name, value_map in self.values.items():
            df = df.replace(dict(value_map), subset=[name])
        return df

    @abstractmethod
    def load(self, spark: SparkSession, declared_types: dict[str, str]) -> DataFrame:
        """Load the data with its source column names, using ``declared_types`` where possible."""


@dataclass(frozen=True)
class FileSource(Source):
    """Parquet or ORC files under a path."""

    path: str
    format: str = "parquet"

    def stream(
        self, spark: SparkSession, table: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the files as a stream, oldest first. The directory may initially be empty."""
        declared_types = SCHEMAS[table].columns
        try:
            schema = self.load(spark, declared_types).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            schema = to_ddl(declared_types)
        # By default, Spark skips new files last modified over a week before the newest file.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        # File streams require a directory or glob, so turn a single file's path into a glob.
        is_file = Folder(spark, self.path).is_file()
        path = f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        return self._conform(
            spark.readStream.load(path, self.format, schema, **options), table
        )

    def load(self, spark: SparkSession, declared_types: dict[str, str]) -> DataFrame:
        # With only the declared schema, Spark would fill missing columns with nulls. Infer the
        # column names from the files instead, and take only the types from the declared schema.
        inferred_df = spark.read.load(self.path, self.format)
        inferred_types = dict(inferred_df.dtypes)
        read_types = {
            name: (
                dtype
                if name in self.columns
                else declared_types.get(name.lower(), dtype)
            )
            for name, dtype in inferred_types.items()
        }
        if read_types == inferred_types:
            return inferred_df
        return spark.read.schema(to_ddl(read_types)).load(self.path, self.format)


@dataclass(frozen=True)
class CatalogSource(Source):
    """A catalog table. Set ``discover`` to register externally added partitions before reading."""

    table: str
    discover: bool = False

    def load(self, spark: SparkSession, declared_types: dict[str, str]) -> DataFrame:
        if self.discover:
            discover_partitions(spark, self.table)
        spark.catalog.refreshTable(self.table)
        return spark.table(self.table)


@dataclass(frozen=True)
class JdbcSource(Source):
    """A ``table`` or ``query`` read from a relational database over JDBC.

    Setting ``split_column`` (a numeric or date column, in the database's own syntax) divides the
    read into ``splits`` parallel range partitions. Rows where it is null go to the first partition.
    ``options`` are passed to Spark's JDBC reader. The options and URL may contain credentials, so
    both are excluded from the repr.
    """

    url: str = field(repr=False)
    table: str | None = None
    query: str | None = None
    split_column: str | None = None
    splits: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.table is None) == (self.query is None):
            raise ValueError("a database source needs either a table or a query")

    @property
    def relation(self) -> str:
        """The table name or aliased subquery to use in a FROM clause."""
        return self.table or f"({self.query}) source_query"

    def ask(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader(spark).load(query=query)

    def stored_names(self, spark: SparkSession, names: Iterable[str]) -> dict[str, str]:
        """Map declared columns to quoted database identifiers, omitting derived or missing ones."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        db_columns = self._reader(spark).load(dbtable=self.relation).columns
        identifiers = {
            name.lower(): dialect.quoteIdentifier(name) for name in db_columns
        }
        db_names = {
            name: self.columns.get(name, name).strip("`").lower() for name in names
        }
        return {
            name: identifiers[db_name]
            for name, db_name in db_names.items()
            if db_name in identifiers
        }

    def load(self, spark: SparkSession, declared_types: dict[str, str]) -> DataFrame:
        types = {
            name: dtype
            for name, dtype in declared_types.items()
            if name not in self.columns
        }
        return self._reader(spark).load(
            dbtable=self.relation, customSchema=to_ddl(types), **self._ranges(spark)
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.format("jdbc").options(url=self.url, **options)

    def _ranges(self, spark: SparkSession) -> dict[str, str]:
        """Return the options for a partitioned read, with bounds queried from the database."""
        column = self.split_column
        if column is None:
            return {}
        bounds_sql = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.relation}"
        lower_bound, upper_bound = self.ask(spark, bounds_sql).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.splits),
        }


# A directory with one ``<table>.parquet`` per table, or a mapping of table names to sources.
Location = str | Mapping[str, Source | Sequence[Source]]


class Sources:
    """Provides the source tables for a single run.

    Each table is opened lazily and its DataFrame is reused, so its files are listed once and every
    step of the run reads the same files.
    """

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self._location = location
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return the union of all sources configured for a table."""
        if table not in self._opened:
            dfs = [source.read(self.spark, table) for source in self.places(table)]
            self._opened.setdefault(table, reduce(DataFrame.unionByName, dfs))
        return self._opened[table]

    def tables(self, *names: str) -> list[DataFrame]:
        """Return several tables, listing their files and validating their schemas concurrently."""
        run_concurrently(
            self.spark, self.__getitem__, sorted(set(names) - set(self._opened))
        )
        return [self[name] for name in names]

    def reopened(self) -> Sources:
        """Return a fresh instance that picks up new or changed source data."""
        return Sources(self.spark, self._location)

    def within(self, table: str, days: DateFilter) -> DataFrame:
        """Return a fact table filtered to the given days."""
        return self[table].filter(SCHEMAS[table].within(days))

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a file stream. All of its sources must be file-based."""
        sources = self.places(table)
        if not all(isinstance(source, FileSource) for source in sources):
            raise ValueError(
                f"{table} can only be followed as a stream if it is kept in files"
            )
        streams = [
            source.stream(self.spark, table, files_per_batch) for source in sources
        ]
        return reduce(DataFrame.unionByName, streams)

    def places(self, table: str) -> Sequence[Source]:
        """Return the sources configured for a table."""
        if isinstance(self._location, str):
            return [get_file_source(self._location, table)]
        if table not in self._location:
            raise KeyError(f"no source is configured for {table}")
        sources = self._location[table]
        return [sources] if isinstance(sources, Source) else sources


def get_file_source(base_dir: str, table: str) -> FileSource:
    """Return the file source for ``<base_dir>/<table>.parquet``."""
    return FileSource(f"{base_dir.rstrip('/')}/{table}.parquet")

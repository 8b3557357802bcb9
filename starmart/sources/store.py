"""Versioned Parquet tables with atomic commits.

A job first *stages* rows by writing Parquet to a new folder that is not visible to readers. It then
*commits* by publishing a numbered JSON manifest that lists the folders of every table. As a result,
a failed job has no visible effect, several tables can be updated atomically, and earlier versions
stay readable. Files are never overwritten or deleted. A store assumes a single writer at a time.

    <root>/commits/00000001.json
    <root>/tables/<table>/<random name>/part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, lit
from pyspark.sql.types import StructField

from starmart.errors import ConcurrentWriteError, MissingTableError
from starmart.model.schema import Table
from starmart.sources.files import HadoopFolder
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import SourceFolder, Sources

_DESTINATION_COLUMN = "destination"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_LOG_SCHEMA = (
    "version bigint, load_date date, changes array<struct<"
    "table_name string, rows_added bigint, rows_changed bigint, rows_total bigint>>"
)

ProgressMarks = Mapping[str, int | str]


@dataclass(frozen=True)
class Segment:
    """The output folder of a single write, relative to the store root."""

    folder: str
    rows: int
    max_key: int = 0


@dataclass(frozen=True)
class TableState:
    """Table metadata as of one commit. ``marks`` track the progress of the jobs that write it."""

    schema: str
    version: int
    segments: tuple[Segment, ...] = ()
    last_key: int = 0
    marks: ProgressMarks = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(segment.rows for segment in self.segments)

    @property
    def load_date(self) -> date | None:
        iso_date = self.marks.get("load_date")
        return date.fromisoformat(iso_date) if iso_date else None


@dataclass(frozen=True)
class Change:
    """A staged write that overwrites or appends to a table when committed."""

    table: str
    schema: str
    segments: tuple[Segment, ...] = ()
    append: bool = False
    counts: Mapping[str, int] = field(default_factory=dict)
    marks: ProgressMarks = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(segment.rows for segment in self.segments)

    def appended(self) -> Change:
        return replace(self, append=True)

    def marked(self, **marks: int | str) -> Change:
        return replace(self, marks={**self.marks, **marks})


class TableStore(Mapping[str, DataFrame]):
    """A snapshot of the tables under one root, as of the version it opened or last committed."""

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = HadoopFolder(spark, f"{self.root}/commits")
        self.version = self._newest_version() if version is None else version
        self._tables = self._tables_at(self.version)

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared scratch folder for the application's lifetime."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def reopened(self, version: int | None = None) -> TableStore:
        """Reopen the store at its latest commit, or at an earlier ``version``."""
        return TableStore(self.spark, self.root, version)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def state(self, name: str) -> TableState:
        if name not in self._tables:
            raise MissingTableError(f"{self.root} has no table {name}")
        return self._tables[name]

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's Parquet folders, for external readers."""
        return self._paths(self.state(name).segments)

    def read(self, name: str) -> DataFrame:
        state = self.state(name)
        return self._scan(state.schema, state.segments)

    def read_after(self, name: str, key: str, after: int) -> DataFrame:
        """Read rows whose surrogate key exceeds ``after``, pruning older segments before listing."""
        state = self.state(name)
        newer_segments = [
            segment for segment in state.segments if segment.max_key > after
        ]
        return self._scan(state.schema, newer_segments).filter(col(key) > after)

    def read_staged(self, change: Change) -> DataFrame:
        """Read the rows of a staged change, for example to validate them before committing."""
        return self._scan(change.schema, change.segments)

    def snapshots(self, name: str) -> Iterator[TableStore]:
        """Yield a snapshot per commit that changed the table since its creation, newest first."""
        store = self
        while name in store:
            version = store.state(name).version
            yield self.reopened(version)
            store = self.reopened(version - 1)

    def log(self) -> DataFrame:
        """Return the commit log: rows added, rows changed and total rows per commit and table."""
        commits_df = self.spark.read.schema(_LOG_SCHEMA).json(self._commits.path)
        return commits_df.filter(col("version") <= self.version).select(
            "version", "load_date", inline("changes")
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self:
            self.read(name).createOrReplaceTempView(name)

    def stage(
        self,
        name: str,
        rows: DataFrame,
        *,
        columns: Sequence[str] | None = None,
        key: str | None = None,
        counts: Mapping[str, Column] | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> Change:
        """Write the ``columns`` of ``rows`` to a new, uncommitted segment of a table.

        The same pass computes the maximum surrogate ``key`` and the number of rows matching each
        condition in ``counts``. Rows are sorted within partitions by ``sort_by``. All appends to a
        table must use the same ``partition_by``.
        """
        folder = _new_segment_path(name)
        observed_df, observation = _observe_metrics(
            rows, key, {"rows": lit(True), **(counts or {})}
        )
        output_df = observed_df.select(*columns) if columns else observed_df
        if sort_by:
            output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
        writer = output_df.write.options(**(options or {})).partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{folder}")
        metrics = observation.get
        segments = _segments(folder, metrics["rows"], metrics.get("max_key"))
        return Change(name, _to_ddl(output_df.schema), segments, counts=metrics)

    def stage_routed(
        self,
        rows: DataFrame,
        destination: Column,
        columns: Mapping[str, Sequence[str]],
        *,
        key: str | None = None,
        counts: Mapping[str, Column] | None = None,
        sort_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> list[Change]:
        """Stage several tables in one pass, routing each row to the table named by ``destination``.

        ``columns`` maps each table to its columns. Changes are returned in the same order.
        """
        folder = _new_segment_path(next(iter(columns)))
        route_conditions = {name: col(_DESTINATION_COLUMN) == name for name in columns}
        routed_df = rows.withColumn(_DESTINATION_COLUMN, destination)
        observed_df, observation = _observe_metrics(
            routed_df, key, {**route_conditions, **(counts or {})}
        )
        output_columns = dict.fromkeys(
            column for names in columns.values() for column in names
        )
        output_df = observed_df.select(*output_columns, _DESTINATION_COLUMN)
        if sort_by:
            output_df = output_df.sortWithinPartitions(_DESTINATION_COLUMN, *sort_by)
        writer = output_df.write.partitionBy(_DESTINATION_COLUMN)
        with _allow_concurrent_writers(rows.sparkSession, len(columns)):
            writer.options(**(options or {})).parquet(f"{self.root}/{folder}")
        metrics, schema = observation.get, rows.schema
        return [
            Change(
                name,
                _to_ddl(schema[column] for column in names),
                _segments(
                    f"{folder}/{_DESTINATION_COLUMN}={name}",
                    metrics[name],
                    metrics.get("max_key"),
                ),
                counts=metrics,
            )
            for name, names in columns.items()
        ]

    def unchanged(self, name: str) -> Change:
        """Return an empty append, used to update progress marks or to log a no-op load."""
        return Change(name, self.state(name).schema, append=True)

    def commit(self, *changes: Change, load_date: date | None = None) -> None:
        """Commit all changes atomically."""
        tables, log_entries = dict(self._tables), []
        load_date_mark = {"load_date": load_date.isoformat()} if load_date else {}
        for change in changes:
            old_state = tables.get(change.table) or TableState(
                change.schema, self.version
            )
            if change.append and change.schema != old_state.schema:
                raise ValueError(
                    f"cannot append ({change.schema}) to ({old_state.schema})"
                )
            new_state = tables[change.table] = TableState(
                change.schema,
                self.version + 1,
                (old_state.segments if change.append else ()) + change.segments,
                max(
                    [
                        old_state.last_key,
                        *(segment.max_key for segment in change.segments),
                    ]
                ),
                {**old_state.marks, **change.marks, **load_date_mark},
            )
            log_entries.append(
                {
                    "table_name": change.table,
                    "rows_added": new_state.rows - old_state.rows,
                    "rows_changed": change.counts.get("rows_changed", 0),
                    "rows_total": new_state.rows,
                }
            )
        self._publish(tables, {**load_date_mark, "changes": log_entries})

    def create(self, *tables: Table) -> None:
        """Create an empty table for each definition, unless it already exists."""
        missing_tables = [table for table in tables if table.name not in self]
        if missing_tables:
            self.commit(
                *(Change(table.name, _to_ddl(table.schema)) for table in missing_tables)
            )

    def drop(self, *names: str) -> None:
        """Drop the named tables if they exist. Their data files are not deleted."""
        remaining_tables = {
            name: state for name, state in self._tables.items() if name not in names
        }
        if len(remaining_tables) < len(self._tables):
            self._publish(remaining_tables, {"changes": []})

    def _publish(self, tables: dict[str, TableState], commit_info: dict) -> None:
        version = self.version + 1
        manifest = {name: asdict(state) for name, state in tables.items()}
        content = json.dumps({"version": version, **commit_info, "tables": manifest})
        try:
            self._commits.publish_text(_commit_file_name(version), content)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has a version {version}"
            ) from error
        self.version, self._tables = version, tables

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, without listing all commits.

        This relies on version numbers being contiguous.
        """

        def is_missing(version: int) -> bool:
            return not self._commits.exists(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _tables_at(self, version: int) -> dict[str, TableState]:
        if version == 0:
            return {}
        manifest = json.loads(self._commits.read_text(_commit_file_name(version)))[
            "tables"
        ]
        for state in manifest.values():
            state["segments"] = tuple(
                Segment(**segment) for segment in state["segments"]
            )
        return {name: TableState(**state) for name, state in manifest.items()}

    def _paths(self, segments: Iterable[Segment]) -> list[str]:
        return [f"{self.root}/{segment.folder}" for segment in segments]

    def _scan(self, schema: str, segments: Sequence[Segment]) -> DataFrame:
        # Each segment of a partitioned table has its own partitions, with no common base path.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*self._paths(segments))
        # An always-false filter lets the optimizer eliminate joins during the initial load.
        return df if segments else df.filter("false")


def open_sources(spark: SparkSession, folder: str) -> Sources:
    """Open the input tables from a table store, or from plain Parquet if there are no commits."""
    store = TableStore(spark, folder)
    return store if store.version else SourceFolder(spark, folder)


@contextmanager
def _allow_concurrent_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Allow ``count`` concurrent file writers per task, unless the session already sets a limit.

    By default, or once the limit is reached, Spark sorts a task's rows by output partition.
    """
    if spark.conf.get(_MAX_WRITERS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_MAX_WRITERS_SETTING, count + 1)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_SETTING)


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _new_segment_path(table_name: str) -> str:
    return f"tables/{table_name}/{uuid.uuid4().hex}"


def _to_ddl(columns: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in columns
    )


def _segments(folder: str, rows: int, max_key: int | None) -> tuple[Segment, ...]:
    return (Segment(folder, rows, max_key or 0),) if rows else ()


def _observe_metrics(
    rows: DataFrame, key: str | None, conditions: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    if key:
        metrics.append(F.max(key).alias("max_key"))
    return rows.observe(observation, *metrics), observation

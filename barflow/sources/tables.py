"""Parquet tables in the Spark catalog with atomic commits.

Plain Parquet has no transactions, so both table types write new files to a new location and then
commit them with a single catalog statement. If a job fails midway, readers still see the previous
state of the table. Concurrent writers to the same table are not supported.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from barflow.cluster import observe_metrics, get_shared_dir
from barflow.errors import TableError
from barflow.operators.skew import (
    MIN_BUCKETS,
    KeyCensus,
    rebalance_for_partitioned_write,
    repartition_for_bucketed_write,
)

# Spark splits scans by size in bytes, and duplicate rows compress to almost nothing, so cap the rows per file.
MAX_ROWS_PER_FILE = 4_000_000

_VERSION_SUFFIX_PATTERN = r"__v\d{20}_[0-9a-f]{4}"
_MARKS_PROPERTY = "barflow.marks"
_QUERY_PROPERTY = "barflow.query"
_SELECT_ALL_SQL = "SELECT * FROM {version}"


def _normalise_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise TableError(
            f"{name!r} is no valid name: use a letter, then letters, digits and underscores"
        )
    return name.lower()


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _resolve_location(path: str) -> str:
    """Build an absolute LOCATION clause, as the catalog resolves relative paths against its own directory."""
    return f"LOCATION {_quote_literal(path if urlsplit(path).scheme else os.path.abspath(path))}"


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _bucketing_clause(n_buckets: int, key: str) -> str:
    return f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"


def _describe(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def get_bucket_count(spark: SparkSession, name: str) -> int:
    """Return the table's bucket count, or 0 if it is not bucketed or does not exist."""
    return (
        int(_describe(spark, name).get("num_buckets", 0))
        if spark.catalog.tableExists(name)
        else 0
    )


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance the output of a selective filter to avoid writing one small file per task."""
    return rows.hint("rebalance")


@dataclass(frozen=True)
class UnpublishedVersion:
    """A table version that is written but not yet visible to readers, and the version it will replace."""

    name: str
    rows: DataFrame
    replaces: str | None


class VersionedTable:
    """A table whose schema and rows are replaced atomically.

    Each version is a separate table, and `name` is a view over the current one. Old versions written
    by this instance are dropped as new ones are published. Versions from earlier runs are never deleted:
    `retired_versions` lists them so that callers can apply their own retention policy.

    With `bucket_key`, rows are bucketed and sorted by that column, so joins on it can avoid
    shuffling the table. With `partition_key`, the table is partitioned by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        bucket_key: str | None = None,
        partition_key: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.bucket_key = bucket_key
        self.partition_key = partition_key
        self._written: list[str] = []

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Return the current version. The DataFrame stays pinned to it even if a new version is published."""
        return self.spark.table(self.name)

    def version(self) -> str | None:
        """Return the name of the view's backing table, or None if the view does not exist yet."""
        if not self.exists():
            return None
        view_text = _describe(self.spark, self.name).get("view_text", "")
        version_match = re.search(
            re.escape(self.name) + _VERSION_SUFFIX_PATTERN, view_text
        )
        if not version_match:
            raise TableError(
                f"{self.name} was made by something else; adopt its files under another name"
            )
        return version_match.group()

    def query(self) -> str:
        """Return the view query, with a `{version}` placeholder for the backing table's name."""
        return re.sub(
            re.escape(self.name) + _VERSION_SUFFIX_PATTERN,
            "{version}",
            _describe(self.spark, self.name)["view_text"],
        )

    def marks(self) -> dict:
        """Return the commit metadata published with the current version, such as the last batch applied."""
        return self._marks_of(self.version())

    def create_if_absent(self, schema: StructType) -> bool:
        """Create an empty table if it does not exist. Return whether it was created."""
        if self.version():
            return False
        version = self._new_version_name()
        bucketing_ddl = (
            _bucketing_clause(MIN_BUCKETS, self.bucket_key) if self.bucket_key else ""
        )
        self.spark.sql(
            f"CREATE TABLE {version} ({_columns_ddl(schema)}) USING parquet {bucketing_ddl}"
        )
        self._written.append(version)
        self._point_at(version, _SELECT_ALL_SQL)
        return True

    def adopt(self, path: str, schema: StructType) -> "VersionedTable":
        """Register existing Parquet files as the first version. The files are never copied or modified."""
        if self.exists():
            raise TableError(f"{self.name} exists already")
        # Read the path first to fail fast if it is missing; CREATE TABLE would just produce an empty table.
        columns = _columns_ddl(self.spark.read.schema(schema).parquet(path).schema)
        version = self._new_version_name()
        self.spark.sql(
            f"CREATE TABLE {version} ({columns}) USING parquet {_resolve_location(path)}"
        )
        self._point_at(version, _SELECT_ALL_SQL)
        return self

    def draft(
        self, rows: DataFrame, census: KeyCensus | None = None
    ) -> UnpublishedVersion:
        """Write `rows` as an unpublished version that can be validated before it is published.

        Bucketed tables are sized from the key statistics in `census`. If `rows` is expensive to compute,
        pass statistics collected from its inputs.
        """
        current_version = self.version()
        new_version = self._new_version_name()
        if self.bucket_key:
            census = census or KeyCensus.of(rows, on=[self.bucket_key])
            writer = repartition_for_bucketed_write(
                rows, census.n_buckets, census
            ).write
            writer = writer.bucketBy(census.n_buckets, self.bucket_key).sortBy(
                self.bucket_key
            )
        elif self.partition_key:
            writer = rebalance_for_partitioned_write(
                rows, self.partition_key
            ).write.partitionBy(self.partition_key)
        else:
            writer = rows.write
        writer.format("parquet").option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        ).saveAsTable(new_version)
        self._written.append(new_version)
        return UnpublishedVersion(
            new_version, self.spark.table(new_version), current_version
        )

    def publish(
        self, draft: UnpublishedVersion, query: str = _SELECT_ALL_SQL, **marks
    ) -> None:
        """Commit a draft as the current version, using `query` as the view query.

        The metadata in `marks` is committed atomically with the rows and inherited by later versions.
        Write conflict detection is best effort: two jobs that publish simultaneously can both pass the check.
        """
        if self.version() != draft.replaces:
            raise TableError(
                f"another job changed {self.name} in the meantime; run this one again"
            )
        if marks := self._marks_of(draft.replaces) | marks:
            self._set_property(draft.name, _MARKS_PROPERTY, json.dumps(marks))
        self._point_at(draft.name, query)
        # Retain the previous version, since in-flight queries may still be reading it.
        self._drop_written(keep=(draft.name, draft.replaces))

    def show_through(self, query: str) -> None:
        """Replace the view query without changing the current version."""
        self._point_at(self.version(), query)

    def replace(
        self, rows: DataFrame, census: KeyCensus | None = None, **marks
    ) -> DataFrame:
        """Atomically replace the schema and rows, and return the updated table."""
        self.publish(self.draft(rows, census), **marks)
        return self.read()

    def append(self, rows: DataFrame, census: KeyCensus | None = None) -> None:
        """Append rows to the current version without rewriting it, matching columns by name.

        Unlike `replace`, this is neither atomic nor idempotent: readers can see a partial append, and a retry
        duplicates rows. Falls back to a full rewrite if the table uses adopted files (which are read-only), or if
        its view hides columns (which new rows could not populate) or overlays later writes (which could mask new rows).
        """
        version = self.version()
        table_info = _describe(self.spark, version)
        stored_columns = [column["name"] for column in table_info["columns"]]
        if (
            table_info["type"] != "MANAGED"
            or set(stored_columns) != set(self.read().columns)
            or "{version}_" in self.query()
        ):
            self.replace(self.read().unionByName(rows))
            return
        rows = rows.select(*stored_columns)
        if "num_buckets" in table_info:
            census = census or KeyCensus.of(rows, on=table_info["bucket_columns"])
            rows = repartition_for_bucketed_write(
                rows, int(table_info["num_buckets"]), census
            )
        rows.write.insertInto(version)
        self.spark.catalog.refreshTable(version)

    def drop(self) -> None:
        """Drop the view, if it exists, and the versions written by this instance."""
        if self.version():
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self._drop_written(keep=())

    def restore(self, version: str) -> None:
        """Roll back to a retired version, including its commit metadata and its most recent view query."""
        if version not in self.retired_versions():
            raise TableError(f"{version} is no retired version of {self.name}")
        self._point_at(
            version, self._properties_of(version).get(_QUERY_PROPERTY, _SELECT_ALL_SQL)
        )

    def retired_versions(self) -> list[str]:
        """List all stored versions except the current one, oldest first. Each name includes its write timestamp."""
        database, table = self.name.split(".")
        table_names = (
            f"{database}.{row.tableName}"
            for row in self.spark.sql(f"SHOW TABLES IN {database}").collect()
        )
        pattern = re.escape(self.name) + _VERSION_SUFFIX_PATTERN
        return sorted(
            {name for name in table_names if re.fullmatch(pattern, name)}
            - {self.version()}
        )

    def _new_version_name(self) -> str:
        return f"{self.name}__v{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid4().hex[:4]}"

    def _properties_of(self, version: str | None) -> dict:
        return (
            _describe(self.spark, version).get("table_properties", {})
            if version
            else {}
        )

    def _set_property(self, version: str, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {version} SET TBLPROPERTIES ('{name}' = {_quote_literal(value)})"
        )

    def _marks_of(self, version: str | None) -> dict:
        return json.loads(self._properties_of(version).get(_MARKS_PROPERTY, "{}"))

    def _point_at(self, version: str, query: str) -> None:
        if query != _SELECT_ALL_SQL:
            self._set_property(version, _QUERY_PROPERTY, query)
        # CREATE OR REPLACE VIEW would briefly drop the view; ALTER VIEW does not.
        ddl_command = "ALTER" if self.exists() else "CREATE"
        self.spark.sql(
            f"{ddl_command} VIEW {self.name} AS {query.format(version=version)}"
        )

    def _drop_written(self, keep: tuple) -> None:
        for version in [version for version in self._written if version not in keep]:
            self.spark.sql(f"DROP TABLE IF EXISTS {version}")
            self._written.remove(version)


class AppendOnlyTable:
    """An append-only table of named parts, each committed atomically and at most once.

    Naming a part after the batch or job that produced it makes retries idempotent. The name is stored in
    the `part` partition column. With `run_key`, a non-null integer column, each part is subpartitioned by
    that column to enable partition pruning, and empty parts are not recorded.
    With `sections`, each part is instead subpartitioned by these values of the `section` column. With
    `buckets`, a (count, column) pair, each part is bucketed and sorted by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        run_key: str | None = None,
        sections: Sequence[str] = (),
        buckets: tuple[int, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.run_key = run_key
        self.sections = sections
        self.buckets = buckets
        self._folders_by = list(
            filter(None, ["part", "section" if sections else run_key])
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_part(self, part: str) -> DataFrame:
        return self.read().filter(col("part") == part).drop("part")

    def create_if_absent(self, schema: StructType) -> None:
        columns = f"{_columns_ddl(schema)}, part STRING{', section STRING' if self.sections else ''}"
        layout = f"PARTITIONED BY ({', '.join(self._folders_by)}) {_bucketing_clause(*self.buckets) if self.buckets else ''}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {layout}"
        )

    def last_part(self, prefix: str = "") -> str:
        """Return the lexicographically last part name starting with `prefix`, or an empty string if there is none."""
        if not self.exists():
            return ""
        partition_filter = (
            f"PARTITION (section = {_quote_literal(self.sections[0])})"
            if self.sections
            else ""
        )
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {partition_filter}"
        ).collect()
        part_names = (
            unquote(path.split("/")[0].removeprefix("part=")) for (path,) in partitions
        )
        return max((name for name in part_names if name.startswith(prefix)), default="")

    def runs(self) -> set[int]:
        """Return the distinct `run_key` values from partition metadata, without scanning data files."""
        partitions = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.exists()
            else []
        )
        return {int(path.rpartition("=")[2]) for (path,) in partitions}

    def has(self, part: str) -> bool:
        if not self.exists():
            return False
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {self.name} PARTITION (part = {_quote_literal(part)})"
            ).collect()
        )

    def add(self, part: str, rows: DataFrame) -> None:
        """Append `rows` under the name `part`. Do nothing if that part already exists."""
        if self.has(part):
            return
        self.create_if_absent(rows.schema)
        output_dir = self.new_folder()
        rows = rows.repartition(*self.buckets) if self.buckets else rows
        if self.run_key:
            rows, observation = observe_metrics(rows, runs=collect_set(self.run_key))
            self._write(rows, output_dir, [self.run_key])
            self.publish(part, output_dir, observation.get["runs"])
        else:
            self._write(rows, output_dir, [])
            self.publish(part, output_dir)

    def new_folder(self) -> str:
        return f"{_describe(self.spark, self.name)['location']}/{uuid4().hex}"

    def write_parts(self, rows: DataFrame, output_dir: str) -> None:
        """Write multiple parts in one job, each to `<output_dir>/part=<name>`, without publishing them."""
        self._write(rows, output_dir, self._folders_by)

    def publish(self, part: str, part_dir: str, runs: Sequence[int] = ()) -> None:
        """Commit a part by registering its partitions in a single catalog statement."""
        part_spec = f"part = {_quote_literal(part)}"
        leaf_column = self._folders_by[-1]
        partitions = [f"PARTITION ({part_spec}) {_resolve_location(part_dir)}"]
        if leaf_column != "part":
            partitions = [
                f"PARTITION ({part_spec}, {leaf_column} = {value!r}) {_resolve_location(f'{part_dir}/{leaf_column}={value}')}"
                for value in self.sections or runs
            ]
        if partitions:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(partitions)}")

    def _write(
        self, rows: DataFrame, output_dir: str, partition_columns: list[str]
    ) -> None:
        writer = rows.write.partitionBy(*partition_columns).option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        if not self.buckets:
            writer.mode("append").parquet(output_dir)
            return
        # Bucketed writes require a table, so use a temporary external one. Dropping it leaves the files in place.
        temp_table = f"{self.name}_{uuid4().hex[:8]}"
        writer.bucketBy(*self.buckets).sortBy(self.buckets[1]).saveAsTable(
            temp_table, "parquet", path=output_dir
        )
        self.spark.sql(f"DROP TABLE {temp_table}")


class Warehouse:
    """A catalog database that holds the jobs' tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _normalise_identifier(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {_resolve_location(location) if location else ''}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty database in the cluster's shared directory, to isolate a run from existing data."""
        database = f"barflow_{uuid4().hex[:16]}"
        return cls(spark, database, f"{get_shared_dir(spark)}/{database}")

    def table(
        self, name: str, bucket_key: str | None = None, partition_key: str | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.database}.{_normalise_identifier(name)}",
            bucket_key,
            partition_key,
        )

    def append_only(self, name: str, **layout) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.database}.{_normalise_identifier(name)}", **layout
        )

    def view(self, name: str, query: str) -> str:
        """Create a view if it does not exist, and return its qualified name."""
        view_name = f"{self.database}.{_normalise_identifier(name)}"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {query}")
        return view_name

    def folder(self, name: str) -> str:
        """Return a path under the database location, for streaming checkpoints and exported files."""
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        return f"{location.rstrip('/')}/{_normalise_identifier(name)}"

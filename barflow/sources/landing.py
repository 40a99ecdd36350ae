"""Incremental discovery of pending files in a landing directory, using a ledger of ingested files.

File names and timestamps do not show when a file became visible, so the ledger is the only source of truth. A file
is identified by its path, size and modification time, so a replaced file counts as new. Fully ingested files are
not reopened.

A file that cannot be read in full (truncated, corrupt or with an incompatible schema) is marked as damaged and
skipped. It is left in place and rechecked on each run, so a transient storage failure only delays its rows.
"""

import logging
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, when
from pyspark.sql.types import StructType

from barflow.operators.bars import union_bars

log = logging.getLogger(__name__)

WAITING = "waiting"
PARTLY_TAKEN = "partly_taken"
TAKEN = "taken"
DAMAGED = "damaged"

_FULLY_INGESTED_STEP = date.max.toordinal()
_FILE_ID_EXPR = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"
_LEDGER_ENTRY_SCHEMA = pa.schema(
    [("file", pa.string()), ("action", pa.string()), ("step", pa.int64())]
)
# An empty Parquet file contains only its schema, so larger files are assumed not to be empty.
_MAX_EMPTY_FILE_BYTES = 1 << 16


@dataclass(frozen=True)
class LandingBatch:
    """The pending `rows`, and the `entries` to append to the ledger once those rows are ingested."""

    rows: DataFrame
    entries: DataFrame


def landed_after(day: date) -> Column:
    return col("landed_at") > lit(datetime.combine(day, time.max).isoformat()).cast(
        "timestamp_ntz"
    )


def landed_by(day: date) -> Column:
    """Match rows that landed by the end of `day`. A null `landed_at` counts as already landed."""
    return ~landed_after(day) | col("landed_at").isNull()


def list_file_states(landing_dir: str, ledger: DataFrame) -> DataFrame:
    """Recursively list the files in `landing_dir` with `path`, `length` and ledger `state`, without opening them.

    Each ledger entry has a `file` and a `step`, the ordinal of the last day ingested from that file. The maximum
    `step` per file is returned as `taken_through`. An entry's `action` records whether the file was found damaged.
    """
    listing = (
        ledger.sparkSession.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    ledger_state = ledger.groupBy("file").agg(
        F.max("step").alias("taken_through"), max_by("action", "part").alias("action")
    )
    files = listing.selectExpr("path", "length", f"{_FILE_ID_EXPR} AS file").join(
        ledger_state, "file", "left"
    )
    ingested_through = coalesce("taken_through", lit(0))
    progress = (
        when(ingested_through == _FULLY_INGESTED_STEP, TAKEN)
        .when(ingested_through > 0, PARTLY_TAKEN)
        .otherwise(WAITING)
    )
    state = coalesce("action", progress).alias("state")
    return files.select(
        "path", "length", state, "file", ingested_through.alias("taken_through")
    )


def find_pending_batch(
    landing_dir: str,
    schema: StructType,
    ledger: DataFrame,
    day: date = date.max,
    inspect: bool = False,
    max_files: int | None = None,
) -> LandingBatch | None:
    """Find the rows under `landing_dir` that landed by the end of `day` and are not yet covered by the `ledger`.

    A file that also contains later rows is reread by a later batch for those rows only. Only the metadata of
    pending files is collected to the driver. Returns None if there is nothing to ingest or record. `max_files`
    limits the batch to the first files in path order, and defers known damaged files until no others are pending.

    New files are not validated by default, which saves a scan. If reading the rows then fails (see
    `is_read_failure`), retry with `inspect=True`. The returned rows are always read in strict mode, so none
    are silently dropped.
    """
    spark = ledger.sparkSession
    pending_files = list_file_states(landing_dir, ledger).filter(
        col("taken_through") < day.toordinal()
    )
    first_files = (
        pending_files.filter(col("state") != DAMAGED).orderBy("path").head(max_files)
        if max_files
        else []
    )
    pending_files = first_files or pending_files.collect()
    reader = _LandingFileReader(spark, landing_dir, schema)
    damaged_files = reader.damaged(
        [file for file in pending_files if inspect or file.state == DAMAGED]
    )
    if damaged_files:
        log.warning(
            "passing over %d damaged files in %s, such as %s",
            len(damaged_files),
            landing_dir,
            min(damaged_files).path,
        )

    valid_files_by_step = defaultdict(list)
    entries = []
    for file in pending_files:
        if file not in damaged_files:
            valid_files_by_step[file.taken_through].append(file)
            entries.append({"file": file.file, "step": _FULLY_INGESTED_STEP})
        elif file.state != DAMAGED:
            entries.append(
                {"file": file.file, "step": file.taken_through, "action": DAMAGED}
            )
    if not entries:
        return None
    entries = spark.createDataFrame(pa.Table.from_pylist(entries, _LEDGER_ENTRY_SCHEMA))
    if not valid_files_by_step:
        return LandingBatch(spark.createDataFrame([], schema), entries)

    rows = union_bars(
        reader.read(files).filter(
            landed_after(date.fromordinal(ingested_through))
            if ingested_through
            else lit(True)
        )
        for ingested_through, files in valid_files_by_step.items()
    )
    partial_files = (
        rows.filter(landed_after(day))
        .select("file", lit(day.toordinal()).alias("reached"))
        .distinct()
    )
    step = coalesce("reached", "step").alias("step")
    entries = entries.join(partial_files, "file", "left").select("file", "action", step)
    return LandingBatch(rows.filter(landed_by(day)).drop("file"), entries)


def read_landed(landing_dir: str, schema: StructType, ledger: DataFrame) -> DataFrame:
    """Read all files under `landing_dir`, whether ingested or not, except those marked as damaged."""
    spark = ledger.sparkSession
    valid_paths = (
        list_file_states(landing_dir, ledger)
        .filter(col("state") != DAMAGED)
        .select("path")
    )
    files = valid_paths.collect()
    return (
        _LandingFileReader(spark, landing_dir, schema).read(files).drop("file")
        if files
        else spark.createDataFrame([], schema)
    )


def is_read_failure(error: Exception) -> bool:
    """Check for a Spark file read error. Matches on the message, since the wrapping exception varies by job type."""
    return "FAILED_READ_FILE" in str(error)


@dataclass(frozen=True)
class _LandingFileReader:
    """Reads and validates the files of one landing directory, given as rows from `list_file_states`."""

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self, files: list[Row], lenient: bool = False) -> DataFrame:
        """Read `files` and add a `file` ID column. If `lenient`, silently stop reading each file at its first error."""
        reader = self.spark.read.schema(self.schema).options(
            ignoreCorruptFiles=lenient, ignoreMissingFiles=lenient
        )
        if any(f"/{name}=" in files[0].path for name in self.schema.names):
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*_to_glob_patterns(files)).withColumn(
            "file", expr(_FILE_ID_EXPR)
        )

    def damaged(self, files: list[Row]) -> set[Row]:
        """Return the files that have no valid footer or yield fewer rows than the footer declares."""
        if not files:
            return set()
        by_file = self.read(files, lenient=True).groupBy("file")
        footer_counts = dict(by_file.count().collect())
        # A plain count only reads the footers. The hash forces Spark to decode every value.
        decoded_counts = {
            row[0]: row[1]
            for row in by_file.agg(
                count("*"), F.max(F.hash(*self.schema.names))
            ).collect()
        }
        empty_files = self._empty(
            [file for file in files if file.file not in footer_counts]
        )
        return {
            file
            for file in files
            if decoded_counts.get(file.file, 0) != footer_counts.get(file.file)
        } - empty_files

    def _empty(self, files: list[Row]) -> set[Row]:
        """Return the files that are valid but empty, as opposed to unreadable."""

        def has_no_rows(content: pa.BinaryScalar) -> bool:
            try:
                return (
                    pq.read_metadata(pa.BufferReader(content.as_buffer())).num_rows == 0
                )
            except (pa.ArrowException, OSError):
                return False

        def select_empty_files(batches):
            for batch in batches:
                yield batch.select(["file"]).filter(
                    pa.array(map(has_no_rows, batch["content"]), pa.bool_())
                )

        small_files = {
            file.file: file for file in files if file.length <= _MAX_EMPTY_FILE_BYTES
        }
        if not small_files:
            return set()
        contents = self.spark.read.format("binaryFile").load(
            _to_glob_patterns(list(small_files.values()))
        )
        empty_file_ids = contents.selectExpr(
            f"{_FILE_ID_EXPR} AS file", "content"
        ).mapInArrow(select_empty_files, "file string")
        return {
            small_files[file_id]
            for (file_id,) in empty_file_ids.collect()
            if file_id in small_files
        }


def _to_glob_patterns(files: list[Row]) -> list[str]:
    """Return the file paths with glob metacharacters escaped, since Spark treats paths as glob patterns."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]

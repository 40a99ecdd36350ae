"""The set of tables that a load reads and writes."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from barflow.schemas import DATASET_SCHEMAS, JOURNAL_SECTIONS, KEY_COLUMN
from barflow.sources.datasets import dataset_path
from barflow.sources.tables import AppendOnlyTable, VersionedTable, Warehouse


@dataclass(frozen=True)
class LoadTables:
    """A history table, its staging table, and the append-only log tables for both."""

    warehouse: Warehouse
    history: VersionedTable
    stage: VersionedTable
    failed_requests: AppendOnlyTable
    quarantine: AppendOnlyTable
    run_reports: AppendOnlyTable
    received_bars: AppendOnlyTable
    received_failures: AppendOnlyTable
    changes: AppendOnlyTable

    @classmethod
    def named(
        cls, warehouse: Warehouse, history: str = "price_history", stage: str = "stage"
    ) -> "LoadTables":
        """Build the table set from the history and staging table names, which prefix the other table names."""
        return cls(
            warehouse=warehouse,
            history=warehouse.table(history, bucket_key=KEY_COLUMN),
            stage=warehouse.table(stage),
            failed_requests=warehouse.append_only(f"{stage}_failed_requests"),
            quarantine=warehouse.append_only(f"{stage}_quarantine"),
            run_reports=warehouse.append_only(f"{history}_run_reports"),
            received_bars=warehouse.append_only(
                f"{history}_received_bars", run_key="snapshot_id"
            ),
            received_failures=warehouse.append_only(
                f"{history}_received_failures", run_key="snapshot_id"
            ),
            changes=warehouse.append_only(
                f"{history}_changes", sections=JOURNAL_SECTIONS
            ),
        )

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        data_dir: str,
        history: bool = False,
        stage: bool = False,
    ) -> "LoadTables":
        """Create scratch tables, optionally seeded from the history or stage in `data_dir`, which is not modified."""
        tables = cls.named(Warehouse.scratch(spark))
        if history:
            tables.history.adopt(
                dataset_path(data_dir, "price_history"),
                DATASET_SCHEMAS["price_history"],
            )
        if stage:
            tables.stage.adopt(
                dataset_path(data_dir, "staged_bars"), DATASET_SCHEMAS["staged_bars"]
            )
        return tables

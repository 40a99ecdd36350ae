"""Repair invalid stored bars that have an unambiguous fix, and quarantine the other invalid ones.

The API occasionally sends a date label in another format, negated or swapped prices, a close in cents, or a
volume with separators. These values all satisfy the history schema but corrupt downstream analysis.
Repairs are applied row by row, so the only shuffle is the one required by the history table's layout.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from barflow.functions.bars import bar_key, midpoint
from barflow.functions.labels import label_date
from barflow.functions.numbers import to_finite, to_volume
from barflow.operators.skew import KeyCensus
from barflow.plans.changes import ChangeLog
from barflow.plans.tables import LoadTables
from barflow.schemas import HISTORY_SCHEMA, KEY_COLUMN
from barflow.sources.tables import AppendOnlyTable, rebalance_for_write

log = logging.getLogger(__name__)

REPAIRED, QUARANTINED = "repaired", "quarantined"


def is_plausible_bar() -> Column:
    """Return a non-null boolean column that is true when a history row passes the plausibility checks.

    The label must be a `yyyy-MM-dd` date, prices must be finite and positive, open and close must be between
    low and high, and the volume must have 1 to 15 digits.
    """
    low = _parse_finite_column("low")
    high = _parse_finite_column("high")
    is_parseable = (
        label_date(col("week_from")).isNotNull() & to_volume(col("volume")).isNotNull()
    )
    is_in_range = (
        (low > 0) & col("open").between(low, high) & col("close").between(low, high)
    )
    return (is_parseable & is_in_range).eqNullSafe(True)


def repair_bars(history: DataFrame) -> DataFrame:
    """Return each invalid row with its original values, the names of the `fixes` applied, and its `outcome`.

    If the fixes make the row valid, `repaired` holds its new label and numeric values, and `stored` holds its new
    history row, with the digits of high and low preserved and the midpoint and key recomputed. Otherwise both are null.
    """
    invalid_rows = history.filter(~is_plausible_bar()).select(
        *HISTORY_SCHEMA.names,
        struct(*HISTORY_SCHEMA.names).alias("original"),
        lit([]).cast("array<string>").alias("fixes"),
    )
    for rule_name, (condition, replacements) in _build_repair_rules().items():
        updates = replacements | {"fixes": array_append("fixes", rule_name)}
        invalid_rows = invalid_rows.withColumn("applies", condition).withColumns(
            {
                column: when(col("applies"), value).otherwise(col(column))
                for column, value in updates.items()
            }
        )

    open_price = col("open")
    close_price = col("close")
    # The rounded midpoint can overflow for large prices, and the history does not allow a null here.
    avg_price = coalesce(
        midpoint(open_price, close_price).cast("double"),
        open_price / 2 + close_price / 2,
    )
    repaired_values = struct(
        col("week_from").alias("label"),
        open_price,
        _parse_finite_column("high").alias("high"),
        _parse_finite_column("low").alias("low"),
        close_price,
        to_volume(col("volume")).alias("volume"),
    )
    return invalid_rows.withColumns(
        {"avg": avg_price, KEY_COLUMN: bar_key(), "mended": is_plausible_bar()}
    ).select(
        "original.*",
        "fixes",
        when(col("mended"), REPAIRED).otherwise(QUARANTINED).alias("outcome"),
        when(col("mended"), repaired_values).alias("repaired"),
        when(col("mended"), struct(*HISTORY_SCHEMA.names)).alias("stored"),
    )


def repair_history(tables: LoadTables, repairs: AppendOnlyTable) -> DataFrame:
    """Log invalid rows to `repairs`, rewrite the history with only valid and repaired rows, and return the log.

    The log part is named after the history's state, so retrying an interrupted repair does not log any row
    twice. A repaired label can produce a duplicate key, so the keys are audited afterwards.
    """
    change_log = ChangeLog(tables)
    history = tables.history
    original_rows = history.read()
    key_stats = KeyCensus.of(original_rows, on=[KEY_COLUMN])
    part_name = f"{history.version()}-{change_log.head}-{key_stats.n_rows}"
    repairs.add(part_name, rebalance_for_write(repair_bars(original_rows)))
    repair_log = repairs.read_part(part_name)
    if outcome_counts := dict(repair_log.groupBy("outcome").count().collect()):
        repaired_rows = repair_log.filter(col("outcome") == REPAIRED).select("stored.*")
        history.replace(
            original_rows.filter(is_plausible_bar()).unionByName(repaired_rows),
            key_stats,
        )
    audit = change_log.totals()
    log.info(
        "%s: %s; %d keys, %d distinct: %s",
        history.name,
        outcome_counts,
        audit.n_keys,
        audit.n_distinct,
        audit.verdict,
    )
    return repair_log


def _build_repair_rules() -> dict[str, tuple[Column, dict[str, Column]]]:
    """Map each repair rule's name to its condition and replacement values, in the order the rules are applied."""
    label = col("week_from")
    volume = col("volume")
    close_price = col("close")
    month_first_pattern = r"^(\d{2})/(\d{2})/(\d{4})\z"
    leading_zeros_pattern = r"^0+(?=\d)"
    all_negative = (
        (col("open") < 0)
        & (close_price < 0)
        & (_parse_finite_column("high") < 0)
        & (_parse_finite_column("low") < 0)
    )
    iso_label = regexp_replace(label, month_first_pattern, "$3-$1-$2")
    unsigned_prices = {
        name: regexp_replace(name, r"^([^-]*)-", "$1") for name in ("high", "low")
    }
    return {
        "time_in_label": (
            label.contains(" "),
            {"week_from": substring_index(label, " ", 1)},
        ),
        "month_first_label": (
            label.rlike(month_first_pattern),
            {"week_from": iso_label},
        ),
        "negative_prices": (
            all_negative,
            {"open": -col("open"), "close": -close_price, **unsigned_prices},
        ),
        "high_below_low": (
            _parse_finite_column("high") < _parse_finite_column("low"),
            {"high": col("low"), "low": col("high")},
        ),
        "close_in_cents": (
            close_price > _parse_finite_column("high"),
            {"close": close_price / 100},
        ),
        "volume_with_commas": (
            volume.contains(","),
            {"volume": translate(volume, ",", "")},
        ),
        "padded_volume": (
            volume.rlike(leading_zeros_pattern),
            {"volume": regexp_replace(volume, leading_zeros_pattern, "")},
        ),
    }


def _parse_finite_column(name: str) -> Column:
    return to_finite(col(name))

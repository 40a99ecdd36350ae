"""Data quality checks for the stored price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    size,
    struct,
    substring,
    when,
)

from barflow.functions.bars import bar_key, midpoint
from barflow.functions.labels import label_date, month_number, month_start
from barflow.functions.numbers import is_finite, to_double, to_finite, to_volume
from barflow.operators.responses import parse_responses, extract_bars
from barflow.operators.skew import balanced_join
from barflow.schemas import BAR_VALUE_COLUMNS, HISTORY_SCHEMA, KEY_COLUMN


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return one row per duplicate key, to help diagnose a failed key audit.

    `kind` is `collision` if different bars share the key, `conflict` if one bar is stored with
    different values, and `copies` if all its rows are identical.
    """
    natural_key = struct("symbol", "week_from")
    variants = (
        history.filter(col(KEY_COLUMN).isNotNull())
        .groupBy(*HISTORY_SCHEMA.names)
        .count()
    )
    key_stats = variants.groupBy(KEY_COLUMN).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_variants"),
        (F.min(natural_key) != F.max(natural_key)).alias("several_bars"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    kind = (
        when(col("several_bars"), "collision")
        .when(col("n_variants") > 1, "conflict")
        .otherwise("copies")
    )
    duplicates = key_stats.filter(col("n_rows") > 1)
    return duplicates.select(
        KEY_COLUMN, "n_rows", "n_variants", kind.alias("kind"), "min_close", "max_close"
    )


def find_stale_labels(history: DataFrame) -> DataFrame:
    """Return the labels superseded by a later label for the same symbol and month, with their row counts."""
    bar_date = label_date(col("week_from"))
    label_counts = (
        history.groupBy("symbol", "week_from")
        .agg(count("*").alias("n_rows"))
        .filter(bar_date.isNotNull())
    )
    month_window = Window.partitionBy("symbol", substring("week_from", 1, 7))
    return label_counts.select(
        "symbol",
        "week_from",
        F.max("week_from").over(month_window).alias("final_label"),
        "n_rows",
    ).filter(col("week_from") < col("final_label"))


def find_missing_months(history: DataFrame) -> DataFrame:
    """Return the gaps between each symbol's first and last month, one row per range of consecutive missing months."""
    month = col("month")
    months = (
        history.select(
            "symbol", month_number(label_date(col("week_from"))).alias("month")
        )
        .distinct()
        .dropna()
    )
    previous_month = lag(month).over(Window.partitionBy("symbol").orderBy(month))
    return months.select(
        "symbol",
        month_start(previous_month + 1).alias("first_missing"),
        month_start(month - 1).alias("last_missing"),
        (month - previous_month - 1).alias("n_months"),
    ).filter(col("n_months") > 0)


def with_typed_columns(history: DataFrame) -> DataFrame:
    """Parse the string columns into `day`, `high_price`, `low_price` and `shares`, with null where parsing fails."""
    return history.withColumns(
        {
            "day": label_date(col("week_from")),
            "high_price": to_finite(col("high")),
            "low_price": to_finite(col("low")),
            "shares": to_volume(col("volume")),
        }
    )


def plausibility_rules() -> dict[str, Column]:
    """Map each plausibility rule's name to the condition that flags a violation in a `with_typed_columns` row.

    Rules that compare prices apply only to rows whose four prices are all finite numbers.
    """
    open_price, high, low, close_price = map(
        col, ("open", "high_price", "low_price", "close")
    )
    has_finite_prices = (
        is_finite(open_price)
        & is_finite(close_price)
        & high.isNotNull()
        & low.isNotNull()
    )
    is_out_of_range = (least(open_price, close_price) < low) | (
        greatest(open_price, close_price) > high
    )
    return {
        "bad_label": col("day").isNull(),
        "bad_price": ~has_finite_prices,
        "bad_volume": col("shares").isNull(),
        "not_positive": has_finite_prices
        & (least(open_price, high, low, close_price) <= 0),
        "high_below_low": has_finite_prices & (high < low),
        "outside_range": has_finite_prices & (high >= low) & is_out_of_range,
    }


def find_implausible_bars(history: DataFrame) -> DataFrame:
    """Count the rows that satisfy the schema but violate a plausibility rule, per symbol, label and `rule`."""
    violations = array(
        *(when(condition, rule) for rule, condition in plausibility_rules().items())
    )
    return (
        with_typed_columns(history)
        .select("symbol", "week_from", explode(violations).alias("rule"))
        .filter(col("rule").isNotNull())
        .groupBy("symbol", "week_from", "rule")
        .agg(count("*").alias("n_rows"))
    )


def find_derived_column_mismatches(history: DataFrame) -> DataFrame:
    """Return the rows whose stored key or midpoint differs from the value the current load logic would derive."""
    expected_pk = bar_key()
    expected_avg = midpoint(col("open"), col("close")).cast("double")
    return history.select(
        "symbol",
        "week_from",
        KEY_COLUMN,
        expected_pk.alias("expected_pk"),
        "avg",
        expected_avg.alias("expected_avg"),
        (~col(KEY_COLUMN).eqNullSafe(expected_pk)).alias("pk_wrong"),
        (~col("avg").eqNullSafe(expected_avg)).alias("avg_wrong"),
    ).filter(col("pk_wrong") | col("avg_wrong"))


def reconcile_with_source(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare the source labels with the stored labels for each successfully fetched symbol.

    A label is missing if it appears only in the responses, and orphaned if it appears only in the history.
    Symbols whose requests all failed are excluded, because there is no source data to compare against.
    """
    label = col("week_from")
    in_source = col("sent")
    in_history = col("stored")
    source_labels = parse_responses(responses).select(
        "symbol", explode("bars.key").alias("week_from")
    )
    all_labels = (
        source_labels.withColumn("sent", lit(True))
        .unionByName(history.select("symbol", label, lit(False).alias("sent")))
        .groupBy("symbol", label)
        .agg(bool_or(in_source).alias("sent"), bool_or(~in_source).alias("stored"))
    )
    return (
        all_labels.groupBy("symbol")
        .agg(
            count_if(in_source & in_history).alias("n_shared"),
            count_if(~in_history).alias("n_missing"),
            count_if(~in_source).alias("n_orphaned"),
            F.min(when(~in_history, label)).alias("first_missing"),
            F.min(when(~in_source, label)).alias("first_orphaned"),
        )
        .filter(col("n_shared") + col("n_missing") > 0)
    )


def find_restated_bars(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Find stored bars whose values have changed at the source, before a load permanently overwrites them.

    Each source bar is taken from the last usable request that returned it. It is restated if it matches none
    of the rows stored for its symbol and label, and `changed_fields` lists its differences from the closest row.
    """
    source_bars = (
        extract_bars(responses, keep=["request_id"])
        .groupBy("symbol", "week_from")
        .agg(max_by(struct(*BAR_VALUE_COLUMNS), "request_id").alias("sent"))
    )
    source_values = {name: col("sent")[name] for name in BAR_VALUE_COLUMNS}
    source_values |= {
        name: to_double(source_values[name]) for name in ("open", "close")
    }
    changed_fields = array(
        *(
            when(~value.eqNullSafe(col(name)), name)
            for name, value in source_values.items()
        )
    )
    comparison = struct(
        size("changed").alias("n_changed"),
        array_join("changed", ",").alias("changed_fields"),
        col("close").alias("stored_close"),
        source_values["close"].alias("sent_close"),
    )
    return (
        balanced_join(
            history.select("symbol", "week_from", *BAR_VALUE_COLUMNS),
            source_bars,
            ["symbol", "week_from"],
        )
        .withColumn("changed", array_compact(changed_fields))
        .groupBy("symbol", "week_from")
        .agg(F.min(comparison).alias("closest"))
        .filter(col("closest.n_changed") > 0)
        .select(
            "symbol",
            "week_from",
            "closest.changed_fields",
            "closest.stored_close",
            "closest.sent_close",
        )
    )

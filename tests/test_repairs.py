"""The faults in these bars are made up for the tests."""

import math

import pytest

from barflow.plans.repairs import repair_bars, repair_history
from barflow.schemas import HISTORY_SCHEMA
from barflow.sources.tables import VersionedTable
from tests.support import (
    SimulatedKill,
    fail_on_call,
    get_executed_plan,
    make_df,
    make_stored_bar,
    values,
)

DATE_LABEL = "2024-01-31"


def test_repair_bars_applies_matching_fixes_in_order(spark):
    negative_prices = {
        "open": -10.0,
        "close": -1100.0,
        "high": " -9",
        "low": "-1200e-2",
    }
    rows = [
        make_stored_bar("sound", DATE_LABEL, high=" +1.2e1 ", volume="0001000"),
        make_stored_bar("at the limits", DATE_LABEL, 12.0, open=9.0, volume="9" * 15),
        make_stored_bar("label", "01/31/2024 16:00 EST"),
        make_stored_bar("swapped", DATE_LABEL, high="9", low="12"),
        make_stored_bar("cents", DATE_LABEL, 1100.0),
        make_stored_bar("volume", DATE_LABEL, volume="0" * 250 + "1,000"),
        make_stored_bar("all prices", DATE_LABEL, **negative_prices),
    ]
    repair_log_df = repair_bars(make_df(spark, rows, HISTORY_SCHEMA))
    assert dict(values(repair_log_df, "symbol", "fixes")) == {
        "label": ["time_in_label", "month_first_label"],
        "swapped": ["high_below_low"],
        "cents": ["close_in_cents"],
        "volume": ["volume_with_commas", "padded_volume"],
        "all prices": ["negative_prices", "high_below_low", "close_in_cents"],
    }
    assert set(values(repair_log_df.select("outcome", "repaired.*"))) == {
        ("repaired", DATE_LABEL, 10, 12, 9, 11, 1000)
    }
    assert values(repair_log_df.filter("open < 0").select("stored.*")) == [
        (
            DATE_LABEL,
            10,
            "1200e-2",
            " 9",
            11,
            "1000",
            "all prices",
            10.5,
            f"all prices{DATE_LABEL}",
        )
    ]
    assert "Exchange" not in get_executed_plan(repair_log_df)


def test_repair_bars_quarantines_unrepairable_bars(spark):
    invalid_fields = [
        *(
            {"week_from": label}
            for label in ("2023-02-30", "31/01/2024", " 2024-01-31", "")
        ),
        *({"high": text} for text in ("n/a", "", "Infinity", "12d", None)),
        *({"volume": text} for text in ("+5", "-5", "1" * 16, ",", "1 000", "5\n")),
        *({"open": price} for price in (0.0, -10.0, 1000.0, math.nan)),
        {"low": "0"},
        {"close": 12.5},
    ]
    repair_log_df = repair_bars(
        make_df(
            spark,
            [
                make_stored_bar("A", DATE_LABEL) | override
                for override in invalid_fields
            ],
            HISTORY_SCHEMA,
        )
    )
    assert values(repair_log_df, "outcome", "repaired", "stored") == [
        ("quarantined", None, None)
    ] * len(invalid_fields)


def test_repair_history_logs_each_row_once_and_is_idempotent(
    spark, tables, monkeypatch
):
    rows = [
        make_stored_bar("A", DATE_LABEL, avg=1.0, pk="left as it is"),
        *[make_stored_bar("B", "01/31/2024", volume="0,000")] * 2,
        make_stored_bar("C", DATE_LABEL, low="n/a"),
        make_stored_bar("HUGE", DATE_LABEL, 4e300, open=2e300, high="1", low="1e301"),
    ]
    tables.history.replace(make_df(spark, rows, HISTORY_SCHEMA))
    repair_log = tables.warehouse.append_only("repairs")
    fail_on_call(monkeypatch, VersionedTable, "publish", 1)
    with pytest.raises(SimulatedKill):
        repair_history(tables, repair_log)
    assert tables.history.read().count() == 5
    assert [repair_history(tables, repair_log).count() for _ in range(2)] == [4, 0]
    assert values(repair_log.read(), *HISTORY_SCHEMA.names) == values(
        make_df(spark, rows[1:], HISTORY_SCHEMA)
    )
    assert values(tables.history.read(), "pk", "avg", "volume") == [
        *[(f"B{DATE_LABEL}", 10.5, "0")] * 2,
        (f"HUGE{DATE_LABEL}", 3e300, "1000"),
        ("left as it is", 1.0, "1000"),
    ]

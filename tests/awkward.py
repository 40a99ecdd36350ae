"""A small data folder in which most rows are wrong in some way. All of it is made up for the tests."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import (
    body,
    make_body_with_duplicate_labels,
    fields,
    make_month_label,
    make_stored_bar,
)

LONG_TEXT = "é" * 257
MAX_LENGTH_TEXT = "😀" * 256
NUMERIC_STRINGS = [
    *(
        "1.0000",
        "1.0001",
        "-1.0001",
        "0.0001",
        "0.0002",
        "258.0841",
        "883.0042",
        "1e2",
        " 50 ",
        "+.5",
        "5.",
        "1E-7",
    ),
    *("1e14", "99999999999999.9", "1e999", "NaN", "Infinity", "-Infinity"),
    *("n/a", "", " ", "12,50", "1d", "0x1p3", "1_0", None),
]
DATE_LABELS = [
    *("2023-02-30", "07/31/2023", "2023-7-31", "2023-07-31 16:00:00"),
    *(" 2023-07-31", "2023-07-31\n", "", "0000-01-01"),
]
SYMBOLS = [
    "AAA",
    "aaa",
    " AAA",
    "AAA ",
    "\tBbb ",
    "BBB",
    "ÉÉ",
    "éé",
    "Ａ",
    "😀",
    "A&B=1",
    'Q"\\',
    "AAA2",
    "",
]

FAILED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        f"[{body({'2024-01-31': fields()})}]",
        "<html></html>",
        "{}",
    ),
    body({"2024-01-31": fields()})[:-1],
    body({"2024-01-31": fields()})[:-30],
    body({"2024-01-31": fields()}).replace('"', "'"),
    '{"Note": "limit reached"}',
    *map(body, (None, {}, [], "text", "")),
    body({"2024-01-31": None}),
    body({"2024-01-31": fields(), "2024-02-29": 7}),
    body({"2024-01-31": None, "2024-02-29": []}),
    body({"2024-01-31": json.dumps(fields())}),
    body({"2024-01-05": fields(volume=None)}, "Weekly Time Series"),
    body({"2024-01-31": fields()}, "monthly time series"),
    body(json.dumps({"2024-01-31": fields()}), "Quoted Time Series"),
    json.dumps({"Result": json.loads(body({"2024-01-31": fields()}))}),
    make_body_with_duplicate_labels(("2024-01-31", fields()), ("2024-01-31", None)),
    make_body_with_duplicate_labels(("2024-01-31", fields()), ("2024-01-31", 7)),
]
VALID_BODIES = [
    body({"2024-01-31": fields(), "2024-02-29": fields(close="13.5")}),
    body(
        {
            "2024-02-29": dict(reversed(fields(close="13.5").items())),
            "2024-01-31": fields(),
        },
        indent=2,
    ),
    body(
        {
            "2024-01-31": fields(
                open=" 1e1 ", high="n/a", low="", volume=MAX_LENGTH_TEXT
            )
            | {"6. note": 'a "b"\n'}
        }
    ),
    body({"07/31/2023": fields(), "é\\": fields(), "": fields()}).replace(
        "1. open", "1.\\u0020open"
    ),
    make_body_with_duplicate_labels(
        ("2024-01-31", fields(close="1")),
        ("2024-03-29", fields()),
        ("2024-01-31", fields()),
    ),
    make_body_with_duplicate_labels(("2024-01-31", None), ("2024-01-31", fields())),
    make_body_with_duplicate_labels(("2024-01-31", 7), ("2024-01-31", fields()))[:-1]
    + ', "Daily Time Series": {"d": {"x": null}}}',
]
BODIES_WITH_INVALID_BARS = [
    body({"2024-01-31": {}}),
    body(
        {
            "2024-01-31": fields(open="n/a", low=None)
            | {"Note": None, "note": "x", "symbol": "y", "a.`b": "z", "": "w"}
        }
    ),
    body({"2024-01-31": fields(open="1e14", close="1e14", high=LONG_TEXT)}),
]
# The API keys in these error messages are fake.
ERROR_MESSAGES = [
    "timeout",
    "GET /q?symbol=A&apikey=made-up-1&x=2 failed\n(ApiKey=made-up-2) 'APIKEY=é' apikey= apikey=apikey=3\tend",
    "apiKey=kelvin-sign apikey=***",
]

STORED_STRING_FIELDS = (("high", "12"), ("low", "9"), ("volume", "1000"))

START_TIME = datetime(2024, 3, 26, 21)
RUN_IDS = [401, 402, 403, 405, 406, 409]


def build_datasets() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "load_runs": _build_load_runs(),
        "watchlist": _build_watchlist(rng),
        "responses": _build_responses(rng),
        "response_archive": _build_response_archive(rng),
        "fetched_bars": _build_fetched_bars(rng),
        "staged_bars": _build_staged_bars(rng),
        "price_history": _build_price_history(rng),
    }


def _get_run_start_time(run_id: int) -> datetime:
    return START_TIME + timedelta(days=run_id - RUN_IDS[0])


def _build_load_runs() -> list[dict]:
    start_times = {
        run_id: _get_run_start_time(run_id)
        for run_id in (400, 401, 402, 403, 405, 406, 412)
    } | {413: _get_run_start_time(403)}
    return [
        {
            "snapshot_id": run_id,
            "process_date": start_time.date().isoformat(),
            "run_type": "scheduled",
            "started_at": start_time,
        }
        for run_id, start_time in start_times.items()
    ]


def _build_watchlist(rng: random.Random) -> list[dict]:
    symbols = [
        *SYMBOLS,
        None,
        "NEVERK",
        "FLAT",
        "STEADY",
        *(f"WALK{i}" for i in range(9)),
    ]
    entries = [(i % 4, rng.choice(symbols)) for i in range(70)] + [
        (8, None),
        (9, "UNKNOWN"),
        (0, "FLAT"),
    ]
    return [
        {"entry_id": i, "list_id": list_id, "symbol": symbol}
        for i, (list_id, symbol) in enumerate(entries)
    ]


def _build_failed_responses() -> list[dict]:
    return [
        *({"status": 200, "body": text} for text in FAILED_BODIES),
        *({"status": status, "body": VALID_BODIES[0]} for status in (204, 206, 500)),
        *({"error": error} for error in ERROR_MESSAGES),
    ]


def _build_responses(rng: random.Random) -> list[dict]:
    responses = [
        failure | {"symbol": rng.choice(SYMBOLS)}
        for failure in _build_failed_responses()
    ]
    responses += [
        {"status": 200, "body": text, "symbol": rng.choice(SYMBOLS[:6])}
        for text in VALID_BODIES * 2
    ]
    rng.shuffle(responses)
    return [
        response | {"request_id": request_id}
        for request_id, response in enumerate(responses)
    ]


def _build_delivery_metadata(rng: random.Random, run_id: int, request_id: int) -> dict:
    fetched_at = _get_run_start_time(run_id) + timedelta(
        seconds=rng.choice([0, 899, 900, 3599, 3600, 5000])
    )
    landed_at = fetched_at + timedelta(days=rng.choice([0, 0, 1, 4]))
    return {
        "snapshot_id": run_id,
        "request_id": request_id,
        "fetched_at": fetched_at,
        "landed_at": landed_at,
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _build_response_archive(rng: random.Random) -> list[dict]:
    valid_responses = [
        {"status": 200, "body": text} for text in VALID_BODIES + VALID_BODIES[:2] * 4
    ]
    responses = [(403, failure) for failure in _build_failed_responses()]
    responses += [
        (405, {"status": 200, "body": text}) for text in BODIES_WITH_INVALID_BARS
    ]
    for run_id in (401, 402, 405, 409):
        responses += [
            (
                run_id,
                rng.choice(
                    valid_responses if rng.random() < 0.6 else _build_failed_responses()
                ),
            )
            for _ in range(14)
        ]
    request_ids = rng.sample(range(1000), len(responses))
    rows = [
        response
        | _build_delivery_metadata(rng, run_id, request_id)
        | {"symbol": rng.choice(SYMBOLS[:7])}
        for request_id, (run_id, response) in zip(request_ids, responses)
    ]
    return _add_duplicates(rng, rows)


def _generate_raw_bar_fields(rng: random.Random) -> dict:
    row = dict(STORED_STRING_FIELDS) | {
        "open": "10",
        "close": rng.choice(["11", "11", "11.0", "12.5"]),
    }
    if rng.random() < 0.3:
        row |= {
            "open": rng.choice(NUMERIC_STRINGS),
            "close": rng.choice(NUMERIC_STRINGS),
        }
    if rng.random() < 0.15:
        row[rng.choice(["high", "low", "volume"])] = rng.choice(
            [None, "", LONG_TEXT, MAX_LENGTH_TEXT, 'a"\\/\n']
        )
    return row


def _build_fetched_bars(rng: random.Random) -> list[dict]:
    labels = ["2024-01-31", "2024-02-29", "2024-03-22", "22024-01-31", *DATE_LABELS[:2]]
    rows = []
    for request_id in rng.sample(range(1000), 70):
        request = _build_delivery_metadata(rng, rng.choice(RUN_IDS[:3]), request_id) | {
            "symbol": rng.choice(SYMBOLS)
        }
        rows += [
            request | _generate_raw_bar_fields(rng) | {"week_from": label}
            for label in rng.sample(labels, 4)
        ]
    rows.append(
        _build_delivery_metadata(rng, 409, 1000)
        | {"symbol": "EMPTY", "week_from": "2024-01-31"}
    )
    rows += [
        _build_delivery_metadata(rng, 402, 1001 + i)
        | _generate_raw_bar_fields(rng)
        | {"symbol": "Z", "week_from": "z", "close": zero}
        for i, zero in enumerate(["0", "-0"])
    ]
    return _add_duplicates(rng, rows)


def _build_staged_bars(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(160):
        symbol = rng.choice(SYMBOLS)
        label = rng.choice(
            ["2024-01-31", "2024-01-01", "2024-01", "2024-03-25", *DATE_LABELS]
        )
        row = _generate_raw_bar_fields(rng) | {
            "symbol": symbol,
            "week_from": label,
            "avg": Decimal("10.5"),
            "pk": symbol + label,
        }
        if rng.random() < 0.2:
            row[rng.choice(["symbol", "week_from", "pk"])] = rng.choice(
                [None, LONG_TEXT]
            )
        rows.append(row | ({"avg": None} if rng.random() < 0.05 else {}))
    same_as_stored = {
        "open": "1e1",
        "high": "12",
        "low": "9",
        "close": " 11",
        "volume": "1000",
        "avg": Decimal("10.5"),
    }
    rows.append(
        same_as_stored
        | {"symbol": "SAME", "week_from": "2024-01-31", "pk": "SAME2024-01-31"}
    )
    return _add_duplicates(rng, rows)


def _build_price_history(rng: random.Random) -> list[dict]:
    rows = [make_stored_bar("SAME", "2024-01-31", volume="1000")]
    labels = [
        "2024-01-31",
        "2024-01-15",
        "2024-01",
        "2024-02-29",
        "2024-03-22",
        "22024-01-31",
        *DATE_LABELS,
    ]
    for symbol in SYMBOLS:
        for label in rng.sample(labels, 8):
            for _ in range(rng.randint(1, 3)):
                close_price = rng.choice(
                    [11.0, 11.0, 12.5, 0.0, -3.0, 2e14, float("nan"), float("inf")]
                )
                string_fields = {
                    name: rng.choice(
                        [value, value, "n/a", " 1e1 ", "1,000", "-5", "0", "1" * 16]
                    )
                    for name, value in STORED_STRING_FIELDS
                }
                pk = rng.choice([symbol + label] * 6 + [None, "WRONG"])
                open_price = rng.choice([10.0, 9.0, 0.0, float("nan")])
                rows.append(
                    make_stored_bar(
                        symbol,
                        label,
                        close_price,
                        open=open_price,
                        pk=pk,
                        **string_fields,
                    )
                )
    for i in range(12):
        rows += _generate_random_walk(rng, f"WALK{i}")
    rows += [
        make_stored_bar("FLAT", make_month_label(month), 7.0, open=7.0)
        for month in range(20, 51)
    ]
    rows += [
        make_stored_bar("STEADY", make_month_label(month), 2.0**month, volume="0")
        for month in range(20, 40)
    ]
    rows += [
        make_stored_bar("OLD", label)
        for label in ("1999-12-31", "2000-01-31", "2000-12-29")
    ]
    return _add_duplicates(rng, rows + _build_renamed_symbol_bars(rows))


def _generate_random_walk(rng: random.Random, symbol: str) -> list[dict]:
    rows, close_price = [], 100.0
    for month in range(rng.randint(0, 25), 51):
        open_price = close_price / rng.choice([1] * 20 + [2, 3.05, 0.1, 21])
        growth = rng.choice(
            [1, 1.25, 0.8, rng.uniform(0.9, 1.1), rng.uniform(0.9, 1.1)]
        )
        close_price = round(open_price * growth, 4) or 1.0
        if rng.random() < 0.95:
            string_fields = {
                "high": f"{max(open_price, close_price) * 1.1:.4f}",
                "low": f"{min(open_price, close_price) * 0.9:.4f}",
            }
            string_fields["volume"] = str(rng.randint(1, 9999))
            rows.append(
                make_stored_bar(
                    symbol,
                    make_month_label(month),
                    close_price,
                    open=open_price,
                    **string_fields,
                )
            )
            rows += [
                make_stored_bar(symbol, make_month_label(month, 14), close_price * 3)
            ] * (rng.random() < 0.2)
    return rows


def _build_renamed_symbol_bars(rows: list[dict]) -> list[dict]:
    """Build bars for a chain of three renames of WALK0, each linked by three shared bars.

    A fourth symbol shares only two bars, one fewer than a link requires.
    """
    source_bars = [
        row
        for row in rows
        if row["symbol"] == "WALK0" and row["week_from"].endswith("28")
    ]
    new_bars = [
        make_stored_bar("", make_month_label(month), 3.0 + month) for month in range(9)
    ]
    bars_by_symbol = {
        "NEW1": source_bars[:3] + new_bars[:3],
        "NEW2": new_bars[:6],
        "ANEW": new_bars[3:],
        "ALMOST": source_bars[1:3],
    }
    return [
        row | {"symbol": symbol}
        for symbol, bars in bars_by_symbol.items()
        for row in bars
    ]

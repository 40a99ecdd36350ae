from datetime import datetime

import pyarrow.parquet as pq
import pytest

from barflow.cli import main, discover_queries
from barflow.sources.datasets import dataset_path
from tests.support import (
    assert_same_rows,
    body,
    fields,
    make_flat_bar,
    make_staged_bar,
    make_stored_bar,
    values,
    write_datasets,
)

VALID_RESPONSE = {
    "request_id": 1,
    "symbol": "AAA",
    "status": 200,
    "body": body({"2024-01-31": fields(close="20")}),
}


@pytest.fixture
def folder(tmp_path) -> str:
    return write_datasets(
        tmp_path,
        responses=[VALID_RESPONSE],
        response_archive=[VALID_RESPONSE | {"snapshot_id": 1, "symbol": "NEW"}],
        price_history=[
            make_stored_bar("AAA", "2024-01-15"),
            *[make_stored_bar("OLD", "2024-01-31")] * 2,
        ],
        staged_bars=[
            make_staged_bar("BBB", "2024-01-31"),
            make_staged_bar("BBB", "2024-02-29", low=None),
        ],
        fetched_bars=[
            make_flat_bar(
                "CCC",
                "2024-01-31",
                snapshot_id=1,
                request_id=1,
                landed_at=datetime(2024, 2, 1),
            )
        ],
        watchlist=[{"entry_id": 1, "list_id": 1, "symbol": "AAA"}],
    )


@pytest.fixture
def run(warehouse):
    return lambda *args: main(
        [
            *args,
            "--database",
            warehouse.database,
            "--history",
            "quotes",
            "--stage",
            "waiting",
        ]
    )


def test_daily_load_repair_and_rollback_end_to_end(run, warehouse, folder, capsys):
    assert run("adopt", "--history-files", dataset_path(folder, "price_history")) == 0
    assert (
        run(
            "daily-load",
            "--responses",
            dataset_path(folder, "responses"),
            "--process-date",
            "2024-04-05",
        )
        == 3
    )
    assert "status: duplicates" in capsys.readouterr().out
    assert [run("deduplicate"), run("audit"), run("drop-stale-labels")] == [0, 0, 0]
    assert run("purge", "--watchlist", dataset_path(folder, "watchlist")) == 0
    assert values(warehouse.table("quotes").read(), "pk", "close") == [
        ("AAA2024-01-31", 20.0)
    ]
    capsys.readouterr()
    run("retired-versions")
    adopted_version, *later_versions = capsys.readouterr().out.split()
    assert (
        len(later_versions) == 2
    ), "the repairs left versions behind, and the load none"
    assert [run("restore", adopted_version), run("restore", "unknown")] == [0, 1]
    assert values(warehouse.table("quotes").read(), "symbol") == [
        ("AAA",),
        ("AAA",),
        ("OLD",),
        ("OLD",),
    ]
    run("loads")
    load_id, *counts = capsys.readouterr().out.split()
    assert counts == ["0", "1", "4"]
    assert (
        run("lineage", "--symbols", "AAA") == 0 and load_id in capsys.readouterr().out
    )
    assert [run("undo", load_id), run("undo", "unknown")] == [0, 1]
    assert values(warehouse.table("quotes").read(), "symbol") == [
        ("AAA",),
        ("OLD",),
        ("OLD",),
    ]


def test_staged_bars_are_loaded_or_rejected(run, warehouse, folder):
    run("adopt", "--stage-files", dataset_path(folder, "staged_bars"))
    assert [run("load"), run("load", "--skip-invalid")] == [1, 0]
    assert [
        run("stage", "--responses", dataset_path(folder, "responses")),
        run("append"),
    ] == [0, 0]
    assert [
        run("stage-flat", "--bars", dataset_path(folder, "fetched_bars")),
        run("load", "--by-month"),
    ] == [0, 0]
    landing_glob = f"{folder}/response_archive.*"
    assert (
        run(
            "refresh",
            "--landing",
            landing_glob,
            "--checkpoint",
            warehouse.folder("progress"),
        )
        == 0
    )
    assert values(warehouse.table("quotes").read(), "symbol") == [
        ("AAA",),
        ("BBB",),
        ("CCC",),
        ("NEW",),
    ]


def test_history_round_trips_through_jdbc(run, warehouse, folder, monkeypatch):
    monkeypatch.setenv(
        "BARFLOW_JDBC_URL", f"jdbc:derby:memory:{warehouse.database};create=true"
    )
    run("adopt", "--history-files", dataset_path(folder, "price_history"))
    run("adopt", "--stage-files", dataset_path(folder, "staged_bars"))
    assert run("send-history", "--table", "quotes") == 0
    import_args = [
        "import-history",
        "--table",
        "quotes",
        "--split-at",
        "5",
        "10.5",
        "--database",
        warehouse.database,
    ]
    assert [
        main([*import_args, "--history", name]) for name in ("imported", "quotes")
    ] == [0, 1]
    assert_same_rows(
        warehouse.table("imported").read(), warehouse.table("quotes").read()
    )
    assert run("send-stage", "--table", "stage") == 0
    assert run("load-in-database", "--table", "loaded") == 0


def test_landed_bars_are_ingested_and_compacted(spark, run, warehouse, folder):
    assert [
        run("catch-up", "--bars", dataset_path(folder, "fetched_bars")),
        run("fold"),
    ] == [0, 0]
    assert values(spark.table(warehouse.table("quotes").version()), "pk") == [
        ("CCC2024-01-31",)
    ]


def test_corrupt_files_are_skipped_and_listed(run, warehouse, folder, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        pq.read_table(dataset_path(folder, "fetched_bars")), landing_dir / "sound"
    )
    (landing_dir / "broken").write_text("made up for the test")
    assert [
        run("waiting-files", "--bars", str(landing_dir)),
        run("catch-up", "--bars", str(landing_dir)),
    ] == [0, 0]
    assert "landing/sound" in capsys.readouterr().out
    assert run("waiting-files", "--bars", str(landing_dir)) == 1
    output = capsys.readouterr().out
    assert "landing/broken" in output and "landing/sound" not in output
    assert values(warehouse.table("quotes").read(), "symbol") == [("CCC",)]


def test_fetch_respects_daily_quota(run, warehouse, monkeypatch):
    # The API key is fake, and the URL scheme is unsupported, so no connection is attempted.
    monkeypatch.setenv("BARFLOW_API_KEY", "made-up-key")
    assert (
        run(
            "fetch",
            "--symbols",
            "AAA",
            "BBB",
            "--service",
            "nowhere://quotes.invalid",
            "--per-day",
            "1",
        )
        == 1
    )
    assert values(warehouse.append_only("responses_attempts").read(), "symbol") == [
        ("AAA",)
    ]


def test_live_load_records_failures_for_invalid_url(
    run, warehouse, monkeypatch, caplog
):
    # The API key is fake, and the URL scheme is unsupported, so no connection is attempted.
    monkeypatch.setenv("BARFLOW_API_KEY", "made-up-key")
    assert (
        run(
            "live-load",
            "--symbols",
            "AAA",
            "BBB",
            "--service",
            "nowhere://quotes.invalid",
        )
        == 1
    )
    error = "URLError: <urlopen error unknown url type: nowhere>"
    assert values(warehouse.table("responses").read(), "symbol", "error") == [
        ("AAA", error),
        ("BBB", error),
    ]
    assert "made-up-key" not in caplog.text
    assert run("live-load", "--service", "nowhere://quotes.invalid") == 1


def test_failures_log_an_error_and_return_exit_code_one(
    run, folder, monkeypatch, caplog
):
    monkeypatch.delenv("BARFLOW_API_KEY", raising=False)
    assert (
        run("fetch", "--watchlist", "lists", "--service", "https://quotes.invalid") == 1
    )
    assert (
        run(
            "stage",
            "--responses",
            dataset_path(folder, "responses"),
            "--series",
            "Weekly Time Series",
        )
        == 1
    )
    assert [run("audit"), run("set-up"), run("audit")] == [
        1,
        0,
        1,
    ], "neither a missing nor an empty history passes"
    assert "TABLE_OR_VIEW_NOT_FOUND" in caplog.text
    assert "BARFLOW_API_KEY" in caplog.text
    assert "all 1 requests failed" in caplog.text
    with pytest.raises(SystemExit):
        run("stage", "--responses", "responses", "--process-date", "5 April")


def test_queries_are_listed_and_run_by_name(spark, folder, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert (
        main(
            [
                "query",
                "duplicate_key_report",
                "--data",
                folder,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    report = pq.read_table(tmp_path / "report", columns=["pk", "kind"])
    assert report.to_pylist() == [{"pk": "OLD2024-01-31", "kind": "copies"}]
    assert main(["query", "unknown", "--data", folder]) == 1

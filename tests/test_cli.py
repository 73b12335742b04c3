from datetime import datetime
from itertools import count

import pytest

from pricemill import cli
from pricemill.commands import COMMANDS
from pricemill.plans import reports_sql
from pricemill.plans.catalog import all_queries
from pricemill.sources.audit import load_log
from tests.compare import assert_rows
from tests.made_up import month, write_tables, make_clean_tables

SIDE_OUTPUTS = {
    "summary": reports_sql.DATASET_SUMMARY,
    "latest_index_by_state": reports_sql.LATEST_INDEX_BY_STATE,
    "distinct_divisions": reports_sql.DISTINCT_DIVISIONS,
    "category_definitions": reports_sql.CATEGORY_DEFINITIONS,
    "latest_inflation_by_state": reports_sql.LATEST_INFLATION_BY_STATE,
    "latest_inflation_by_category": reports_sql.LATEST_INFLATION_BY_CATEGORY,
    "state_rankings": reports_sql.STATE_RANKINGS,
    "top_inflation_states": reports_sql.TOP_INFLATION_STATES,
}


@pytest.fixture
def run(spark, landing, warehouse, monkeypatch):
    """Return a CLI runner that uses the test's source and warehouse and simulates a new application per call."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    app_ids = count()

    def run_command(command, *args):
        location_args = {
            "source": ["--source", landing],
            "warehouse": [
                "--warehouse",
                warehouse.root.uri,
                "--prefix",
                f"{warehouse.prefix}{next(app_ids)}_",
            ],
        }
        required_args = [
            arg
            for requirement in COMMANDS[command][1]
            for arg in location_args.get(requirement, [])
        ]
        return cli.main([command, *map(str, (*args, *required_args))])

    return run_command


def test_creates_lists_and_restores_backups(run, tmp_path, capsys):
    backup_args = ("--backups", tmp_path / "store")
    assert run("backup", *backup_args) == 1
    assert run("daily", "--task", "load_to_database") == 1
    assert (
        run("daily", "--task", "extract_cpi_data")
        == run("daily", "--task", "extract_categories")
        == 0
    )
    assert run("backup", *backup_args, "--day", "2026-03-26") == 0
    assert run("backups", *backup_args, "--key-prefix", "raw/cat") == 0
    assert "raw/categories/date=2026-03-26/part-" in capsys.readouterr().out
    assert run("restore", *backup_args, "--as-of", "2026-03-25") == 1
    assert run("restore", *backup_args, "--as-of", "2026-03-26") == 0
    assert run("load", "--mode", "fail") == 1


def test_merged_releases_appear_in_reports_and_persist_after_refresh(
    spark, run, landing, tmp_path
):
    def export_and_read_report(output_name):
        assert run("view", "--output", tmp_path / output_name) == 0
        return spark.read.parquet(
            str(tmp_path / output_name / "latest_inflation_by_state")
        ).select("state", "date", "cpi")

    def make_release_rows(release_id, state):
        return [
            (
                release_id,
                datetime(2026, 1, 1),
                state,
                str(month(14)),
                "overall",
                150.0,
                None,
            )
        ]

    write_tables(landing, cpi_releases=make_release_rows(1, "Alder"))
    assert run("refresh") == run("merge") == run("follow", "figures") == 0
    assert_rows(export_and_read_report("first"), [("Alder", month(14), 150.0)])

    updated_rows = [
        *make_clean_tables()["cpi_data"],
        ("Cedar", month(14), "overall", 150.0),
        ("Alder", month(14), "overall", 1.0),
    ]
    write_tables(
        landing, cpi_data=updated_rows, cpi_releases=make_release_rows(2, "Birch")
    )
    assert run("refresh") == run("merge") == run("compact") == 0
    assert_rows(
        export_and_read_report("second"),
        [(state, month(14), 150.0) for state in ("Alder", "Birch", "Cedar")],
    )


def test_failed_refresh_returns_exit_code_one(run, caplog):
    assert run("refresh", "--file", "cpi_data=states.parquet") == 1
    assert "Missing columns: state, date, division, index" in caplog.text


def test_runs_registered_query_by_name(run, landing, capsys):
    assert all(query.__doc__ for query in all_queries().values())
    assert (
        run("query", "top_inflation_states", "--source", landing, "--param", "top=1")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "11.88" in stdout
    assert "Birch" not in stdout
    assert (
        run("query", "top_inflation_states", "--source", landing, "--param", "bottom=1")
        == 1
    )

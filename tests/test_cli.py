"""End-to-end tests of typical CLI workflows. The invalid records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farehouse.cli import main
from farehouse.plans.silver import silver_table
from farehouse.registry import discover_queries
from farehouse.schema import AIRPORTS_SCHEMA, FEED_SCHEMA
from tests.builders import HEADER, make_arrow_table, line, records, silver, write_export


@pytest.fixture
def run(spark, tmp_path, capsys, new_process):
    """Return a CLI runner that expands `~` to a temporary folder containing `exports` and `feed`."""
    write_export(
        tmp_path / "exports" / "a.csv", HEADER, line(), line(searchdate="2024-03-02")
    )
    (tmp_path / "feed").mkdir()
    feed_records = records({"totalfare": "90"}, {"legid": "new", "totalfare": "$1000"})
    pq.write_table(
        make_arrow_table(FEED_SCHEMA, feed_records), tmp_path / "feed" / "1.parquet"
    )

    def run_command(command: str, *extra_args: str, status: int = 0) -> str:
        new_process()
        assert (
            main([*command.replace("~", str(tmp_path)).split(), *extra_args]) == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def saved(run, tmp_path_factory):
    """Return a helper that runs a command with `--save` and reads one sorted result column."""

    def run_and_read_column(command: str, column: str) -> list:
        output_dir = tmp_path_factory.mktemp("saved") / "rows"
        run(command, "--save", str(output_dir))
        return pq.read_table(output_dir).sort_by(column)[column].to_pylist()

    return run_and_read_column


def test_daily_output_supports_sql_and_named_queries(run, saved):
    assert "silver_itineraries\t2\n" in run("daily --source ~/exports --output ~/lake")
    assert "Example Air" in run("sql --output ~/lake", "FROM gold_avg_price_by_airline")
    assert saved("query booking_curve --data ~/lake", "days_ahead") == [8, 9]


def test_load_merge_restate_compact_and_gold_workflow(run, saved):
    assert run("load --source ~/exports --table ~/silver") == "a.csv\n"
    run("merge --feed ~/feed --table ~/silver --quarantine ~/rejected")
    assert saved("show --table ~/silver", "totalfare") == [90, 100, None]
    assert (
        run("restate --feed ~/feed --table ~/silver --since 2024-03-01")
        == "2024-03-01\n"
    )
    run("compact --table ~/silver --by flight_month")
    assert len(run("unused --table ~/silver").split()) == 3
    run("gold --table ~/silver --output ~/gold")
    assert saved("show --table ~/gold/gold_frequent_routes", "frequency") == [3]


def test_validate_train_score_and_recover_workflow(run, saved):
    run("validate --feed ~/feed --table ~/valid --quarantine ~/rejected")
    assert saved("show --table ~/rejected", "reason") == ["bad_fare"]
    run("train --table ~/valid --model ~/model")
    assert saved("score --feed ~/feed --model ~/model", "verdict") == [
        "no_fare",
        "normal",
    ]
    run("recover --table ~/valid --quarantine ~/rejected")
    assert saved("show --table ~/valid", "totalfare") == [90, 1000]


def test_errors_print_message_and_exit_with_status_1(run):
    assert "exports is missing" in run(
        "daily --source ~/typo --output ~/lake", status=1
    )
    assert "no finished table" in run("compact --table ~/typo", status=1)


def test_list_prints_every_query_with_its_docstring(run):
    expected = " ".join(
        f"{name} {query.__doc__}" for name, query in discover_queries().items()
    )
    assert run("list").split() == expected.split()


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in readme


def test_traced_layers_support_star_schema_load_and_export_withdrawal(run, saved):
    assert run("trace --source ~/exports --output ~/lake") == "a.csv\n"
    assert (
        run("star --table ~/lake/silver --output ~/star --delivery may")
        == "may is load 1\n"
    )
    assert saved("show --table ~/star/fact_quote", "totalfare") == [100, 100]
    assert "never landed: b.csv" in run("withdraw --output ~/lake b.csv", status=1)
    run("withdraw --output ~/lake a.csv")
    assert saved("show --table ~/lake/silver", "totalfare") == []
    assert "grows by loads" in run("daily --source ~/exports --output ~/lake", status=1)


def test_daily_silver_supports_fill_but_rejects_withdraw(run, saved, tmp_path):
    pq.write_table(make_arrow_table(AIRPORTS_SCHEMA, []), tmp_path / "airports")
    write_export(tmp_path / "exports" / "b.csv", HEADER, line(totaltraveldistance=""))
    run("daily --source ~/exports --output ~/lake")
    run("fill --table ~/lake/silver --airports ~/airports --output ~/filled")
    assert saved("show --table ~/filled", "filled_miles") == [500, None, None]
    assert "do not name their exports" in run(
        "withdraw --output ~/lake a.csv", status=1
    )

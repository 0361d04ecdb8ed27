"""Tests for the command-line interface."""

import pytest

from tests.stops import read_warehouse_contents
from tests.support import assert_same_rows, day, make_price_body
from tickerloom.cli import COMMANDS, main
from tickerloom.sources.json_lines import stage_json_lines
from tickerloom.sources.tables import read_table


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert command in capsys.readouterr().out


def test_end_to_end_from_raw_files_to_report(spark, tmp_path, capsys):
    symbol_dir = tmp_path / "landing" / "quote_files" / "ACME"
    symbol_dir.mkdir(parents=True)
    (symbol_dir / "ACME_2021-01-05.json").write_text(
        make_price_body({0: 100.0, 1: 110.0})
    )
    (symbol_dir / "ACME_metadata.json").write_text(
        '{"Symbol": "ACME", "Name": "Acme", "Sector": "REAL ESTATE"}'
    )
    query = "SELECT sector, max(daily_return) AS best FROM mart_daily_stock_performance GROUP BY 1"
    (tmp_path / "best.sql").write_text(query)

    def run_cli(command: str) -> None:
        main(command.replace("./", f"{tmp_path}/").split())

    run_cli("setup --warehouse ./market")
    run_cli("prices --warehouse ./market --landing ./landing --symbols ACME --strict")
    with pytest.raises(SystemExit, match="lacks int_stock_prices_enriched"):
        run_cli("check --warehouse ./market")
    run_cli("build --warehouse ./market")
    run_cli("sql --warehouse ./market --path ./best.sql --output-dir ./best")
    run_cli("query --name cumulative_return --data-dir ./market --output-dir ./returns")
    assert_same_rows(spark.read.parquet(str(tmp_path / "best")), [("Real Estate", 0.1)])
    returns_df = spark.read.parquet(str(tmp_path / "returns")).select(
        "date", "cumulative_return"
    )
    assert_same_rows(returns_df, [(day(0), 0.0), (day(1), 0.1)])

    with pytest.raises(SystemExit, match="1 checks failed"):
        run_cli("check --warehouse ./market")
    assert "not_null(daily_return) has 1 violations" in capsys.readouterr().out


def test_remaining_commands_run_against_shared_warehouse(
    spark, odd_dir, warehouse, tmp_path, capsys
):
    prices_path = stage_json_lines(read_table(spark, odd_dir, "staging_stock_prices"))
    macros_path = stage_json_lines(read_table(spark, odd_dir, "macros"))
    for command in [
        *(
            f"{name} --landing {odd_dir}"
            for name in ("screen", "companies", "filers", "company-history")
        ),
        f"reprocess --landing {odd_dir} --mode incoming-wins",
        f"news --landing {odd_dir} --rules",
        f"staged-prices --path {prices_path}",
        f"bulk --table macros --path {macros_path}",
        f"follow --stream indicators --landing {odd_dir} --files-per-batch 1",
        "repair",
        "maintain",
        f"export --output-dir {tmp_path}/reports",
        "superseded",
    ]:
        main([*command.split(), "--warehouse", warehouse.location])
    tables = read_warehouse_contents(warehouse)
    assert {
        "news_sentiment",
        "macros",
        "filer_numbers",
        "company_history",
        "latest_indicators",
    } <= set(tables)
    assert len(tables["mart_daily_stock_performance"]) == len(tables["stock_prices"])
    assert "stock_prices/data/" in capsys.readouterr().out

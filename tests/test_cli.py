"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from salesloom import TableStore, cli
from salesloom.packs.business import product_name_keywords
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "command", [[], ["report_packs_publish"], ["demo_warehouse_build"]]
)
def test_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_args([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: salesloom" in capsys.readouterr().out


def test_readme_lists_all_commands():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [command for command in cli.COMMANDS if command not in readme] == []


def test_options_are_parsed_to_parameter_types():
    line = "products_never_in_high_rev_regions --source x --as-of 2026-02-28 --revenue-above 0.1"
    options = cli.parse_args(line.split())
    assert (options.as_of, options.revenue_above) == (date(2026, 2, 28), Decimal("0.1"))


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("mom_revenue", "needs --source"),
        ("warehouse_full_load --source x", "--target"),
        ("high_margin_products --source x --margin-above much", "invalid number"),
    ],
)
def test_reports_missing_or_invalid_arguments(capsys, line, message):
    with pytest.raises(SystemExit):
        cli.parse_args(line.split())
    assert message in capsys.readouterr().err


def test_query_result_is_printed_and_published(spark, awkward, tmp_path, capsys):
    line = f"product_name_keywords --source {awkward} --keywords Max plus --output {tmp_path}"
    cli.run(spark, cli.parse_args(line.split()))
    assert "Surplus" in capsys.readouterr().out
    expected = product_name_keywords(spark, awkward, keywords=["Max", "plus"])
    published = TableStore(spark, tmp_path).read("product_name_keywords")
    assert_same_rows(published.collect(), expected.collect())


def test_query_reads_job_output_from_warehouse(spark, awkward, tmp_path):
    cli.run(
        spark,
        cli.parse_args(
            f"line_amounts_build --source {awkward} --target {tmp_path}".split()
        ),
    )
    line = f"dq_defaults --source {awkward} --warehouse {tmp_path} --output {tmp_path}"
    cli.run(spark, cli.parse_args(line.split()))
    audit = TableStore(spark, tmp_path).read("dq_defaults")
    defaulted_counts = {row.column_name: row.defaulted_rows for row in audit.collect()}
    assert defaulted_counts["discount"] == 0 and defaulted_counts["status"] > 0


def test_sql_command_queries_published_tables(spark, tmp_path, capsys):
    TableStore(spark, tmp_path).publish("numbers", spark.range(101))
    statement = "select sum(id) from numbers"
    cli.run(
        spark,
        cli.parse_args(["sql", "--tables", str(tmp_path), "--statement", statement]),
    )
    assert "5050" in capsys.readouterr().out

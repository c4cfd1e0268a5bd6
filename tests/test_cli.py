"""End-to-end CLI tests, from CSV exports to a report."""

import csv

import pytest

from orderlake.cli import main
from orderlake.schema import TABLES
from tests.exports import customer, minimal_exports, order
from tests.helpers import collect_rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def write_csv_exports(export_dir, exports):
    export_dir.mkdir(exist_ok=True)
    for table in TABLES:
        with open(
            export_dir / f"{table.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, table.columns)
            writer.writeheader()
            writer.writerows(exports[table.name])


def test_builds_report_from_csv_exports(spark, run, tmp_path, capsys):
    export_dir = tmp_path / "exports"
    warehouse_dir = tmp_path / "warehouse"
    first_customer = customer(9, full_name='Two\n"Lines", Person', city="Pilar")
    records = minimal_exports() | {
        "customers": [first_customer, customer(1, phone=first_customer["phone"])],
        "orders": [order(1), order(2, customer_id=9)],
    }
    write_csv_exports(export_dir, records)
    assert (
        run("refresh", export_dir, warehouse_dir, "--output", tmp_path / "totals") == 0
    )
    totals = set(collect_rows(spark.read.parquet(str(tmp_path / "totals"))))
    assert {
        ("customers", 2, 1, 9),
        ("orders", 2, 1, 2),
        ("payments", 1, 0, 0),
    } <= totals

    assert run("arrange", warehouse_dir, "--buckets", 2) == 0
    assert (
        run("refresh", export_dir, warehouse_dir, "--output", tmp_path / "again") == 0
    )
    assert set(collect_rows(spark.read.parquet(str(tmp_path / "again")))) == totals

    write_csv_exports(
        export_dir, records | {"orders": [order(1, customer_id=9, channel="fax")]}
    )
    assert run("refresh", export_dir, warehouse_dir) == 1
    assert "orders.channel domain: 1" in capsys.readouterr().err
    assert (
        run(
            "run",
            "migrate_staging_to_core",
            warehouse_dir,
            "--set",
            "target",
            warehouse_dir,
        )
        == 1
    )
    assert "orders.channel domain: 1" in capsys.readouterr().err

    (export_dir / "payments.csv").write_text("header\n1,2\n")
    assert run("stage", export_dir, warehouse_dir) == 1
    assert "2 fields instead of 7 at line 2" in capsys.readouterr().err

    report_args = ("run", "orders_by_city", warehouse_dir, "--set", "city", "Pilar")
    assert run(*report_args, "--output", tmp_path / "report") == 0
    assert list(collect_rows(spark.read.parquet(str(tmp_path / "report")))) == [
        (2, 9, "Pilar")
    ]
    assert (
        run("sql", warehouse_dir, "SELECT sum(order_id::INT) * 111 FROM staging_orders")
        == 0
    )
    assert "333" in capsys.readouterr().out


def test_infers_parameter_types_from_defaults(run, warehouse, capsys):
    assert run("run", "high_value_lines", warehouse, "--set", "above", "1e9") == 0
    assert run("run", "check_domain", warehouse, "--set", "tables", "orders") == 0
    stdout = capsys.readouterr().out
    assert "channel" in stdout and "segment" not in stdout


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_job"],
        ["high_value_lines", "--set", "above", "x"],
        ["load_orders", "--set", "a", 1],
    ],
)
def test_invalid_arguments_return_usage_error(run, tmp_path, arguments):
    assert run("run", arguments[0], tmp_path, *arguments[1:]) == 2


def test_lists_jobs_with_descriptions(run, capsys):
    assert run("jobs") == 0
    assert "The products of one brand" in capsys.readouterr().out

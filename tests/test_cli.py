"""Tests for the CLI and TOML settings parsing."""

import csv
import inspect
import tomllib
from datetime import date

import pytest

from payrisk import Settings, cli
from payrisk.catalog import entry_points
from payrisk.sources.store import MissingTableError
from tests.builders import bounce, collect_by_key, promise, shop, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def run(query_name, data_dir, *options):
    cli.main(
        [
            "run",
            query_name,
            "--data",
            data_dir,
            "--as-of",
            "2018-01-05",
            *map(str, options),
        ]
    )


def test_lists_every_query_and_exposes_its_parameters_as_options(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        entry_points()
    )
    for name, query in entry_points().items():
        for parameter in list(inspect.signature(query).parameters)[3:]:
            with pytest.raises(SystemExit):
                cli.main(["run", name, "--help"])
            option = (
                "--interval"
                if parameter == "pace"
                else f"--{parameter.replace('_', '-')}"
            )
            assert option in capsys.readouterr().out


def test_daily_pipeline_from_snapshot_to_csv_export(tmp_path, capsys):
    morning_dir = write_tables(
        tmp_path / "morning", businesses=[shop("B1"), shop("B2")]
    )
    noon_dir = write_tables(
        tmp_path / "noon", cheque_ledger=[bounce("B2", status="Bounced")]
    )
    output_dir = tmp_path / "out"
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[policy]\nnew_shop_cheque_limit = 12000\n")

    run("warehouse_load", morning_dir, "--output-dir", output_dir)
    snapshot_dir = output_dir / "warehouse" / "Jan_05_2018"
    report_dir = str(output_dir / "production" / "Jan_05_2018")
    run(
        "publish_daily_reports",
        noon_dir,
        "--snapshot",
        snapshot_dir,
        "--settings",
        settings_path,
        "--output-dir",
        output_dir,
    )
    capsys.readouterr()
    cli.main(["read", report_dir])
    assert capsys.readouterr().out.split() == [
        "call_list",
        "supply_chain_view",
        "support_view",
    ]

    cli.main(
        ["read", report_dir, "supply_chain_view", "--to-csv", str(tmp_path / "sheet")]
    )
    rows = [
        row
        for part in (tmp_path / "sheet").glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    limits = {row["Business Name"]: row["currentChequeLimit"] for row in rows}
    assert limits == {"Shop B1": "12000.00", "Shop B2": "0.00"}


def test_headers_option_maps_custom_csv_headers(tmp_path, capsys):
    (tmp_path / "credit_accounts.csv").write_text(
        "Row,businessid,bid,Status,transactional_limit,overall_limit,product\n1,B5,,ACTIVE,,,\n2,B6,,CLOSED,,,\n"
    )
    (tmp_path / "headers.toml").write_text(
        '[credit_accounts]\nRow = "sheet_row"\nStatus = "account_status"\n'
    )
    run("active_credit_flag", str(tmp_path), "--headers", tmp_path / "headers.toml")
    stdout = capsys.readouterr().out
    assert "B5" in stdout and "B6" not in stdout


def test_rerun_leaves_superseded_directories(tmp_path, empty_dir, capsys):
    report_dir = str(tmp_path / "validation" / "Jan_05_2018")
    with pytest.raises(MissingTableError):
        cli.main(["read", report_dir])
    for _ in range(2):
        run("ledger_validation", empty_dir, "--strict", "--output-dir", tmp_path)
    capsys.readouterr()
    cli.main(["superseded", report_dir])
    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert superseded_dir.startswith(f"{report_dir}/quarantine/")


def test_streaming_query_writes_result_to_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", promises=[promise(1), promise(1)])
    run(
        "stream_latest_promise",
        data_dir,
        "--output-dir",
        tmp_path,
        "--to-parquet",
        tmp_path / "result",
    )
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "result")),
        "promised_entity_id",
        "rescheduled",
    ) == {1: False}


def test_settings_are_read_from_toml():
    text = 'train_before = 2017-06-01\n[policy]\nexcluded_shops = ["B1"]\ntolerated_reattempt_rate = 1\n'
    expected = Settings(train_before=date(2017, 6, 1)).with_policy(
        excluded_shops=("B1",), tolerated_reattempt_rate=1.0
    )
    assert Settings.from_mapping(tomllib.loads(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "as_off = 2017-06-01",
        'as_of = "today"',
        "period_days = 0",
        "policy = 3",
        '[policy]\ncheque_version = "v2"',
        '[policy]\nexcluded_shops = "B1"',
        "[policy]\nexcluded_shops = [1]",
        "[policy]\ngrandfather_step = 0",
        '[policy]\nfloor_credit_limit = "no"',
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_mapping(tomllib.loads(text))

from pathlib import Path

import pytest

from marketloom.cli import main
from marketloom.jobs import all_jobs
from marketloom.sources.landing import land_responses
from marketloom.sources.schemas import API_RESPONSES, MARKET_DATA
from tests.support import (
    make_bar,
    make_df,
    make_price_response,
    collect_tuples,
    write_tables,
)


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_readme_documents_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_run_parses_typed_settings(spark, tmp_path, warehouse):
    bars = [
        make_bar("AAA", "2024-01-02", 1.0, "2024-02-01"),
        make_bar("AAA", "2024-01-02", 2.0, "2024-04-01"),
    ]
    data_dir = write_tables(tmp_path, market_data_raw=bars)
    result_dir = str(tmp_path / "result")
    dir_args = [
        "--data-dir",
        data_dir,
        "--output-dir",
        warehouse.root.path,
        "--result-dir",
        result_dir,
    ]
    main(["run", "market_change_feed", *dir_args, "--set", "cutoff=2024-03-01"])
    assert collect_tuples(
        spark.read.parquet(result_dir), "change_type", "new_close"
    ) == [("UPDATE", 2.0)]
    assert warehouse.table("silver/market_data_changes").exists


def test_run_parses_comma_separated_list_setting(spark, messy_dir, tmp_path):
    dir_args = ["--data-dir", messy_dir, "--result-dir", str(tmp_path / "result")]
    main(["run", "mask_filing_contacts", *dir_args, "--set", "roles=guest,press"])
    assert set(collect_tuples(spark.read.parquet(dir_args[-1]), "role_name")) == {
        ("guest",),
        ("press",),
    }


def test_run_rejects_unknown_setting(empty_dir):
    with pytest.raises(SystemExit, match="it takes: count"):
        main(["run", "recent_bars", "--data-dir", empty_dir, "--set", "n=5"])


def test_query_accepts_parameters(spark, messy_dir, capsys):
    sql = "SELECT DISTINCT symbol FROM company_overview_raw WHERE symbol = :wanted"
    main(["query", sql, "--data-dir", messy_dir, "--set", "wanted=DDD.B"])
    assert "DDD.B|" in capsys.readouterr().out


def test_query_reads_rows_loaded_from_landing_dir(
    spark, tmp_path, warehouse, empty_dir, capsys
):
    landing_dir = str(tmp_path / "landing")
    land_responses(
        make_df(
            spark, API_RESPONSES, [make_price_response(1, "AAA", {"2024-12-02": "1"})]
        ),
        landing_dir,
    )
    main(
        [
            "load",
            "--landing-dir",
            landing_dir,
            "--output-dir",
            warehouse.root.path,
            "--feeds",
            "prices",
        ]
    )
    assert warehouse.read("raw/stock_prices_raw").count() == 1
    dir_args = ["--data-dir", empty_dir, "--output-dir", warehouse.root.path]
    main(["query", "SELECT ticker || trade_date FROM stock_prices_raw", *dir_args])
    assert "AAA2024-12-02" in capsys.readouterr().out


def test_watch_updates_table_from_new_files(spark, tmp_path, warehouse):
    landing_dir = str(tmp_path / "landing")
    output_args = ["--output-dir", warehouse.root.path]
    for trade_date in ("2024-01-02", "2024-01-03"):
        make_df(spark, MARKET_DATA, [make_bar("AAA", trade_date, 1.0)]).write.mode(
            "append"
        ).parquet(landing_dir)
        main(
            [
                "watch",
                "latest_quotes",
                "--landing-dir",
                landing_dir,
                "--checkpoint-dir",
                f"{tmp_path}/saved",
                *output_args,
            ]
        )
    assert collect_tuples(warehouse.read("gold/latest_quotes"), "daily_return") == [
        (0.0,)
    ]

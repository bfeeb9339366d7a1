import json
import re

from freehold.cli import main
from freehold.feeds import AGENTS, LISTINGS, TRANSACTIONS
from freehold.registry import discover_queries
from tests.rows import agent, to_delimited_text, listing, transaction


def test_loads_and_queries_warehouse_end_to_end(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_args = ["--warehouse", str(tmp_path / "ware house")]
    landing_dir.mkdir()
    for feed, rows in (
        (LISTINGS, [listing()]),
        (AGENTS, [agent()]),
        (TRANSACTIONS, [transaction()] * 2),
    ):
        (landing_dir / f"daily_{feed.name}.csv").write_text(
            to_delimited_text(feed, rows)
        )
    for _ in range(2):
        main(
            [
                "refresh",
                "--landing",
                str(landing_dir),
                "--database",
                "command_line",
                *warehouse_args,
            ]
        )
    assert capsys.readouterr().out.endswith("views published\n2 facts\n")
    assert spark.table("command_line.mart_full_dashboard").count() == 2

    main(
        [
            "sql",
            "SELECT city, total_transactions AS n FROM mart_sales_by_location",
            *warehouse_args,
        ]
    )
    assert "|Eastwick|2  |" in capsys.readouterr().out
    main(["superseded", *warehouse_args])
    assert capsys.readouterr().out.count("/fact_sales/") == 1

    responses_dir = tmp_path / "answers"
    responses_dir.mkdir()
    for name, rate in (("first", 0.4), ("revised", 0.8)):
        (responses_dir / f"{name}.json").write_text(
            json.dumps(
                {"base": "USD", "date": "2024-02-01", "rates": {"GBP": rate}}, indent=1
            )
        )
    main(["rates", "--answers", str(responses_dir), *warehouse_args])
    main(["sql", "SELECT sum(sale_price_usd) FROM fact_sales", *warehouse_args])
    assert re.match(r"(?s)1 rates\n.*\|500000.0 ", capsys.readouterr().out)

    main(
        [
            "increment",
            "--landing",
            str(landing_dir),
            "--delivery",
            "next night",
            *warehouse_args,
        ]
    )
    main(["recover", *warehouse_args])
    main(["sql", "SELECT sum(sale_price_usd) FROM fact_sales", *warehouse_args])
    assert re.match(
        r"(?s)2 new facts\n0 new facts\n.*\|1000000.0 ", capsys.readouterr().out
    )


def test_watch_ingests_available_files_for_selected_feed_and_exits(
    spark, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    landing_dir.mkdir()
    (landing_dir / "agents.txt").write_text(to_delimited_text(AGENTS, [agent()]))
    (landing_dir / "listings.csv").write_text(to_delimited_text(LISTINGS, [listing()]))
    main(["watch", "--feed", "agents", "--landing", str(landing_dir), *warehouse_args])
    main(["sql", "SELECT agent_name FROM stg_agents_streamed", *warehouse_args])
    assert "Sam Sample" in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT source_file FROM stg_agents_streamed_quarantine",
            *warehouse_args,
        ]
    )
    assert "listings.csv" not in capsys.readouterr().out


def test_query_writes_parquet_to_output_directory(spark, messy_dir, tmp_path):
    main(
        [
            "query",
            "check_foreign_keys",
            "--data",
            messy_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)

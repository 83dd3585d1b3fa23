import pytest

from shelfwatch import schemas
from shelfwatch.cli import main
from tests import builders
from tests.builders import (
    config,
    make_store_config,
    feed_row,
    january,
    make_mailbox,
    store,
    workbook,
)

WORKBOOK = workbook(("AB12x",))
MAIL = make_mailbox(("m1", january(26), "Price list", {"a.xlsx": WORKBOOK}))
HISTORY = [("AB12", "x", january(1), "D")]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI job on test data and returns its exit code and output."""
    data_dir = builders.write_tables(
        tmp_path / "data",
        feed=[feed_row("AB12x")],
        history=HISTORY,
        stores=[store("Depot", "AB12")],
        **MAIL,
    )
    for name in ("active", "test"):
        (tmp_path / "data" / f"{name}.json").write_text(
            config(make_store_config("Depot", "AB12"))
        )

    def run_job(*args):
        common_args = [
            "--data",
            data_dir,
            "--config-dir",
            data_dir,
            "--output",
            tmp_path / "out",
        ]
        exit_code = main([*map(str, (*args, *common_args)), "--prefixes", "AB12"])
        return exit_code, "".join(capsys.readouterr())

    return run_job


def test_daily(run, tmp_path):
    exit_code, output = run(
        "daily", "--run-date", "2024-01-29", "--subject", "price list"
    )
    assert exit_code == 0 and "Depot_2024-01-26.xlsx|0   |0      |1 " in output
    assert "Unusable files: 0\nRoutes without rows: 0\nQueued messages: 1\n" in output
    assert (
        tmp_path / "out/daily/2024-01-29_active/1/reports/Depot_2024-01-26.xlsx"
    ).exists()


def test_invalid_input_prints_error_and_exits_nonzero(run):
    exit_code, output = run("daily", "--config", "x")
    assert (
        exit_code == 1
        and output == "shelfwatch: there is no routing config named 'x'\n"
    )


def test_trial(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.xlsx").write_bytes(WORKBOOK)
    exit_code, output = run(
        "trial", "--input", tmp_path / "in", "--run-date", "2024-01-28"
    )
    assert exit_code == 0 and "Depot_2024-01-27.xlsx" in output


def test_ingest(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.xlsx").write_bytes(WORKBOOK)
    (tmp_path / "in/b.xlsx").write_bytes(b"not a workbook")
    assert (
        main(["ingest", "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])
        == 0
    )
    output = capsys.readouterr().out
    assert "not_workbook" in output and "wrote 1 feed rows" in output


def test_routes(spark, tmp_path, capsys):
    (tmp_path / "active.json").write_text(
        config(make_store_config("Depot", "AB12", "AB13"))
    )
    assert (
        main(["routes", "--config-dir", str(tmp_path), "--output", f"{tmp_path}/out"])
        == 0
    )
    assert "wrote 2 routes" in capsys.readouterr().out


def test_publish_is_idempotent(run):
    for _ in range(2):
        assert "wrote 1 rows" in run("publish")[1]


def test_backfill(run):
    args = "backfill", "--first", "2024-01-26", "--last", "2024-01-29", "--id", "once"
    assert "wrote 2 run dates" in run(*args)[1]
    assert "wrote 0 run dates" in run(*args)[1]


@pytest.mark.parametrize(
    ("stream", "folder"),
    [
        ("workbooks", "books"),
        ("store-reports", "feed"),
        ("updates", "feed"),
        ("item-master", "feed"),
        ("prices", "feed"),
        ("item-state", "history"),
        ("daily-counts", "history"),
        ("mail", "."),
    ],
)
def test_follow(run, tmp_path, stream, folder):
    sources = {
        "feed": (schemas.VENDOR_FEED, [feed_row("AB12x")]),
        "history": (schemas.ITEM_HISTORY, HISTORY),
        "messages": (schemas.MAIL_MESSAGES, MAIL["messages"]),
        "attachments": (schemas.MAIL_ATTACHMENTS, MAIL["attachments"]),
    }
    for name, schema_and_rows in sources.items():
        builders.write_rows(tmp_path / name / "1.parquet", *schema_and_rows)
    (tmp_path / "books").mkdir()
    (tmp_path / "books/a.xlsx").write_bytes(WORKBOOK)

    assert run("follow", stream, "--input", tmp_path / folder)[0] == 0
    assert len(list(tmp_path.glob("out/_commits/0*"))) == 1


def test_queries_are_listed_with_their_options(capsys):
    assert main(["list"]) == 0
    assert (
        "\ntop_price_moves: The items of each store whose price moved most. [top]\n"
        in (capsys.readouterr().out)
    )


def test_query_accepts_only_valid_options(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    args = [
        "query",
        "top_price_moves",
        "--data",
        sample_dir,
        "--output",
        output_dir,
        "--set",
    ]
    assert main([*args, "top=many"]) == main([*args, "bottom=2"]) == 1
    assert main([*args, "top=2"]) == 0
    assert {row.move_rank for row in spark.read.parquet(output_dir).collect()} == {1, 2}

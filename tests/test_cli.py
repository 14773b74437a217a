import json
import logging
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import new_york_ms, collect_rows, arrow_to_rows
from tickloom.cli import main

NOON = new_york_ms("2025-01-06 12:00")


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that expands ``~`` to a temp directory with settings, an archive, feed frames and history."""
    settings = [
        "market_id,table_name,parquet_file,run_aggregation",
        "A,a_prices,a.parquet,true",
    ]
    (tmp_path / "markets.csv").write_text("\n".join(settings))
    pq.write_table(
        pa.table({"time_raw": [NOON], "price": [1.0], "market_id": ["A"]}),
        tmp_path / "a.parquet",
    )
    frame = json.dumps(
        {"type": "value", "id": "A", "value": "2", "time": NOON + 7_200_000}
    )
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/1.json").write_text(
        json.dumps(
            {
                "seq": 1,
                "market_id": "A",
                "received_at": "2025-01-06T19:00:00Z",
                "frame": frame,
            }
        )
    )
    (tmp_path / "history/A").mkdir(parents=True)
    (tmp_path / "history/A/daily.csv").write_text(
        "date,open,high,low,close\n2020-01-02,5,5,5,5\n"
    )

    yield lambda command, *extra_args: main(
        [*command.replace("~", str(tmp_path)).split(), *extra_args]
    )
    logging.getLogger("tickloom").setLevel(logging.NOTSET)


def test_end_to_end_workflow(run, tmp_path, caplog, capsys):
    for command in (
        "collect --home ~/home --markets ~/markets.csv --archives ~ --feed ~/feed --feed-format json",
        "load --ticks ~/copy --markets ~/markets.csv --archives ~",
        "sync --source ~/home/ticks --target ~/copy --days 2025-01-06 --bars ~/bars",
        "migrate --source ~/home/ticks --target ~/copy",
        "ingest --feed ~/feed --feed-format json --target ~/copy --state ~/state",
        "backfill --ticks ~/copy --source ~/home/ticks",
        "compact --ticks ~/copy",
        "unused --folder ~/copy",
        "import-history --folder ~/history --bars ~/bars",
        "refresh --ticks ~/copy --bars ~/bars",
        "export --source ~/copy --markets ~/markets.csv --folder ~/exports --format csv",
        "backup --source ~/copy --folder ~/backup",
        "restore --folder ~/backup --ticks ~/restored --source ~/home/ticks",
        "consolidate --ticks ~/copy --source ~/restored --archive-rows ~/a.parquet --folder ~/merged",
        "watch --view latest-prices --feed ~/feed --feed-format json --state ~/board --output ~/prices",
    ):
        assert run(command) == 0, command

    query = "SELECT open, close FROM bars WHERE period_type = 'DAILY'"
    assert (
        run("sql --ticks ~/restored --bars ~/bars --output ~/answer --query", query)
        == 0
    )
    assert arrow_to_rows(pq.read_table(tmp_path / "answer")) == [(1, 2), (5, 5)]
    assert arrow_to_rows(pq.read_table(tmp_path / "prices")) == [
        ("A", NOON + 7_200_000, 2, 1)
    ]
    assert "copied: market_id=A, fetched=2, inserted=1" in caplog.text
    assert "export_name=a_prices.csv.gz, exported=2" in caplog.text
    assert f"{tmp_path}/copy/data/" in capsys.readouterr().out


def test_invalid_arguments_exit_with_error_message(run, capsys):
    assert run("migrate --source ~/nowhere --target ~/copy") == 1
    assert run("sync --source ~/a.parquet --target ~/copy --days soon") == 1
    assert capsys.readouterr().err.count("error: ") == 2
    with pytest.raises(SystemExit):
        run("load --ticks ~/copy")


def test_end_to_end_jdbc_workflow_with_table_per_market(spark, run, tmp_path, caplog):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    urls = {
        name: f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        for name in ("remote", "local")
    }
    for name, url in urls.items():
        (tmp_path / f"{name}.json").write_text(json.dumps({"url": url}))
    for command in (
        "load --ticks ~/remote.json --archives ~",
        "ingest --target ~/remote.json --feed ~/feed --feed-format json --state ~/state --bars BARS",
        "load --ticks ~/local.json --archives ~/feed",
        "sync --source ~/remote.json --target ~/local.json --days 2025-01-06",
        "refresh --ticks ~/local.json --bars BARS",
        "export --source ~/local.json --folder ~/exports",
    ):
        assert run(f"{command} --markets ~/markets.csv") == 0, command
    for url in urls.values():
        assert (
            collect_rows(spark.read.jdbc(url, "BARS"), "open", "close") == [(1, 2)] * 3
        )
    assert "export_name=a_prices.parquet, exported=2" in caplog.text

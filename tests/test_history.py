import pytest

from tests.support import make_bar, make_bars, collect_rows, stopped_at
from tickloom.jobs.history import import_history, rejected_lines_table
from tickloom.runtime import session_settings
from tickloom.sources.history import read_history_lines
from tickloom.sources.stores import BarTable

# Synthetic CSV lines; some are deliberately malformed.
DAILY_LINES = [
    "\ufeffdate,open,high,low,close",
    "2023-05-01,1,3,1,2",
    "2023-05-02,1,n/a,1,2",
    "",
    '"2023-05-02","1.005","",1,"2"',
    "2023-05-02,9,9,9,9",
    "2023-02-30,1,3,1,2",
    "2023-05-03,1,3,1",
    '2023-05-03,"1,5",3,1,2',
]


@pytest.fixture
def folder(tmp_path) -> str:
    market_dir = tmp_path / "history" / "A%2FB"
    market_dir.mkdir(parents=True)
    (market_dir / "daily.csv").write_bytes("\r\n".join(DAILY_LINES).encode())
    for file_name in ("weekly.csv", "monthly.csv", "yearly.csv", "daily.csv.bak"):
        (market_dir / file_name).write_text(
            "date,open,high,low,close\n2023-05-07,1,3,1,2\n"
        )
    return str(market_dir.parent)


def test_line_numbers_are_preserved_across_file_splits(spark, folder):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        lines = collect_rows(
            read_history_lines(spark, folder).filter("file_name = 'daily.csv'"),
            "line_no",
            "line",
        )
    assert lines[1:] == list(enumerate(DAILY_LINES, start=1))[1:]


def test_import_is_idempotent_and_quarantines_invalid_lines(spark, folder, tmp_path):
    make_bars(spark, [("A/B", "2023-05-01", "DAILY", None, 7, 7, 7)]).write.parquet(
        f"{tmp_path}/stored"
    )
    bars = BarTable(spark, f"{tmp_path}/bars").create(f"{tmp_path}/stored")
    rejected = rejected_lines_table(spark, f"{tmp_path}/rejected")
    with stopped_at(bars, "publish"):
        import_history(read_history_lines(spark, folder), bars, rejected)
    assert bars.read().count() == 1

    for _ in range(2):
        import_history(read_history_lines(spark, folder), bars, rejected)
        assert collect_rows(bars.read()) == [
            make_bar("A/B", "2023-05-01", "DAILY", None, 7, 7, 7),
            make_bar("A/B", "2023-05-02", "DAILY", 1.01, None, 1, 2),
            make_bar("A/B", "2023-05-07", "MONTHLY", 1, 3, 1, 2),
            make_bar("A/B", "2023-05-07", "WEEKLY", 1, 3, 1, 2),
        ]
        reasons = collect_rows(rejected.read(), "line_no", "reason")
        assert reasons == [
            (3, "bad_high"),
            (7, "bad_date"),
            (8, "bad_fields"),
            (9, "bad_fields"),
        ]

import random
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs, collect_results
from tests.support import group_rows
from tickloom.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, source string, text string, shard string"


def make_skewed_rows(count: int) -> list[tuple]:
    sources = random.Random(9).choices(
        ["hot", "warm", "cold", None], [12, 5, 1, 2], k=count
    )
    return [
        (doc_id, source, EDGE_CASE_TEXTS[doc_id % 9], "replaced")
        for doc_id, source in enumerate(sources)
    ]


def test_shards_are_balanced_and_stratified_with_contiguous_slots(spark):
    rows = (
        make_skewed_rows(700)
        + [(7, "hot", EDGE_CASE_TEXTS[-2], "")] * 60
        + [(None, "warm", None, None)] * 41
    )
    shards = group_rows(
        collect_results(assign_shards(make_docs(spark, rows, SCHEMA), 7)),
        lambda row: row["shard"],
    )
    assert sorted(shards) == list(range(7))
    assert sorted(map(len, shards.values())) == [114] * 4 + [115] * 3
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        source_counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(source_counts[source] - count / 7) < 2
            for source, count in Counter(row[1] for row in rows).items()
        )
        assert 0 < sum(row["doc_id"] == 7 for row in shard_rows) < 25


def test_assignment_depends_on_seed_not_input_order(spark):
    def collect_assignments(rows: list[tuple], seed: int) -> list[tuple]:
        return [
            (row["shard"], row["slot"])
            for row in collect_results(
                assign_shards(make_docs(spark, rows, SCHEMA), 4, seed)
            )
        ]

    tied_rows = [(doc_id, "ab"[doc_id % 2], "", "") for doc_id in range(60)]
    assert (
        collect_assignments(tied_rows, 0)
        == collect_assignments(tied_rows[::-1], 0)
        != collect_assignments(tied_rows, 1)
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_docs(spark, make_skewed_rows(50), SCHEMA), 2),
        str(tmp_path / "shards"),
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(25))


def test_fewer_rows_than_shards_and_empty_table(spark):
    actual = collect_results(
        assign_shards(make_docs(spark, make_skewed_rows(3), SCHEMA), 24)
    )
    assert len({row["shard"] for row in actual}) == 3 and {
        row["slot"] for row in actual
    } == {0}
    assert collect_results(assign_shards(make_docs(spark, [], SCHEMA), 24)) == []

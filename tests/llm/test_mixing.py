import random

import pytest

from tests.llm.corpora import make_docs, collect_results
from tests.support import group_rows, collect_rows
from tickloom.llm.mixing import (
    allocate_targets,
    plan_mixture,
    explode_copies,
    assign_cyclic_weights,
)
from tickloom.runtime import settings_frame

SCHEMA = "doc_id long, source string, size long"


def make_weights(spark, weights: list[tuple]):
    return settings_frame(spark, weights, "source string, weight double")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_docs(
        spark, [(0, source, 1) for source in ["b", None, "🙂", "￮", "B", "b"]], SCHEMA
    )
    assert dict(collect_rows(assign_cyclic_weights(docs, [3, 1, 2]))) == {
        "B": 3,
        "b": 1,
        "￮": 2,
        "🙂": 3,
        None: 1,
    }


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(30, [10, 10, 10]), (210, [20, 80, 110]), (9000, [20, 80, 2000])],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, budget, targets
):
    rows = [
        ("a", 10, 1.0),
        ("b", 40, 1.0),
        ("c", 1000, 1.0),
        ("empty", 0, 5.0),
        ("unwanted", 70, 0.0),
    ]
    sources = settings_frame(
        spark, rows, "source string, source_size long, weight double"
    )
    assert [
        target
        for _, target in collect_rows(
            allocate_targets(sources, budget, 2), "source", "target"
        )
    ] == [*targets, 0, 0]


def test_whole_and_fractional_epochs_meet_the_targets(spark):
    rng = random.Random(10)
    sources = rng.choices(["hot", "small", None, "unwanted"], [12, 1, 4, 1], k=600)
    rows = [
        (doc_id, source, rng.randrange(100)) for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "hot", 30),
        (None, "hot", 30),
        (600, "hot", None),
        (601, "hot", -5),
        rows[0],
    ]
    weights = make_weights(
        spark,
        [("hot", 0.5), ("hot", 0.5), ("small", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    plan_df = plan_mixture(
        make_docs(spark, rows, SCHEMA), weights, volume=0.9, max_epochs=2
    )
    results = collect_results(plan_df)
    by_source = group_rows(results, lambda row: row["source"])
    for group in by_source.values():
        assert (
            abs(
                sum(max(row["size"] or 0, 0) * row["copies"] for row in group)
                - group[0]["target"]
            )
            <= 50
        )
    copies = {
        source: {row["copies"] for row in group} for source, group in by_source.items()
    }
    assert copies == {"hot": {0, 1}, "small": {2}, None: {1, 2}, "unwanted": {0}}
    total_target, total_size = (
        sum(group[0][name] for group in by_source.values())
        for name in ("target", "source_size")
    )
    assert total_target == pytest.approx(0.9 * total_size) and len(results) == len(rows)
    assert explode_copies(plan_df).count() == sum(row["copies"] for row in results)

    reversed_plan_df = plan_mixture(
        make_docs(spark, rows[::-1], SCHEMA), weights, volume=0.9, max_epochs=2
    )
    assert collect_rows(reversed_plan_df, "doc_id", "copies") == collect_rows(
        plan_df, "doc_id", "copies"
    )


def test_empty_table(spark):
    assert (
        collect_results(
            plan_mixture(make_docs(spark, [], SCHEMA), make_weights(spark, []))
        )
        == []
    )

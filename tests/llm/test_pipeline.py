import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_docs,
    sample_words,
    collect_results,
)
from tickloom.runtime import settings_frame

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, copies string"

_RNG = random.Random(18)
BENCHMARK_ITEM = " ".join(sample_words(_RNG, 30))
CLEAN_DOC_WORDS = [sample_words(_RNG, 200) for _ in range(30)]


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return (
        doc_id,
        text,
        None,
        ["a", "b", None][(doc_id or 0) % 3],
        None,
        "mine",
        "mine",
        "mine",
    )


def write_dataset(spark, path, rows: list[tuple]) -> str:
    make_docs(spark, rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    settings_frame(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(19)
    texts = [
        " ".join(text) + "."
        for text in [
            *CLEAN_DOC_WORDS,
            CLEAN_DOC_WORDS[0],
            apply_random_edits(rng, CLEAN_DOC_WORDS[1], 2),
            [BENCHMARK_ITEM, *sample_words(rng, 99)],
        ]
    ]
    rows = [
        make_document(doc_id, f"{text}\nBack to top")
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[2],
        make_document(40, " | ".join(sample_words(rng, 99))),
        *(make_document(None, text) for text in EDGE_CASE_TEXTS),
    ]
    results = collect_results(
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, rows))
    )
    copies = Counter(row["doc_id"] for row in results)
    assert (
        set(copies) < set(range(30))
        and set(copies.values()) == {1, 2}
        and abs(len(results) - 45) <= 1
    )
    assert all(
        (row["text"], row["n_chars"]) == (texts[row["doc_id"]], len(row["text"]))
        for row in results
    )
    assert all(row["kept"] == row["size"] == row["copies"] == "mine" for row in results)
    assert len({(row["shard"], row["slot"]) for row in results}) == len(results)


@pytest.mark.parametrize(
    ("stage", "counts"),
    [
        (corpus_pipeline.clean, {0}),
        (corpus_pipeline.deduplicate, {len(EDGE_CASE_TEXTS) + 1}),
        (corpus_pipeline.decontaminate, {2 * len(EDGE_CASE_TEXTS) + 1}),
        (
            corpus_pipeline.mix,
            set(range(len(EDGE_CASE_TEXTS), 4 * len(EDGE_CASE_TEXTS) + 3)),
        ),
        (corpus_pipeline.shard, {2 * len(EDGE_CASE_TEXTS) + 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, stage, counts
):
    rows = [make_document(*row) for row in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        make_document(None, None)
    ]
    docs = make_docs(spark, rows, SCHEMA)
    result_df = stage(spark, docs, write_dataset(spark, tmp_path, rows))
    assert result_df.drop("shard", "slot").dtypes == docs.dtypes
    assert len(collect_results(result_df)) in counts


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [])).collect() == []
    )

import random

import pytest

from tests.llm.corpora import (
    apply_random_edits,
    make_docs,
    sample_words,
    collect_results,
    with_edge_case_rows,
)
from tickloom.llm.decontamination import ContaminationConfig, find_contamination
from tickloom.runtime import settings_frame


def make_benchmark(spark, rows, schema="item_id long, text string"):
    return settings_frame(spark, rows, schema)


def pad_with_random_words(rng: random.Random, passage: list[str]) -> str:
    return " ".join(
        sample_words(rng, rng.randrange(80))
        + passage
        + sample_words(rng, rng.randrange(80))
    )


def test_detects_all_copies_across_blocks_without_false_positives(spark):
    rng = random.Random(13)
    items = [
        " ".join(sample_words(rng, length)) for length in (9, 13, 14, 20, 35, 60, 200)
    ]
    texts = [
        *items,
        *(pad_with_random_words(rng, [item]) for item in items * 8),
        *(pad_with_random_words(rng, []) for _ in range(100)),
    ]
    texts += [
        items[3].upper().replace(" ", ",\n"),
        pad_with_random_words(rng, items[5].split()[:25]),
        pad_with_random_words(rng, items[:2]),
    ]
    rows = with_edge_case_rows(
        [*texts, " ".join(sample_words(rng, 200_000) + [items[1]])]
    )
    benchmark = make_benchmark(
        spark,
        [*enumerate(items), (1, items[1]), (None, items[2]), (8, None), (9, "One two")],
    )
    results = collect_results(
        find_contamination(
            make_docs(spark, rows),
            benchmark,
            search=ContaminationConfig(block_words=100),
        )
    )
    assert len(results) == len(rows)
    for row in results:
        text = (row["text"] or "").lower().replace(",\n", " ")
        leaked_ids = [item_id for item_id, item in enumerate(items) if item in text]
        assert (row["contaminated"], row["leaked_items"], row["overlap"]) == (
            bool(leaked_ids),
            leaked_ids,
            bool(leaked_ids),
        )


def test_index_has_high_recall_on_paraphrases(spark):
    rng = random.Random(14)
    items = [sample_words(rng, rng.randrange(25, 60)) for _ in range(150)]

    def paraphrase(item: list[str]) -> list[str]:
        edited = apply_random_edits(rng, item, len(item) // 6)
        edited.insert(rng.randrange(len(item)), "indeed")
        return edited

    docs = make_docs(
        spark, enumerate(pad_with_random_words(rng, paraphrase(item)) for item in items)
    )
    results = collect_results(
        find_contamination(docs, make_benchmark(spark, enumerate(map(" ".join, items))))
    )
    assert sum(row["leaked_items"] == [row["doc_id"]] for row in results) >= 0.95 * len(
        items
    )


def test_low_overlap_paraphrase_is_flagged_only_when_answer_is_present(spark):
    rng = random.Random(15)
    question = [f"term{i}" for i in range(30)]
    texts = [
        question[:18] + ["is", "forty-two"],
        question[:20],
        question[:17] + ["forty two"],
        question[:21],
    ]
    benchmark = make_benchmark(
        spark,
        [(1, " ".join(question), "Forty two")],
        "item_id long, text string, key string",
    )
    docs = make_docs(
        spark, enumerate(pad_with_random_words(rng, text) for text in texts)
    )
    results = collect_results(find_contamination(docs, benchmark, "key"))
    assert [row["overlap"] for row in results] == [0.6, 0, 0, 0.7]


def test_long_quotation_is_flagged_regardless_of_item_length(spark):
    rng = random.Random(20)
    item = [f"term{i}" for i in range(400)]
    contaminated_texts = [
        " ".join(sample_words(rng, offset) + item[200:230] + sample_words(rng, 40))
        for offset in range(8)
    ]
    contaminated_texts += [" ".join(item[:30]), " ".join(item[-30:])]
    clean_texts = [
        pad_with_random_words(rng, item[200:229]),
        pad_with_random_words(rng, [*item[200:220], "other", *item[221:240]]),
    ]
    docs = make_docs(spark, enumerate(contaminated_texts + clean_texts))
    results = collect_results(
        find_contamination(docs, make_benchmark(spark, [(1, " ".join(item))]))
    )
    expected = [(True, 30 / 400)] * len(contaminated_texts) + [(False, 0)] * len(
        clean_texts
    )
    assert [(row["contaminated"], row["overlap"]) for row in results] == expected


def test_config_rejects_quotation_length_too_short_to_guarantee_detection():
    with pytest.raises(ValueError, match="whole passage"):
        ContaminationConfig(passage_words=7, quoted_words=12)


def test_empty_tables(spark):
    benchmark = make_benchmark(spark, [(1, "a b c d e f g h")])
    assert collect_results(find_contamination(make_docs(spark, []), benchmark)) == []
    (row,) = collect_results(
        find_contamination(
            make_docs(spark, [(1, "a b c d e f g h")]), benchmark.limit(0)
        )
    )
    assert not row["contaminated"]
